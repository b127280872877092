"""Scoring requests: de-duplication, validation and the model's input vector.

A request body is a JSON object.  It is parsed once into a VARIANT, which
keeps each field's JSON type, so the rules can tell a JSON number from a
numeric string, and an explicit null from an absent field:

* ``amount`` is required, a number or a numeric string, and at least 0;
* ``card_id`` is a string or null;
* ``v1..v28`` may be absent but not null, and must be numbers or numeric strings;
* velocity fields may be absent or null, else numbers or numeric strings;
* unknown fields are ignored.

A rejected request gets the first reason that applies, in the order of
:data:`REJECT_REASONS`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, MODEL_FEATURES, VELOCITY_FEATURES
from velocitas.functions.time import ntz_from_micros, ntz_literal
from velocitas.operators.velocity import REACH_SECONDS, near_in_time, velocity_features

REJECT_REASONS = [
    "malformed",
    "missing_amount",
    "bad_amount",
    "negative_amount",
    "bad_card_id",
    "null_component",
    "bad_component",
    "bad_feature",
]

# Optional velocity fields a request may carry; ``amount_avg_7D`` is accepted
# but never used by the model.
REQUEST_VELOCITY_FIELDS = [
    "time_since_prev_tx",
    "tx_count_1h",
    "tx_count_24h",
    "amount_sum_1h",
    "amount_sum_24h",
    "amount_avg_7D",
    "amount_vs_avg_7d",
]

# A string holding a decimal (or scientific) number, spaces allowed around it.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# VARIANT type names of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per req_id with its (identical) received_at and body, and the number of copies."""
    return requests.groupBy("req_id").agg(
        F.any_value("received_at").alias("received_at"),
        F.any_value("body").alias("body"),
        F.count(F.lit(1)).alias("copies"),
    )


def _kinds(fields: Column, doc: Column) -> Column:
    """JSON type name of each named field (null when absent)."""
    return F.transform(fields, lambda k: F.schema_of_variant(F.try_element_at(doc, k)))


def _texts(fields: Column, doc: Column) -> Column:
    """Text of each named field (numbers as their decimal text)."""
    return F.transform(fields, lambda k: F.try_variant_get(F.try_element_at(doc, k), "$", "string"))


def _numeric(kind: Column, text: Column) -> Column:
    is_number = F.coalesce(kind.rlike(_NUMBER_TYPES), F.lit(False))
    numeric_text = F.coalesce((kind == "STRING") & text.rlike(NUMERIC_TEXT), F.lit(False))
    return is_number | numeric_text


def _number(kind: Column, text: Column) -> Column:
    """The field's value as a double when it is a number or numeric text, else null."""
    return F.when(_numeric(kind, text), F.trim(text).cast("double"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reject_reason``, ``card_id`` and ``amount`` (both null when rejected),
    plus the numeric request fields needed to build the model input and the
    velocity fields that the caller ``_left_out``.

    A body counts as JSON if it parses as a member of an array and of an
    object, which leaves no room for text behind it.  Of a repeated field the
    last value counts; this sets ``spark.sql.variant.allowDuplicateKeys``.

    The body is parsed into a map of field name to VARIANT; each group
    of fields (components, velocity) is checked with array functions, which
    keeps the generated code small.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    comp_names = F.array(*[F.lit(c) for c in COMPONENTS])
    vel_names = F.array(*[F.lit(c) for c in REQUEST_VELOCITY_FIELDS])
    parsed = requests.withColumn("_doc", F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}")))).withColumns(
        {
            "_object": F.coalesce(
                F.schema_of_variant(F.try_variant_get("_doc", "$.b", "variant")).startswith("OBJECT<")
                & F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull(),
                F.lit(False),
            ),
            "_m": F.try_variant_get("_doc", "$.b", "map<string,variant>"),
        }
    )
    typed = parsed.withColumns(
        {
            "_at": F.schema_of_variant(F.try_element_at("_m", F.lit("amount"))),
            "_as": F.try_variant_get(F.try_element_at("_m", F.lit("amount")), "$", "string"),
            "_kt": F.schema_of_variant(F.try_element_at("_m", F.lit("card_id"))),
            "_ks": F.try_variant_get(F.try_element_at("_m", F.lit("card_id")), "$", "string"),
            "_ct": _kinds(comp_names, F.col("_m")),
            "_cs": _texts(comp_names, F.col("_m")),
            "_vt": _kinds(vel_names, F.col("_m")),
            "_vs": _texts(vel_names, F.col("_m")),
        }
    )
    flags = typed.withColumns(
        {
            "_amount": _number(F.col("_at"), F.col("_as")),
            "_cv": F.transform("_ct", lambda t, i: _number(t, F.col("_cs")[i])),
            "_vv": F.transform("_vt", lambda t, i: _number(t, F.col("_vs")[i])),
            "_comp_null": F.exists("_ct", lambda t: F.coalesce(t == "VOID", F.lit(False))),
            "_comp_bad": F.exists("_ct", lambda t: t.isNotNull()),
            "_vel_bad": F.exists("_vt", lambda t: t.isNotNull() & (t != "VOID")),
        }
    ).withColumns(
        {
            "_comp_bad": F.exists(F.arrays_zip("_ct", "_cv"), lambda z: z["_ct"].isNotNull() & z["_cv"].isNull()),
            "_vel_bad": F.exists(
                F.arrays_zip("_vt", "_vv"), lambda z: z["_vt"].isNotNull() & (z["_vt"] != "VOID") & z["_vv"].isNull()
            ),
        }
    )
    amount_kind = F.col("_at")
    reason = (
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(amount_kind.isNull() | (amount_kind == "VOID"), F.lit("missing_amount"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(F.col("_amount") < 0, F.lit("negative_amount"))
        .when(F.col("_kt").isNotNull() & (F.col("_kt") != "VOID") & (F.col("_kt") != "STRING"), F.lit("bad_card_id"))
        .when(F.col("_comp_null"), F.lit("null_component"))
        .when(F.col("_comp_bad"), F.lit("bad_component"))
        .when(F.col("_vel_bad"), F.lit("bad_feature"))
    )
    accepted = reason.isNull()
    vel_index = {c: i for i, c in enumerate(REQUEST_VELOCITY_FIELDS)}
    return flags.select(
        *requests.columns,
        accepted.alias("accepted"),
        reason.alias("reject_reason"),
        F.when(accepted, F.col("_ks")).alias("card_id"),
        F.when(accepted, F.col("_amount")).alias("amount"),
        *[
            F.when(accepted, F.coalesce(F.col("_cv")[i], F.lit(0.0))).alias(f"_in_{c}")
            for i, c in enumerate(COMPONENTS)
        ],
        *[
            F.when(accepted, F.coalesce(F.col("_vv")[vel_index[c]], F.lit(0.0))).alias(f"_in_{c}")
            for c in VELOCITY_FEATURES
        ],
        F.when(accepted, F.array_compact(F.array(*[F.when(F.col("_vv")[vel_index[c]].isNull(), c) for c in VELOCITY_FEATURES]))).alias("_left_out"),
    )


def request_features(validated: DataFrame) -> Column:
    """The model's 35 inputs of an accepted request, in saved order; what is left out is 0.0."""
    inputs = {"amount": F.col("amount"), **{c: F.col(f"_in_{c}") for c in COMPONENTS + VELOCITY_FEATURES}}
    return F.array(*[F.coalesce(inputs[c].cast("double"), F.lit(0.0)) for c in MODEL_FEATURES])


def request_inputs(validated: DataFrame) -> DataFrame:
    """Accepted requests with the 35 model inputs as plain double columns."""
    return validated.filter("accepted").select(
        "*", *[F.coalesce(F.col(f"_in_{c}"), F.lit(0.0)).alias(c) for c in COMPONENTS + VELOCITY_FEATURES]
    )


def features_from_history(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Each request's velocity features as of its arrival, from ``tx`` and the requests before it.

    ``requests`` has one row per request: ``req_id, received_at, card_id,
    amount``.  Entries of a card are ordered by time, transactions before
    requests, then by id.  Transaction times are read as UTC.  A request
    without ``card_id`` gets 0.0 throughout.
    """
    known = requests.filter(F.col("card_id").isNotNull()).select(
        F.struct(F.lit(1).alias("kind"), F.col("req_id").cast("long").alias("id")).alias("id"),
        ntz_from_micros(F.unix_micros("received_at")).alias("ts"),
        "card_id",
        F.col("amount").cast("double"),
    )
    span = known.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    history = tx.select(F.struct(F.lit(0).alias("kind"), F.col("id").cast("long").alias("id")).alias("id"), "ts", "card_id", "amount")
    if span["first"] is not None:
        # Bounds that reach the scan of a long history.
        first = span["first"] - dt.timedelta(seconds=REACH_SECONDS)
        history = history.filter((F.col("ts") >= ntz_literal(first)) & (F.col("ts") <= ntz_literal(span["last"])))
    features = velocity_features(near_in_time(history, known).unionByName(known)).filter(F.col("id.kind") == 1)
    found = features.select(F.col("id.id").alias("req_id"), "card_id", "amount", *VELOCITY_FEATURES)
    unknown = requests.filter(F.col("card_id").isNull())
    return found.unionByName(unknown.select("req_id", "card_id", "amount", *[F.lit(0.0).alias(c) for c in VELOCITY_FEATURES]))
