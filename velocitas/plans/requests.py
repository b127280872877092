"""Jobs over the queued scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, MODEL_FEATURES, VELOCITY_FEATURES
from velocitas.operators import requests as R
from velocitas.operators.ordering import ordered_running
from velocitas.session import run_dir
from velocitas.sources.tables import read_score_requests, read_transactions


def dedupe_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id with its body and the number of delivered copies."""
    return R.dedupe_requests(read_score_requests(spark, tables_dir)).select("req_id", "received_at", "body", "copies")


def validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests (redelivered copies are identical) with the validation verdict."""
    requests = read_score_requests(spark, tables_dir).dropDuplicates(["req_id"])
    return R.validate_requests(requests)


def request_verdicts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate every distinct request once and write the verdicts, partitioned by ``accepted``.

    The ``accepted=false`` partition is the quarantine: rejected requests with
    their body and first reason.  Writing once also keeps the validation
    expression from being re-evaluated inside later filters.  ``output`` must
    be a new folder; by default each run gets its own.
    """
    path = output or run_dir(spark, "request-verdicts")
    checked = validated_requests(spark, tables_dir)
    inputs = [c for c in checked.columns if c.startswith("_in_")]
    verdicts = checked.select("req_id", "received_at", "body", "reject_reason", "card_id", "amount", *inputs, "_left_out", "accepted")
    verdicts.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(verdicts.schema).parquet(path)


def validate_score_requests(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Accept or reject each request; rejects are quarantined with their reason."""
    verdicts = request_verdicts(spark, tables_dir, output)
    return verdicts.select("req_id", "accepted", "reject_reason", "card_id", "amount")


def request_feature_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's 35-value input per accepted request, with absent fields as 0.0."""
    accepted = request_verdicts(spark, tables_dir).filter(F.col("accepted"))
    return accepted.select("req_id", "card_id", "amount", R.request_features(accepted).alias("features"))


def request_features_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity features of each accepted request from its card's own history.

    The history holds the card's stored transactions and its earlier accepted
    requests; what the caller says about it is ignored.
    """
    accepted = request_verdicts(spark, tables_dir).filter("accepted").select("req_id", "received_at", "card_id", "amount")
    return R.features_from_history(accepted, read_transactions(spark, tables_dir))


def serving_feature_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per velocity feature, how far the values that callers send are from the card's real history.

    A field that a request leaves out is served to the model as 0.0.  Requests
    without ``card_id`` have no history and are not compared.
    """
    sent = request_verdicts(spark, tables_dir).filter(F.col("accepted") & F.col("card_id").isNotNull())
    actual = R.features_from_history(sent.select("req_id", "received_at", "card_id", "amount"), read_transactions(spark, tables_dir))
    pairs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.array_contains("_left_out", c).alias("missing"),
            F.col(f"_in_{c}").alias("served"),
            F.col(c).alias("actual"),
            F.abs(F.col(f"_in_{c}") - F.col(c)).alias("difference"),
        )
        for c in VELOCITY_FEATURES
    ]
    compared = sent.drop("card_id", "amount").join(actual, "req_id").select("req_id", F.inline(F.array(*pairs)))
    # The middle one or two differences of each feature, found by distributed ranks.
    ranked = ordered_running(compared, ["feature", "difference", "req_id"], segment=["feature"])
    middle = F.abs(2 * F.col("_seg_pos") - F.col("_seg_n") - 1) <= 1
    measured = ranked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("missing").alias("n_missing"),
        F.avg("served").alias("mean_served"),
        F.avg("actual").alias("mean_actual"),
        F.avg("difference").alias("mean_abs_diff"),
        F.avg(F.when(middle, F.col("difference"))).alias("median_abs_diff"),
    )
    names = spark.createDataFrame([(c,) for c in VELOCITY_FEATURES], "feature string")
    return names.join(measured, "feature", "left").fillna(0, ["n_requests", "n_missing"])


# ---------------------------------------------------------------- reference SQL

_NUMERIC_TEXT = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def _t(f: str) -> str:
    return f"json_type(doc, '$.{f}')"


def _s(f: str) -> str:
    return f"(doc ->> '$.{f}')"


def _numeric(f: str) -> str:
    return f"({_t(f)} IN {_NUMBER} OR ({_t(f)} = 'VARCHAR' AND COALESCE(regexp_full_match({_s(f)}, {_NUMERIC_TEXT}), false)))"


def _value(f: str) -> str:
    return f"CASE WHEN {_numeric(f)} THEN CAST(trim({_s(f)}) AS DOUBLE) END"


_COMPS = COMPONENTS
_VEL = R.REQUEST_VELOCITY_FIELDS

_VALIDATED = f"""
  d AS (SELECT DISTINCT ON (req_id) req_id, body FROM score_requests),
  j AS (SELECT req_id, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND ends_with(trim(body), '}}')
                           THEN body::JSON END AS doc FROM d),
  v AS (SELECT req_id, doc, CASE
      WHEN doc IS NULL THEN 'malformed'
      WHEN {_t('amount')} IS NULL OR {_t('amount')} = 'NULL' THEN 'missing_amount'
      WHEN NOT {_numeric('amount')} THEN 'bad_amount'
      WHEN {_value('amount')} < 0 THEN 'negative_amount'
      WHEN {_t('card_id')} IS NOT NULL AND {_t('card_id')} NOT IN ('NULL', 'VARCHAR') THEN 'bad_card_id'
      WHEN {' OR '.join(f"COALESCE({_t(c)} = 'NULL', false)" for c in _COMPS)} THEN 'null_component'
      WHEN {' OR '.join(f"({_t(c)} IS NOT NULL AND NOT {_numeric(c)})" for c in _COMPS)} THEN 'bad_component'
      WHEN {' OR '.join(f"({_t(c)} IS NOT NULL AND {_t(c)} <> 'NULL' AND NOT {_numeric(c)})" for c in _VEL)} THEN 'bad_feature'
    END AS reject_reason FROM j)"""

VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH {_VALIDATED}
SELECT req_id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN {_s('card_id')} END AS card_id,
       CASE WHEN reject_reason IS NULL THEN {_value('amount')} END AS amount
FROM v
"""

REQUEST_FEATURE_DEFAULTS_SQL = f"""
WITH {_VALIDATED}
SELECT req_id, {_s('card_id')} AS card_id, {_value('amount')} AS amount,
       [{', '.join(f'COALESCE({_value(c)}, 0.0)' for c in MODEL_FEATURES)}] AS features
FROM v WHERE reject_reason IS NULL
"""

DEDUPE_SCORE_REQUESTS_SQL = """
SELECT req_id, any_value(received_at) AS received_at, any_value(body) AS body, count(*)::BIGINT AS copies
FROM score_requests GROUP BY req_id
"""

REQUEST_FEATURES_FROM_HISTORY_SQL = f"""
WITH {_VALIDATED},
  q AS (SELECT DISTINCT v.req_id, {_s('card_id')} AS card_id, {_value('amount')} AS amount, epoch_us(r.received_at) AS us
        FROM v JOIN score_requests r USING (req_id) WHERE reject_reason IS NULL),
  h AS (SELECT 1 AS kind, req_id AS id, card_id, us, amount FROM q
        UNION ALL SELECT 0, id, card_id, epoch_us(ts), amount FROM transactions_raw),
  w AS (SELECT q.req_id, max(h.us) FILTER (WHERE h.kind = 0 OR h.id <> q.req_id) AS prev,
               count(*) FILTER (WHERE h.us > q.us - 3600000000) AS c1, count(*) FILTER (WHERE h.us > q.us - 86400000000) AS c24,
               sum(h.amount) FILTER (WHERE h.us > q.us - 3600000000) AS s1, sum(h.amount) FILTER (WHERE h.us > q.us - 86400000000) AS s24,
               avg(h.amount) FILTER (WHERE h.us > q.us - 604800000000) + 0.000001 AS divisor
        FROM q JOIN h ON h.card_id = q.card_id
         AND (h.us < q.us OR (h.us = q.us AND (h.kind = 0 OR h.id <= q.req_id))) GROUP BY q.req_id)
SELECT req_id, card_id, amount,
       CASE WHEN card_id IS NULL THEN 0.0 ELSE least(COALESCE((us - prev) / 1e6, 999999.0), 999999.0) END AS time_since_prev_tx,
       COALESCE(c1, 0)::DOUBLE AS tx_count_1h, COALESCE(c24, 0)::DOUBLE AS tx_count_24h,
       COALESCE(s1, 0.0) AS amount_sum_1h, COALESCE(s24, 0.0) AS amount_sum_24h,
       CASE WHEN divisor IS NULL OR divisor = 0 THEN 0.0 ELSE amount / divisor END AS amount_vs_avg_7d
FROM q LEFT JOIN w USING (req_id)
"""

SERVING_FEATURE_SKEW_SQL = f"""
WITH h AS ({REQUEST_FEATURES_FROM_HISTORY_SQL}), {_VALIDATED},
  p AS (SELECT unnest([{', '.join(repr(c) for c in VELOCITY_FEATURES)}]) AS feature,
               unnest([{', '.join(_value(c) for c in VELOCITY_FEATURES)}]) AS sent,
               unnest([{', '.join(f'h.{c}' for c in VELOCITY_FEATURES)}]) AS actual
        FROM v JOIN h USING (req_id) WHERE reject_reason IS NULL AND h.card_id IS NOT NULL)
SELECT feature, count(*) AS n_requests, count(*) FILTER (WHERE sent IS NULL) AS n_missing, avg(COALESCE(sent, 0)) AS mean_served,
       avg(actual) AS mean_actual, avg(abs(COALESCE(sent, 0) - actual)) AS mean_abs_diff,
       median(abs(COALESCE(sent, 0) - actual)) AS median_abs_diff
FROM p GROUP BY feature
"""
