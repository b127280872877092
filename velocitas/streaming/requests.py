"""Streamed scoring requests: validate, de-duplicate, score and decide, each request once.

Redelivered copies are identical, so de-duplication keys on ``req_id``.  The
stream's state keeps every id it has seen, without a time limit: a late request
is handled and a late copy is not.  On long streams keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``), on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, MODEL_FEATURES, VELOCITY_FEATURES
from velocitas.operators import model as M
from velocitas.operators import requests as R
from velocitas.session import run_dir
from velocitas.streaming.io import read_batches, run_until_done, stream_table, write_batch

VALIDATED_SCHEMA = "req_id bigint, accepted boolean, reject_reason string, card_id string, amount double"
QUARANTINE_SCHEMA = "req_id bigint, received_at timestamp, body string, reject_reason string"
DECISION_SCHEMA = (
    "req_id bigint, received_at timestamp, card_id string, amount double, score double, "
    "threshold double, is_fraud boolean, model_version string"
)


def distinct_requests(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, "score_requests", max_files_per_trigger).dropDuplicates(["req_id"])


def validate_request_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Split streamed requests into accepted and quarantined ones, each request once."""
    work = work_dir or run_dir(spark, "validate-request-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = R.validate_requests(batch).persist()
        write_batch(
            checked.filter("accepted").select("req_id", "accepted", "reject_reason", "card_id", "amount"),
            f"{work}/accepted",
            batch_id,
        )
        write_batch(
            checked.filter(~F.col("accepted")).select("req_id", "received_at", "body", "reject_reason"),
            f"{work}/quarantine",
            batch_id,
        )
        checked.unpersist()

    run_until_done(distinct_requests(spark, tables_dir, max_files_per_trigger), f"{work}/checkpoint", handle)
    accepted = read_batches(spark, f"{work}/accepted", VALIDATED_SCHEMA).drop("batch_id")
    rejected = read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).select(
        "req_id",
        F.lit(False).alias("accepted"),
        "reject_reason",
        F.lit(None).cast("string").alias("card_id"),
        F.lit(None).cast("double").alias("amount"),
    )
    return accepted.unionByName(rejected)


def score_request_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    model_version: str = "v1",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate, score and decide streamed requests exactly once each.

    The model and the policy threshold of these tables are loaded before the
    first batch.  Accepted requests get the 35 inputs (absent fields 0.0),
    a fraud probability and a decision; rejects go to a quarantine.
    """
    from velocitas.plans.model import load_model, stored_policy

    model = load_model(spark, tables_dir)
    threshold = float(stored_policy(spark, tables_dir).first()["best_threshold"])
    work = work_dir or run_dir(spark, "score-request-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = R.validate_requests(batch).persist()
        accepted = R.request_inputs(checked).select(
            "req_id", "received_at", "card_id", "amount", *[c for c in COMPONENTS + VELOCITY_FEATURES]
        )
        scored = M.score(model, accepted.select("req_id", "received_at", "card_id", *MODEL_FEATURES))
        decisions = scored.select(
            "req_id",
            "received_at",
            "card_id",
            "amount",
            "score",
            F.lit(threshold).alias("threshold"),
            (F.col("score") >= F.lit(threshold)).alias("is_fraud"),
            F.lit(model_version).alias("model_version"),
        )
        write_batch(decisions, f"{work}/decisions", batch_id)
        write_batch(
            checked.filter(~F.col("accepted")).select("req_id", "received_at", "body", "reject_reason"),
            f"{work}/quarantine",
            batch_id,
        )
        checked.unpersist()

    run_until_done(distinct_requests(spark, tables_dir, max_files_per_trigger), f"{work}/checkpoint", handle)
    return read_batches(spark, f"{work}/decisions", DECISION_SCHEMA).drop("batch_id")
