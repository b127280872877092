"""Streamed service metrics: counters, sliding-window rates and p95, and alert states.

Counters and windows are stateful streaming aggregations in update mode;
each micro-batch upserts the changed rows into a table (latest batch wins per
key).  There is no watermark: a row counts in its windows however late it
arrives and replaces the window's row, and a resent row counts once however
far apart its copies are.  The state therefore holds the id of every counted
request and one entry per window; on long logs keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``), on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.functions.time import ntz_from_micros
from velocitas.operators import monitoring as M
from velocitas.session import run_dir
from velocitas.streaming.io import latest_by_key, read_batches, run_until_done, stream_table, write_batch

COUNT_SCHEMA = "endpoint string, requests bigint"
FLAG_SCHEMA = "is_fraud boolean, decisions bigint"
FRAUD_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, rows bigint, fraud_decisions bigint"
P95_SCHEMA = "window_start timestamp, window_end timestamp, requests bigint, p95_ms double"
ALERT_SCHEMA = "eval_time timestamp, value double, state string, severity string"


def _decision_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    decisions = stream_table(spark, tables_dir, "transactions_scored", max_files)
    # Decision times carry no zone; they are read as UTC instants for event time.
    return decisions.withColumn("event_time", M.utc_instant(F.col("ts")))


def request_counts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The per-endpoint request counter, kept up to date from the request log stream."""
    work = work_dir or run_dir(spark, "request-counts-stream")
    log = stream_table(spark, tables_dir, "request_log", max_files_per_trigger)
    counted = log.filter(
        ((F.col("endpoint") == "/score") & (F.col("status") != 422)) | (F.col("endpoint") == "/metrics")
    )
    counts = counted.dropDuplicates(["endpoint", "id"]).groupBy("endpoint").agg(F.count("id").alias("requests"))
    run_until_done(counts, f"{work}/checkpoint", lambda b, i: write_batch(b, f"{work}/counts", i), "update")
    current = latest_by_key(read_batches(spark, f"{work}/counts", COUNT_SCHEMA), ["endpoint"])
    names = spark.createDataFrame([("/score",), ("/metrics",)], "endpoint string")
    return names.join(current, "endpoint", "left").select(
        "endpoint", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")
    )


def decision_counts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The decision counter by fraud flag, kept up to date from the decision log stream."""
    work = work_dir or run_dir(spark, "decision-counts-stream")
    decisions = stream_table(spark, tables_dir, "transactions_scored", max_files_per_trigger)
    counts = decisions.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("decisions"))
    run_until_done(counts, f"{work}/checkpoint", lambda b, i: write_batch(b, f"{work}/counts", i), "update")
    current = latest_by_key(read_batches(spark, f"{work}/counts", FLAG_SCHEMA), ["is_fraud"])
    flags = spark.createDataFrame([(True, "true"), (False, "false")], "flag boolean, is_fraud string")
    return flags.join(current.withColumnRenamed("is_fraud", "flag"), "flag", "left").select(
        "is_fraud", F.coalesce("decisions", F.lit(0)).cast("long").alias("decisions")
    )


def _fraud_windows(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy(F.window("event_time", M.WINDOW, M.STEP).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud")).alias("fraud_decisions")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "fraud_decisions")


def _as_ntz(col: str) -> F.Column:
    return ntz_from_micros(F.unix_micros(col))


def fraud_rate_window_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sliding-window fraud decision rate, upserted by window start as the decision log streams in."""
    work = work_dir or run_dir(spark, "fraud-rate-window-stream")
    windows = _fraud_windows(_decision_stream(spark, tables_dir, max_files_per_trigger))
    run_until_done(windows, f"{work}/checkpoint", lambda b, i: write_batch(b, f"{work}/windows", i), "update")
    current = latest_by_key(read_batches(spark, f"{work}/windows", FRAUD_WINDOW_SCHEMA), ["window_start"])
    return current.filter(F.col("fraud_decisions") > 0).select(
        _as_ntz("window_start").alias("window_start"),
        _as_ntz("window_end").alias("window_end"),
        "fraud_decisions",
        (F.col("fraud_decisions") / F.lit(float(M.WINDOW_SECONDS))).alias("rate"),
    )


def _p95_windows(log: DataFrame) -> DataFrame:
    return M.windowed_bucket_counts(M.successful_scores(log).dropDuplicates(["id"]).select("ts", "latency_ms"))


def latency_p95_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sliding-window histogram p95 latency, upserted by window start as the request log streams in."""
    work = work_dir or run_dir(spark, "latency-p95-stream")
    windows = _p95_windows(stream_table(spark, tables_dir, "request_log", max_files_per_trigger))
    run_until_done(
        windows, f"{work}/checkpoint", lambda b, i: write_batch(M.p95_from_buckets(b), f"{work}/windows", i), "update"
    )
    return latest_by_key(read_batches(spark, f"{work}/windows", P95_SCHEMA), ["window_start"])


def _fraud_alerts(spark: SparkSession, windows_path: str, limit: float) -> DataFrame:
    windows = latest_by_key(read_batches(spark, windows_path, FRAUD_WINDOW_SCHEMA), ["window_start"])
    span = windows.agg(
        (F.min(F.unix_micros("window_start")) + F.lit(M.MINUTE_US)).alias("first_us"),
        F.max(F.unix_micros("window_start")).alias("last_us"),
    )
    rates = windows.select(F.unix_micros("window_end").alias("eval_us"), (F.col("fraud_decisions") / F.lit(120.0)).alias("value"))
    per_minute = M.evaluation_minutes(span).join(rates, "eval_us", "left").select("eval_us", F.coalesce("value", F.lit(0.0)).alias("value"))
    return M.alert_states(per_minute, limit, "critical")


def _latency_alerts(spark: SparkSession, windows_path: str, limit_ms: float) -> DataFrame:
    windows = latest_by_key(read_batches(spark, windows_path, P95_SCHEMA), ["window_start"])
    span = windows.agg(
        (F.min(F.unix_micros("window_start")) + F.lit(M.MINUTE_US)).alias("first_us"),
        F.max(F.unix_micros("window_start")).alias("last_us"),
    )
    values = windows.select(F.unix_micros("window_end").alias("eval_us"), F.col("p95_ms").alias("value"))
    per_minute = M.evaluation_minutes(span).join(values, "eval_us", "left")
    return M.alert_states(per_minute, limit_ms, "warning")


def monitoring_alerts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, limit_ms: float = 300.0, limit: float = 2.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert states of ``HighLatencyP95`` and ``FraudSpike`` per minute, from both logs as streams.

    Each stream upserts its window table; after every micro-batch the rule's
    states are re-evaluated from that table (one row per minute) and written
    to the alert table, so late rows change their windows and later states.
    """
    work = work_dir or run_dir(spark, "monitoring-alerts-stream")

    def on_decisions(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/fraud-windows", batch_id)
        _fraud_alerts(spark, f"{work}/fraud-windows", limit).write.mode("overwrite").parquet(f"{work}/alerts/rule=FraudSpike")

    def on_requests(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.p95_from_buckets(batch), f"{work}/latency-windows", batch_id)
        _latency_alerts(spark, f"{work}/latency-windows", limit_ms).write.mode("overwrite").parquet(
            f"{work}/alerts/rule=HighLatencyP95"
        )

    decisions = _fraud_windows(_decision_stream(spark, tables_dir, max_files_per_trigger))
    requests = _p95_windows(stream_table(spark, tables_dir, "request_log", max_files_per_trigger))
    run_until_done(decisions, f"{work}/checkpoint-decisions", on_decisions, "update")
    run_until_done(requests, f"{work}/checkpoint-requests", on_requests, "update")
    try:
        alerts = spark.read.schema(f"{ALERT_SCHEMA}, rule string").parquet(f"{work}/alerts")
    except Exception:
        alerts = spark.createDataFrame([], f"{ALERT_SCHEMA}, rule string")
    return alerts.select("rule", "eval_time", "value", "state", "severity")


# ---------------------------------------------------------------- reference SQL

def _alerts_sql() -> str:
    from velocitas.plans.monitoring import FRAUD_SPIKE_ALERT_SQL, HIGH_LATENCY_ALERT_SQL

    return f"""
SELECT 'HighLatencyP95' AS rule, eval_time, value, state, severity FROM ({HIGH_LATENCY_ALERT_SQL})
UNION ALL
SELECT 'FraudSpike' AS rule, eval_time, value, state, severity FROM ({FRAUD_SPIKE_ALERT_SQL})
"""


MONITORING_ALERTS_STREAM_SQL = _alerts_sql()
