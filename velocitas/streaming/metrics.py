"""The scoring service's metrics, kept current from its request log and its decision log.

Each log is a stream with one small running aggregate: counts and histogram
buckets per endpoint, counts and the latest decision per fraud flag.  After
every micro-batch the metrics that follow from it are written to a folder of
the batch, and the newest one counts.  State holds the ids of requests seen, so
a resent row counts once however late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import LATENCY_BOUND_LABELS, LATENCY_BOUNDS
from velocitas.session import run_dir
from velocitas.streaming.io import latest_by_key, read_batches, run_until_done, stream_table, write_batch

METRIC_SCHEMA = "metric string, label string, value double"
BUCKETS = [f"b{i}" for i in range(len(LATENCY_BOUNDS))]
REQUEST_STATE = f"endpoint string, requests bigint, {', '.join(f'{b} bigint' for b in BUCKETS)}, timed bigint, seconds double"
DECISION_STATE = "is_fraud boolean, decisions bigint, latest struct<ts:timestamp_ntz,id:bigint>"


def request_state(log: DataFrame) -> DataFrame:
    """Per endpoint: counted requests, and latency buckets of successful scoring requests."""
    score, ok = F.col("endpoint") == "/score", F.col("status") == 200
    timed = score & ok & F.col("latency_ms").isNotNull()
    seconds = F.when(timed, F.col("latency_ms") / 1000.0)
    return (
        log.filter(score | (F.col("endpoint") == "/metrics"))
        .dropDuplicates(["id"])
        .groupBy("endpoint")
        .agg(
            F.count_if(~score | (F.col("status") != 422)).alias("requests"),
            *[F.count_if(seconds <= bound).alias(bucket) for bucket, bound in zip(BUCKETS, LATENCY_BOUNDS)],
            F.count(seconds).alias("timed"),
            F.sum(seconds).alias("seconds"),
        )
    )


def decision_state(decisions: DataFrame) -> DataFrame:
    """Per fraud flag: decisions, and the latest by time, then id."""
    return decisions.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("decisions"), F.max(F.struct("ts", "id")).alias("latest"))


def _metrics(totals: DataFrame, entries: list[tuple[str, str, Column]]) -> DataFrame:
    rows = [F.struct(F.lit(m).alias("metric"), F.lit(label).alias("label"), value.cast("double").alias("value")) for m, label, value in entries]
    return totals.select(F.inline(F.array(*rows)))


def request_metrics(state: DataFrame) -> DataFrame:
    of = lambda endpoint, column: F.coalesce(F.sum(F.when(F.col("endpoint") == endpoint, F.col(column))), F.lit(0))
    names = ["requests", *BUCKETS, "timed", "seconds"]
    totals = state.agg(of("/metrics", "requests").alias("metrics"), *[of("/score", name).alias(name) for name in names])
    buckets = zip(LATENCY_BOUND_LABELS, [*BUCKETS, "timed"])
    return _metrics(
        totals,
        [
            ("requests_total", "/score", F.col("requests")),
            ("requests_total", "/metrics", F.col("metrics")),
            *[("latency_seconds_bucket", bound, F.col(bucket)) for bound, bucket in buckets],
            ("latency_seconds_sum", "/score", F.col("seconds")),
            ("latency_seconds_count", "/score", F.col("timed")),
        ],
    )


def decision_metrics(state: DataFrame) -> DataFrame:
    of = lambda flag: F.coalesce(F.sum(F.when(F.col("is_fraud") == flag, F.col("decisions"))), F.lit(0))
    totals = state.agg(of(True).alias("true"), of(False).alias("false"), F.max_by("is_fraud", "latest").cast("double").alias("last"))
    metrics = _metrics(
        totals,
        [("decisions_total", "true", F.col("true")), ("decisions_total", "false", F.col("false")), ("last_is_fraud", "", F.col("last"))],
    )
    return metrics.filter("value is not null")


def service_metrics_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Request and decision counters, the latency histogram and the last-decision gauge: ``metric, label, value``.

    ``work_dir`` holds progress, state and the metrics table; a later call with
    the same folder goes on from there.  Late rows count in full.
    """
    work = work_dir or run_dir(spark, "service-metrics-stream")
    found = []
    for table, key, aggregate, schema, metrics in (
        ("request_log", "endpoint", request_state, REQUEST_STATE, request_metrics),
        ("transactions_scored", "is_fraud", decision_state, DECISION_STATE, decision_metrics),
    ):
        own = f"{work}/{table}"

        def current() -> DataFrame:
            return metrics(latest_by_key(read_batches(spark, f"{own}/state", schema), [key]))

        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{own}/state", batch_id)
            write_batch(current().coalesce(1), f"{own}/metrics", batch_id)

        run_until_done(aggregate(stream_table(spark, tables_dir, table, max_files_per_trigger)), f"{own}/checkpoint", handle, "update")
        written = latest_by_key(read_batches(spark, f"{own}/metrics", METRIC_SCHEMA), ["metric", "label"])
        # Before the first batch there is no table yet; all counters are 0.
        found.append(current() if written.isEmpty() else written)
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------- reference SQL

_TIMED = """SELECT DISTINCT id, latency_ms / 1000 AS s FROM request_log
            WHERE endpoint = '/score' AND status = 200 AND latency_ms IS NOT NULL"""

SERVICE_METRICS_SQL = f"""
WITH t AS ({_TIMED})
SELECT 'requests_total' AS metric, '/score' AS label, count(DISTINCT id)::DOUBLE AS value
FROM request_log WHERE endpoint = '/score' AND status <> 422
UNION ALL SELECT 'requests_total', '/metrics', count(DISTINCT id) FROM request_log WHERE endpoint = '/metrics'
UNION ALL SELECT 'decisions_total', 'true', count(*) FROM transactions_scored WHERE is_fraud
UNION ALL SELECT 'decisions_total', 'false', count(*) FROM transactions_scored WHERE NOT is_fraud
UNION ALL SELECT 'latency_seconds_bucket', le, (SELECT count(*) FROM t WHERE s <= CASE WHEN le = '+Inf' THEN 'Infinity' ELSE le END::DOUBLE)
          FROM (SELECT unnest([{', '.join(repr(label) for label in LATENCY_BOUND_LABELS)}]) AS le)
UNION ALL SELECT 'latency_seconds_sum', '/score', COALESCE(sum(s), 0) FROM t
UNION ALL SELECT 'latency_seconds_count', '/score', count(*) FROM t
UNION ALL SELECT * FROM (SELECT 'last_is_fraud', '', is_fraud::INT::DOUBLE FROM transactions_scored ORDER BY ts DESC, id DESC LIMIT 1)
"""
