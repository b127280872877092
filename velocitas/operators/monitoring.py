"""Service metrics and alert rules computed from the request and decision logs.

The scoring service's counters, latency histogram and gauge are recomputed
from its logs, and the two alert rules are evaluated per minute:

* ``HighLatencyP95``: the histogram p95 over a 2-minute window is above a
  limit (300 ms) for a full minute - severity ``warning``;
* ``FraudSpike``: more than 2 fraud decisions per second over a 2-minute
  window for a full minute - severity ``critical``.

Sliding windows are Spark's ``window(ts, '2 minutes', '1 minute')``, so the
same expressions serve batch and streaming.  Alert state at minute ``m``
depends only on the condition at ``m`` and ``m - 1 minute``, which is an
equi-join of the per-minute table with itself shifted by a minute, not a
global ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.columns import LATENCY_BOUND_LABELS, LATENCY_BOUNDS
from velocitas.functions.time import MICROS, epoch_micros, floor_to

WINDOW = "2 minutes"
STEP = "1 minute"
WINDOW_SECONDS = 120
MINUTE_US = 60 * MICROS


# ---------------------------------------------------------------- counters


def request_counts(log: DataFrame) -> DataFrame:
    """The service's request counter: distinct ids of counted '/score' and '/metrics' requests.

    A '/score' request counts unless it was rejected (status 422); '/metrics'
    always counts; other paths never do.  Resent rows (same id) count once.
    """
    counted = log.filter(
        ((F.col("endpoint") == "/score") & (F.col("status") != 422)) | (F.col("endpoint") == "/metrics")
    )
    per_endpoint = counted.groupBy("endpoint").agg(F.count_distinct("id").alias("requests"))
    names = log.sparkSession.createDataFrame([("/score",), ("/metrics",)], "endpoint string")
    return names.join(per_endpoint, "endpoint", "left").select(
        "endpoint", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")
    )


def decision_counts(decisions: DataFrame) -> DataFrame:
    """Decisions by fraud flag, as lower-case text 'true' / 'false'; a flag with no rows gives 0."""
    out = decisions.agg(
        F.count_if(F.col("is_fraud")).alias("t"),
        F.count_if(~F.col("is_fraud")).alias("f"),
    )
    return out.select(
        F.inline(
            F.array(
                F.struct(F.lit("true").alias("is_fraud"), F.col("t").alias("decisions")),
                F.struct(F.lit("false").alias("is_fraud"), F.col("f").alias("decisions")),
            )
        )
    )


def last_decision(decisions: DataFrame) -> DataFrame:
    """Gauge of the latest decision (greatest ts, then greatest id): 1.0 if fraud, else 0.0."""
    latest = decisions.agg(
        F.max_by(
            F.struct("id", "ts", F.when(F.col("is_fraud"), 1.0).otherwise(0.0).alias("value")),
            F.struct("ts", "id"),
        ).alias("d")
    )
    return latest.filter(F.col("d").isNotNull()).select("d.id", "d.ts", "d.value")


# ---------------------------------------------------------------- latency


def successful_scores(log: DataFrame) -> DataFrame:
    """'/score' requests with status 200 and a latency: the requests the histogram counts."""
    return log.filter(
        (F.col("endpoint") == "/score") & (F.col("status") == 200) & F.col("latency_ms").isNotNull()
    )


def latency_bucket(latency_ms: Column) -> Column:
    """Index of the first histogram bucket whose bound (seconds) the latency does not exceed."""
    seconds = latency_ms / F.lit(1000.0)
    idx = F.lit(len(LATENCY_BOUNDS))
    for i in reversed(range(len(LATENCY_BOUNDS))):
        idx = F.when(seconds <= F.lit(LATENCY_BOUNDS[i]), F.lit(i)).otherwise(idx)
    return idx


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative latency histogram of successful '/score' requests, in seconds, with sum and count."""
    counted = successful_scores(log).dropDuplicates(["id"])
    seconds = F.col("latency_ms") / F.lit(1000.0)
    aggs = [F.count_if(seconds <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    totals = counted.agg(*aggs, F.count(F.lit(1)).alias("count"), F.sum(seconds).alias("sum_seconds"))
    rows = [
        F.struct(F.lit(label).alias("le"), (F.col(f"b{i}") if i < len(LATENCY_BOUNDS) else F.col("count")).alias("cumulative_count"))
        for i, label in enumerate(LATENCY_BOUND_LABELS)
    ]
    return totals.select(
        F.lit("/score").alias("endpoint"),
        F.inline(F.array(*rows)),
        F.coalesce("sum_seconds", F.lit(0.0)).alias("sum_seconds"),
        "count",
    ).select("endpoint", "le", F.col("cumulative_count").cast("long"), "sum_seconds", F.col("count").cast("long"))


def bucket_quantile(counts: list[Column], q: float) -> Column:
    """Quantile ``q`` from per-bucket counts (bounds ``LATENCY_BOUNDS`` and +Inf), interpolated.

    With r = q * total, take the first bucket whose cumulative count reaches
    r and interpolate linearly inside it; the +Inf bucket gives the last
    finite bound.  Result in seconds.
    """
    cum = []
    running = F.lit(0).cast("long")
    for c in counts:
        running = running + c
        cum.append(running)
    total = cum[-1]
    r = total.cast("double") * F.lit(q)
    result = F.lit(None).cast("double")
    for i in reversed(range(len(counts))):
        below = cum[i - 1] if i > 0 else F.lit(0).cast("long")
        lo = F.lit(LATENCY_BOUNDS[i - 1] if i > 0 else 0.0)
        if i < len(LATENCY_BOUNDS):
            hi = F.lit(LATENCY_BOUNDS[i])
            value = lo + (hi - lo) * (r - below) / (cum[i] - below).cast("double")
        else:
            value = F.lit(LATENCY_BOUNDS[-1])
        result = F.when(cum[i].cast("double") >= r, value).otherwise(result)
    return F.when(total > 0, result)


def windowed_bucket_counts(requests: DataFrame) -> DataFrame:
    """Per sliding 2-minute window: request count and per-bucket counts ``c0..c14``."""
    b = latency_bucket(F.col("latency_ms"))
    n_buckets = len(LATENCY_BOUNDS) + 1
    return requests.groupBy(F.window("ts", WINDOW, STEP).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(b == i).alias(f"c{i}") for i in range(n_buckets)]
    )


def p95_from_buckets(windows: DataFrame, q: float = 0.95) -> DataFrame:
    n_buckets = len(LATENCY_BOUNDS) + 1
    return windows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("requests").cast("long").alias("requests"),
        (bucket_quantile([F.col(f"c{i}") for i in range(n_buckets)], q) * F.lit(1000.0)).alias("p95_ms"),
    )


def latency_p95_windows(log: DataFrame, q: float = 0.95) -> DataFrame:
    """Histogram p95 latency (ms) over sliding 2-minute windows stepped by 1 minute."""
    counted = successful_scores(log).dropDuplicates(["id"]).select("ts", "latency_ms")
    return p95_from_buckets(windowed_bucket_counts(counted), q)


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per endpoint and UTC hour, from a bounded sketch per group."""
    rows = log.filter(F.col("latency_ms").isNotNull()).dropDuplicates(["id"])
    hour = F.timestamp_micros(floor_to(F.unix_micros("ts"), 3600))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("endpoint", hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return out.select(
        "endpoint", "hour", "requests",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
    )


# ---------------------------------------------------------------- fraud rate


def fraud_windows(decisions: DataFrame) -> DataFrame:
    """Fraud decisions per sliding 2-minute window (retries included), with rate per second."""
    frauds = decisions.filter(F.col("is_fraud"))
    out = frauds.groupBy(F.window("ts", WINDOW, STEP).alias("w")).agg(F.count(F.lit(1)).alias("fraud_decisions"))
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("fraud_decisions").cast("long").alias("fraud_decisions"),
        (F.col("fraud_decisions") / F.lit(float(WINDOW_SECONDS))).alias("rate"),
    )


# ---------------------------------------------------------------- alerts


def utc_instant(ts: Column) -> Column:
    """A zone-free timestamp read as UTC, as an instant."""
    return F.timestamp_micros(epoch_micros(ts))


def alert_states(per_minute: DataFrame, limit: float, severity: str) -> DataFrame:
    """State per evaluation minute from ``eval_us`` and ``value``.

    'inactive' when value > limit is false (null counts as false), 'pending'
    when true now but not a minute earlier, 'firing' when true at both.
    """
    cond = per_minute.select("eval_us", "value", F.coalesce(F.col("value") > F.lit(float(limit)), F.lit(False)).alias("c"))
    prev = cond.select((F.col("eval_us") + F.lit(MINUTE_US)).alias("eval_us"), F.col("c").alias("c_prev"))
    state = (
        F.when(~F.col("c"), F.lit("inactive"))
        .when(F.coalesce(F.col("c_prev"), F.lit(False)), F.lit("firing"))
        .otherwise(F.lit("pending"))
    )
    return cond.join(prev, "eval_us", "left").select(
        F.timestamp_micros("eval_us").alias("eval_time"), "value", state.alias("state"), F.lit(severity).alias("severity")
    )


def evaluation_minutes(span: DataFrame) -> DataFrame:
    """Every whole minute from one minute after the first row's minute to two after the last's.

    The span is one aggregated row; the minutes are generated as a
    distributed range, so a long log does not build them in one task.
    """
    row = span.first()
    spark = span.sparkSession
    if row is None or row["first_us"] is None:
        return spark.range(0).select(F.col("id").alias("eval_us"))
    start = row["first_us"] - row["first_us"] % MINUTE_US + MINUTE_US
    stop = row["last_us"] - row["last_us"] % MINUTE_US + 2 * MINUTE_US
    return spark.range(start, stop + 1, MINUTE_US).select(F.col("id").alias("eval_us"))


def high_latency_alert(log: DataFrame, limit_ms: float = 300.0) -> DataFrame:
    """``HighLatencyP95`` state per minute: p95 of the window ending at the minute above ``limit_ms``."""
    counted = successful_scores(log).dropDuplicates(["id"])
    span = counted.agg(F.min(F.unix_micros("ts")).alias("first_us"), F.max(F.unix_micros("ts")).alias("last_us"))
    p95 = latency_p95_windows(log).select(F.unix_micros("window_end").alias("eval_us"), F.col("p95_ms").alias("value"))
    per_minute = evaluation_minutes(span).join(p95, "eval_us", "left")
    return alert_states(per_minute, limit_ms, "warning")


def fraud_spike_alert(decisions: DataFrame, limit: float = 2.0) -> DataFrame:
    """``FraudSpike`` state per minute: fraud decisions per second over the last 2 minutes above ``limit``."""
    us = epoch_micros("ts")
    span = decisions.agg(F.min(us).alias("first_us"), F.max(us).alias("last_us"))
    rates = fraud_windows(decisions).select(
        epoch_micros("window_end").alias("eval_us"), F.col("rate").alias("value")
    )
    per_minute = evaluation_minutes(span).join(rates, "eval_us", "left").select(
        "eval_us", F.coalesce("value", F.lit(0.0)).alias("value")
    )
    return alert_states(per_minute, limit, "critical")


# ---------------------------------------------------------------- decision log


def decide_on_scores(decisions: DataFrame, threshold: float = 0.6, model_version: str = "v2") -> DataFrame:
    """Re-decide every logged score at a threshold; ``changed`` marks flags that would flip."""
    flag = F.col("score") >= F.lit(float(threshold))
    return decisions.select(
        "id",
        "score",
        F.lit(float(threshold)).alias("threshold"),
        flag.alias("is_fraud"),
        F.lit(model_version).alias("model_version"),
        (flag != F.col("is_fraud")).alias("changed"),
    )


def model_version_summary(decisions: DataFrame) -> DataFrame:
    """Volume, fraud share, mean score, threshold range and mean latency per model version."""
    out = decisions.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("is_fraud")).alias("frauds"),
        F.avg("score").alias("mean_score"),
        F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    return out.select(
        "model_version", "decisions", "frauds", (F.col("frauds") / F.col("decisions")).alias("fraud_share"),
        "mean_score", "min_threshold", "max_threshold", "mean_latency_ms",
    )
