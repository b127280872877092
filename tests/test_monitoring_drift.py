"""Monitoring (quantiles, rates, alert holds) and drift statistics on hand-worked inputs."""

import datetime as dt
import math

import pandas as pd
import pytest
from velocitas.operators import monitoring as M
from velocitas.plans import monitoring

T0 = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def test_p95_interpolates_inside_the_bucket(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i % 50), "/score", 200, 80.0 if i < 90 else 400.0) for i in range(100)]
    log = spark.createDataFrame(rows, "id bigint, ts timestamp, endpoint string, status int, latency_ms double")
    windows = {r["window_start"]: r for r in M.latency_p95_windows(log).collect()}
    for w in windows.values():
        assert w["requests"] == 100 and w["p95_ms"] == pytest.approx(375.0)


def test_resent_request_rows_count_once(spark):
    rows = [(1, T0, "/score", 200, 10.0), (1, T0, "/score", 200, 10.0), (2, T0, "/score", 422, 5.0), (3, T0, "/health", 200, 1.0)]
    log = spark.createDataFrame(rows, "id bigint, ts timestamp, endpoint string, status int, latency_ms double")
    counts = {r["endpoint"]: r["requests"] for r in M.request_counts(log).collect()}
    assert counts == {"/score": 1, "/metrics": 0}
    hist = {r["le"]: r for r in M.latency_histogram(log).collect()}
    assert hist["0.01"]["cumulative_count"] == 1 and hist["+Inf"]["count"] == 1


@pytest.mark.parametrize("n,breach", [(240, False), (241, True)])
def test_fraud_rate_limit(spark, n, breach):
    start = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [(i, start + dt.timedelta(milliseconds=int(i * 119000 / n)), True) for i in range(n)]
    decisions = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, is_fraud boolean")
    rate = {r["window_start"]: r["rate"] for r in M.fraud_windows(decisions).collect()}
    assert rate[start] == pytest.approx(n / 120)
    states = {r["eval_time"].replace(tzinfo=None): r for r in M.fraud_spike_alert(decisions).collect()}
    end = states[start + dt.timedelta(minutes=2)]
    assert (end["value"] > 2.0) == breach
    assert end["state"] == ("pending" if breach else "inactive")


def test_alert_hold_states(spark):
    values = [0.0, 500.0, 500.0, 500.0, 0.0, 500.0]
    minute = 60_000_000
    per_minute = spark.createDataFrame([(i * minute, v) for i, v in enumerate(values)], "eval_us bigint, value double")
    got = [r["state"] for r in M.alert_states(per_minute, 300.0, "warning").orderBy("eval_time").collect()]
    assert got == ["inactive", "pending", "firing", "firing", "inactive", "pending"]


def test_missing_minute_breaks_a_run(spark):
    minute = 60_000_000
    per_minute = spark.createDataFrame([(0, 500.0), (minute, None), (2 * minute, 500.0)], "eval_us bigint, value double")
    got = [r["state"] for r in M.alert_states(per_minute, 300.0, "warning").orderBy("eval_time").collect()]
    assert got == ["pending", "inactive", "pending"]


def test_approximate_quantiles_are_close_ranks(spark, sf001):
    got = monitoring.latency_quantiles_approx(spark, sf001).toPandas()
    log = spark.read.parquet(f"{sf001}/request_log.parquet").toPandas()
    log = log[log["latency_ms"].notna()].drop_duplicates("id")
    # The session time zone is UTC, so collected times are UTC wall-clock times.
    log["hour"] = log["ts"].dt.floor("h")
    for _, row in got.iterrows():
        hour = pd.Timestamp(row["hour"])
        values = sorted(log[(log["endpoint"] == row["endpoint"]) & (log["hour"] == hour)]["latency_ms"])
        n = len(values)
        assert n == row["requests"]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (row["endpoint"], hour, q)
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]


def _sides(spark, baseline, current, column="x", kind="double"):
    rows = [("baseline", v) for v in baseline] + [("current", v) for v in current]
    return spark.createDataFrame(rows, f"side string, {column} {kind}")
