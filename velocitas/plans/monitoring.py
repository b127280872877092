"""Monitoring jobs over the scoring service's decision log and request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocitas.operators import monitoring as M
from velocitas.sources.tables import read_decisions, read_request_log


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counter by endpoint ('/score' not rejected, '/metrics'), resent rows once."""
    return M.request_counts(read_request_log(spark, tables_dir))


def decision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision counter by fraud flag over the decision log."""
    return M.decision_counts(read_decisions(spark, tables_dir))


def last_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge of the latest decision: 1.0 if it was fraud, else 0.0."""
    return M.last_decision(read_decisions(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency histogram of successful scoring requests, in seconds."""
    return M.latency_histogram(read_request_log(spark, tables_dir))


def latency_p95_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram p95 scoring latency over sliding 2-minute windows stepped by 1 minute."""
    return M.latency_p95_windows(read_request_log(spark, tables_dir))


def fraud_decision_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud decisions per second over sliding 2-minute windows stepped by 1 minute."""
    return M.fraud_windows(read_decisions(spark, tables_dir))


def high_latency_alert(spark: SparkSession, tables_dir: str, limit_ms: float = 300.0) -> DataFrame:
    """State of the high p95 latency alert at each minute."""
    return M.high_latency_alert(read_request_log(spark, tables_dir), limit_ms)


def fraud_spike_alert(spark: SparkSession, tables_dir: str, limit: float = 2.0) -> DataFrame:
    """State of the fraud spike alert at each minute."""
    return M.fraud_spike_alert(read_decisions(spark, tables_dir), limit)


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint and UTC hour."""
    return M.latency_quantiles_approx(read_request_log(spark, tables_dir))


def decide_on_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.6, model_version: str = "v2") -> DataFrame:
    """Re-decide every logged score at a threshold and model version, marking changed decisions."""
    return M.decide_on_scores(read_decisions(spark, tables_dir), threshold, model_version)


def model_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision volume, fraud share, scores and latency per model version."""
    return M.model_version_summary(read_decisions(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

REQUEST_COUNTS_SQL = """
SELECT e.endpoint, COALESCE(c.requests, 0)::BIGINT AS requests
FROM (VALUES ('/score'), ('/metrics')) e(endpoint)
LEFT JOIN (SELECT endpoint, count(DISTINCT id) AS requests FROM request_log
           WHERE (endpoint = '/score' AND status <> 422) OR endpoint = '/metrics' GROUP BY endpoint) c USING (endpoint)
"""

DECISION_COUNTS_SQL = """
SELECT 'true' AS is_fraud, count(*) FILTER (WHERE is_fraud)::BIGINT AS decisions FROM transactions_scored
UNION ALL SELECT 'false', count(*) FILTER (WHERE NOT is_fraud)::BIGINT FROM transactions_scored
"""

LAST_DECISION_SQL = """
SELECT id, ts, CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END AS value FROM transactions_scored ORDER BY ts DESC, id DESC LIMIT 1
"""

_COUNTED = """
    r AS (SELECT DISTINCT ON (id) id, ts, latency_ms / 1000.0 AS sec FROM request_log
          WHERE endpoint = '/score' AND status = 200 AND latency_ms IS NOT NULL)"""

_BOUNDS = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]"
_LABELS = "['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1', '2.5', '5', '7.5', '10']"

LATENCY_HISTOGRAM_SQL = f"""
WITH {_COUNTED},
  b AS (SELECT unnest({_BOUNDS}) AS bound, unnest({_LABELS}) AS le, unnest(range(14)) AS k
        UNION ALL SELECT 'infinity'::DOUBLE, '+Inf', 14)
SELECT '/score' AS endpoint, b.le, (SELECT count(*) FROM r WHERE r.sec <= b.bound)::BIGINT AS cumulative_count,
       (SELECT COALESCE(sum(sec), 0.0) FROM r) AS sum_seconds, (SELECT count(*) FROM r)::BIGINT AS count
FROM b ORDER BY b.k
"""

LATENCY_P95_WINDOWS_SQL = f"""
WITH {_COUNTED},
  m AS (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, ts) AS s FROM r
        UNION SELECT time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL 1 MINUTE FROM r),
  w AS (SELECT m.s, list(r.sec ORDER BY r.sec) AS secs FROM m JOIN r ON r.ts >= m.s AND r.ts < m.s + INTERVAL 2 MINUTE GROUP BY m.s),
  bk AS (SELECT unnest(range(15)) AS k, unnest([0.0] || {_BOUNDS}) AS lo, unnest({_BOUNDS} || [10.0]) AS hi),
  cum AS (SELECT w.s, len(w.secs) AS n, bk.k, bk.lo, bk.hi,
                 len(list_filter(w.secs, lambda x: bk.k = 14 OR x <= bk.hi)) AS c,
                 len(list_filter(w.secs, lambda x: bk.k > 0 AND x <= bk.lo)) AS below
          FROM w, bk),
  pick AS (SELECT s, n, arg_min(struct_pack(k := k, lo := lo, hi := hi, c := c, below := below), k) AS p
           FROM cum WHERE c >= 0.95 * n GROUP BY s, n)
SELECT s AS window_start, s + INTERVAL 2 MINUTE AS window_end, n::BIGINT AS requests,
       1000.0 * CASE WHEN p.k = 14 THEN 10.0 ELSE p.lo + (p.hi - p.lo) * (0.95 * n - p.below) / (p.c - p.below) END AS p95_ms
FROM pick
"""

FRAUD_DECISION_RATE_WINDOWS_SQL = """
WITH f AS (SELECT ts FROM transactions_scored WHERE is_fraud),
  m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS s FROM f UNION SELECT time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL 1 MINUTE FROM f)
SELECT m.s AS window_start, m.s + INTERVAL 2 MINUTE AS window_end, count(*)::BIGINT AS fraud_decisions, count(*) / 120.0 AS rate
FROM m JOIN f ON f.ts >= m.s AND f.ts < m.s + INTERVAL 2 MINUTE GROUP BY m.s
"""

FRAUD_SPIKE_ALERT_SQL = """
WITH f AS (SELECT ts FROM transactions_scored WHERE is_fraud),
  span AS (SELECT time_bucket(INTERVAL 1 MINUTE, min(ts)) + INTERVAL 1 MINUTE AS a,
                  time_bucket(INTERVAL 1 MINUTE, max(ts)) + INTERVAL 2 MINUTE AS b FROM transactions_scored),
  mins AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS m FROM span),
  v AS (SELECT mins.m, (SELECT count(*) FROM f WHERE f.ts >= mins.m - INTERVAL 2 MINUTE AND f.ts < mins.m) / 120.0 AS value FROM mins),
  c AS (SELECT m, value, value > 2.0 AS cond, lag(value > 2.0) OVER (ORDER BY m) AS prev FROM v)
SELECT timezone('UTC', m) AS eval_time, value,
       CASE WHEN NOT cond THEN 'inactive' WHEN COALESCE(prev, false) THEN 'firing' ELSE 'pending' END AS state,
       'critical' AS severity
FROM c
"""

HIGH_LATENCY_ALERT_SQL = f"""
WITH p AS ({LATENCY_P95_WINDOWS_SQL}),
  {_COUNTED.strip()},
  span AS (SELECT time_bucket(INTERVAL 1 MINUTE, min(ts)) + INTERVAL 1 MINUTE AS a,
                  time_bucket(INTERVAL 1 MINUTE, max(ts)) + INTERVAL 2 MINUTE AS b FROM r),
  mins AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS m FROM span),
  v AS (SELECT mins.m, p.p95_ms AS value FROM mins LEFT JOIN p ON p.window_end = mins.m),
  c AS (SELECT m, value, COALESCE(value > 300.0, false) AS cond,
               lag(COALESCE(value > 300.0, false)) OVER (ORDER BY m) AS prev FROM v)
SELECT m AS eval_time, value,
       CASE WHEN NOT cond THEN 'inactive' WHEN COALESCE(prev, false) THEN 'firing' ELSE 'pending' END AS state,
       'warning' AS severity
FROM c
"""

DECIDE_ON_SCORES_SQL = """
SELECT id, score, 0.6::DOUBLE AS threshold, score >= 0.6 AS is_fraud, 'v2' AS model_version,
       (score >= 0.6) <> is_fraud AS changed
FROM transactions_scored
"""

MODEL_VERSION_SUMMARY_SQL = """
SELECT model_version, count(*)::BIGINT AS decisions, count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
       (count(*) FILTER (WHERE is_fraud)) / count(*) AS fraud_share, avg(score) AS mean_score,
       min(threshold) AS min_threshold, max(threshold) AS max_threshold, avg(latency_ms) AS mean_latency_ms
FROM transactions_scored GROUP BY model_version
"""
