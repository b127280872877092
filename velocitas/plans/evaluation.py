"""Evaluation and threshold jobs on stand-in scores.

The stand-in score ``|amount| / (|amount| + 100)`` replaces the model where a
job is about the evaluation machinery itself; every transaction counts, with
an unknown label taken as legitimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COST_FN, COST_FP
from velocitas.functions.scores import standin_scored
from velocitas.operators import evaluation as E
from velocitas.operators.splits import chronological_holdout
from velocitas.session import artifact_dir
from velocitas.sources.policy import policy_row, read_policy, write_policy
from velocitas.sources.tables import read_transactions


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standin_scored(read_transactions(spark, tables_dir)).select("y", "s")


def confusion_counts(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp of the stand-in scores at one threshold."""
    return E.confusion_counts(_scored(spark, tables_dir), threshold)


def decision_cost(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5, cost_fp: float = COST_FP, cost_fn: float = COST_FN
) -> DataFrame:
    """Cost of the stand-in decisions at one threshold: a flat price per false alarm and missed fraud."""
    counts = E.confusion_counts(_scored(spark, tables_dir), threshold)
    return E.decision_cost(counts, cost_fp, cost_fn).select("threshold", "fp", "fn", "cost")


def threshold_cost_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and cost at each of the 99 grid thresholds."""
    return E.threshold_sweep(_scored(spark, tables_dir))


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-cost grid threshold, lowest threshold winning ties."""
    return E.best_threshold(E.threshold_sweep(_scored(spark, tables_dir)))


def policy_path(spark: SparkSession, tables_dir: str, name: str = "policy") -> str:
    return artifact_dir(spark, name, tables_dir)


def threshold_policy_standin(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cost_fp: float = COST_FP,
    cost_fn: float = COST_FN,
) -> DataFrame:
    """Tune the threshold on the newest fifth of transactions with stand-in scores and store it."""
    holdout = chronological_holdout(standin_scored(read_transactions(spark, tables_dir)))
    sweep = E.threshold_sweep(holdout.select("y", "s"), cost_fp=cost_fp, cost_fn=cost_fn)
    policy = policy_row(E.best_threshold(sweep), cost_fp, cost_fn)
    path = output or policy_path(spark, tables_dir, "standin-policy")
    write_policy(policy, path)
    return read_policy(spark, path)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of the stand-in scores."""
    out = E.roc_auc(_scored(spark, tables_dir))
    return out.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        "roc_auc",
    )


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision of the stand-in scores."""
    out = E.average_precision(_scored(spark, tables_dir))
    return out.select(F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"), "average_precision")


def classification_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in decisions."""
    return E.classification_report(E.confusion_counts(_scored(spark, tables_dir), threshold))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC from at most 1000 equal-mass score bins."""
    return E.roc_auc_binned(_scored(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_SCORED = """
    d AS (SELECT COALESCE(label, 0) AS y, abs(amount) / (abs(amount) + 100) AS s, ts, id FROM transactions_raw)"""

CONFUSION_COUNTS_SQL = f"""
WITH {_SCORED}
SELECT 0.5::DOUBLE AS threshold,
       count(*) FILTER (WHERE y = 0 AND s < 0.5)::BIGINT AS tn,
       count(*) FILTER (WHERE y = 0 AND s >= 0.5)::BIGINT AS fp,
       count(*) FILTER (WHERE y = 1 AND s < 0.5)::BIGINT AS fn,
       count(*) FILTER (WHERE y = 1 AND s >= 0.5)::BIGINT AS tp
FROM d
"""

DECISION_COST_SQL = f"""
WITH {_SCORED}, c AS (
  SELECT count(*) FILTER (WHERE y = 0 AND s >= 0.5)::BIGINT AS fp,
         count(*) FILTER (WHERE y = 1 AND s < 0.5)::BIGINT AS fn FROM d)
SELECT 0.5::DOUBLE AS threshold, fp, fn, (fp * 5.0 + fn * 200.0)::DOUBLE AS cost FROM c
"""

_GRID_SWEEP = """
    g AS (SELECT i::INTEGER AS grid_index, 0.01::DOUBLE + 0.01::DOUBLE * i::DOUBLE AS threshold FROM range(99) r(i)),
    sw AS (SELECT g.grid_index, g.threshold,
              count(*) FILTER (WHERE d.y = 0 AND d.s < g.threshold)::BIGINT AS tn,
              count(*) FILTER (WHERE d.y = 0 AND d.s >= g.threshold)::BIGINT AS fp,
              count(*) FILTER (WHERE d.y = 1 AND d.s < g.threshold)::BIGINT AS fn,
              count(*) FILTER (WHERE d.y = 1 AND d.s >= g.threshold)::BIGINT AS tp
           FROM g LEFT JOIN d ON TRUE GROUP BY g.grid_index, g.threshold),
    sc AS (SELECT *, (5.0 * fp + 200.0 * fn)::DOUBLE AS cost FROM sw)"""

THRESHOLD_COST_SWEEP_SQL = f"WITH {_SCORED}, {_GRID_SWEEP}\nSELECT * FROM sc"

BEST_THRESHOLD_SQL = f"""
WITH {_SCORED}, {_GRID_SWEEP}
SELECT threshold AS best_threshold, cost AS best_cost, tn, fp, fn, tp FROM sc ORDER BY cost, threshold LIMIT 1
"""

THRESHOLD_POLICY_STANDIN_SQL = f"""
WITH d0 AS (SELECT COALESCE(label, 0) AS y, abs(amount) / (abs(amount) + 100) AS s,
                   row_number() OVER (ORDER BY ts, id) - 1 AS pos, count(*) OVER () AS n FROM transactions_raw),
     d AS (SELECT y, s FROM d0 WHERE pos >= floor(n * 0.8)), {_GRID_SWEEP}
SELECT threshold AS best_threshold, cost AS best_cost,
       {{'tn': tn, 'fp': fp, 'fn': fn, 'tp': tp}} AS confusion_at_best, 5.0::DOUBLE AS cost_fp, 200.0::DOUBLE AS cost_fn
FROM sc ORDER BY cost, threshold LIMIT 1
"""

ROC_AUC_SQL = f"""
WITH {_SCORED}, b AS (SELECT y, s FROM d WHERE y IN (0, 1)),
     r AS (SELECT y, rank() OVER (ORDER BY s) AS lo, count(*) OVER (PARTITION BY s) AS ties FROM b),
     t AS (SELECT sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg,
                  sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum FROM r)
SELECT COALESCE(n_pos, 0) AS n_pos, COALESCE(n_neg, 0) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM t
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED}, b AS (SELECT y, s FROM d WHERE y IN (0, 1)),
     a AS (SELECT y, sum(y) OVER (ORDER BY s DESC) AS tp_at, count(*) OVER (ORDER BY s DESC) AS k_at FROM b)
SELECT COALESCE(sum(y), 0)::BIGINT AS n_pos,
       CASE WHEN sum(y) > 0 THEN sum(CASE WHEN y = 1 THEN tp_at / k_at END) / sum(y) END AS average_precision
FROM a
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED},
  c AS (SELECT count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
               count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp FROM d),
  m AS (SELECT *,
          CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
          CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
          tn + fp AS s0, tp + fn AS s1, tn + fp + tp + fn AS n FROM c),
  f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                  CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM f
"""
