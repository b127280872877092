"""Evaluation of fraud scores against labels: confusion counts, costs, ROC-AUC,
average precision and classification reports.

The operators take a DataFrame with an int label column (1 fraud, 0
legitimate; other values are ignored) and a double score column, and reduce
it with aggregates only: the threshold sweep groups rows by how many grid
thresholds they meet (at most 100 groups), and the ranking measures run over
distinct scores with :func:`ordered_running` rather than in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocitas.columns import COST_FN, COST_FP, GRID_SIZE
from velocitas.operators.ordering import ordered_running

LOG_LOSS_EPS = 1e-15


def grid_threshold(i: Column) -> Column:
    """Grid threshold ``0.01 + 0.01 * i`` in double arithmetic."""
    return F.lit(0.01) + F.lit(0.01) * i.cast("double")


def _binary(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.col(label).isin(0, 1))


def confusion_counts(df: DataFrame, threshold: float = 0.5, *, label: str = "y", score: str = "s") -> DataFrame:
    """One row: threshold, tn, fp, fn, tp with flagged meaning ``score >= threshold``."""
    flagged = F.col(score) >= F.lit(float(threshold))
    pos = F.col(label) == 1
    neg = F.col(label) == 0
    return df.agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count_if(neg & ~flagged).alias("tn"),
        F.count_if(neg & flagged).alias("fp"),
        F.count_if(pos & ~flagged).alias("fn"),
        F.count_if(pos & flagged).alias("tp"),
    )


def decision_cost(counts: DataFrame, cost_fp: float = COST_FP, cost_fn: float = COST_FN) -> DataFrame:
    """Add ``cost = fp * cost_fp + fn * cost_fn`` to confusion counts."""
    return counts.withColumn(
        "cost", F.col("fp").cast("double") * F.lit(float(cost_fp)) + F.col("fn").cast("double") * F.lit(float(cost_fn))
    )


def grid_steps_met(score: Column, grid_size: int = GRID_SIZE) -> Column:
    """How many grid thresholds ``0.01 + 0.01 i`` (i = 0..grid_size-1) a score meets.

    Estimated by arithmetic, then corrected against the exact double grid
    values on both sides so that scores equal to a grid value land right.
    """
    k = F.floor((score - F.lit(0.01)) / F.lit(0.01)).cast("int") + F.lit(1)
    k = F.least(F.greatest(k, F.lit(0)), F.lit(grid_size))
    k = F.when((k < grid_size) & (score >= grid_threshold(k)), k + 1).otherwise(k)
    k = F.when((k > 0) & (score < grid_threshold(k - 1)), k - 1).otherwise(k)
    return F.when(score.isNull() | F.isnan(score), F.lit(0)).otherwise(k)


def threshold_sweep(
    df: DataFrame,
    *,
    label: str = "y",
    score: str = "s",
    grid_size: int = GRID_SIZE,
    cost_fp: float = COST_FP,
    cost_fn: float = COST_FN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Confusion counts and cost at each grid threshold, from one scan of ``df``.

    Rows are reduced to counts per (label, grid steps met); a row is flagged at
    grid point ``i`` exactly when it meets more than ``i`` steps, so the counts
    at every threshold are suffix sums over at most ``grid_size + 1`` groups.
    """
    keys = list(by)
    part = Window.partitionBy(*keys)
    steps = (
        _binary(df, label)
        .withColumn("_k", grid_steps_met(F.col(score), grid_size))
        .groupBy(*keys, "_k")
        .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    )
    at_or_above = Window.partitionBy(*keys).orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    suffix = steps.select(
        *keys,
        (F.col("_k") - 1).alias("grid_index"),
        F.sum("_p").over(at_or_above).alias("tp"),
        F.sum("_n").over(at_or_above).alias("fp"),
        F.sum("_p").over(part).alias("_P"),
        F.sum("_n").over(part).alias("_N"),
    )
    # Every grid point i, plus i = -1 for rows that meet no threshold.
    indices = F.explode(F.sequence(F.lit(-1), F.lit(grid_size - 1))).alias("grid_index")
    if keys:
        points = steps.select(*keys).distinct().select(*keys, indices)
    else:
        points = df.sparkSession.range(1).select(indices)
    # Flagged at point i = rows meeting more than i steps = the suffix sum of the
    # nearest group at or above k = i + 1.
    ahead = Window.partitionBy(*keys).orderBy("grid_index").rowsBetween(0, Window.unboundedFollowing)
    out = (
        points.join(suffix, [*keys, "grid_index"], "left")
        .select(
            *keys,
            "grid_index",
            F.coalesce(F.first("tp", ignorenulls=True).over(ahead), F.lit(0)).cast("long").alias("tp"),
            F.coalesce(F.first("fp", ignorenulls=True).over(ahead), F.lit(0)).cast("long").alias("fp"),
            F.coalesce(F.max("_P").over(part), F.lit(0)).cast("long").alias("_P"),
            F.coalesce(F.max("_N").over(part), F.lit(0)).cast("long").alias("_N"),
        )
        .filter(F.col("grid_index") >= 0)
        .select(
            *keys,
            F.col("grid_index").cast("int").alias("grid_index"),
            grid_threshold(F.col("grid_index")).alias("threshold"),
            (F.col("_N") - F.col("fp")).alias("tn"),
            "fp",
            (F.col("_P") - F.col("tp")).alias("fn"),
            "tp",
        )
    )
    return decision_cost(out, cost_fp, cost_fn)


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The lowest-cost grid row; the lowest threshold wins ties."""
    return sweep.orderBy("cost", "threshold").limit(1).select(
        F.col("threshold").alias("best_threshold"),
        F.col("cost").alias("best_cost"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def _score_groups(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    return (
        _binary(df, label)
        .filter(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(*by, score)
        .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    )


def roc_auc(df: DataFrame, *, label: str = "y", score: str = "s", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC-AUC: the share of positive-negative pairs ranked right, ties counting half.

    Per distinct score with ``p`` positives and ``n`` negatives, and ``N<`` the
    negatives with a lower score, AUC = sum(p * (N< + n / 2)) / (P * N).
    One row per ``by`` group with ``n_pos``, ``n_neg`` and ``roc_auc``.
    """
    keys = list(by)
    groups = _score_groups(df, label, score, keys)
    run = ordered_running(groups, [*keys, score], sums=["_n"], segment=keys)
    out = run.groupBy(*keys).agg(
        F.sum("_p").alias("n_pos"),
        F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_cum__n") - F.col("_n") / 2.0)).alias("_u"),
    )
    return out.select(
        *keys,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("roc_auc"),
    )


def average_precision(df: DataFrame, *, label: str = "y", score: str = "s", by: Sequence[str] = ()) -> DataFrame:
    """Step-wise average precision: sum over distinct scores (high to low) of p * precision / P."""
    keys = list(by)
    groups = _score_groups(df, label, score, keys).withColumn("_c", F.col("_p") + F.col("_n"))
    run = ordered_running(groups, [*keys, F.col(score).desc()], sums=["_p", "_c"], segment=keys)
    out = run.groupBy(*keys).agg(
        F.sum("_p").alias("n_pos"),
        F.sum(F.col("_p").cast("double") * F.col("_cum__p") / F.col("_cum__c")).alias("_ap"),
    )
    return out.select(*keys, "n_pos", F.when(F.col("n_pos") > 0, F.col("_ap") / F.col("n_pos")).alias("average_precision"))


def roc_auc_binned(df: DataFrame, *, label: str = "y", score: str = "s", bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Approximate ROC-AUC from at most ``bins`` equal-mass score bins.

    Bin edges are approximate quantiles of the scores (a bounded sketch), so
    each bin holds about 1/bins of the rows and pairs inside one bin, the only
    ones counted as ties, are a small share of all pairs.  The result is null
    when either class is empty.
    """
    rows = _binary(df, label).filter(F.col(score).isNotNull() & ~F.isnan(score))
    edges = sorted(set(rows.approxQuantile(score, [i / bins for i in range(1, bins)], relative_error)))
    splits = [float("-inf"), *[float(e) for e in edges or [0.0]], float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=score, outputCol="_b")
    binned = bucketizer.transform(rows).groupBy("_b").agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    scored = binned.withColumn("_below", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    out = scored.agg(
        F.sum("_p").alias("n_pos"),
        F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_below") + F.col("_n") / 2.0)).alias("_u"),
    )
    return out.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("roc_auc"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.

    Built from one row of confusion counts; any 0/0 gives 0.
    """
    c = counts.select(
        F.col("tn").cast("long").alias("tn"), F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"), F.col("tp").cast("long").alias("tp"),
    )
    p1 = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = _safe_div(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = _safe_div(F.col("tn"), F.col("tn") + F.col("fp"))
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"),
        (F.col("tn") + F.col("tp")).alias("ok"),
    )
    m = m.withColumns({
        "f0": _safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        "f1": _safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
        "n": F.col("s0") + F.col("s1"),
    })

    def w(a: str, b: str) -> Column:
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def entry(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("accuracy", none, none, _safe_div(F.col("ok"), F.col("n")), F.col("n")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        entry("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return m.select(F.inline(rows)).select("class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def log_loss(p: Column, y: Column) -> Column:
    """Per-row log loss with the probability clipped to [1e-15, 1 - 1e-15]."""
    q = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return -(y.cast("double") * F.log(q) + (1 - y.cast("double")) * F.log(1 - q))


def quality_by_side(df: DataFrame, threshold: float, *, side: str = "side", label: str = "y", score: str = "s") -> DataFrame:
    """Per side: rows, positives, ROC-AUC, class-1 precision/recall/F1 at ``threshold`` and log loss."""
    rows = _binary(df, label)
    flagged = F.col(score) >= F.lit(float(threshold))
    base = rows.groupBy(side).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if((F.col(label) == 1) & flagged).alias("_tp"),
        F.count_if((F.col(label) == 0) & flagged).alias("_fp"),
        F.count_if((F.col(label) == 1) & ~flagged).alias("_fn"),
        F.avg(log_loss(F.col(score), F.col(label))).alias("log_loss"),
    )
    precision = _safe_div(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _safe_div(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    auc = roc_auc(rows, label=label, score=score, by=[side]).select(side, "roc_auc")
    return (
        base.join(auc, side, "left")
        .withColumns({"precision": precision, "recall": recall})
        .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .select(side, "n_rows", "n_pos", "roc_auc", "precision", "recall", "f1", "log_loss")
    )
