"""Row splits and orders: chronological holdout, stratified split, newest rows, card order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.functions.time import epoch_micros, floor_to, ntz_from_micros, ntz_literal
from velocitas.operators.ordering import ordered_running

def chronological_positions(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Zero-based ``position`` by (ts, id) and ``in_holdout`` = position >= floor(n * train_fraction)."""
    run = ordered_running(df, ["ts", "id"])
    cut = F.floor(F.col("_total") * F.lit(train_fraction))
    return run.withColumn("position", F.col("_pos") - 1).withColumn("in_holdout", F.col("position") >= cut).drop(
        "_pos", "_total"
    )


def row_at(df: DataFrame, k: int) -> tuple | None:
    """The (ts, id) of the row at zero-based position ``k`` in (ts, id) order, or None past the end.

    Rows are counted per hour; only the hour holding position ``k`` is ranked,
    with the distributed order, so the table is never sorted as a whole.
    """
    if k < 0:
        return None
    hour = floor_to(epoch_micros("ts"), 3600)
    per_hour = sorted(df.groupBy(hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).collect(), key=lambda r: r["_h"])
    before = 0
    for row in per_hour:
        if before + row["_n"] > k:
            start = ntz_from_micros(F.lit(row["_h"]))
            end = ntz_from_micros(F.lit(row["_h"] + 3600 * 1_000_000))
            in_hour = df.select("ts", "id").filter((F.col("ts") >= start) & (F.col("ts") < end))
            hit = ordered_running(in_hour, ["ts", "id"]).filter(F.col("_pos") == k - before + 1).first()
            return (hit["ts"], hit["id"])
        before += row["_n"]
    return None


def holdout_start(df: DataFrame, train_fraction: float = 0.8) -> tuple | None:
    """The (ts, id) of the first holdout row, or None when the holdout is empty."""
    n = df.count()
    return row_at(df, int(n * train_fraction)) if n else None


def chronological_holdout(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Rows from zero-based position floor(n * train_fraction) on, in (ts, id) order."""
    start = holdout_start(df, train_fraction)
    if start is None:
        return df.limit(0)
    ts, rid = start
    return df.filter(at_or_after((ts, rid)))


def split_hash(seed: int, col: str = "id") -> Column:
    """A seeded 64-bit hash of ``col``: a fixed pseudo-random order that ignores storage order."""
    return F.xxhash64(F.lit(seed), F.col(col))


def stratified_split(
    df: DataFrame,
    *,
    label: str = "label",
    fractions: tuple[float, float, float] = (0.8, 0.1, 0.1),
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') with exact per-class sizes.

    Within each label value with c rows, rows are ranked by a seeded hash of
    ``id``; the first round(c * validation) go to validation, the next
    round(c * (validation + test)) - round(c * validation) to test, the rest to
    train.  A rerun on the same rows gives the same split.
    """
    _, val_f, test_f = fractions
    ranked = ordered_running(
        df.withColumn("_h", split_hash(seed)), [label, "_h", "id"], segment=[label], few_segments=True
    )
    r = F.col("_seg_pos") - 1
    c = F.col("_seg_n").cast("double")
    n_val = F.floor(c * F.lit(val_f) + F.lit(0.5))
    n_vt = F.floor(c * F.lit(val_f + test_f) + F.lit(0.5))
    split = F.when(r < n_val, F.lit("validation")).when(r < n_vt, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_pos", "_total", "_seg_pos", "_seg_n")


def newest(df: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` rows by (ts desc, id desc) with ``recency_rank`` 1 for the newest.

    Rows are counted per hour (one small aggregate row per hour), the hour in
    which the newest ``n`` rows begin is found from those counts, and only
    rows from that hour on - a filter that reaches the scan - are ranked with
    the distributed order.  No task ever holds more than its share of them.
    """
    if n <= 0:
        return df.limit(0).withColumn("recency_rank", F.lit(0).cast("long"))
    hour = floor_to(epoch_micros("ts"), 3600)
    per_hour = df.groupBy(hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).collect()
    seen, cut = 0, None
    for row in sorted(per_hour, key=lambda r: r["_h"], reverse=True):
        seen += row["_n"]
        cut = row["_h"]
        if seen >= n:
            break
    candidates = df if cut is None else df.filter(F.col("ts") >= ntz_from_micros(F.lit(cut)))
    run = ordered_running(candidates, [F.col("ts").desc(), F.col("id").desc()])
    return run.filter(F.col("_pos") <= n).withColumnRenamed("_pos", "recency_rank").drop("_total")


def newest_cut(df: DataFrame, n: int) -> tuple | None:
    """The (ts, id) of the n-th newest row, or None when n is 0 or the table has fewer rows.

    Rows at or after the cut in (ts, id) order are the newest n; the rest are
    older.  Only the narrow (ts, id) projection is ranked and one row returns.
    """
    if n <= 0:
        return None
    row = newest(df.select("ts", "id"), n).filter(F.col("recency_rank") == n).select("ts", "id").first()
    total_is_small = row is None
    return None if total_is_small else (row["ts"], row["id"])


def at_or_after(cut: tuple) -> Column:
    """Rows at or after ``cut`` = (ts, id) in (ts, id) order."""
    ts, rid = cut
    at = ntz_literal(ts)
    return (F.col("ts") > at) | ((F.col("ts") == at) & (F.col("id") >= F.lit(rid)))


def card_order(df: DataFrame) -> DataFrame:
    """``pos`` over (card_id, ts, id) for the whole table and ``card_pos`` within the card."""
    run = ordered_running(df, ["card_id", "ts", "id"], segment=["card_id"])
    return run.withColumnRenamed("_pos", "pos").withColumnRenamed("_seg_pos", "card_pos").drop("_total", "_seg_n")
