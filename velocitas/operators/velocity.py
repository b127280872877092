"""Per-card velocity features over trailing time windows.

Every transaction gets, from the rows of its own card:

* ``time_since_prev_tx`` - seconds since the previous row in card order,
* ``tx_count_1h`` / ``tx_count_24h`` - rows in the trailing hour / day,
* ``amount_sum_1h`` / ``amount_sum_24h`` - their amounts,
* ``amount_avg_7d`` - the mean amount over the trailing 168 hours, and
* ``amount_vs_avg_7d`` - the amount divided by that mean (plus a small epsilon).

Card order sorts a card's rows by ``ts`` then ``id``.  The window of width ``w``
of a row holds the rows of its card that come no later in card order and have
``ts > row.ts - w``: a row exactly ``w`` older is out, a tied row later in card
order is out, the row itself is in.  A plain ``RANGE`` frame gets both edges
wrong, and Spark re-aggregates a sliding frame for every row, which is
quadratic for a busy card.

The windows are computed instead as a sweep line.  Each transaction *enters*
the windows at its own time and *leaves* the window of width ``w`` at
``ts + w``; leaving events sort before transactions at the same instant.  A
running sum of entries minus exits, evaluated at a transaction, is exactly the
content of its window.  Running sums are linear, and amounts are summed as
decimals so that long runs of additions and subtractions stay exact.

To keep a very busy card from landing in one task, the sweep is partitioned by
``(card_id, time bucket)``.  Each bucket starts from the totals of the card's
earlier buckets, which come from a small per-bucket aggregate (one row per card
and bucket) and a running sum over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocitas.columns import DAY, FIRST_GAP, GAP_CAP, HOUR, RATIO_EPSILON, WEEK
from velocitas.functions.time import MICROS, epoch_micros

# Event kinds of the sweep.  Exits sort before a transaction at the same instant.
_EXIT_1H, _EXIT_24H, _EXIT_7D, _ENTER = 0, 1, 2, 9

# Exact decimal type for running sums of amounts.
_MONEY = "decimal(30,10)"

_COUNTERS = ["c1", "c24", "n7"]
_SUMS = ["s1", "s24", "s7"]


def _increments(kind: Column, amount: Column) -> dict[str, Column]:
    """Change of each running counter caused by one event."""
    enter = kind == _ENTER
    has_amount = amount.isNotNull()
    amt = F.coalesce(amount, F.lit(0).cast(_MONEY))

    def step(exit_kind: int, value: Column, zero: Column) -> Column:
        return F.when(enter, value).when(kind == exit_kind, -value).otherwise(zero)

    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    present = F.when(has_amount, one).otherwise(zero)
    money_zero = F.lit(0).cast(_MONEY)
    return {
        "c1": step(_EXIT_1H, one, zero),
        "c24": step(_EXIT_24H, one, zero),
        "n7": step(_EXIT_7D, present, zero),
        "s1": step(_EXIT_1H, amt, money_zero),
        "s24": step(_EXIT_24H, amt, money_zero),
        "s7": step(_EXIT_7D, amt, money_zero),
    }


def velocity_features(
    tx: DataFrame,
    *,
    first_gap: float = FIRST_GAP,
    gap_cap: float | None = GAP_CAP,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Add the velocity features to every row of ``tx``.

    ``tx`` needs ``id``, ``ts`` (TIMESTAMP_NTZ), ``card_id`` and ``amount``;
    other columns are carried through unchanged.  ``first_gap`` is the gap of a
    card's first row and ``gap_cap`` the upper clip of gaps (``None`` for no
    cap).  ``bucket_seconds`` sets the time slices a card's sweep is cut into.
    """
    carried = tx.columns
    base = tx.withColumns(
        {
            "_us": epoch_micros("ts"),
            "_amt": F.when(~F.isnan("amount"), F.col("amount")).cast(_MONEY),
            "_kind": F.lit(_ENTER),
        }
    )
    exits = base.select(
        "card_id",
        "_amt",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kind"), (F.col("_us") + F.lit(w * MICROS)).alias("us"))
                    for k, w in ((_EXIT_1H, HOUR), (_EXIT_24H, DAY), (_EXIT_7D, WEEK))
                ]
            )
        ).alias("_e"),
    ).select("card_id", "_amt", F.col("_e.kind").alias("_kind"), F.col("_e.us").alias("_us"))

    bucket_us = bucket_seconds * MICROS
    events = (
        base.unionByName(exits, allowMissingColumns=True)
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)).cast("long"))
        .withColumns(_increments(F.col("_kind"), F.col("_amt")))
    )

    # Totals of each earlier bucket of the card: the starting state of a bucket.
    per_bucket = events.groupBy("card_id", "_bucket").agg(
        *[F.sum(c).alias(c) for c in _COUNTERS + _SUMS],
        F.max(F.when(F.col("_kind") == _ENTER, F.col("_us"))).alias("_last"),
    )
    earlier = Window.partitionBy("card_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select(
        "card_id",
        "_bucket",
        *[F.sum(c).over(earlier).alias(f"_o_{c}") for c in _COUNTERS + _SUMS],
        F.max("_last").over(earlier).alias("_o_prev"),
        "_last",
    )
    # Buckets that transactions only leave are in the later totals, but have no row to give.
    starts = starts.filter(F.col("_last").isNotNull()).drop("_last")

    sweep = Window.partitionBy("card_id", "_bucket").orderBy("_us", "_kind", "id")
    upto = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = sweep.rowsBetween(Window.unboundedPreceding, -1)
    swept = (
        events.join(starts, ["card_id", "_bucket"])
        .withColumns({f"_r_{c}": F.sum(c).over(upto) for c in _COUNTERS + _SUMS})
        .withColumn("_r_prev", F.max(F.when(F.col("_kind") == _ENTER, F.col("_us"))).over(before))
        .filter(F.col("_kind") == _ENTER)
    )

    def total(c: str) -> Column:
        return F.col(f"_r_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0))

    prev = F.greatest(F.col("_r_prev"), F.col("_o_prev"))
    gap = F.coalesce((F.col("_us") - prev) / F.lit(float(MICROS)), F.lit(float(first_gap)))
    gap = F.greatest(gap, F.lit(0.0))
    if gap_cap is not None:
        gap = F.least(gap, F.lit(float(gap_cap)))

    n7 = total("n7")
    avg7 = F.when(n7 > 0, total("s7").cast("double") / n7.cast("double"))
    divisor = avg7 + F.lit(RATIO_EPSILON)
    ratio = F.when(divisor == 0, F.lit(0.0)).otherwise(F.col("amount") / divisor)
    ratio = F.coalesce(F.when(~F.isnan(ratio), ratio), F.lit(0.0))

    return swept.select(
        *carried,
        gap.alias("time_since_prev_tx"),
        total("c1").cast("double").alias("tx_count_1h"),
        total("c24").cast("double").alias("tx_count_24h"),
        F.coalesce(total("s1").cast("double"), F.lit(0.0)).alias("amount_sum_1h"),
        F.coalesce(total("s24").cast("double"), F.lit(0.0)).alias("amount_sum_24h"),
        avg7.alias("amount_avg_7d"),
        ratio.alias("amount_vs_avg_7d"),
    )


# No feature reaches further: longer gaps are all given as the cap, and windows are shorter.
REACH_SECONDS = int(GAP_CAP) + 1


def near_in_time(tx: DataFrame, targets: DataFrame, *, before: int = 1, after: int = 0) -> DataFrame:
    """The rows of ``tx`` whose card has a target nearby: all that the targets' features depend on, and some more.

    Time is cut into slices of ``REACH_SECONDS``.  A row stays if a target of
    its card lies in its own slice, in one of the ``before`` slices after it, or
    in one of the ``after`` slices before it.  So ``before=1`` keeps what the
    targets look back on, and ``after=1`` also the rows that look back on them.
    """
    slice_of = F.floor(epoch_micros("ts") / F.lit(REACH_SECONDS * MICROS)).cast("long")
    touched = targets.select("card_id", F.explode(F.sequence(slice_of - before, slice_of + after)).alias("_slice")).distinct()
    return tx.withColumn("_slice", slice_of).join(touched, ["card_id", "_slice"], "left_semi").select(*tx.columns)
