"""Positions and running sums over a total order of a whole table.

A window ``ORDER BY`` without ``PARTITION BY`` runs in a single task.  Here
the table is range-partitioned on the order, every row gets its index inside
its partition (and running sums inside it), the result is checkpointed so
every later read sees the same partitions, and per-partition totals - one row
per partition - are turned into offsets and broadcast back.  A hot key cannot
overload one task because the range partitioner splits on the full compound
order, which must end in a unique column.

With ``segment`` columns (which must lead the order), positions and sums also
restart at each segment: the offset of a segment is read off its first row,
found per (segment, range partition) so a hot segment is never gathered.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocitas.session import shared_dir

# Ship this module's functions with the tasks that run them, so Python
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_sums(sum_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = {c: 0 for c in sum_cols}
        index = 0
        for pdf in batches:
            n = len(pdf)
            pdf["_local"] = np.arange(index, index + n, dtype="int64")
            index += n
            for c in sum_cols:
                values = pdf[c].fillna(0).to_numpy()
                cum = np.cumsum(values) + carry[c]
                if n:
                    carry[c] = cum[-1]
                pdf[f"_cum_{c}"] = cum
            yield pdf

    return run


def ordered_running(
    df: DataFrame,
    order: Sequence[str | Column],
    *,
    sums: Sequence[str] = (),
    segment: Sequence[str] = (),
    few_segments: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order``) and ``_cum_<c>`` (inclusive running sums).

    ``order`` must be a total order (end in a unique column).  With
    ``segment``, which must be a prefix of ``order``, the result also has
    ``_seg_pos`` (position inside the segment), ``_seg_n`` (segment size) and
    the running sums restart per segment.  ``_total`` is the row count.
    ``few_segments`` says that there are so few segments that their starts can
    be broadcast, which spares the rows a shuffle.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sum_cols = list(sums)
    # Without a fixed number, Spark merges neighbouring ranges that are small.
    ranged = (
        df.repartitionByRange(*([num_partitions] if num_partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    if sum_cols:
        schema = T.StructType(
            list(ranged.schema.fields)
            + [T.StructField("_local", T.LongType())]
            + [
                T.StructField(f"_cum_{c}", T.LongType() if isinstance(ranged.schema[c].dataType, (T.LongType, T.IntegerType)) else T.DoubleType())
                for c in sum_cols
            ]
        )
        tagged = ranged.mapInPandas(_local_sums(sum_cols), schema)
    else:
        tagged = ranged.withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
        )
    tagged = tagged.checkpoint(eager=True)

    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        F.sum("_n").over(every).alias("_total"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_o_n") + F.col("_local") + 1)
    out = out.withColumns({f"_cum_{c}": F.col(f"_o_{c}") + F.col(f"_cum_{c}") for c in sum_cols})
    out = out.drop("_local", "_o_n", *[f"_o_{c}" for c in sum_cols])
    if segment:
        # Segment starts are found per (segment, range partition): a segment
        # holding a third of all rows is spread over many range partitions,
        # so neither this aggregate nor the join back meets it in one task.
        seg = list(segment)
        pieces = out.groupBy(*seg, "_part").agg(
            F.min("_pos").alias("_p_first"),
            F.count(F.lit(1)).alias("_p_n"),
            *[
                F.min_by(F.col(f"_cum_{c}") - F.coalesce(F.col(c), F.lit(0)), F.col("_pos")).alias(f"_p_{c}")
                for c in sum_cols
            ],
        )
        whole = Window.partitionBy(*seg)
        starts = pieces.select(
            *seg,
            "_part",
            F.min("_p_first").over(whole).alias("_seg_first"),
            F.sum("_p_n").over(whole).alias("_seg_n"),
            *[F.min_by(f"_p_{c}", "_p_first").over(whole).alias(f"_b_{c}") for c in sum_cols],
        )
        out = (
            out.join(F.broadcast(starts) if few_segments else starts, [*seg, "_part"])
            .withColumn("_seg_pos", F.col("_pos") - F.col("_seg_first") + 1)
            .withColumns({f"_cum_{c}": F.col(f"_cum_{c}") - F.col(f"_b_{c}") for c in sum_cols})
            .drop("_seg_first", *[f"_b_{c}" for c in sum_cols])
        )
    return out.drop("_part")
