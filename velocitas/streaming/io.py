"""Stream sources and idempotent, batch-numbered sinks."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocitas.sources.releases import read_if_written
from velocitas.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its Parquet files.

    A table stored as a folder is streamed from that folder; a table stored as
    a single ``<name>.parquet`` file is streamed from the tables folder with a
    file-name filter.  The schema is taken from the stored table.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = "://" not in path or path.startswith("file:")
    if local and not os.path.isdir(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` (empty when nothing was written yet)."""
    schema = f"{schema}, batch_id bigint"
    rows = read_if_written(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if rows is None else rows


def latest_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep, per key, the row of the latest batch: an upsert of batch-numbered rows."""
    newest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def run_until_done(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
