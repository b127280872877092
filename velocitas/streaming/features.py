"""The feature table, kept up to date while transactions arrive.

Each micro-batch first joins the stored history.  Then the features of its rows
are computed, together with those of later rows whose gap or windows they
enter: a row that arrives late corrects them.  Only the affected cards and days
are read.  Both tables are written batch by batch into folders of their own, so
a batch that is repeated after a failure replaces its first attempt, and the
newest row of each transaction counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA, TRANSACTION_COLUMNS
from velocitas.functions.time import ntz_literal
from velocitas.operators.features import build_features
from velocitas.operators.velocity import REACH_SECONDS, near_in_time
from velocitas.session import run_dir
from velocitas.streaming.io import latest_by_key, read_batches, run_until_done, stream_table, write_batch

HISTORY_SCHEMA = f"id bigint, ts timestamp_ntz, card_id string, amount double, {', '.join(f'{c} double' for c in COMPONENTS)}, label int"


def corrected_features(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """Feature rows of ``arrived`` and of all rows whose features they may change.

    ``history`` holds every transaction so far, those that arrived included.
    """
    span = arrived.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    if span["first"] is None:
        return build_features(arrived)
    # Two slices back and ahead of the arrivals; the bounds reach the scan.
    reach = dt.timedelta(seconds=2 * REACH_SECONDS)
    nearby = history.filter((F.col("ts") >= ntz_literal(span["first"] - reach)) & (F.col("ts") <= ntz_literal(span["last"] + reach)))
    features = build_features(near_in_time(nearby, arrived, before=1, after=1))
    return near_in_time(features, arrived, before=0, after=1)


def feature_table_by_card_history(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One feature row per transaction, from the transaction table read as a stream.

    However the rows arrive, the result equals that of a batch build over all
    of them.  ``work_dir`` holds the stream's progress, history and features; a
    later call with the same folder goes on from there.
    """
    work = work_dir or run_dir(spark, "feature-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*TRANSACTION_COLUMNS), f"{work}/history", batch_id)
        history = read_batches(spark, f"{work}/history", HISTORY_SCHEMA)
        arrived = history.filter(F.col("batch_id") == batch_id).drop("batch_id")
        known = history.filter(F.col("batch_id") <= batch_id).drop("batch_id")
        write_batch(corrected_features(known, arrived), f"{work}/features", batch_id)

    run_until_done(stream_table(spark, tables_dir, "transactions_raw", max_files_per_trigger), f"{work}/checkpoint", handle)
    return latest_by_key(read_batches(spark, f"{work}/features", FEATURE_TABLE_SCHEMA), ["id"]).select(*FEATURE_TABLE_COLUMNS)
