"""The feature table: Parquet by day of ``ts``, replaced as a whole or for single days.

Nothing is overwritten: each write goes to a new folder, and a release says
which folder holds the table and which hold days that were refreshed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA
from velocitas.sources.releases import current, new_folder, publish

_SCHEMA = f"{FEATURE_TABLE_SCHEMA}, day date"
_WHOLE, _VERSION, _DAY = "whole", "data version", "day "


def write_by_day(features: DataFrame, path: str) -> None:
    """Write feature rows to a new folder, partitioned by day."""
    out = features.select(*FEATURE_TABLE_COLUMNS).withColumn("day", F.to_date("ts"))
    # Each task writes whole days instead of a file per day, and a busy day
    # still spans many tasks.  Unlike a range partitioning, this needs no sample
    # of the rows, for which all features would be computed twice.
    out.hint("rebalance", "day").write.partitionBy("day").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def replace_feature_table(features: DataFrame, root: str, data_version: str = "") -> None:
    """Make ``features`` the whole table; ``data_version`` names the transactions they were built from."""
    spark = features.sparkSession
    path = new_folder(root, "tables")
    write_by_day(features, path)
    publish(spark, root, {_WHOLE: path, _VERSION: data_version}, alone=True)


def replace_days(features: DataFrame, root: str, days: list[dt.date]) -> None:
    """Make ``features`` the table's rows of ``days``; a day that they lack becomes empty."""
    path = new_folder(root, "days")
    write_by_day(features, path)
    publish(features.sparkSession, root, {f"{_DAY}{day}": path for day in days})


def feature_table_version(spark: SparkSession, root: str) -> str | None:
    """The data version that the current table was built from, or None if there is no table."""
    return current(spark, root).get(_VERSION)


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The current feature table, with each refreshed day from its newest refresh."""
    paths = current(spark, root)
    days: dict[str, list[str]] = {}
    for name, path in paths.items():
        if name.startswith(_DAY):
            days.setdefault(path, []).append(name.removeprefix(_DAY))
    refreshed = [day for own in days.values() for day in own]
    rows = spark.createDataFrame([], _SCHEMA)
    if _WHOLE in paths:
        rows = _read(spark, paths[_WHOLE])
        rows = rows.filter(~F.col("day").isin(refreshed)) if refreshed else rows
    for path, own in days.items():
        rows = rows.unionByName(_read(spark, path).filter(F.col("day").isin(own)))
    return rows.select(*FEATURE_TABLE_COLUMNS)
