"""Cleaning the stored transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocitas.columns import TRANSACTION_COLUMNS
from velocitas.operators.features import build_features
from velocitas.session import artifact_dir
from velocitas.sources.features import write_by_day
from velocitas.sources.releases import new_folder, publish
from velocitas.sources.tables import read_transactions


def mark_double_loads(tx: DataFrame) -> DataFrame:
    """``tx`` with ``kept_id``: the lowest id among the rows that equal this one in every other column.

    Nulls equal nulls and NaN equals NaN, as in any grouping.
    """
    return tx.withColumn("kept_id", F.min("id").over(Window.partitionBy(*[c for c in tx.columns if c != "id"])))


def remove_double_loads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The transactions that were loaded again, with the id of the row that stays for each.

    Writes the transaction table without them and the feature table of what
    remains.  Both become current together below ``output``.
    """
    root = output or artifact_dir(spark, "single-loads", tables_dir)
    run = new_folder(root, "runs")
    paths = {name: f"{run}/{name}" for name in ("loads", "features")}
    marked = mark_double_loads(read_transactions(spark, tables_dir))
    marked.withColumn("removed", F.col("id") != F.col("kept_id")).write.partitionBy("removed").parquet(paths["loads"])
    loads = spark.read.schema(f"{', '.join(f'`{c}` {t}' for c, t in marked.dtypes)}, removed boolean").parquet(paths["loads"])
    paths["transactions"] = f"{run}/transactions"
    loads.filter("not removed").drop("kept_id", "removed").write.parquet(paths["transactions"])
    write_by_day(build_features(loads.filter("not removed")), paths["features"])
    publish(spark, root, paths)
    return loads.filter("removed").select("id", "kept_id", "ts", "card_id", "amount")


# ---------------------------------------------------------------- reference SQL

REMOVE_DOUBLE_LOADS_SQL = f"""
SELECT id, kept_id, ts, card_id, amount
FROM (SELECT *, min(id) OVER (PARTITION BY {', '.join(c for c in TRANSACTION_COLUMNS if c != 'id')}) AS kept_id FROM transactions_raw)
WHERE id <> kept_id
"""
