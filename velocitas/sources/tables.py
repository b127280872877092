"""Parquet tables of the fraud system, read by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transaction table (``id, ts, card_id, amount, v1..v28, label``)."""
    return read_table(spark, tables_dir, "transactions_raw")


def read_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring service's decision log."""
    return read_table(spark, tables_dir, "transactions_scored")


def read_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring service's HTTP request log."""
    return read_table(spark, tables_dir, "request_log")


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued JSON scoring requests."""
    return read_table(spark, tables_dir, "score_requests")


def read_card_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw card export, one row per text line, before typing."""
    return read_table(spark, tables_dir, "card_export")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given double columns (default amount and v1..v28)."""
    cols = columns if columns is not None else ["amount", *COMPONENTS]
    return df.withColumns(
        {c: F.when(~F.isnan(c), F.col(c)) for c in cols if c in df.columns}
    )
