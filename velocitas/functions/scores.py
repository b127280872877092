"""The stand-in fraud score used where no trained model is wanted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standin_score(amount: str | Column = "amount") -> Column:
    """``|amount| / (|amount| + 100)``: a fixed, monotone stand-in for a fraud probability."""
    a = F.abs(F.col(amount) if isinstance(amount, str) else amount)
    return a / (a + F.lit(100.0))


def standin_scored(tx: DataFrame) -> DataFrame:
    """Transactions with ``y`` (label, null as 0) and ``s`` (stand-in score); repeats kept."""
    return tx.withColumns({"y": F.coalesce(F.col("label").cast("int"), F.lit(0)), "s": standin_score()})
