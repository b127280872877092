"""Checks, summaries, orders and splits of the stored transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocitas.operators import splits
from velocitas.operators.features import clean_label
from velocitas.operators.ingest import pseudo_card_id
from velocitas.sources.tables import read_transactions


def summarize_transactions(tx: DataFrame) -> DataFrame:
    """Row count, labelled rows, frauds and fraud rate among labelled rows."""
    out = tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_fraud"),
    )
    return out.withColumn(
        "fraud_rate", F.when(F.col("n_labelled") > 0, F.col("n_fraud") / F.col("n_labelled"))
    )


def transactions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, labelled rows, frauds and fraud rate of the transaction table."""
    return summarize_transactions(read_transactions(spark, tables_dir))


def training_input_check(tx: DataFrame) -> DataFrame:
    """n_rows, distinct label values (null as 0) and ok = rows present and at least two values."""
    out = tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(clean_label()).alias("n_label_values"),
    )
    return out.withColumn("ok", (F.col("n_rows") > 0) & (F.col("n_label_values") >= 2))


def require_trainable(tx: DataFrame) -> None:
    """Fail unless the table has rows and both label values."""
    row = training_input_check(tx).first()
    if not row["ok"]:
        raise ValueError(
            f"cannot train: {row['n_rows']} rows and {row['n_label_values']} label values"
        )


def check_training_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the transaction table can be trained on; fails the job when it cannot."""
    check = training_input_check(read_transactions(spark, tables_dir))
    row = check.first()
    if not row["ok"]:
        raise ValueError(f"transactions_raw cannot be trained on: {row.asDict()}")
    return check


def fraud_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transactions, frauds, unlabelled rows and fraud rate (unlabelled as legitimate)."""
    tx = read_transactions(spark, tables_dir)
    out = tx.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(F.col("label") == 1).alias("n_fraud"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
    )
    return out.withColumn("fraud_rate", F.col("n_fraud") / F.col("n_tx"))


def class_weights(tx: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights N / (k * n_class) per label value present (null as 0)."""
    counts = tx.groupBy(clean_label(label).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    every = Window.partitionBy()
    return counts.select(
        "label",
        "n_rows",
        (F.sum("n_rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("n_rows"))).alias("weight"),
    )


def class_balance_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced per-class training weights from the label counts."""
    return class_weights(read_transactions(spark, tables_dir))


def transactions_in_card_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every transaction in card-then-time order, overall and within the card."""
    tx = read_transactions(spark, tables_dir).select("id", "card_id", "ts")
    return splits.card_order(tx).select("id", "card_id", "ts", "pos", "card_pos")


def latest_transactions(spark: SparkSession, tables_dir: str, n: int = 20000) -> DataFrame:
    """The newest n transactions by ts then id, with recency_rank 1 for the newest."""
    tx = read_transactions(spark, tables_dir).select("id", "ts", "card_id", "amount", "label")
    return splits.newest(tx, n).select("id", "ts", "card_id", "amount", "label", "recency_rank")


def chronological_holdout(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Mark the newest (1 - train_fraction) of transactions by time as the tuning holdout."""
    tx = read_transactions(spark, tables_dir).select("id", "ts")
    return splits.chronological_positions(tx, train_fraction).select("id", "ts", "position", "in_holdout")


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train / validation / test at 80/10/10 within each label class, fixed by the seed."""
    tx = read_transactions(spark, tables_dir).select("id", clean_label().alias("label"))
    return splits.stratified_split(tx, seed=seed).select("id", "label", "split")


def assign_pseudo_card_ids(spark: SparkSession, tables_dir: str, seed: int = 42, n_cards: int = 5000) -> DataFrame:
    """A reproducible pseudo-card in '1'..'5000' per transaction, from its id alone."""
    tx = read_transactions(spark, tables_dir).select("id")
    return tx.select("id", pseudo_card_id(F.col("id"), seed, n_cards).alias("pseudo_card_id"))


def hot_card_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cards holding at least ``min_share`` of all transactions, with their busiest hour.

    A card this busy would overload a task if its rows were processed
    together, which is why the velocity sweep slices cards by the hour; the
    busiest hour shows the size of the largest slice.  At most ``1 / min_share``
    cards qualify, so the report stays small.
    """
    tx = read_transactions(spark, tables_dir)
    hour = F.date_trunc("hour", "ts")
    per_hour = tx.groupBy("card_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_card = per_hour.groupBy("card_id").agg(
        F.sum("n").alias("n_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("n").alias("busiest_hour_rows"),
    )
    total = tx.count()
    return per_card.filter(F.col("n_rows") >= F.lit(min_share * total)).select(
        "card_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") / F.lit(float(total))).alias("share"),
        "first_ts",
        "last_ts",
        F.col("busiest_hour_rows").cast("long").alias("busiest_hour_rows"),
    )


# ---------------------------------------------------------------- reference SQL

HOT_CARD_REPORT_SQL = """
WITH h AS (SELECT card_id, date_trunc('hour', ts) AS hr, count(*) AS n FROM transactions_raw GROUP BY 1, 2),
     c AS (SELECT card_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM transactions_raw GROUP BY 1),
     b AS (SELECT card_id, max(n) AS busiest FROM h GROUP BY 1)
SELECT c.card_id, c.n_rows::BIGINT AS n_rows, c.n_rows / (SELECT count(*) FROM transactions_raw) AS share,
       c.first_ts, c.last_ts, b.busiest::BIGINT AS busiest_hour_rows
FROM c JOIN b USING (card_id)
WHERE c.n_rows >= 0.01 * (SELECT count(*) FROM transactions_raw)
"""

TRANSACTIONS_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(label)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_fraud,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label = 1)) / count(label) END AS fraud_rate
FROM transactions_raw
"""

CHECK_TRAINING_INPUT_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT COALESCE(label, 0))::BIGINT AS n_label_values,
       count(*) > 0 AND count(DISTINCT COALESCE(label, 0)) >= 2 AS ok
FROM transactions_raw
"""

FRAUD_RATE_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS n_tx,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_fraud,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_unlabelled,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS fraud_rate
FROM transactions_raw GROUP BY 1
"""

CLASS_BALANCE_WEIGHTS_SQL = """
WITH c AS (SELECT COALESCE(label, 0)::INTEGER AS label, count(*)::BIGINT AS n_rows FROM transactions_raw GROUP BY 1)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c
"""

TRANSACTIONS_IN_CARD_ORDER_SQL = """
SELECT id, card_id, ts,
       row_number() OVER (ORDER BY card_id COLLATE C, ts, id)::BIGINT AS pos,
       row_number() OVER (PARTITION BY card_id ORDER BY ts, id)::BIGINT AS card_pos
FROM transactions_raw
"""

LATEST_TRANSACTIONS_SQL = """
SELECT id, ts, card_id, amount, label, recency_rank FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, id DESC)::BIGINT AS recency_rank FROM transactions_raw)
WHERE recency_rank <= 20000
"""

CHRONOLOGICAL_HOLDOUT_SQL = """
SELECT id, ts, pos AS position, pos >= floor(n * 0.8) AS in_holdout FROM (
  SELECT id, ts, (row_number() OVER (ORDER BY ts, id) - 1)::BIGINT AS pos, count(*) OVER () AS n FROM transactions_raw)
"""

ASSIGN_PSEUDO_CARD_IDS_SQL = """
SELECT id, CAST((('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 5000) + 1 AS VARCHAR) AS pseudo_card_id
FROM transactions_raw
"""
