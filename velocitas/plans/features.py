"""Feature jobs over the stored transaction table.

Each job reads ``transactions_raw`` from a tables folder and returns a
DataFrame; the two table builders also write the feature table.  The SQL
constants restate each result in plain SQL (a self-join for the windows) for
checking against DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, MODEL_FEATURES, WEEK
from velocitas.operators.features import build_features, feature_array
from velocitas.functions.time import ntz_literal
from velocitas.operators.velocity import velocity_features
from velocitas.session import artifact_dir
from velocitas.sources.features import feature_table_version, read_feature_table, replace_days, replace_feature_table
from velocitas.sources.releases import data_version
from velocitas.sources.tables import read_transactions, table_path

# ---------------------------------------------------------------- jobs


def time_since_prev_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction; 999999 for a first row, capped at 999999."""
    return velocity_features(read_transactions(spark, tables_dir)).select("id", "time_since_prev_tx")


def time_since_prev_tx_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction; 0 for a first row and no cap."""
    return velocity_features(read_transactions(spark, tables_dir), first_gap=0.0, gap_cap=None).select(
        "id", "time_since_prev_tx"
    )


def rolling_tx_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the card in the trailing hour and day, at every transaction."""
    return velocity_features(read_transactions(spark, tables_dir)).select("id", "tx_count_1h", "tx_count_24h")


def rolling_amount_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts of the card summed over the trailing hour and day, at every transaction."""
    return velocity_features(read_transactions(spark, tables_dir)).select("id", "amount_sum_1h", "amount_sum_24h")


def rolling_amount_avg_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount of the card over the trailing 168 hours, at every transaction."""
    return velocity_features(read_transactions(spark, tables_dir)).select("id", "amount_avg_7d")


def amount_vs_avg_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount divided by the card's trailing 7-day mean amount (plus 1e-6); 0.0 on a zero divisor."""
    return velocity_features(read_transactions(spark, tables_dir)).select("id", "amount_vs_avg_7d")


def feature_table_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the feature table built from ``tables_dir`` is kept."""
    return artifact_dir(spark, "features", tables_dir)


def build_feature_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compute the 39-column feature table for every stored transaction and write it.

    Fails on an empty transaction table.  The new table becomes current once it
    is complete; the written rows are returned.
    """
    tx = read_transactions(spark, tables_dir)
    if tx.isEmpty():
        raise ValueError("transactions_raw is empty: no features to build")
    root = output or feature_table_dir(spark, tables_dir)
    replace_feature_table(build_features(tx), root, data_version(spark, table_path(tables_dir, "transactions_raw")))
    return read_feature_table(spark, root)


def current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table; it is built first if there is none for the present transactions."""
    root = feature_table_dir(spark, tables_dir)
    if feature_table_version(spark, root) != data_version(spark, table_path(tables_dir, "transactions_raw")):
        return build_feature_table(spark, tables_dir)
    return read_feature_table(spark, root)


def _ntz(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def velocity_features_for_period(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.datetime = "2024-02-22 00:00:00",
    end: str | dt.datetime = "2024-02-23 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Refresh the feature rows of ``start <= ts < end`` with each card's full earlier history.

    Features only look back, and no further than max(7 days, the gap cap):
    a previous row older than the cap gives the same capped gap as no previous
    row.  So only rows with ``start - lookback <= ts < end`` are read, a filter
    that reaches the Parquet scan.  The day partitions touched by the period
    are recomputed whole and replaced in the feature table; other days are
    left alone.  The period's rows are returned.
    """
    start_t, end_t = _ntz(start), _ntz(end)
    lookback = dt.timedelta(seconds=max(WEEK, 999999))
    last_day = max(start_t, end_t - dt.timedelta.resolution).date()
    days = [start_t.date() + dt.timedelta(days=n) for n in range((last_day - start_t.date()).days + 1)]
    day_start, day_end = (dt.datetime.combine(day, dt.time()) for day in (days[0], days[-1] + dt.timedelta(days=1)))
    tx = read_transactions(spark, tables_dir).filter(
        (F.col("ts") >= ntz_literal(day_start - lookback)) & (F.col("ts") < ntz_literal(day_end))
    )
    root = output or feature_table_dir(spark, tables_dir)
    replace_days(build_features(tx).filter(F.col("ts") >= ntz_literal(day_start)), root, days)
    return read_feature_table(spark, root).filter((F.col("ts") >= ntz_literal(start_t)) & (F.col("ts") < ntz_literal(end_t)))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's 35-value input per transaction, in saved feature order, nulls as 0.0."""
    feats = build_features(read_transactions(spark, tables_dir))
    return feats.select("id", "label", feature_array(feats, MODEL_FEATURES).alias("features"))


# ---------------------------------------------------------------- reference SQL

_US = "epoch_us(ts)"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_WINDOW_ROWS_FROM = f"""
    t AS (SELECT id, ts, card_id, {_US} AS us, {_clean('amount')} AS amount,
                 {', '.join(f'{_clean(c)} AS {c}' for c in COMPONENTS)},
                 COALESCE(label, 0) AS label FROM {{source}}),
    w AS (SELECT a.id,
             CAST(count(*) FILTER (WHERE b.us > a.us - 3600000000) AS DOUBLE) AS tx_count_1h,
             CAST(count(*) FILTER (WHERE b.us > a.us - 86400000000) AS DOUBLE) AS tx_count_24h,
             COALESCE(SUM(b.amount) FILTER (WHERE b.us > a.us - 3600000000), 0.0) AS amount_sum_1h,
             COALESCE(SUM(b.amount) FILTER (WHERE b.us > a.us - 86400000000), 0.0) AS amount_sum_24h,
             AVG(b.amount) AS amount_avg_7d
          FROM t a JOIN t b
            ON a.card_id = b.card_id AND b.us > a.us - 604800000000
           AND (b.us < a.us OR (b.us = a.us AND b.id <= a.id))
          GROUP BY a.id),
    g AS (SELECT id, (us - LAG(us) OVER (PARTITION BY card_id ORDER BY us, id)) / 1e6 AS gap FROM t)"""

_WINDOW_ROWS = _WINDOW_ROWS_FROM.format(source="transactions_raw")

_FEATURE_SELECT_GAP = f"""
    SELECT t.id, t.ts, t.card_id, t.label, t.amount, {', '.join('t.' + c for c in COMPONENTS)},
           {{gap}} AS time_since_prev_tx,
           w.tx_count_1h, w.tx_count_24h, w.amount_sum_1h, w.amount_sum_24h,
           CASE WHEN w.amount_avg_7d + 0.000001 = 0 THEN 0.0
                ELSE COALESCE(t.amount / (w.amount_avg_7d + 0.000001), 0.0) END AS amount_vs_avg_7d
    FROM t JOIN w USING (id) JOIN g USING (id)"""

_FEATURE_SELECT = _FEATURE_SELECT_GAP.format(gap="LEAST(GREATEST(COALESCE(g.gap, 999999.0), 0.0), 999999.0)")

TIME_SINCE_PREV_TX_SQL = f"""
WITH {_WINDOW_ROWS}
SELECT id, LEAST(GREATEST(COALESCE(gap, 999999.0), 0.0), 999999.0) AS time_since_prev_tx FROM g
"""

TIME_SINCE_PREV_TX_UNCAPPED_SQL = f"""
WITH {_WINDOW_ROWS}
SELECT id, GREATEST(COALESCE(gap, 0.0), 0.0) AS time_since_prev_tx FROM g
"""

ROLLING_TX_COUNTS_SQL = f"WITH {_WINDOW_ROWS}\nSELECT id, tx_count_1h, tx_count_24h FROM w"

ROLLING_AMOUNT_SUMS_SQL = f"WITH {_WINDOW_ROWS}\nSELECT id, amount_sum_1h, amount_sum_24h FROM w"

ROLLING_AMOUNT_AVG_7D_SQL = f"WITH {_WINDOW_ROWS}\nSELECT id, amount_avg_7d FROM w"

AMOUNT_VS_AVG_7D_SQL = f"""
WITH {_WINDOW_ROWS}
SELECT id, CASE WHEN w.amount_avg_7d + 0.000001 = 0 THEN 0.0
                ELSE COALESCE(t.amount / (w.amount_avg_7d + 0.000001), 0.0) END AS amount_vs_avg_7d
FROM t JOIN w USING (id)
"""

FEATURE_TABLE_SQL = f"WITH {_WINDOW_ROWS}\n{_FEATURE_SELECT}"

FEATURES_FOR_PERIOD_SQL = f"""
WITH {_WINDOW_ROWS}, f AS ({_FEATURE_SELECT})
SELECT * FROM f WHERE ts >= TIMESTAMP '2024-02-22 00:00:00' AND ts < TIMESTAMP '2024-02-23 00:00:00'
"""

FEATURE_VECTORS_SQL = f"""
WITH {_WINDOW_ROWS}, f AS ({_FEATURE_SELECT})
SELECT id, label, [{', '.join(f'COALESCE({c}, 0.0)' for c in MODEL_FEATURES)}] AS features FROM f
"""

DRIFT_CURRENT_FEATURES_SQL = f"""
WITH newest AS (SELECT * FROM transactions_raw ORDER BY ts DESC, id DESC LIMIT 20000),
{_WINDOW_ROWS_FROM.format(source="newest")}
{_FEATURE_SELECT_GAP.format(gap="GREATEST(COALESCE(g.gap, 0.0), 0.0)")}
"""
