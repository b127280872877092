"""Velocity features: hand-worked window edges and ties, properties, and tied-time data."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from velocitas.operators.features import build_features
from velocitas.operators.velocity import velocity_features
from velocitas.plans import features
from velocitas.sources.features import read_feature_table, write_by_day

BASE = dt.datetime(2024, 1, 1)

# (id, card, offset seconds, amount) and the expected
# (gap, count 1h, sum 1h, count 24h, sum 24h, avg 7d, ratio).
EDGES = [
    (1, "A", 0, 10.0, 999999.0, 1, 10.0, 1, 10.0, 10.0, 1.0),
    (2, "A", 1800, 20.0, 1800.0, 2, 30.0, 2, 30.0, 15.0, 1.333333),
    (3, "A", 1800, 30.0, 0.0, 3, 60.0, 3, 60.0, 20.0, 1.5),
    (4, "A", 3600, 40.0, 1800.0, 3, 90.0, 4, 100.0, 25.0, 1.6),
    (5, "A", 86400, 50.0, 82800.0, 1, 50.0, 4, 140.0, 30.0, 1.666667),
    (6, "A", 604800, 60.0, 518400.0, 1, 60.0, 1, 60.0, 40.0, 1.5),
    (7, "A", 2000000, 70.0, 999999.0, 1, 70.0, 1, 70.0, 70.0, 1.0),
    (8, "B", 1800, 0.0, 999999.0, 1, 0.0, 1, 0.0, 0.0, 0.0),
]


def _edge_rows(spark):
    rows = [(i, BASE + dt.timedelta(seconds=o), c, a) for i, c, o, a, *_ in EDGES]
    return spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, card_id string, amount double")


def test_window_edges_and_ties(spark):
    got = {r["id"]: r for r in velocity_features(_edge_rows(spark)).collect()}
    for i, _, _, _, gap, c1, s1, c24, s24, avg, ratio in EDGES:
        r = got[i]
        assert r["time_since_prev_tx"] == gap
        assert (r["tx_count_1h"], r["amount_sum_1h"], r["tx_count_24h"], r["amount_sum_24h"]) == (c1, s1, c24, s24)
        assert r["amount_avg_7d"] == pytest.approx(avg)
        assert round(r["amount_vs_avg_7d"], 6) == pytest.approx(ratio)


def test_drift_gap_rules(spark):
    got = {r["id"]: r["time_since_prev_tx"] for r in velocity_features(_edge_rows(spark), first_gap=0.0, gap_cap=None).collect()}
    assert got[1] == 0.0 and got[8] == 0.0
    assert got[7] == 1395200.0


def test_small_time_buckets_give_the_same_features(spark):
    """Cutting a card's sweep into many time slices must not change any value."""
    whole = {r["id"]: r.asDict() for r in velocity_features(_edge_rows(spark)).collect()}
    sliced = {r["id"]: r.asDict() for r in velocity_features(_edge_rows(spark), bucket_seconds=60).collect()}
    assert whole == sliced


def test_nan_and_null_inputs(spark):
    rows = [
        (1, BASE, "A", float("nan"), None, 1),
        (2, BASE + dt.timedelta(seconds=10), "A", 5.0, float("nan"), None),
    ]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, card_id string, amount double, v1 double, label int")
    for c in [f"v{i}" for i in range(2, 29)]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = {r["id"]: r for r in build_features(df).collect()}
    assert got[1]["amount"] is None and got[1]["amount_vs_avg_7d"] == 0.0
    assert got[2]["v1"] is None and got[2]["label"] == 0
    assert got[2]["tx_count_1h"] == 2.0 and got[2]["amount_sum_1h"] == 5.0


def test_counts_are_ordered_and_rows_kept(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet")
    feats = velocity_features(tx)
    assert feats.count() == tx.count()
    bad = feats.filter(~((F.col("tx_count_1h") >= 1) & (F.col("tx_count_1h") <= F.col("tx_count_24h")))).count()
    assert bad == 0


def test_storage_order_does_not_matter(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet")
    a = {r["id"]: r.asDict() for r in velocity_features(tx).collect()}
    b = {r["id"]: r.asDict() for r in velocity_features(tx.repartition(5, "amount").sortWithinPartitions(F.rand(7))).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c, v in a[k].items():
            w = b[k][c]
            both_nan = isinstance(v, float) and isinstance(w, float) and math.isnan(v) and math.isnan(w)
            assert both_nan or (v is None and w is None) or v == w or math.isclose(v, w, rel_tol=1e-12), (k, c, v, w)


def test_hour_truncated_ties_match_reference(spark, sf001, tmp_path):
    """Truncating times to the hour makes ties and exact 1h / 24h / 7d edges common."""
    folder = str(tmp_path)
    (
        spark.read.parquet(f"{sf001}/transactions_raw.parquet")
        .withColumn("ts", F.date_trunc("hour", "ts").cast("timestamp_ntz"))
        .coalesce(1)
        .write.parquet(f"{folder}/transactions_raw.parquet")
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW transactions_raw AS SELECT * FROM read_parquet('{folder}/transactions_raw.parquet/*.parquet')")
    assert_same(features.assemble_feature_vectors(spark, folder), con, features.FEATURE_VECTORS_SQL, ["id"])
    assert_same(features.time_since_prev_tx_uncapped(spark, folder), con, features.TIME_SINCE_PREV_TX_UNCAPPED_SQL, ["id"])


def test_period_refresh_replaces_only_its_days(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    whole = features.build_feature_table(spark, sf001, output=out)
    expect = sorted(map(tuple, whole.filter((F.col("ts") >= "2024-02-22") & (F.col("ts") < "2024-02-23")).collect()))
    per_day = lambda: dict(read_feature_table(spark, out).groupBy(F.to_date("ts")).count().collect())
    before = per_day()
    period = sorted(map(tuple, features.velocity_features_for_period(spark, sf001, output=out).collect()))
    assert before == per_day()
    assert period == expect


def test_period_refresh_follows_deleted_transactions(spark, sf001, tmp_path):
    out, less = str(tmp_path / "features"), str(tmp_path / "tables")
    before = features.build_feature_table(spark, sf001, output=out)
    gone = (F.col("ts") >= "2024-02-22 06:00:00") & (F.col("ts") < "2024-02-24")
    spark.read.parquet(f"{sf001}/transactions_raw.parquet").filter(~gone).write.parquet(f"{less}/transactions_raw.parquet")
    period = features.velocity_features_for_period(spark, less, "2024-02-22 00:00:00", "2024-02-24 00:00:00", output=out)
    assert period.count() == before.filter((F.col("ts") >= "2024-02-22") & (F.col("ts") < "2024-02-22 06:00:00")).count() > 0
    assert read_feature_table(spark, out).count() == before.filter(~gone).count()
    # The rows returned before the refresh can still be read.
    assert before.filter(gone).count() > 0


def test_features_are_computed_once_for_the_table(spark, sf001, tmp_path):
    rows = build_features(spark.read.parquet(f"{sf001}/transactions_raw.parquet")).localCheckpoint()
    computed = spark.sparkContext.accumulator(0)

    def counted(amount):
        computed.add(1)
        return amount

    write_by_day(rows.withColumn("amount", F.udf(counted, "double")("amount")), str(tmp_path / "table"))
    assert computed.value == rows.count()


def test_build_fails_on_empty_table(spark, tmp_path):
    empty = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/transactions_raw.parquet").limit(0)
    empty.write.parquet(str(tmp_path / "transactions_raw.parquet"))
    with pytest.raises(ValueError):
        features.build_feature_table(spark, str(tmp_path))


def test_reference_on_smallest_scale(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert_same(features.build_feature_table(spark, tables), duck(tables), features.FEATURE_TABLE_SQL, ["id"])
