"""Evaluation: hand-worked scores, the global order helper, holdouts and splits."""

import pytest
from pyspark.sql import functions as F

from velocitas.operators import evaluation as E
from velocitas.operators.ordering import ordered_running
from velocitas.operators.splits import chronological_holdout, chronological_positions, stratified_split
from velocitas.plans.transactions import class_weights

SCORES = [(1, 0.905), (0, 0.805), (1, 0.655), (0, 0.655), (1, 0.305), (0, 0.205), (0, 0.105), (0, 0.055)]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(SCORES, "y int, s double")


def test_ranking_measures(scored):
    assert E.roc_auc(scored).first()["roc_auc"] == pytest.approx(23 / 30)
    assert E.average_precision(scored).first()["average_precision"] == pytest.approx(0.7)


def test_reversed_scores_give_complementary_auc(scored):
    auc = E.roc_auc(scored).first()["roc_auc"]
    flipped = E.roc_auc(scored.withColumn("s", -F.col("s"))).first()["roc_auc"]
    assert auc + flipped == pytest.approx(1.0)


def test_counts_cost_and_report(scored):
    counts = E.confusion_counts(scored, 0.5)
    c = counts.first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (3, 2, 1, 2)
    assert E.decision_cost(counts).first()["cost"] == 210.0
    report = {r["class"]: r for r in E.classification_report(counts).collect()}
    assert report["1"]["precision"] == pytest.approx(0.5)
    assert report["1"]["recall"] == pytest.approx(2 / 3)
    assert report["1"]["f1"] == pytest.approx(0.5714, abs=1e-4)
    assert (report["0"]["precision"], report["0"]["recall"]) == (pytest.approx(0.75), pytest.approx(0.6))
    assert report["accuracy"]["f1"] == pytest.approx(0.625)
    assert report["macro avg"]["f1"] == pytest.approx(0.6190, abs=1e-4)
    assert report["weighted avg"]["f1"] == pytest.approx(0.6310, abs=1e-4)


def test_best_threshold_takes_lowest_of_ties(scored):
    sweep = E.threshold_sweep(scored)
    assert sweep.count() == 99
    best = E.best_threshold(sweep).first()
    assert best["best_threshold"] == pytest.approx(0.21)
    assert (best["best_cost"], best["fp"], best["fn"]) == (10.0, 2, 0)
    tied = sweep.filter(F.col("cost") == 10.0).count()
    assert tied == 10


def test_sweep_matches_single_threshold_counts(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet")
    rows = tx.select(F.coalesce("label", F.lit(0)).alias("y"), (F.abs("amount") / (F.abs("amount") + 100)).alias("s"))
    sweep = {r["grid_index"]: r for r in E.threshold_sweep(rows).collect()}
    for i in (0, 24, 49, 98):
        t = 0.01 + 0.01 * i
        c = E.confusion_counts(rows, t).first()
        assert (sweep[i]["tn"], sweep[i]["fp"], sweep[i]["fn"], sweep[i]["tp"]) == (c["tn"], c["fp"], c["fn"], c["tp"])


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 5 + [(1,)] * 3, "label int")
    w = {r["label"]: r["weight"] for r in class_weights(df).collect()}
    assert w[0] == pytest.approx(0.8) and w[1] == pytest.approx(4 / 3)


def test_decision_cost_of_committed_policy(spark):
    counts = spark.createDataFrame([(0.65, 22837, 741, 36, 386)], "threshold double, tn bigint, fp bigint, fn bigint, tp bigint")
    assert E.decision_cost(counts).first()["cost"] == 10905.0


@pytest.mark.parametrize("n,holdout", [(120000, 24000), (7, 2)])
def test_chronological_holdout_size(spark, n, holdout):
    df = spark.range(n).select(F.col("id"), F.timestamp_seconds(F.col("id") % 97).cast("timestamp_ntz").alias("ts"))
    assert chronological_positions(df).filter("in_holdout").count() == holdout
    assert chronological_holdout(df).count() == holdout


def test_ordered_running_with_a_hot_key(spark):
    """A third of the rows share one key; positions stay dense and sums exact."""
    n = 3000
    df = spark.range(n).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 17).cast("string"))).alias("k"),
        (F.col("id") % 5).alias("v"),
    )
    got = ordered_running(df, ["k", "id"], sums=["v"], segment=["k"], num_partitions=7).toPandas()
    want = df.toPandas().sort_values(["k", "id"]).reset_index(drop=True)
    got = got.sort_values(["k", "id"]).reset_index(drop=True)
    assert list(got["_pos"]) == list(range(1, n + 1))
    assert list(got["_seg_pos"]) == list(want.groupby("k").cumcount() + 1)
    assert list(got["_cum_v"]) == list(want.groupby("k")["v"].cumsum())
    assert (got["_total"] == n).all()


def test_stratified_split_sizes_and_reproducibility(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet").select("id", F.coalesce("label", F.lit(0)).alias("label"))
    a = stratified_split(tx).select("id", "label", "split")
    b = stratified_split(tx.repartition(3).sortWithinPartitions(F.rand(3))).select("id", "label", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    for label in {k[0] for k in sizes}:
        c = sum(v for k, v in sizes.items() if k[0] == label)
        for part in ("validation", "test"):
            assert abs(sizes.get((label, part), 0) - 0.1 * c) <= 1
    assert a.count() == tx.count() == a.select("id").distinct().count()


def test_binned_auc_is_close_to_exact(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet")
    rows = tx.select(F.coalesce("label", F.lit(0)).alias("y"), (F.abs("amount") / (F.abs("amount") + 100)).alias("s"))
    exact = E.roc_auc(rows).first()
    binned = E.roc_auc_binned(rows).first()
    assert (binned["n_pos"], binned["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(binned["roc_auc"] - exact["roc_auc"]) <= 0.01


def test_few_rows_are_ordered_in_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        df = spark.range(1000).select((999 - F.col("id")).alias("id"), (F.col("id") < 300).alias("k"), F.lit(1).alias("v"))
        run = ordered_running(df, ["k", "id"], sums=["v"], segment=["k"], few_segments=True)
        rows = run.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len({r["task"] for r in rows}) <= 8
    own = {False: 0, True: 0}
    for i, r in enumerate(sorted(rows, key=lambda r: (r["k"], r["id"])), 1):
        own[r["k"]] += 1
        assert (r["_pos"], r["_seg_pos"], r["_cum_v"], r["_seg_n"]) == (i, own[r["k"]], own[r["k"]], 300 if r["k"] else 700)
