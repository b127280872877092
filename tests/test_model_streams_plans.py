"""Model fit and staged evaluation, stream restarts, and physical plan shape."""

import gc
import math
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from velocitas.columns import MODEL_FEATURES
from velocitas.operators import boosting
from velocitas.operators import model as M
from velocitas.operators.evaluation import roc_auc
from velocitas.operators.features import build_features
from velocitas.plans import features, model, monitoring, requests
from velocitas.plans.model import prepare_training_rows
from velocitas.streaming import monitoring as monitoring_stream
from velocitas.streaming import requests as requests_stream

SMALL = M.BoostingSettings(max_rounds=24, first_fit_rounds=8, patience=4)


@pytest.fixture(scope="module")
def training(spark, sf001, tmp_path_factory):
    rows = prepare_training_rows(spark, sf001, str(tmp_path_factory.mktemp("rows") / "rows"))
    train = rows.filter(F.col("split") == "train")
    validation = rows.filter(F.col("split") == "validation")
    test = rows.filter(F.col("split") == "test")
    fitted = M.fit_with_early_stopping(train, validation, SMALL)
    return rows, train, validation, test, fitted


def test_split_covers_every_row(training, spark, sf001):
    rows = training[0]
    assert rows.count() == spark.read.parquet(f"{sf001}/transactions_raw.parquet").count()
    assert rows.filter(F.col("split") == "train").agg(F.sum("weight")).first()[0] == pytest.approx(
        rows.filter(F.col("split") == "train").count()
    )


def test_early_stopping_curve(training):
    _, _, _, _, (final, curve, best, best_auc, stop) = training
    got = sorted((r["round"], r["validation_auc"]) for r in curve.collect())
    assert [r for r, _ in got] == list(range(1, stop + 1))
    assert stop == min(SMALL.max_rounds, best + SMALL.patience)
    top = max(a for _, a in got)
    assert best == min(r for r, a in got if a == top) and best_auc == top
    assert len(M.gbt_stage(final).trees) == best


def test_every_round_is_fitted_once(training, monkeypatch):
    _, train, validation, _, (_, curve, *_rest) = training
    grown, grow = [], boosting.grow
    monkeypatch.setattr(boosting, "grow", lambda *args, **kwargs: grown.append(grow(*args, **kwargs)) or grown[-1])
    settings = M.BoostingSettings(max_rounds=24, first_fit_rounds=2, patience=4)
    _, again, _, _, stop = M.fit_with_early_stopping(train.repartition(3), validation, settings)
    assert len(grown) == stop
    # Neither the steps in which rounds are added nor the order of the rows change the trees.
    auc = lambda found: [r["validation_auc"] for r in found.orderBy("round").limit(stop).collect()]
    assert auc(again) == auc(curve)[: len(auc(again))]


def test_children_too_small_to_split_need_no_job(spark, monkeypatch):
    bins = np.repeat(np.array([[0, 1]], dtype="uint8"), 25, axis=1)
    label = bins[0].astype(float)
    state = spark.sparkContext.parallelize([(bins, label, np.ones(50), np.zeros(50))], 1)
    asked, sums = [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda *args: asked.append(args[2]) or sums(*args))
    tree = boosting.grow(state, np.array([0]), 2.0**-40, depth=6, least_rows=20, penalty=1.0, rate=0.05)
    assert asked == [[0]] and tree.depth == 1
    assert tree.values[1] < 0 < tree.values[2] and list(np.unique(tree.leaf_of(bins))) == [1, 2]


def test_tasks_are_prepared_once_per_tree(spark, monkeypatch):
    bins = np.arange(80, dtype="uint8")[None]
    label = (bins[0] // 10 % 2).astype(float)
    state = spark.sparkContext.parallelize([(bins, label, np.ones(80), np.zeros(80))], 1)
    prepared, asked, summing, sums = [], [], boosting._summing, boosting._sums
    monkeypatch.setattr(boosting, "_summing", lambda *args: prepared.append(args) or summing(*args))
    monkeypatch.setattr(boosting, "_sums", lambda *args: asked.append(args[2]) or sums(*args))
    tree = boosting.grow(state, np.array([0]), 2.0**-40, depth=4, least_rows=5, penalty=1.0, rate=0.05)
    assert len(prepared) == 1 and len(asked) > 1 and tree.depth > 1
    assert spark.sparkContext.getLocalProperty(boosting.WANTED) is None


def test_workers_do_not_collect_loaded_modules_after_each_task(spark):
    block = np.zeros((1, 3), dtype="uint8"), np.zeros(3), np.ones(3), np.zeros(3)
    state = spark.sparkContext.parallelize([block], 1).map(boosting._advance(boosting.Tree()))
    assert state.map(lambda _: gc.get_freeze_count()).first() > 0


def test_curve_is_that_of_the_saved_trees(training):
    _, _, validation, _, (final, curve, best, *_rest) = training
    found = {r["round"]: r[1:] for r in curve.collect()}
    saved = M.validation_curve(final, validation).collect()
    assert len(saved) == best and all(found[r["round"]] == pytest.approx(r[1:], rel=1e-9) for r in saved)


def test_staged_margins_match_model_probability(training):
    _, _, validation, _, (final, *_rest) = training
    k = len(M.gbt_stage(final).trees)
    margins = M.staged_margins(final, validation.select("id", *MODEL_FEATURES)).filter(F.col("round") == k)
    probs = M.score(final, validation.select("id", *MODEL_FEATURES)).select("id", "score")
    joined = margins.join(probs, "id").select(M.margin_probability(F.col("margin")).alias("p"), "score").collect()
    assert joined and all(math.isclose(r["p"], r["score"], rel_tol=1e-9, abs_tol=1e-12) for r in joined)


def test_model_separates_classes_and_survives_save(training, tmp_path):
    _, _, _, test, (final, *_rest) = training
    scored = M.score(final, test).select(F.col("label").alias("y"), F.col("score").alias("s"))
    assert roc_auc(scored).first()["roc_auc"] > 0.5
    path = str(tmp_path / "m")
    final.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert again.stages[0].getInputCols() == MODEL_FEATURES
    a = sorted(M.score(final, test).select("id", "score").collect())
    b = sorted(M.score(again, test.repartition(3)).select("id", "score").collect())
    assert a == b


def test_tuned_policy_is_consistent(spark, sf001):
    policy = model.tune_decision_threshold(spark, sf001).first()
    c = policy["confusion_at_best"]
    n = spark.read.parquet(f"{sf001}/transactions_raw.parquet").count()
    assert c["tn"] + c["fp"] + c["fn"] + c["tp"] == n - math.floor(0.8 * n)
    assert policy["best_cost"] == 5 * c["fp"] + 200 * c["fn"]
    assert any(abs(policy["best_threshold"] - (0.01 + 0.01 * i)) < 1e-12 for i in range(99))


def _split_table(spark, src, dst, parts):
    """Copy a table into ``parts`` files in stored (delivery) order, so a stream sees it arrive in pieces."""
    table = pq.read_table(src)
    size = math.ceil(table.num_rows / parts)
    os.makedirs(dst, exist_ok=True)
    for p in range(parts):
        pq.write_table(table.slice(p * size, size), f"{dst}/part-{p:03d}.parquet")


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    staged = str(tmp_path / "staged")
    _split_table(spark, f"{sf001}/request_log.parquet", f"{staged}/all/request_log.parquet", 4)
    files = sorted(p for p in os.listdir(f"{staged}/all/request_log.parquet") if p.endswith(".parquet"))
    live = tmp_path / "live" / "request_log.parquet"
    live.mkdir(parents=True)
    work = str(tmp_path / "work")
    for f in files[:2]:
        shutil.copy(f"{staged}/all/request_log.parquet/{f}", live / f)
    monitoring_stream.request_counts_stream(spark, str(tmp_path / "live"), work_dir=work)
    for f in files[2:]:
        shutil.copy(f"{staged}/all/request_log.parquet/{f}", live / f)
    final = monitoring_stream.request_counts_stream(spark, str(tmp_path / "live"), work_dir=work)
    assert sorted(final.collect()) == sorted(monitoring.request_counts(spark, sf001).collect())


@pytest.mark.parametrize(
    "stream, sql, key, tables",
    [
        (requests_stream.validate_request_stream, requests.VALIDATE_SCORE_REQUESTS_SQL, ["req_id"], {"score_requests": "received_at"}),
        (monitoring_stream.request_counts_stream, monitoring.REQUEST_COUNTS_SQL, ["endpoint"], {"request_log": "ts"}),
        (monitoring_stream.latency_p95_stream, monitoring.LATENCY_P95_WINDOWS_SQL, ["window_start"], {"request_log": "ts"}),
        (monitoring_stream.fraud_rate_window_stream, monitoring.FRAUD_DECISION_RATE_WINDOWS_SQL, ["window_start"], {"transactions_scored": "ts"}),
        (
            monitoring_stream.monitoring_alerts_stream,
            monitoring_stream.MONITORING_ALERTS_STREAM_SQL,
            ["rule", "eval_time"],
            {"request_log": "ts", "transactions_scored": "ts"},
        ),
    ],
)
def test_stream_counts_rows_however_late(spark, sf001, tmp_path, stream, sql, key, tables):
    """The newest rows come first and each table's first rows are sent again at the end."""
    for name, time in tables.items():
        rows = pq.read_table(f"{sf001}/{name}.parquet").sort_by([(time, "descending")])
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        third = math.ceil(rows.num_rows / 3)
        for part in range(3):
            pq.write_table(rows.slice(part * third, third), folder / f"part-{part}.parquet")
        if name != "transactions_scored":  # equal decisions are retries and count each time
            pq.write_table(rows.slice(0, 200), folder / "part-3.parquet")
    got = stream(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same(got, duck(sf001), sql, key)


def test_request_stream_restart_handles_each_request_once(spark, sf001, tmp_path):
    staged = str(tmp_path / "staged" / "score_requests.parquet")
    _split_table(spark, f"{sf001}/score_requests.parquet", staged, 3)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    live = tmp_path / "live" / "score_requests.parquet"
    live.mkdir(parents=True)
    work = str(tmp_path / "work")
    shutil.copy(f"{staged}/{files[0]}", live / files[0])
    requests_stream.validate_request_stream(spark, str(tmp_path / "live"), work_dir=work)
    for f in files[1:]:
        shutil.copy(f"{staged}/{f}", live / f)
    got = requests_stream.validate_request_stream(spark, str(tmp_path / "live"), work_dir=work)
    assert got.count() == got.select("req_id").distinct().count()
    assert_same(got, duck(sf001), requests.VALIDATE_SCORE_REQUESTS_SQL, ["req_id"])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(features.assemble_feature_vectors(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "windowspecdefinition(card_id" in plan


def test_period_filter_reaches_the_scan(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet").filter(F.col("ts") >= F.lit("2024-02-10").cast("timestamp_ntz"))
    plan = _plan(build_features(tx))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_narrow_query_reads_only_its_columns(spark, sf001):
    plan = _plan(features.rolling_tx_counts(spark, sf001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "v1:" not in schema and "label" not in schema


def test_request_stream_scores_like_the_batch_model(spark, sf001):
    decisions = requests_stream.score_request_stream(spark, sf001).toPandas()
    accepted = requests.request_feature_defaults(spark, sf001)
    assert len(decisions) == accepted.count() == decisions["req_id"].nunique()
    threshold = model.stored_policy(spark, sf001).first()["best_threshold"]
    assert (decisions["threshold"] == threshold).all()
    assert ((decisions["score"] >= threshold) == decisions["is_fraud"]).all()
    assert decisions["score"].between(0.0, 1.0).all() and (decisions["model_version"] == "v1").all()
    inputs = accepted.select("req_id", *[F.col("features")[i].alias(c) for i, c in enumerate(MODEL_FEATURES)])
    batch = {r["req_id"]: r["score"] for r in M.score(model.load_model(spark, sf001), inputs).select("req_id", "score").collect()}
    assert all(math.isclose(batch[k], s, rel_tol=1e-12) for k, s in zip(decisions["req_id"], decisions["score"]))
