"""Training, tuning and scoring jobs of the fraud model.

Results live below the shared folder, keyed by the content of the transaction
table they were built from.  Every run writes to new folders: the training rows
(features, split, weight), the saved pipeline model (assembler with the ordered
feature list + boosted trees), the validation curve and the reports.  A release
then makes them current.  Jobs that need a model use the current one, training
it first only when there is none for these transactions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COST_FN, COST_FP, FEATURE_TABLE_COLUMNS, MODEL_FEATURES
from velocitas.operators import evaluation as E
from velocitas.operators import model as M
from velocitas.operators.drift import BASELINE, CURRENT
from velocitas.operators.features import fill_model_inputs
from velocitas.operators.splits import chronological_holdout, stratified_split
from velocitas.plans.features import current_features
from velocitas.plans.transactions import require_trainable
from velocitas.session import artifact_dir
from velocitas.sources.decisions import append_decisions
from velocitas.sources.policy import policy_row, read_policy, write_policy
from velocitas.sources.releases import current, data_version, new_folder, publish
from velocitas.sources.tables import read_transactions, table_path

REPORT_SCHEMA = (
    "n_train bigint, n_validation bigint, n_test bigint, best_round int, best_validation_auc double, "
    "rounds_fitted int, roc_auc double, average_precision double"
)


def model_store(spark: SparkSession, tables_dir: str) -> str:
    """The folder of models, policies and decisions for the present content of the transaction table."""
    return artifact_dir(spark, "fraud-model", data_version(spark, table_path(tables_dir, "transactions_raw")))


def model_features(spark: SparkSession, tables_dir: str, keep_raw_label: bool = False) -> DataFrame:
    """The stored feature rows with the model inputs filled (null and NaN as 0.0).

    With ``keep_raw_label`` the label as stored, null when unknown, comes along as ``raw_label``.
    """
    feats = fill_model_inputs(current_features(spark, tables_dir))
    if keep_raw_label:
        labels = read_transactions(spark, tables_dir).select("id", F.col("label").cast("int").alias("raw_label"))
        feats = feats.join(labels, "id")
    return feats


def split_for_training(feats: DataFrame, out: str, seed: int = 42) -> DataFrame:
    """Filled feature rows with their 80/10/10 split and balanced weights on train, written to ``out`` and read back."""
    require_trainable(feats)
    split = stratified_split(feats, seed=seed)
    # One row per label value.
    train_counts = {r["label"]: r["count"] for r in split.filter(F.col("split") == "train").groupBy("label").count().collect()}
    n_train = float(sum(train_counts.values()))
    weight = F.lit(1.0)
    for label, count in train_counts.items():
        weight = F.when((F.col("split") == "train") & (F.col("label") == label), F.lit(n_train / (2.0 * count))).otherwise(weight)
    split.withColumn("weight", weight).select(*FEATURE_TABLE_COLUMNS, "split", "weight").write.parquet(out)
    return feats.sparkSession.read.parquet(out)


def prepare_training_rows(spark: SparkSession, tables_dir: str, out: str, seed: int = 42) -> DataFrame:
    """The training rows of a tables folder."""
    return split_for_training(model_features(spark, tables_dir), out, seed)


def part_of(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(F.col("split") == split)


def fit_and_save(rows: DataFrame, folder: str, settings: M.BoostingSettings = M.BoostingSettings()) -> DataFrame:
    """Train on split rows; save model, curve, report and per-class report to ``folder``; return the report."""
    spark = rows.sparkSession
    model, curve, best, best_auc, stop = M.fit_with_early_stopping(part_of(rows, "train"), part_of(rows, "validation"), settings)
    model.write().save(f"{folder}/pipeline")
    curve.write.parquet(f"{folder}/curve")
    # Several measures follow; the model scores each row once for all of them.
    labelled_scores(model, part_of(rows, "test")).write.parquet(f"{folder}/test-scores")
    scored = spark.read.parquet(f"{folder}/test-scores")
    E.classification_report(E.confusion_counts(scored, 0.5)).coalesce(1).write.json(f"{folder}/classes")
    auc, precision = E.roc_auc(scored).first(), E.average_precision(scored).first()
    size = dict(rows.groupBy("split").count().collect())
    report = (*(size.get(part, 0) for part in ("train", "validation", "test")), best, best_auc, stop, auc["roc_auc"], precision["average_precision"])
    spark.createDataFrame([report], REPORT_SCHEMA).coalesce(1).write.json(f"{folder}/report")
    return spark.read.schema(REPORT_SCHEMA).json(f"{folder}/report")


def labelled_scores(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Label ``y`` and fraud probability ``s`` of every row."""
    return M.score(model, feats).select(F.col("label").alias("y"), F.col("score").alias("s"))


def lowest_cost_policy(scored: DataFrame, cost_fp: float = COST_FP, cost_fn: float = COST_FN) -> DataFrame:
    """The policy with the lowest-cost grid threshold for ``y, s``."""
    return policy_row(E.best_threshold(E.threshold_sweep(scored, cost_fp=cost_fp, cost_fn=cost_fn)), cost_fp, cost_fn)


def train_fraud_model(spark: SparkSession, tables_dir: str, settings: M.BoostingSettings = M.BoostingSettings()) -> DataFrame:
    """Train the class-weighted boosted trees with validation early stopping; report test quality.

    Saves the model (with its ordered feature list), the validation curve, the
    report and precision, recall and F1 per class at threshold 0.5; returns the
    report's split sizes, best round, and test ROC-AUC and step-wise average
    precision.
    """
    root = model_store(spark, tables_dir)
    folder = new_folder(root, "models")
    report = fit_and_save(prepare_training_rows(spark, tables_dir, f"{folder}/training-rows", settings.seed), folder, settings)
    publish(spark, root, {"model": folder})
    return report.select("n_train", "n_validation", "n_test", "best_round", "roc_auc", "average_precision")


def trained_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the current model for these transactions, training it first if there is none."""
    root = model_store(spark, tables_dir)
    if "model" not in current(spark, root):
        train_fraud_model(spark, tables_dir)
    return current(spark, root)["model"]


def load_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{trained_model_dir(spark, tables_dir)}/pipeline")


def evaluate_fraud_model(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall and F1 of the saved model on the test split at ``threshold``."""
    root = trained_model_dir(spark, tables_dir)
    test = part_of(spark.read.parquet(f"{root}/training-rows"), "test")
    return E.classification_report(E.confusion_counts(labelled_scores(PipelineModel.load(f"{root}/pipeline"), test), threshold))


def validation_auc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation ROC-AUC and log loss after each boosting round, up to the early stop."""
    root = trained_model_dir(spark, tables_dir)
    return spark.read.parquet(f"{root}/curve").select("round", "validation_auc", "validation_logloss")


def best_boosting_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The round with the best validation ROC-AUC (earliest on ties) and the rounds fitted."""
    root = trained_model_dir(spark, tables_dir)
    return spark.read.schema(REPORT_SCHEMA).json(f"{root}/report").select(
        "best_round", "best_validation_auc", "rounds_fitted"
    )


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability of every stored transaction from the saved model."""
    model = load_model(spark, tables_dir)
    return M.score(model, model_features(spark, tables_dir)).select("id", "score")


def tune_decision_threshold(
    spark: SparkSession, tables_dir: str, cost_fp: float = COST_FP, cost_fn: float = COST_FN
) -> DataFrame:
    """Choose the lowest-cost grid threshold on the newest fifth of transactions; store it as the policy."""
    model = load_model(spark, tables_dir)
    scored = labelled_scores(model, chronological_holdout(model_features(spark, tables_dir)))
    check = scored.agg(F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1")).first()
    if check["n0"] == 0 or check["n1"] == 0:
        raise ValueError(f"holdout lacks a label value: {check.asDict()}")
    root = model_store(spark, tables_dir)
    path = new_folder(root, "policies")
    write_policy(lowest_cost_policy(scored, cost_fp, cost_fn), path)
    publish(spark, root, {"policy": path})
    return read_policy(spark, path)


def stored_policy(spark: SparkSession, tables_dir: str, require: bool = False) -> DataFrame:
    """The current policy for these transactions.

    When none exists it is tuned first, or, with ``require``, the job fails.
    """
    path = current(spark, model_store(spark, tables_dir)).get("policy")
    if path:
        return read_policy(spark, path)
    if require:
        raise FileNotFoundError(f"no decision policy stored for {tables_dir}; run tune_decision_threshold first")
    return tune_decision_threshold(spark, tables_dir)


def decided(model: PipelineModel, feats: DataFrame, threshold: float, model_version: str) -> DataFrame:
    """``id, ts, card_id, amount`` with score and decision; the amount is that of ``feats``."""
    scored = M.score(model, feats.select("id", "ts", "card_id", *MODEL_FEATURES))
    return scored.select(
        "id",
        "ts",
        "card_id",
        "amount",
        "score",
        F.lit(float(threshold)).alias("threshold"),
        (F.col("score") >= F.lit(float(threshold))).alias("is_fraud"),
        F.lit(model_version).alias("model_version"),
    )


def score_feature_batch(
    spark: SparkSession,
    tables_dir: str,
    model_version: str = "v1",
    decision_log: str | None = None,
    require_policy: bool = False,
) -> DataFrame:
    """Score every stored transaction, decide at the policy threshold and append to the decision log.

    ``require_policy`` makes the job fail when no policy has been stored
    instead of tuning one first.  Each run decides everything anew;
    ``score_feature_batch_incremental`` in ``plans.decisions`` decides only
    what has no decision yet.
    """
    model = load_model(spark, tables_dir)
    threshold = stored_policy(spark, tables_dir, require=require_policy).first()["best_threshold"]
    decisions = decided(model, model_features(spark, tables_dir), threshold, model_version)
    return append_decisions(
        decisions.withColumn("latency_ms", F.lit(None).cast("double")), decision_log or artifact_dir(spark, "decision-log", tables_dir)
    )


def model_quality_drift(spark: SparkSession, tables_dir: str, split_ts: str = "2024-02-20 00:00:00") -> DataFrame:
    """Quality of the saved model on the baseline and current sides at the policy threshold."""
    model = load_model(spark, tables_dir)
    threshold = stored_policy(spark, tables_dir).first()["best_threshold"]
    scored = M.score(model, model_features(spark, tables_dir, keep_raw_label=True))
    rows = scored.filter(F.col("raw_label").isin(0, 1)).select(
        F.when(F.col("ts") < F.lit(split_ts).cast("timestamp_ntz"), F.lit(BASELINE)).otherwise(F.lit(CURRENT)).alias("side"),
        F.col("raw_label").alias("y"),
        F.col("score").alias("s"),
    )
    return E.quality_by_side(rows, threshold)
