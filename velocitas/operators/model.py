"""The class-weighted boosted-tree fraud classifier and its staged evaluation.

The model is a ``PipelineModel`` of a ``VectorAssembler`` over the 35 inputs
in saved order and a ``GBTClassificationModel``; the assembler carries the
ordered feature list, so loading the model restores it.

Early stopping watches validation ROC-AUC with a patience of 50 rounds.
MLlib's own trainer cannot do that, nor go on from a fitted model, so the trees
come from ``operators.boosting``, which adds rounds to those it has.  The final
model is the trees up to the best round.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocitas.columns import MODEL_FEATURES
from velocitas.operators.boosting import Boosting, Tree
from velocitas.operators.evaluation import log_loss, roc_auc


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting settings; defaults follow the fraud model's specification.

    A leaf-wise 64-leaf tree becomes a depth-6 tree (at most 64 leaves).
    """

    learning_rate: float = 0.05
    max_rounds: int = 2000
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    feature_fraction: float = 0.8
    leaf_penalty: float = 1.0
    seed: int = 42
    patience: int = 50
    first_fit_rounds: int = 100


def assembler(features: list[str] = MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def pipeline_model(spark: SparkSession, trees: list[Tree], edges: list, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Assembler and classifier of ``trees``, whose bins end at ``edges``."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    # Each class is looked up once; there are some hundred nodes in a tree.
    nodes = jvm.org.apache.spark.ml.tree
    leaf, inner, split = nodes.LeafNode, nodes.InternalNode, nodes.ContinuousSplit
    stats = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(gateway.new_array(jvm.double, 3), 0)

    def node(tree: Tree, i: int):
        column = tree.inputs[i]
        if column < 0:
            return leaf(tree.values[i], 0.0, stats)
        cut = split(column, float(edges[column][tree.cuts[i]]))
        left = tree.left[i]
        return inner(tree.values[i], 0.0, 0.0, node(tree, left), node(tree, left + 1), cut, stats)

    regressor = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    members, weights = gateway.new_array(regressor, len(trees)), gateway.new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        # MLlib's margin is half the log-odds.
        members[i], weights[i] = regressor(node(tree, 0), len(features)), 0.5
    uid = f"GBTClassifier_{uuid.uuid4().hex[:12]}"
    classifier = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(uid, members, weights, len(features), 2))
    return PipelineModel([assembler(features), classifier.setFeaturesCol("features")])


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Add the fraud probability of each row (inputs must be filled, no nulls or NaN)."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def gbt_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def leaf_values(gbt: GBTClassificationModel) -> list[list[float]]:
    """Per tree, the leaf predictions in leaf-index order (left to right)."""
    return [[float(v) for v in re.findall(r"Predict: (\S+)", t.toDebugString)] for t in gbt.trees]


def staged_margins(model: PipelineModel, df: DataFrame, key: str = "id") -> DataFrame:
    """Margin of every row after each round: ``(key, round, margin)`` for rounds 1..M.

    Leaf indices come from one transform; contributions ``weight * leaf value``
    come from a broadcast join with the leaf table (bounded by trees x 64) and
    are summed per row in tree order.
    """
    gbt = gbt_stage(model)
    spark = df.sparkSession
    values = leaf_values(gbt)
    weights = list(gbt.treeWeights)
    table = spark.createDataFrame(
        [(t, leaf, weights[t] * v) for t, leaves in enumerate(values) for leaf, v in enumerate(leaves)],
        "tree int, leaf int, contribution double",
    )
    gbt.setLeafCol("_leaf")
    leaves = model.transform(df).select(key, F.posexplode(vector_to_array("_leaf")).alias("tree", "_l"))
    gbt.setLeafCol("")
    contrib = leaves.select(key, "tree", F.col("_l").cast("int").alias("leaf")).join(F.broadcast(table), ["tree", "leaf"])
    upto = Window.partitionBy(key).orderBy("tree").rowsBetween(Window.unboundedPreceding, 0)
    return contrib.select(key, (F.col("tree") + 1).alias("round"), F.sum("contribution").over(upto).alias("margin"))


def margin_probability(margin: Column) -> Column:
    """MLlib's logistic-loss GBT probability of the positive class, 1 / (1 + exp(-2 m))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def validation_curve(model: PipelineModel, validation: DataFrame) -> DataFrame:
    """Validation ROC-AUC and log loss of the model cut to each round k = 1..M."""
    margins = staged_margins(model, validation.select("id", *MODEL_FEATURES))
    probs = margins.join(validation.select("id", "label"), "id").select(
        "round", F.col("label").alias("y"), margin_probability(F.col("margin")).alias("s")
    )
    auc = roc_auc(probs, by=["round"]).select("round", F.col("roc_auc").alias("validation_auc"))
    loss = probs.groupBy("round").agg(F.avg(log_loss(F.col("s"), F.col("y"))).alias("validation_logloss"))
    return auc.join(loss, "round").select(F.col("round").cast("int"), "validation_auc", "validation_logloss")


def best_round(curve_rows: list, patience: int) -> tuple[int, float]:
    """The round with the highest validation AUC before the first ``patience`` rounds without a gain."""
    best, best_auc = 1, None
    for r in sorted(curve_rows, key=lambda r: r["round"]):
        auc = r["validation_auc"]
        if r["round"] > best + patience:
            break
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = r["round"], auc
    return best, best_auc


def fit_with_early_stopping(
    train: DataFrame, validation: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> tuple[PipelineModel, DataFrame, int, float, int]:
    """Fit, watch validation AUC per round, and keep the trees up to the best round.

    Rounds are added until the best one is ``patience`` rounds behind the last
    or ``max_rounds`` is hit.  Returns the final model,
    the validation curve for rounds 1..K, the best round, its AUC and
    K = min(max_rounds, best + patience).
    """
    spark = train.sparkSession
    boosting = Boosting(train, validation, MODEL_FEATURES, settings.max_bins)
    rows, upto = [], min(settings.first_fit_rounds, settings.max_rounds)
    while len(rows) < upto:
        quality = boosting.add_rounds(
            upto - len(rows),
            settings.seed,
            settings.feature_fraction,
            depth=settings.max_depth,
            least_rows=settings.min_rows_per_leaf,
            penalty=settings.leaf_penalty,
            rate=settings.learning_rate,
        )
        rows += [{"round": i, "validation_auc": auc, "validation_logloss": loss} for i, (auc, loss) in enumerate(quality, len(rows) + 1)]
        best, best_auc = best_round(rows, settings.patience)
        upto = min(best + settings.patience, settings.max_rounds)
    boosting.close()
    curve = spark.createDataFrame(
        [(r["round"], r["validation_auc"], r["validation_logloss"]) for r in rows[:upto]],
        "round int, validation_auc double, validation_logloss double",
    )
    return pipeline_model(spark, boosting.trees[:best], boosting.edges), curve, best, best_auc, upto
