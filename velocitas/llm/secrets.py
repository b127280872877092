"""Find secrets such as keys, tokens and passwords, with a random forest against false alarms.

One pattern proposes long runs of key-like characters, another every value that
is assigned to a name like those of secrets, whatever its length or characters.
The forest, trained on labelled findings, judges each by its length, how its characters change class,
how much of it dictionary words cover, the path it was found under and the
words around it.  Everything runs as column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import PLACED, placed_matches, text_after, text_before, text_or_empty

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"

# A name such as db_password or "token", the sign that assigns, and an opening quote.
SECRET_WORD = r"(?:passw|passphrase|passcode|pwd|secret|token|key|credential|auth|bearer|private)"
ASSIGNS = SECRET_WORD + r"""[A-Za-z0-9_.-]*+["'\]]{0,2}+\s{0,9}+(?:=>|:=|={1,3}|:)\s{0,9}+(?:(?:bearer|basic)\s++)?+["']?+"""
# Up to the closing quote; without quotes up to a space, less the punctuation of the sentence around it.
VALUE = r"""(?:(?<=")(?!")[^"\r\n]++(?=")|(?<=')(?!')[^'\r\n]++(?=')|[^\s"']*[^\s"',;.)\]}]|[^\s"']+)"""
# The look-ahead holds the whole assignment, so that one inside another's value is found too.
ASSIGNMENT = f"(?i)(?=((?>{ASSIGNS}){VALUE})){SECRET_WORD}"
CONTEXT_CHARS = 30

# Words that ordinary identifiers, paths and sample values are made of.
DICTIONARY = "account|address|article|build|chapter|class|client|config|content|data|date|default|demo|document|download|dummy|example|file|group|header|image|index|item|library|license|list|message|model|module|name|number|order|page|paragraph|product|project|record|release|report|sample|section|server|service|session|station|system|table|test|title|type|user|value|version|window|your|password|required|forgot|change|enter|none|null|true|false|environ|here"
NAMES_A_SECRET = r"passw|pwd|secret|token|api.?key|access.?key|private|credential|auth|bearer"
NAMES_A_DIGEST = r"sha|md5|checksum|digest|commit|revision|uuid|order|invoice|isbn|card|phone|serial"
SAMPLE_PATH = r"test|example|sample|fixture|mock|docs?\b"

FEATURES = ["length", "digits", "upper", "lower", "symbols", "changes", "distinct", "covered", "sample_path", "assigned", "names_secret", "names_digest", "followed_by_quote"]


def _assigned_values(text: Column) -> Column:
    """Values assigned to names of secrets, with their places."""
    value = lambda s: F.regexp_replace(s["value"], f"(?i)^(?>{ASSIGNS})", "")
    return F.transform(
        placed_matches(text, ASSIGNMENT, 1),
        lambda s: F.struct(value(s).alias("value"), (s["end"] - F.length(value(s))).alias("start"), s["end"].alias("end")),
    )


def candidates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``id, path, value, start, end, before, after`` of every candidate in the whole texts.  Candidates may overlap."""
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), text_or_empty(text).alias("text"))
    body = F.col("text")
    # Most texts have neither kind; those are read once for each.
    if_any = lambda pattern, values: F.when(body.rlike(pattern), values).otherwise(F.array().cast(PLACED))
    every = F.array_union(if_any(CANDIDATE, placed_matches(body, CANDIDATE)), if_any(ASSIGNMENT, _assigned_values(body)))
    found = own.where(body.rlike(CANDIDATE) | body.rlike(ASSIGNMENT)).withColumn("found", F.explode(every))
    start, end = F.col("found.start"), F.col("found.end")
    return found.select("id", "path", "found.*", text_before(F.col("text"), start, CONTEXT_CHARS).alias("before"), text_after(F.col("text"), end, CONTEXT_CHARS).alias("after"))


def _features(found: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / length
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    flag = lambda column: column.cast("double")
    before = F.lower("before")
    return found.withColumns(
        {
            "length": length.cast("double"),
            "digits": share("[^0-9]"),
            "upper": share("[^A-Z]"),
            "lower": share("[^a-z]"),
            "symbols": share("[A-Za-z0-9]"),
            "changes": F.length(kinds) / length,
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
            "covered": 1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / length,
            "sample_path": flag(F.lower("path").rlike(SAMPLE_PATH)),
            "assigned": flag(before.rlike(r"(?:[=:]|=>)\s*[\"']?$")),
            "names_secret": flag(before.rlike(NAMES_A_SECRET)),
            "names_digest": flag(before.rlike(NAMES_A_DIGEST)),
            "followed_by_quote": flag(F.col("after").rlike("^[\"']")),
        }
    )


def fit_secret_forest(labelled: DataFrame, *, trees: int = 20, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Train on labelled findings: ``value, path, before, after`` and ``label`` (1 a secret, 0 a false alarm)."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    rows = _features(labelled.na.fill("", ["value", "path", "before", "after"]).where("label is not null and value <> ''"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows.withColumn("label", F.col("label").cast("double")))


def find_secrets(docs: DataFrame, forest: PipelineModel, *, key: str = "doc_id", text: str = "text", path: str = "source", least: float = 0.5) -> DataFrame:
    """``id, start, end, value, score``: one row for each finding the forest holds for a secret.

    Places are in code points, end exclusive.  Null and empty texts have no
    findings, a null path tells nothing, repeated rows repeat their findings.
    """
    scored = forest.transform(_features(candidates(docs, key=key, text=text, path=path)))
    score: Column = vector_to_array("probability")[1]
    return scored.select("id", "start", "end", "value", score.alias("score")).where(F.col("score") >= least)
