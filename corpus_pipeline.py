"""Turn a table of raw documents into packed training sequences.

Each stage takes what its predecessor kept.  Its result is written to the
shared folder, and the next stage starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.llm import line_dedup, near_dedup, pii, queries, toxicity
from velocitas.llm.common import broadcast_up_to, stored
from velocitas.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    model = queries.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity.score") < queries.TOXIC_FROM).select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that fill their source's pages."""
    return _measured(line_dedup.drop_boilerplate_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that link as near duplicates, the one with the smallest id."""
    groups = near_dedup.near_duplicates(docs)
    dropped = stored(groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct(), "near_copies")
    return docs.join(broadcast_up_to(dropped, 1_000_000), "doc_id", "left_anti").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _measured(pii.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
