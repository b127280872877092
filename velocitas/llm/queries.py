"""Ready-made jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.llm import exact_dedup, line_dedup, line_quality, merkle, near_dedup, packing, pii, prefix_trie, toxicity, url_filter, vector_search, word_lexicon
from velocitas.llm.common import stored
from velocitas.sources.tables import read_table

# Hosts and paths that are judged by rule; longer rules win.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
TOXIC_FROM = 0.7
BASE_KINDS = ["email", "ip", "card", "phone"]


def _tokenizer(name: str) -> str:
    """A tokenizer file's content, read where the job starts and sent to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of texts that share three quarters of their shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = _tokenizer("word_bpe_49k.json")
    lexicon = word_lexicon.build_lexicon(docs, tokenizer)
    return word_lexicon.encode_and_decode(docs, tokenizer, lexicon).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    return toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))), decision=TOXIC_FROM)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    listed = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind))
    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.tokenize_documents(docs, _tokenizer("byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(stored(pieces, "pieces")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that too many of its source's documents repeat."""
    cleaned = line_dedup.drop_boilerplate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_dropped")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or else by its likeness to ruled ones."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, judged line by line."""
    judged = line_quality.judge_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    report = F.col("line_quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[report[c].alias(c) for c in [*counts, "base_failed", "kept", "lost_share"]], F.size(report["cut_lines"]).alias("n_cut_lines")
    )


def document_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, with each proof folded from ``found_text``, the text as it is found later."""
    digest = lambda text: merkle.row_digest("doc_id", "source", "lang", "n_chars", text)
    leaves = docs.select(
        "doc_id", "lang", digest("text").alias("leaf"), F.when(~F.col("found_text").eqNullSafe(F.col("text")), digest("found_text")).alias("changed")
    )
    manifest = merkle.build_manifest(leaves)
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold_proof(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, with a digest of the conversations that end at each node."""
    paths = prefix_trie.conversation_paths(turns, conversations)
    no_end = F.sha2(F.lit(""), 256)
    return (
        prefix_trie.prefix_trie(paths)
        .join(prefix_trie.ended_digests(paths), "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", no_end))
        .drop("node")
    )
