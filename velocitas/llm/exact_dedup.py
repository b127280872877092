"""Exact duplicates by an exchange of Golomb-coded fingerprints.

1. One scan gives each row a 64-bit fingerprint and the SHA-256 digest of its
   text.  They are written without moving: each task's rows form a chunk, in a
   table bucketed by chunk.
2. Each chunk sorts its fingerprints and sends them to the owners of the hash
   ranges, as Golomb-Rice codes of the gaps between them.
3. An owner finds the fingerprints that several chunks sent and answers each
   chunk with a bitmap in the order of its message.
4. The bitmaps meet their chunks in place, since the table is bucketed.  Rows
   with a fingerprint seen twice are suspects; only they are shuffled.  The
   digest covers every byte of a text, so equal digests verify equal texts at
   32 bytes a row.

A chunk sends each fingerprint once and knows its own repeats, so a text that
makes up a third of all rows costs an owner one code per chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import stored, text_or_empty
from velocitas.llm.fingerprints import ANSWER, MESSAGE, answer, chunked, send
from velocitas.session import shuffle_partitions



def _messages(owners: int):
    return lambda chunk: send(np.unique(chunk["print"].to_numpy().astype("uint64")), chunk["chunk"].iloc[0], owners)


def _repeated(totals: np.ndarray) -> bytes:
    return np.packbits(totals > 1).tobytes() + len(totals).to_bytes(8, "little")


def _suspects(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    bits = [np.unpackbits(np.frombuffer(a[:-8], "uint8"), count=int.from_bytes(a[-8:], "little")) for a in answers.sort_values("owner")["answer"]]
    _, inverse, counts = np.unique(chunk["print"].to_numpy().astype("uint64"), return_inverse=True, return_counts=True)
    elsewhere = np.concatenate([*bits, np.zeros(0, "uint8")]).astype(bool)
    return chunk.assign(suspect=elsewhere[inverse] | (counts[inverse] > 1))[["id", "row", "digest", "suspect"]]


def exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Texts are equal when every byte is; null counts as empty.  Of a group of
    equal texts the row with the largest key stays, and one of them if that
    key repeats.  ``key`` must be a whole number.  An empty table gives none.
    """
    spark = docs.sparkSession
    body = text_or_empty(text)
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(body).alias("print"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
        F.spark_partition_id().cast("long").alias("chunk"),
    )
    chunks, table = chunked(rows, "fingerprints")
    messages = chunks.select("chunk", "print").groupBy("chunk").applyInPandas(_messages(shuffle_partitions(spark)), MESSAGE)
    answers = messages.groupBy("owner").applyInPandas(answer(_repeated), ANSWER)
    marked = stored(
        chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_suspects, "id long, row long, digest binary, suspect boolean"),
        "suspects",
    )
    spark.sql(f"DROP TABLE {table}")

    suspects = marked.where("suspect").drop("suspect")
    groups = stored(
        suspects.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "groups"
    )
    alone = marked.where("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    grouped = suspects.join(groups, "digest").select("id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return alone.union(grouped).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
