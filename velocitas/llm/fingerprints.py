"""Exchange of sorted fingerprints between chunks of rows and the owners of hash ranges.

A chunk is a bounded set of rows that stays where it was written, in a table
bucketed by chunk.  It sends each owner its distinct fingerprints in that range
as Golomb-Rice codes of the gaps; the owner's answer has one entry for each, in
the same order.  Answers therefore meet their rows without moving them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from velocitas.session import run_dir, shuffle_partitions

MESSAGE = "owner int, chunk long, n long, first string, shift int, quotients binary, remainders binary, counts binary"
ANSWER = "chunk long, owner int, answer binary"


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Sorted distinct uint64 values as (first value, shift, unary quotients, packed remainders) of their gaps."""
    if len(values) < 2:
        return (int(values[0]) if len(values) else 0), 0, b"", b""
    gaps = np.diff(values)
    shift = max(0, int(gaps.astype("float64").mean() * 0.69).bit_length() - 1)
    quotients = (gaps >> np.uint64(shift)).astype("int64")
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, "uint8")
    unary[ends] = 1
    remainders = np.empty((len(gaps), shift), "uint8")
    for place in range(shift):
        remainders[:, place] = (gaps >> np.uint64(place)) & np.uint64(1)
    return int(values[0]), shift, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(n: int, first: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    if n == 0:
        return np.zeros(0, "uint64")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, "uint8")))[: n - 1]
    gaps = (np.diff(ends, prepend=-1) - 1).astype("uint64") << np.uint64(shift)
    if shift:
        bits = np.unpackbits(np.frombuffer(remainders, "uint8"), count=(n - 1) * shift).reshape(n - 1, shift)
        for place in range(shift):
            gaps |= bits[:, place].astype("uint64") << np.uint64(place)
    return np.uint64(first) + np.concatenate([np.zeros(1, "uint64"), np.cumsum(gaps, dtype="uint64")])


def _owners(prints: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each fingerprint; ascending fingerprints have ascending owners."""
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype("int64")


def send(prints: np.ndarray, chunk: int, owners: int, counts: np.ndarray | None = None) -> pd.DataFrame:
    """A chunk's messages: its sorted distinct ``prints`` by owner, with how often it has each, if asked (up to 255)."""
    at = np.searchsorted(_owners(prints, owners), np.arange(owners + 1))
    rows = []
    for owner in np.flatnonzero(np.diff(at)):
        part = slice(at[owner], at[owner + 1])
        first, shift, quotients, remainders = golomb_encode(prints[part])
        own = b"" if counts is None else np.minimum(counts[part], 255).astype("uint8").tobytes()
        rows.append((owner, chunk, part.stop - part.start, str(first), shift, quotients, remainders, own))
    return pd.DataFrame(rows, columns=["owner", "chunk", "n", "first", "shift", "quotients", "remainders", "counts"])


def answer(reply: Callable[[np.ndarray], bytes]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """An owner's work: total each fingerprint over all messages and ``reply`` to each with its totals."""

    def run(messages: pd.DataFrame) -> pd.DataFrame:
        parts = [golomb_decode(m.n, int(m.first), m.shift, m.quotients, m.remainders) for m in messages.itertuples()]
        counts = [np.frombuffer(m.counts, "uint8") if m.counts else np.ones(m.n, "uint8") for m in messages.itertuples()]
        _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(counts))[inverse]
        replies = [reply(own) for own in np.split(totals, np.cumsum([len(p) for p in parts])[:-1])]
        return messages[["chunk", "owner"]].assign(answer=replies)

    return run


def chunked(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``rows`` bucketed by their ``chunk``, each task its own; returns the table and its name, to be dropped after use."""
    spark = rows.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    rows.write.bucketBy(shuffle_partitions(spark), "chunk").option("path", run_dir(spark, name)).saveAsTable(table)
    return spark.table(table), table
