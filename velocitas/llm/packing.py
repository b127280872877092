"""Pack tokenized documents into as few training sequences as possible.

Tokenizing gives pieces of at most ``length`` tokens.  Only their lengths are
packed: random groups of ``GROUP`` pieces each go to one task, which places
every piece, longest first, into the fullest sequence that has room (best
fit).  A local search then moves a piece, or exchanges one for one or two for
one, between underfull sequences.  Each step raises the sum of squared fills,
so it draws tokens out of the emptiest sequence until that one is empty.
Best fit leaves a group at most one sequence that is half full or less.  These
are opened again and packed together, until they are one group.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import stored
from velocitas.llm.word_lexicon import byte_alphabet

GROUP = 50_000
OUTPUT_ROWS = 500
CACHED_CHUNKS = 300_000
PIECES = "id long, piece int, start long, length long, ids binary"

# The split pattern of the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that are too long for that pattern, which backtracks over them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteEncoder:
    """Texts to ids of a byte-level BPE tokenizer file, as little-endian unsigned 32-bit numbers.

    Where a text has no white space next to white space, a space starts each
    chunk and no token reaches over it, so chunks are encoded once and
    remembered.  Other texts, and those with white space other than spaces and
    line breaks, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        byte_of = {c: b for b, c in byte_alphabet().items()}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.whole = ["  ", "\n\n", "\n ", " \n", *special]
        encode = self._encode

        class Chunks(dict):
            def __missing__(self, chunk: str) -> bytes:
                self[chunk] = found = encode(" " + chunk)
                return found

        self.chunks = Chunks()

    def _encode(self, text: str) -> bytes:
        ids, at = array("I"), 0
        for run in LONG_BLANK.finditer(text):
            # A run is one unit, but for its last character if a word follows.
            end = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode(text[at : run.start()], allowed_special="all"))
            ids.extend(self.blank.encode(text[run.start() : end]))
            at = end
        ids.extend(self.encoding.encode(text[at:], allowed_special="all"))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        if any(part in text for part in self.whole) or not text.replace("\n", "").isprintable():
            return self._encode(text)
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.chunks.__getitem__, rest))


def tokenize_documents(docs: DataFrame, tokenizer_json: str, *, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 0) -> DataFrame:
    """``id, piece, start, length, ids``: each document's ids with ``end_id`` behind them, in pieces.

    Only documents longer than ``length`` are cut, into pieces of that length
    behind a first one that holds what is left over.  A null text is empty and
    gives one piece with the end id alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(tokenizer_json)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), OUTPUT_ROWS):
                rows = []
                for key_, text_ in batch.iloc[at : at + OUTPUT_ROWS].itertuples(index=False):
                    ids = encoder.encode(text_ or "") + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                    rows += [(key_, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInPandas(run, PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, into the fullest bin with room."""
    open_bins: list[list[list[int]]] = [[] for _ in range(size + 1)]  # by room left
    rooms = 0  # bit r is set if some bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fits = rooms >> n
        room = n + (fits & -fits).bit_length() - 1 if fits else size
        own = open_bins[room].pop() if fits else []
        if fits and not open_bins[room]:
            rooms ^= 1 << room
        own.append(i)
        open_bins[room - n].append(own)
        rooms |= 1 << (room - n)
    return [own for bins in open_bins for own in bins]


def _step(own: np.ndarray, others: np.ndarray, lengths: np.ndarray, bin_of: np.ndarray, room: np.ndarray) -> tuple[list[int], list[int], int] | None:
    """The pieces to give, those to take back and the bin to exchange with, for the most tokens moved.

    ``own`` are the giver's pieces, ``others`` those of the other underfull
    bins.  One for one and moves come first, two for one if there are none.
    """
    sizes, rooms = lengths[others], room[bin_of[others]]
    found: tuple[int, list[int], list[int], int] | None = None
    for a in own:
        n = lengths[a]
        gain = np.where(rooms >= n, n, np.where((sizes < n) & (n - sizes <= rooms), n - sizes, 0))
        best = int(gain.argmax())
        if gain[best] > (found[0] if found else 0):
            back = [] if gain[best] == n else [int(others[best])]
            found = int(gain[best]), [int(a)], back, int(bin_of[others[best]])
    if not found and len(own) > 1:
        first, second = np.triu_indices(len(own), 1)
        totals, pairs = np.unique(lengths[own[first]] + lengths[own[second]], return_index=True)
        for n, pair in zip(totals, pairs):
            gain = np.where((sizes < n) & (n - sizes <= rooms), n - sizes, 0)
            best = int(gain.argmax())
            if gain[best] > (found[0] if found else 0):
                found = int(gain[best]), [int(own[first[pair]]), int(own[second[pair]])], [int(others[best])], int(bin_of[others[best]])
    return found[1:] if found else None


def improve(bin_of: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Empty underfull bins by moves and swaps that raise the sum of squared fills; returns each piece's bin.

    Tokens leave the emptiest bin for fuller ones.  A bin that has no step left
    is closed.  It ends when the open bins have less room than one bin.
    """
    bin_of = bin_of.copy()
    room = size - np.bincount(bin_of, lengths, minlength=0).astype("int64")
    is_open = room > 0
    while room[is_open].sum() >= size:
        giver = int(np.where(is_open, room, -1).argmax())
        inside = bin_of == giver
        step = _step(np.flatnonzero(inside), np.flatnonzero(is_open[bin_of] & ~inside), lengths, bin_of, room) if is_open.sum() > 1 else None
        if step is None:
            is_open[giver] = False
            continue
        given, back, taker = step
        moved = int(lengths[given].sum() - lengths[back].sum())
        bin_of[given], bin_of[back] = taker, giver
        room[giver] += moved
        room[taker] -= moved
        is_open[taker] = room[taker] > 0
        is_open[giver] = room[giver] < size
    return bin_of


def _pack(size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins = best_fit(lengths.tolist(), size)
        bin_of = np.empty(len(lengths), "int64")
        bin_of[np.concatenate(bins)] = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        placed = group.assign(bin=improve(bin_of, lengths, size)).sort_values("bin", kind="stable")
        by_bin = placed.groupby("bin")["length"]
        return placed.assign(offset=by_bin.cumsum() - placed["length"], fill=by_bin.transform("sum"))

    return run


def pack_pieces(pieces: DataFrame, *, length: int = 2048) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``length``) placed by ``sequence_id`` and ``offset``.

    Every sequence is filled from offset 0 without gaps.  ``pieces`` should be
    a stored table: it is read several times.  An empty table gives none.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", group long, bin long, offset long, fill long"
    columns, done, turn = pieces.columns, None, 0
    while True:
        groups = max(1, math.ceil(pieces.count() / GROUP))
        grouped = pieces.withColumn("group", F.floor(F.rand(turn) * groups))
        packed = stored(grouped.groupBy("group").applyInPandas(_pack(length), schema), "packed")
        numbered = packed.withColumn("sequence_id", F.lit(turn << 56) + F.col("group") * (1 << 20) + F.col("bin"))
        closed = numbered if groups == 1 else numbered.where(F.col("fill") * 2 > length)
        closed = closed.select(*columns, "sequence_id", "offset")
        done = closed if done is None else done.union(closed)
        if groups == 1:
            return done
        pieces, turn = packed.where(F.col("fill") * 2 <= length).select(columns), turn + 1


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` from placed pieces that still carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
