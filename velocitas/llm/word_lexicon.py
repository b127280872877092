"""Encode and decode texts with a word-based byte-pair tokenizer, through a lexicon of frequent words.

The frequent words of the corpus, counted over all its texts, are compiled
with their token ids into a minimal acyclic transducer: words share prefixes
and suffixes, and each arc carries the number of words it skips, so the sum
along a word's path is its number and points to its ids.  The automaton is one
flat file that Spark copies to every executor, where tasks memory-map it.
Words outside the lexicon are merged pair by pair, which gives the same ids.

Encoding and decoding follow a tokenizer file of the ``tokenizers`` library
whose model is BPE with word ends: texts are composed (NFC) and lower-cased,
white space separates words, and the file's special tokens stand for
themselves.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from velocitas.llm.common import stored

WORD_END = "</w>"
OUTPUT_ROWS = 250
CACHED_CHUNKS = 200_000
CHUNK_END = b"\xff" * 4  # ids stay below 2^24, so their last byte is 0

# How the tokenizer splits normalized text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Outside these characters lower-casing one at a time and splitting at white
# space already give what the tokenizer's own normalizer does.
UNUSUAL = regex.compile(r"[\x1c-\x1f\u0300-\u200f\u2028-\U0010ffff]")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairMerger:
    """Token ids of words by merging pairs, lowest rank first, for many words in one call.

    The merging itself is tiktoken's.  It knows no word ends, so a line break,
    which no word holds, stands for one: it joins the last byte of its word
    before all other pairs.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        byte_of = {c: b for b, c in byte_alphabet().items()}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        tokens = sorted(model["vocab"].keys() - set(merged), key=lambda t: (len(t), t)) + merged
        ranks, ids = {}, []
        for token in tokens:
            word_end = token.endswith(WORD_END)
            if all(c in byte_of for c in token.removesuffix(WORD_END)):
                ranks[bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + b"\n" * word_end] = len(ids)
                ids.append(model["vocab"][token])
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.ids_of = np.array(ids, "<u4")
        self.ends = np.zeros(len(ids), bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(b"\n")]] = True

    def ids(self, words: list[str]) -> list[np.ndarray]:
        if not words:
            return []
        ranks = np.array(self.encoding.encode_ordinary("\n".join(words) + "\n"))
        ids, ends = self.ids_of[ranks], (np.flatnonzero(self.ends[ranks]) + 1).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> np.ndarray:
    """The minimal automaton of the words with their ids, as one flat int32 array.

    Words are added in order; once the next word leaves a branch, its states
    are final and each one equal to an earlier state is replaced by it.
    """
    words = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []

    def close(node: list) -> int:
        state = (node[0], tuple(node[1]))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    path: list[list] = [[False, []]]
    previous = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([previous, word]))
        while len(path) > common + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], close(node)))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = path[-1][0] or bool(word)
        previous = word
    root = close(path[0])

    size = np.zeros(len(states), "int64")
    arcs = []
    for number, (final, own) in enumerate(states):  # a state follows all states it leads to
        skipped = int(final)
        for byte, target in own:
            arcs.append((number << 8 | byte, target, skipped))
            skipped += size[target]
        size[number] = skipped
    table = np.array(arcs, "int32").reshape(-1, 3)
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    head = [len(arcs), len(states), len(words), root]
    return np.concatenate([head, table.T.ravel(), [s[0] for s in states], ends, [i for own in ids for i in own]]).astype("int32")


class Lexicon:
    """Look up many words at once in a compiled lexicon."""

    def __init__(self, flat: np.ndarray):
        arcs, states, words, self.root = map(int, flat[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        self.keys, self.targets, self.skips, self.final, self.ends = (flat[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = flat[cuts[-1] :]

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for words that are not in the lexicon."""
        if not len(self.keys):
            return [None] * len(words)
        lengths = np.array([len(w) for w in words], "int64")
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), "uint8")
        state, number = np.full(len(words), self.root, "int64"), np.zeros(len(words), "int64")
        active, place = np.flatnonzero(lengths > 0), 0
        state[lengths == 0] = -1
        while len(active):
            key = state[active] << 8 | text[starts[active] + place]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            number[active] += self.skips[arc]
            state[active] = np.where(hit, self.targets[arc], -1)
            place += 1
            active = active[hit & (lengths[active] > place)]
        known = (state >= 0) & (self.final[state] == 1)
        number[~known] = 0
        starts, ends = self.ends[number].tolist(), self.ends[number + 1].tolist()
        return [self.ids[a:b] if k else None for k, a, b in zip(known.tolist(), starts, ends)]


class WordSplitter:
    """Split texts into chunks, between which no word reaches, and chunks into words."""

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(r"\n|(?<= )[^\n]+|" + WORDS)
        self.bytes = {c: b for b, c in byte_alphabet().items()}
        self.library: Tokenizer | None = None

    def chunks(self, text: str) -> list[str]:
        """Special tokens come as they are, all else in lower case; a leading space marks a chunk that is one word."""
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._chunks(p))]
        return self._chunks(text)

    def _chunks(self, text: str) -> list[str]:
        if not UNUSUAL.search(text):
            return text.lower().split()
        self.library = self.library or Tokenizer.from_str(self.json)
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [" " + bytes(self.bytes[c] for c in w).decode() for w, _ in words]

    def words_of(self, chunks: Iterable[str]) -> list[str]:
        """The words of all chunks that aren't special tokens, in one list; a line break follows those of each chunk."""
        return self.words.findall("".join([c + "\n" for c in chunks]))


def _count_words(tokenizer_json: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter, chunks = WordSplitter(tokenizer_json), Counter()

        def flushed() -> pd.DataFrame:
            words: defaultdict[str, int] = defaultdict(int)
            for special in splitter.special:
                chunks.pop(special, None)
            counts = iter([*chunks.values(), 0])
            n = next(counts)
            for word in splitter.words_of(chunks):
                if word == "\n":
                    n = next(counts)
                else:
                    words[word] += n
            chunks.clear()
            return pd.DataFrame({"word": pd.Series(list(words), dtype="object"), "n": pd.Series(list(words.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                chunks.update(splitter.chunks(text))
                if len(chunks) > CACHED_CHUNKS:
                    yield flushed()
        yield flushed()

    return run


def build_lexicon(docs: DataFrame, tokenizer_json: str, *, text: str = "text", words: int = 100_000) -> str:
    """Compile up to ``words`` of the most frequent words of all texts; return the name of the file every executor gets.

    The file is made on the machine that runs the driver program and handed to
    ``addFile``, which copies it to each executor, also to later ones.
    """
    counted = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).mapInPandas(_count_words(tokenizer_json), "word string, n long")
    totals = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("rank", F.floor(16 * F.log2("n"))), "word_counts")
    least, kept = 0, 0  # whole classes of like frequency, the most frequent first
    for row in totals.groupBy("rank").count().orderBy(F.desc("rank")).collect():
        kept += row["count"]
        if kept > words:
            least = row["rank"] + 1
            break
    frequent = totals.where(F.col("rank") >= least).select("word").collect()
    ids = PairMerger(tokenizer_json).ids([r["word"] for r in frequent])
    flat = compile_lexicon({r["word"].encode(): own for r, own in zip(frequent, ids)})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, flat)
    docs.sparkSession.sparkContext.addFile(path)
    return name


class WordEncoder:
    """Texts to ids; remembers the ids of recent chunks as little-endian bytes."""

    def __init__(self, tokenizer_json: str, lexicon: Lexicon):
        self.splitter, self.merger, self.lexicon = WordSplitter(tokenizer_json), PairMerger(tokenizer_json), lexicon
        self.special = {token: number.to_bytes(4, "little") for token, number in self.splitter.special.items()}
        self.known = dict(self.special)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        split = [self.splitter.chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known = dict(self.special)
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        words = self.splitter.words_of(new)
        distinct = list({*words} - {"\n"})
        ids = {w: found.tobytes() for w, found in zip(distinct, self.lexicon.find([w.encode() for w in distinct])) if found is not None}
        unseen = [w for w in distinct if w not in ids]
        ids |= {w: own.tobytes() for w, own in zip(unseen, self.merger.ids(unseen))}
        ids["\n"] = CHUNK_END
        self.known.update(zip(new, b"".join(map(ids.__getitem__, words)).split(CHUNK_END)))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def _shared_encoder(tokenizer_json: str, lexicon: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs one after another."""
    return WordEncoder(tokenizer_json, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))


def _replaced(df: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name.lower() != column.lower()] + [T.StructField(column, kind)])


def _encoding(tokenizer_json: str, lexicon: str, text: str, ids: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _shared_encoder(tokenizer_json, lexicon)
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS):
                part = batch.iloc[start : start + OUTPUT_ROWS]
                yield part.assign(**{ids: encoder.encode(t if isinstance(t, str) else "" for t in part[text])})

    return run


def _decoding(tokenizer_json: str, ids: str, decoded: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed = json.loads(tokenizer_json)
        tokens = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        name = tokens.__getitem__
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS):
                part = batch.iloc[start : start + OUTPUT_ROWS]
                yield part.assign(**{decoded: [" ".join(map(name, np.frombuffer(b, "<u4").tolist())) for b in part[ids]]})

    return run


def encode_texts(docs: DataFrame, tokenizer_json: str, lexicon: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with their token ids in column ``ids``: little-endian unsigned 32-bit numbers in one binary.

    Whole texts are encoded; null counts as empty and gives no ids.  An
    existing column of that name is replaced.
    """
    return docs.mapInPandas(_encoding(tokenizer_json, lexicon, text, ids), _replaced(docs, ids, T.BinaryType()))


def decode_ids(encoded: DataFrame, tokenizer_json: str, *, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids, special tokens included, in column ``decoded``.

    A tokenizer without a decoder of its own joins the tokens with spaces.
    """
    return encoded.mapInPandas(_decoding(tokenizer_json, ids, decoded), _replaced(encoded, decoded, T.StringType()))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, lexicon: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, decoded``: both steps in one pass, so that each task needs one Python worker."""
    encode, decode = _encoding(tokenizer_json, lexicon, text, "ids"), _decoding(tokenizer_json, "ids", "decoded")
    rows = lambda parts: (p.drop(columns=text) for p in parts)
    schema = T.StructType([docs.schema[key], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.select(key, text).mapInPandas(lambda batches: decode(rows(encode(batches))), schema)
