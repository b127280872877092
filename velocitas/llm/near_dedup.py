"""Group documents that share three quarters of their word shingles, by an exact prefix join.

A document is the set of its distinct shingles (five words in a row).  Two
documents link when their Jaccard similarity reaches the threshold; linked
documents form components.

1. Shingles are hashed and written in chunks.  Through the fingerprint exchange
   every chunk learns how frequent each of its shingles is.  A document with too
   few shingles that any other document has can't link and is done.
2. The rest is ordered by frequency, rarest first.  Any two linked documents
   share at least m of their first ``size - overlap + m`` shingles.  Each
   document takes the m, and with it the prefix, of the least estimated cost:
   longer prefixes are read against more others, but more shared shingles
   leave fewer candidates to verify.
3. Documents equal in all that can be shared are one node.  Nodes with a common
   prefix shingle are first compared with one of them, the pivot, which joins
   large groups of copies at a cost in proportion to their size.  All pairs of
   nodes that are still in different components and share enough prefix
   shingles are then verified.  Pairs inside a component need no check.
4. Nodes with the same pivot form a family.  In a large one, such as a page with
   thousands of edited copies, each node is described by what it lacks and adds
   against the shingles that most of the family has.  The node with the fewest
   changes joins all that are near enough to it.  Two others can only link if
   these counts leave room for it, which most edited copies do not, so few
   pairs within a family are left to verify.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocitas.llm.common import broadcast_up_to, stored
from velocitas.llm.components import connected_components
from velocitas.llm.fingerprints import ANSWER, MESSAGE, answer, chunked, send
from velocitas.session import shuffle_partitions

BLOCK = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
SETS = "chunk long, id long, size long, shingles binary"
NODES = "id long, size long, need long, prefix array<long>, core binary, core_hash long"
MOST_SHARED = 8
CHUNK_ROWS = 2000
# Families of more nodes are searched by what their nodes lack and add; in smaller ones, all pairs are few.
LARGE_FAMILY = 32
# The common shingles of a family are those of most nodes in a sample.  Any set gives the same links, a typical one fastest.
FAMILY_SAMPLE = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, and a random number for each byte."""
    base = 0xD6E8FEB86659FD93
    up, down = np.full(n, base, "uint64"), np.full(n, pow(base, -1, 1 << 64), "uint64")
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), _mixed(np.arange(1, 257, dtype="uint64") * MIX)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; words are runs of bytes that are not ASCII white space."""
    hashes, starts, at = [], [], 0
    data = np.frombuffer(text, "uint8")
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not text[end : end + 1].isspace():
            end += 1
        block = data[at:end]
        inside = np.concatenate([[False], ~((block == 32) | ((block >= 9) & (block <= 13))), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down, codes = _powers(1 << max(BLOCK, len(block)).bit_length())
        total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(codes[block] * up[: len(block)])])
        hashes.append(_mixed((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    return np.concatenate([*hashes, np.zeros(0, "uint64")]), np.concatenate([*starts, np.zeros(0, "int64")])


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct 48-bit shingle hashes of each text; letters A-Z count as lower case.

    A text with fewer words has its whole sequence as one shingle, a text
    without words none.
    """
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    hashes, starts = _words(b"\n".join(parts))
    ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
    factors = _mixed(np.arange(1, words + 1, dtype="uint64")) | np.uint64(1)
    rolled = np.zeros(max(0, len(hashes) - words + 1), "uint64")
    for i, factor in enumerate(factors):
        rolled += hashes[i : len(rolled) + i] * factor
    rolled = _mixed(rolled) >> np.uint64(16)
    sets, begin = [], 0
    for end in ends:
        n = end - begin
        if n >= words:
            sets.append(np.unique(rolled[begin : end - words + 1]))
        else:
            short = (hashes[begin:end] * factors[:n]).sum(dtype="uint64") + np.uint64(n)
            sets.append(_mixed(np.array([short] if n else [], "uint64")) >> np.uint64(16))
        begin = end
    return sets


def _packed(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return np.ascontiguousarray(values.astype("<u8")).view("uint8").reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), "uint8")
    wide[:, :6] = np.frombuffer(data, "uint8").reshape(-1, 6)
    return wide.view("<u8").ravel()


def _shingled(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = shingle_sets([t if isinstance(t, str) else "" for t in part["text"]], words)
                yield pd.DataFrame({"chunk": part["part"] * (1 << 32) + number * (1 << 16) + at // CHUNK_ROWS, "id": part["id"], "size": [len(s) for s in sets], "shingles": [_packed(s) for s in sets]})

    return run


def _messages(owners: int, drop: int):
    """``drop`` low bits of a hash are not sent: rare shingles may then seem shared, which only costs time."""

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        prints = np.sort(_unpacked(b"".join(chunk["shingles"])) >> np.uint64(drop)) << np.uint64(drop + 16)
        prints, counts = np.unique(prints, return_counts=True)
        return send(prints, chunk["chunk"].iloc[0], owners, counts)

    return run


def _frequency_class(totals: np.ndarray) -> bytes:
    """0 for a shingle of one document, else about twice the binary logarithm of its count."""
    return np.floor(2 * np.log2(np.maximum(totals, 1))).astype("uint8").tobytes()


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least intersection of a linked document of this many shingles with any other."""
    return -(-size * percent // 100)


def choose_prefix(classes: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """How many shingles must be shared, and the prefix of the shared shingles that then suffices.

    ``classes`` are the frequency classes of the shingles that others have
    too, rarest first; the others of the ``size`` shingles come before them.
    """
    spare = len(classes) - int(least_overlap(size, percent))
    most = min(MOST_SHARED, len(classes) - spare)
    others = np.cumsum(2.0 ** (classes[: spare + most] / 2))
    need = np.arange(1, most + 1)
    reading = others[spare : spare + most]
    best = int((reading * (1 + 20 / need**2)).argmin())
    return int(need[best]), spare + int(need[best])


def _nodes(percent: int, drop: int):
    def run(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(answers.sort_values("owner")["answer"]), "uint8")
        prints = np.unique(_unpacked(b"".join(chunk["shingles"])) >> np.uint64(drop))
        rows = []
        for doc in chunk.itertuples():
            own = _unpacked(doc.shingles)
            classes = known[np.searchsorted(prints, own >> np.uint64(drop))] if doc.size else np.zeros(0, "uint8")
            shared = classes > 0
            if doc.size == 0 or shared.sum() < least_overlap(doc.size, percent):
                continue
            core, classes = own[shared], classes[shared]
            order = np.lexsort([core, core >> np.uint64(drop), classes])
            need, length = choose_prefix(classes[order], doc.size, percent)
            data = _packed(core)
            digest = _mixed(_mixed(core * MIX + np.uint64(7)).sum(keepdims=True) + np.uint64(len(core)))
            rows.append((doc.id, doc.size, need, core[order[:length]].astype("int64"), data, digest.astype("int64")[0]))
        return pd.DataFrame(rows, columns=["id", "size", "need", "prefix", "core", "core_hash"])

    return run


def _linked(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b) of nodes, those whose documents link."""

    @F.pandas_udf("long")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(_unpacked(a), _unpacked(b), assume_unique=True)) for a, b in zip(left, right)], dtype="int64")

    side = lambda c: nodes.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("core").alias(f"core_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", overlap("core_a", "core_b"))
    return both.where(F.col("shared") * 100 >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _common_shingles(family: pd.DataFrame) -> pd.DataFrame:
    values, counts = np.unique(np.concatenate([_unpacked(core) for core in family["core"]]), return_counts=True)
    return pd.DataFrame({"family": family["family"].iloc[:1], "common": [_packed(values[2 * counts > len(family)])]})


def _changes(core: pd.Series, common: pd.Series) -> pd.DataFrame:
    rows = []
    for own, usual in zip(core, common):
        shared = len(np.intersect1d(_unpacked(own), _unpacked(usual), assume_unique=True))
        rows.append((len(usual) // 6, len(usual) // 6 - shared, len(own) // 6 - shared))
    return pd.DataFrame(rows, columns=["n_common", "lacks", "adds"])


def large_families(stars: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``node, family, lacks, adds, distance`` of nodes in large families that are not one component yet.

    With C common shingles, two nodes share C, less what either lacks, plus
    what both lack and what both add.  They link if ``(100 + percent)`` times
    that reaches ``percent`` times the sum of their sizes, which is when ``2 *
    (100 + percent) * (both lack + both add)`` reaches the sum of their distances.
    """
    pivot = stars.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("family"))
    families = stored(pivot.union(stars.select("a", F.col("a").alias("family")).distinct().join(pivot, F.col("a") == F.col("node"), "left_anti")), "families")
    component = F.coalesce("component", "node")
    sizes = families.join(labels, "node", "left").groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.min(component).alias("low"), F.max(component).alias("high"))
    large = stored(sizes.where((F.col("n") > LARGE_FAMILY) & (F.col("low") < F.col("high"))).select("family"), "large_families")
    members = stored(families.join(broadcast_up_to(large, 100_000), "family").join(nodes.select("node", "size", "core"), "node"), "family_members")
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
    sample = members.select("family", "node").withColumn("rank", rank).where(F.col("rank") <= FAMILY_SAMPLE)
    common = sample.join(members, ["family", "node"]).select("family", "core").groupBy("family").applyInPandas(_common_shingles, "family long, common binary")
    described = members.join(broadcast_up_to(stored(common, "common_shingles"), 10_000), "family").withColumn("changes", F.pandas_udf(_changes, "n_common long, lacks long, adds long")("core", "common"))
    lacks, n_common = F.col("changes.lacks"), F.col("changes.n_common")
    distance = 2 * percent * F.col("size") + (100 + percent) * (2 * lacks - n_common)
    return stored(described.select("node", "family", lacks.alias("lacks"), F.col("changes.adds").alias("adds"), distance.alias("distance")), "family_changes")


def possible_pairs(families: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) within a family, of different components, whose changes leave room for a link.

    Nodes with equal counts are compared as one; how many different counts
    there are depends on the length of the texts, not on the size of the family.
    """
    placed = stored(families.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed_changes")
    main = placed.groupBy("family").agg(F.min_by("component", F.struct("distance", "node")).alias("main"))
    counts = ["lacks", "adds", "distance"]
    apart = placed.join(broadcast_up_to(stored(main, "main_components"), 100_000), "family").where("component <> main").drop("main")
    kinds = lambda rows, c: rows.select("family", *[F.col(x).alias(f"{x}_{c}") for x in counts]).distinct()
    room = 2 * (100 + percent) * (F.least("lacks_a", "lacks_b") + F.least("adds_a", "adds_b")) >= F.col("distance_a") + F.col("distance_b")
    alike = stored(kinds(apart, "a").join(kinds(placed, "b"), "family").where(room), "possible_kinds")
    side = lambda rows, c: rows.select("family", F.col("node").alias(c), F.col("component").alias(f"component_{c}"), *[F.col(x).alias(f"{x}_{c}") for x in counts])
    found = side(apart, "a").join(alike, ["family", *[f"{x}_a" for x in counts]]).join(side(placed, "b"), ["family", *[f"{x}_b" for x in counts]])
    return found.where("component_a <> component_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``id, n_shingles, component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest key reachable by links, the own one
    included.  Texts without words (null, empty) have 0 shingles and are alone.
    ``key`` must be a whole number; rows that repeat a key link like others.
    """
    spark = docs.sparkSession
    owners = shuffle_partitions(spark)
    source = docs.select(F.spark_partition_id().cast("long").alias("part"), F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    chunks, table = chunked(source.mapInPandas(_shingled(words), SETS), "shingles")
    total = chunks.agg(F.sum("size")).first()[0] or 0
    drop = max(0, 38 - math.ceil(math.log2(total + 1)))
    messages = chunks.select("chunk", "shingles").groupBy("chunk").applyInPandas(_messages(owners, drop), MESSAGE)
    answers = messages.groupBy("owner").applyInPandas(answer(_frequency_class), ANSWER)
    candidates = stored(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_nodes(percent, drop), NODES), "candidates")
    sizes = stored(chunks.select("id", "size"), "sizes")
    spark.sql(f"DROP TABLE {table}")

    same = ["core_hash", "size"]
    nodes = stored(
        candidates.groupBy(*same).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("members"), F.first("need").alias("need"), F.first("prefix").alias("prefix"), F.first("core").alias("core")),
        "nodes",
    )
    core_size = (F.octet_length("core") / 6).cast("int")
    postings = nodes.select("node", F.col("size").cast("int").alias("size"), core_size.alias("core_size"), F.size("prefix").alias("length"), "need", F.posexplode("prefix").alias("place", "shingle"))
    postings = stored(postings, "postings")

    pivots = postings.groupBy("shingle").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = postings.join(pivots, "shingle").where("a < node").select("a", F.col("node").alias("b")).distinct()
    stars = stored(stars, "stars")
    links = stored(_linked(stars, nodes, percent), "links")
    labels = connected_components(links)

    families = large_families(stars, nodes, labels, percent)
    within = families.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    if not families.isEmpty():
        centres = stored(families.groupBy("family").agg(F.min_by("node", F.struct("distance", "node")).alias("a")), "centres")
        near = families.join(broadcast_up_to(centres, 100_000), "family").where("a <> node").select("a", F.col("node").alias("b"))
        links = stored(links.union(_linked(near, nodes, percent)), "links")
        labels = stored(connected_components(links), "components")
        within = stored(possible_pairs(families, labels, percent), "possible_pairs")

    # Pairs within a large family are known; all others are found by common prefix shingles.
    unit = F.coalesce(F.concat(F.lit("family "), "family"), F.concat(F.lit("node "), "node")).alias("unit")
    placed = postings.join(labels, "node", "left").join(families.select("node", "family"), "node", "left")
    placed = placed.withColumns({"component": F.coalesce("component", "node"), "unit": unit}).drop("family")
    mixed = placed.groupBy("shingle").agg(*[f(c).alias(f"{name}_{c}") for c in ("component", "unit") for name, f in (("low", F.min), ("high", F.max))])
    mixed = mixed.where("low_component < high_component and low_unit < high_unit")
    open_postings = stored(placed.join(mixed.select("shingle"), "shingle"), "open_postings")
    side = lambda c: open_postings.select("shingle", F.col("node").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("component", "unit", "size", "core_size", "length", "need", "place")])
    # What two linked nodes share at least, and at most: given one shared shingle, no more than the shorter parts before and behind it.
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    most = F.least("place_a", "place_b") + F.least(F.col("core_size_a") - F.col("place_a"), F.col("core_size_b") - F.col("place_b"))
    matches = side("a").join(side("b"), "shingle").where((F.col("component_a") < F.col("component_b")) & (F.col("unit_a") != F.col("unit_b")) & (most >= least))
    # Given all shared shingles of the prefixes, no more than these and one node's shingles behind its prefix.
    behind = F.greatest(F.col("core_size_a") - F.col("length_a"), F.col("core_size_b") - F.col("length_b"))
    across = matches.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.first(F.greatest(F.least("need_a", "need_b"), least - behind)).alias("need"))
    more = stored(_linked(across.where("n >= need").select("a", "b").union(within), nodes, percent), "more_links")
    labels = stored(connected_components(links.union(more)), "components")

    # Members of a node link with each other only if what they share suffices; else a link to another node joins them.
    alike = core_size * 100 >= percent * (2 * F.col("size") - core_size)
    groups = nodes.join(labels, "node", "left").where(F.col("component").isNotNull() | (alike & (F.col("members") > 1)))
    groups = groups.select(*same, F.coalesce("component", "node").alias("component_id"))
    joined = candidates.select("id", *same).join(groups, same).select("id", "component_id")
    return sizes.join(joined.distinct(), "id", "left").select("id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
