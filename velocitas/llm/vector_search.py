"""Nearest neighbours by cosine, through a tree of k-means clusters searched best bin first.

The tree is fitted on a bounded sample and splits each cluster again until few
sample vectors are left.  Every vector is put into the leaf it descends to.  A
query walks the tree with a priority queue that always opens the closest
cluster seen so far, which ranks the leaves.  How many leaves to visit is
calibrated: for some queries the true neighbours among all vectors are found,
and visits widen until the wanted share of them lies in visited leaves.

Leaves are searched in blocks of at most about ``BLOCK`` vectors and as many
queries, so a leaf that holds a third of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocitas.llm.common import stored

BLOCK = 20_000
FOUND = "query_id long, vec_id long, score double"
NEAREST = "query_id long, rank int, vec_id long, score double"


@dataclass
class Node:
    """``centers`` of the children; a leaf has none and a number."""

    centers: np.ndarray | None
    children: list[Node]
    leaf: int = -1


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centers = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centers)
    return centers, (vectors @ centers.T).argmax(1)


def fit_tree(sample: np.ndarray, *, branches: int = 8, leaf_size: int = 100, seed: int = 7) -> tuple[Node, int]:
    """The tree over unit vectors and its number of leaves.  Clusters that can't be split, such as copies, are leaves."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(vectors: np.ndarray) -> Node:
        nonlocal leaves
        if len(vectors) > leaf_size:
            centers, nearest = _k_means(vectors, branches, rng)
            used = np.unique(nearest)
            if len(used) > 1:
                return Node(centers[used], [grow(vectors[nearest == c]) for c in used])
        leaves += 1
        return Node(None, [], leaves - 1)

    return grow(sample), leaves


def leaf_of(tree: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf each unit vector descends to."""
    leaves = np.full(len(vectors), tree.leaf)
    todo = [(tree, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if node.centers is None or not len(rows):
            leaves[rows] = node.leaf
            continue
        nearest = (vectors[rows] @ node.centers.T).argmax(1)
        todo += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
    return leaves


def best_leaves(tree: Node, query: np.ndarray, count: int, sizes: dict[int, int], least: int) -> list[int]:
    """The first ``count`` leaves in best-bin-first order, and more until they hold ``least`` vectors."""
    queue, order, leaves, held = [(0.0, 0, tree)], 0, [], 0
    while queue and (len(leaves) < count or held < least):
        _, _, node = heapq.heappop(queue)
        if node.centers is None:
            leaves.append(node.leaf)
            held += sizes.get(node.leaf, 0)
            continue
        for distance, child in zip(1 - node.centers @ query, node.children):
            order += 1
            heapq.heappush(queue, (float(distance), order, child))
    return leaves


def _nearest(k: int):
    """The ``k`` nearest of a block's vectors to each of its queries, ties to the smaller id."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("vec_id")
        ids, table = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype("float64")
        # Of equal vectors only the k smallest ids, and one for a query's own, can be among the nearest.
        copy = vectors.groupby(pd.Series([v.tobytes() for v in table], index=vectors.index), sort=False).cumcount().to_numpy()
        ids, table = ids[copy <= k], table[copy <= k]
        norms = np.sqrt((table * table).sum(1))
        rows = []
        for query_id, vector in zip(queries["query_id"], queries["vector"]):
            query = np.asarray(vector, "float64")
            rough = np.where(ids == query_id, -2.0, table @ query / norms) / math.sqrt(query @ query)
            near = np.arange(len(ids)) if len(ids) <= k else np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9)
            near = near[ids[near] != query_id]
            score = (table[near] * query).sum(1) / (norms[near] * np.sqrt((query * query).sum()))
            best = np.lexsort([ids[near], -score])[:k]
            rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(rows)

    return run


def _search(vectors: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` nearest by query over all groups of ``keys`` that both sides share."""
    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_nearest(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(sizes: dict[int, int]) -> Column:
    """The number of blocks for the rows of column ``leaf``; null for leaves without any."""
    return F.element_at(F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, math.ceil(n / BLOCK))]), F.col("leaf"))


def nearest_neighbours(
    embeddings: DataFrame, is_query: str, *, key: str = "vec_id", vector: str = "embedding", k: int = 5, recall: float = 0.98, sample: int = 20_000, trials: int = 200
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    Queries are the rows that fit the SQL condition ``is_query``; every other
    row is a candidate.  The score is the cosine in double precision.  Vectors
    that are null, zero, or hold null or non-finite numbers take no part, nor
    do those with another number of dimensions than most.  Each query gets ``k``
    rows, or one for every other vector if there are fewer.  The tree is fitted
    on ``sample`` vectors, visits on ``trials`` queries, both chosen by hash.
    """
    spark = embeddings.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = embeddings.where(
        F.col(vector).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    ).select(F.col(key).cast("long").alias("vec_id"), values.alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query"))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], NEAREST)
    usable = usable.where(F.size("vector") == common["n"])
    by_hash = [F.xxhash64("vec_id"), F.col("vec_id")]
    chosen = usable.orderBy(*by_hash).limit(sample).select("vector").toPandas()
    tree, leaves = fit_tree(_units(np.stack(chosen["vector"].to_numpy())))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(leaf_of(shared.value, _units(np.stack(batch.to_numpy()))) if len(batch) else [], dtype="int32")

    placed = stored(usable.withColumn("leaf", leaf("vector")), "leaves")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}

    def visited(count: int):
        @F.pandas_udf("array<int>")
        def visit(batch: pd.Series) -> pd.Series:
            return pd.Series([best_leaves(shared.value, v / np.linalg.norm(v), count, sizes, k + 1) for v in batch])

        return visit

    queries = placed.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")

    # Which visit of each trial query meets each of its true neighbours.
    parts = max(1, math.ceil(sum(sizes.values()) / BLOCK))
    trial = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(trials)
    everything = placed.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    truth = _search(everything, trial.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["part"], k)
    order = trial.select("query_id", F.posexplode(visited(leaves)("vector")).alias("visit", "leaf"))
    visits = [r["visit"] for r in truth.join(placed.select("vec_id", "leaf"), "vec_id").join(order, ["query_id", "leaf"]).select("visit").collect()]
    width = 1 + int(np.quantile(visits, recall, method="higher")) if visits else leaves

    asked = stored(queries.withColumn("leaves", visited(width)("vector")), "asked").withColumn("leaf", F.explode("leaves")).drop("leaves")
    asked = asked.where(F.col("leaf").isin([*sizes]))
    visitors = {r["leaf"]: r["count"] for r in asked.groupBy("leaf").count().collect()}
    if not visitors:
        return spark.createDataFrame([], NEAREST)
    # Every block of a leaf's vectors meets every block of the queries that visit it.
    own = lambda key_, blocks: F.pmod(F.xxhash64(key_), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    in_blocks = placed.select("vec_id", "vector", "leaf", own("vec_id", _blocks(sizes)).alias("block"), every(_blocks(visitors)).alias("query_block"))
    asked = asked.select("query_id", "vector", "leaf", every(_blocks(sizes)).alias("block"), own("query_id", _blocks(visitors)).alias("query_block"))
    return _search(in_blocks, asked, ["leaf", "block", "query_block"], k)
