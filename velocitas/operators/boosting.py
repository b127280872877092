"""Gradient-boosted trees for a weighted 0/1 label, grown on Spark one round after another.

The rows are cut into bins once and stay cached as one block of arrays per
partition, together with their log-odds so far.  For each level of a tree the
tasks sum gradients per node, input and bin; only these sums meet, and their
number depends on the tree, not on the rows.  A round starts from the log-odds
of the round before, so no tree is ever fitted twice, however long it takes
until the validation ROC-AUC stops rising.
"""

from __future__ import annotations

import gc
import json
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

from velocitas.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sorted values that a partition reports of each input, to place the bins.
SUMMARY = 2000
# Rounds after which the cached rows are also stored, which ends their lineage.
STORE_EVERY = 50
# Rows of a block at most, unless a partition of the input is larger still.
BLOCK_ROWS = 2_000_000
# Local property that tells the tasks of a job which sums to make.
WANTED = "velocitas.boosting.wanted"


@dataclass
class Tree:
    """Nodes in order of creation; the right child follows the left one.  Leaves have input -1."""

    inputs: list[int] = field(default_factory=lambda: [-1])
    cuts: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    values: list[float] = field(default_factory=lambda: [0.0])
    depth: int = 0

    def split(self, node: int, column: int, cut: int) -> int:
        """Send bins up to ``cut`` left, the others right; returns the left child."""
        self.inputs[node], self.cuts[node], self.left[node] = column, cut, len(self.inputs)
        for new, start in ((self.inputs, -1), (self.cuts, 0), (self.left, 0), (self.values, 0.0)):
            new += [start, start]
        return self.left[node]

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """The node in which each row ends."""
        inputs, cuts, left = np.array(self.inputs), np.array(self.cuts), np.array(self.left)
        node, row = np.zeros(bins.shape[1], dtype=np.int64), np.arange(bins.shape[1])
        for _ in range(self.depth):
            column = inputs[node]
            node = np.where(column < 0, node, left[node] + (bins[column, row] > cuts[node]))
        return node

    def added(self, bins: np.ndarray) -> np.ndarray:
        return np.array(self.values)[self.leaf_of(bins)]


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Each batch as one line of doubles per column."""
    for batch in batches:
        if batch.num_rows:
            yield np.stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in batch.columns])


def bin_edges(rows: DataFrame, features: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Per input, the upper ends of all bins but the last: between its values if they are few, else at quantiles."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(_columns(batches))
        if found:
            values = np.concatenate(found, axis=1)
            values.sort(axis=1)
            n = values.shape[1]
            kept = values[:, np.linspace(0, n - 1, min(n, SUMMARY)).round().astype(int)]
            yield pa.RecordBatch.from_pydict({"n": [n], "kept": [kept.tobytes()]})

    # A bounded summary for each partition.
    found = rows.select(*features).mapInArrow(summary, "n long, kept binary").collect()
    kept = [np.frombuffer(r["kept"]).reshape(len(features), -1) for r in found]
    share = np.concatenate([np.full(k.shape[1], r["n"] / k.shape[1]) for r, k in zip(found, kept)])
    edges = []
    for values in np.concatenate(kept, axis=1):
        distinct = np.unique(values)
        if len(distinct) > max_bins:
            order = np.argsort(values, kind="stable")
            upto = np.cumsum(share[order])
            at = np.searchsorted(upto, np.linspace(0, upto[-1], max_bins))
            distinct = np.unique(values[order][np.minimum(at, len(order) - 1)])
        between = distinct[:-1] / 2 + distinct[1:] / 2
        edges.append(between[~np.isnan(between)])
    return edges


def blocks(rows: DataFrame, features: Sequence[str], edges: list[np.ndarray], parts: int) -> RDD:
    """One ``(bins, label, weight, log-odds)`` per partition; bins are one line of bytes per input."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, rest = [], []
        for values in _columns(batches):
            bins.append(np.stack([np.searchsorted(e, v) for e, v in zip(edges, values)]).astype("uint8"))
            rest.append(values[len(edges) :])
        if bins:
            yield pa.RecordBatch.from_pydict({name: [np.concatenate(found, axis=1).tobytes()] for name, found in (("bins", bins), ("rest", rest))})

    def unpack(row) -> tuple:
        label, weight = np.frombuffer(row["rest"]).reshape(2, -1)
        return np.frombuffer(row["bins"], dtype="uint8").reshape(len(edges), -1), label, weight, np.zeros(len(label))

    packed = rows.select(*features, "label", "weight").repartition(parts).mapInArrow(pack, "bins binary, rest binary")
    return packed.rdd.map(unpack)


def _spare_collector() -> None:
    """Leave loaded modules out of garbage collection, which a worker runs after every task, longer than a small task."""
    gc.freeze()


def _advance(tree: Tree):
    def to(block: tuple) -> tuple:
        _spare_collector()
        return *block[:3], block[3] + tree.added(block[0])

    return to


def _summing(columns: np.ndarray, unit: float):
    """Gradient, curvature and row count per node, input of ``columns`` and bin, of the nodes that the job asks for."""

    def of(block: tuple) -> np.ndarray:
        _spare_collector()
        bins, label, weight, odds = block
        shape, nodes = json.loads(TaskContext.get().getLocalProperty(WANTED))
        tree = Tree(**shape)
        place = np.full(len(tree.inputs), -1)
        place[nodes] = np.arange(len(nodes))
        at = place[tree.leaf_of(bins)]
        rows = np.flatnonzero(at >= 0)
        at, weight = at[rows] * 256, weight[rows]
        chance = 1.0 / (1.0 + np.exp(-odds[rows]))
        # Whole multiples of a unit add up to the same sum in any order.
        slope = np.rint(weight * (chance - label[rows]) / unit) * unit
        curve = np.rint(weight * chance * (1.0 - chance) / unit) * unit
        out = np.empty((3, len(columns), len(nodes) * 256))
        for i, column in enumerate(columns):
            key = at + bins[column][rows]
            for j, what in enumerate((slope, curve, None)):
                out[j, i] = np.bincount(key, what, minlength=len(nodes) * 256)
        return out.reshape(3, len(columns), len(nodes), 256).transpose(2, 0, 1, 3)

    return of


def _sums(summing: RDD, tree: Tree, nodes: list[int]) -> np.ndarray:
    """What ``_summing`` gives for ``nodes`` of ``tree``, over all blocks.

    The tasks are prepared once per tree.  What differs from level to level
    reaches them as a local property of the job.
    """
    summing.context.setLocalProperty(WANTED, json.dumps((asdict(tree), nodes)))
    try:
        # Few blocks meet at once, many in two steps.
        return reduce(np.add, summing.collect()) if summing.getNumPartitions() <= 32 else summing.treeReduce(np.add)
    finally:
        summing.context.setLocalProperty(WANTED, None)


def _best_cut(sums: np.ndarray, penalty: float, least_rows: int) -> tuple[float, int, int]:
    """Gain, input (its place among the sums) and last left bin of the best split of one node."""
    left = sums.cumsum(axis=2)[:, :, :-1]
    whole = sums[:, :1].sum(axis=2, keepdims=True)
    right = whole - left
    worth = lambda s: s[0] ** 2 / (s[1] + penalty)
    gain = np.where((left[2] >= least_rows) & (right[2] >= least_rows), worth(left) + worth(right) - worth(whole), 0.0)
    best = int(gain.argmax())
    return float(gain.flat[best]), *divmod(best, gain.shape[1])


def grow(state: RDD, columns: np.ndarray, unit: float, *, depth: int, least_rows: int, penalty: float, rate: float) -> Tree:
    """The next tree: every level splits all nodes that gain from it; leaves take a shrunken Newton step."""
    tree, summing = Tree(), state.map(_summing(columns, unit))
    step = lambda totals: float(-rate * totals[0] / (totals[1] + penalty))
    sums = {0: _sums(summing, tree, [0])[0]}
    tree.values[0] = step(sums[0][:, 0].sum(axis=1))
    while sums and tree.depth < depth:
        pairs, before = [], len(tree.inputs)
        for node, own in sums.items():
            gain, column, cut = _best_cut(own, penalty, least_rows)
            if gain > 1e-9:
                left = tree.split(node, int(columns[column]), cut)
                sides = own[:, column, : cut + 1].sum(axis=1), own[:, column, cut + 1 :].sum(axis=1)
                tree.values[left], tree.values[left + 1] = map(step, sides)
                smaller = left + int(sides[1][2] < sides[0][2])
                # Children too small to split need no sums.
                if max(sides[0][2], sides[1][2]) >= 2 * least_rows:
                    pairs.append((node, smaller, 2 * left + 1 - smaller))
        tree.depth += len(tree.inputs) > before
        below = {}
        if pairs and tree.depth < depth:
            # The larger child's sums are what the smaller one leaves of the parent's.
            for (node, smaller, larger), found in zip(pairs, _sums(summing, tree, [p[1] for p in pairs])):
                below[smaller], below[larger] = found, sums[node] - found
        sums = below
    return tree


def _ranked(trees: list[Tree]):
    """Per round: the sorted log-odds of label 0, those of label 1, and the summed log loss."""

    def of(block: tuple) -> list[tuple]:
        bins, label, _, odds = block
        found = []
        for tree in trees:
            odds = odds + tree.added(bins)
            loss = np.logaddexp(0.0, np.where(label == 1, -odds, odds)).sum()
            found.append((np.sort(odds[label != 1]), odds[label == 1], loss))
        return found

    return of


def _won(pair: tuple) -> np.ndarray:
    """Per round, how many rows of label 0 in one block the rows of label 1 in another outrank; ties count half."""
    return np.array([
        (np.searchsorted(zeros, ones, "left").sum() + np.searchsorted(zeros, ones, "right").sum()) / 2
        for (_, ones, _), (zeros, _, _) in zip(*pair)
    ])


def quality_by_round(held: RDD, trees: list[Tree]) -> list[tuple[float | None, float | None]]:
    """Exact ROC-AUC and mean log loss after each of ``trees``, which follow on the log-odds of ``held``."""
    ranked = held.map(_ranked(trees)).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = ranked.map(lambda b: np.array([[len(zeros), len(ones), loss] for zeros, ones, loss in b])).fold(np.zeros((len(trees), 3)), np.add)
    won = ranked.cartesian(ranked).map(_won).fold(np.zeros(len(trees)), np.add)
    ranked.unpersist()
    return [
        (float(w / (zeros * ones)) if zeros * ones else None, float(loss / (zeros + ones)) if zeros + ones else None)
        for w, (zeros, ones, loss) in zip(won, sizes)
    ]


class Boosting:
    """Trees fitted so far, with the rows they were fitted and checked on."""

    def __init__(self, train: DataFrame, validation: DataFrame, features: Sequence[str], max_bins: int):
        context = train.sparkSession.sparkContext
        shared_dir(train.sparkSession)
        self.edges = bin_edges(train, features, min(max_bins, 256))
        parts = lambda rows, least: max(least, math.ceil(rows.count() / BLOCK_ROWS))
        self.state = blocks(train, features, self.edges, parts(train, context.defaultParallelism)).persist(StorageLevel.MEMORY_AND_DISK)
        self.held = blocks(validation, features, self.edges, parts(validation, 2)).persist(StorageLevel.MEMORY_AND_DISK)
        # Stored rows spare every task the plan that they came from.
        self.state.checkpoint()
        self.before = self.state
        total = self.state.map(lambda block: float(block[2].sum())).sum()
        self.unit = 2.0 ** (math.ceil(math.log2(total) + 0.01) - 52)
        self.trees: list[Tree] = []

    def add_rounds(self, rounds: int, seed: int, feature_fraction: float, **growth) -> list[tuple[float | None, float | None]]:
        """Fit ``rounds`` more trees; returns validation ROC-AUC and log loss after each."""
        new = []
        for _ in range(rounds):
            drawn = np.random.default_rng([seed, len(self.trees)]).permutation(len(self.edges))
            columns = np.sort(drawn[: max(1, round(feature_fraction * len(drawn)))])
            # The first sums of a tree also compute and cache the rows' new log-odds.
            tree = grow(self.state, columns, self.unit, **growth)
            if self.before is not self.state:
                self.before.unpersist()
            self.trees.append(tree)
            new.append(tree)
            self.before, self.state = self.state, self.state.map(_advance(tree)).persist(StorageLevel.MEMORY_AND_DISK)
            if len(self.trees) % STORE_EVERY == 0:
                self.state.checkpoint()
        quality = quality_by_round(self.held, new)

        def advance(block: tuple) -> tuple:
            for tree in new:
                block = _advance(tree)(block)
            return block

        held = self.held.map(advance).persist(StorageLevel.MEMORY_AND_DISK)
        held.checkpoint()
        held.count()
        self.held.unpersist()
        self.held = held
        return quality

    def close(self) -> None:
        for rows in (self.before, self.state, self.held):
            rows.unpersist()
