"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Each group of rows (such as a language) is a tree of its own: rows in key order
are its leaves, every 8 consecutive nodes have one parent, and the top node is
the group's digest.  The groups' digests, in group order, are the leaves of one
more tree, whose top is the root of the dataset.

The trees are computed by time-forward processing.  Nodes are labelled by level
and place.  A priority queue ordered by label delivers the digests of children
to their parent, which is hashed when its label comes up.  The reversed sweep
visits the labels from the top down and delivers to each child the part of its
proof above it, until it reaches the leaves.

No queue holds a whole tree.  A task sweeps one block of 8^4 leaves, and the
shuffle, which sorts on disk, carries the digests of block tops to the next
stage.  A stage climbs four levels, so ten billion rows take three.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from velocitas.llm.common import broadcast_up_to, stored
from velocitas.session import shuffle_partitions

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS

PROOF = "array<struct<place:int,siblings:string>>"
_ARROW_PROOF = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
_NODE = "tree long, place long, size long, digest string"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 (lowercase hex) over the values in order.

    Each counts with its length in UTF-8 bytes, as in ``5:abcde``, and a null
    as ``-``, so moving text from one column to the next changes the digest.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    width = 64
    joined = lambda digest, step: F.concat(
        F.substring(step["siblings"], F.lit(1), step["place"] * width),
        digest,
        F.substring(step["siblings"], step["place"] * width + 1, F.length(step["siblings"])),
    )
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(joined(digest, step), 256))


def _levels(size: int) -> int:
    """Levels that a block climbs, given the number of nodes of its tree."""
    levels = 0
    while FANOUT**levels < size and levels < BLOCK_LEVELS:
        levels += 1
    return levels


def _climb(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, by level and place, in the order of their labels."""
    nodes = [leaves, *([] for _ in range(levels))]
    queue = [(1, at // FANOUT, at, digest) for at, digest in enumerate(leaves)] if levels else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        digest = sha256("".join(children).encode()).hexdigest()
        nodes[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // FANOUT, place, digest))
    return nodes


def _descend(nodes: list[list[str]], above: list[dict]) -> list[list[dict]]:
    """The proof of every leaf of a block, where ``above`` is that of its top."""
    proofs: list[list[dict]] = [[] for _ in nodes[0]]
    queue = [(1 - len(nodes), 0, tuple(above))]
    while queue:
        level, place, proof = heapq.heappop(queue)
        if level == 0:
            proofs[place] = list(proof)
            continue
        first = place * FANOUT
        run = nodes[-level - 1][first : first + FANOUT]
        for at in range(len(run)):
            step = {"place": at, "siblings": "".join(run[:at] + run[at + 1 :])}
            heapq.heappush(queue, (level + 1, first + at, (step, *proof)))
    return proofs


def _top(block: pa.Table) -> pa.Table:
    """The top node of one block."""
    block = block.sort_by("place")
    tree, place, size = (block[name][0].as_py() for name in ("tree", "place", "size"))
    top = _climb(block["digest"].to_pylist(), _levels(size))[-1]
    return pa.table({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": top})


def _proofs(block: pa.Table, top: pa.Table) -> pa.Table:
    """One block's rows with their proofs and group digests, given those of its top."""
    block = block.sort_by("place")
    nodes = _climb(block["digest"].to_pylist(), _levels(block["size"][0].as_py()))
    proofs = pa.array(_descend(nodes, top["proof"][0].as_py()), _ARROW_PROOF)
    subroots = pa.array([top["subroot"][0].as_py()] * len(block), pa.string())
    return block.select(["row"]).append_column("subroot", subroots).append_column("proof", proofs)


def _placed(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """Stored ``row, digest, tree, place, size``: each row's group number, place in the group and group size.

    Rows are spread by ranges of the whole order, so a group may span many
    tasks.  Places follow from counts per group and range.
    """
    parts = shuffle_partitions(leaves.sparkSession)
    group = F.col("group")
    ranged = stored(
        leaves.repartitionByRange(parts, group, *order, "digest").sortWithinPartitions(group, *order, "digest").withColumns(
            {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        ),
        "ordered_leaves",
    )
    of_group = Window.partitionBy("group")
    pieces = ranged.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).select(
        F.col("group").alias("piece_group"),
        F.col("part").alias("piece_part"),
        "first",
        F.sum("n").over(of_group).alias("size"),
        (F.sum("n").over(of_group.orderBy("part")) - F.col("n")).alias("before"),
        (F.min("part").over(of_group) == F.col("part")).cast("long").alias("opens"),
    )
    pieces = stored(pieces, "leaf_ranges")
    # One row for each range: how many groups open in earlier ones.
    opened = pieces.groupBy("piece_part").agg(F.sum("opens").alias("opened")).select(
        F.col("piece_part").alias("opened_part"), (F.sum("opened").over(Window.orderBy("piece_part")) - F.col("opened")).alias("opened")
    )
    numbered = pieces.join(F.broadcast(opened), F.col("piece_part") == F.col("opened_part")).withColumn(
        "tree", F.col("opened") + F.sum("opens").over(Window.partitionBy("piece_part").orderBy("first")) - 1
    )
    numbered = broadcast_up_to(stored(numbered.drop("opened", "opened_part", "opens"), "leaf_ranges"), 100_000)
    same = (F.col("part") == F.col("piece_part")) & F.col("group").eqNullSafe(F.col("piece_group"))
    return stored(
        ranged.join(numbered, same).select("row", "digest", "tree", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "size"),
        "leaves",
    )


def _by_block(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block"))


def _climb_trees(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that each stage starts from: the leaves, tops of blocks, and at last one node a tree."""
    stages = [leaves]
    while len(stages) == 1 or stages[-1].agg(F.max("size")).first()[0] > 1:
        nodes = _by_block(stages[-1].select("tree", "place", "size", "digest")).applyInArrow(_top, _NODE)
        stages.append(stored(nodes.withColumn("row", F.struct("tree", "place")), "nodes"))
    return stages


def _prove_leaves(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row, subroot, proof`` of every leaf, given ``tree, place, subroot, proof`` of the trees' tops."""
    for below in reversed(stages[:-1]):
        proven = (
            _by_block(below)
            .cogroup(tops.groupBy("tree", F.col("place").alias("block")))
            .applyInArrow(_proofs, f"row {below.schema['row'].dataType.simpleString()}, subroot string, proof {PROOF}")
        )
        if below is not stages[0]:
            tops = stored(proven.select("row.*", "subroot", "proof"), "proofs")
    return proven


def build_manifest(
    rows: DataFrame, *, leaf: str = "leaf", key: str | Sequence[str] = "doc_id", group: str = "lang"
) -> DataFrame:
    """``rows`` with ``subroot`` (the group's digest), ``root`` and ``proof``.

    ``leaf`` holds each row's digest (see :func:`row_digest`).  Groups and keys
    ascend, nulls first; rows with equal keys are ordered by their digest.
    ``proof`` lists, from the leaf's level up, the leaf's place in its run of
    up to 8 nodes and the digests of the others; :func:`fold_proof` turns it
    back into the root.  A table's only row has an empty proof.  An empty table
    gives no rows.  Columns named ``subroot``, ``root`` or
    ``proof`` are replaced.
    """
    carried = [f"`{c}`" for c in rows.columns if c not in ("subroot", "root", "proof")]
    keys = [key] if isinstance(key, str) else list(key)
    leaves = rows.select(F.struct(*carried).alias("row"), F.col(leaf).alias("digest"), F.col(group).alias("group"))
    leaves = stored(leaves, "leaf_digests")
    if leaves.isEmpty():
        return rows.select(
            *carried, *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", PROOF))]
        )

    groups = _climb_trees(_placed(leaves, [F.col(f"row.`{k}`") for k in keys]))
    # The groups' digests are the leaves of the tree above them.
    subroots = groups[-1].select(
        F.lit(0).cast("long").alias("tree"),
        F.col("tree").alias("place"),
        F.lit(groups[-1].count()).cast("long").alias("size"),
        "digest",
        F.struct("tree", "digest").alias("row"),
    )
    dataset = _climb_trees(subroots)
    top = dataset[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    proven = stored(_prove_leaves(dataset, top), "group_proofs")
    tops = proven.select("row.tree", F.lit(0).cast("long").alias("place"), F.col("row.digest").alias("subroot"), "proof")
    root = dataset[-1].first()["digest"]
    return _prove_leaves(groups, tops).select("row.*", "subroot", F.lit(root).alias("root"), "proof")
