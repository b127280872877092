"""A trie of conversations: which of them start with the same turns, and what sharing those turns saves.

The trie is found by truncation peeling.  From the greatest depth down,
conversations that end at a depth join the nodes that survive from below; then
all lose their last turn, and those that are now equal become one node.  Each
node's totals are complete when its depth is reached.

Every task peels its own conversations, so the number of jobs does not grow
with their length, and a shuffle adds up what the tasks found for the same
node.  Sums over subtrees have to count a node once, however many tasks saw it.
So a second peeling starts from the merged nodes, each handed to its smallest
conversation.  A start that a third of all conversations share arrives as one
row from each batch.

Turns are compared by 128 bits of SHA-256, chained from turn to turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import stored, text_or_empty

ROOT = b""
# Conversations that are peeled together.
_TOGETHER = 1000

_PATH = "conv_id long, path array<binary>, chars array<long>"
_FOUND = "node binary, parent binary, depth long, chars long, conv_id long, n_convs long, n_ended long"
_TOTALS = "node binary, n_leaves long, saved_tokens long"


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            node, path = ROOT, []
            for turn in turns:
                node = sha256(node + turn["content"]).digest()[:16]
                path.append(node)
            paths.append(path)
        chars = [[turn["chars"] for turn in turns] for turns in batch["turns"].to_pylist()]
        yield pa.record_batch(
            [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))], ["conv_id", "path", "chars"]
        )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Stored ``conv_id, path, chars``: each conversation's nodes from its first turn on, and its texts' lengths.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by
    ``turn``, null first, and by their content where that repeats.  A null role
    or text counts as empty, and rows without ``conv_id`` are left out.
    ``conversations`` names further ``conv_id`` that may have no turn.  Only
    the digests of a conversation's turns meet in one task, not their texts.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    content = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn"), content.alias("content"), F.length(text).cast("long").alias("chars")).alias("item"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("turns"))
    return stored(whole.mapInArrow(_chained, _PATH), "conversation_paths")


def peel(items: list[tuple[list[bytes], int, tuple]], add: Callable[[tuple, tuple], tuple]) -> Iterator[tuple[list[bytes], int, tuple]]:
    """``path, depth, total`` of every node on the way from the items up to the root, deepest first.

    An item is a path, the depth at which it counts, and what it adds to its
    node there and to all nodes above.
    """
    joining = defaultdict(list)
    for path, depth, value in items:
        joining[depth].append((path, value))
    surviving: list[tuple[list[bytes], tuple]] = []
    for depth in range(max(joining, default=-1), -1, -1):
        nodes: dict[bytes, tuple[list[bytes], tuple]] = {}
        for path, value in [*surviving, *joining.pop(depth, ())]:
            node = path[depth - 1] if depth else ROOT
            known = nodes.get(node)
            nodes[node] = (known[0], add(known[1], value)) if known else (path, value)
        surviving = list(nodes.values())
        for path, total in surviving:
            yield path, depth, total


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _TOGETHER):
            yield batch.slice(start, _TOGETHER).to_pylist()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _schema(text: str) -> pa.Schema:
    types = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in text.split(", "))])


def _discovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with their conversations: how many, how many end there, and the smallest."""
    add = lambda a, b: (min(a[0], b[0]), a[1] + b[1])
    for rows in _parts(batches):
        lengths = {row["conv_id"]: row["chars"] for row in rows}
        found, ended = [], defaultdict(int)
        for row in rows:
            ended[row["path"][-1] if row["path"] else ROOT] += 1
        for path, depth, (conv_id, n_convs) in peel([(r["path"], len(r["path"]), (r["conv_id"], 1)) for r in rows], add):
            node = path[depth - 1] if depth else ROOT
            parent = None if not depth else path[depth - 2] if depth > 1 else ROOT
            found.append((node, parent, depth, lengths[conv_id][depth - 1] if depth else 0, conv_id, n_convs, ended[node]))
        yield _rows(found, _schema(_FOUND))


def _totalled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What merged nodes add to the subtrees above them."""
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    for rows in _parts(batches):
        items = [(row["path"], own["depth"], (own["leaf"], own["saved"])) for row in rows for own in row["owned"]]
        yield _rows([(path[depth - 1] if depth else ROOT, *total) for path, depth, total in peel(items, add)], _schema(_TOTALS))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct start of the conversations in ``paths``, the empty one included.

    ``node`` names it; ``conv_id`` is its smallest conversation and
    ``parent_conv_id`` that of the start one turn shorter (null for the root);
    ``n_convs`` conversations begin with it, ``n_children`` starts are one turn
    longer and ``n_leaves`` in its subtree have none longer.  ``saved_tokens``
    adds up, over the subtree, the length of each last turn times the number of
    conversations that need not repeat it.  Equal conversations share all
    nodes.  Without conversations there is no row.
    """
    nodes = stored(
        paths.mapInArrow(_discovered, _FOUND)
        .groupBy("node", "parent", "depth", "chars")
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ended").alias("n_ended")),
        "trie_nodes",
    )
    # A conversation is the smallest of some node and of all nodes below it on its path.
    own = F.struct(
        "depth",
        (F.col("n_ended") == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    owned = nodes.groupBy("conv_id").agg(F.collect_list(own).alias("owned"))
    totals = (
        paths.select("conv_id", "path")
        .join(owned, "conv_id")
        .mapInArrow(_totalled, _TOTALS)
        .groupBy("node")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node")
        .join(children, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
        )
    )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        finished = []
        for next_node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if next_node != node:
                if digest:
                    finished.append((node, digest.hexdigest()))
                node, digest = next_node, sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.record_batch([pa.array([f[i] for f in finished], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def ended_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ascending, comma-joined ids of the conversations that end at a node.

    The ids arrive sorted and pass through the digest one by one, so a node
    where very many conversations end takes no more memory than others.
    """
    end = F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.lit(ROOT))
    ends = paths.select(end.alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_listed, "node binary, ends_sha256 string")
