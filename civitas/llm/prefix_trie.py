"""A trie of conversations by their shared first turns.

Turns are known by a digest of role and text, so no text is moved.  Distinct
conversations are suffixes in containers that hang below the heads of the trie.
At first one container hangs at the root.  A container with too many turns
bursts: what all its suffixes share becomes a head, and the suffixes move on
into new containers by their next turn.  In the end each container is sorted
and swept into nodes by one task, and the heads are summed up from below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.store import stored

CONTAINER_TURNS = 1 << 15
TIE_CHARS = 32
BATCH_NODES = 1 << 14
NODE = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("above", pa.list_(pa.string()))]
)
NODE_SCHEMA = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above array<string>"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows(conv_id, turn, role, text)``: ``conv_id`` and its ``turns`` in order.

    A turn has an ``id`` of 32 digits and ``chars``, the code points of its
    text.  NULL roles and texts are empty.  Turns come in the order of ``turn``,
    a NULL first; those that share it come by role, by the start of their text
    and by id.  Rows without a ``conv_id`` take no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.left(F.sha2(F.concat(F.sha2(role, 256), text), 256), F.lit(32))
    # A NULL sorts first inside a struct.
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(TIE_CHARS)).alias("start"), digest.alias("id"), F.length(text).alias("chars"))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("turns"))


def end_digests(members: DataFrame) -> DataFrame:
    """``path`` and ``ends``: the SHA-256 of the path's ``conv_id`` values in ascending order, joined by commas.

    Ids are read in order and never held together, as any number of
    conversations can be the same.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        paths, ends = [], []
        for path, own in groupby(rows, key=lambda row: row[0]):
            joined = hashlib.sha256(b"%d" % next(own)[1])
            for _, conv_id in own:
                joined.update(b",%d" % conv_id)
            paths.append(path)
            ends.append(joined.hexdigest())
            if len(paths) == BATCH_NODES:
                yield pa.RecordBatch.from_pydict({"path": paths, "ends": ends})
                paths, ends = [], []
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "ends": pa.array(ends, pa.string())})

    return members.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(digest, "path string, ends string")


def prefix_id(turns: str, length) -> F.Column:
    return F.md5(F.array_join(F.slice(F.col(turns)["id"], F.lit(1), length), ""))


@dataclass
class Node:
    depth: int
    chars: int
    n: int = 0
    least: int | None = None
    ends: str = NO_ENDS
    leaves: int = 0
    saved: int = 0
    children: list[tuple] = field(default_factory=list)

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def sweep(rows: Iterator[dict]) -> Iterator[tuple]:
    """All nodes of one container, whose rows come in the order of their turns; a parent's children come before it.

    Only the nodes between the container's top and the present row are open.
    A node's children wait in it until the least of its conversations is known.
    """
    open_nodes: list[Node] = []
    before: list[dict] = []

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        node.leaves += not node.children
        node.saved += (node.n - 1) * node.chars
        for child in node.children:
            yield (*child[:2], node.least, *child[2:], None)
        done = (node.least, node.depth, node.n, len(node.children), node.leaves, node.saved, node.ends)
        if open_nodes:
            parent = open_nodes[-1]
            parent.add(node.n, node.least)
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.children.append(done)
        else:
            yield (*done[:2], row["parent"], *done[2:], row["above"])

    for row in rows:
        turns, top = row["turns"], row["depth"]
        shared = next((i for i, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
        while open_nodes and open_nodes[-1].depth > shared:
            yield from close()
        for depth in range(open_nodes[-1].depth + 1 if open_nodes else top, len(turns) + 1):
            open_nodes.append(Node(depth, turns[depth - 1]["chars"] if depth else 0))
        open_nodes[-1].add(row["n"], row["least"])
        open_nodes[-1].ends = row["ends"]
        before = turns
    while open_nodes:
        yield from close()


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    found: list[tuple] = []
    for _, container in groupby(rows, key=lambda row: row["top"]):
        for node in sweep(container):
            found.append(node)
            if len(found) == BATCH_NODES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE.types)], schema=NODE)
                found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE.types)], schema=NODE)


def burst(suffixes: DataFrame, most_turns: int) -> DataFrame:
    """The containers that hold over ``most_turns`` turns in several suffixes, with what these share."""
    kept = F.size("turns") - F.col("depth") + 1
    held = suffixes.groupBy("top").agg(
        F.sum(kept).alias("size"), F.count(F.lit(1)).alias("suffixes"), F.min("turns").alias("first"), F.max("turns").alias("last"),
        F.sum("n").alias("n"), F.min("least").alias("least"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("above").alias("above"),
    )
    # What the first and the last suffix in order share is shared by all; the shorter one is filled up with NULLs.
    shared = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False) - 1
    held = held.where((F.col("size") > most_turns) & (F.col("suffixes") > 1)).withColumn("shared", shared.cast("int"))
    chars = F.slice(F.col("first")["chars"], F.greatest("depth", F.lit(1)), F.col("shared") - F.greatest("depth", F.lit(1)) + 1)
    # The root has no text.
    return held.select("top", "depth", "shared", "n", "least", "parent", "above", F.when(F.col("depth") == 0, F.concat(F.array(F.lit(0)), chars)).otherwise(chars).alias("chars"))


def head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of burst containers: one for each turn that all their suffixes share.

    ``below`` has the leaves and savings of everything under each head.
    """
    nodes = heads.join(below, heads["top"] == below["head"]).select("*", F.posexplode("chars").alias("at", "_"))
    last = F.col("at") == F.size("chars") - 1
    own = F.aggregate(F.slice("chars", F.col("at") + 1, F.size("chars")), F.lit(0).cast("long"), lambda total, c: total + c)
    return nodes.select(
        F.col("least").alias("conv_id"), (F.col("depth") + F.col("at")).cast("long").alias("depth"), F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") + (F.col("n") - 1) * own).alias("saved_tokens"), F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"),
    )


def prefix_nodes(sequences: DataFrame, most_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct run of first turns in ``sequences``, the empty one at the root included.

    ``sequences`` has a row for each conversation: ``conv_id`` and ``turns``, as
    :func:`turn_sequences` gives them; ``turns`` can be empty.  A node has the
    least ``conv_id`` of its conversations, its ``depth`` in turns, its parent's
    ``conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (code points that
    needn't be read again when shared turns are read once, over its subtree) and
    ``ends_sha256``, a digest of the conversations that end there.  Rows that
    share a ``conv_id`` count each.  An empty table has no nodes.
    """
    members = stored(sequences.withColumn("path", F.md5(F.array_join("turns.id", ""))), "trie-members")
    paths = members.groupBy("path").agg(F.min("turns").alias("turns"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    none = {"top": F.lit(""), "depth": F.lit(0), "parent": F.lit(None).cast("long"), "above": F.array().cast("array<string>")}
    suffixes = stored(paths.join(end_digests(members), "path").drop("path").withColumns(none), "trie-suffixes")
    containers, heads = [], []
    while True:
        large = stored(burst(suffixes, most_turns), "trie-heads")
        if large.isEmpty():
            containers.append(suffixes)
            break
        containers.append(suffixes.join(large, "top", "left_anti").select(suffixes.columns))
        moved = suffixes.select("top", "turns", "n", "least", "ends").join(large.select("top", "shared", F.col("least").alias("parent"), "above"), "top")
        ending = F.size("turns") == F.col("shared")
        moved = moved.withColumns({"head": F.col("top"), "top": F.when(~ending, prefix_id("turns", F.col("shared") + 1)), "depth": F.col("shared") + 1, "above": F.concat("above", F.array("top"))})
        moved = stored(moved, "trie-suffixes")
        branches = moved.groupBy("head").agg(F.count_distinct("top").alias("n_children"), F.max(F.when(F.col("top").isNull(), F.col("ends"))).alias("ends"))
        heads.append(large.join(branches, large["top"] == branches["head"]).drop("head"))
        suffixes = moved.where("top IS NOT NULL").select(suffixes.columns)
    swept = reduce(DataFrame.union, containers).repartition("top").sortWithinPartitions("top", "turns").mapInArrow(sweep_containers, NODE_SCHEMA)
    if not heads:
        return swept.drop("above")
    nodes, tops = stored(swept, "trie-nodes"), stored(reduce(DataFrame.union, heads), "trie-heads")
    own = (F.col("n") - 1) * F.aggregate("chars", F.lit(0).cast("long"), lambda total, c: total + c)
    # Each head also counts for those above it; its own savings are added where its nodes are made.
    sums = nodes.where("above IS NOT NULL").select(F.explode("above").alias("head"), "n_leaves", F.col("saved_tokens").alias("saved"))
    sums = sums.union(tops.select(F.explode("above").alias("head"), F.lit(0).cast("long"), own))
    below = sums.groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return nodes.drop("above").union(head_nodes(tops, below))
