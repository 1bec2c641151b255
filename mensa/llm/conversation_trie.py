"""A trie over the turns of conversations, built as a burst trie: which prefixes conversations share.

Sequences of turns go into containers, each below a head of the trie.  A container with too many
sequences bursts by their next turn, which becomes a further head.  Each container that remains is
small, so one task sorts it and sweeps it into nodes; the heads are summed up from their containers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.storage import saved

ROOT = b""
_SEQUENCE = "node binary, nodes array<binary>, sizes array<long>, n_convs long, conv_id long"
_NODE = (
    "node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long"
)


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: one row per distinct prefix.  ``ends(conv_id, node)``: where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, most_sequences: int = 2000) -> ConversationTrie:
    """The trie of ``turns(conv_id, turn, role, text)``, ordered by ``turn`` within each conversation.

    Each node stands for a distinct sequence of turns, compared by role and text, from the empty one at
    the root.  Its row has its ``depth``, the number of conversations that begin with it (``n_convs``)
    and the smallest ``conv_id`` among them, ``parent_conv_id`` likewise for its parent, its children and the
    childless nodes at or below it (``n_leaves``).  ``saved_bytes`` sums, over the nodes at or below it,
    the UTF-8 bytes of the last text once for each conversation but the first: what is saved if shared
    prefixes are processed once.

    Null roles and texts count as empty.  A null turn comes first; turns of equal number are ordered by a
    hash of their content, so repeated rows are repeated turns.  Rows without ``conv_id`` are ignored.
    ``conversations(conv_id)`` may add conversations without turns, which end at the root.  Without any
    conversation there are no nodes.  Other columns are ignored.

    Conversations that are equal throughout become one sequence with a count before any is gathered.  What
    one task must hold is a conversation as hashes, 24 bytes a turn, and a container of ``most_sequences``.
    """
    paths = saved(_paths(turns, conversations), "paths")
    sequences = paths.groupBy("node").agg(
        F.first("nodes").alias("nodes"), F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    sequences = saved(sequences, "sequences")

    # Heads are the nodes that more sequences pass through than a container may hold; with a node, so is its parent.
    heads = (
        sequences.select(F.explode("nodes").alias("head")).groupBy("head").count().where(F.col("count") > most_sequences).select("head")
    )
    on_heads = sequences.select("node", F.explode("nodes").alias("head")).join(heads, "head", "left_semi")
    n_heads = on_heads.groupBy("node").agg(F.count("*").alias("n_heads"))
    placed = sequences.join(n_heads, "node", "left").withColumn("n_heads", F.coalesce("n_heads", F.lit(0)))
    placed = saved(placed, "placed")

    within = placed.where("n_heads < size(nodes)").withColumn("container", F.expr("nodes[n_heads]"))
    swept = (
        within.repartition("container")
        .sortWithinPartitions("container", "nodes")
        .mapInPandas(_sweep, f"{_NODE}, heads array<binary>, head_sizes array<long>")
    )
    swept = saved(swept, "swept")
    inner = swept.drop("heads", "head_sizes")
    heads = saved(_head_nodes(placed, swept.where("heads IS NOT NULL")), "heads")

    # A node right below a head learns here what its parent's smallest conversation is.
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_head"))
    below = inner.where("parent_conv_id IS NULL").union(heads.select(inner.columns)).join(parents, "parent", "left")
    below = below.withColumn("parent_conv_id", F.col("of_head")).select(inner.columns)
    return ConversationTrie(inner.where("parent_conv_id IS NOT NULL").union(below), paths.select("conv_id", "node"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the ``node`` it ends at, and all nodes on the way with the bytes of their last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.unhex(F.md5(content)).alias("content"), F.octet_length(text).cast("long").alias("size")).alias("turn"),
    )
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.union(more.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["nodes"] = [_prefixes(contents) for contents in batch.pop("contents")]
            batch["node"] = [path[-1] if path else ROOT for path in batch["nodes"]]
            yield batch

    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.col("turns.content").alias("contents"), F.col("turns.size").alias("sizes")).mapInPandas(
        nodes, "conv_id long, node binary, nodes array<binary>, sizes array<long>"
    )


def _prefixes(contents: list[bytes]) -> list[bytes]:
    """A key for each prefix of the turns, made from the key before it and the next turn."""
    key, keys = ROOT, []
    for content in contents:
        key = xxhash.xxh3_128_digest(key + content)
        keys.append(key)
    return keys


class _Open:
    """A node whose subtree is being swept."""

    __slots__ = ("node", "depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "waiting")

    def __init__(self, node: bytes, depth: int, size: int):
        self.node, self.depth, self.size = node, depth, size
        self.conv_id, self.waiting = None, []
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def joined(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose sequences come sorted, so that each subtree is one run of rows.

    The first node of a container also gets the heads above it.
    """
    path: list[_Open] = []
    above = parent = None
    done = []

    def close() -> None:
        top = path.pop()
        top.n_leaves = top.n_leaves or 1
        top.saved += (top.n_convs - 1) * top.size
        for row in top.waiting:  # its children, which only now learn its smallest conversation
            done.append((*row[:4], top.conv_id, *row[4:], None, None))
        row = (top.node, path[-1].node if path else parent, top.depth, top.conv_id, top.n_convs, top.n_children, top.n_leaves, top.saved)
        if not path:
            done.append((*row[:4], None, *row[4:], *above))
            return
        over = path[-1]
        over.waiting.append(row)
        over.joined(top.conv_id, top.n_convs)
        over.n_children += 1
        over.n_leaves += top.n_leaves
        over.saved += top.saved

    def taken() -> pd.DataFrame:
        names = [c.split()[0] for c in _NODE.split(", ")]
        frame = pd.DataFrame(done, columns=[*names, "heads", "head_sizes"], dtype=object)
        done.clear()
        return frame

    for batch in batches:
        for nodes, sizes, n_heads, conv_id, n_convs in zip(*(batch[c] for c in ("nodes", "sizes", "n_heads", "conv_id", "n_convs"))):
            shared = sum(1 for _ in takewhile(lambda x: x[0].node == x[1], zip(path, nodes[n_heads:])))
            while len(path) > shared:
                close()
            if not path:
                above, parent = (list(nodes[:n_heads]), list(sizes[:n_heads])), nodes[n_heads - 1] if n_heads else ROOT
            for i in range(n_heads + shared, len(nodes)):
                path.append(_Open(nodes[i], i + 1, int(sizes[i])))
            path[-1].joined(conv_id, n_convs)
        yield taken()
    while path:
        close()
    yield taken()


def _head_nodes(placed: DataFrame, tops: DataFrame) -> DataFrame:
    """The heads, summed up from the top nodes of their containers and the sequences that end at a head."""
    ending = placed.where("n_heads = size(nodes)").select(
        F.col("nodes").alias("heads"), F.col("sizes").alias("head_sizes"), "conv_id", "n_convs",
        F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_bytes"),
    )
    below = tops.select("heads", "head_sizes", "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_bytes")
    root = F.array(F.lit(ROOT))
    sums = (
        below.union(ending)
        .withColumn("heads", F.concat(root, "heads"))
        .withColumn("head_sizes", F.concat(F.array(F.lit(0).cast("long")), "head_sizes"))
        .select("*", F.posexplode("heads").alias("depth", "node"))
        .groupBy("node", "depth")
        .agg(
            F.first(F.slice("heads", 1, F.col("depth") + 1)).alias("heads"),
            F.first(F.get("head_sizes", F.col("depth"))).alias("size"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum(F.when(F.col("depth") + 1 == F.size("heads"), F.col("n_children")).otherwise(0)).alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_bytes").alias("saved_bytes"),
        )
    )
    sums = saved(sums, "head-sums")
    own = sums.select("heads", ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    further = own.select(F.posexplode("heads").alias("at", "node"), "own", F.size("heads").alias("n")).groupBy("node").agg(
        F.sum("own").alias("own"), F.count(F.when(F.col("at") + 2 == F.col("n"), 1)).alias("n_heads")
    )
    return sums.join(further, "node").select(
        "node",
        F.when(F.col("depth") > 0, F.get("heads", F.col("depth") - 1)).alias("parent"),
        "depth",
        "conv_id",
        F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs",
        (F.col("n_children") + F.col("n_heads")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_bytes") + F.col("own")).alias("saved_bytes"),
    )
