"""The trie of conversations that begin with the same turns, and what a shared prefix saves.

A node is a distinct sequence of first turns.  Nodes are found by counting: every
conversation has one row for each of its prefixes, named by a 128-bit hash.

Totals over subtrees are made by time-forward processing.  Nodes are sorted from
the deepest level up, so that each comes after all nodes below it; a node takes the
totals that its children left for it in a priority queue, and leaves its own for its
parent.  A queue that outgrows its memory goes on in sorted runs on disk.  This is
done twice: within shards, which are whole subtrees with few of the conversations
each, and then over the nodes above them, which take the totals of the shards' roots.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from hashlib import sha256
from tempfile import TemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.hot_keys import HOT_PART, join_groups
from moodflow.llm.stored import stored

# Messages that a queue holds in memory.
HELD = 1 << 18

MESSAGE = struct.Struct("<5q")
TOTALS = "a long, b long, n_leaves long, saved_bytes long"

# Conversation ids that lie in one block share all but their last so many bits.
BLOCK_BITS = 16


class Trie(NamedTuple):
    """``nodes``: one row for each node.  ``ends``: (conv_id, node_conv_id, depth), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class SubtreeQueue:
    """Totals on their way to parents: messages (-depth, a, b, leaves, bytes), least first.

    Runs on disk are unnamed files of the task that writes them and vanish with it.
    """

    def __init__(self, held: int = HELD):
        self.held = held
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        self.spilled = 0

    def push(self, message: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.held:
            self._spill()

    def _spill(self) -> None:
        file = TemporaryFile()
        for message in sorted(self.heap):
            file.write(MESSAGE.pack(*message))
        file.seek(0)
        self.heap = []
        self.spilled += 1
        self._put_back(self.spilled, (MESSAGE.unpack(x) for x in iter(lambda: file.read(MESSAGE.size), b"")))

    def _put_back(self, number: int, run: Iterator[tuple[int, ...]]) -> None:
        message = next(run, None)
        if message is not None:
            heapq.heappush(self.runs, (message, number, run))

    def take(self, place: tuple[int, ...]) -> tuple[int, int]:
        """The sums of all messages for ``place`` (-depth, a, b)."""
        leaves = saved = 0
        while self.heap and self.heap[0][:3] == place:
            *_, n, size = heapq.heappop(self.heap)
            leaves, saved = leaves + n, saved + size
        while self.runs and self.runs[0][0][:3] == place:
            (*_, n, size), number, run = heapq.heappop(self.runs)
            leaves, saved = leaves + n, saved + size
            self._put_back(number, run)
        return leaves, saved


def pass_up(batches: Iterator[pa.RecordBatch], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come in the order (-depth, a, b); rows hold also what lies below them elsewhere."""
    queue = SubtreeQueue(held)
    for batch in batches:
        found = []
        for depth, a, b, up_a, up_b, leaves, saved, top in zip(*(x.to_pylist() for x in batch.columns)):
            n, size = queue.take((-depth, a, b))
            leaves, saved = leaves + n or 1, saved + size
            found.append((a, b, leaves, saved))
            if not top:
                queue.push((1 - depth, up_a, up_b, leaves, saved))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 4, ["a", "b", "n_leaves", "saved_bytes"])


def _totals(nodes: DataFrame) -> DataFrame:
    """Subtree totals of the nodes of each partition."""
    ordered = nodes.sortWithinPartitions(-F.col("depth"), "a", "b")
    return stored(ordered.select("depth", "a", "b", "up_a", "up_b", "leaves", "saved", "top").mapInArrow(pass_up, TOTALS), "subtree_totals")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, bytes, ends) for every prefix of every conversation, the empty one included.

    (a, b) names the prefix and (up_a, up_b) the one shorter by a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    numbered = turns.select(
        "conv_id", "bytes", F.row_number().over(order).alias("depth"), "turn", "x", "y", F.lead(F.lit(1)).over(order).isNull().cast("long").alias("ends")
    ).select("*", F.xxhash64("depth", "x").alias("h"), F.xxhash64("depth", "y").alias("i"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = numbered.select("*", F.bit_xor("h").over(upto).alias("a"), F.bit_xor("i").over(upto).alias("b"))
    every = turns.select("conv_id", F.lit(0).alias("ends")).unionByName(conversations.select("conv_id", F.lit(1).alias("ends")))
    empty = every.where("conv_id is not null").groupBy("conv_id").agg(F.min("ends").cast("long").alias("ends"))
    return named.select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("h")).alias("up_a"), F.col("b").bitwiseXOR(F.col("i")).alias("up_b"), "bytes", "ends"
    ).unionByName(
        empty.selectExpr("conv_id", "0 depth", "0L a", "0L b", "cast(null as long) up_a", "cast(null as long) up_b", "0L bytes", "ends")
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, hot_part: int = HOT_PART) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text), each conversation in the order of its turns, null first.

    ``conversations`` (conv_id) lists conversations that may have no turns.  Null
    roles and texts are empty; turns of one conversation with the same number follow
    each other by a hash of what they say; rows without conv_id are left out.

    Columns of nodes: conv_id (the smallest of those that begin so, which with depth
    identifies the node), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children in the subtree) and saved_bytes: the bytes of text in the subtree
    that need not be stored again, as a node's text is stored once for all its
    conversations.  A node of more than a ``hot_part`` th of the conversations lies
    above all shards.
    """
    if conversations is None:
        conversations = turns.select("conv_id").limit(0)
    turns, conversations = (x.withColumn("conv_id", F.col("conv_id").cast("long")) for x in (turns, conversations))
    rows = stored(prefixes(turns, conversations), "prefixes")
    counted = stored(
        rows.groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
            F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.max("bytes").alias("bytes"),
        ),
        "prefix_counts",
    )
    children = counted.where("depth > 0").groupBy("up_a", "up_b").agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = stored(
        counted.join(children.withColumnsRenamed({"up_a": "a", "up_b": "b"}), ["a", "b"], "left").fillna(0, ["n_children", "single"]), "nodes"
    )

    # Below a node of one conversation there is one leaf and nothing to save; only shared nodes need totals.
    total = nodes.where("depth = 0").agg(F.sum("n_convs")).first()[0] or 0
    hot = F.col("n_convs") * hot_part > total
    shared = nodes.where("n_convs > 1").select(
        "*", F.col("single").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("depth") == 0).alias("top")
    )
    # Each level has fewer than ``hot_part`` of these, and all together at most that many times the mean length of a conversation.
    above = shared.where(hot)
    shard = rows.join(F.broadcast(above.select("a", "b")), ["a", "b"], "left_anti").groupBy("conv_id").agg(
        F.min_by("a", "depth").alias("shard_a"), F.min_by("b", "depth").alias("shard_b")
    )
    below = shared.where(~hot).join(shard, "conv_id").withColumn("top", F.expr("a = shard_a and b = shard_b"))
    in_shards = _totals(below.repartition("shard_a", "shard_b"))
    roots = below.where("top").select("a", "b", "up_a", "up_b").join(in_shards, ["a", "b"]).groupBy("up_a", "up_b").agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_bytes").alias("more_saved")
    )
    above = above.join(roots.withColumnsRenamed({"up_a": "a", "up_b": "b"}), ["a", "b"], "left").fillna(0, ["more_leaves", "more_saved"])
    above = above.withColumns({"leaves": F.expr("leaves + more_leaves"), "saved": F.expr("saved + more_saved")})
    totals = in_shards.unionByName(_totals(above.repartition(1)))

    parents = nodes.where("n_children > 0").selectExpr("a up_a", "b up_b", "conv_id parent_conv_id", "n_children siblings")
    with_parents = join_groups(nodes.where("depth > 0"), parents, ["up_a", "up_b"], "siblings", nodes.count()).drop("siblings")
    every = with_parents.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    found = every.join(totals, ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"),
    )
    ends = rows.where("ends = 1").select("a", "b", F.col("conv_id").alias("member"))
    ending = stored(ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).join(nodes.select("a", "b", "conv_id", "depth"), ["a", "b"]), "ending")
    members = join_groups(ends, ending, ["a", "b"], "n", total)
    return Trie(found, members.select(F.col("member").alias("conv_id"), F.col("conv_id").alias("node_conv_id"), F.col("depth").cast("long").alias("depth")))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each list whose blocks follow one another."""
    current, digest = None, sha256()

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("node_conv_id", "depth"), current), ends_sha256=digest.hexdigest())])

    for batch in batches:
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids"))):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield closed()
                current, digest = node, sha256()
            digest.update(ids.encode())
    if current is not None:
        yield closed()


def member_digests(ends: DataFrame) -> DataFrame:
    """(node_conv_id, depth, ends_sha256): a checksum of the ascending ids, joined by commas, that end at each node.

    Ids are joined in blocks of at most 65536 before the blocks of a node come to one task, which holds one block at a time.
    """
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy("node_conv_id", "depth", block).agg(ids)
    ordered = blocks.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "block")
    return ordered.mapInArrow(_list_digests, "node_conv_id long, depth long, ends_sha256 string")
