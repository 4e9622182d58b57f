"""A trie of conversations by their turns, to find the beginnings that they share.

Every turn has an id of fixed width, so a conversation is one byte string and a
prefix of turns is a prefix of bytes. The conversations are sorted by these strings
and cut into parts of bounded size, whatever many of them share. Each part builds an
adaptive radix tree; only byte depths at the end of a turn are nodes of the trie.

Where a part begins or ends inside a node, its neighbour holds the rest of that node.
From the neighbours' keys a part knows which nodes began before it and which go on
after it, so it counts every node once and all its figures can be added up. Only these
few nodes, at most two paths a part, are merged between parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.llm.radix_tree import Node, insert, shared_bytes
from mesoframe.operators.stage import stage

#: Bytes of a turn's id.
WIDTH = 16
#: Bytes of ids in one part.
PART_BYTES = 4 << 20

_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("first_end", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_chars", pa.int64()),
])
_NODES_DDL = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, first_end long, "
    "n_convs long, n_children long, n_leaves long, saved_chars long"
)


def gathered(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` (role, text) in order.

    A null turn number comes first; turns of one number are in order of role and
    text. Null roles and texts become empty.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def turn_keys(dialogues: DataFrame) -> DataFrame:
    """``conv_id``, ``ids`` (the turns' ids in a row) and ``sizes`` (code points of the texts)."""

    def text(turn, name):
        return F.coalesce(turn[name], F.lit(""))

    def turn_id(turn):
        return F.md5(F.concat(F.length(text(turn, "role")).cast("string"), F.lit(":"), text(turn, "role"), text(turn, "text")))

    turns = F.coalesce("turns", F.array())
    return dialogues.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("ids"),
        F.transform(turns, lambda turn: F.length(text(turn, "text"))).alias("sizes"),
    )


def part_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """The trie's nodes in one part, with what the part adds to their figures.

    A node shared with a neighbouring part has an id in ``node``, a child of such a
    node has it in ``parent``.
    """
    keys = rows["ids"].to_pylist()
    root = Node(b"", 0)
    for row in zip(rows["conv_id"].to_pylist(), keys, rows["sizes"].to_pylist()):
        insert(root, row[1], (row[0], row[2]))
    before, after = edges["before"][0].as_py(), edges["after"][0].as_py()
    first, last = min(keys), max(keys)
    # Nodes on the outer paths down to these depths reach into the neighbouring parts.
    from_before = -1 if before is None else shared_bytes(before, first) // WIDTH
    to_after = -1 if after is None else shared_bytes(last, after) // WIDTH

    def began(key: bytes, depth: int) -> bool:
        return depth > from_before or key[: depth * WIDTH] != first[: depth * WIDTH]

    def ended(key: bytes, depth: int) -> bool:
        return depth > to_after or key[: depth * WIDTH] != last[: depth * WIDTH]

    order, above = [root], [-1]
    for i, node in enumerate(order):  # grows while it is read: parents come before children
        for child in node.below():
            order.append(child)
            above.append(i)
    count, least, sizes = [0] * len(order), [None] * len(order), [()] * len(order)
    children, leaves, saved = [0] * len(order), [0] * len(order), [0] * len(order)
    found = [()] * len(order)
    for i in range(len(order) - 1, -1, -1):
        node, up = order[i], above[i]
        for conv_id, lengths in node.rows:
            count[i] += 1
            least[i] = conv_id if least[i] is None else min(least[i], conv_id)
            sizes[i] = lengths
        deepest = node.depth // WIDTH
        if not node.size and ended(node.key, deepest):
            leaves[i] += 1
        figures = []
        for depth in range(deepest, order[up].depth // WIDTH if up >= 0 else -1, -1):
            size, fresh = sizes[i][depth - 1] if depth else 0, began(node.key, depth)
            saved[i] += (count[i] - fresh) * size
            figures.append((depth, children[i], saved[i]))
            children[i] = int(fresh)
        found[i] = figures[::-1]
        if up >= 0:
            count[up] += count[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            sizes[up] = sizes[i]
            children[up] += children[i]
            leaves[up] += leaves[i]
            saved[up] += saved[i]

    out, parents = [], [None] * len(order)
    for i, node in enumerate(order):
        parent = parents[above[i]] if above[i] >= 0 else (None, None)
        for depth, n_children, kept in found[i]:
            shared = not (began(node.key, depth) and ended(node.key, depth))
            name = hashlib.blake2b(node.key[: depth * WIDTH], digest_size=16).digest() if shared else None
            ends = [conv_id for conv_id, _ in node.rows] if depth * WIDTH == node.depth else []
            out.append((name, parent[0], least[i], depth, parent[1], min(ends, default=None),
                        count[i], n_children, leaves[i], kept))
            parent = (name, None if shared else least[i])
        parents[i] = parent
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _NODES)], schema=_NODES)


def conversation_nodes(dialogues: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, down to whole conversations.

    ``dialogues`` has ``conv_id`` and ``turns`` (array of role and text). A node is
    known by ``conv_id``, the smallest conversation that begins this way, and its
    ``depth`` in turns; ``parent_conv_id`` names the node one turn higher. ``n_convs``
    conversations begin this way, ``first_end`` is the smallest that ends here.
    ``n_children``, ``n_leaves`` (nodes without children) and ``saved_chars`` (the code
    points that need no second reading when shared beginnings are read once) cover the
    node and everything below it.

    Null roles, texts and turns count as empty; a conversation without turns ends at
    the root. Rows of one ``conv_id`` are conversations of their own. Rows without an
    id cannot be named and are left out. An empty table has no nodes.
    """
    spark = dialogues.sparkSession
    keys = stage(turn_keys(dialogues), "turn-keys")
    n_bytes = keys.agg(F.sum(F.length("ids") + WIDTH)).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-n_bytes // PART_BYTES))
    sorted_keys = keys.repartitionByRange(parts, "ids", "conv_id").withColumn("part", F.spark_partition_id())
    keys = stage(sorted_keys, "sorted-turn-keys")
    ends = keys.groupBy("part").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    line = Window.orderBy("part")  # one row a part
    edges = ends.select("part", F.lag("last").over(line).alias("before"), F.lead("first").over(line).alias("after"))
    nodes = stage(keys.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(part_nodes, _NODES_DDL), "part-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    merged = stage(nodes.filter("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("first_end").alias("first_end"), *sums), "shared-nodes")
    names = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    every = nodes.filter("node IS NULL").unionByName(merged, allowMissingColumns=True)
    return every.join(names, F.col("parent") == F.col("_node"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"),
        "first_end", "n_convs", "n_children", "n_leaves", "saved_chars")


def copy_digests(dialogues: DataFrame) -> DataFrame:
    """For every set of equal conversations: the smallest id (``first_end``) and the
    SHA-256 (``ends_sha256``) of all ids in order, joined by commas.

    A digest takes its bytes in order, so one task reads the ids of a set, but it holds
    none of them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, digest = None, None, None
        for batch in batches:
            done = []
            for copy, conv_id in zip(batch["copy"].to_pylist(), batch["conv_id"].to_pylist()):
                if copy == known:
                    digest.update(b",%d" % conv_id)
                    continue
                if known is not None:
                    done.append((first, digest.hexdigest()))
                known, first, digest = copy, conv_id, hashlib.sha256(b"%d" % conv_id)
            yield _digest_batch(done)
        if known is not None:
            yield _digest_batch([(first, digest.hexdigest())])

    rows = turn_keys(dialogues).select(F.md5("ids").alias("copy"), "conv_id")
    return rows.repartition("copy").sortWithinPartitions("copy", "conv_id").mapInArrow(
        digests, "first_end long, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    first, digest = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(first, pa.int64()), pa.array(digest, pa.string())], ["first_end", "ends_sha256"])
