"""Conversations that begin alike, as a trie of their turns.

Each distinct sequence of first turns is a node, so a node with many members is a
beginning that needs to be read, stored or computed only once.

A turn is known by 16 bytes: a hash of its role and text, then the length of the text.
The ids of a conversation, one after another, are its key. Keys are dealt into sorted
ranges, and every task puts them, a block at a time, into an adaptive radix tree. Only
beginnings of a block's first and last key can occur in other blocks too; the blocks give
these in parts, which are added up. So neither a beginning that most conversations share
nor a long one is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm.frames import stored

# Bytes of a turn id; the last four are the length of the text in UTF-8, big-endian.
WIDTH = 16
# Keys of one tree: at most so many, or so many bytes and one key more.
BLOCK_KEYS, BLOCK_BYTES = 50_000, 8 << 20

PARTS = ("block long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends array<long>, first binary, last binary")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SCHEMA = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.list_(pa.int64())))
                     for name, kind in (field.split(" ", 1) for field in PARTS.split(", "))])


class Node:
    """A node of an adaptive radix tree: the bytes that lead to it, its members and its children.

    Up to 16 children are found by searching their bytes, up to 48 through an index
    of all bytes, and more by position.
    """

    __slots__ = ("path", "ends", "bytes", "children", "below")

    def __init__(self, path: bytes, ends: list[int]):
        self.path, self.ends, self.bytes, self.children = path, ends, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        at = self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        count = len(self.children)
        if self.bytes is not None and count == 16 and len(self.bytes) == 16:
            index = bytearray(256)
            for at, known in enumerate(self.bytes, 1):
                index[known] = at
            self.bytes = index
        elif self.bytes is not None and count == 48:
            self.children = [self.children[at - 1] if at else None for at in self.bytes]
            self.bytes = None
        if self.bytes is None:
            self.children[byte] = node
            return
        if count < 16:
            self.bytes.append(byte)
        else:
            self.bytes[byte] = count + 1
        self.children.append(node)

    def split(self, at: int) -> None:
        """Keep the first ``at`` bytes of the path here; all else moves to a new child."""
        lower = Node(self.path[at + 1:], self.ends)
        lower.bytes, lower.children = self.bytes, self.children
        byte, self.path, self.ends, self.bytes, self.children = self.path[at], self.path[:at], [], bytearray(), []
        self.add(byte, lower)


def insert(root: Node, key: bytes, member: int) -> None:
    """Add ``member`` under ``key``."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(len(commonprefix([node.path, key[at:at + len(node.path)]])))
        at += len(node.path)
        if at == len(key):
            node.ends.append(member)
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1:], [member]))
            return
        node, at = below, at + 1


def beginnings(key: bytes) -> list[bytes]:
    """Hashes that name the beginnings of a key, of no turn first."""
    total = hashlib.blake2b(digest_size=16)
    names = [total.digest()]
    for at in range(0, len(key), WIDTH):
        total.update(key[at:at + WIDTH])
        names.append(total.copy().digest())
    return names


def _length(key: bytes, depth: int) -> int:
    """Bytes in the text of turn number ``depth``; the root has none."""
    return int.from_bytes(key[depth * WIDTH - 4:depth * WIDTH]) if depth else 0


def block_nodes(block: int, keys: list[bytes], members: list[int]) -> list[dict]:
    """The nodes of conversations given by sorted keys, those that other blocks may share with their name."""
    root = Node(b"", [])
    for key, member in zip(keys, members):
        insert(root, key, member)
    first, last = keys[0], keys[-1]
    names = {first: beginnings(first), last: beginnings(last)}
    order, waiting = [], [(root, 0, 0)]
    while waiting:  # A loop, as conversations can be longer than Python's stack.
        node, above, end = waiting.pop()
        order.append((node, above, end))
        waiting += [(c, end, end + 1 + len(c.path)) for c in node.children if c]
    rows: list[dict] = []
    by_member = dict(zip(members, keys))
    for node, above, end in reversed(order):
        parts = [c.below for c in node.children if c]
        convs = len(node.ends) + sum(p[0] for p in parts)
        smallest = min([*node.ends[:1], *(p[1] for p in parts)])
        leaves, saved = sum(p[2] for p in parts), sum(p[3] for p in parts)
        tops = [row for p in parts for row in p[4]]
        key = by_member[smallest]
        # Only ends of turns are nodes of the trie; a compressed path may hold many of them.
        lowest = 0 if node is root else above // WIDTH + 1
        for depth in range(end // WIDTH, lowest - 1, -1):
            saved += (convs - 1) * _length(key, depth)
            start = key[:depth * WIDTH]
            name = next((names[k][depth] for k in names if k.startswith(start)), None)
            row = {"block": block, "node": name, "conv_id": smallest, "depth": depth, "n_convs": convs,
                   "n_children": len(tops), "n_leaves": leaves or 1, "saved_tokens": saved,
                   "ends": node.ends if depth * WIDTH == end and node.ends else None}
            for top in tops:
                top["parent" if name else "parent_conv_id"] = name or smallest
            leaves, tops = leaves or 1, [row]
            rows.append(row)
        node.below = convs, smallest, leaves, saved, tops
        node.children = []
    rows[-1] |= {"first": first, "last": last}
    return rows


def seam_nodes(last: bytes, first: bytes) -> list[dict]:
    """What the sums of two blocks count twice, given the last key of one and the first of the next."""
    shared = len(commonprefix([last, first])) // WIDTH
    names, saved, rows = beginnings(first[:shared * WIDTH]), 0, []
    for depth in range(shared, -1, -1):
        saved += _length(first, depth)
        rows.append({"node": names[depth], "depth": depth, "parent": names[depth - 1] if depth else None, "n_convs": 0,
                     "n_children": -(depth < shared), "n_leaves": -(len(last) == shared * WIDTH), "saved_tokens": saved})
    return rows


def _record(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: [r.get(n) for r in rows] for n in _SCHEMA.names}, schema=_SCHEMA)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, keys, members, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for member, key in zip(batch["conv_id"].to_pylist(), batch["key"].to_pylist()):
            keys.append(key)
            members.append(member)
            size += len(key)
            if len(keys) == BLOCK_KEYS or size > BLOCK_BYTES:
                yield _record(block_nodes(block, keys, members))
                block, keys, members, size = block + 1, [], [], 0
    if keys:
        yield _record(block_nodes(block, keys, members))


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(batch["last"].to_pylist(), batch["first"].to_pylist()):
            yield _record(seam_nodes(last, first))


class Trie(NamedTuple):
    """``nodes``: one row per node, told by its smallest member and its depth.

    ``ends``: the members that end at a node, in one row or, for very many, in several
    with rising ``part``; members rise within and between them.
    """

    nodes: DataFrame
    ends: DataFrame


def conversation_keys(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, key) of every conversation in ``ids``; one without turns has an empty key."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.concat(F.substring(F.sha2(content.cast("binary"), 256), 1, 2 * WIDTH - 8),
                       F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = turns.select(F.col("conv_id").cast("long"), F.struct("turn", turn_id.alias("id")).alias("turn"))
    all_ids = ids.select(F.col("conv_id").cast("long"), F.lit(None).cast(coded.schema["turn"].dataType).alias("turn"))
    return (coded.union(all_ids).filter("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key")))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are read in the order of ``turn``, null first, equal ones in an order set by
    their content; repeated rows are repeated turns. A null role or text is an empty one. Rows without a
    conv_id are left out, other columns ignored. ``ids`` adds conversations without turns,
    which are members of the root alone. Without any conversation there are no nodes.

    A node has ``n_convs`` members, ``n_children`` and, in its subtree, ``n_leaves``
    childless nodes. ``saved_tokens`` are the bytes of text that need not be repeated if each
    node of the subtree is kept once. The ids of one conversation's turns, 16 bytes
    each, must fit into a row.
    """
    ensure_on_executors(turns.sparkSession)
    # Stored first, as both the sampling of ranges and the sort read them.
    keys = stored(conversation_keys(turns, turns.select("conv_id").limit(0) if ids is None else ids), "conversation-keys")
    parts = stored(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                   .mapInArrow(_nodes, PARTS), "conversation-blocks")
    # One row per block of keys, however many conversations a beginning has.
    seams = parts.filter("first is not null").select(
        "last", F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("block")).alias("first"))
    seams = seams.filter("first is not null").mapInArrow(_seams, PARTS)
    shared = stored(parts.filter("node is not null").union(seams).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _SUMS]), "conversation-nodes")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    own = parts.filter("node is null")
    # A block's nodes find their shared parents within the block, so no parent has more rows than a block.
    within = parts.filter("node is not null").select("block", F.col("node").alias("parent")).join(names, "parent")
    nodes = (own.filter("parent is null").select(columns)
             .union(own.filter("parent is not null").drop("parent_conv_id").join(within, ["block", "parent"]).select(columns))
             .union(shared.join(names, "parent", "left").select(columns)))
    ends = parts.filter("ends is not null")
    ends = ends.filter("node is null").select("conv_id", "depth", F.col("block").alias("part"), F.col("ends").alias("members")).union(
        ends.filter("node is not null").select("node", "block", "ends").join(shared.select("node", "conv_id", "depth"), "node")
        .select("conv_id", "depth", "block", "ends"))
    return Trie(nodes, ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, total = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [total.hexdigest()]})

    for batch in batches:
        done = []
        for conv_id, depth, members in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "members"))):
            if node == (conv_id, depth):
                total.update(b",")
            else:
                if node:
                    done.append(row())
                node, total = (conv_id, depth), hashlib.sha256()
            total.update(",".join(map(str, members)).encode())
        yield from done
    if node:
        yield row()


def ends_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the comma-joined members that end at each node.

    The parts of a node are hashed one after another, so their members are never held together.
    """
    ensure_on_executors(ends.sparkSession)
    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))


def trie_report(trie: Trie) -> DataFrame:
    """The nodes, each with a digest of the members that end there, so that tries can be compared."""
    none = F.sha2(F.lit("").cast("binary"), 256)
    return (trie.nodes.join(ends_digests(trie.ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", none)))
