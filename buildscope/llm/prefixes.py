"""The trie of conversations that begin alike, and what sharing their beginnings would save.

Each turn gets an id of fixed width, so a conversation is a byte string, and
conversations sorted by it lie next to those that begin like them.  Spark deals them
to tasks in that order, and each task grows an adaptive radix tree: nodes choose their
layout by their number of children, and bytes without a branch are kept in one label.
Only places between two turns count as nodes of the trie.

A node lies within one task unless it begins a task's first or last conversation.  Tasks
report their parts of such nodes, which are then added up.  What two neighbours both
counted, along the turns that the last conversation of one shares with the first of
the other, is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from buildscope.llm.corpus import small_or_shuffled, stored

#: Bytes in a turn's id.
WIDTH = 16
#: Turns, on average, in the conversations that one task holds.
TASK_TURNS = 500_000

_PART = {"key": "binary", "parent_key": "binary", "conv_id": "long", "depth": "long", "parent_conv_id": "long",
         "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends": "string",
         "first_end": "long", "first_path": "binary", "last_path": "binary", "last_words": "array<long>"}
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


class RadixNode:
    """Node of an adaptive radix tree over byte strings.

    ``label`` holds the bytes between the byte that leads here and the next branch.  Up to
    16 children are found by searching ``index`` for their first byte, up to 48 through a
    table of 256 places, and more have a slot for each byte and no index.
    """

    __slots__ = ("label", "index", "children", "ends", "row")

    def __init__(self, label: bytes, row: int):
        self.label, self.row = label, row
        self.index: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []
        self.ends: list[int] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: RadixNode) -> None:
        if self.index is not None and len(self.children) == 16:
            table = bytearray(256)
            for at, first in enumerate(self.index):
                table[first] = at + 1
            self.index = table
        elif self.index is not None and len(self.children) == 48:
            self.children = [self.children[at - 1] if at else None for at in self.index]
            self.index = None
        if self.index is None:
            self.children[byte] = node
            return
        self.children.append(node)
        if len(self.index) == 256:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)

    def split(self, at: int) -> None:
        """End the label before byte ``at`` and move all else to a new child."""
        lower = RadixNode(self.label[at + 1:], self.row)
        lower.index, lower.children, lower.ends = self.index, self.children, self.ends
        byte, self.label = self.label[at], self.label[:at]
        self.index, self.children, self.ends = bytearray(), [], []
        self.add(byte, lower)


def insert(root: RadixNode, key: bytes, value: int, row: int) -> None:
    """Note ``value`` at the end of ``key``; ``row`` tells where the key stands in the input."""
    node, at = root, 0
    while True:
        if not key.startswith(node.label, at):
            same = 0
            while at + same < len(key) and key[at + same] == node.label[same]:
                same += 1
            node.split(same)
        at += len(node.label)
        if at == len(key):
            node.ends.append(value)
            return
        below = node.child(key[at])
        if below is None:
            leaf = RadixNode(key[at + 1:], row)
            leaf.ends.append(value)
            node.add(key[at], leaf)
            return
        node, at = below, at + 1


def path_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a conversation, from no turns to all."""
    keys = [hashlib.blake2b(b"", digest_size=WIDTH).digest()]
    for at in range(0, len(path), WIDTH):
        keys.append(hashlib.blake2b(keys[-1] + path[at:at + WIDTH], digest_size=WIDTH).digest())
    return keys


def _trie_rows(ids: list[int], paths: list[bytes], words: list[list[int]]) -> Iterator[dict]:
    """Trie nodes of conversations in order of path and id; those on the outer paths have a key."""
    root = RadixNode(b"", 0)
    for row, (conv_id, path) in enumerate(zip(ids, paths)):
        insert(root, path, conv_id, row)
    outer: dict[int, list[bytes]] = {}
    for path in (paths[0], paths[-1]):
        keys, node, at = path_keys(path), root, 0
        while node is not None:
            outer[id(node)] = keys
            at += len(node.label)
            node, at = (node.child(path[at]), at + 1) if at < len(path) else (None, at)

    nodes: list[tuple[RadixNode, int, int, int]] = []  # node, its parent's number, first and last depth in turns
    waiting = [(root, -1, -1)]
    while waiting:
        node, parent, start = waiting.pop()
        end = start + 1 + len(node.label)
        waiting += [(below, len(nodes), end) for below in node.children if below is not None]
        nodes.append((node, parent, start // WIDTH + 1, end // WIDTH))
    count, lowest = [0] * len(nodes), [None] * len(nodes)
    children, leaves, saved = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        node, parent, top, bottom = nodes[i]
        count[i] += len(node.ends)
        lowest[i] = min(x for x in (lowest[i], min(node.ends, default=None)) if x is not None)
        if top <= bottom:
            leaves[i] = leaves[i] or 1
            saved[i] += (count[i] - 1) * sum(words[node.row][max(top, 1) - 1:bottom])
        if parent >= 0:
            count[parent] += count[i]
            lowest[parent] = lowest[i] if lowest[parent] is None else min(lowest[i], lowest[parent])
            children[parent] += 1 if top <= bottom else children[i]
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    above: list[tuple[int | None, bytes | None]] = []  # id and key of the closest trie node at or above each node
    for i, (node, parent, top, bottom) in enumerate(nodes):
        closest = above[parent] if parent >= 0 else (None, None)
        left = saved[i]
        for depth in range(top, bottom + 1):
            key = outer[id(node)][depth] if id(node) in outer else None
            ended = ",".join(map(str, node.ends)) if depth == bottom else ""
            yield {"key": key, "parent_key": closest[1], "conv_id": lowest[i], "depth": depth,
                   "parent_conv_id": closest[0], "n_convs": count[i],
                   "n_children": children[i] if depth == bottom else 1, "n_leaves": leaves[i], "saved_tokens": left,
                   "ends": ended if key else hashlib.sha256(ended.encode()).hexdigest(),
                   "first_end": node.ends[0] if ended else None}
            left -= (count[i] - 1) * (words[node.row][depth - 1] if depth else 0)
            closest = (lowest[i], key)
        above.append(closest)


def _batches(rows: Iterator[dict], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in _PART.items()])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of a task's conversations, and a row that tells its first and last one."""
    ids, paths, words = [], [], []
    for batch in batches:
        ids += batch.column("conv_id").to_pylist()
        paths += batch.column("path").to_pylist()
        words += batch.column("words").to_pylist()
    if ids:
        yield from _batches(_trie_rows(ids, paths, words))
        yield from _batches(iter([{"conv_id": ids[0], "first_path": paths[0], "last_path": paths[-1],
                                   "last_words": words[-1]}]))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring tasks both counted in the nodes they share, as negative parts."""
    def parts(last: bytes, following: bytes, words: list[int]) -> Iterator[dict]:
        size = min(len(last), len(following))
        differ = np.flatnonzero(np.frombuffer(last[:size], np.uint8) != np.frombuffer(following[:size], np.uint8))
        shared = (int(differ[0]) if len(differ) else size) // WIDTH
        twice = int(shared * WIDTH == len(last))  # the last one ends in a leaf, which it no longer is, or is again
        left = sum(words[:shared])
        for depth, key in enumerate(path_keys(last[:shared * WIDTH])):
            # each task left out one member's words for each node, but only one may do so
            yield {"key": key, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -twice,
                   "saved_tokens": left}
            left -= words[depth - 1] if depth else 0

    for batch in batches:
        for row in batch.to_pylist():
            yield from _batches(parts(row["last_path"], row["next_path"], row["last_words"]))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's joined pieces, which arrive in order; no node is held whole."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]},
                                          pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if digest:
                    yield done()
                key, digest = row["key"], hashlib.sha256(row["ends"].encode())
            else:
                digest.update(b"," + row["ends"].encode())
    if digest:
        yield done()


def turn_id(role: Column, text: Column) -> Column:
    """128-bit id of a turn; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by turn, nulls first, then by their id; null roles and texts count as
    empty.  ``conversations(conv_id)`` adds conversations without turns; rows without a
    conv_id are left out.  An empty table has no nodes.

    Returns conv_id (smallest member), depth (turns), parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes below or here), saved_tokens
    (words that needn't be read again from here on if equal beginnings are read once) and
    ends_sha256 (digest of the ids, joined by commas, of members that end here).
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", turn_id(F.col("role"), F.col("text")).alias("id"), words.alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    # ids only: a conversation takes a few bytes for each turn here, whatever was said
    listed = stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words")),
        "conversation-paths")
    n_turns = listed.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = stored(listed.repartitionByRange(n_turns // TASK_TURNS + 1, "path", "conv_id")
                   .sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_grow, ", ".join(f"{name} {kind}" for name, kind in _PART.items())), "trie-parts")

    tasks = parts.where("first_path IS NOT NULL").select("last_path", "last_words", F.lead("first_path").over(
        Window.orderBy("first_path", "conv_id")).alias("next_path"))  # one row for each task
    overlaps = tasks.where("next_path IS NOT NULL").mapInArrow(
        _overlaps, ", ".join(f"{name} {kind}" for name, kind in _PART.items()))
    shared = parts.where("key IS NOT NULL")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = stored(shared.unionByName(overlaps).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums]), "shared-nodes")
    ends = (shared.where("first_end IS NOT NULL").select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    names = small_or_shuffled(merged.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id")))
    nodes = parts.where("depth IS NOT NULL AND key IS NULL").select(
        "parent_key", "conv_id", "depth", "parent_conv_id", *sums, F.col("ends").alias("ends_sha256")).unionByName(
        merged.join(ends, "key", "left").select(
            "parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *sums,
            F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
    return nodes.join(names, F.col("parent_key") == F.col("above"), "left").select(
        "conv_id", "depth", F.coalesce("above_conv_id", "parent_conv_id").alias("parent_conv_id"), *sums, "ends_sha256")
