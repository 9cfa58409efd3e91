"""How conversations share their beginnings, as a trie over whole turns.

Every turn becomes a fixed-width id: 12 bytes of digest and the length of its text, both
big-endian.  A conversation is the string of its turns' ids.  Conversations are sorted and
cut into ranges of equal size, and each range builds an adaptive radix tree: a tree over
bytes whose nodes grow with their children and hold runs of bytes without a branch as one
step.  Only depths at the end of a turn are nodes of the result.

A node lies within one range unless it begins the range's first or last conversation.  What
a range knows of those few is passed on and merged the same way, range by range, until one
is left.  So neither a common first turn nor a conversation that many copies share needs a
task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from authlens.llm.tables import stored

WIDTH = 16
NO_TURNS = hashlib.sha256(b"").hexdigest()

# What a range gives: finished nodes (kind 0), its part of nodes that other ranges may share
# (kind 1, with their key), and the members that end in those (kind 2, with ids).
PARTS = """kind int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, node binary, parent binary, key binary, ids string"""


class Children:
    """Children by byte, in the smallest of four layouts that holds them."""

    __slots__ = ("size", "index", "nodes")

    def __init__(self) -> None:
        self.size, self.index, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.size <= 16:
            at = self.index.find(byte)
            return None if at < 0 else self.nodes[at]
        if self.size == 48:
            at = self.index[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add the child of a byte, or replace it."""
        if self.size <= 16:
            at = self.index.find(byte)
            if at >= 0:
                self.nodes[at] = node
                return
            if len(self.nodes) < self.size:
                self.index.append(byte)
                self.nodes.append(node)
                return
            self._grow()
            self.put(byte, node)
        elif self.size == 48:
            if self.index[byte]:
                self.nodes[self.index[byte] - 1] = node
            elif len(self.nodes) < 48:
                self.nodes.append(node)
                self.index[byte] = len(self.nodes)
            else:
                self._grow()
                self.put(byte, node)
        else:
            self.nodes[byte] = node

    def _grow(self) -> None:
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            slots = bytearray(256)
            for slot, byte in enumerate(self.index, 1):
                slots[byte] = slot
            self.size, self.index = 48, slots
        else:
            self.nodes = [self.nodes[slot - 1] if slot else None for slot in self.index]
            self.size, self.index = 256, bytearray()

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """A run of bytes, what belongs to its end, and the nodes after it."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: Share | None = None) -> None:
        self.path, self.value, self.children = path, value, Children()


class Share:
    """What is known of a node: a key below it, members, the smallest one, children, leaves
    and saved bytes below, rows that still lack their parent, and members that end here."""

    __slots__ = ("key", "members", "first", "children", "leaves", "saved", "rows", "ids")

    def __init__(self, key=None, members=0, first=None, children=0, leaves=0, saved=0, ids=()) -> None:
        self.key, self.members, self.first, self.children, self.leaves, self.saved = key, members, first, children, leaves, saved
        self.rows, self.ids = [], list(ids)

    def add(self, other: Share) -> None:
        self.key = self.key or other.key
        self.members += other.members
        if other.first is not None and (self.first is None or other.first < self.first):
            self.first = other.first
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.rows += other.rows
        self.ids += other.ids


def common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differs.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: Share) -> None:
    """Add a key; what equal keys carry is added up."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children.put(key[at], Node(key[at:], value))
            return
        if not key.startswith(child.path, at):
            shared = common(child.path, key[at : at + len(child.path)])
            upper = Node(child.path[:shared])
            node.children.put(key[at], upper)
            child.path = child.path[shared:]
            upper.children.put(child.path[0], child)
            child = upper
        node, at = child, at + len(child.path)
    if node.value is None:
        node.value = value
    else:
        node.value.add(value)


def on_the_way(root: Node, key: bytes) -> set[int]:
    """The tree's nodes from the root to a key that it holds."""
    found, node, at = {id(root)}, root, 0
    while at < len(key):
        node = node.children.get(key[at])
        at += len(node.path)
        found.add(id(node))
    return found


def turn_nodes(root: Node, shared: set[int], lowest: bool) -> Iterator[tuple]:
    """Rows of ``PARTS`` for every depth that ends a turn, children before parents.

    ``shared``: the tree's nodes whose turns other ranges may have too.  ``lowest``: the tree
    holds conversations, not what ranges passed on.
    """
    way, below = [(root, 0, False)], {}
    while way:
        node, start, visited = way.pop()
        end = start + len(node.path)
        if not visited:
            way.append((node, start, True))
            way.extend((child, end, False) for child in node.children)
            continue
        share = Share()
        for child in node.children:
            share.add(below.pop(id(child)))
        if node.value is not None:
            share.add(node.value)
        for depth in range(end // WIDTH, start // WIDTH if node is not root else -1, -1):
            at, is_shared = depth * WIDTH, id(node) in shared
            name = None if lowest and not is_shared else hashlib.md5((share.key or b"")[:at]).digest()
            ids = ",".join(map(str, share.ids))
            for row in share.rows:
                row[3], row[10] = (None, name) if is_shared else (share.first, None)
                yield tuple(row)
            if is_shared:
                if share.members:
                    yield (1, share.first, depth, None, share.members, share.children, share.leaves, share.saved, None, None, None, share.key[:at], None)
                if ids:
                    yield (2, share.ids[0], None, None, None, None, None, None, None, name, None, None, ids)
                share = Share(share.key)
                continue
            text = int.from_bytes(node.path[max(0, at - start - 4) : at - start])
            leaves = share.leaves if share.children else 1
            saved = share.saved + (share.members - 1) * text
            digest = (hashlib.sha256(ids.encode()).hexdigest() if ids else NO_TURNS) if lowest else None
            row = [0, share.first, depth, None, share.members, share.children, leaves, saved, digest, name, None, None, None]
            share = Share(share.key, share.members, share.first, 1, leaves, saved)
            share.rows.append(row)
        below[id(node)] = share
    yield from map(tuple, below.pop(id(root)).rows)


def _merged(lowest: bool, only_range: bool, schema: pa.Schema):
    """Task over one sorted range: its finished nodes and what it passes on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, last = Node(b""), None, None
        for batch in batches:
            for key, conv, *more in zip(*(c.to_pylist() for c in batch.columns)):
                first, last = key if first is None else first, key
                insert(root, key, Share(key, 1, conv, ids=(conv,)) if lowest else Share(key, more[0], conv, *more[1:]))
        if last is None:
            return
        rows = turn_nodes(root, set() if only_range else on_the_way(root, first) | on_the_way(root, last), lowest)
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return run


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which arrive in order, in pieces."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name == node:
                running.update(b"," + ids.encode())
                continue
            if running:
                done.append((node, running.hexdigest()))
            node, running = name, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends"])
    if running:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends"])


def turn_ids(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``: the ids of its turns in order; ``others`` have no turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.left(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lit(2 * (WIDTH - 4)))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), place.alias("place"), F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("id")
    )
    if others is not None:
        named = named.union(others.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0), F.lit("")))
    ids = F.transform(F.array_sort(F.collect_list(F.struct("place", "id"))), lambda x: x["id"])
    return named.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def shared_prefixes(
    turns: DataFrame, others: DataFrame | None = None, turns_per_range: int = 200_000, broadcast_rows: int = 200_000
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``others`` lists in ``conv_id`` conversations
    that may have no turns.  Turns are ordered by ``turn``, null first, then role and text;
    null roles and texts count as empty, rows without ``conv_id`` as none.  Without
    conversations the result is empty; other columns are ignored.

    A conversation is a member of each of its beginnings.  ``conv_id``: the smallest member;
    ``parent_conv_id``: that of the beginning one turn shorter; ``n_convs``, ``n_children``,
    ``n_leaves``: members, beginnings one turn longer, and beginnings below that nothing
    continues; ``saved_tokens``: bytes of text that need no second reading when each
    beginning from here on is read once; ``ends_sha256``: digest of the members that end here.
    """
    keys = stored(turn_ids(turns, others), "conversation_keys")
    size = keys.agg(F.count("*"), F.sum(F.octet_length("key"))).first()
    schema = StructType.fromDDL(PARTS)
    n_turns = (size[1] or 0) / WIDTH + size[0]
    # Enough ranges for every core, unless they would hardly hold anything.
    busy = min(turns.sparkSession.sparkContext.defaultParallelism, ceil(n_turns / 5_000))
    ranges = max(ceil(n_turns / turns_per_range), busy)
    rows, order, done, lowest = keys.select("key", "conv_id"), ["key", "conv_id"], [], True
    while True:
        if ranges > 1:
            rows = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        else:
            rows = rows.coalesce(1).sortWithinPartitions(*order)
        level = stored(rows.mapInArrow(_merged(lowest, ranges <= 1, to_arrow_schema(schema)), schema), "prefix_nodes")
        done.append(level)
        if ranges <= 1:
            break
        passed_on = level.where("kind = 1")
        # Each range passes on its two outer conversations at most; a few ranges remain of many.
        ranges = min(ranges // 2, ceil(passed_on.count() / turns_per_range))
        rows, lowest = passed_on.select("key", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), False

    parts = reduce(DataFrame.union, done)
    nodes = parts.where("kind = 0")
    ends = parts.where("kind = 2").select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = ends.select("node", "ids").mapInPandas(_digests, "node binary, ends string")
    upper = stored(nodes.where("node IS NOT NULL").join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends", F.lit(NO_TURNS))).drop("ends").select(nodes.columns), "shared_nodes")
    names = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    if upper.count() <= broadcast_rows:
        names = F.broadcast(names)
    every = nodes.where("node IS NULL").union(upper).join(names, "parent", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
