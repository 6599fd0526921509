"""The prefix trie of conversations: which opening turns are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns and dealt to shards by range. A shard
puts its turn ids into padded matrices, a few columns at a time. Sorted rows
that differ in a column or in one before it begin a node there, and sums over
the rows between two beginnings describe it. Only the nodes on the way to a
shard's first and last conversation can go on in the next shard. Those few are
added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import partitions, saved
from clickpulse.operators.joins import broadcast_if_small

#: Columns of a matrix. Conversations with more turns go on in another matrix, so that one very long one pads no other.
WIDTH = 16
#: Turns in a shard, at most about so many.
SHARD = 4_000_000
#: Conversation ids that travel in one row.
PIECE = 50_000
NOTHING = hashlib.sha256().hexdigest()

NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("size", pa.int64()), ("ends", pa.string()),
])
NODE_COLUMNS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
                "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string")
TYPES = dict(x.split() for x in NODE_COLUMNS.split(", "))
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Level(NamedTuple):
    """The nodes of a depth: a conversation of each, its place in the level above, least member, members, and bytes of the last text.

    ``end_nodes`` and ``end_convs`` are the conversations that end here, by node and id.
    """

    row: np.ndarray
    parent: np.ndarray
    conv: np.ndarray
    members: np.ndarray
    size: np.ndarray
    end_nodes: np.ndarray
    end_convs: np.ndarray


class Shard:
    """Conversations as numbers: ``convs``, and each one's turns from ``starts`` on in ``turns``."""

    def __init__(self, table: pa.Table) -> None:
        self.convs = table["conv_id"].to_numpy()
        lists = table["turns"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        self.sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.raw = b"".join(lists.flatten().to_pylist())
        high, low = np.frombuffer(self.raw, ">u8").reshape(-1, 2).astype(np.uint64).T
        order = np.lexsort((low, high))
        new = np.append(True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1]))[: len(order)]
        self.turns = np.empty(len(order), np.int32)
        self.turns[order] = np.cumsum(new) - 1  # numbers in the order of the keys
        self.text_sizes = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def levels(self) -> list[Level]:
        node = np.full(len(self.convs), -1)

        def level(rows: np.ndarray, new: np.ndarray, depth: int) -> Level:
            first = np.flatnonzero(new)
            head = rows[first]
            parent = node[head]
            node[rows] = np.cumsum(new) - 1
            ended = rows[self.sizes[rows] == depth]
            size = self.text_sizes[self.starts[head] + depth - 1] if depth else np.zeros(1, np.int64)
            return Level(head, parent, np.minimum.reduceat(self.convs[rows], first), np.diff(np.append(first, len(rows))), size, node[ended], self.convs[ended])

        rows = np.argsort(self.convs)
        found = [level(rows, np.arange(len(rows)) == 0, 0)]
        for offset in range(0, int(self.sizes.max()), WIDTH):
            rows = np.flatnonzero(self.sizes > offset)
            place = offset + np.arange(WIDTH)
            inside = place < self.sizes[rows][:, None]
            matrix = np.where(inside, self.turns[np.minimum(self.starts[rows][:, None] + place, len(self.turns) - 1)], -1)
            order = np.lexsort((self.convs[rows], *matrix.T[::-1], node[rows]))
            rows, matrix = rows[order], matrix[order]
            new = np.diff(node[rows], prepend=-1) != 0
            for i, column in enumerate(matrix.T):
                new |= np.diff(column, prepend=-2) != 0
                if (there := column >= 0).any():
                    found.append(level(rows[there], new[there], offset + i + 1))
        return found

    def path(self, row: int, depth: int) -> list[bytes]:
        """A name for each node on the way to a conversation's turn, equal in all shards."""
        start, names = int(self.starts[row]), [b"root"]
        for at in range(start, start + depth):
            names.append(hashlib.blake2b(names[-1] + self.raw[16 * at : 16 * at + 16], digest_size=16).digest())
        return names


def _outer_paths(levels: list[Level]) -> tuple[int, int]:
    """How deep the first and the last conversation in sorted order are."""
    first = last = 0
    while not (levels[first].end_nodes == 0).any():
        first += 1
    while last + 1 < len(levels) and levels[last + 1].parent[-1] == len(levels[last].row) - 1:
        last += 1
    return first, last


def _joined_ids(convs: np.ndarray) -> str:
    return ",".join(map(str, convs.tolist()))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard.

    Those that may go on in other shards have a ``key``, and sums over the
    other nodes below them only. The ids of conversations that end there come
    in rows of their own, without ``n_convs``.
    """
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    shard = Shard(pa.Table.from_batches(batches))
    levels = shard.levels()
    names: list[dict[int, bytes]] = [{} for _ in levels]
    for at, depth in zip((0, -1), _outer_paths(levels), strict=True):
        for level, own, name in zip(levels, names, shard.path(int(levels[depth].row[at]), depth), strict=False):
            own[at % len(level.row)] = name

    below = np.zeros((3, len(levels[-1].row)), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level, own, (children, leaves, saving) = levels[depth], names[depth], below
        closed = np.ones(len(level.row), bool)
        closed[list(own)] = False
        leaves = leaves + ((children == 0) & closed)
        saving = saving + np.where(closed, (level.members - 1) * level.size, 0)
        above = levels[depth - 1] if depth else None
        ends, cuts = np.full(len(level.row), NOTHING, object), np.flatnonzero(np.diff(level.end_nodes, prepend=-1, append=-1)) if len(level.end_nodes) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            which, convs = int(level.end_nodes[a]), level.end_convs[a:b]
            if which not in own:
                ends[which] = hashlib.sha256(_joined_ids(convs).encode()).hexdigest()
                continue
            for i in range(0, len(convs), PIECE):
                piece = {"key": [own[which]], "conv_id": [int(convs[i])], "ends": [_joined_ids(convs[i : i + PIECE])]}
                yield pa.RecordBatch.from_pydict({name: piece.get(name, [None]) for name in NODES.names}, schema=NODES)
        yield pa.RecordBatch.from_pydict({
            "key": [own.get(i) for i in range(len(closed))], "parent_key": [names[depth - 1].get(i) if depth else None for i in level.parent.tolist()],
            "conv_id": level.conv, "depth": np.full(len(closed), depth), "parent_conv_id": above.conv[level.parent] if depth else [None],
            "n_convs": level.members, "n_children": children, "n_leaves": leaves, "saved_tokens": saving, "size": level.size, "ends": ends,
        }, schema=NODES)
        if depth:
            below = np.stack([np.bincount(level.parent[closed], x[closed], len(above.row)).astype(np.int64) for x in (closed, leaves, saving)])


def _recombined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the nodes with a key from the deepest to the root."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[node["parent_key"]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                above[name] += node[name]
    yield pa.RecordBatch.from_pylist(list(nodes.values()), schema=NODES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each key's pieces, which come in order, without holding them together."""
    key, digest = None, None
    for batch in batches:
        for own, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own != key:
                if key:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
    if key:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``turns``: a key of 16 bytes for each turn, the last four of them the bytes of its text."""
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    digest = F.substring(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), 1, 24)
    key = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key")).alias("turn"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = found.join(ids, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array().cast("array<binary>")))
    return saved(found, "turn-sequences")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are equal
    if role and text are; null ones count as empty. A conversation's turns go
    by ``turn``, null first, and those with an equal ``turn`` by a hash of
    role and text, so repeated rows are repeated turns. Rows without a
    ``conv_id`` are left out. ``conversations`` may name further ones by
    ``conv_id``, which have no turns and belong to the root only. Without any
    conversation there is no node.

    Returned are ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (bytes of text that the
    subtree's members need not repeat) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    sequences = _sequences(turns, conversations)
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(partitions(turns.sparkSession), -(-total // SHARD))
    nodes = saved(sequences.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_shard_nodes, NODE_COLUMNS), "trie-nodes")

    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    alike = [F.first(x).alias(x) for x in ("parent_key", "depth", "size")]
    shared = nodes.where("key is not null and n_convs is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *alike)
    shared = shared.select(*(F.col(x) if x in shared.columns else F.lit(None).cast(TYPES[x]).alias(x) for x in NODES.names))
    # two ways from the root a shard: one task holds them easily
    shared = saved(shared.repartition(1).mapInArrow(_recombined, NODE_COLUMNS), "shared-nodes").drop("ends")
    ends = nodes.where("key is not null and n_convs is null").select("key", "conv_id", "ends")
    ends = ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "key binary, ends_sha256 string")
    outer = shared.join(ends, "key", "left").fillna({"ends_sha256": NOTHING})

    own = nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    above = broadcast_if_small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    under = own.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return outer.select(RESULT).unionByName(own.where("parent_key is null").select(RESULT)).unionByName(under.select(RESULT))
