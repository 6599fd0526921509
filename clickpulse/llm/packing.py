"""Packing documents into training sequences with little room left over.

Partitions pack their items by best fit, largest first. Nearly full sequences
are finished. The others go on as items of a next round over fewer partitions,
until one partition holds all that is left or packing gains nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import given_id, saved
from clickpulse.llm.tokens import token_pieces

#: Items that one task packs.
ITEMS = 250_000
#: A sequence with less than this share of its length free is finished.
SLACK = 1 / 256
BINS = "size int, keys binary, sizes binary"


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indices of the items in each sequence: largest items first, each where the least room is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while a sequence has r places free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[target].append(item)
        else:
            room, target = length, len(bins)
            bins.append([item])
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def _packed(bins: DataFrame, parts: int, length: int, turn: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not items:
            return
        sizes = items["size"].to_numpy()
        keys, lengths = items["keys"].to_pylist(), items["sizes"].to_pylist()
        found = best_fit(sizes, length)
        for i in range(0, len(found), 10_000):
            some = found[i : i + 10_000]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(sizes[b].sum()) for b in some], pa.int32()),
                pa.array([b"".join(keys[x] for x in b) for b in some], pa.binary()),
                pa.array([b"".join(lengths[x] for x in b) for b in some], pa.binary()),
            ], ["size", "keys", "sizes"])

    return bins.repartition(parts, F.xxhash64("keys", F.lit(turn))).mapInArrow(pack, BINS)


def pack_items(items: DataFrame, length: int) -> DataFrame:
    """Place items (``key``, unique; ``length``, from 1 to the sequence length) in sequences.

    Returns ``key``, ``sequence_id`` (the key of the sequence's first item) and ``offset``.
    """
    number = F.arrow_udf(lambda x: pa.array([v.to_bytes(8, "little", signed=True) for v in x.to_pylist()], pa.binary()), "binary")
    short = F.arrow_udf(lambda x: pa.array([v.to_bytes(4, "little") for v in x.to_pylist()], pa.binary()), "binary")
    todo = items.select(F.col("length").cast("int").alias("size"), number("key").alias("keys"), short("length").alias("sizes"))
    count, turn, done = items.count(), 0, []
    while count:
        parts = -(-count // ITEMS)
        packed = saved(_packed(todo, parts, length, turn), "sequences")
        full = F.col("size") > length * (1 - SLACK)
        left = packed.where(~full).count()
        if left <= 1 or turn and (parts == 1 or left > 0.999 * count):
            done.append(packed)
            break
        done.append(packed.where(full))
        todo, count, turn = packed.where(~full), left, turn + 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sizes in zip(batch.column("keys").to_pylist(), batch.column("sizes").to_pylist(), strict=True):
                members, lengths = np.frombuffer(keys, "<i8"), np.frombuffer(sizes, "<i4").astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "key": members, "sequence_id": np.full(len(members), members[0]), "offset": np.cumsum(lengths) - lengths,
                })

    sequences = done[0] if done else todo
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    return sequences.mapInArrow(places, "key long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each document's ids go in sequences of at most ``length`` ids.

    Every document ends with ``end_id``; only those longer than a sequence are
    cut. One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is a
    document of the end id alone. Repeated rows are packed as often as they occur.
    """
    pieces = saved(
        token_pieces(docs, vocabulary_path, length, end_id).withColumn("key", F.monotonically_increasing_id()), "pieces"
    )
    return pieces.join(pack_items(pieces.select("key", "length"), length), "key").select(
        given_id(F.col("id")).alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
