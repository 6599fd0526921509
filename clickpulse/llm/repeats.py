"""The common course of the two searches for repeated passages.

Both first look for places worth a closer look, by small hashes at few
positions of each text, and then compare whole passages there. Numbers travel
between tasks as arrays, many in one row: a row holds what one batch sends to
one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import id_or_least, partitions

#: Bytes of text that are turned into arrays at once.
CHUNK = 1 << 19
ODD = 0x9E3779B97F4A7C15
PLACES = "bucket int, hashes binary, rows binary, starts binary"


def keyed(docs: DataFrame) -> DataFrame:
    """``id``, ``row`` (tells rows with the same id and other texts apart) and the text's bytes."""
    return docs.select(
        id_or_least().alias("id"),
        F.xxhash64(id_or_least(), "text").alias("row"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that all their bits count."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``ODD`` and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (ODD, pow(ODD, -1, 1 << 64)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors))
    return _POWERS[0], _POWERS[1]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of a byte array, all from one running sum."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> Iterator[tuple[int, dict[str, bytes]]]:
    """The columns' values for each bucket, in their given order, as bytes."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
    sorted_columns = {name: values[order] for name, values in columns.items()}
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(buckets[order[a]]), {name: values[a:b].tobytes() for name, values in sorted_columns.items()}


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    first = np.concatenate([[0], changes]).astype(np.int64)[: None if len(values) else 0]
    return first, np.diff(np.append(first, len(values)))


def twins(hashes: np.ndarray, rows: np.ndarray, across_rows: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, which of them occur again, and which stand between others.

    With ``across_rows`` a hash occurs again only in another row.
    """
    order = np.lexsort((rows, hashes))
    first, size = _runs(hashes[order])
    last = first + size - 1
    again = rows[order][last] != rows[order][first] if across_rows else size > 1
    between = np.ones(len(order), bool)
    between[first] = between[last] = False
    again = np.repeat(again, size)
    return order, again, between & again


def sent(hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, buckets: int, across_rows: bool) -> Iterator[dict[str, list]]:
    """Rows that carry places to the task that compares their hashes.

    Of a hash that occurs often in the batch, two places are enough for the
    other tasks. The rest need no comparison any more and are spread over all
    tasks, so a passage that a third of all documents share burdens none of them.
    """
    order, _, between = twins(hashes, rows, across_rows)
    settled = np.zeros(len(hashes), bool)
    settled[order] = between
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for some, open_ in ((~settled, True), (settled, False)):
        to = (hashes[some] if open_ else mixed(rows[some].view(np.uint64))) % np.uint64(buckets)
        for bucket, part in by_bucket(to.astype(np.int64), hashes=short[some], rows=rows[some], starts=starts[some].astype(np.int32)):
            yield {"bucket": [bucket], "hashes": [part["hashes"] if open_ else None], "rows": [part["rows"]], "starts": [by_place(part["starts"])]}


SENT = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])


def by_place(numbers: bytes) -> bytes:
    """The first bytes of all 32-bit numbers, then the second ones and so on: neighbours are alike and compress well."""
    return np.frombuffer(numbers, np.uint8).reshape(-1, 4).T.tobytes()


def joined_places(table: pa.Table, column: str) -> np.ndarray:
    """The numbers that went through ``by_place``."""
    parts = [np.frombuffer(x, np.uint8).reshape(4, -1) for x in table[column].to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((4, 0), np.uint8), *parts], axis=1).T).view("<i4").ravel()


def joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].drop_null().to_pylist()), kind)


def to_buckets(places: DataFrame) -> DataFrame:
    return places.repartitionById(partitions(places.sparkSession), F.col("bucket"))


def repeated_places(places: DataFrame, across_rows: bool) -> DataFrame:
    """``row`` and ``starts`` of the places whose hash occurs again, anywhere or in another row.

    Hashes are short, so a few places are named that have no twin; none is missed.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=SENT)
        settled = pc.is_null(table["hashes"])
        todo, rest = table.filter(pc.invert(settled)), table.filter(settled)
        rows, starts = joined(todo, "rows", "<i8"), joined_places(todo, "starts")
        order, again, _ = twins(joined(todo, "hashes", "<u4"), rows, across_rows)
        found = order[again]
        yield from home(np.concatenate([rows[found], joined(rest, "rows", "<i8")]),
                        np.concatenate([starts[found], joined_places(rest, "starts")]), buckets)

    buckets = partitions(places.sparkSession)
    return gathered(to_buckets(places).mapInArrow(compare, HOME))


HOME = "bucket int, rows binary, starts binary"


def home(rows: np.ndarray, starts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """What was found, on its way to the task that gathers it for each text."""
    to = (mixed(rows.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    for bucket, part in by_bucket(to, rows=rows, starts=starts):
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "rows": [part["rows"]], "starts": [part["starts"]]})


def gathered(places: DataFrame) -> DataFrame:
    """``row`` and ``starts``: one row per text, with all that was found in it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        rows, starts = joined(table, "rows", "<i8"), joined(table, "starts", "<i4")
        order = np.argsort(rows, kind="stable")
        rows, starts = rows[order], starts.reshape(len(rows), -1)[order]
        cuts = np.append(_runs(rows)[0], len(rows))
        for i in range(0, len(cuts) - 1, 10_000):
            some = cuts[i : i + 10_001]
            yield pa.RecordBatch.from_pydict({
                "row": rows[some[:-1]],
                "starts": pa.array([starts[a:b].tobytes() for a, b in zip(some, some[1:], strict=False)], pa.binary()),
            })

    return to_buckets(places).mapInArrow(gather, "row long, starts binary")


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def numbers(found: bytes | None) -> np.ndarray:
    return np.frombuffer(found or b"", "<i4").astype(np.int64)
