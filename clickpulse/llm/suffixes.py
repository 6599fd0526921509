"""Byte strings that also start in an earlier document, by a depth-limited radix sort of suffixes.

Sorting every suffix of a corpus would move many times its size. A string of
``length`` bytes contains the least-hashed short key among its positions, and
an equal string contains the same one, so suffixes are first told apart by
that key, and those whose key no other document has are left out. The others
are sorted eight bytes at a time, most significant first, only ``length``
bytes deep. A group that stays together is a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import repeats
from clickpulse.llm.common import given_id, partitions, per_batch
from clickpulse.llm.repeats import CHUNK, by_bucket, joined, keyed, mixed, numbers, slice_hashes, to_buckets

#: Low bits of a packed number that hold a position in a chunk.
PLACE = np.uint64((1 << 22) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _suffix_runs(many: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring suffixes that share their key.

    Arrays of the keys' hashes, the texts' places in ``many``, and first and
    last start of each run, counted in the text.
    """
    size = 2 * length // 5
    held: list[bytes] = []
    parts: list[tuple[int, int, int, int]] = []
    total = 0

    def flush() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(held), np.uint8)
        at = np.arange(len(data) - size + 1)
        keys = slice_hashes(data, at, at + size)
        least = _sliding_least(keys & ~PLACE | at.astype(np.uint64), length - size + 1) & PLACE
        which, first, own, n = (np.array(x, np.int64) for x in zip(*parts, strict=True))
        begin = np.cumsum(n) - n
        valid = np.zeros(len(data) + 1, np.int64)
        starts = np.minimum(own, n - length + 1)
        np.add.at(valid, begin, 1)
        np.add.at(valid, begin + starts, -1)
        valid = np.cumsum(valid)[: len(least)] > 0
        new = valid.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
        end = valid.copy()
        end[:-1] &= new[1:] | ~valid[1:]
        a, b = np.flatnonzero(new), np.flatnonzero(end)
        part = np.searchsorted(begin, a, side="right") - 1
        shift = first[part] - begin[part]
        return keys[least[a].astype(np.int64)], which[part], a + shift, b + shift

    for which, text in enumerate(many):
        if len(text) < length:
            continue
        for first in range(0, len(text) - length + 1, CHUNK):
            held.append(text[first : first + CHUNK + length - 1])
            parts.append((which, first, CHUNK, len(held[-1])))
            total += len(held[-1])
            if total > CHUNK:
                yield flush()
                held.clear(), parts.clear()
                total = 0
    if held:
        yield flush()


def _key_places(docs: DataFrame, length: int) -> DataFrame:
    buckets = partitions(docs.sparkSession)

    def places(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        rows = batch.column("row").to_numpy()
        for keys, which, first, _ in _suffix_runs(batch.column("text").to_pylist(), length):
            yield from repeats.sent(keys, rows[which], first, buckets, True)

    return docs.select("row", "text").mapInArrow(per_batch(places, repeats.SENT), repeats.PLACES)


RUNS = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()), ("size", pa.int64()), ("sizes", pa.binary()), ("ids", pa.binary()), ("rows", pa.binary()),
                  ("starts", pa.binary()), ("lengths", pa.binary())])


def _unpacked(text: bytes, size: int) -> bytes:
    return pa.decompress(text, size, "zstd", asbytes=True)


def _first_of_equal(texts: list[bytes], ids: list[int]) -> np.ndarray:
    """False for a text that also comes with a smaller id: all strings in it are repeats."""
    least: dict[bytes, int] = {}
    for text, id_ in zip(texts, ids, strict=True):
        if id_ < least.get(text, id_ + 1):
            least[text] = id_
    return np.array([least[text] == id_ for text, id_ in zip(texts, ids, strict=True)], bool)


def _suffix_places(docs: DataFrame, length: int) -> DataFrame:
    """The texts of the runs whose key other documents have, on their way to the task that sorts them."""
    buckets = partitions(docs.sparkSession)

    def places(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        rows, ids = batch.column("row").to_numpy(), batch.column("id").to_numpy()
        many, wanted = batch.column("text").to_pylist(), [numbers(x) for x in batch.column("starts").to_pylist()]
        edge = np.int64(1) << np.int64(40)
        asked = np.sort(np.concatenate([np.full(1, -1), *(x + i * edge for i, x in enumerate(wanted))]))
        for keys, which, first, last in _suffix_runs(many, length):
            places = first + which * edge
            some = np.flatnonzero(asked[np.searchsorted(asked, places, side="right") - 1] == places)
            keys, which, first, last = keys[some], which[some], first[some], last[some]
            pieces = [many[w][a : b + length] for w, a, b in zip(which.tolist(), first.tolist(), last.tolist(), strict=True)]
            open_ = _first_of_equal(pieces, ids[which].tolist())
            columns = {"ids": ids[which], "rows": rows[which], "starts": first.astype(np.int32)}
            for bucket, part in by_bucket((keys[open_] % np.uint64(buckets)).astype(np.int64), which=np.flatnonzero(open_)):
                at = np.frombuffer(part["which"], np.int64)
                taken = [pieces[i] for i in at.tolist()]
                yield {"bucket": [bucket], "texts": [pa.compress(b"".join(taken), "zstd", asbytes=True)], "size": [sum(map(len, taken))], "sizes": [np.array([len(x) for x in taken], np.int32).tobytes()],
                       "lengths": [None]} | {name: [values[at].tobytes()] for name, values in columns.items()}
            spread = (mixed(rows[which[~open_]].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            lengths = (last - first + length).astype(np.int32)[~open_]
            for bucket, part in by_bucket(spread, rows=columns["rows"][~open_], starts=columns["starts"][~open_], lengths=lengths):
                yield {"bucket": [bucket], "texts": [None], "size": [None], "sizes": [None], "ids": [None]} | {k: [v] for k, v in part.items()}

    return docs.mapInArrow(per_batch(places, RUNS), "bucket int, texts binary, size long, sizes binary, ids binary, rows binary, starts binary, lengths binary")


def repeated_strings(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Starts in ``data`` of the strings of ``length`` bytes that a piece with a smaller id has too.

    ``data`` is made of pieces with ``sizes`` and ``ids``; strings do not cross them.
    """
    digits = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        digits |= data[i : len(data) - 7 + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    n = sizes - length + 1
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(sizes) - sizes, n)
    group = np.zeros(len(at), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = digits[at + depth]
        order = np.lexsort((digit, group))
        at, owner, group, digit = at[order], owner[order], group[order], digit[order]
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        alone = new & np.append(new[1:], True)
        group = np.cumsum(new)[~alone]
        at, owner = at[~alone], owner[~alone]
    if not len(at):
        return at
    first = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(ids[owner], first)
    return np.sort(at[ids[owner] > np.repeat(least, np.diff(np.append(first, len(at))))])


def earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``row`` and ``spans`` (starts and lengths in turn) covered by strings that start in a smaller id too."""
    keys = repeats.repeated_places(_key_places(docs, length), across_rows=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=RUNS)
        settled = repeats.pc.is_null(table["texts"])
        todo, rest = table.filter(repeats.pc.invert(settled)), table.filter(settled)
        rows, starts, lengths = ([joined(rest, name, kind)] for name, kind in (("rows", "<i8"), ("starts", "<i4"), ("lengths", "<i4")))
        if len(todo):
            ids, own, begins, sizes = (joined(todo, name, kind) for name, kind in
                                       (("ids", "<i8"), ("rows", "<i8"), ("starts", "<i4"), ("sizes", "<i4")))
            text, sizes = b"".join(map(_unpacked, todo["texts"].to_pylist(), todo["size"].to_pylist())), sizes.astype(np.int64)
            offsets = np.cumsum(sizes) - sizes
            pieces = [text[a : a + n] for a, n in zip(offsets.tolist(), sizes.tolist(), strict=True)]
            open_ = _first_of_equal(pieces, ids.tolist())
            rows.append(own[~open_]), starts.append(begins[~open_]), lengths.append(sizes[~open_].astype(np.int32))
            pieces = [piece for piece, yes in zip(pieces, open_.tolist(), strict=True) if yes]
            ids, own, begins, sizes = ids[open_], own[open_], begins[open_], sizes[open_]
            offsets = np.cumsum(sizes) - sizes
            found = repeated_strings(np.frombuffer(b"".join(pieces), np.uint8), sizes, ids, length)
            if len(found):
                piece = np.searchsorted(offsets, found, side="right") - 1
                new = (np.diff(found, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0)
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(found)))
                piece = piece[first]
                rows.append(own[piece]), starts.append((begins[piece] + found[first] - offsets[piece]).astype(np.int32))
                lengths.append((size + length - 1).astype(np.int32))
        spans = np.stack([np.concatenate(starts), np.concatenate(lengths)], axis=1)
        yield from repeats.home(np.concatenate(rows), spans, buckets)

    buckets = partitions(docs.sparkSession)
    places = to_buckets(_suffix_places(docs.join(keys, "row"), length))
    return repeats.gathered(places.mapInArrow(compare, repeats.HOME)).withColumnRenamed("starts", "spans")


def without_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes when a string of ``length`` bytes around it also starts in a
    document with a smaller doc_id. A null text is empty, and a null doc_id the
    least one. Rows with equal doc_id take nothing from each other.
    """
    docs = keyed(docs)

    @F.arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def cut(values: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(values.to_pylist(), spans.to_pylist(), strict=True):
            parts, end, removed, count = [], 0, 0, 0
            if found:
                pairs = numbers(found).reshape(-1, 2)
                last = None
                for a, n in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
                    if last is None or a > end:
                        parts.append(text[end:a])
                        count += 1
                        last = end = a
                    removed += max(0, a + n - end)
                    end = max(end, a + n)
            parts.append(text[end:])
            out.append({"kept": b"".join(parts), "n_bytes": len(text), "n_removed": removed, "n_spans": count})
        kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.array(out, kind)

    found = docs.join(earlier_strings(docs, length), "row", "left").withColumn("new", cut("text", "spans"))
    return found.select(given_id(F.col("id")).alias("doc_id"), "new.n_bytes", "new.n_removed", "new.n_spans", "new.kept")


def string_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """``without_earlier_strings`` with a SHA-256 in place of the bytes."""
    return without_earlier_strings(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
