"""Passages of words that were already seen earlier in the corpus.

Short anchors are hashed only where a word's position, modulo a period, lies
in a difference cover. Any two positions have a common distance at which both
lie in the cover, so two equal passages always share an aligned anchor. The
passages around repeated anchors are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import repeats
from clickpulse.llm.common import given_id, partitions, per_batch
from clickpulse.llm.repeats import CHUNK, by_bucket, covered, joined, keyed, numbers, slice_hashes, to_buckets

#: Period: positions whose pairwise distances give every number below the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
LONG = 1 << 17


def period_for(length: int) -> int:
    """The longest period that leaves anchors of at least a third of a passage."""
    return max(p for p in COVERS if p == 1 or length - p + 1 >= length / 3)


def _pieces(words: list[bytes], overlap: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """A text's words in one piece, or a very long text's in several: first position, own words, words."""
    for first in range(0, len(words), LONG):
        yield first, min(LONG, len(words) - first), words[first : first + LONG + overlap]


def _anchors(rows: list[int], many: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes, rows and positions of the anchors of some texts."""
    period = period_for(length)
    size, cover = length - period + 1, np.isin(np.arange(period), COVERS[period])
    parts: list[tuple[int, int, int, int]] = []
    held: list[bytes] = []
    total = 0

    def flush() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join(held), np.uint8)
        gaps = np.flatnonzero(data == 32)
        begins, ends = np.insert(gaps + 1, 0, 0), np.append(gaps, len(data))
        row, first, own, n = (np.array(x, np.int64) for x in zip(*parts, strict=True))
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        position = place + np.repeat(first, n)
        at = np.flatnonzero((place < np.repeat(np.minimum(own, n - size + 1), n)) & cover[position % period])
        return slice_hashes(data, begins[at], ends[at + size - 1]), np.repeat(row, n)[at], position[at]

    for row, text in zip(rows, many, strict=True):
        words = text.split()
        if len(words) < length:
            continue
        for first, own, some in _pieces(words, size - 1):
            held.append(b" ".join(some))
            parts.append((row, first, own, len(some)))
            total += len(held[-1])
            if total > CHUNK:
                yield flush()
                held.clear(), parts.clear()
                total = 0
    if held:
        yield flush()


def _anchor_places(docs: DataFrame, length: int) -> DataFrame:
    buckets = partitions(docs.sparkSession)

    def places(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        found = list(_anchors(batch.column("row").to_pylist(), batch.column("text").to_pylist(), length))
        if found:
            yield from repeats.sent(*map(np.concatenate, zip(*found, strict=True)), buckets, False)

    return docs.select("row", "text").mapInArrow(per_batch(places, repeats.SENT), repeats.PLACES)


WINDOWS = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])


def _not_first(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which passages (two 64-bit hashes each) stand earlier too, by id, then row, then start."""
    order = np.lexsort((starts, rows, ids, hashes[:, 1], hashes[:, 0]))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
    same = np.zeros(len(order), bool)  # a repeated row is no earlier text
    same[order[1:]] = (rows[order[1:]] == rows[order[:-1]]) & (starts[order[1:]] == starts[order[:-1]])
    return later & ~same


def _passage_places(docs: DataFrame, length: int) -> DataFrame:
    """The passages near repeated anchors, on their way to the task that compares them."""
    buckets, period = partitions(docs.sparkSession), period_for(length)

    def places(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        digests, ids, rows, starts = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("id", "row", "text", "starts"))
        for id_, row, text, found in zip(*columns, strict=True):
            words = text.split()
            line, n = b" ".join(words), len(words) - length + 1
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            near = numbers(found) - period + 1
            at = np.flatnonzero(covered(n + period, near + period, period)[period:])
            begins = np.where(at > 0, ends[at - 1] + 1, 0)
            digests += [xxhash.xxh3_128_digest(line[a:b]) for a, b in zip(begins.tolist(), ends[at + length - 1].tolist(), strict=True)]
            ids.append(np.full(len(at), id_))
            rows.append(np.full(len(at), row))
            starts.append(at.astype(np.int32))
        if not digests:
            return
        hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        ids, rows, starts = map(np.concatenate, (ids, rows, starts))
        later = _not_first(hashes, ids, rows, starts)  # these need no other task to be known as repeats
        for some, open_ in ((~later, True), (later, False)):
            to = (hashes[some, 0] if open_ else repeats.mixed(rows[some].view(np.uint64))) % np.uint64(buckets)
            for bucket, part in by_bucket(to.astype(np.int64), hashes=hashes[some], ids=ids[some], rows=rows[some], starts=starts[some]):
                yield {"bucket": [bucket], "rows": [part["rows"]], "starts": [part["starts"]],
                       "hashes": [part["hashes"] if open_ else None], "ids": [part["ids"] if open_ else None]}

    return docs.mapInArrow(per_batch(places, WINDOWS), "bucket int, hashes binary, ids binary, rows binary, starts binary")


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``row`` and ``starts`` (word positions) of passages that stand earlier too; ``docs`` as ``keyed`` gives it."""
    anchors = repeats.repeated_places(_anchor_places(docs, length), across_rows=False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=WINDOWS)
        settled = repeats.pc.is_null(table["hashes"])
        todo, rest = table.filter(repeats.pc.invert(settled)), table.filter(settled)
        rows, starts = joined(todo, "rows", "<i8"), joined(todo, "starts", "<i4")
        later = _not_first(joined(todo, "hashes", "<u8").reshape(-1, 2), joined(todo, "ids", "<i8"), rows, starts)
        yield from repeats.home(np.concatenate([rows[later], joined(rest, "rows", "<i8")]),
                                np.concatenate([starts[later], joined(rest, "starts", "<i4")]), buckets)

    buckets = partitions(docs.sparkSession)
    places = to_buckets(_passage_places(docs.join(anchors, "row"), length))
    return repeats.gathered(places.mapInArrow(compare, repeats.HOME))


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its words without repeated passages.

    A word goes when a passage of ``length`` words around it also starts
    earlier: in a smaller doc_id, or before it in the same document. A null
    text has no words, a null doc_id is the least one, repeated rows give the
    same result each, and rows with the same doc_id and other texts are
    ordered by a hash of the text.
    """
    docs = keyed(docs)

    @F.arrow_udf("struct<kept:string,n_words:long,n_removed:long>")
    def cut(values: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(values.to_pylist(), starts.to_pylist(), strict=True):
            words = text.split()
            kept = words
            if found:
                gone = covered(len(words), numbers(found), length).tolist()
                kept = [word for word, no in zip(words, gone, strict=True) if not no]
            out.append({"kept": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    found = docs.join(repeated_passages(docs, length), "row", "left").withColumn("new", cut("text", "starts"))
    return found.select(given_id(F.col("id")).alias("doc_id"), "new.n_words", "new.n_removed", "new.kept")


def passage_report(docs: DataFrame, length: int = 20) -> DataFrame:
    """``without_repeats`` with a SHA-256 in place of the kept words."""
    return without_repeats(docs, length).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
