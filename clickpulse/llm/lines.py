"""Lines that repeat in many documents, with an index that takes documents in and out.

The index has three tables. ``references`` has a row for each document and
line, so a document can be taken out again. ``counts`` has the number of
documents and the last document of each line. ``filters`` has a cuckoo filter
per shard over the lines that reached the wanted number of documents: most
lines are surely not among them and never need a look at the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import id_or_least, partitions, saved
from clickpulse.llm.cuckoo import CuckooFilter

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, least: int) -> bytes | None:
    """A hash of a line without blanks at its ends and with A-Z as a-z; None if under ``least`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < least or not key.isascii() and len(key.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(key)


def _keys(text: Column, least: int) -> Column:
    @F.arrow_udf("array<binary>")
    def of(values: pa.Array) -> pa.Array:
        found = [{line_key(line, least) for line in (x or b"").split(b"\n")} - {None} for x in values.to_pylist()]
        return pa.array([list(x) for x in found], pa.list_(pa.binary()))

    return of(text.cast("binary"))


@dataclass
class LineIndex:
    """Which documents hold which lines; ``shards`` and the thresholds hold for its whole life."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    min_characters: int


def references(docs: DataFrame, min_characters: int) -> DataFrame:
    """``line`` and ``id`` once for each document and each of its lines that are long enough."""
    return docs.select(id_or_least().alias("id"), F.explode(_keys(F.col("text"), min_characters)).alias("line"))


def _shard(line: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(line), F.lit(shards)).cast("int")


def _indexed(refs: DataFrame, earlier: LineIndex | None, shards: int, min_documents: int, min_characters: int) -> LineIndex:
    counts = saved(
        refs.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("last_id")), "line-counts"
    )
    common = counts.where(F.col("n") >= min_documents).select("line", F.lit(1).alias("change"))
    filters = None
    if earlier:
        was = earlier.counts.where(F.col("n") >= min_documents).select("line", F.lit(-1).alias("change"))
        common = common.unionByName(was).groupBy("line").agg(F.sum("change").alias("change")).where("change <> 0")
        filters = earlier.filters
    filters = saved(_updated(filters, common, shards), "line-filters")
    return LineIndex(refs, counts, filters, shards, min_documents, min_characters)


def _updated(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """The filter of each shard after lines came in (``change`` 1) and went (-1)."""
    rows = changes.select(_shard("line", shards).alias("shard"), "line", "change", F.lit(None).cast("array<binary>").alias("filter"))
    if filters:
        rows = rows.unionByName(filters.select("shard", F.lit(None).cast("binary").alias("line"), F.lit(0).alias("change"), "filter"))

    def update(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group)
        old = [x for x in table["filter"].to_pylist() if x is not None]
        hashes, change = _hashes(table["line"]), table["change"].to_numpy()
        found = CuckooFilter.load(old[0] if old else None)
        found.remove(hashes[change < 0])
        found.add(hashes[change > 0])
        yield pa.RecordBatch.from_pydict({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([found.dump()], pa.list_(pa.binary()))})

    return rows.groupBy("shard").applyInArrow(update, "shard int, filter array<binary>")


def _hashes(lines: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join((x or bytes(8))[:8] for x in lines.to_pylist()), "<u8")


def add_documents(docs: DataFrame, earlier: LineIndex | None = None, min_documents: int = 5, min_characters: int = 40,
                  shards: int | None = None) -> LineIndex:
    """An index of ``docs``, on top of an earlier one if given. A document that is in already is not counted again."""
    if earlier:
        shards, min_documents, min_characters = earlier.shards, earlier.min_documents, earlier.min_characters
    refs = references(docs, min_characters)
    refs = saved((refs.unionByName(earlier.references) if earlier else refs).distinct(), "line-references")
    return _indexed(refs, earlier, shards or partitions(docs.sparkSession), min_documents, min_characters)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``ids`` (``doc_id``) had never been added."""
    refs = saved(index.references.join(ids.select(id_or_least().alias("id")), "id", "left_anti"), "line-references")
    return _indexed(refs, index, index.shards, index.min_documents, index.min_characters)


def common_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Those of the distinct ``line`` keys that enough documents hold, with ``last_id``.

    The shards' filters pass on few lines; the counts settle those.
    """
    rows = lines.select(_shard("line", index.shards).alias("shard"), "line", F.lit(None).cast("array<binary>").alias("filter"))
    rows = rows.unionByName(index.filters.select("shard", F.lit(None).cast("binary").alias("line"), "filter"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filter_ = None, CuckooFilter()
        for batch in batches:
            numbers, filters = batch.column("shard").to_numpy(), batch.column("filter")
            cuts = [0, *np.flatnonzero(np.diff(numbers)) + 1, len(numbers)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b and numbers[a] != shard:  # a shard's filter comes before its lines
                    shard, filter_ = numbers[a], CuckooFilter.load(filters[int(a)].as_py())
                some = batch.column("line")[a:b]
                maybe = filter_.contains(_hashes(some)) & some.is_valid().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"line": some.filter(pa.array(maybe))})

    maybe = (
        rows.repartition(partitions(lines.sparkSession), "shard")
        .sortWithinPartitions("shard", F.col("filter").isNull())
        .mapInArrow(probe, "line binary")
    )
    return maybe.join(index.counts.where(F.col("n") >= index.min_documents), "line").select("line", "last_id")


def without_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with ``_kept`` (text without its common lines), ``_n_lines`` and ``_n_dropped``.

    A common line stays only in the document with the largest doc_id that
    holds it. A null text is one empty line, and a null doc_id the least one.
    """
    refs = index.references
    common = saved(common_lines(index.counts.select("line"), index), "common-lines")
    drops = refs.join(common, "line").where("id <> last_id").groupBy("id").agg(F.collect_list("line").alias("_lines"))
    least = index.min_characters

    @F.arrow_udf("struct<kept:string,n_lines:long,n_dropped:long>")
    def rewrite(values: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(values.to_pylist(), dropped.to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            gone = set(keys or ())
            kept = [x for x in lines if line_key(x, least) not in gone] if gone else lines
            out.append({"kept": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    return (
        docs.withColumn("_id", id_or_least())
        .join(drops.withColumnRenamed("id", "_id"), "_id", "left")
        .withColumn("_new", rewrite(F.col("text").cast("binary"), "_lines"))
        .select(*[docs[c] for c in docs.columns], F.col("_new.kept").alias("_kept"), F.col("_new.n_lines").alias("_n_lines"),
                F.col("_new.n_dropped").alias("_n_dropped"))
    )


def line_report(docs: DataFrame, min_documents: int = 5, min_characters: int = 40) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the SHA-256 of the text that is left."""
    docs = docs.select("doc_id", "text")
    found = without_common_lines(docs, add_documents(docs, None, min_documents, min_characters))
    return found.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                        F.sha2("_kept", 256).alias("kept_sha256"))


def drop_common_lines(docs: DataFrame, min_documents: int = 5, min_characters: int = 40) -> DataFrame:
    """The documents with the same columns, common lines cut from ``text``, and its new length in ``n_chars`` if there is one.

    A text that loses no line stays as it is.
    """
    found = without_common_lines(docs, add_documents(docs, None, min_documents, min_characters))
    shorter = {"text": F.col("_kept"), "n_chars": F.char_length("_kept").cast("long")}
    return found.select(*(F.when(F.col("_n_dropped") > 0, shorter[c]).otherwise(F.col(c)).alias(c) if c in shorter else c for c in docs.columns))
