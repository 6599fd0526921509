"""How far the sources of a language differ in the words they use.

Each group (a source in one language) gives every kept term of the language a
price, which depends on nothing but how often the term occurs there: its count
level. So the difference of two groups needs only their joint table: how many
terms have level a in the one and level b in the other. For a block of terms,
one-hot columns for (group, level), multiplied by their transpose, give the
joint tables of all pairs of groups at once. Terms are dealt to blocks by how
often they occur, so that a block has few levels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import partitions, saved

#: Documents of its language that a kept term occurs in.
MIN_DOCUMENTS = 10
#: Prices are whole numbers; this is that of a term which makes up a whole group.
SCALE = 1_000_000_000
#: Terms in each group's report.
TOP = 10
#: Documents that are turned into arrays at once.
DOCS = 2_000
#: One-hot columns of a block, and cells of its table of counts.
COLUMNS, CELLS = 2_048, 1 << 21

#: Letters and all bytes beyond ASCII belong to terms; A-Z become small, and any other byte parts terms.
TERM_BYTES = np.full(256, ord(" "), np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
TERM_BYTES[ord("a") : ord("z") + 1] = TERM_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("n_docs", pa.int64())])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the number of each term, and the distinct terms."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
    parts = pc.ascii_split_whitespace(plain)
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    return owners.filter(real).to_numpy(zero_copy_only=False).astype(np.int64), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``n_docs`` (documents that have it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, DOCS) for i in range(0, len(batch), DOCS)):
                owners, terms, names = _terms(some.column("text"))
                groups = pa.StructArray.from_arrays([some.column("lang"), some.column("source")], ["lang", "source"])
                keys = pc.binary_join_element_wise(*(some.column(x).cast(pa.binary()) for x in ("source", "lang")), b"\xff").dictionary_encode()
                of_doc = keys.indices.to_numpy().astype(np.int64)
                _, sample = np.unique(of_doc, return_index=True)
                pairs, times = np.unique(owners * max(len(names), 1) + terms, return_counts=True)  # one for each document and term
                owners, terms = np.divmod(pairs, max(len(names), 1))
                cells, which = np.unique(of_doc[owners] * max(len(names), 1) + terms, return_inverse=True)
                group, term = np.divmod(cells, max(len(names), 1))
                own = groups.take(pa.array(sample[group]))
                yield pa.RecordBatch.from_arrays([own.field("lang"), own.field("source"), names.take(pa.array(term)).cast(pa.string()),
                                                  np.bincount(which, times, len(cells)).astype(np.int64), np.bincount(which, minlength=len(cells))], schema=COUNTS)

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _prices(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The price of each count in a group with ``total`` occurrences of ``kept`` terms. Python's integers never overflow."""
    return np.array([1 + SCALE * (n + 2) // (total + 2 * kept) for n in counts.tolist()], np.int64)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _blocks(counts: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
    """Blocks of terms with the levels of each group and, for each term and group, the column of its level."""
    todo = [slice(0, len(counts))]
    while todo:
        some = todo.pop()
        part = counts[some]
        levels, columns, width = [], np.empty(part.shape, np.int64), 0
        for g in range(part.shape[1]):
            own, columns[:, g] = np.unique(part[:, g], return_inverse=True)
            columns[:, g] += width
            levels.append(own)
            width += len(own)
        if width > COLUMNS and len(part) > 1:
            middle = (some.start + some.stop) // 2
            todo += [slice(middle, some.stop), slice(some.start, middle)]
        else:
            yield some, levels, columns


def joint_tables(columns: np.ndarray, width: int) -> np.ndarray:
    """How many terms have both levels, for each two columns: the one-hot matrix of a block times its transpose.

    The products are sums of ones, far below 2^24, and so exact in single precision.
    """
    hot = np.zeros((len(columns), width), np.float32)
    hot[np.arange(len(columns))[:, None], columns] = 1
    return hot.T @ hot


def _priced(counts: np.ndarray, totals: list[int], kept: int) -> tuple[np.ndarray, np.ndarray]:
    """For a table of terms and groups: the summed difference of each two groups, and each term's difference from the last group.

    The latter is -1 where the group lacks the term or gives it no higher price than the last group.
    """
    n = counts.shape[1]
    sums, terms = np.zeros((n, n), np.int64), np.zeros((len(counts), n), np.int64)
    for some, levels, columns in _blocks(counts):
        sizes = [len(x) for x in levels]
        group = np.repeat(np.arange(n), sizes)
        prices = np.concatenate([_prices(own, total, kept) for own, total in zip(levels, totals, strict=True)])
        table = joint_tables(columns, len(group))
        a, b = np.nonzero(table)
        found = table[a, b].astype(np.float64) * _differences(prices[a], prices[b])  # whole numbers below 2^53, exact as such
        sums += np.bincount(group[a] * n + group[b], found, n * n).astype(np.int64).reshape(n, n)
        p, q = prices[columns], prices[columns[:, -1:]]
        terms[some] = np.where((counts[some] > 0) & (p > q), _differences(p, q), -1)
    return sums, terms


PRICED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _block_values(lang: str, sources: list[str], totals: list[int], kept: int, terms: list[str], counts: np.ndarray) -> pa.RecordBatch:
    sums, values = _priced(counts, totals, kept)
    a, b = (x.ravel() for x in np.indices((len(sources), len(sources))))
    a, b = a[a != b], b[a != b]
    rows = [("pair", sources[i], sources[j], v) for i, j, v in zip(a.tolist(), b.tolist(), sums[a, b].tolist(), strict=True)]
    coded = np.array([term.encode() for term in terms], object)
    for g, source in enumerate(sources):
        own = values[:, g]
        some = np.flatnonzero(own >= 0)
        if len(some) > TOP:  # the least of the best ones, and all that equal it
            some = some[own[some] >= np.partition(own[some], -TOP)[-TOP]]
        best = sorted(some.tolist(), key=lambda i: (-own[i], coded[i]))[:TOP]
        rows += [("term", source, terms[i], int(own[i])) for i in best]
    part, source, item, value = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.RecordBatch.from_pydict({"lang": [lang] * len(rows), "source": source, "part": part, "item": item, "value": value}, schema=PRICED)


def _block_sums(terms: DataFrame, totals: dict[str, dict[str, int]], kept: dict[str, int]) -> DataFrame:
    """Values of blocks of terms: those of part ``pair`` have to be added up, and of part ``term`` the largest stay."""
    shared = terms.sparkSession.sparkContext.broadcast((totals, kept))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, kept = shared.value
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            changes = np.flatnonzero(np.diff(langs.indices.to_numpy(), prepend=-1, append=-1))
            for first, last in zip(changes.tolist(), changes[1:].tolist(), strict=False):
                groups = totals[lang := batch.column("lang")[first].as_py()]
                number = {source: i for i, source in enumerate(groups)}
                step = max(1, CELLS // (len(groups) + 1))
                for start in range(first, last, step):
                    some = batch.slice(start, min(step, last - start))
                    lists = some.column("sources")
                    flat = lists.flatten()
                    owner = pc.list_parent_indices(lists).to_numpy()
                    counts = np.zeros((len(some), len(groups) + 1), np.int64)
                    counts[owner, [number[x] for x in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    counts[:, -1] = counts.sum(axis=1)
                    yield _block_values(lang, list(groups), [*groups.values(), sum(groups.values())], kept[lang], some.column("term").to_pylist(), counts)

    placed = terms.repartitionByRange(partitions(terms.sparkSession), "lang", "total", "term").sortWithinPartitions("lang", "total")
    return placed.mapInArrow(price, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has each other source of the language, by how much the two
    differ over all terms; part ``term`` the terms that the source uses more
    than the language as a whole, the ten most telling ones. Equal values are
    ranked by name. Terms are runs of letters and of characters beyond ASCII,
    A-Z taken as small letters; a language keeps those that at least
    ``min_documents`` of its documents have. Null languages, sources and texts
    are empty ones, and a repeated row counts each time. A source without terms
    still has its pairs, and without documents there is no row.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = saved(count_terms(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
    terms = saved(terms.where(F.col("n_docs") >= min_documents).drop("n_docs"), "kept-terms")
    totals = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna({"total": 0}), "sources")
    by_lang: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():  # the result has a row for each two of them, so they are few beside it
        by_lang[row["lang"]][row["source"]] = row["total"]
    kept = {row["lang"]: row["count"] for row in terms.groupBy("lang").count().collect()}
    values = saved(_block_sums(terms, dict(by_lang), kept), "block-values")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    sums = values.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna({"value": 0}).withColumn("part", F.lit("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    terms = values.where("part = 'term'").select("*", rank).where(F.col("rank") <= TOP)  # each task sends its best only
    return pairs.select("*", rank).unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
