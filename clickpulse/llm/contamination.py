"""Test items of a benchmark that leaked into training documents.

The test items form a small BM25 index, and every passage of every document
is a query against it. Scores are shares of what an item scores against
itself, so one threshold holds for all items. Most passages are settled by
upper bounds: first from the rarer words and the largest share that a block of
items gives to each word, and only then from the items of the blocks that
remain. What passes is verified by the words of the question and of the answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import given_id, id_or_least, per_batch, texts

K1, B = 1.2, 0.75
#: Items whose words share one upper bound. Larger blocks give looser bounds, which settle fewer passages.
BLOCK = 4
#: Items in one index. A larger benchmark is searched in several indexes, one after another.
ITEMS = 5_000
WORDS = 1 << 17
SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation; any white space parts them."""
    if not text.isascii():
        text = " ".join(text.decode().lower().split()).encode()
    return text.lower().translate(SPACES).split()


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


@dataclass
class ItemIndex:
    """Postings of test items: for each word the items that hold it and the share of their own score it gives."""

    ids: list[int]
    words: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    shares: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    bounds: np.ndarray
    rare: np.ndarray
    common_share: float
    span: int
    parts: list[tuple[set, set]]


def build_index(items: list[tuple[int, list[bytes]]], frequency: dict[bytes, int], n_items: int, mean_length: float,
                threshold: float, shingle: int) -> ItemIndex:
    """``frequency`` has the number of items, of all ``n_items``, that hold a word."""
    names = sorted({w for _, words in items for w in words}, key=lambda w: (-frequency[w], w))
    number = {w: i + 1 for i, w in enumerate(names)}
    postings = []
    for item, (_, words) in enumerate(items):
        weights = {}
        for w, n in Counter(words).items():
            idf = np.log(1 + (n_items - frequency[w] + 0.5) / (frequency[w] + 0.5))
            weights[number[w]] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean_length))
        total = sum(weights.values())
        postings += [(w, item, value / total) for w, value in weights.items()]
    word, item, share = (np.array(x) for x in zip(*sorted(postings), strict=True))
    starts = np.searchsorted(word, np.arange(len(names) + 2))
    # the most common words are left out of the first look, while they give no item half of the threshold
    given, rare = np.zeros(len(items)), np.ones(len(names) + 1, bool)
    rare[0] = False
    for w in range(1, len(names) + 1):
        some = slice(starts[w], starts[w + 1])
        if (given[item[some]] + share[some]).max() > threshold / 2:
            break
        np.add.at(given, item[some], share[some])
        rare[w] = False
    key = word * (len(items) // BLOCK + 1) + item // BLOCK
    first = np.flatnonzero(np.diff(key, prepend=-1))
    parts = []
    for _, words in items:
        cut = len(words) - max(shingle, len(words) // 4)
        parts.append((_shingles(words[:cut] if cut > 0 else words, shingle), _shingles(words[max(cut, 0) :], shingle)))
    return ItemIndex([i for i, _ in items], number, starts, item, share, np.searchsorted(word[first], np.arange(len(names) + 2)),
                     item[first] // BLOCK, np.maximum.reduceat(share, first), rare, float(given.max()),
                     max(len(words) for _, words in items), parts)


def _spread(starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For some words the places of all their postings, and which word each belongs to."""
    n = starts[words + 1] - starts[words]
    which = np.repeat(np.arange(len(words)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[words][which], which


def leaks(index: ItemIndex, docs: list[list[bytes]], threshold: float, overlap: float, shingle: int) -> Iterator[tuple[int, int, float, float, float]]:
    """``(document, item, score, question overlap, answer overlap)``, the best passage of each document and item.

    A passage is two neighbouring spans as long as the longest item, so every
    item that a document holds lies whole in one of them.
    """
    lengths = np.array([len(words) for words in docs], np.int64)
    spans = lengths // index.span + 1
    first_span = np.cumsum(spans) - spans
    get = index.words.get
    words = np.fromiter((get(w, 0) for some in docs for w in some), np.int64, lengths.sum())
    begin = np.cumsum(lengths) - lengths
    hits = np.flatnonzero(index.rare[words])
    doc = np.searchsorted(begin, hits, side="right") - 1
    span = first_span[doc] + (hits - begin[doc]) // index.span
    n_blocks = len(index.ids) // BLOCK + 1
    hit, back = np.unique(span * len(index.rare) + words[hits], return_index=True)  # a word counts once in a span
    places, which = _spread(index.block_starts, words[hits][back])
    bound = np.bincount(span[back][which] * n_blocks + index.blocks[places], index.bounds[places], minlength=(spans.sum() + 1) * n_blocks)
    bound = bound.reshape(-1, n_blocks)
    passing, block = np.nonzero(bound[:-1] + bound[1:] >= threshold - index.common_share)
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage in np.unique(passing):
        d = int(np.searchsorted(first_span, passage, side="right") - 1)
        start = int(passage - first_span[d]) * index.span
        some = np.unique(words[begin[d] + start : begin[d] + min(start + 2 * index.span, lengths[d])])
        places, _ = _spread(index.starts, some[some > 0])
        open_ = np.isin(index.items[places] // BLOCK, block[passing == passage])
        scores = np.bincount(index.items[places][open_], index.shares[places][open_])
        for item in np.flatnonzero(scores >= threshold).tolist():
            have = _shingles(docs[d][start : start + 2 * index.span], shingle)
            question, answer = (_contained(part, docs[d][start : start + 2 * index.span], have, shingle) for part in index.parts[item])
            if question >= overlap and answer >= overlap:
                found[d, item] = max(found.get((d, item), (0.0, 0.0, 0.0)), (float(scores[item]), question, answer))
    yield from ((d, item, *values) for (d, item), values in found.items())


def _contained(part: set, words: list[bytes], have: set, shingle: int) -> float:
    """The share of a part's shingles that stand in a passage."""
    size = len(next(iter(part)))
    return len(part & (have if size == shingle else _shingles(words, size))) / len(part)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` for each leaked item of each document.

    The answer is the last quarter of an item, five words at least; the
    question is what stands before it. Items without words match nothing, and
    neither do null or empty texts.
    """
    spark = docs.sparkSession
    split = F.arrow_udf(lambda x: pa.array([sorted(words_of(v or b"")) and words_of(v or b"") for v in x.to_pylist()], pa.list_(pa.binary())), "array<binary>")
    known = items.select(F.col("item_id").cast("long"), split(F.col("text").cast("binary")).alias("words")).where(F.size("words") > 0)
    n_items, mean_length = known.agg(F.count("*"), F.avg(F.size("words"))).first()
    frequency = known.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    schema = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
    rows = docs.select(id_or_least().alias("id"), F.col("text").cast("binary").alias("text"))
    names = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], names)
    turns = -(-n_items // ITEMS)
    for turn in range(turns):
        some = known.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(turns)) == turn)
        held = [(row["item_id"], [bytes(w) for w in row["words"]]) for row in some.collect()]  # about ITEMS rows
        if not held:
            continue
        counts = some.select(F.explode("words").alias("word")).distinct().join(frequency, "word").collect()
        index = build_index(held, {bytes(w): n for w, n in counts}, n_items, mean_length, threshold, shingle)
        shared = spark.sparkContext.broadcast(index)

        def search(batch: pa.RecordBatch, shared=shared) -> Iterator[dict[str, list]]:
            ids, out, some, first, size = batch.column("id").to_pylist(), [], [], 0, 0
            many = texts(batch)
            for i, text in enumerate(many):
                some.append(words_of(text))
                size += len(some[-1])
                if size > WORDS or i + 1 == len(many):
                    out += [(ids[first + d], shared.value.ids[item], *values)
                            for d, item, *values in leaks(shared.value, some, threshold, overlap, shingle)]
                    some, first, size = [], i + 1, 0
            if out:
                yield dict(zip(schema.names, map(list, zip(*out, strict=True)), strict=True))

        found = found.unionByName(rows.mapInArrow(per_batch(search, schema), names))
    best = found.groupBy("id", "item_id").agg(F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best"))
    return best.select(given_id(F.col("id")).alias("doc_id"), "item_id", "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents, columns unchanged, without those that hold a test item."""
    found = find_leaks(docs, items, threshold, overlap).select(F.coalesce("doc_id", id_or_least("doc_id")).alias("_id")).distinct()
    return docs.withColumn("_id", id_or_least()).join(found, "_id", "left_anti").select(*docs.columns)
