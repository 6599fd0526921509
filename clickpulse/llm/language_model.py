"""A text quality filter: how well a language model of trusted text predicts a document.

The model is an interpolated modified Kneser-Ney model over pairs of words.
Its counts are gathered from all trusted documents and joined with those of
all others in shards. A second model of the same kind, over the characters of
words, tells tables and symbols from prose, and finds words of odd spelling.
Documents that either model predicts worse than nearly all trusted documents
of their language are rejected, and so are those with more words of odd
spelling: a few insults hardly move an average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import Members, given_id, id_or_least, saved
from clickpulse.llm.repeats import slice_hashes
from clickpulse.llm.word_model import PIECE, WordModel, discounted, pieces, score_documents, split
from clickpulse.session import settings

#: Characters in the longest sequences of the spelling model.
ORDER = 5
START, END = "\x02", "\x03"
#: Characters of average text that are added to each document, so that short texts aren't judged by a few letters.
PRIOR = 200
#: Share of trusted documents of a language that a document must not lie beyond.
QUANTILE = 0.999
#: How far beyond that quantile it must lie, as a share of the quantile's distance from the median. The
#: quantile of few documents is too low, and text that is no prose lies many times as far out.
MARGIN = 0.5
#: Share of the words of trusted documents, new to the model, whose spelling is not odd.
ODD = 0.999
#: Words of normal spelling that are added to each document, so that short texts aren't judged by one odd word.
ODD_PRIOR = 100
#: Share of trusted documents of a language that have no larger share of odd words than a document may have.
ODD_QUANTILE = 0.998
#: Words whose spelling is judged at once. Each of their characters takes some hundred bytes meanwhile.
TOGETHER = 10_000


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _padded(words: list[str], order: int) -> tuple[str, np.ndarray, np.ndarray]:
    """All words with marks around them, the end of each sequence of ``order`` characters, and its word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + order
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(place >= order - 1) + 1
    marks = START * (order - 1)
    return marks + (END + marks).join(words) + END if words else "", ends, np.repeat(np.arange(len(words)), sizes - order + 1)


def count_sequences(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``n``: how often each sequence of ``order`` characters occurs in the words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            _, codes, words = split(batch.column("text"))
            text, ends, owners = _padded(words.to_pylist(), order)
            _, first, which = np.unique(slice_hashes(characters(text), ends - order, ends), return_index=True, return_inverse=True)
            n = np.bincount(which, np.bincount(codes, minlength=len(words))[owners], len(first)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"gram": [text[e - order : e] for e in ends[first].tolist()], "n": n})

    return docs.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """The model of characters as rows ``gram``, ``logp`` (of its last character after the others) and ``backoff`` (of the whole as a history).

    The row with an empty ``gram`` has the probability of a character never seen.
    """
    counted = {order: saved(count_sequences(docs, order), "sequence-counts")}
    for size in range(order - 1, 0, -1):  # in how many ways each shorter sequence is preceded
        counted[size] = saved(counted[size + 1].groupBy(F.expr("substr(gram, 2)").alias("gram")).agg(F.count("*").alias("n")), "sequence-counts")
    units = max(counted[1].count(), 1) + 1
    lower = docs.sparkSession.range(1).select(F.lit("").alias("gram"), F.lit(1.0 / units).alias("p"))
    model = lower.select("gram", F.log("p").alias("logp"), F.lit(None).cast("double").alias("backoff"))
    for size in range(1, order + 1):
        discount, each = discounted(counted[size])
        grams = counted[size].withColumns({"history": F.col("gram").substr(1, size - 1), "shorter": F.expr("substr(gram, 2)")})
        free = sum(d * F.count_if(test) for d, test in zip(each, (F.col("n") == 1, F.col("n") == 2, F.col("n") > 2), strict=True))
        histories = grams.groupBy("history").agg(F.sum("n").alias("total"), free.alias("free")).withColumn("left", F.col("free") / F.col("total"))
        below = lower.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p"))
        one = F.broadcast if size == 1 else lambda df: df  # single characters share the empty history
        lower = saved(
            grams.join(one(histories), "history").join(one(below), "shorter")
            .select("gram", ((F.col("n") - discount) / F.col("total") + F.col("left") * F.col("shorter_p")).alias("p")),
            "sequence-model",
        )
        model = model.unionByName(lower.select("gram", F.log("p").alias("logp")), allowMissingColumns=True)
        model = model.unionByName(histories.select(F.col("history").alias("gram"), F.log("left").alias("backoff")), allowMissingColumns=True)
    return model.groupBy("gram").agg(F.max("logp").alias("logp"), F.max("backoff").alias("backoff"))


class Predictor:
    """A shard of the model, held in sorted arrays."""

    def __init__(self, rows: pa.Table) -> None:
        found = []
        for batch in rows.select(["gram"]).to_batches(max_chunksize=100_000):  # few strings at a time
            grams = batch.column("gram").to_pylist()
            sizes = np.fromiter(map(len, grams), np.int64, len(grams))
            ends = np.cumsum(sizes)
            found.append((slice_hashes(characters("".join(grams)), ends - sizes, ends), sizes))
        keys, sizes = map(np.concatenate, zip(*found, strict=True))
        self.empty = {"logp": 0.0, "backoff": 0.0}
        self.tables = {}
        for name in self.empty:
            values = rows[name].to_numpy(zero_copy_only=False).astype(np.float64)
            known = np.isfinite(values) & (sizes > 0)
            order = np.argsort(keys[known])
            self.tables[name] = keys[known][order], values[known][order].astype(np.float32)
            if len(at := np.flatnonzero(np.isfinite(values) & (sizes == 0))):
                self.empty[name] = float(values[at[0]])

    def _find(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables[name]
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, values[at]

    def log_likelihood(self, data: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
        """Of the character before each end, after the ``order - 1`` before it."""
        out, open_ = np.zeros(len(ends)), np.arange(len(ends))
        hashes = {size: slice_hashes(data, np.arange(len(data) - size + 1), np.arange(size, len(data) + 1)) for size in range(1, order + 1)}
        for size in range(order, 0, -1):
            found, logp = self._find("logp", hashes[size][ends[open_] - size])
            out[open_[found]] += logp[found]
            open_ = open_[~found]
            if size > 1:
                known, backoff = self._find("backoff", hashes[size - 1][ends[open_] - size])
                out[open_[known]] += backoff[known]
        out[open_] += self.empty["backoff"] + self.empty["logp"]
        return out


class Speller:
    """How badly the characters of words are predicted, and which words are spelled oddly.

    Every task gets the whole model: 24 bytes at most for each distinct sequence
    in trusted text. Its sequences are equally long however much text there is.
    """

    def __init__(self, trusted: DataFrame, held_out: DataFrame) -> None:
        model = train(trusted, ORDER).select("gram", F.col("logp").cast("float"), F.col("backoff").cast("float"))
        self.predictor, self.limit = Predictor(model.toArrow()), float("inf")
        self.limit = self._limit(held_out)

    def surprise(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Of each word, and the same for each of its characters."""
        found, sizes = np.zeros(len(words)), np.ones(len(words), np.int64)
        for i in range(0, len(words), TOGETHER):
            some = slice(i, i + TOGETHER)
            text, ends, owners = _padded(words[some].to_pylist(), ORDER)
            found[some] = -np.bincount(owners, self.predictor.log_likelihood(characters(text), ends, ORDER))
            sizes[some] = np.bincount(owners)
        return found, found / sizes

    def __call__(self, words: pa.Array) -> np.ndarray:
        found, rate = self.surprise(words)
        return np.stack([found, rate > self.limit])

    def _limit(self, docs: DataFrame) -> float:
        """The surprise a character that all but a few words of these texts stay below, to a hundredth."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                _, codes, words = split(batch.column("text"))
                n = np.bincount(np.ceil(shared.value.surprise(words)[1] * 100).astype(np.int64), np.bincount(codes, minlength=len(words)))
                yield pa.RecordBatch.from_pydict({"rate": np.flatnonzero(n), "n": n[n > 0].astype(np.int64)})

        rates = docs.select("text").mapInArrow(measure, "rate long, n long").groupBy("rate").agg(F.sum("n").alias("n")).toArrow().sort_by("rate")
        n = np.cumsum(rates["n"].to_numpy())
        return float(rates["rate"][int(np.searchsorted(n, ODD * n[-1]))].as_py()) / 100 if len(n) else float("inf")


def _limits(quantile: float) -> list[Column]:
    """Of the excess by words and by characters, and of the share of odd words."""

    def of(column: str, q: float) -> Column:
        return F.percentile_approx(column, F.lit(q), F.lit(100_000))

    beyond = [(of(x, quantile) + MARGIN * (of(x, quantile) - of(x, 0.5))).alias(f"{x}_limit") for x in ("by_words", "by_letters")]
    return [*beyond, of("odd_share", ODD_QUANTILE).alias("odd_share_limit")]


def _decide(scores: DataFrame, quantile: float) -> DataFrame:
    """Compare each document with the held-out trusted ones of its language. There is one row of limits a language."""
    trusted = scores.where("held_out")
    rates = [(F.sum(x) / F.sum("characters")).alias(f"{x}_mean") for x in ("surprise", "letters")]
    overall = trusted.agg(*rates).first()
    scores = scores.join(F.broadcast(trusted.groupBy("lang").agg(*rates)), "lang", "left").fillna({x: overall[x] or 0.0 for x in ("surprise_mean", "letters_mean")})
    for name, x in (("by_words", "surprise"), ("by_letters", "letters")):
        scores = scores.withColumn(name, (F.col(x) - F.col("characters") * F.col(f"{x}_mean")) / (F.col("characters") + PRIOR))
    scores = scores.withColumn("odd_share", F.col("odd") / (F.col("words") + ODD_PRIOR))
    trusted = scores.where("held_out")
    general = trusted.agg(*_limits(quantile)).first().asDict()
    scores = scores.join(F.broadcast(trusted.groupBy("lang").agg(*_limits(quantile))), "lang", "left")
    kept = F.lit(True)
    for limit, value in general.items():
        kept &= F.col(limit.removesuffix("_limit")) <= F.coalesce(limit, F.lit(value), F.lit(float("inf")))
    return scores.select("row", "id", "lang", F.exp(F.col("surprise_mean") + F.col("by_words")).alias("perplexity"), kept.alias("kept"))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``row``, ``id``, ``lang``, ``perplexity`` and ``kept`` for each distinct document.

    Trusted are the documents with a label of good quality and no toxic one.
    The model is trained on four fifths of them. The rest, new to the model
    like any other text, give the thresholds of each language: a quantile and a margin of the
    surprise, and a quantile of the share of odd words. A language without such documents has the quantile over all languages, and
    without any everything is kept. Null and empty texts are average texts.

    Texts reach Python in pieces of the size in which they are worked on: ten
    thousand at once, as is usual, take hundreds of megabytes on both sides.
    Each step stores its result, so the files of its shuffles go when it ends.
    """
    docs = docs.select(id_or_least().alias("id"), F.xxhash64(id_or_least(), "text").alias("row"),
                       F.coalesce("lang", F.lit("")).alias("lang"), "text")
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(id_or_least().alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    about = docs.select("row", "id", "lang").distinct().join(good.withColumn("held_out", held_out), "id", "left")
    is_good = Members(good, docs).holds()
    trusted = docs.where(~held_out).where(is_good)
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(PIECE),
                                      "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        speller = Speller(trusted, docs.where(held_out).where(is_good))
        spelling = docs.sparkSession.sparkContext.broadcast(speller)
        scores = saved(about.join(score_documents(docs, WordModel(trusted), lambda words: spelling.value(words)), "row"), "surprise")
    return _decide(scores, quantile)


def quality_report(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` (per character) and ``kept``; a repeated row is reported once."""
    found = judge(docs, labels, quantile)
    return found.select(given_id(F.col("id")).alias("doc_id"), F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "kept")


def drop_low_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The documents that are predicted well enough, columns unchanged."""
    rejected = judge(docs, labels, quantile).where("not kept").select("row")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_or_least(), "text").alias("row"))
    return keyed.join(rejected, "row", "left_anti").select("doc.*")
