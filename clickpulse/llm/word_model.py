"""A Kneser-Ney model of pairs of neighbouring words, and the scores that it gives to documents.

A word is known by 40 bits of a hash, and a pair by a hash of both. Counts,
weights and documents meet in the task that the hash of a pair names, many in
one row. Weights of the most frequent words and pairs are applied where
documents are read, so a word that all documents share sends nothing; nor does
a pair that trusted text lacks, which a filter of fixed size tells. An overfull
filter lets more pairs through and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import partitions, saved
from clickpulse.llm.repeats import ODD, by_bucket, joined, mixed, slice_hashes, to_buckets

START, END = 1, 2
#: Bytes of text that are turned into arrays at once.
PIECE = 2 << 20
#: Words, and pairs, whose weights every task gets.
FREQUENT = 500_000
#: Words whose probabilities are sent to all tasks that weigh pairs. Pairs with another word are shuffled to find them.
WORDS = 4_000_000
#: Bits of the filter of known pairs.
BITS = 1 << 27

#: Of each text: letters, odd words, characters and words.
Spelling = Callable[[pa.Array, np.ndarray], np.ndarray]


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where their texts reach ``PIECE`` bytes. The text that reaches them is the last of its piece."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(size) - size) // PIECE, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word its text and its place among the distinct words, and those words."""
    parts = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    return owners.filter(real).to_numpy(zero_copy_only=False).astype(np.int64), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_ids(words: pa.Array) -> np.ndarray:
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
    return slice_hashes(data, np.append(0, ends)[:-1].astype(np.int64), ends) >> np.uint64(24)


def _pairs(owners: np.ndarray, ids: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two words of each pair, marks around each text included, and its text. Texts without words have none."""
    sizes = np.bincount(owners, minlength=texts)
    used = np.flatnonzero(sizes)
    long = sizes[used] + 1
    owner, last = np.repeat(used, long), np.cumsum(long) - 1
    word, before = np.full(len(owner), END, np.uint64), np.full(len(owner), START, np.uint64)
    inner = np.ones(len(owner), bool)
    inner[last] = False
    word[inner] = ids
    inner = np.ones(len(owner), bool)
    inner[last - long + 1] = False
    before[inner] = ids
    return before, word, owner


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(mixed(before + np.uint64(ODD)) + word)


def _short(numbers: np.ndarray, first: int) -> np.ndarray:
    """Five bytes of each number."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)[:, first : first + 5]


def _long(sent: np.ndarray, first: int) -> np.ndarray:
    out = np.zeros((len(sent) // 5, 8), np.uint8)
    out[:, first : first + 5] = sent.reshape(-1, 5)
    return out.view("<u8").ravel()


COUNTS = "bucket int, before binary, word binary, n binary"


def count_pairs(docs: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``n``: how often each pair of neighbouring words occurs, marks at the ends of a text included."""
    buckets = partitions(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            owners, codes, words = split(batch.column("text"))
            before, word, _ = _pairs(owners, word_ids(words)[codes], len(batch))
            hashes, first, n = np.unique(pair_hash(before, word), return_index=True, return_counts=True)
            to = (hashes % np.uint64(buckets)).astype(np.int64)
            for bucket, part in by_bucket(to, before=_short(before[first], 0), word=_short(word[first], 0), n=n.astype("<i4")):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32())} | {k: [v] for k, v in part.items()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        before, word = (_long(joined(table, x, np.uint8), 0) for x in ("before", "word"))
        _, first, which = np.unique(pair_hash(before, word), return_index=True, return_inverse=True)
        n = np.bincount(which, joined(table, "n", "<i4")).astype(np.int64)
        order = np.lexsort((word[first], before[first]))  # neighbours are alike and compress well
        found = pa.table({"before": before[first][order].view(np.int64), "word": word[first][order].view(np.int64), "n": n[order]})
        yield from found.to_batches(max_chunksize=100_000)

    return to_buckets(docs.select("text").mapInArrow(count, COUNTS)).mapInArrow(add, "before long, word long, n long")


def discounts(counts: DataFrame) -> list[float]:
    """The discounts of the counts 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(x, 1) for x in counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first())
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def discount_of(by_count: list[float]) -> Column:
    """The discount of the count ``n``."""
    return F.when(F.col("n") == 1, by_count[0]).when(F.col("n") == 2, by_count[1]).otherwise(by_count[2])


def discounted(counts: DataFrame) -> tuple[Column, list[Column]]:
    """The discount of a count, and those of the counts 1, 2 and 3 or more."""
    by_count = discounts(counts)
    return discount_of(by_count), [F.lit(d) for d in by_count]


WEIGHTS = "before long, word long, weight float"
Batches = Iterator[pa.RecordBatch]


class WordModel:
    """An interpolated modified Kneser-Ney model of word pairs, as tables of weights.

    The log-probability of a word after another is ``unseen``, plus the weight
    of the pair, plus ``gain`` of the word and ``backoff`` of the one before.
    What the tables lack adds nothing, so each can be looked up apart.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.pairs = saved(count_pairs(docs), "word-pairs", "zstd")
        self.discounts = discounts(self.pairs)
        discount = discount_of(self.discounts)
        histories = self.pairs.groupBy(F.col("before").alias("id")).agg(F.sum("n").alias("total"), F.sum(discount).alias("free"))
        words = saved(self.pairs.groupBy(F.col("word").alias("id")).agg(F.count("*").alias("n")), "words", "zstd")
        below, _ = discounted(words)
        size, total, left = words.agg(F.count("*"), F.sum("n"), F.sum(below)).first()
        rest = (left or 1.0) / (total or 1) / (size + 1)
        self.unseen = float(np.log(rest))
        p = (F.col("n") - below) / F.lit(total or 1) + F.lit(rest)
        self.words = saved(
            words.join(histories, "id", "full").select(
                "id", F.coalesce("total", "n").alias("n"), p.cast("float").alias("p"), F.col("free").cast("float").alias("free"),
                F.coalesce(F.log(p / F.lit(rest)), F.lit(0.0)).cast("float").alias("gain"),
                F.coalesce(F.log(F.col("free") / F.col("total")), F.lit(0.0)).cast("float").alias("backoff")),
            "words", "zstd")
        known = self.words.where(F.col("n") >= _least_frequent(self.words, WORDS)).select("id", "free", "p").toArrow().sort_by("id")
        free = Lookup(known["id"].to_numpy().view(np.uint64), np.nan_to_num(known["free"].to_numpy()))
        p = copy(free)  # of the same words
        p.values = np.append(np.nan_to_num(known["p"].to_numpy()), np.float32(0))
        self.shared = docs.sparkSession.sparkContext.broadcast((free, p))

    def weights(self, which: Column, then: Callable[[Batches], Batches] = lambda found: found, columns: str = WEIGHTS) -> DataFrame:
        """``before``, ``word`` and ``weight`` of some pairs, or the ``columns`` that ``then`` makes of them in the same task.

        Every task has the probabilities of the most frequent words. Only pairs
        with another word are shuffled to find theirs.
        """
        shared, discount = self.shared, np.array(self.discounts)

        def product(batch: pa.RecordBatch) -> np.ndarray:
            free, p = (values(batch.column(x).to_numpy().view(np.uint64))[1] for values, x in zip(shared.value, ("before", "word"), strict=True))
            return free * p

        def weighed(batches: Batches) -> Batches:
            for batch in batches:
                found = product(batch)
                known, n = found > 0, batch.column("n").to_numpy()
                weight = np.log1p((n - discount[np.minimum(n, 3) - 1])[known] / found[known]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({x: batch.column(x).to_numpy()[known] for x in ("before", "word")} | {"weight": weight})

        def unknown(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.filter(pa.array(product(batch) == 0))

        pairs = self.pairs.where(which)
        before = self.words.where("free is not null").select(F.col("id").alias("before"), "free")
        word = self.words.where("p is not null").select(F.col("id").alias("word"), "p")
        weight = F.log1p((F.col("n") - discount_of(self.discounts)) / (F.col("free") * F.col("p"))).cast("float").alias("weight")
        others = pairs.mapInArrow(unknown, pairs.schema).join(before, "before").join(word, "word").select("before", "word", weight)
        return pairs.mapInArrow(lambda batches: then(weighed(batches)), columns).unionByName(others.mapInArrow(then, columns))


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The least ``n`` that at most ``most`` rows reach."""
    capped = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().toArrow().sort_by([("n", "descending")])
    within = np.cumsum(capped["count"].to_numpy()) <= most
    return int(capped["n"].to_numpy()[within].min(initial=10_001))


class Lookup:
    """Values of 64-bit keys; others have zeros."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(2**64 - 1)), np.append(values[order], np.float32(0))

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys[:-1], keys)
        known = self.keys[at] == keys
        return known, np.where(known, self.values[at], np.float32(0))


def _filter(pairs: DataFrame, buckets: int) -> np.ndarray:
    """Bits of the known pairs. Pairs are stored by bucket, so each task sends few parts of the filter."""
    part = BITS // buckets // 8 * 8

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = pair_hash(*(batch.column(x).to_numpy().view(np.uint64) for x in ("before", "word")))
            to = (hashes % np.uint64(buckets)).astype(np.int64)
            for bucket in np.unique(to).tolist():
                bits = marked.setdefault(bucket, np.zeros(part, bool))
                bits[hashes[to == bucket] // np.uint64(buckets) % np.uint64(part)] = True
                if len(marked) > 2:
                    oldest = next(iter(marked))
                    yield pa.RecordBatch.from_pydict({"bucket": [oldest], "bits": [np.packbits(marked.pop(oldest)).tobytes()]})
        for bucket, bits in marked.items():
            yield pa.RecordBatch.from_pydict({"bucket": [bucket], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((buckets, part // 8), np.uint8)
    for row in pairs.select("before", "word").mapInArrow(mark, "bucket long, bits binary").toLocalIterator():
        out[row["bucket"]] |= np.frombuffer(row["bits"], np.uint8)
    return out


#: ``piece`` names a piece of documents and the task that adds up all that is found for it. ``owners`` are places in the piece.
SENT = pa.schema([("bucket", pa.int32()), ("piece", pa.int64()), *((name, pa.binary()) for name in ("hashes", "weights", "owners", "rows", "sums"))])
SENT_COLUMNS = "bucket int, piece long, hashes binary, weights binary, owners binary, rows binary, sums binary"
SUMS = pa.schema([("bucket", pa.int32()), ("piece", pa.int64()), *((name, pa.binary()) for name in ("owners", "rows", "sums"))])
SUMS_COLUMNS = "bucket int, piece long, owners binary, rows binary, sums binary"
VALUES = ("weight", "letters", "odd", "characters", "words")


def _steps(places: np.ndarray) -> bytes:
    """Ascending places as the steps between them, which compress well."""
    return np.diff(places, prepend=places.dtype.type(0)).astype("<u2").tobytes()


def _places(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u2"), dtype=np.int64)


def _row(schema: pa.Schema, bucket: int, part: dict[str, bytes | int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: [bucket if name == "bucket" else part.get(name)] for name in schema.names}, schema=schema)


def score_documents(docs: DataFrame, model: WordModel, spelling: Spelling) -> DataFrame:
    """``row`` and, of each text, ``surprise`` (the negative log-likelihood), ``letters``, ``odd``, ``characters`` and ``words``.

    ``spelling`` gives two values to each distinct word, which are added up as
    ``letters`` and ``odd``. Rows with an equal ``row`` are added up.
    """
    spark, unseen = docs.sparkSession, model.unseen
    buckets = partitions(spark)
    word_limit, pair_limit = _least_frequent(model.words, FREQUENT), _least_frequent(model.pairs, FREQUENT)
    single = (F.col("gain") + F.col("backoff")).alias("weight")
    marks = {r["id"]: r for r in model.words.where(F.col("id").isin(START, END)).collect()}
    around = (marks[START]["backoff"] + marks[END]["gain"]) if len(marks) == 2 else 0.0
    own = model.words.where(F.col("n") >= word_limit).select("id", single).toArrow()
    words = Lookup(own["id"].to_numpy().view(np.uint64), own["weight"].to_numpy())
    own = model.weights(F.col("n") >= pair_limit).toArrow()
    pairs = Lookup(pair_hash(*(own[x].to_numpy().view(np.uint64) for x in ("before", "word"))), own["weight"].to_numpy())
    rare = F.col("n") < pair_limit
    shared = spark.sparkContext.broadcast((words, pairs, _filter(model.pairs.where(rare), buckets)))

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(buckets)).astype(np.int64)

    def home_of(piece: int) -> int:
        return piece % buckets

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pair_hash(*(batch.column(x).to_numpy().view(np.uint64) for x in ("before", "word")))
            for bucket, part in by_bucket(bucket_of(hashes), hashes=_short(hashes, 3), weights=batch.column("weight").to_numpy()):
                yield _row(SENT, bucket, part)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, known = shared.value
        part = known.shape[1] * 8
        for batch in pieces(batches):
            texts, size = batch.column("text"), len(batch)
            owners, codes, distinct = split(texts)
            ids = word_ids(distinct)
            found, weight = words(ids)
            before, word, owner = _pairs(owners, ids[codes], size)
            hashes = pair_hash(before, word)
            common, more = pairs(hashes)
            n = np.bincount(owners, minlength=size)
            total = np.bincount(owners, weight[codes], size) + np.bincount(owner, more, size) + np.where(n > 0, (n + 1) * unseen + around, 0)
            spelled = [np.bincount(owners, x[codes], size) for x in spelling(distinct)]
            length = pc.fill_null(pc.utf8_length(pc.utf8_trim_whitespace(texts)), 0).to_numpy(zero_copy_only=False)
            sums = np.stack([total, *spelled, length, n], axis=1).astype("<f8")
            rows = batch.column("row").to_numpy().astype("<i8")
            piece = int(slice_hashes(rows.view(np.uint8), np.zeros(1, np.int64), np.array([rows.nbytes])).view(np.int64)[0])
            yield _row(SENT, home_of(piece), {"piece": piece, "rows": rows.tobytes(), "sums": sums.tobytes()})
            place = (hashes // np.uint64(buckets) % np.uint64(part)).astype(np.int64)
            maybe = ~common & ((known[bucket_of(hashes), place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(bool)
            hashes = np.concatenate([hashes[maybe], pair_hash(np.zeros(1, np.uint64), ids)[codes[~found[codes]]]])
            owner = np.concatenate([owner[maybe], owners[~found[codes]]])
            order = np.argsort(owner, kind="stable")
            hashes, owner = hashes[order], owner[order]
            for bucket, sent in by_bucket(bucket_of(hashes), hashes=_short(hashes, 3), owners=owner.astype("<u2")):
                yield _row(SENT, bucket, sent | {"piece": piece, "owners": _steps(np.frombuffer(sent["owners"], "<u2"))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=SENT)
        given, asked = table.filter(pc.is_valid(table["weights"])), table.filter(pc.is_valid(table["owners"]))
        for one in table.filter(pc.is_valid(table["sums"])).select(["bucket", "piece", "rows", "sums"]).to_pylist():
            yield _row(SUMS, one["bucket"], one)
        weight = Lookup(_long(joined(given, "hashes", np.uint8), 3), joined(given, "weights", "<f4"))
        for one in asked.to_batches(max_chunksize=1):
            piece, hashes, owners = (one.column(x)[0].as_py() for x in ("piece", "hashes", "owners"))
            sums = np.bincount(_places(owners), weight(_long(np.frombuffer(hashes, np.uint8), 3))[1])
            if len(some := np.flatnonzero(sums)):
                yield _row(SUMS, home_of(piece), {"piece": piece, "owners": _steps(some), "sums": sums[some].astype("<f4").tobytes()})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, some = [], []
        for batch in batches:
            for one in batch.to_pylist():
                (some if one["owners"] else whole).append(one)
        if not whole:
            return
        values = [np.frombuffer(one["sums"], "<f8").reshape(-1, len(VALUES)).copy() for one in whole]
        of_piece = dict(zip((one["piece"] for one in whole), values, strict=True))
        for one in some:
            of_piece[one["piece"]][_places(one["owners"]), 0] += np.frombuffer(one["sums"], "<f4")
        rows, which = np.unique(np.concatenate([np.frombuffer(one["rows"], "<i8") for one in whole]), return_inverse=True)
        sums = [np.bincount(which, x, len(rows)) for x in np.concatenate(values).T]
        yield pa.RecordBatch.from_pydict({"row": rows} | dict(zip(VALUES, sums, strict=True)))

    singles = model.words.where(F.col("n") < word_limit).select(F.lit(0).cast("long").alias("before"), F.col("id").alias("word"), single)
    given = model.weights(rare, deal, SENT_COLUMNS).unionByName(singles.mapInArrow(deal, SENT_COLUMNS))
    sent = given.unionByName(docs.select("row", "text").mapInArrow(ask, SENT_COLUMNS))
    sums = to_buckets(to_buckets(sent).mapInArrow(add, SUMS_COLUMNS))
    scores = sums.mapInArrow(total, ", ".join(["row long", *(f"{x} double" for x in VALUES)]))
    return scores.groupBy("row").agg((-F.sum("weight")).alias("surprise"), *(F.sum(x).alias(x) for x in VALUES[1:]))
