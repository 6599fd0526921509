"""Token ids of documents, and a compact file format for them.

Ids are replaced by their frequency rank, so the common ones are small
numbers, and each number takes one to four bytes. The byte counts stand apart
from the bytes, as two bits per number in control bytes, so numpy decodes a
document with one table lookup per control byte and no loop.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.common import Slices, given_id, id_or_least, partitions, per_batch, saved, texts
from clickpulse.session import scratch_dir

#: Words whose ids a Python worker remembers before it drops those not met lately.
REMEMBERED = 1_000_000
#: Texts that are split into words together.
TEXTS = 1_000
#: New words that are encoded as one text.
TOGETHER = 1_000

#: Marks that may follow a word. Those of the special tokens are left out.
MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
MARK_BYTES = MARKS.encode()

#: For each control byte, which of the four bytes of each of its four numbers are written.
WRITTEN = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]


def _ends_in_letter(word: bytes) -> bool:
    """Whether the word ends in a letter or number, also once it is composed and in lower case."""
    return normalize("NFC", word[-4:].decode(errors="ignore")[-1:]).lower()[-1:].isalnum()


class Encoder:
    """Encodes texts with any vocabulary.

    One that drops white space between words gives a word the same ids wherever
    it stands, so each word is encoded once and then looked up. With others,
    whole texts are encoded.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.marks = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        upper, lower = self.tokenizer.encode_batch(["ABCDEFG HIJKLMN OPQRST UVWXYZ", "abcdefg hijklmn opqrst uvwxyz"], add_special_tokens=False)
        self.folds = upper.ids == lower.ids
        apart = self._ids(["ab", "\u00e9", "7", *MARKS, *(x + mark for mark in MARKS for x in ("ab", "\u00e9", "7"))])
        stems, marks, whole = apart[:3], apart[3 : 3 + len(MARKS)], apart[3 + len(MARKS) :]
        self.parts = whole == [stem + mark for mark in marks for stem in stems]
        several = ["ab cd ab", "Ab, cd.  7\u00e9\n\n\tEf (gh) 7 8", " the end\r\nof the line "]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = self.tokenizer.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, bool) if suffix else None
        if suffix:
            self.last[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self.by_word = self._ids(several) == [b"".join(self._ids(text.split())) for text in several]

    def _ids(self, words: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """As ``_ids``, but many words of letters at a time, if the vocabulary tells where a word ends."""
        texts = [word.decode() for word in words]
        if self.last is None:
            return self._ids(texts)
        plain = [text.isalpha() for text in texts]
        letters = [text for text, yes in zip(texts, plain, strict=True) if yes]
        groups = [letters[i : i + TOGETHER] for i in range(0, len(letters), TOGETHER)]
        found: list[bytes] = []
        for group, joined in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False), strict=True):
            ids = np.array(joined.ids, "<u4")
            cuts = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            data = ids.tobytes()
            whole = len(cuts) == len(group) and cuts[-1] == len(data)  # each word is one piece
            found += [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)] if whole else self._ids(group)
        both = iter(found), iter(self._ids([text for text, yes in zip(texts, plain, strict=True) if not yes]))
        return [next(both[not yes]) for yes in plain]

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of new words. If the vocabulary parts words from the marks after them, each is encoded alone."""
        known, joined = self.known, []
        if self.parts:
            whole = []
            for word in new:
                stem = word.rstrip(MARK_BYTES)
                if len(stem) < len(word) and _ends_in_letter(stem):
                    joined.append((word, stem, word[len(stem) :]))
                else:
                    whole.append(word)
            new = list({*whole, *chain.from_iterable(x[1:] for x in joined)}.difference(known))
        known.update(zip(new, self._ids_of_words(new), strict=True))
        known.update((word, known[stem] + known[marks]) for word, stem, marks in joined)

    def _split(self, many: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """How many words each text has, which word each one is, and the distinct words.

        They are in lower case if that gives the same ids, so that fewer have to be remembered.
        """
        found = pa.array(many, pa.large_binary())
        if self.folds:
            data = b"".join(many).lower()
            if not any(mark in data for mark in self.marks):
                found = pa.Array.from_buffers(pa.large_binary(), len(many), [None, found.buffers()[1], pa.py_buffer(data)])
        parts = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(many), found.buffers()))
        words = pc.list_flatten(parts)
        real = pc.greater(pc.binary_length(words), 0)
        counts = np.bincount(pc.list_parent_indices(parts).filter(real).to_numpy(), minlength=len(many))
        coded = words.filter(real).dictionary_encode()
        return counts, coded.indices.to_numpy(), coded.dictionary.cast(pa.large_binary()).to_pylist()

    def encode(self, many: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return [ids for i in range(0, len(many), 256) for ids in self._ids([text.decode() for text in many[i : i + 256]])]
        out: list[bytes] = []
        for i in range(0, len(many), TEXTS):
            counts, which, words = self._split(many[i : i + TEXTS])
            if new := [word for word in words if word not in self.known]:
                if len(self.known) > REMEMBERED // 2:
                    self.earlier, self.known, new = self.known, {}, words
                met = [word for word in new if word in self.earlier]
                self.known.update(zip(met, map(self.earlier.__getitem__, met), strict=True))
                self._learn([word for word in new if word not in self.known])
            found = list(map(self.known.__getitem__, words))
            ids = Slices(np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4)
            ends = np.append(0, np.cumsum(ids.sizes[which]))[np.append(0, np.cumsum(counts))] * 4
            data = ids.joined(which).tobytes()
            out += [data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        return out


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[: len(numbers)] = more
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(count: int, control: bytes, data: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` was given."""
    written = WRITTEN[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[written] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


PACKED = "id long, tie long, n_tokens long, control binary, data binary"


def _encoded(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """The ids of all documents, packed as they are. Encoding is the costly step, so it is done once."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = pa.schema([("id", pa.int64()), ("tie", pa.int64()), ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())])

    def encode(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        end = np.array([end_id], "<u4").tobytes()
        packed = [(len(ids) // 4 + 1, *pack_numbers(np.frombuffer(ids + end, "<u4"))) for ids in encoder(spec.value).encode(texts(batch))]
        if packed:
            columns = (batch.column("id").to_pylist(), batch.column("tie").to_pylist(), *map(list, zip(*packed, strict=True)))
            yield dict(zip(schema.names, columns, strict=True))

    rows = docs.select(id_or_least().alias("id"), F.xxhash64("text").alias("tie"), F.col("text").cast("binary").alias("text"))
    return saved(rows.mapInArrow(per_batch(encode, schema), PACKED), "token-ids", compression="zstd")


def rank_ids(encoded: DataFrame) -> np.ndarray:
    """All ids up to the largest in use, the most frequent first, ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("n_tokens", "control", "data"))
            for row in zip(*columns, strict=True):
                more = np.bincount(unpack_numbers(*row), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": counts[seen]})

    rows = encoded.select("n_tokens", "control", "data").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = rows.collect()  # at most one row for each id of the vocabulary
    total = np.zeros(max((row["id"] for row in found), default=-1) + 1, np.int64)
    for row in found:
        total[row["id"]] = row["n"]
    return np.argsort(-total, kind="stable").astype("<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Write the ids of all documents, each ended by ``end_id``, in ascending doc_id order.

    ``path/documents`` holds a row per document with its control and data
    bytes and its place in its part; ``path/ranks`` holds the id of each
    rank. Both are Parquet, so Spark commits whole files and any storage will do.
    A null doc_id comes first, a null text is empty, and rows that share a
    doc_id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    encoded = _encoded(docs, vocabulary_path, end_id)
    ids_by_rank = rank_ids(encoded)
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(ids_by_rank)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.empty_like(ids_by_rank)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(ranks)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            ends = start + np.cumsum(counts)
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_tokens", "control", "data")), strict=True)
            packed = [pack_numbers(shared.value[unpack_numbers(*row)]) for row in rows]
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(counts), part, np.int32), "start_in_part": ends - counts, "id": batch.column("id"), "n_tokens": counts,
                "control": pa.array([c for c, _ in packed], pa.binary()), "data": pa.array([d for _, d in packed], pa.binary()),
            })
            start = int(ends[-1]) if len(ends) else start

    # ranks are given after the shuffle, as Spark computes the rows before it twice to find the ranges
    ordered = encoded.repartitionByRange(partitions(spark), "id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    names = "part int, start_in_part long, id long, n_tokens long, control binary, data binary"
    ordered.mapInArrow(placed, names).write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    files = spark.read.parquet(f"{path}/documents")
    ids_by_rank = np.zeros(0, "<u4")
    if rows := spark.read.parquet(f"{path}/ranks").orderBy("rank").collect():  # one for each id of the vocabulary
        ids_by_rank = np.array([row["id"] for row in rows], "<u4")
    ids_of = spark.sparkContext.broadcast(ids_by_rank)

    @F.arrow_udf("binary")
    def decode(counts: pa.Array, controls: pa.Array, data: pa.Array) -> pa.Array:
        rows = zip(counts.to_pylist(), controls.to_pylist(), data.to_pylist(), strict=True)
        return pa.array([ids_of.value[unpack_numbers(*row)].tobytes() for row in rows], pa.binary())

    before, bases = 0, []
    for part, total in sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect()):  # one row a file
        bases.append((part, before))
        before += total
    parts = spark.createDataFrame(bases, "part int, base long")
    return files.join(F.broadcast(parts), "part").select(
        given_id(F.col("id")).alias("doc_id"),
        (F.col("base") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        decode("n_tokens", "control", "data").alias("ids"),
    )


def token_round_trip(docs: DataFrame, vocabulary_path: str, end_id: int = 1) -> DataFrame:
    """Write token files and describe each document from what they hold: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, vocabulary_path, end_id)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_pieces(docs: DataFrame, vocabulary_path: str, length: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``length`` ids, with a checksum of each piece's ids."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def cut(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        rows, end = [], np.array([end_id], "<u4").tobytes()
        for doc_id, ids in zip(batch.column("id").to_pylist(), encoder(spec.value).encode(texts(batch)), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * length)):
                part = ids[start : start + 4 * length]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        if rows:
            yield dict(zip(schema.names, map(list, zip(*rows, strict=True)), strict=True))

    return docs.select(id_or_least().alias("id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        per_batch(cut, schema), "id long, piece int, start long, length long, ids_crc32 long"
    )
