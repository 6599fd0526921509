"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

All new words of a batch lie in one array of symbols. An index maps each pair
of neighbours that the vocabulary merges to all its places there. Merges are
applied by rank, lowest first, each at all its places at once, and the lists of
the pairs around them are updated. Ranks that no word has are never visited.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.common import Slices, given_id, id_or_least, per_batch, texts
from clickpulse.llm.tokens import read_vocabulary

#: Words whose ids a Python worker remembers. Once there are more, it keeps the more frequent half.
REMEMBERED = 300_000
#: Bytes of text that are turned into arrays at once.
CHUNK = 1 << 22

#: How byte-level vocabularies part a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters beyond those on whose kind all Unicode versions in use agree.
UNSETTLED = regex.compile("[^\\u0000-\\u0557\\u2010-\\u2070\\u3000-\\u3029\\u3041-\\u3096\\u30a1-\\u30fa\\u4e00-\\u9fa5\\uac00-\\ud7a3]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (x for x in range(0x100) if x not in shown)
    letters = dict(zip(shown, map(chr, shown), strict=True)) | {x: chr(0x100 + i) for i, x in enumerate(hidden)}
    return [letters[x] for x in range(0x100)]


class BytePairs:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        if model["type"] != "BPE" or not plain or spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE vocabulary")
        added = spec["added_tokens"]
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        ids, letters = model["vocab"], byte_letters()
        self.added = {x["content"]: x["id"] for x in added}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.byte_of = {letter: x for x, letter in enumerate(letters)}

        self.byte_ids = np.array([ids[letter] for letter in letters], np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.left, self.right, self.product = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs), strict=True))
        self.size = max([*ids.values(), *self.added.values()]) + 1
        self._check_order()
        keys = self.left * (self.size + 1) + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

        told = {i: token for token, i in ids.items()} | {i: token for token, i in self.added.items()}
        bytes_ = [self._bytes(told[i]) if i in told else b"" for i in range(self.size)]
        self.spelled = Slices(np.frombuffer(b"".join(bytes_), np.uint8), np.array([len(x) for x in bytes_]))
        self.known = {mark: i for i, mark in enumerate(self.added)}
        self.ids = Slices(np.array(list(self.added.values()), np.uint32), np.ones(len(self.added)))
        self.uses = np.full(len(self.added), np.iinfo(np.int64).max // 2)

    def _check_order(self) -> None:
        """Merging by rank over many words at once is right if no merge takes a token that a later one makes."""
        made = np.full(self.size, -1)
        np.maximum.at(made, self.product, np.arange(len(self.product)))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(self.product))).any():
            raise ValueError("a merge uses a token that a later merge makes")

    def _bytes(self, token: str) -> bytes:
        return bytes(map(self.byte_of.get, token)) if all(x in self.byte_of for x in token) else token.encode()

    def _forget(self) -> None:
        """Drop the words used least."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: max(REMEMBERED // 2, len(self.added))])
        words = list(self.known)
        self.known = {words[i]: n for n, i in enumerate(keep.tolist())}
        self.ids, self.uses = Slices(self.ids.joined(keep), self.ids.sizes[keep]), self.uses[keep]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def merged(self, words: list[bytes]) -> Slices:
        """The ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(owner)) + owner + 1  # a gap stands between words
        none = self.size
        symbols = np.full(len(owner) + len(words) + 2, none)
        symbols[place] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(len(symbols)) + 1, np.arange(len(symbols)) - 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            ranks = self._ranks(symbols[places], symbols[after[places]])
            some = np.flatnonzero(ranks >= 0)
            some = some[np.argsort(ranks[some], kind="stable")]
            ranks, places = ranks[some], places[some]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:], strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[a:b])

        enter(place)
        while active:
            rank = heapq.heappop(active)
            left, right = self.left[rank], self.right[rank]
            at = np.concatenate(index.pop(rank))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # others were merged with something else meanwhile
            at.sort()
            if len(at) > 1:
                at = at[np.append(True, at[1:] != at[:-1])]
            if left == right and len(at) > 1:  # of a row of equal symbols, every second one begins a pair
                first = np.append(True, after[at[:-1]] != at[1:])
                turn = np.arange(len(at))
                at = at[(turn - np.maximum.accumulate(np.where(first, turn, 0))) % 2 == 0]
            if len(at):
                gone = after[at]
                symbols[at], symbols[gone] = self.product[rank], none
                after[at] = after[gone]
                before[after[at]] = at
                enter(np.concatenate([before[at], at]))
        left = symbols[place] < none
        return Slices(symbols[place[left]].astype(np.uint32), np.bincount(owner[left], minlength=len(words)))

    def _words(self, text: str) -> list[str]:
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._words(part))]
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode(self, many: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        known, codes = self.known, []
        old = len(known)
        for text in many:
            words = self._words(text)
            for word in set(words).difference(known):
                known[word] = len(known)
            codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if len(known) > old:
            self.ids = self.ids.extended(self.merged([word.encode() for word in list(known)[old:]]))
            self.uses = np.append(self.uses, np.zeros(len(known) - old, np.int64))
        which = np.concatenate([np.zeros(0, np.int64), *codes])
        self.uses += np.bincount(which, minlength=len(self.uses))
        ends = np.append(0, np.cumsum(self.ids.sizes[which]))[np.cumsum([len(x) for x in codes], dtype=np.int64)]
        return np.split(self.ids.joined(which), ends[:-1]) if many else []

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell; bytes that are no UTF-8 become U+FFFD, and unknown ids nothing."""
        return self.spelled.joined(ids[ids < self.size].astype(np.int64)).tobytes().decode(errors="replace")


@lru_cache(maxsize=1)
def coder(vocabulary: str) -> BytePairs:
    """One coder for all tasks of a Python worker."""
    return BytePairs(vocabulary)


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices with about ``CHUNK`` bytes in a column."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


ENCODED = pa.schema([("id", pa.int64()), ("ids", pa.binary())])
DECODED = pa.schema([*ENCODED, ("text", pa.string())])


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 32-bit, little-endian) of each text.

    Added tokens of the vocabulary are found in the text; none is put around it.
    A null text is empty and has no ids. Rows are encoded each for itself, so
    repeated rows and null ids stay as they are.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        for piece in _pieces(batch, "text"):
            found = coder(spec.value).encode([text.decode(errors="replace") for text in texts(piece)])
            yield {"id": piece.column("id"), "ids": pa.array([x.astype("<u4").tobytes() for x in found], pa.binary())}

    rows = docs.select(id_or_least().alias("id"), "text").mapInArrow(per_batch(encode, ENCODED), "id long, ids binary")
    return rows.select(given_id(F.col("id")).alias("doc_id"), "ids")


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` rows, ``doc_id`` and ``ids``, with the ``text`` that the ids spell. Null ids spell the empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
        for piece in _pieces(batch, "ids"):
            found = [coder(spec.value).decode(np.frombuffer(x or b"", "<u4")) for x in piece.column("ids").to_pylist()]
            yield {"id": piece.column("id"), "ids": piece.column("ids"), "text": found}

    rows = encoded.select(id_or_least().alias("id"), "ids").mapInArrow(per_batch(decode, DECODED), "id long, ids binary, text string")
    return rows.select(given_id(F.col("id")).alias("doc_id"), "ids", "text")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode each text: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    found = decode_ids(encode_texts(docs, vocabulary_path), vocabulary_path)
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
