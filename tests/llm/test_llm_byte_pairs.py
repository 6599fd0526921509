"""Byte-pair encoding against the tokenizers library, on made-up texts."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from corpus_rows import documents, frame, rows_of
from tokenizers import Tokenizer

from clickpulse.llm import byte_pairs


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coder(path) -> byte_pairs.BytePairs:
    return byte_pairs.BytePairs(byte_pairs.read_vocabulary(path))


def check(coder, library, texts: list[str]) -> None:
    wanted = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    found = coder.encode(texts)
    assert [x.tolist() for x in found] == wanted
    assert [coder.decode(x) for x in found] == library.decode_batch(wanted, skip_special_tokens=False)


def test_odd_strings_get_the_ids_of_the_library(coder, library):
    draw = random.Random(3)
    parts = ["a", "aa", "the", "  ", " ", "\n", "\t", "\r\n", "'s", "'ll", "_", "23", "é", "ß", "漢", "한", " ", "\x85", "\x1c", "\0",
             "<|endoftext|>", "<|end", "!", "...", "́", "\U0001f600", "՘", "�", "ſ", "İ"]
    check(coder, library, ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)])
    kinds = lambda: chr(draw.choice([draw.randrange(0x20, 0x7F), draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)]))
    check(coder, library, ["".join(kinds() for _ in range(30)) for _ in range(1000)])


def test_rows_of_equal_symbols_and_very_long_words(coder, library):
    check(coder, library, [*("a" * n for n in range(120)), "=-" * 5000 + "=" * 9999, " " * 5000, "ab" * 40_000])


def test_bytes_that_are_no_text_decode_as_in_the_library(coder, library):
    draw = np.random.default_rng(5)
    for ids in draw.integers(0, 50_257, (200, 12)).astype("<u4"):
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_forgetting_words_changes_nothing(coder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    for text in ("some words here", "other words there", "some words here"):
        check(coder, library, [text])


def test_every_row_is_encoded(spark, path, library):
    def row(doc_id, text):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4")
        return doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert rows_of(byte_pairs.round_trip(frame(spark), path)) == sorted((row(r[0], r[1]) for r in documents()), key=repr)
    assert byte_pairs.round_trip(frame(spark).limit(0), path).count() == 0


def test_unsuitable_vocabularies_are_refused(path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        byte_pairs.BytePairs(json.dumps(spec))
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.BytePairs(json.dumps(spec))
