"""Duplicate search against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import documents, frame, least_first, rows_of

from clickpulse.llm import fingerprints, lines, passages, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def plain_simhash(text: str | None) -> int:
    words = WORD.findall(lowered(text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(gram.encode(), 42).intdigest() for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: list[int], ids: list[int], near) -> list[int]:
    """The least id that links lead to, for each value."""
    own = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if own[j] < own[i] and near(a, b):
                    own[i], changed = own[j], True
    return own


def test_fingerprints_and_components(spark):
    rows = documents()
    ids, prints = [least_first(r[0]) for r in rows], [plain_simhash(r[1]) for r in rows]
    found = components(prints, ids, lambda a, b: (a ^ b).bit_count() <= 3)
    wanted = [(None if i == -(2**63) else i, f"{p:016x}", None if c == -(2**63) else c) for i, p, c in zip(ids, prints, found, strict=True)]
    assert rows_of(fingerprints.near_duplicates(frame(spark))) == sorted(wanted, key=repr)


@pytest.mark.parametrize("group", [1 << 15, 3])
def test_dense_fingerprints_are_linked_at_any_group_size(spark, monkeypatch, group):
    """Groups that are cut again by finer blocks give the same components."""
    monkeypatch.setattr(fingerprints, "GROUP", group)
    draw = np.random.default_rng(5)
    base = int(draw.integers(0, 2**62))
    values = sorted({base ^ sum(1 << int(b) for b in draw.choice(60, draw.integers(0, 7), replace=False)) for _ in range(120)})
    links = fingerprints.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    own = {v: v for v in values}
    for _ in values:
        for a, b in links:
            own[a] = own[b] = min(own[a], own[b])
    assert [own[v] for v in values] == components(values, values, lambda a, b: (a ^ b).bit_count() <= 3)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark)
    found = fingerprints.near_duplicates(docs).distinct().collect()
    kept = fingerprints.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(least_first(r["doc_id"]) for r in kept.collect()) == sorted({least_first(r["component_id"]) for r in found})


def test_repeated_passages(spark):
    first = {}
    rows = sorted(set(documents()), key=lambda r: least_first(r[0]))
    results = {}
    for row in rows:
        words = WORD.findall(row[1] or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (row[0], i)) != (row[0], i):
                gone[i : i + 20] = [True] * 20
        kept = [w for w, no in zip(words, gone, strict=True) if not no]
        results[row[0]] = (row[0], len(words), sum(gone), sha(" ".join(kept).encode()))
    wanted = [results[row[0]] for row in documents()]
    assert rows_of(passages.passage_report(frame(spark))) == sorted(wanted, key=repr)


def test_repeated_strings(spark):
    first, results = {}, {}
    for row in sorted(set(documents()), key=lambda r: least_first(r[0])):
        text = (row[1] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first.setdefault(text[i : i + 50], row[0]) != row[0]:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, no in zip(text, gone, strict=True) if not no)
        results[row[0]] = (row[0], len(text), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), sha(kept))
    assert rows_of(suffixes.string_report(frame(spark))) == sorted((results[r[0]] for r in documents()), key=repr)


def test_string_search_within_one_text_piece():
    data = b"0123456789abcdefXYZ" + b"_0123456789abcdef"
    found = suffixes.repeated_strings(np.frombuffer(data, np.uint8), np.array([19, 17]), np.array([4, 9]), 12)
    assert found.tolist() == [20, 21, 22, 23, 24]


def plain_lines(rows: list[tuple], least: int = 5) -> list[tuple]:
    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(least_first(row[0]))
    out = []
    for row in rows:
        have = (row[1] or "").split("\n")
        kept = [x for x in have if len(key(x)) < 40 or len(holders[key(x)]) < least or max(holders[key(x)]) == least_first(row[0])]
        out.append((row[0], len(have), len(have) - len(kept), sha("\n".join(kept).encode())))
    return sorted(out, key=repr)


def test_common_lines(spark):
    assert rows_of(lines.line_report(frame(spark))) == plain_lines(documents())


def test_lines_after_documents_come_and_go(spark):
    """An index that grew and shrank equals one made of what is left."""
    rows = documents()
    index = lines.add_documents(frame(spark, rows[::2]))
    index = lines.add_documents(frame(spark, rows), index)
    left = [row for row in rows if row[0] is not None and row[0] % 2]
    gone = frame(spark, [row for row in rows if row not in left]).select("doc_id").distinct()
    index = lines.remove_documents(index, gone)
    found = lines.without_common_lines(frame(spark, left).select("doc_id", "text"), index)
    report = [(r["doc_id"], r["_n_lines"], r["_n_dropped"], sha(r["_kept"].encode())) for r in found.collect()]
    assert sorted(report, key=repr) == plain_lines(left)


def test_cuckoo_filter_holds_what_was_added_and_not_removed():
    from clickpulse.llm.cuckoo import CuckooFilter

    hashes = np.random.default_rng(3).integers(0, 2**64, 5_000, dtype=np.uint64)
    filter_ = CuckooFilter()
    filter_.add(hashes[:3_000]), filter_.add(hashes[3_000:])
    filter_ = CuckooFilter.load(filter_.dump())
    assert filter_.contains(hashes).all()
    filter_.remove(hashes[:2_500])
    assert filter_.contains(hashes[2_500:]).all()
    assert filter_.contains(hashes[:2_500]).mean() < 0.01


def test_empty_tables(spark):
    docs = frame(spark, [])
    for report in (fingerprints.near_duplicates, passages.passage_report, suffixes.string_report, lines.line_report,
                   fingerprints.drop_near_duplicates, lines.drop_common_lines):
        assert report(docs).collect() == []


def test_common_lines_leave_the_text_and_its_length(spark):
    line = "a line of more than forty characters, made up for this test"
    rows = [(i, f"start {i}\n{line}", "en", "s", 9000 + i) for i in range(5)] + [(9, "no common line", "en", "s", 77)]
    found = lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    wanted = [(i, f"start {i}", "en", "s", 7) for i in range(4)] + rows[4:]
    assert sorted(map(tuple, found.collect())) == wanted
