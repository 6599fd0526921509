"""The source audit against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import frame, rows_of

from clickpulse.llm import divergence


def plain(rows: list[tuple], least: int) -> list[tuple]:
    """Every pair and every term in turn, in Python's integers."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())

        def price(group, term, groups=groups, kept=kept):
            return 1 + 10**9 * (groups[group][term] + 2) // (sum(groups[group][t] for t in kept) + 2 * len(kept))

        prices = {g: {t: price(g, t) for t in kept} for g in groups}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for g in filter(lambda x: x is not None, groups):
            p, q = prices[g], prices[None]
            pairs = [(-sum(f(p[t], prices[h][t]) for t in kept), h.encode()) for h in groups if h not in (g, None)]
            terms = [(-f(p[t], q[t]), t.encode()) for t in kept if groups[g][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, g, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out, key=repr)


def made_up() -> list[tuple]:
    draw = random.Random(2)
    words = ["".join(draw.choice("bdfgklmnprst") + draw.choice("aeiouéß") for _ in range(draw.randint(1, 3))) for _ in range(120)]
    rows = []
    for i in range(260):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "c", "é", None])
        own = words[: 60 + 10 * len(source or "")] if lang == "en" else words[40:]
        text = draw.choice([" ", ", ", "\n", "1"]).join(draw.choices(own, [1 / (k + 1) for k in range(len(own))], k=draw.randint(0, 80)))
        rows.append((i, draw.choice([text, text, text.upper(), text.title()]), lang, source, None))
    rows += [(900, None, "en", "silent", None), (901, "\x00 12 \x7f", "fr", "x", None), (902, "", "fr", "y", None), (903, "\x85 Å " * 4, "en", "a", None)]
    return [*rows, rows[0], rows[1]]


@pytest.mark.parametrize("columns", [divergence.COLUMNS, 12])
def test_equals_the_plain_version(spark, monkeypatch, columns):
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    rows = made_up()
    assert rows_of(divergence.source_divergence(frame(spark, rows), 5)) == plain(rows, 5)


def test_no_documents_and_no_kept_terms(spark):
    assert divergence.source_divergence(frame(spark).limit(0)).count() == 0
    rows = [(1, "one", "en", "a", None), (2, "two", "en", "b", None)]
    assert rows_of(divergence.source_divergence(frame(spark, rows))) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_joint_tables_count_terms_with_both_levels():
    columns = np.array([[0, 2], [0, 3], [1, 3], [0, 3]])
    table = divergence.joint_tables(columns, 4)
    assert table[:2, 2:].tolist() == [[1, 2], [0, 1]]


def test_large_counts_do_not_overflow():
    found, _ = divergence._priced(np.array([[10**13, 5], [3, 10**13]]), [10**13 + 3, 10**13 + 5], 2)
    p, q = ([1 + 10**9 * (n + 2) // (t + 4) for n in x] for x, t in (((10**13, 3), 10**13 + 3), ((5, 10**13), 10**13 + 5)))
    assert found[0, 1] == sum((a - b) ** 2 // (a + b) for a, b in zip(p, q, strict=True))
