"""The prefix trie against a plain one, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from corpus_rows import rows_of

from clickpulse.llm import prefixes

COLUMNS = "conv_id long, turn long, role string, text string"


def plain(rows: list[tuple], others: tuple[int, ...] = ()) -> list[tuple]:
    turns = {c: [] for c in others} | {row[0]: [] for row in rows if row[0] is not None}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, own in sorted(turns.items()):
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        under = [x for x in members if x[: len(node)] == node]
        children = [x for x in under if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in under) for x in under)
        savings = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        ends = ",".join(str(c) for c in convs if len(turns[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), leaves, savings,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up() -> list[tuple]:
    """Shared openings, many copies of one conversation, nulls, and a long conversation."""
    draw = random.Random(4)
    says = [None, "", "hi", "héllo", "go on", "x" * 50]
    rows = []
    for conv in range(150):
        turns = [(draw.choice(["user", "assistant", None]), draw.choice(says)) for _ in range(draw.randint(1, 5))]
        if conv % 3 == 0:
            turns = [("user", "common"), ("assistant", "answer")]
        rows += [(conv - 20, i if i else None, *turn) for i, turn in enumerate(turns)]
    rows += [(500, i, "user", f"t{i}") for i in range(40)] + [(501, i, "user", f"t{i}") for i in range(35)]
    rows += [(600, 1, "user", "twice"), (600, 1, "user", "twice"), (None, 1, "user", "nobody")]
    return rows


@pytest.mark.parametrize("shard", [prefixes.SHARD, 12])
def test_equals_the_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD", shard)
    monkeypatch.setattr(prefixes, "PIECE", 4)
    rows = made_up()
    turns = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as key", "2 as depth", "'x' as ends")
    others = spark.createDataFrame([(-7,), (900,), (901,), (901,), (None,)], "conv_id long")
    assert rows_of(prefixes.prefix_nodes(turns)) == plain(rows)
    assert rows_of(prefixes.prefix_nodes(turns, others)) == plain(rows, (-7, 900, 901))


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert prefixes.prefix_nodes(none).count() == 0
    assert rows_of(prefixes.prefix_nodes(none, spark.createDataFrame([(2,), (1,)], "conv_id long"))) == plain([], (1, 2))
