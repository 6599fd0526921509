"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents() -> list[tuple]:
    """Copies, near copies, shared passages and lines, nulls, empty and long texts; all text is made up."""
    draw = random.Random(11)
    words = ["".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, line = prose(60), prose(12)
    base = prose(120)
    texts = [prose(draw.randint(1, 150)) for _ in range(40)]
    texts += [base] * 5 + [base.replace(" ", "  ", 3), base + " end", "x " + base]
    texts += [f"{prose(30)} {shared} {prose(20)}" for _ in range(6)] + [f"{shared} {prose(4)} {shared}"]
    texts += [f"{prose(9)}\n  {line.upper()} \n{prose(9)}" for _ in range(3)] + [f"{line}\n{prose(9)}\n{line}" for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "é ü ß " * 30, "a" * 300, "a" * 400, prose(40_000), "\n" * 60, "été " * 40]
    rows = [(i * 3 - 20, text, None if i % 7 == 0 else "en", f"s{i % 3}", None) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return [*rows, rows[0], rows[1], (None, base, None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    """The documents over several partitions, with extra columns whose names the operators use inside."""
    made = spark.createDataFrame(documents() if rows is None else rows, COLUMNS).repartition(5)
    return made.selectExpr("*", "1 as id", "2 as row", "'x' as line", "3 as n", "4 as key", "5 as fp", "6 as starts")


def least_first(doc_id) -> int:
    return -(2**63) if doc_id is None else doc_id


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)
