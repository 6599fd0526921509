"""Comparison helpers: DuckDB over the data folder and row-set equality."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "click_log", "event_archive", "click_lines", "dest_lines", "agent_lines",
    "ip_ranges", "centre_versions", "counter_samples", "events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """A comparable Python value: times as naive UTC text, decimals as floats."""
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_plain(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, float_tol: float = 1e-9):
    """Compare a Spark result with a DuckDB statement as multisets (or in order)."""
    names, w = duck_rows(con, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    g = spark_rows(spark_df)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), (a, b)
            else:
                assert x == y, (a, b)
