"""Column expressions shared by the jobs.

All but the search for the nearest centre are native Spark expressions and stay
inside whole-stage code generation. Nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.schemas import FEATURE_COLUMNS

TWO_POW_31 = 2**31
TWO_POW_32 = 2**32
MICROS_PER_DAY = 86_400_000_000

# Text form of a timestamp in exported lines: UTC, all six fraction digits.
EXPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A dotted quad: four groups of one to three decimal digits, nothing else.
DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time -----------------------------------------------------------------

def second_bucket(ts: str | Column = "ts") -> Column:
    """The click time truncated to its whole second."""
    return F.date_trunc("second", col_of(ts))


def as_utc(moment: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime from a datetime, ISO text or None (now)."""
    if moment is None:
        return datetime.now(timezone.utc)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def window_cutoff(now: datetime | str | None, seconds: int) -> datetime:
    """Lower bound of a trailing window: ``now`` floored to a second, minus ``seconds``.

    The bound is inclusive and the window has no upper bound, so a window of
    60 seconds spans 61 whole-second buckets plus any future-dated clicks.
    """
    return as_utc(now).replace(microsecond=0) - timedelta(seconds=seconds)


def epoch_micros(ts: str | Column = "ts") -> Column:
    return F.unix_micros(col_of(ts))


def utc_day(ts: str | Column = "ts") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


# --- addresses --------------------------------------------------------------

def encode_ipv4(text: str | Column) -> Column:
    """Pack a dotted quad into a signed 32-bit int; NULL for anything else.

    Host names, octets above 255, three-part addresses and text with spaces
    all give NULL.
    """
    c = col_of(text)
    octets = [F.regexp_extract(c, DOTTED_QUAD, i).cast("long") for i in range(1, 5)]
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    valid = c.rlike(DOTTED_QUAD)
    for o in octets:
        valid = valid & (o <= 255)
    signed = F.when(value >= TWO_POW_31, value - TWO_POW_32).otherwise(value)
    return F.when(valid, signed.cast("int"))


def decode_ipv4(packed: str | Column) -> Column:
    """Dotted quad of a packed address read as an unsigned 32-bit number."""
    c = col_of(packed).cast("int")
    parts = [
        F.shiftrightunsigned(c, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return F.when(c.isNotNull(), F.concat_ws(".", *parts))


def time_span(rows: DataFrame, ts: str = "ts") -> tuple[int, int] | None:
    """First and last time in epoch microseconds, None without any.

    Whole numbers name one instant each. Timestamps taken through Python do
    not: its local time repeats an hour when clocks go back.
    """
    low, high = rows.agg(F.unix_micros(F.min(ts)), F.unix_micros(F.max(ts))).first()
    return None if low is None else (low, high)


def in_span(span: tuple[int, int], ts: str = "ts") -> Column:
    """Whether a time lies in a span, both ends included; a filter that reaches the scan."""
    low, high = (F.timestamp_micros(F.lit(x)) for x in span)
    return F.col(ts).between(low, high)


def non_negative_mod(c: str | Column, buckets: int) -> Column:
    """``c mod buckets`` taken non-negative, the storage bucket of a source."""
    return F.pmod(col_of(c), F.lit(buckets)).cast("int")


# --- segments ---------------------------------------------------------------

def closest(points: Sequence[np.ndarray], places: Sequence[np.ndarray], first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The least squared distance of each point to the centres ``first`` to ``last``, and which one has it; a tie goes to the first.

    Both have an array of doubles for each coordinate. Ids of 32 bits are exact
    as doubles and so are their differences (below 2^33). Squares and their sum
    are taken in double precision, in the given order. A point that lacks a
    coordinate (NaN) is infinitely far from all centres and has the first.
    """
    least, which = np.full(len(points[0]), np.inf), np.full(len(points[0]), first)
    for i in range(first, last + 1):
        gaps = [x - place[i] for x, place in zip(points, places, strict=True)]
        score = reduce(np.add, [gap * gap for gap in gaps])
        closer = score < least
        which[closer] = i
        np.copyto(least, score, where=closer)
    return least, which


def coordinates(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Columns of whole numbers as doubles, missing ones as NaN."""
    return [column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in columns]


def nearest_centre(centres: Sequence[Sequence[int]], features: Sequence[str] = FEATURE_COLUMNS,
                   first: Column | None = None, last: Column | None = None) -> Column:
    """Id of the centre at the least squared distance, as ``closest`` finds it; a tie goes to the lowest id.

    ``centres`` are ``(id, coordinates...)``. ``first`` and ``last`` limit the
    search to those places in ``centres``, per row; ids must rise between them.
    Rows are compared with a centre many at a time, in Arrow batches.
    """
    if not centres:
        return F.lit(None).cast("int")
    ids, *places = (np.array(x, np.float64) for x in zip(*(centres if first is not None else sorted(centres))))
    ids = ids.astype(np.int32)

    @F.arrow_udf("int")
    def nearest(*columns: pa.Array) -> pa.Array:
        points = coordinates(columns[: len(places)])
        if len(columns) == len(places):
            return pa.array(ids[closest(points, places, 0, len(ids) - 1)[1]])
        begin, end = (x.fill_null(-1).to_numpy(zero_copy_only=False) for x in columns[len(places) :])
        found, known = np.zeros(len(begin), np.int32), begin >= 0
        for a, b in set(zip(begin[known].tolist(), end[known].tolist(), strict=True)):
            rows = np.flatnonzero((begin == a) & (end == b))
            found[rows] = ids[closest([x[rows] for x in points], places, a, b)[1]]
        return pa.array(found, mask=~known)

    return nearest(*features, *(x for x in (first, last) if x is not None))


def round_half_up(x: str | Column) -> Column:
    """Round to a whole number with halves toward positive infinity (-2.5 -> -2)."""
    return F.floor(col_of(x) + F.lit(0.5)).cast("int")


def decision(cluster: str | Column = "cluster") -> Column:
    """The answer a caller gets for a stored click: its segment, or -1 without one."""
    return F.coalesce(col_of(cluster), F.lit(-1)).cast("int")
