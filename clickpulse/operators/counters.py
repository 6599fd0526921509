"""Throughput series from polled cumulative call counters.

Each poll reads every host's cumulative count per procedure. Summed per poll
time, consecutive polls give a rate: calls between them per elapsed second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counter_rate(samples: DataFrame, keep_ms: int = 60_000) -> DataFrame:
    """Calls per second at each poll of about the last minute.

    The last poll time comes first, from one column of the scan. Only the
    polls of the ``keep_ms`` before it and the one poll just before them are
    then read, cleared of repeated rows and summed across hosts and
    procedures, so history costs no shuffle. The first poll of all gets rate 0.
    """
    last_ms = samples.select(F.max("sample_ms")).scalar()
    first_ms = samples.select(F.min("sample_ms")).scalar()
    cutoff = last_ms - F.lit(keep_ms)
    previous = samples.filter(F.col("sample_ms") < cutoff).select(F.max("sample_ms")).scalar()
    tail = (samples.filter(F.col("sample_ms") >= F.coalesce(previous, cutoff)).dropDuplicates()
            .groupBy("sample_ms").agg(F.sum("total").cast("long").alias("total")))
    w = Window.orderBy("sample_ms")
    prev_total = F.lag("total").over(w)
    prev_ms = F.lag("sample_ms").over(w)
    tps = F.when(
        F.col("sample_ms") == first_ms, F.lit(0.0)
    ).otherwise(
        (F.col("total") - prev_total).cast("double") * F.lit(1000.0)
        / (F.col("sample_ms") - prev_ms).cast("double")
    )
    return (tail.select("sample_ms", tps.alias("tps"))
            .filter(F.col("sample_ms") >= cutoff))
