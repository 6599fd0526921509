"""Ad hoc exploration of the stored events: predicates, counts and ranges.

Counts that do not depend on repeated rows (distinct sources, the smallest and
largest source) are taken straight from the committed archive rows: removing
exact copies cannot change them, and skipping that step saves a shuffle of
the whole archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.columns import non_negative_mod
from clickpulse.operators.ordering import page, stored_key_order, top_k, with_position
from clickpulse.schemas import EVENT_TIEBREAK


def filter_key_above(events: DataFrame, bound: int = 7) -> DataFrame:
    """Range predicate on the sequence number; pushed down to the scan."""
    return events.filter(F.col("key") > F.lit(bound))


def register_events(spark: SparkSession, events: DataFrame, name: str = "events",
                    cache: bool = True) -> DataFrame:
    """Expose events to SQL as ``name``, cache them, and describe the columns.

    Returns one row per column: position from 1, name and SQL type name.
    """
    events.createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    schema = spark.table(name).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]))


def filter_key_equals(spark: SparkSession, events: DataFrame, value: int = 7,
                      view: str = "events") -> DataFrame:
    """Point lookup through SQL, the value bound as a named parameter."""
    events.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE key = :value", args={"value": value})


def sorted_key_range(events: DataFrame, bound: int = 98) -> DataFrame:
    """Events with ``key > bound`` numbered in ascending key order.

    Ties on key fall back to (ts, src) and the remaining columns, null cluster
    first, so the position is well defined.
    """
    order = [F.asc("key"), F.asc("ts"), F.asc("src")] + [
        F.asc_nulls_first(c) for c in EVENT_TIEBREAK]
    return with_position(filter_key_above(events, bound), order, "pos")


def top_rows_by_src(events: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` events with the largest source address (signed)."""
    order = [F.desc("src"), F.asc("ts"), F.asc("key")] + [
        F.asc_nulls_first(c) for c in EVENT_TIEBREAK]
    return top_k(events, order, n, "pos")


def page_events(events: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of events in stored-key order."""
    return page(events, stored_key_order(), limit, offset, "pos")


def count_events(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("counttotal"))


def has_events(events: DataFrame) -> bool:
    """The guard that skips training on an empty table (reads one row at most)."""
    return not events.isEmpty()


def count_distinct_sources(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_distinct("src").alias("countdistinct"))


def approx_distinct_sources(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct sources (relative error about ``rsd``)."""
    return rows.agg(F.approx_count_distinct("src", rsd).cast("double")
                    .alias("approx_countdistinct"))


def source_range(rows: DataFrame) -> DataFrame:
    """Least and greatest packed source, compared as signed integers."""
    return rows.agg(F.min("src").alias("min_src"), F.max("src").alias("max_src"))


def bucket_counts(events: DataFrame, buckets: int = 8) -> DataFrame:
    """Events per storage bucket ``src mod buckets`` (non-negative); shows skew."""
    return (events.groupBy(non_negative_mod("src", buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))
