"""Jobs over the stored events: rollups, exploration and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import explore, retention, rollups
from clickpulse.plans import common
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.session import require_utc, scratch_dir
from clickpulse.sources import tables

EVENT_FIELDS = "src, dest, method, ts, key, size, referral, agent, cluster"


def _committed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    require_utc(spark)
    return tables.committed_partitions(tables.read_event_archive(spark, data_dir))


def events_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count and latest click time per (source, destination) pair."""
    return rollups.events_sessions(common.events(spark, data_dir))


def events_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per second per source over the stored events."""
    return rollups.events_by_second(common.events(spark, data_dir))


def dests_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per second per destination over the stored events."""
    return rollups.dests_by_second(common.events(spark, data_dir))


def events_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per second per segment, unlabelled events left out."""
    return rollups.events_by_cluster(common.events(spark, data_dir))


def filter_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events that carry a segment label."""
    return rollups.filter_clustered(common.events(spark, data_dir))


def filter_key_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose sequence number is above 7."""
    return explore.filter_key_above(common.events(spark, data_dir), 7)


def filter_key_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose sequence number is 7, looked up through SQL."""
    return explore.filter_key_equals(spark, common.events(spark, data_dir), 7)


def register_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored events as the cached SQL view events; list its columns."""
    return explore.register_events(spark, common.events(spark, data_dir), "events")


def sorted_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with sequence number above 98, numbered in key order."""
    return explore.sorted_key_range(common.events(spark, data_dir), 98)


def top_rows_by_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 stored events with the largest source address."""
    return explore.top_rows_by_src(common.events(spark, data_dir), 15)


def page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of 100 stored events in stored-key order."""
    return explore.page_events(common.events(spark, data_dir), limit=100, offset=0)


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored events."""
    return explore.count_events(common.events(spark, data_dir))


def count_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct sources among the stored events."""
    return explore.count_distinct_sources(_committed_rows(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct sources (HyperLogLog++)."""
    return explore.approx_distinct_sources(_committed_rows(spark, data_dir))


def source_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest packed source among the stored events."""
    return explore.source_range(_committed_rows(spark, data_dir))


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per storage bucket (source mod 8)."""
    return explore.bucket_counts(common.events(spark, data_dir), 8)


def retain_newest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The 10,000 newest stored events, written as the new hot table ``output``."""
    output = output or scratch_dir(spark, "hot-events")
    retention.retain_newest(common.events(spark, data_dir), cap=10_000, buckets=1).write.parquet(output)
    return spark.read.schema(EVENT_SCHEMA).parquet(output)


def expire_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stored events of the last 180 seconds before the snapshot instant.

    Older ones are first archived in ``output/expired``; then the rest is
    written to ``output/hot``, so a run that dies in between loses no event.
    """
    output = output or scratch_dir(spark, "expiry")
    events = common.events(spark, data_dir)
    retention.expired_events(events, common.SNAPSHOT_NOW, 180).write.parquet(f"{output}/expired")
    retention.expire_events(events, common.SNAPSHOT_NOW, 180).write.parquet(f"{output}/hot")
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{output}/hot")


def capped_events_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second source counts over the capped hot table."""
    capped = retention.retain_newest(common.events(spark, data_dir), cap=10_000, buckets=1)
    return rollups.events_by_second(capped)


_EVENTS = f"WITH events AS ({common.STORED_EVENTS_SQL})"

EVENTS_SESSIONS_SQL = f"""{_EVENTS}
SELECT src, dest, count(*) AS counts, max(ts) AS last_ts FROM events GROUP BY src, dest
"""

EVENTS_BY_SECOND_SQL = f"""{_EVENTS}
SELECT date_trunc('second', ts) AS second_ts, src, count(*) AS count_values
FROM events GROUP BY 1, 2
"""

DESTS_BY_SECOND_SQL = f"""{_EVENTS}
SELECT date_trunc('second', ts) AS second_ts, dest, count(*) AS count_values
FROM events GROUP BY 1, 2
"""

EVENTS_BY_CLUSTER_SQL = f"""{_EVENTS}
SELECT date_trunc('second', ts) AS second_ts, cluster, count(*) AS count_values
FROM events WHERE cluster IS NOT NULL GROUP BY 1, 2
"""

FILTER_CLUSTERED_SQL = f"""{_EVENTS}
SELECT * FROM events WHERE cluster IS NOT NULL
"""

FILTER_KEY_ABOVE_SQL = f"""{_EVENTS}
SELECT * FROM events WHERE key > 7
"""

FILTER_KEY_EQUALS_SQL = f"""{_EVENTS}
SELECT * FROM events WHERE key = 7
"""

SORTED_KEY_RANGE_SQL = f"""{_EVENTS}
SELECT row_number() OVER (ORDER BY key, ts, src, dest, method, size, referral, agent,
                                   cluster NULLS FIRST) AS pos, {EVENT_FIELDS}
FROM events WHERE key > 98
"""

TOP_ROWS_BY_SRC_SQL = f"""{_EVENTS}
SELECT CAST(row_number() OVER (ORDER BY src DESC, ts, key, dest, method, size, referral,
                                        agent, cluster NULLS FIRST) AS INTEGER) AS pos,
       {EVENT_FIELDS}
FROM events
ORDER BY src DESC, ts, key, dest, method, size, referral, agent, cluster NULLS FIRST
LIMIT 15
"""

PAGE_EVENTS_SQL = f"""{_EVENTS}
SELECT row_number() OVER (ORDER BY ts, key, src, dest, method, size, referral, agent,
                                   cluster NULLS FIRST) AS pos, {EVENT_FIELDS}
FROM events
ORDER BY ts, key, src, dest, method, size, referral, agent, cluster NULLS FIRST
LIMIT 100 OFFSET 0
"""

COUNT_EVENTS_SQL = f"""{_EVENTS}
SELECT count(*) AS counttotal FROM events
"""

COUNT_DISTINCT_SOURCES_SQL = f"""{_EVENTS}
SELECT count(DISTINCT src) AS countdistinct FROM events
"""

SOURCE_RANGE_SQL = f"""{_EVENTS}
SELECT min(src) AS min_src, max(src) AS max_src FROM events
"""

BUCKET_COUNTS_SQL = f"""{_EVENTS}
SELECT CAST(((src % 8) + 8) % 8 AS INTEGER) AS bucket, count(*) AS rows
FROM events GROUP BY 1
"""

RETAIN_NEWEST_SQL = f"""{_EVENTS}
SELECT {EVENT_FIELDS} FROM events
ORDER BY ts DESC, key DESC, src DESC, dest DESC, method DESC, size DESC, referral DESC,
         agent DESC, cluster DESC NULLS LAST
LIMIT 10000
"""

EXPIRE_EVENTS_SQL = f"""{_EVENTS}
SELECT * FROM events WHERE ts >= TIMESTAMPTZ '2026-03-02 09:57:00+00'
"""

CAPPED_EVENTS_BY_SECOND_SQL = f"""
WITH capped AS ({RETAIN_NEWEST_SQL})
SELECT date_trunc('second', ts) AS second_ts, src, count(*) AS count_values
FROM capped GROUP BY 1, 2
"""
