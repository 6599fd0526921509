"""Dashboard jobs: trailing-window panels, their replay, and throughput.

Each job reads a data folder and returns the panel as a DataFrame. The SQL
constants state the same results over the tables in DuckDB's dialect; the
test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.functions.columns import decode_ipv4, encode_ipv4
from clickpulse.operators import counters, ranges, reports
from clickpulse.plans import common
from clickpulse.session import require_utc
from clickpulse.sources import tables


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sources of the minute before the snapshot instant."""
    return reports.top_users(common.events(spark, data_dir), common.SNAPSHOT_NOW, 60, 10)


def top_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten destination URLs of the minute before the snapshot instant."""
    return reports.top_dests(common.events(spark, data_dir),
                             common.dest_dictionary(spark, data_dir),
                             common.SNAPSHOT_NOW, 60, 10)


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per segment in the minute before the snapshot instant."""
    return reports.cluster_distribution(common.events(spark, data_dir), common.SNAPSHOT_NOW, 60)


def moving_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the top-users panel, one ranking per second of the replay period."""
    return reports.moving_top_users(common.events(spark, data_dir), common.REPLAY_START,
                                    common.REPLAY_END, 60, 10)


def moving_top_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the top-destinations panel, one ranking per second."""
    return reports.moving_top_dests(common.events(spark, data_dir),
                                    common.dest_dictionary(spark, data_dir),
                                    common.REPLAY_START, common.REPLAY_END, 60, 10)


def moving_cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the segment panel, one count set per second."""
    return reports.moving_cluster_distribution(common.events(spark, data_dir),
                                               common.REPLAY_START, common.REPLAY_END, 60)


DASHBOARD_WINDOWS = (5, 10, 60)


def dashboard_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three panels over 5, 10 and 60 second windows at the snapshot instant."""
    return reports.multi_window_panels(common.events(spark, data_dir),
                                       common.dest_dictionary(spark, data_dir),
                                       common.SNAPSHOT_NOW, list(DASHBOARD_WINDOWS), 10)


def referral_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the visitors of each destination come from, over all stored events."""
    return reports.referral_report(common.events(spark, data_dir), common.dest_dictionary(spark, data_dir))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per second over about the last minute of polled counters."""
    return counters.counter_rate(tables.read_counter_samples(spark, data_dir))


def decode_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct packed source of the raw clicks, shown as a dotted quad."""
    clicks = tables.read_click_log(spark, data_dir)
    sources = clicks.select("src").distinct()
    return sources.select("src", decode_ipv4("src").alias("address"))


def encode_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed signed bounds of the address-range file; NULL where not a dotted quad."""
    require_utc(spark)
    ranges = tables.read_ip_ranges(spark, data_dir)
    return ranges.select("first", "last", encode_ipv4("first").alias("first_ip"),
                         encode_ipv4("last").alias("last_ip"))


def clicks_per_ip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clicks and distinct sources per range of the address-range file."""
    return ranges.clicks_per_range(tables.read_click_log(spark, data_dir),
                                   tables.read_ip_ranges(spark, data_dir))


def _dotted(col: str) -> str:
    unsigned = f"(CAST({col} AS BIGINT) + CASE WHEN {col} < 0 THEN 4294967296 ELSE 0 END)"
    parts = [f"CAST(({unsigned} >> {s}) & 255 AS VARCHAR)" for s in (24, 16, 8, 0)]
    return " || '.' || ".join(parts)


DEST_DICTIONARY_SQL = """
SELECT CAST(min(line_no) AS INTEGER) AS id, line AS url
FROM (
  SELECT line, line_no FROM dest_lines WHERE length(line) <= 127
  UNION ALL
  SELECT '' AS line, max(line_no) + 1 AS line_no FROM dest_lines
) WHERE line_no IS NOT NULL
GROUP BY line
"""

TOP_USERS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
totals AS (
  SELECT src, count(*) AS counts FROM events
  WHERE date_trunc('second', ts) >= TIMESTAMPTZ '2026-03-02 09:59:00+00'
  GROUP BY src
),
top AS (SELECT src, counts FROM totals ORDER BY counts DESC, src LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY counts DESC, src) AS INTEGER) AS rank,
       {_dotted('src')} AS src, counts
FROM top
"""

TOP_DESTS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
dict AS ({DEST_DICTIONARY_SQL}),
totals AS (
  SELECT d.url, count(*) AS counts FROM events e JOIN dict d ON e.dest = d.id
  WHERE date_trunc('second', e.ts) >= TIMESTAMPTZ '2026-03-02 09:59:00+00'
  GROUP BY d.url
),
top AS (SELECT url, counts FROM totals ORDER BY counts DESC, url LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY counts DESC, url) AS INTEGER) AS rank, url, counts
FROM top
"""

CLUSTER_DISTRIBUTION_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL})
SELECT cluster, count(*) AS counts FROM events
WHERE date_trunc('second', ts) >= TIMESTAMPTZ '2026-03-02 09:59:00+00'
  AND cluster IS NOT NULL
GROUP BY cluster ORDER BY cluster
"""

_TICKS = """
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 09:55:00+00',
                                TIMESTAMPTZ '2026-03-02 10:00:00+00',
                                INTERVAL 1 SECOND)) AS tick
)"""

MOVING_TOP_USERS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}), {_TICKS},
totals AS (
  SELECT t.tick, e.src, count(*) AS counts
  FROM ticks t JOIN events e
    ON date_trunc('second', e.ts) BETWEEN t.tick - INTERVAL 60 SECOND AND t.tick
  GROUP BY t.tick, e.src
),
ranked AS (
  SELECT tick, src, counts,
         row_number() OVER (PARTITION BY tick ORDER BY counts DESC, src) AS rank
  FROM totals
)
SELECT tick, CAST(rank AS INTEGER) AS rank, {_dotted('src')} AS src, counts
FROM ranked WHERE rank <= 10
"""

MOVING_TOP_DESTS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}), {_TICKS},
dict AS ({DEST_DICTIONARY_SQL}),
totals AS (
  SELECT t.tick, d.url, count(*) AS counts
  FROM ticks t JOIN events e
    ON date_trunc('second', e.ts) BETWEEN t.tick - INTERVAL 60 SECOND AND t.tick
  JOIN dict d ON e.dest = d.id
  GROUP BY t.tick, d.url
),
ranked AS (
  SELECT tick, url, counts,
         row_number() OVER (PARTITION BY tick ORDER BY counts DESC, url) AS rank
  FROM totals
)
SELECT tick, CAST(rank AS INTEGER) AS rank, url, counts FROM ranked WHERE rank <= 10
"""

MOVING_CLUSTER_DISTRIBUTION_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}), {_TICKS}
SELECT t.tick, e.cluster, count(*) AS counts
FROM ticks t JOIN events e
  ON date_trunc('second', e.ts) BETWEEN t.tick - INTERVAL 60 SECOND AND t.tick
WHERE e.cluster IS NOT NULL
GROUP BY t.tick, e.cluster
"""

COUNTER_RATE_SQL = """
WITH s AS (SELECT DISTINCT sample_ms, host, name, total FROM counter_samples),
totals AS (SELECT sample_ms, CAST(sum(total) AS BIGINT) AS total FROM s GROUP BY sample_ms),
rates AS (
  SELECT sample_ms,
         CASE WHEN lag(sample_ms) OVER (ORDER BY sample_ms) IS NULL THEN 0.0
              ELSE CAST(total - lag(total) OVER (ORDER BY sample_ms) AS DOUBLE) * 1000.0
                   / CAST(sample_ms - lag(sample_ms) OVER (ORDER BY sample_ms) AS DOUBLE)
         END AS tps
  FROM totals
)
SELECT sample_ms, CAST(tps AS DOUBLE) AS tps FROM rates
WHERE sample_ms >= (SELECT max(sample_ms) FROM totals) - 60000
"""

DECODE_SOURCES_SQL = f"""
SELECT src, {_dotted('src')} AS address FROM (SELECT DISTINCT src FROM click_log)
"""

ENCODE_IP_RANGES_SQL = """
WITH parts AS (
  SELECT first, last,
    regexp_extract(first, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$',
                   ['a', 'b', 'c', 'd']) AS f,
    regexp_extract(last, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$',
                   ['a', 'b', 'c', 'd']) AS l
  FROM ip_ranges
),
nums AS (
  SELECT first, last,
    CASE WHEN f.a <> '' AND TRY_CAST(f.a AS BIGINT) <= 255 AND TRY_CAST(f.b AS BIGINT) <= 255
              AND TRY_CAST(f.c AS BIGINT) <= 255 AND TRY_CAST(f.d AS BIGINT) <= 255
         THEN TRY_CAST(f.a AS BIGINT) * 16777216 + TRY_CAST(f.b AS BIGINT) * 65536
              + TRY_CAST(f.c AS BIGINT) * 256 + TRY_CAST(f.d AS BIGINT) END AS fv,
    CASE WHEN l.a <> '' AND TRY_CAST(l.a AS BIGINT) <= 255 AND TRY_CAST(l.b AS BIGINT) <= 255
              AND TRY_CAST(l.c AS BIGINT) <= 255 AND TRY_CAST(l.d AS BIGINT) <= 255
         THEN TRY_CAST(l.a AS BIGINT) * 16777216 + TRY_CAST(l.b AS BIGINT) * 65536
              + TRY_CAST(l.c AS BIGINT) * 256 + TRY_CAST(l.d AS BIGINT) END AS lv
  FROM parts
)
SELECT first, last,
  CAST(CASE WHEN fv >= 2147483648 THEN fv - 4294967296 ELSE fv END AS INTEGER) AS first_ip,
  CAST(CASE WHEN lv >= 2147483648 THEN lv - 4294967296 ELSE lv END AS INTEGER) AS last_ip
FROM nums
"""

CLICKS_PER_IP_RANGE_SQL = f"""
WITH packed AS ({ENCODE_IP_RANGES_SQL}),
bounds AS (
  SELECT DISTINCT first, last,
         CAST(first_ip AS BIGINT) + CASE WHEN first_ip < 0 THEN 4294967296 ELSE 0 END AS lo,
         CAST(last_ip AS BIGINT) + CASE WHEN last_ip < 0 THEN 4294967296 ELSE 0 END AS hi
  FROM packed WHERE first_ip IS NOT NULL AND last_ip IS NOT NULL
),
valid AS (SELECT * FROM bounds WHERE lo <= hi),
sources AS (
  SELECT src, count(*) AS clicks,
         CAST(src AS BIGINT) + CASE WHEN src < 0 THEN 4294967296 ELSE 0 END AS u
  FROM click_log WHERE src IS NOT NULL GROUP BY src
)
SELECT v.first, v.last, CAST(COALESCE(sum(s.clicks), 0) AS BIGINT) AS clicks,
       CAST(count(s.src) AS BIGINT) AS sources
FROM valid v LEFT JOIN sources s ON s.u BETWEEN v.lo AND v.hi
GROUP BY v.first, v.last
"""


def _panels_sql(cutoff: str, seconds: int) -> str:
    return f"""
SELECT {seconds} AS window_seconds, * FROM (
  SELECT 'top_users' AS panel, CAST(row_number() OVER (ORDER BY counts DESC, src) AS INTEGER) AS rank,
         {_dotted('src')} AS label, counts
  FROM (SELECT src, count(*) AS counts FROM events
        WHERE date_trunc('second', ts) >= TIMESTAMPTZ '{cutoff}'
        GROUP BY src ORDER BY counts DESC, src LIMIT 10)
  UNION ALL
  SELECT 'top_dests', CAST(row_number() OVER (ORDER BY counts DESC, url) AS INTEGER), url, counts
  FROM (SELECT d.url, count(*) AS counts FROM events e JOIN dict d ON e.dest = d.id
        WHERE date_trunc('second', e.ts) >= TIMESTAMPTZ '{cutoff}'
        GROUP BY d.url ORDER BY counts DESC, d.url LIMIT 10)
  UNION ALL
  SELECT 'clusters', CAST(row_number() OVER (ORDER BY cluster) AS INTEGER),
         CAST(cluster AS VARCHAR), counts
  FROM (SELECT cluster, count(*) AS counts FROM events
        WHERE date_trunc('second', ts) >= TIMESTAMPTZ '{cutoff}' AND cluster IS NOT NULL
        GROUP BY cluster)
)"""


DASHBOARD_WINDOWS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
dict AS ({DEST_DICTIONARY_SQL})
{_panels_sql('2026-03-02 09:59:55+00', 5)}
UNION ALL
{_panels_sql('2026-03-02 09:59:50+00', 10)}
UNION ALL
{_panels_sql('2026-03-02 09:59:00+00', 60)}
"""

REFERRAL_REPORT_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}), dests AS ({DEST_DICTIONARY_SQL}),
named AS (
  SELECT d.url, r.url AS source FROM events e JOIN dests d ON e.dest = d.id LEFT JOIN dests r ON e.referral = r.id
),
ranked AS (
  SELECT url, source, row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, source) AS place
  FROM named WHERE source <> '' GROUP BY url, source
)
SELECT n.url, count(*) AS clicks, count(*) FILTER (WHERE n.source = '') AS direct,
       count(DISTINCT n.source) FILTER (WHERE n.source <> '') AS referrers, any_value(t.source) AS top_referral
FROM named n LEFT JOIN ranked t ON t.url = n.url AND t.place = 1 GROUP BY n.url
"""
