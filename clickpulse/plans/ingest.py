"""Ingest jobs: dictionaries, click ingest and its quarantine, export lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import epoch_micros, utc_day
from clickpulse.operators import ingest, rollups
from clickpulse.operators.segments import collect_centres
from clickpulse.plans import common
from clickpulse.plans.dashboard import DEST_DICTIONARY_SQL
from clickpulse.schemas import AGENT_MAX_CHARS, EVENT_COLUMNS, EVENT_KEY, EVENT_SCHEMA, RAW_CLICK_COLUMNS, UNKNOWN_TEXT, URL_MAX_CHARS
from clickpulse.session import path_exists, require_utc, scratch_dir, shuffled_in_parts
from clickpulse.sources import csv_lines, dictionaries, tables
from clickpulse.sources.rollup_store import RollupStore


def _stored_dictionary(dictionary: DataFrame, path: str) -> DataFrame:
    dictionaries.write_dictionary(dictionary, path)
    return dictionary.sparkSession.read.parquet(path)


def build_dest_dictionary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The destination URL dictionary with its no-referral entry, stored at ``output``."""
    return _stored_dictionary(common.dest_dictionary(spark, data_dir), output or scratch_dir(spark, "dests"))


def build_agent_dictionary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The user-agent dictionary, stored at ``output``."""
    return _stored_dictionary(common.agent_dictionary(spark, data_dir), output or scratch_dir(spark, "agents"))


def dictionary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the URL and agent files that give no dictionary entry."""
    return dictionaries.dictionary_rejects(tables.read_dest_lines(spark, data_dir),
                                           tables.read_agent_lines(spark, data_dir))


def run_ingest(spark: SparkSession, data_dir: str, output: str | None = None, run: str = "clicks") -> ingest.IngestResult:
    """Ingest all raw clicks of a data folder against its archive and live model.

    Kept clicks are added to ``output/events`` and the others, with the reason,
    to ``output/quarantine``; both tables are returned as they are then. Each
    has a folder per run, named ``run``. Repeating a run, also one that died
    half way, replaces its rows, and a run with another name takes the keys of
    all earlier ones as stored. Without ``output`` the tables are new ones in
    the scratch folder.
    """
    require_utc(spark)
    output = output or scratch_dir(spark, "ingest")
    raw = tables.identified(tables.read_click_log(spark, data_dir))
    return _ingested(raw, common.dest_dictionary(spark, data_dir), common.agent_dictionary(spark, data_dir), data_dir, output, run)


def _ingested(raw: DataFrame, dests: DataFrame, agents: DataFrame, data_dir: str, output: str, run: str) -> ingest.IngestResult:
    spark = raw.sparkSession
    events, quarantine = f"{output}/events", f"{output}/quarantine"
    stored = tables.read_event_archive(spark, data_dir).select(*EVENT_KEY).unionByName(
        tables.read_events_table(spark, events, without_run=run).select(*EVENT_KEY))
    centres = collect_centres(common.live_model(spark, data_dir))
    classified = ingest.classify_clicks(raw, dests, agents, ingest.stored_keys(stored, raw), centres).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.rejected_clicks(classified).write.mode("overwrite").parquet(f"{quarantine}/run={run}")
        tables.store_events(ingest.accepted_events(classified), events, run)
    finally:
        classified.unpersist()
    return ingest.IngestResult(tables.read_events_table(spark, events), tables.read_quarantine(spark, output).drop("run"))


def ingest_clicks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw clicks ingested: encoded, checked, deduplicated by key, labelled and stored."""
    return run_ingest(spark, data_dir, output).accepted


def ingest_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw clicks that ingest does not store, with the first reason, from the quarantine table."""
    return run_ingest(spark, data_dir, output).rejected


def run_retry(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Give clicks in the quarantine at ``output`` another chance; returns the events that this stores.

    Texts that made clicks fail as unknown become dictionary entries first, if
    they fit. The grown dictionaries are stored, and the next retry starts from
    them. Clicks that fail again stay in the quarantine, so a second retry
    stores nothing. A retry that was stopped is done again under its number.
    """
    require_utc(spark)
    number, dests, agents = 1, common.dest_dictionary(spark, data_dir), common.agent_dictionary(spark, data_dir)
    while path_exists(spark, f"{output}/retries/retry={number}/_SUCCESS"):
        dests, agents = (spark.read.parquet(f"{output}/{name}/retry={number}") for name in ("dests", "agents"))
        number += 1
    run = f"retry-{number}"
    held = tables.read_quarantine(spark, output).filter(F.col("run") != run)
    failed = held.filter(F.col("reason").isin(UNKNOWN_TEXT)).persist(StorageLevel.MEMORY_AND_DISK)
    urls = failed.select(F.explode(F.array("dest", "referral")).alias("text"))
    for name, dictionary, texts, lines, spare, limit in (
            ("dests", dests, urls, tables.read_dest_lines(spark, data_dir), 2, URL_MAX_CHARS),
            ("agents", agents, failed.select(F.col("agent").alias("text")), tables.read_agent_lines(spark, data_dir), 1, AGENT_MAX_CHARS)):
        last = lines.agg(F.max("line_no")).first()[0]
        grown = dictionaries.grow_dictionary(dictionary, texts, limit, (-1 if last is None else last) + spare)
        dictionaries.write_dictionary(grown, f"{output}/{name}/retry={number}")
    dests, agents = (spark.read.parquet(f"{output}/{name}/retry={number}") for name in ("dests", "agents"))
    clicks = scratch_dir(spark, "retried-clicks")
    failed.select(*RAW_CLICK_COLUMNS).write.parquet(clicks)
    _ingested(tables.identified(spark.read.parquet(clicks)), dests, agents, data_dir, output, run)
    held.select("run").distinct().coalesce(1).write.mode("overwrite").parquet(f"{output}/retries/retry={number}")
    failed.unpersist()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{output}/events/run={run}").select(*EVENT_COLUMNS)


def retry_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest all clicks, then those with unknown texts again, with larger dictionaries; the events of the second go."""
    output = output or scratch_dir(spark, "retry")
    run_ingest(spark, data_dir, output)
    return run_retry(spark, data_dir, output)


def ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment answer per stored click, -1 without a model."""
    return ingest.ingest_decisions(run_ingest(spark, data_dir).accepted)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw clicks per reason and their share of all clicks."""
    raw = tables.read_click_log(spark, data_dir)
    return ingest.reject_summary(run_ingest(spark, data_dir).rejected, raw)


def parse_event_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed events of the good export lines; the others go to the new table ``quarantine`` with a reason."""
    require_utc(spark)
    bad = csv_lines.bad_event_lines(tables.read_click_lines(spark, data_dir))
    bad.write.parquet(quarantine or scratch_dir(spark, "bad-lines"))
    return common.parsed_lines(spark, data_dir)


def render_event_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stored events as export lines, written as text files to the new folder ``output``."""
    output = output or scratch_dir(spark, "event-lines")
    csv_lines.render_event_lines(common.events(spark, data_dir)).write.text(output, lineSep="\n")
    return spark.read.text(output, lineSep="\n")


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-line times as timestamps, epoch microseconds and UTC days."""
    parsed = common.parsed_lines(spark, data_dir)
    return parsed.select("key", "src", "ts", epoch_micros("ts").alias("ts_micros"),
                         utc_day("ts").alias("day"))


def append_encoded_events(spark: SparkSession, data_dir: str, output: str | None = None, run: str = "lines") -> DataFrame:
    """Exported events appended to ``output/events``, one for each key that is not stored yet; that run's rows are returned.

    ``output/counts`` has how many rows each run appended and rejected.
    Repeating a run replaces its rows in both.
    """
    output = output or scratch_dir(spark, "append")
    lines = common.parsed_lines(spark, data_dir)
    stored = tables.read_event_archive(spark, data_dir).select(*EVENT_KEY).unionByName(
        tables.read_events_table(spark, f"{output}/events", without_run=run).select(*EVENT_KEY))
    with shuffled_in_parts(spark, stored.count() + tables.read_click_lines(spark, data_dir).count()):
        tables.store_events(ingest.append_encoded_events(lines, stored), f"{output}/events", run)
    appended = spark.read.schema(EVENT_SCHEMA).parquet(f"{output}/events/run={run}").select(*EVENT_COLUMNS)
    kept, total = appended.count(), lines.count()
    spark.createDataFrame([(kept, total - kept)], "appended long, rejected long").coalesce(1).write.mode("overwrite").parquet(f"{output}/counts/run={run}")
    return appended


def merge_events_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly ingested clicks into the stored per-second source rollup.

    The rollup table lives in the session's checkpoint folder.
    """
    store = RollupStore(spark, scratch_dir(spark, "events-by-second"), "src")
    store.create(rollups.events_by_second(common.events(spark, data_dir)))
    store.merge(0, ingest_clicks(spark, data_dir))
    return store.read()


AGENT_DICTIONARY_SQL = """
SELECT CAST(min(line_no) AS INTEGER) AS id, line AS name
FROM agent_lines WHERE length(line) <= 142 GROUP BY line
"""

BUILD_DEST_DICTIONARY_SQL = DEST_DICTIONARY_SQL
BUILD_AGENT_DICTIONARY_SQL = AGENT_DICTIONARY_SQL

DICTIONARY_REJECTS_SQL = """
SELECT 'dests' AS file, line_no, line,
       CASE WHEN length(line) > 127 THEN 'too_long' ELSE 'repeated' END AS reason
FROM (SELECT *, min(line_no) OVER (PARTITION BY line) AS first_no FROM dest_lines)
WHERE length(line) > 127 OR line_no <> first_no
UNION ALL
SELECT 'agents' AS file, line_no, line,
       CASE WHEN length(line) > 142 THEN 'too_long' ELSE 'repeated' END AS reason
FROM (SELECT *, min(line_no) OVER (PARTITION BY line) AS first_no FROM agent_lines)
WHERE length(line) > 142 OR line_no <> first_no
"""

_SQ = "CAST(CAST(e.{c} AS BIGINT) - m.{c} AS DOUBLE)"
_SCORE = " + ".join(f"{_SQ.format(c=c)} * {_SQ.format(c=c)}"
                    for c in ("src", "dest", "referral", "agent"))

# Every raw click with its ids, first reject reason (NULL when kept) and,
# for kept clicks, the id of the nearest centre of the live model.
def _classified_sql(clicks: str = "click_log", dests: str = DEST_DICTIONARY_SQL, agents: str = AGENT_DICTIONARY_SQL,
                    keys: str = "SELECT DISTINCT ts, key, src FROM event_archive") -> str:
    return f"""
WITH dests AS ({dests}),
agents AS ({agents}),
keys AS ({keys}),
model AS (
  SELECT id, src, dest, referral, agent FROM centre_versions
  WHERE version = (SELECT max(version) FROM centre_versions WHERE promoted_at IS NOT NULL)
),
enc AS (
  SELECT c.src, c.dest, c.method, c.ts, c.key, c.size, c.referral, c.agent,
         d.id AS dest_id, r.id AS referral_id, a.id AS agent_id, k.ts IS NOT NULL AS stored
  FROM {clicks} c
  LEFT JOIN dests d ON c.dest = d.url
  LEFT JOIN dests r ON c.referral = r.url
  LEFT JOIN agents a ON c.agent = a.name
  LEFT JOIN keys k ON c.ts = k.ts AND c.key = k.key AND c.src = k.src
),
pre AS (
  SELECT *, CASE
      WHEN dest IS NULL OR method IS NULL OR ts IS NULL OR referral IS NULL OR agent IS NULL
        THEN 'null_field'
      WHEN length(method) > 3 THEN 'method_too_long'
      WHEN dest_id IS NULL THEN 'unknown_dest'
      WHEN referral_id IS NULL THEN 'unknown_referral'
      WHEN agent_id IS NULL THEN 'unknown_agent'
      WHEN stored THEN 'stored_key' END AS pre_reason
  FROM enc
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts, key, src, pre_reason
                               ORDER BY dest_id, method, size, referral_id, agent_id) AS rn
  FROM pre
),
classified AS (
  SELECT *, COALESCE(pre_reason, CASE WHEN rn > 1 THEN 'duplicate_key' END) AS reason
  FROM ranked
),
kept AS (
  SELECT src, dest_id AS dest, method, ts, key, size, referral_id AS referral,
         agent_id AS agent FROM classified WHERE reason IS NULL
),
scored AS (
  SELECT e.*, m.id AS centre,
         row_number() OVER (PARTITION BY e.ts, e.key, e.src ORDER BY {_SCORE}, m.id) AS pick
  FROM kept e LEFT JOIN model m ON TRUE
),
labelled AS (
  SELECT src, dest, method, ts, key, size, referral, agent,
         CAST(centre AS INTEGER) AS cluster
  FROM scored WHERE pick = 1
)
"""


INGEST_CLASSIFIED_SQL = _classified_sql()

INGEST_CLICKS_SQL = INGEST_CLASSIFIED_SQL + "SELECT * FROM labelled"

INGEST_REJECTS_SQL = INGEST_CLASSIFIED_SQL + """
SELECT src, dest, method, ts, key, size, referral, agent, reason
FROM classified WHERE reason IS NOT NULL
"""

INGEST_DECISIONS_SQL = INGEST_CLASSIFIED_SQL + """
SELECT ts, key, src, CAST(COALESCE(cluster, -1) AS INTEGER) AS decision FROM labelled
"""

REJECT_SUMMARY_SQL = INGEST_CLASSIFIED_SQL + """
SELECT reason, count(*) AS rejected,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM click_log) AS share
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

# Good lines of the export text, typed; bad lines give no row.
PARSED_LINES_SQL = """
WITH p AS (SELECT value, string_split(value, ',') AS f FROM click_lines),
t AS (
  SELECT f, TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S.%f') AS ts_local FROM p WHERE len(f) = 9
)
SELECT CAST(f[1] AS INTEGER) AS src, CAST(f[2] AS INTEGER) AS dest,
       substring(f[3], 2, length(f[3]) - 2) AS method,
       CAST(timezone('UTC', ts_local) AS TIMESTAMPTZ) AS ts,
       CAST(f[5] AS BIGINT) AS key, CAST(f[6] AS BIGINT) AS size,
       CAST(f[7] AS INTEGER) AS referral, CAST(f[8] AS INTEGER) AS agent,
       CASE WHEN f[9] = 'NULL' THEN NULL ELSE CAST(f[9] AS INTEGER) END AS cluster
FROM t
WHERE regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '".*"', 's')
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}')
  AND ts_local IS NOT NULL AND strftime(ts_local, '%Y-%m-%d %H:%M:%S.%f') = f[4]
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL
  AND (f[9] = 'NULL' OR (regexp_full_match(f[9], '-?[0-9]+')
                         AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))
"""

PARSE_EVENT_LINES_SQL = PARSED_LINES_SQL

NORMALIZE_TIMES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT key, src, ts, epoch_us(ts) AS ts_micros, CAST(timezone('UTC', ts) AS DATE) AS day
FROM parsed
"""

RENDER_EVENT_LINES_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL})
SELECT concat_ws(',', CAST(src AS VARCHAR), CAST(dest AS VARCHAR), '"' || method || '"',
                 strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%f'),
                 CAST(key AS VARCHAR), CAST(size AS VARCHAR), CAST(referral AS VARCHAR),
                 CAST(agent AS VARCHAR), COALESCE(CAST(cluster AS VARCHAR), 'NULL')) AS value
FROM events
"""

APPEND_ENCODED_EVENTS_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
fresh AS (
  SELECT p.* FROM parsed p
  WHERE length(p.method) <= 3
    AND NOT EXISTS (SELECT 1 FROM event_archive a
                    WHERE a.ts = p.ts AND a.key = p.key AND a.src = p.src)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts, key, src ORDER BY dest, method, size,
                               referral, agent, cluster NULLS FIRST) AS rn
  FROM fresh
)
SELECT src, dest, method, ts, key, size, referral, agent, cluster FROM ranked WHERE rn = 1
"""

MERGE_EVENTS_BY_SECOND_SQL = INGEST_CLASSIFIED_SQL + f""",
stored AS ({common.STORED_EVENTS_SQL}),
both_sides AS (SELECT ts, src FROM stored UNION ALL SELECT ts, src FROM labelled)
SELECT date_trunc('second', ts) AS second_ts, src, count(*) AS count_values
FROM both_sides GROUP BY 1, 2
"""

_REJECTS = f"({INGEST_REJECTS_SQL})"
_RETRIED = f"(SELECT * FROM {_REJECTS} WHERE reason IN ('unknown_dest', 'unknown_referral', 'unknown_agent'))"
RETRY_REJECTS_SQL = _classified_sql(
    clicks=_RETRIED,
    dests=f"""
SELECT id, url FROM ({DEST_DICTIONARY_SQL}) UNION ALL
SELECT CAST((SELECT max(line_no) FROM dest_lines) + 1 + row_number() OVER (ORDER BY encode(url)) AS INTEGER), url
FROM (SELECT dest AS url FROM {_RETRIED} UNION SELECT referral FROM {_RETRIED})
WHERE length(url) <= 127 AND url NOT IN (SELECT url FROM ({DEST_DICTIONARY_SQL}))""",
    agents=f"""
SELECT id, name FROM ({AGENT_DICTIONARY_SQL}) UNION ALL
SELECT CAST((SELECT max(line_no) FROM agent_lines) + row_number() OVER (ORDER BY encode(name)) AS INTEGER), name
FROM (SELECT DISTINCT agent AS name FROM {_RETRIED})
WHERE length(name) <= 142 AND name NOT IN (SELECT name FROM ({AGENT_DICTIONARY_SQL}))""",
    keys=f"SELECT ts, key, src FROM event_archive UNION SELECT ts, key, src FROM ({INGEST_CLICKS_SQL})",
) + "SELECT * FROM labelled"
