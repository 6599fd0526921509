"""Shared inputs of the jobs that run over a data folder.

A data folder holds the store's tables as ``<name>.parquet``. Jobs read what
they need through these helpers, in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.segments import current_model
from clickpulse.session import require_utc
from clickpulse.sources import csv_lines, tables
from clickpulse.sources.dictionaries import build_agent_dictionary, build_dest_dictionary

# Reporting instant and replay period of the bundled snapshot: its stored
# history ends at 10:00 UTC and new clicks run to 11:00.
SNAPSHOT_NOW = "2026-03-02 10:00:00"
SNAPSHOT_END = "2026-03-02 11:00:00"
REPLAY_START = "2026-03-02 09:55:00"
REPLAY_END = "2026-03-02 10:00:00"

# The stored events stated in SQL over the archive table (DuckDB dialect),
# shared by the SQL statements that restate each job's result for testing.
STORED_EVENTS_SQL = """
SELECT DISTINCT src, dest, method, ts, key, size, referral, agent, cluster
FROM event_archive
WHERE regexp_matches(part_dir, '^[0-9]')
"""


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events of a data folder."""
    require_utc(spark)
    return tables.read_stored_events(spark, data_dir)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    require_utc(spark)
    return tables.read_event_archive(spark, data_dir)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the good export lines."""
    require_utc(spark)
    return csv_lines.parse_event_lines(tables.read_click_lines(spark, data_dir))


def dest_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dest_dictionary(tables.read_dest_lines(spark, data_dir))


def agent_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_agent_dictionary(tables.read_agent_lines(spark, data_dir))


def live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_model(tables.read_centre_versions(spark, data_dir))
