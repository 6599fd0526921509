"""Stored keys, models and archives that change while jobs run."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from clickpulse import session
from clickpulse.functions.columns import nearest_centre
from clickpulse.operators import ingest, segments
from clickpulse.operators.explore import register_events
from clickpulse.plans import ingest as ingest_plans
from clickpulse.sources import tables


@pytest.fixture
def local_zone(monkeypatch):
    """A driver whose local time repeats an hour in autumn."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


@pytest.mark.parametrize("hour", [5, 6])
def test_stored_keys_are_found_in_the_repeated_hour(spark, local_zone, hour):
    keys = spark.sql(f"SELECT timestamp'2026-11-01 0{hour}:30:00Z' AS ts, 7L AS key, 1 AS src")
    assert ingest.stored_keys(keys, keys).count() == 1


def test_late_and_future_clicks_read_only_their_hours(spark):
    archive = spark.sql("SELECT timestamp'2026-03-01 00:30:00Z' + make_interval(0, 0, 0, 0, id) AS ts, id AS key, 1 AS src FROM range(48)")
    clicks = archive.where("key IN (0, 47)")
    assert {r["key"] for r in ingest.stored_keys(archive, clicks).collect()} == {0, 47}


def test_large_models_are_searched(spark):
    centres = [(i, i * 10, 0, 0, 0) for i in range(5_000)]
    events = spark.sql("SELECT int(id * 997) AS src, 0 AS dest, 0 AS referral, 0 AS agent FROM range(50)")
    found = {r["src"]: r["cluster"] for r in segments.label_events(events, centres).collect()}
    assert all(abs(centres[c][1] - src) <= 5 for src, c in found.items())
    assert events.select(nearest_centre([(4, 3, 0, 0, 0), (9, 3, 0, 0, 0)]).alias("c")).first()["c"] == 4


def test_files_from_outside_count_after_events_are_registered(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "event_archive.parquet")
    rows = tables.read_event_archive(spark, sf_dir).where("part_dir = '0'").limit(300)
    rows.coalesce(1).write.parquet(str(tmp_path / "all"))
    all_rows = spark.read.parquet(str(tmp_path / "all"))
    all_rows.limit(50).coalesce(1).write.parquet(folder)
    before = tables.read_stored_events(spark, str(tmp_path))
    register_events(spark, before, "registered")
    old = before.count()
    part = next(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    shutil.copy(tmp_path / "all" / part, folder)
    assert tables.read_stored_events(spark, str(tmp_path)).count() > old
    spark.catalog.clearCache()


def test_tasks_of_an_append_take_few_rows_each(spark, tmp_path, monkeypatch):
    spark.sql("""SELECT concat('1,2,"GET",2026-03-02 10:00:00.000000,', id % 900, ',', 5 + id % 7, ',3,4,NULL') AS value
                 FROM range(2000)""").write.parquet(str(tmp_path / "click_lines.parquet"))
    stored = spark.sql("""SELECT 'g' AS gen_dir, '1' AS part_dir, 1 AS src, 2 AS dest, 'GET' AS method, timestamp'2026-03-02 10:00:00Z' AS ts,
                          id % 300 AS key, 1L AS size, 3 AS referral, 4 AS agent, 0 AS cluster FROM range(600)""")
    stored.write.parquet(str(tmp_path / "event_archive.parquet"))
    monkeypatch.setattr(session, "ROWS_A_TASK", 50)
    given = spark.conf.get("spark.sql.shuffle.partitions")
    found = ingest_plans.append_encoded_events(spark, str(tmp_path))
    least = {k: min(5 + i % 7 for i in range(k, 2000, 900)) for k in range(300, 900)}
    assert {r["key"]: r["size"] for r in found.collect()} == least and found.count() == len(least)
    assert len(found.inputFiles()) > int(given) == int(spark.conf.get("spark.sql.shuffle.partitions"))
