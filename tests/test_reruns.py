"""Jobs that store their results can run again over the same tables without adding anything twice."""

from __future__ import annotations

import uuid

from clickpulse.plans import common, ingest, store
from clickpulse.sources import tables


def test_repeating_an_ingest_run_changes_nothing(spark, odd_dir, tmp_path):
    output = str(tmp_path / "store")
    first = ingest.run_ingest(spark, odd_dir, output)
    kept, rejected = sorted(map(str, first.accepted.collect())), sorted(map(str, first.rejected.collect()))
    clicks = spark.read.parquet(f"{odd_dir}/click_log.parquet").count()
    assert kept and len(kept) + len(rejected) == clicks
    again = ingest.run_ingest(spark, odd_dir, output)
    assert sorted(map(str, again.accepted.collect())) == kept
    assert sorted(map(str, again.rejected.collect())) == rejected


def test_another_run_stores_no_key_twice(spark, odd_dir, tmp_path):
    output = str(tmp_path / "store")
    kept = ingest.run_ingest(spark, odd_dir, output).accepted.count()
    again = ingest.run_ingest(spark, odd_dir, output, run="resent")
    assert again.accepted.count() == kept
    assert spark.read.parquet(f"{output}/quarantine/run=resent").count() == spark.read.parquet(f"{odd_dir}/click_log.parquet").count()


def test_a_second_retry_stores_nothing(spark, odd_dir, tmp_path):
    output = str(tmp_path / "store")
    clicks = spark.read.parquet(f"{odd_dir}/click_log.parquet").count()
    first = ingest.retry_rejects(spark, odd_dir, output)
    recovered, dests = first.count(), spark.read.parquet(f"{output}/dests/retry=1")
    stored, left = tables.read_events_table(spark, f"{output}/events"), tables.read_quarantine(spark, output)
    assert recovered > 0 and stored.count() + left.count() == clicks
    assert ingest.run_retry(spark, odd_dir, output).count() == 0
    assert tables.read_events_table(spark, f"{output}/events").count() + tables.read_quarantine(spark, output).count() == clicks
    assert spark.read.parquet(f"{output}/dests/retry=2").exceptAll(dests).count() == 0


def test_appended_lines_are_counted_and_appended_once(spark, odd_dir, tmp_path):
    output = str(tmp_path / "store")
    kept = ingest.append_encoded_events(spark, odd_dir, output).count()
    assert ingest.append_encoded_events(spark, odd_dir, output).count() == kept > 0
    assert ingest.append_encoded_events(spark, odd_dir, output, run="again").count() == 0
    lines = common.parsed_lines(spark, odd_dir).count()
    counts = {r["run"]: (r["appended"], r["rejected"]) for r in spark.read.parquet(f"{output}/counts").collect()}
    assert counts == {"lines": (kept, lines - kept), "again": (0, lines)}


def test_lines_are_written_and_bad_ones_kept_apart(spark, odd_dir, tmp_path):
    lines, bad = str(tmp_path / "lines"), str(tmp_path / "bad")
    rendered = ingest.render_event_lines(spark, odd_dir, lines).count()
    assert spark.read.text(lines, lineSep="\n").count() == rendered == common.events(spark, odd_dir).count()
    good = ingest.parse_event_lines(spark, odd_dir, bad).count()
    stored = spark.read.parquet(bad)
    assert stored.columns == ["value", "reason"] and stored.filter("reason is null").isEmpty()
    assert good + stored.count() == spark.read.parquet(f"{odd_dir}/click_lines.parquet").count()


def test_expired_events_are_archived(spark, odd_dir, tmp_path):
    output = str(tmp_path / "expiry")
    kept = store.expire_events(spark, odd_dir, output)
    expired = spark.read.schema(kept.schema).parquet(f"{output}/expired")
    assert not expired.isEmpty()
    assert sorted(map(str, kept.unionByName(expired).collect())) == sorted(map(str, common.events(spark, odd_dir).collect()))
