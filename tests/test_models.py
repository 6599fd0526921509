"""Segment models: k-means invariants, staged publication and model swaps."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone
from clickpulse.operators import segments
from clickpulse.plans import models as model_plans
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.sources import tables


def _version_rows(version, centres, promoted):
    staged = datetime(2026, 3, 2, 8, tzinfo=timezone.utc) + timedelta(minutes=version)
    return [(version, cid, src, 0, 0, 0, staged, promoted) for cid, src in centres]


def test_empty_model_labels_nothing(spark):
    events = spark.createDataFrame(
        [(1, 0, "GET", datetime(2026, 3, 2, tzinfo=timezone.utc), 1, 1, 0, 0, None)], EVENT_SCHEMA)
    model = spark.createDataFrame([], "version long, id int, src int, dest int, referral int, agent int")
    assert segments.assign_cluster(events, model).first()["cluster"] is None


def test_refresh_promotes_a_new_version(spark, sf_dir):
    live = model_plans.refresh_model(spark, sf_dir).collect()
    assert live and {r["version"] for r in live} == {7}
    assert sorted(r["id"] for r in live) == list(range(len(live)))


def test_events_are_compared_with_all_versions_without_copies_of_them(spark, capsys):
    events = spark.createDataFrame([(0, 0, 0, 0), (9, 0, 0, 0), (9, 0, 0, 0), (5, 0, 0, 0)], "src int, dest int, referral int, agent int")
    versions = spark.createDataFrame([(1, 3, 0, 0, 0, 0), (1, 7, 10, 0, 0, 0), (1, 7, 10, 0, 0, 0), (2, 1, 5, 0, 0, 0), (2, 4, 99, 0, 0, 0)],
                                     "version long, id int, src int, dest int, referral int, agent int")
    found = segments.evaluate_models(events, versions)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 27.0), (2, 2, 1, 57.0)]
    found.explain()
    assert "Generate" not in capsys.readouterr().out
