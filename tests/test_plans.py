"""Physical plans: pushdown, pruning, broadcast lookups, and no Python UDFs but the search for the nearest centre."""

from __future__ import annotations

import contextlib
import io

from clickpulse.operators import ingest, segments
from clickpulse.plans import common, dashboard, ingest as ingest_plans, store
from clickpulse.sources import tables


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_window_filter_reaches_the_scan(spark, sf_dir):
    text = plan(dashboard.top_users(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text.replace("\n", " ") or \
        "GreaterThanOrEqual(ts," in text
    assert "GreaterThanOrEqual(part_dir,0)" in text and "LessThan(part_dir,:)" in text


def test_distinct_sources_read_two_columns(spark, sf_dir):
    text = plan(store.count_distinct_sources(spark, sf_dir))
    assert "ReadSchema: struct<part_dir:string,src:int>" in text


def test_lookups_are_broadcast_and_labels_need_no_shuffle(spark, sf_dir):
    raw = tables.read_click_log(spark, sf_dir)
    encoded = ingest.encode_clicks(raw, common.dest_dictionary(spark, sf_dir),
                                   common.agent_dictionary(spark, sf_dir))
    text = plan(encoded)
    assert text.count("BroadcastHashJoin LeftOuter") >= 3 and "SortMergeJoin" not in text
    events = tables.read_event_archive(spark, sf_dir).drop("cluster")
    centres = segments.collect_centres(common.live_model(spark, sf_dir))
    labelled = plan(segments.label_events(events, centres), "simple")
    assert "Exchange" not in labelled and "Join" not in labelled and "Project" in labelled


def test_no_python_udfs(spark, sf_dir):
    for df in (ingest_plans.ingest_clicks(spark, sf_dir), dashboard.moving_top_users(spark, sf_dir),
               store.retain_newest(spark, sf_dir), ingest_plans.parse_event_lines(spark, sf_dir)):
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_clicks_are_compared_with_centres_in_batches(spark):
    clicks = spark.createDataFrame([(5, 0, 0, 0), (6, 0, 0, 0), (None, 0, 0, 0)], "src int, dest int, referral int, agent int")
    labelled = segments.label_events(clicks, [(9, 7, 0, 0, 0), (4, 3, 0, 0, 0)])
    assert [r["cluster"] for r in labelled.collect()] == [4, 9, 4]
    assert "ArrowEvalPython" in plan(labelled) and "lambda" not in plan(labelled)
