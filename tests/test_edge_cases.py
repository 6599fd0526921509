"""Small hand-built inputs for the rules that are easy to get wrong.

All URLs, agents and addresses below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from clickpulse.functions.columns import decode_ipv4, encode_ipv4, round_half_up
from clickpulse.operators import counters, ingest, segments
from clickpulse.schemas import EVENT_SCHEMA, LINE_FILE_SCHEMA, RAW_CLICK_SCHEMA
from clickpulse.sources import dictionaries


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def event(src, ts, key=0, dest=0, referral=0, agent=0, cluster=None, method="GET", size=1):
    return (src, dest, method, ts, key, size, referral, agent, cluster)


@pytest.fixture
def events_of(spark):
    def make(rows):
        return spark.createDataFrame(rows, EVENT_SCHEMA)
    return make


def test_score_does_not_overflow(events_of):
    rows = [event(2147483647, utc(2024, 1, 1))]
    got = segments.label_events(events_of(rows).drop("cluster"), [(0, -2147483648, 0, 0, 0)]).first()
    assert got["cluster"] == 0


def test_equal_scores_go_to_lowest_id(events_of):
    rows = [event(10, utc(2024, 1, 1))]
    centres = [(5, 12, 0, 0, 0), (3, 8, 0, 0, 0)]
    got = segments.label_events(events_of(rows).drop("cluster"), centres).first()
    assert got["cluster"] == 3


def test_rounding_halves_up(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (-0.5,), (1.4,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [-2, 3, 0, 1]


def test_address_packing(spark):
    texts = ["0.0.0.0", "10.0.0.1", "192.168.0.1", "255.255.255.255",
             "256.0.0.1", "1.2.3", "host.example", " 1.2.3.4", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    packed = [r[0] for r in df.select(encode_ipv4("t")).collect()]
    assert packed == [0, 167772161, -1062731775, -1, None, None, None, None, None]
    back = df.select(decode_ipv4(encode_ipv4("t"))).collect()
    assert [r[0] for r in back][:4] == texts[:4]


def test_url_dictionary_has_one_no_referral_entry(spark):
    for lines in ([(0, "a"), (1, "b")], [(0, "a"), (1, "b"), (2, "a")]):
        df = spark.createDataFrame(lines, LINE_FILE_SCHEMA)
        got = sorted(tuple(r) for r in dictionaries.build_dest_dictionary(df).collect())
        assert got[:2] == [(0, "a"), (1, "b")]
        assert got[-1] == (len(lines), "")
        assert len(got) == 3
    with_empty = spark.createDataFrame([(0, ""), (1, "b")], LINE_FILE_SCHEMA)
    assert sorted(tuple(r) for r in dictionaries.build_dest_dictionary(with_empty).collect()) == [
        (0, ""), (1, "b")]


def test_ingest_reasons_and_stored_row_wins(spark):
    dests = spark.createDataFrame([(0, "site-0.example"), (1, "")], "id int, url string")
    agents = spark.createDataFrame([(0, "agent-0")], "id int, name string")
    t = utc(2026, 3, 2, 10, 0, 0)
    raw = spark.createDataFrame([
        (1, "site-0.example", "GET", t, 1, 10, "", "agent-0"),          # kept, referral id 1
        (2, "site-0.example", "GET", t, 2, 10, None, "agent-0"),        # null_field
        (3, "site-0.example", "POST", t, 3, 10, "", "agent-0"),         # method_too_long
        (4, "SITE-0.example", "GET", t, 4, 10, "", "agent-0"),          # unknown_dest
        (5, "site-0.example", "GET", t, 5, 10, "nope", "agent-0"),      # unknown_referral
        (6, "site-0.example", "GET", t, 6, 10, "", "agent-0 "),         # unknown_agent
        (7, "site-0.example", "GET", t, 7, 10, "", "agent-0"),          # stored_key
        (8, "site-0.example", "GET", t, 8, 20, "", "agent-0"),          # duplicate_key
        (8, "site-0.example", "GET", t, 8, 10, "", "agent-0"),          # kept (smaller size)
    ], RAW_CLICK_SCHEMA)
    archive = spark.createDataFrame([("g", "0", 7, 0, "GET", t, 7, 1, 1, 0, None)],
                                    "gen_dir string, part_dir string, src int, dest int, method string, "
                                    "ts timestamp, key bigint, size bigint, referral int, agent int, cluster int")
    result = ingest.ingest_clicks(raw, dests, agents, archive, [(0, 0, 0, 0, 0)])
    kept = sorted((r["src"], r["size"], r["referral"]) for r in result.accepted.collect())
    assert kept == [(1, 10, 1), (8, 10, 1)]
    reasons = {r["src"]: r["reason"] for r in result.rejected.collect()}
    assert reasons == {2: "null_field", 3: "method_too_long", 4: "unknown_dest",
                       5: "unknown_referral", 6: "unknown_agent", 7: "stored_key",
                       8: "duplicate_key"}
    assert result.accepted.count() + result.rejected.count() == raw.count()


def test_counter_rate_example(spark):
    samples = spark.createDataFrame(
        [(1000, "h", "n", 100), (1000, "h", "n", 100), (2000, "h", "n", 400), (4000, "h", "n", 500)],
        "sample_ms long, host string, name string, total long")
    got = [(r[0], r[1]) for r in counters.counter_rate(samples).orderBy("sample_ms").collect()]
    assert got == [(1000, 0.0), (2000, 300.0), (4000, 50.0)]


def test_counter_rate_keeps_the_last_minute(spark):
    rows = [(t * 1000, "h", "n", t * 10) for t in range(0, 200)]
    samples = spark.createDataFrame(rows, "sample_ms long, host string, name string, total long")
    got = counters.counter_rate(samples).orderBy("sample_ms").collect()
    assert got[0][0] == 139_000 and got[-1][0] == 199_000
    assert all(r[1] == 10.0 for r in got)


def test_line_file_reader_ignores_the_final_line_break(spark, tmp_path):
    for name, text in (("with", "a\nb\n"), ("without", "a\nb"), ("crlf", "a\r\nb\r\n")):
        path = tmp_path / f"{name}.txt"
        path.write_bytes(text.encode())
        lines = dictionaries.read_line_file(spark, str(path))
        got = sorted(tuple(r) for r in dictionaries.build_dest_dictionary(lines).collect())
        assert got == [(0, "a"), (1, "b"), (2, "")]


def test_constraints_split_rows_without_losing_any(spark):
    from clickpulse.operators.constraints import enforce_keys, validate_rows

    t = utc(2026, 3, 2, 10)
    rows = spark.createDataFrame([
        event(1, t, key=1), event(1, t, key=1, dest=5), event(2, t, key=2, method="POST"),
        event(3, None, key=3), event(4, t, key=4)], EVENT_SCHEMA)
    ok, bad = validate_rows(rows)
    assert sorted(r["reject_reason"] for r in bad.collect()) == ["method_too_long", "null_ts"]
    stored = spark.createDataFrame([(4, t, 4)], "src int, ts timestamp, key long")
    kept, lost = enforce_keys(ok, existing=stored)
    assert sorted((r["src"], r["dest"]) for r in kept.collect()) == [(1, 0)]
    assert sorted((r["src"], r["reject_reason"]) for r in lost.collect()) == [
        (1, "duplicate_key"), (4, "stored_key")]
    assert ok.count() + bad.count() == rows.count()
