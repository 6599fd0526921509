"""Streams end equal to the batch jobs, across a stop and a restart.

The raw clicks are split into several files. The first run sees only some of
them and stops; the rest arrive and a second run resumes from the checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from clickpulse.plans import common
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.sources import tables
from clickpulse.streaming import jobs, rollups_stream


def _split(df, folder: str, parts: int) -> list[str]:
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _move(src: str, dst: str, names: list[str]) -> None:
    """Let files arrive in the stream's source folder."""
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, n), os.path.join(dst, n))


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_replayed_rollup_batch_changes_nothing(spark, sf_dir, scratch):
    from clickpulse.streaming.rollups_stream import _process

    events = common.events(spark, sf_dir)
    half = F.pmod(F.hash(*EVENT_COLUMNS), F.lit(2))
    first, second = events.filter(half == 0), events.filter(half == 1)
    redelivered = first.filter(F.col("key") % 10 == 0)
    process = _process(f"{scratch}/out")
    process(first, 0)
    process(second.unionByName(redelivered), 1)
    once = _sorted_rows(rollups_stream.read_rollups(spark, f"{scratch}/out"))
    process(second.unionByName(redelivered), 1)
    assert _sorted_rows(rollups_stream.read_rollups(spark, f"{scratch}/out")) == once
    assert once == _sorted_rows(rollups_stream.rollup_rows(events))
