"""Continuous retraining on the live events table.

A file stream over the live table's folder triggers a retraining whenever new
files arrive. Each trigger trains on the whole live table, stages the
centres as a new model version and promotes it after its checks. An empty
table trains nothing and the old model stays live. Each round records the
model version it stages under its batch id, so a replayed round rewrites the
same version instead of adding one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators import training
from clickpulse.schemas import FEATURE_COLUMNS
from clickpulse.sources.model_store import ModelStore
from clickpulse.streaming.runner import read_batches, run_batches, write_batch


def retrain_once(spark: SparkSession, live_events: DataFrame, store: ModelStore,
                 k: int = training.DEFAULT_K, max_iter: int = training.DEFAULT_MAX_ITER,
                 version: int | None = None) -> dict:
    """One retraining round: the count guard, training, staging and promotion."""
    rows = live_events.select(*FEATURE_COLUMNS)
    if rows.isEmpty():
        return {"trained": False}
    version = store.stage(training.train_segments(spark, rows, k, max_iter), version)
    return {"trained": True, "version": version, **store.publish_staged()}


_ROUND_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def _round_version(spark: SparkSession, store: ModelStore, batch_id: int) -> int:
    """The model version of a retraining round, the same when the round is replayed."""
    rounds = read_batches(spark, f"{store.root}/rounds", _ROUND_SCHEMA)
    done = rounds.filter(F.col("batch_id") == batch_id).select("version").first()
    if done is not None:
        return int(done[0])
    version = store.next_version()
    write_batch(spark.createDataFrame([(version,)], _ROUND_SCHEMA), f"{store.root}/rounds",
                batch_id)
    return version


def run_retrain_stream(spark: SparkSession, trigger_stream: DataFrame,
                       live_table: Callable[[], DataFrame], store: ModelStore, checkpoint: str,
                       once: bool = True, interval: str = "1 minute"):
    """Retrain after every micro-batch of the trigger stream."""
    def process(_batch: DataFrame, batch_id: int) -> None:
        retrain_once(spark, live_table(), store, version=_round_version(spark, store, batch_id))
    return run_batches(trigger_stream, process, checkpoint, once, interval)
