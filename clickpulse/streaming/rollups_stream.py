"""Keeping the four rollups current while events arrive as a stream.

Two designs, for two needs:

``run_rollup_stream`` counts every event exactly once, late ones included, in
its own second. Each micro-batch drops the events already seen (read back
only over the batch's time span) and writes the rollup counts of the new
events as a delta per batch id. A rollup is the sum of its deltas, so state
lives in files, not in executor memory, and a replayed batch rewrites its own
delta instead of adding it again.

``watermarked_rollups`` is Spark's own stateful aggregation: one-second
tumbling windows with an event-time watermark. State stays bounded and old
windows are finalised, at the price of dropping rows that arrive later than
the watermark allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.columns import in_span, time_span
from clickpulse.operators import rollups
from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from clickpulse.streaming.runner import read_batches, run_batches, write_batch

ROLLUP_SCHEMA = T.StructType([
    T.StructField("rollup", T.StringType()),
    T.StructField("second_ts", T.TimestampType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("dest", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("counts", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
])
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]
ROLLUP_KEY = ["rollup", "second_ts", "src", "dest", "cluster"]


def _long_form(df: DataFrame, name: str, counts: str, **cols: Column) -> DataFrame:
    exprs = {c: F.lit(None).cast(ROLLUP_SCHEMA[c].dataType) for c in ROLLUP_COLUMNS}
    exprs.update(cols)
    exprs["rollup"] = F.lit(name)
    exprs["counts"] = F.col(counts).cast("long")
    return df.select(*[exprs[c].alias(c) for c in ROLLUP_COLUMNS])


def rollup_rows(events: DataFrame) -> DataFrame:
    """The four rollups of ``events`` in one long table."""
    sessions = rollups.events_sessions(events)
    return reduce(DataFrame.unionByName, [
        _long_form(sessions, "events_sessions", "counts", src=F.col("src"), dest=F.col("dest"),
                   last_ts=F.col("last_ts")),
        _long_form(rollups.events_by_second(events), "events_by_second", "count_values",
                   second_ts=F.col("second_ts"), src=F.col("src")),
        _long_form(rollups.dests_by_second(events), "dests_by_second", "count_values",
                   second_ts=F.col("second_ts"), dest=F.col("dest")),
        _long_form(rollups.events_by_cluster(events), "events_by_cluster", "count_values",
                   second_ts=F.col("second_ts"), cluster=F.col("cluster")),
    ])


def _same_event(left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in EVENT_COLUMNS])


def _process(output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_COLUMNS).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            span = time_span(rows)
            seen = read_batches(batch.sparkSession, f"{output}/events", EVENT_SCHEMA)
            if span:
                seen = seen.filter((F.col("batch_id") != batch_id) & in_span(span))
            seen = seen.select(*EVENT_COLUMNS)
            new = rows.join(seen, _same_event(rows, seen), "left_anti")
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
            write_batch(new, f"{output}/events", batch_id)
            write_batch(rollup_rows(new), f"{output}/deltas", batch_id)
            new.unpersist()
        finally:
            rows.unpersist()
    return process


def run_rollup_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = True,
                      interval: str = "1 second"):
    return run_batches(stream, _process(output), checkpoint, once, interval)


def read_rollups(spark: SparkSession, output: str) -> DataFrame:
    """Current content of the four rollups in long form."""
    deltas = read_batches(spark, f"{output}/deltas", ROLLUP_SCHEMA)
    return (deltas.groupBy(*ROLLUP_KEY)
            .agg(F.sum("counts").cast("long").alias("counts"), F.max("last_ts").alias("last_ts"))
            .select(*ROLLUP_COLUMNS))


def watermarked_rollups(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-second rollups with bounded state; rows later than ``delay`` are dropped.

    Repeated deliveries inside the watermark count once. The three per-second
    rollups share one aggregation: each event fans out to one row per rollup.
    """
    events = stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(EVENT_COLUMNS)
    fan = F.explode(F.array(
        F.struct(F.lit("events_by_second").alias("rollup"), F.col("src").alias("src"),
                 F.lit(None).cast("int").alias("dest"), F.lit(None).cast("int").alias("cluster")),
        F.struct(F.lit("dests_by_second").alias("rollup"), F.lit(None).cast("int").alias("src"),
                 F.col("dest").alias("dest"), F.lit(None).cast("int").alias("cluster")),
        F.struct(F.lit("events_by_cluster").alias("rollup"), F.lit(None).cast("int").alias("src"),
                 F.lit(None).cast("int").alias("dest"), F.col("cluster").alias("cluster")),
    ))
    rows = (events.select("ts", fan.alias("r")).select("ts", "r.*")
            .filter((F.col("rollup") != "events_by_cluster") | F.col("cluster").isNotNull()))
    counted = rows.groupBy(F.window("ts", "1 second"), "rollup", "src", "dest", "cluster").count()
    return counted.select("rollup", F.col("window.start").alias("second_ts"), "src", "dest",
                          "cluster", F.col("count").alias("counts"))


def run_watermarked_rollups(stream: DataFrame, output: str, checkpoint: str,
                            delay: str = "10 minutes", once: bool = True):
    """Append finalised windows to a Parquet table at ``output``."""
    writer = (watermarked_rollups(stream, delay).writeStream.outputMode("append")
              .format("parquet").option("path", output).option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query
