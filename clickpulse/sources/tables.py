"""Reading the store's tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Readers declare the schema, so Spark neither infers types nor reads a footer
per file to do so, and select only the columns a job needs so the scan prunes
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schemas import (
    ARCHIVE_SCHEMA,
    CENTRE_VERSION_SCHEMA,
    COUNTER_SAMPLE_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LINE_FILE_SCHEMA,
    RAW_CLICK_COLUMNS,
    RAW_CLICK_SCHEMA,
    UNKNOWN_TEXT,
)
from clickpulse.session import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clicks with the declared eight-column schema."""
    return read_table(spark, data_dir, "click_log", RAW_CLICK_SCHEMA)


def read_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export archive as a table, directory names as ``gen_dir`` and ``part_dir``.

    Other writers add files at any time. Events kept in memory from an earlier
    read (``register_events``) are read anew after this.
    """
    spark.catalog.refreshByPath(table_path(data_dir, "event_archive"))
    return read_table(spark, data_dir, "event_archive", ARCHIVE_SCHEMA)


def read_dest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dest_lines", LINE_FILE_SCHEMA)


def read_agent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_lines", LINE_FILE_SCHEMA)


def read_centre_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centre_versions", CENTRE_VERSION_SCHEMA)


def read_counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples", COUNTER_SAMPLE_SCHEMA)


def read_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_lines",
                      T.StructType([T.StructField("value", T.StringType())]))


def read_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges", T.StructType(
        [T.StructField("first", T.StringType()), T.StructField("last", T.StringType())]))


def committed_partitions(archive: DataFrame) -> DataFrame:
    """Archive rows under partition directories whose name starts with a digit.

    Exporters write into temporary directories (``_temporary``, ``tmp``...) and
    only then move files under the numbered partition directory, so only
    numbered directories hold committed rows. ``'0' <= part_dir < ':'`` is the
    same test as "first character is 0-9" (':' follows '9'), written as a range
    so the scan can push it down and prune directory partitions.
    """
    part = F.col("part_dir")
    return archive.filter((part >= F.lit("0")) & (part < F.lit(":")))


def stored_events(archive: DataFrame) -> DataFrame:
    """The stored events: committed archive rows, each distinct row once.

    A generation exported twice repeats rows exactly; the directory names are
    not part of the event, so distinctness is judged on the nine event columns.
    """
    return committed_partitions(archive).select(*EVENT_COLUMNS).dropDuplicates()


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_events(read_event_archive(spark, data_dir))


def identified(rows: DataFrame) -> DataFrame:
    """Rows just read from files, with a ``_row_id`` that stays theirs however often they are read."""
    return rows.withColumn("_row_id", F.struct("_metadata.file_path", "_metadata.row_index"))


def read_events_table(spark: SparkSession, path: str, without_run: str | None = None) -> DataFrame:
    """The events that ``store_events`` stored at ``path``, those of one run left out if named."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    rows = spark.read.schema(T.StructType([*EVENT_SCHEMA.fields, T.StructField("run", T.StringType())])).parquet(path)
    return (rows.filter(F.col("run") != without_run) if without_run else rows).select(*EVENT_COLUMNS)


def store_events(events: DataFrame, path: str, run: str) -> None:
    """Add the checked events of a run to the events table at ``path``, or replace them when the run is repeated.

    Day folders let time-bounded reads (windows, expiry, key checks for a
    batch) skip whole days; rows are sorted by time inside each file so row
    group statistics prune further.
    """
    (events.select(*EVENT_COLUMNS)
     .withColumn("day", F.to_date("ts"))
     .sortWithinPartitions("day", "ts")
     .write.mode("overwrite").partitionBy("day").parquet(f"{path}/run={run}"))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected clicks of all ingest runs at ``output``, with ``reason`` and ``run``.

    A retry takes over the clicks with unknown texts from the runs before it,
    and those that fail again are in its own rows.
    """
    rows = spark.read.schema(T.StructType([*RAW_CLICK_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("run", T.StringType())])).parquet(f"{output}/quarantine")
    if not path_exists(spark, f"{output}/retries"):
        return rows
    taken = spark.read.schema("run string").parquet(f"{output}/retries").select("run").distinct().withColumn("taken", F.lit(True))
    return (rows.join(taken, "run", "left").filter(F.col("taken").isNull() | ~F.col("reason").isin(UNKNOWN_TEXT))
            .select(*RAW_CLICK_COLUMNS, "reason", "run"))
