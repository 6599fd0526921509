"""Spark session settings and the shared scratch area of the jobs.

All jobs compute in UTC: second buckets, calendar days and the exported text
form of timestamps are defined in UTC.

Jobs that need to cut lineage or keep streaming progress write under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; it is read from the session and only filled in with a local
folder when the session runs in local mode and has none.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

UTC = "UTC"
#: Rows that a task takes from a shuffle in ``shuffled_in_parts``, at most on average.
ROWS_A_TASK = 500_000


def build_session(app_name: str = "clickpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job's semantics assume."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Work started inside runs with these session settings; those given before hold again after it."""
    given = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in given.items():
            spark.conf.set(name, value)


@contextmanager
def shuffled_in_parts(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles started inside have a partition for every ``ROWS_A_TASK`` of ``rows``, so the memory of a task does not grow with the table.

    Adaptive execution would join partitions by their compressed size, and
    sorted keys compress to a few bytes each: millions of them fit in one.
    """
    with settings(spark, {"spark.sql.shuffle.partitions": str(max(1, -(-rows // ROWS_A_TASK))), "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh local folder, so tests and laptops work unconfigured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the "
            "executors and the driver can all reach"
        )
    root = tempfile.mkdtemp(prefix="clickpulse-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any storage Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/clickpulse/{job}-{uuid.uuid4().hex}"
