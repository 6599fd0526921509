"""Streaming jobs over a data folder, each drained to the end and then read back.

Each job streams its input table with the file source, keeps its progress in
a fresh folder under the session's checkpoint root and returns the final
state of what it maintains. Run on a processing-time trigger instead of
draining, the same functions serve live traffic.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import time_span
from clickpulse.plans import common
from clickpulse.plans.ingest import INGEST_CLASSIFIED_SQL, INGEST_CLICKS_SQL, run_ingest
from clickpulse.schemas import ARCHIVE_SCHEMA, EVENT_COLUMNS, RAW_CLICK_SCHEMA
from clickpulse.session import path_exists, require_utc, scratch_dir
from clickpulse.sources import tables
from clickpulse.sources.model_store import ModelStore
from clickpulse.streaming import ingest_stream, rollups_stream
from clickpulse.streaming.feedback import FeedbackLoop
from clickpulse.streaming.hot_table import Dashboard, HotTable
from clickpulse.streaming.retrain import run_retrain_stream
from clickpulse.streaming.runner import read_stream, stream_glob

# When the segments of the bundled snapshot are trained anew.
SNAPSHOT_RETRAINED_AT = datetime(2026, 3, 2, 10, 30, tzinfo=timezone.utc)
# When the model of the bundled snapshot is withdrawn.
SNAPSHOT_CLEARED_AT = datetime(2026, 3, 2, 10, 30, tzinfo=timezone.utc)


def _click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, stream_glob(tables.table_path(data_dir, "click_log")),
                       RAW_CLICK_SCHEMA)


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_stream(spark, stream_glob(tables.table_path(data_dir, "event_archive")),
                       ARCHIVE_SCHEMA)
    return tables.committed_partitions(rows).select(*EVENT_COLUMNS)


def _ingest_config(spark: SparkSession, data_dir: str, root: str,
                   **options) -> ingest_stream.IngestStreamConfig:
    dests = common.dest_dictionary(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    agents = common.agent_dictionary(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return ingest_stream.IngestStreamConfig(
        output=f"{root}/out", dests=dests, agents=agents,
        archive=lambda: tables.read_event_archive(spark, data_dir),
        centre_versions=lambda: tables.read_centre_versions(spark, data_dir), **options)


def _run_ingest(spark: SparkSession, data_dir: str, job: str, **options):
    require_utc(spark)
    root = scratch_dir(spark, job)
    cfg = _ingest_config(spark, data_dir, root, **options)
    try:
        ingest_stream.run_ingest_stream(_click_stream(spark, data_dir), cfg, f"{root}/checkpoint")
    finally:
        cfg.dests.unpersist()
        cfg.agents.unpersist()
    return cfg


def stream_ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clicks ingested as a stream; the events table after the last batch."""
    cfg = _run_ingest(spark, data_dir, "stream-ingest")
    return ingest_stream.read_ingested(spark, cfg.output).select(*EVENT_COLUMNS)


def stream_ingest_replay(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """A drill of recovery: the ingest stream fails in its second batch, half written, and is started again.

    Clicks arrive in ``batches`` batches. Each has a file for every core at
    least, and more where the click log is read in more pieces, so that all
    cores share its work. Returns where each click ended, in the events or in
    the quarantine, as if nothing had happened.
    """
    require_utc(spark)
    root = scratch_dir(spark, "stream-replay")
    clicks = tables.read_click_log(spark, data_dir)
    files = max(spark.sparkContext.defaultParallelism, -(-clicks.rdd.getNumPartitions() // batches))
    clicks.repartition(files * batches).write.parquet(f"{root}/clicks")
    failed: list[int] = []

    def fail_once(batch_id: int) -> None:
        if batch_id == min(1, batches - 1) and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped half way for the recovery drill")

    cfg = _ingest_config(spark, data_dir, root, half_way=fail_once)
    try:
        for _ in range(2):
            stream = read_stream(spark, f"{root}/clicks", RAW_CLICK_SCHEMA, max_files_per_trigger=files)
            try:
                ingest_stream.run_ingest_stream(stream, cfg, f"{root}/checkpoint")
                break
            except StreamingQueryException:
                if not failed or path_exists(spark, f"{root}/checkpoint/commits/{failed[0]}"):
                    raise
    finally:
        cfg.dests.unpersist()
        cfg.agents.unpersist()
    kept = ingest_stream.read_kept(spark, cfg.output).filter("_win").select(
        F.lit("events").alias("output"), "src", F.col("raw_dest").alias("dest"), "method", "ts", "key", "size",
        F.col("raw_referral").alias("referral"), F.col("raw_agent").alias("agent"), "cluster", F.lit(None).cast("string").alias("reason"))
    rejected = ingest_stream.read_quarantine(spark, cfg.output).select(F.lit("quarantine").alias("output"), "*")
    return kept.unionByName(rejected, allowMissingColumns=True)


def closed_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and archive clicks, retrain the segments on all history at half time, and label later clicks with them."""
    return FeedbackLoop(spark, data_dir, scratch_dir(spark, "closed-loop"), SNAPSHOT_RETRAINED_AT).run()


def ingest_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a stream and export every batch; the archive this job wrote."""
    cfg = _run_ingest(spark, data_dir, "ingest-archive", export_buckets=8)
    return ingest_stream.read_exported(spark, cfg.output)


def score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a stream, labelling each click with the model live at its time."""
    cfg = _run_ingest(spark, data_dir, "score-latest", labels="at_time")
    return ingest_stream.read_ingested(spark, cfg.output).select(
        "ts", "key", "src", "model_version", "cluster")


def clear_model(spark: SparkSession, data_dir: str, cleared_at: datetime = SNAPSHOT_CLEARED_AT) -> DataFrame:
    """The segment answer per ingested click when the live model is withdrawn at ``cleared_at``.

    Each click has the model live at its time. After the clearing it has none,
    and the answer -1, until another model is promoted.
    """
    kept = run_ingest(spark, data_dir).accepted
    store = ModelStore(spark, scratch_dir(spark, "clear-model"))
    store.load_versions(tables.read_centre_versions(spark, data_dir))
    store.clear(cleared_at)
    span = time_span(kept) or (0, 0)
    return ingest_stream.label_at_click_time(kept.drop("cluster"), store.versions(), span).select(
        "ts", "key", "src", "model_version", "cluster", F.coalesce("cluster", F.lit(-1)).alias("decision"))


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rollups kept current over the stored events arriving as a stream."""
    require_utc(spark)
    root = scratch_dir(spark, "stream-rollups")
    rollups_stream.run_rollup_stream(_event_stream(spark, data_dir), f"{root}/out",
                                     f"{root}/checkpoint")
    return rollups_stream.read_rollups(spark, f"{root}/out")


def stream_rollups_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rollups with a 10 minute watermark: the windows finalised so far."""
    require_utc(spark)
    root = scratch_dir(spark, "stream-rollups-watermarked")
    rollups_stream.run_watermarked_rollups(_event_stream(spark, data_dir), f"{root}/out",
                                           f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a stream on top of the stored events, expiring and capping the hot table."""
    require_utc(spark)
    root = scratch_dir(spark, "hot-table")
    hot = HotTable(spark, f"{root}/hot", lambda: common.SNAPSHOT_END, 180, 10_000, 1)
    hot.start(common.events(spark, data_dir))
    cfg = _ingest_config(spark, data_dir, root, export_buckets=8, on_batch=[hot.on_batch])
    try:
        ingest_stream.run_ingest_stream(_click_stream(spark, data_dir), cfg, f"{root}/checkpoint")
    finally:
        cfg.dests.unpersist()
        cfg.agents.unpersist()
    return hot.current()


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a stream, keep the rollups current, and serve the three panels."""
    require_utc(spark)
    root = scratch_dir(spark, "live-dashboard")
    dests = common.dest_dictionary(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    board = Dashboard(spark, f"{root}/dashboard", dests, lambda: common.SNAPSHOT_END, 60, 10,
                      ingest_output=f"{root}/out")
    board.start(common.events(spark, data_dir))
    cfg = _ingest_config(spark, data_dir, root, on_batch=[board.on_batch])
    try:
        ingest_stream.run_ingest_stream(_click_stream(spark, data_dir), cfg, f"{root}/checkpoint")
        return _materialise(spark, board.panels(), f"{root}/final-panels")
    finally:
        cfg.dests.unpersist()
        cfg.agents.unpersist()
        dests.unpersist()


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the panels once, so the returned frame no longer depends on the
    session-scoped dictionary cache released when the job ends."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retrain_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain whenever the live table grows; the live model afterwards.

    The live table is a copy of the stored events. Its files arrive together,
    so the model is retrained once.
    """
    require_utc(spark)
    root = scratch_dir(spark, "retrain-live")
    store = ModelStore(spark, f"{root}/models")
    store.load_versions(tables.read_centre_versions(spark, data_dir))
    live = f"{root}/live"
    common.events(spark, data_dir).write.parquet(live)
    trigger = spark.readStream.schema(common.events(spark, data_dir).schema).parquet(live)
    run_retrain_stream(spark, trigger, lambda: spark.read.parquet(live), store,
                       f"{root}/checkpoint")
    return store.live_model()


STREAM_INGEST_CLICKS_SQL = INGEST_CLICKS_SQL

STREAM_INGEST_REPLAY_SQL = INGEST_CLASSIFIED_SQL + """
SELECT CASE WHEN reason IS NULL THEN 'events' ELSE 'quarantine' END AS output,
       c.src, c.dest, c.method, c.ts, c.key, c.size, c.referral, c.agent, l.cluster, reason
FROM classified c LEFT JOIN labelled l ON reason IS NULL AND l.ts = c.ts AND l.key = c.key AND l.src = c.src
"""

_SQ = "CAST(CAST(p.{c} AS BIGINT) - m.{c} AS DOUBLE)"
_SCORE = " + ".join(f"{_SQ.format(c=c)} * {_SQ.format(c=c)}"
                    for c in ("src", "dest", "referral", "agent"))

SCORE_WITH_LATEST_MODEL_SQL = INGEST_CLASSIFIED_SQL + f""",
promos AS (
  SELECT version, min(promoted_at) AS promoted_at FROM centre_versions
  WHERE promoted_at IS NOT NULL GROUP BY version
),
picked AS (
  SELECT k.*, (SELECT p.version FROM promos p WHERE p.promoted_at <= k.ts
               ORDER BY p.promoted_at DESC, p.version DESC LIMIT 1) AS model_version
  FROM kept k
),
scored_at AS (
  SELECT p.ts, p.key, p.src, p.model_version, m.id AS centre,
         row_number() OVER (PARTITION BY p.ts, p.key, p.src ORDER BY {_SCORE}, m.id) AS pick2
  FROM picked p LEFT JOIN centre_versions m ON m.version = p.model_version
)
SELECT ts, key, src, model_version, CAST(centre AS INTEGER) AS cluster
FROM scored_at WHERE pick2 = 1
"""

CLEAR_MODEL_SQL = f"""
WITH scored AS ({SCORE_WITH_LATEST_MODEL_SQL}),
cleared AS (
  SELECT s.ts, s.key, s.src, s.model_version, s.cluster,
         s.ts >= TIMESTAMPTZ '2026-03-02 10:30:00+00' AND
         (SELECT min(promoted_at) FROM centre_versions v WHERE v.version = s.model_version)
           <= TIMESTAMPTZ '2026-03-02 10:30:00+00' AS gone
  FROM scored s
)
SELECT ts, key, src, CASE WHEN gone THEN NULL ELSE model_version END AS model_version,
       CASE WHEN gone THEN NULL ELSE cluster END AS cluster,
       CAST(CASE WHEN gone THEN -1 ELSE COALESCE(cluster, -1) END AS INTEGER) AS decision
FROM cleared
"""

STREAM_ROLLUPS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL})
SELECT 'events_sessions' AS rollup, CAST(NULL AS TIMESTAMPTZ) AS second_ts, src, dest,
       CAST(NULL AS INTEGER) AS cluster, count(*) AS counts, max(ts) AS last_ts
FROM events GROUP BY src, dest
UNION ALL
SELECT 'events_by_second', date_trunc('second', ts), src, NULL, NULL, count(*), NULL
FROM events GROUP BY 2, 3
UNION ALL
SELECT 'dests_by_second', date_trunc('second', ts), NULL, dest, NULL, count(*), NULL
FROM events GROUP BY 2, 4
UNION ALL
SELECT 'events_by_cluster', date_trunc('second', ts), NULL, NULL, cluster, count(*), NULL
FROM events WHERE cluster IS NOT NULL GROUP BY 2, 5
"""

STREAM_HOT_TABLE_SQL = INGEST_CLASSIFIED_SQL + f""",
stored AS ({common.STORED_EVENTS_SQL}),
pool AS (SELECT * FROM stored UNION ALL SELECT * FROM labelled)
SELECT * FROM pool WHERE ts >= TIMESTAMPTZ '2026-03-02 10:57:00+00'
ORDER BY ts DESC, key DESC, src DESC, dest DESC, method DESC, size DESC, referral DESC,
         agent DESC, cluster DESC NULLS LAST
LIMIT 10000
"""

_DOTTED = " || '.' || ".join(
    f"CAST(((CAST(src AS BIGINT) + CASE WHEN src < 0 THEN 4294967296 ELSE 0 END) >> {s}) & 255 AS VARCHAR)"
    for s in (24, 16, 8, 0))

LIVE_DASHBOARD_SQL = INGEST_CLASSIFIED_SQL + f""",
stored AS ({common.STORED_EVENTS_SQL}),
pool AS (SELECT * FROM stored UNION ALL SELECT * FROM labelled),
win AS (SELECT * FROM pool WHERE date_trunc('second', ts) >= TIMESTAMPTZ '2026-03-02 10:59:00+00'),
users AS (
  SELECT src, count(*) AS counts FROM win GROUP BY src ORDER BY counts DESC, src LIMIT 10
),
urls AS (
  SELECT d.url, count(*) AS counts FROM win JOIN dests d ON win.dest = d.id
  GROUP BY d.url ORDER BY counts DESC, d.url LIMIT 10
),
clusters AS (SELECT cluster, count(*) AS counts FROM win WHERE cluster IS NOT NULL GROUP BY cluster)
SELECT 'top_users' AS panel, CAST(row_number() OVER (ORDER BY counts DESC, src) AS INTEGER) AS rank,
       {_DOTTED} AS label, counts FROM users
UNION ALL
SELECT 'top_dests', CAST(row_number() OVER (ORDER BY counts DESC, url) AS INTEGER), url, counts
FROM urls
UNION ALL
SELECT 'clusters', CAST(row_number() OVER (ORDER BY cluster) AS INTEGER),
       CAST(cluster AS VARCHAR), counts FROM clusters
"""
