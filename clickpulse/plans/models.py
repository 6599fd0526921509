"""Segment model jobs: the live model, labels, sizes, training and publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import segments, training
from clickpulse.plans import common
from clickpulse.session import require_utc, scratch_dir
from clickpulse.sources import archive as archive_io
from clickpulse.sources import tables
from clickpulse.sources.model_store import ModelStore


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the newest promoted model version."""
    return common.live_model(spark, data_dir)


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event labelled with the live model."""
    return segments.assign_cluster(common.events(spark, data_dir), common.live_model(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per live centre, 0 for empty centres."""
    return segments.segment_sizes(common.events(spark, data_dir), common.live_model(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the events of each segment went when the live model replaced the one before."""
    return segments.segment_migration(common.events(spark, data_dir), tables.read_centre_versions(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the centres of every model version fit the stored events, and how many are in use."""
    return segments.evaluate_models(common.events(spark, data_dir), tables.read_centre_versions(spark, data_dir))


def _store_from(spark: SparkSession, data_dir: str, job: str) -> ModelStore:
    require_utc(spark)
    store = ModelStore(spark, scratch_dir(spark, job))
    store.load_versions(tables.read_centre_versions(spark, data_dir))
    return store


def publish_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the newest staged model if valid; the model live afterwards."""
    store = _store_from(spark, data_dir, "publish-staged")
    store.publish_staged()
    return store.live_model()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the harvested archive rows."""
    rows = archive_io.harvest_features(common.archive(spark, data_dir))
    return training.assemble_features(rows)


def train_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means with k = 20 and at most 20 iterations over all harvested features."""
    rows = archive_io.harvest_features(common.archive(spark, data_dir))
    return training.train_segments(spark, rows)


def refresh_model(spark: SparkSession, data_dir: str, history: str = "all") -> DataFrame:
    """Harvest new generations, train on the history, stage, check and promote.

    ``history='all'`` trains on every harvested generation; ``'latest'`` on
    the generations this run harvested. Returns the live model afterwards.
    """
    store = _store_from(spark, data_dir, "refresh-model")
    features_root = f"{store.root}/features"
    new_gens = archive_io.harvest(spark, common.archive(spark, data_dir), features_root)
    features = archive_io.read_features(spark, features_root)
    if features is not None and history == "latest":
        features = features.filter(F.col("gen_dir").isin(new_gens))
    if features is not None and not features.isEmpty():
        store.stage(training.train_segments(spark, features))
        store.publish_staged()
    return store.live_model()


CURRENT_MODEL_SQL = """
SELECT version, id, src, dest, referral, agent FROM centre_versions
WHERE version = (SELECT max(version) FROM centre_versions WHERE promoted_at IS NOT NULL)
"""

_SQ = "CAST(CAST(e.{c} AS BIGINT) - m.{c} AS DOUBLE)"
_SCORE = " + ".join(f"{_SQ.format(c=c)} * {_SQ.format(c=c)}"
                    for c in ("src", "dest", "referral", "agent"))

_LABELLED = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
model AS ({CURRENT_MODEL_SQL}),
numbered AS (SELECT *, row_number() OVER () AS event_no FROM events),
scored AS (
  SELECT e.*, m.id AS centre,
         row_number() OVER (PARTITION BY e.event_no ORDER BY {_SCORE}, m.id) AS pick
  FROM numbered e LEFT JOIN model m ON TRUE
)
"""

ASSIGN_CLUSTER_SQL = _LABELLED + """
SELECT ts, key, src, dest, referral, agent, CAST(centre AS INTEGER) AS cluster
FROM scored WHERE pick = 1
"""

SEGMENT_SIZES_SQL = _LABELLED + """,
sizes AS (SELECT centre, count(*) AS n FROM scored WHERE pick = 1 GROUP BY centre)
SELECT CAST(m.id AS INTEGER) AS cluster, CAST(COALESCE(s.n, 0) AS BIGINT) AS events
FROM (SELECT DISTINCT id FROM model) m LEFT JOIN sizes s ON s.centre = m.id
"""

PUBLISH_STAGED_SQL = """
WITH promoted AS (SELECT max(version) AS v FROM centre_versions WHERE promoted_at IS NOT NULL),
candidate AS (
  SELECT max(version) AS v FROM centre_versions
  WHERE version NOT IN (SELECT version FROM centre_versions WHERE promoted_at IS NOT NULL)
    AND version > COALESCE((SELECT v FROM promoted), -9223372036854775808)
),
cand_rows AS (SELECT * FROM centre_versions WHERE version = (SELECT v FROM candidate)),
valid AS (
  SELECT count(*) > 0
     AND count(*) = count(DISTINCT id)
     AND sum(CASE WHEN id IS NULL OR src IS NULL OR dest IS NULL OR referral IS NULL
                       OR agent IS NULL THEN 1 ELSE 0 END) = 0 AS ok
  FROM cand_rows
),
live AS (
  SELECT CASE WHEN (SELECT ok FROM valid) THEN (SELECT v FROM candidate)
              ELSE (SELECT v FROM promoted) END AS v
)
SELECT version, id, src, dest, referral, agent FROM centre_versions
WHERE version = (SELECT v FROM live)
"""

ASSEMBLE_FEATURES_SQL = """
SELECT src, dest, referral, agent,
       [CAST(src AS DOUBLE), CAST(dest AS DOUBLE), CAST(referral AS DOUBLE),
        CAST(agent AS DOUBLE)] AS features
FROM event_archive WHERE regexp_matches(part_dir, '^[0-9]')
"""

SEGMENT_MIGRATION_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
numbered AS (SELECT *, row_number() OVER () AS event_no FROM events),
last_two AS (SELECT DISTINCT version FROM centre_versions WHERE promoted_at IS NOT NULL ORDER BY version DESC LIMIT 2),
scored AS MATERIALIZED (
  SELECT e.event_no, m.version, m.id, row_number() OVER (PARTITION BY e.event_no, m.version ORDER BY {_SCORE}, m.id) AS pick
  FROM numbered e, centre_versions m WHERE m.version IN (SELECT version FROM last_two)
)
SELECT CAST(f.id AS INTEGER) AS from_cluster, CAST(t.id AS INTEGER) AS to_cluster, count(*) AS events
FROM scored f JOIN scored t ON f.event_no = t.event_no AND f.version < t.version
WHERE f.pick = 1 AND t.pick = 1 GROUP BY 1, 2
"""

EVALUATE_MODELS_SQL = f"""
WITH events AS ({common.STORED_EVENTS_SQL}),
numbered AS (SELECT *, row_number() OVER () AS event_no FROM events),
scored AS (
  SELECT m.version, m.id, {_SCORE} AS score, row_number() OVER (PARTITION BY m.version, e.event_no ORDER BY {_SCORE}, m.id) AS pick
  FROM numbered e, centre_versions m
),
fits AS (SELECT version, count(DISTINCT id) AS used, sum(score) AS cost FROM scored WHERE pick = 1 GROUP BY version),
known AS (SELECT version, count(DISTINCT id) AS centres FROM centre_versions GROUP BY version)
SELECT version, centres, COALESCE(used, 0) AS used, COALESCE(cost, 0.0) AS cost FROM known LEFT JOIN fits USING (version)
"""
