"""Segment model: live centres, nearest-centre labels and model publication.

A model is a handful of centres (k = 20 by default). Labelling compares every
event with every centre, whole columns at a time, so it needs no join and no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import (
    closest,
    coordinates,
    nearest_centre,
    round_half_up,
)
from clickpulse.schemas import FEATURE_COLUMNS, MODEL_COLUMNS

Centre = tuple[int, int, int, int, int]


def current_model(centre_versions: DataFrame) -> DataFrame:
    """All centres of the newest promoted version.

    A version counts as promoted once it has a promotion time; versions never
    promoted never go live, even when newer.
    """
    promoted = centre_versions.filter(F.col("promoted_at").isNotNull())
    live = promoted.select(F.max("version")).scalar()
    return centre_versions.filter(F.col("version") == live).select(*MODEL_COLUMNS)


def collect_centres(model: DataFrame) -> list[Centre]:
    """The model's centres as ``(id, src, dest, referral, agent)`` tuples, by id."""
    return sorted(tuple(map(int, row)) for row in model.filter("id is not null").select("id", *FEATURE_COLUMNS).collect())


def label_events(events: DataFrame, centres: Sequence[Centre], name: str = "cluster",
                 features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add the id of each event's nearest centre (NULL when there are none)."""
    return events.withColumn(name, nearest_centre(centres, features))


def assign_cluster(events: DataFrame, model: DataFrame) -> DataFrame:
    """Label every event with the live model, ignoring any stored label."""
    labelled = label_events(events.drop("cluster"), collect_centres(model))
    return labelled.select("ts", "key", "src", "dest", "referral", "agent", "cluster")


def segment_sizes(events: DataFrame, model: DataFrame) -> DataFrame:
    """Events per live centre, 0 for centres no event is nearest to.

    Events are counted per label first, so the join with the model sees at
    most one row per centre.
    """
    centres = collect_centres(model)
    sizes = (label_events(events.select(*FEATURE_COLUMNS), centres)
             .groupBy("cluster").agg(F.count(F.lit(1)).alias("events")))
    ids = model.select(F.col("id").alias("cluster")).distinct()
    return (ids.join(sizes, "cluster", "left")
            .select("cluster", F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def round_centres(centres: DataFrame, coords: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Round fractional coordinates to whole ids, halves toward positive infinity."""
    rounded = [round_half_up(c).alias(c) for c in coords]
    keep = [c for c in centres.columns if c not in coords]
    return centres.select(*keep, *rounded)


def check_model(rows: DataFrame) -> dict:
    """Validity of a staged model: at least one row, no null coordinate, unique ids."""
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in ["id", *FEATURE_COLUMNS])
    summary = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.coalesce(F.sum(nulls), F.lit(0)).alias("nulls"),
    ).first()
    valid = summary["rows"] > 0 and summary["nulls"] == 0 and summary["ids"] == summary["rows"]
    return {"rows": summary["rows"], "ids": summary["ids"], "nulls": summary["nulls"],
            "valid": bool(valid)}


def number_centres(centres: DataFrame) -> DataFrame:
    """Dense ids from 0 in coordinate order, so equal models get equal ids.

    The input is a trained model (k rows), so the unpartitioned window is over
    k rows.
    """
    order = [F.asc(c) for c in FEATURE_COLUMNS]
    return centres.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("id"),
        *FEATURE_COLUMNS)


def segment_migration(events: DataFrame, centre_versions: DataFrame) -> DataFrame:
    """Events per pair of segments: by the last promoted model but one, and by the last.

    Segment ids change their meaning with each model; this shows where the
    events of each old segment went. Without two promoted models there are no rows.
    """
    promoted = centre_versions.filter(F.col("promoted_at").isNotNull()).select("version").distinct()
    last = [row["version"] for row in promoted.orderBy(F.desc("version")).limit(2).collect()]
    labelled = events if len(last) == 2 else events.limit(0)
    for name, version in zip(("to_cluster", "from_cluster"), last + [None] * (2 - len(last)), strict=True):
        labelled = label_events(labelled, collect_centres(centre_versions.filter(F.col("version") == F.lit(version))), name)
    return labelled.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("events"))


def evaluate_models(events: DataFrame, centre_versions: DataFrame) -> DataFrame:
    """How well each model version fits the events: ``version``, ``centres``, ``used`` and ``cost``.

    ``centres`` and ``used`` count the ids of the version, and those that some
    event is nearest to; ``cost`` is the sum of the least scores. Each event is
    read once and compared with the centres of every version. A task adds up
    what it finds and sends one row for each centre in use.
    """
    rows = sorted(map(tuple, centre_versions.filter("id is not null").select("version", "id", *FEATURE_COLUMNS).distinct().collect()))
    known = centre_versions.groupBy("version").agg(F.count_distinct("id").alias("centres"))
    if not rows:
        return known.select("version", "centres", F.lit(0).cast("long").alias("used"), F.lit(0.0).alias("cost"))
    version, ids, *places = (np.array(x, kind) for x, kind in zip(zip(*rows), (np.int64, np.int32, *[np.float64] * len(FEATURE_COLUMNS)), strict=True))
    firsts = np.flatnonzero(np.diff(version, prepend=version[0] - 1)).tolist()
    lasts = [*(i - 1 for i in firsts[1:]), len(rows) - 1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, events = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
        for batch in batches:
            points = coordinates(batch.columns)
            for first, last in zip(firsts, lasts, strict=True):
                least, which = closest(points, places, first, last)
                cost += np.bincount(which, np.where(np.isfinite(least), least, 0), len(ids))
                events += np.bincount(which, minlength=len(ids))
        used = events > 0
        yield pa.RecordBatch.from_pydict({"version": version[used], "id": ids[used], "cost": cost[used]})

    found = events.select(*FEATURE_COLUMNS).mapInArrow(add_up, "version long, id int, cost double")
    fits = found.groupBy("version").agg(F.count_distinct("id").alias("used"), F.sum("cost").alias("cost"))
    return known.join(fits, "version", "left").select(
        "version", "centres", F.coalesce("used", F.lit(0)).alias("used"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
