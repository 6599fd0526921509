"""Batch ingest of raw clicks.

Each click's URL, referral and agent strings are replaced by dictionary ids
through three lookups (broadcast when the dictionaries are small), the row is checked against the stored
column limits and the stored keys, one row is kept per key, and the kept rows
get the id of their nearest segment centre.

Every raw click ends in exactly one of two outputs: the accepted events, or
the quarantine with the first reason that applies, in this order:

``null_field``        dest, method, ts, referral or agent is NULL
``method_too_long``   method longer than three characters
``unknown_dest``      dest is not a URL dictionary entry (exact text)
``unknown_referral``  referral is not a URL dictionary entry ('' is valid)
``unknown_agent``     agent is not an agent dictionary entry
``stored_key``        (ts, key, src) is already in the archive; stored rows win
``duplicate_key``     valid, but another click with the same key was kept

Among valid clicks sharing a key, the one smallest by (dest id, method, size,
referral id, agent id) is kept; a batch has no arrival order to go by.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import decision, in_span, nearest_centre, time_span
from clickpulse.operators.constraints import validate_rows
from clickpulse.operators.segments import Centre
from clickpulse.schemas import (
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_TIEBREAK,
    METHOD_MAX_CHARS,
    RAW_CLICK_COLUMNS,
)
from clickpulse.session import scratch_dir

REJECT_REASONS = [
    "null_field", "method_too_long", "unknown_dest", "unknown_referral",
    "unknown_agent", "stored_key", "duplicate_key",
]


def encode_clicks(raw: DataFrame, dests: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``dest_id``, ``referral_id`` and ``agent_id`` by exact dictionary lookup.

    Left joins keep every click; a NULL id means the string has no entry
    (NULL strings never match). The URL dictionary is joined twice, once for
    the destination and once for the referral.

    The dictionaries are not hinted: Spark broadcasts a side whose estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (dictionaries from
    line files are far below it) and plans a shuffled join otherwise, and
    adaptive execution checks again with the measured size. That keeps the
    size check without an extra job per dictionary.
    """
    urls, names = dests, agents
    by_dest = urls.select(F.col("url").alias("_dest_url"), F.col("id").alias("dest_id"))
    by_ref = urls.select(F.col("url").alias("_ref_url"), F.col("id").alias("referral_id"))
    by_agent = names.select(F.col("name").alias("_agent_name"), F.col("id").alias("agent_id"))
    return (raw
            .join(by_dest, F.col("dest") == F.col("_dest_url"), "left")
            .join(by_ref, F.col("referral") == F.col("_ref_url"), "left")
            .join(by_agent, F.col("agent") == F.col("_agent_name"), "left")
            .drop("_dest_url", "_ref_url", "_agent_name"))


def _field_reason() -> Column:
    nulls = (F.col("dest").isNull() | F.col("method").isNull() | F.col("ts").isNull()
             | F.col("referral").isNull() | F.col("agent").isNull())
    return (F.when(nulls, F.lit("null_field"))
            .when(F.char_length("method") > METHOD_MAX_CHARS, F.lit("method_too_long"))
            .when(F.col("dest_id").isNull(), F.lit("unknown_dest"))
            .when(F.col("referral_id").isNull(), F.lit("unknown_referral"))
            .when(F.col("agent_id").isNull(), F.lit("unknown_agent")))


def stored_keys(archive: DataFrame, clicks: DataFrame | None = None) -> DataFrame:
    """``(ts, key, src)`` of the archive, as often as it is there.

    Every exported copy counts, committed or still in a temporary directory,
    so a click is never stored twice. A key cannot match outside the hours of
    ``clicks``, since it includes the time. The scan skips what lies beyond
    their first and last time; late and future-dated clicks stretch that span,
    so the rows in it are then narrowed down to the hours themselves.
    """
    keys = archive.select(*EVENT_KEY)
    if clicks is not None:
        span = time_span(clicks)
        if span is None:
            return keys.limit(0)
        hours = clicks.select(F.date_trunc("hour", "ts").alias("_hour")).distinct()
        keys = (keys.filter(in_span(span)).withColumn("_hour", F.date_trunc("hour", "ts"))
                .join(hours, "_hour", "left_semi").drop("_hour"))
    return keys


def contested_keys(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of valid clicks that another click or a stored event has too: ``_stored``, and the row id of the click to keep.

    The click to keep is the smallest by (dest id, method, size, referral id,
    agent id, row id). It is a minimum, reduced inside every task before the
    shuffle, so a click re-sent a great many times never lands whole in one task.
    """
    click = F.struct("dest_id", "method", "size", "referral_id", "agent_id", "_row_id").alias("_click")
    rows = valid.select(*EVENT_KEY, click).unionByName(stored.select(*EVENT_KEY), allowMissingColumns=True)
    found = rows.groupBy(*EVENT_KEY).agg(F.min("_click").alias("_first"), F.count("_click").alias("_n"),
                                         (F.count(F.lit(1)) > F.count("_click")).alias("_stored"))
    return (found.filter((F.col("_n") > 1) | (F.col("_n") > 0) & F.col("_stored"))
            .select(*EVENT_KEY, "_stored", F.col("_first._row_id").alias("_kept_id")))


def classify_clicks(raw: DataFrame, dests: DataFrame, agents: DataFrame,
                    stored: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Encode, check and label clicks; one output row per input row.

    Columns: the eight raw columns, the three ids, ``reason`` (NULL for a
    kept click) and ``cluster`` (set for kept clicks only). ``stored`` has the
    keys of stored events.

    Few keys are contested, so those are found first, in a table of their own
    whose size is then known. The clicks themselves are only looked up there:
    they are read twice but not shuffled while that table is small. Both reads
    must give a click the same ``_row_id`` (``sources.tables.identified``);
    without that column, ``raw`` must always read its rows in the same order
    and the same splits.
    """
    numbered = raw.select(*RAW_CLICK_COLUMNS, "_row_id") if "_row_id" in raw.columns else (
        raw.select(*RAW_CLICK_COLUMNS).withColumn("_row_id", F.monotonically_increasing_id()))
    checked = encode_clicks(numbered, dests, agents).withColumn("_field_reason", _field_reason())
    path = scratch_dir(raw.sparkSession, "contested-keys")
    contested_keys(checked.filter(F.col("_field_reason").isNull()), stored).write.parquet(path)
    joined = checked.join(raw.sparkSession.read.parquet(path), EVENT_KEY, "left")
    reason = F.coalesce(F.col("_field_reason"), F.when(F.col("_stored"), F.lit("stored_key")),
                        F.when(F.col("_kept_id") != F.col("_row_id"), F.lit("duplicate_key")))
    result = joined.withColumn("reason", reason)
    label = F.when(F.col("reason").isNull(),
                   nearest_centre(centres, ["src", "dest_id", "referral_id", "agent_id"]))
    return result.select(*RAW_CLICK_COLUMNS, "dest_id", "referral_id", "agent_id",
                         "reason", label.alias("cluster"))


def accepted_events(classified: DataFrame) -> DataFrame:
    """The kept clicks as stored events, strings replaced by ids."""
    return (classified.filter(F.col("reason").isNull())
            .select("src", F.col("dest_id").alias("dest"), "method", "ts", "key", "size",
                    F.col("referral_id").alias("referral"), F.col("agent_id").alias("agent"),
                    "cluster")
            .select(*EVENT_COLUMNS))


def rejected_clicks(classified: DataFrame) -> DataFrame:
    """Every click not stored: the eight raw columns and the first reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*RAW_CLICK_COLUMNS, "reason")


def ingest_decisions(accepted: DataFrame) -> DataFrame:
    """The answer per stored click: its segment id, or -1 when no centre exists."""
    return accepted.select("ts", "key", "src", decision("cluster").alias("decision"))


def reject_summary(rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected clicks per reason and their share of all raw clicks."""
    total = raw.select(F.count(F.lit(1))).scalar()
    return (rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
            .select("reason", "rejected",
                    (F.col("rejected").cast("double") / total.cast("double")).alias("share")))


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame


def ingest_clicks(raw: DataFrame, dests: DataFrame, agents: DataFrame,
                  archive: DataFrame, centres: Sequence[Centre]) -> IngestResult:
    """Both outputs of one ingest run over a batch of raw clicks."""
    classified = classify_clicks(raw, dests, agents, stored_keys(archive, raw), centres)
    return IngestResult(accepted_events(classified), rejected_clicks(classified))


def append_encoded_events(candidates: DataFrame, archive: DataFrame) -> DataFrame:
    """Already-encoded rows to append, enforcing the stored key only.

    ``candidates`` are parsed export rows. Rows whose method breaks the
    column limit are dropped; of the rest one row per key is kept, the
    smallest by (dest, method, size, referral, agent, cluster) with null
    cluster first, so exact repeats collapse to one; keys already archived
    then lose to the stored row. Labels are kept as given.

    Candidates and stored keys meet in one aggregation, reduced inside every
    task before the shuffle, so a key repeated a great many times never lands
    whole in one task.
    """
    fitting, _ = validate_rows(candidates, not_null=[], max_chars={"method": METHOD_MAX_CHARS})
    rows = fitting.select(*EVENT_KEY, F.struct(*EVENT_TIEBREAK).alias("_row")).unionByName(
        stored_keys(archive, fitting), allowMissingColumns=True)
    per_key = rows.groupBy(*EVENT_KEY).agg(F.min("_row").alias("_best"), (F.count(F.lit(1)) > F.count("_row")).alias("_stored"))
    return per_key.filter(~F.col("_stored")).select(
        *[(F.col(c) if c in EVENT_KEY else F.col(f"_best.{c}")).alias(c) for c in EVENT_COLUMNS])
