"""Table constraints applied to incoming rows: NOT NULL, text length, keys.

Rows that break a constraint are not dropped silently: each check returns the
rows it keeps and the rows it turns away with a reason, and the two always
add up to the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.schemas import EVENT_KEY, METHOD_MAX_CHARS

# Constraints of the stored events table.
EVENT_NOT_NULL = ["src", "dest", "method", "ts", "key", "size", "referral", "agent"]
EVENT_MAX_CHARS = {"method": METHOD_MAX_CHARS}


def violation(not_null: Sequence[str] = EVENT_NOT_NULL,
              max_chars: Mapping[str, int] = EVENT_MAX_CHARS) -> Column:
    """The first broken constraint of a row, or NULL: ``null_<col>``, ``<col>_too_long``."""
    reason = None
    checks = [(F.col(c).isNull(), f"null_{c}") for c in not_null] + [
        (F.char_length(c) > n, f"{c}_too_long") for c, n in max_chars.items()]
    for broken, name in checks:
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason if reason is not None else F.lit(None).cast("string")


def validate_rows(df: DataFrame, not_null: Sequence[str] = EVENT_NOT_NULL,
                  max_chars: Mapping[str, int] = EVENT_MAX_CHARS) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting the constraints and the rest with ``reject_reason``."""
    checked = df.withColumn("reject_reason", violation(not_null, max_chars))
    return (checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
            checked.filter(F.col("reject_reason").isNotNull()))


def enforce_keys(df: DataFrame, keys: Sequence[str] = EVENT_KEY,
                 existing: DataFrame | None = None,
                 order: Sequence[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep one row per key; stored keys win over incoming rows.

    ``existing`` holds the keys already stored: incoming rows with such a key
    are turned away as ``stored_key``. Among the remaining rows of a key the
    first in ``order`` (default: the other columns ascending, nulls first) is
    kept and the others are turned away as ``duplicate_key``. Ranking is
    partitioned by the key itself, so no key's rows leave their partition.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else [F.asc_nulls_first(c) for c in rest]
    flagged = df
    if existing is not None:
        stored = existing.select(*keys).dropDuplicates().withColumn("_stored", F.lit(True))
        flagged = df.join(stored, list(keys), "left").select(*df.columns, "_stored")
    else:
        flagged = df.withColumn("_stored", F.lit(None).cast("boolean"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_stored").orderBy(*order))
    ranked = flagged.withColumn("_rank", rank)
    reason = (F.when(F.col("_stored"), F.lit("stored_key"))
              .when(F.col("_rank") > 1, F.lit("duplicate_key")))
    out = ranked.withColumn("reject_reason", reason).drop("_stored", "_rank")
    return (out.filter(F.col("reject_reason").isNull()).drop("reject_reason").select(*df.columns),
            out.filter(F.col("reject_reason").isNotNull()).select(*df.columns, "reject_reason"))
