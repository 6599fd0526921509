"""Traffic per address range: a range join of packed source addresses.

Each range of the address-range file is cut into the /16 blocks it touches,
and sources are matched to ranges by an equality join on the block followed
by the exact bound test. Clicks are first counted per source, so the join
sees each source once however many clicks it sent, and the blocks table is
broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import encode_ipv4
from clickpulse.operators.joins import broadcast_if_small

BLOCK_BITS = 16
# Exploded range blocks broadcast to every task at most (about 20 MB).
MAX_BLOCK_ROWS = 1_000_000


def unsigned(packed: Column) -> Column:
    """A packed signed address as its unsigned 32-bit value."""
    value = packed.cast("long")
    return F.when(value < 0, value + F.lit(1 << 32)).otherwise(value)


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct ranges whose bounds are both dotted quads with first <= last."""
    packed = ranges.select(
        "first", "last",
        unsigned(encode_ipv4("first")).alias("lo"), unsigned(encode_ipv4("last")).alias("hi"))
    return (packed.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull()
                          & (F.col("lo") <= F.col("hi")))
            .dropDuplicates(["first", "last"]))


def clicks_per_range(clicks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clicks and distinct sources inside each valid range; 0 for idle ranges.

    A source inside several overlapping ranges counts in each of them.
    """
    bounds = valid_ranges(ranges)
    blocks = bounds.select(
        "first", "last", "lo", "hi",
        F.explode(F.sequence(F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS)))
        .alias("block"))
    per_source = (clicks.filter(F.col("src").isNotNull())
                  .groupBy("src").agg(F.count(F.lit(1)).alias("clicks"))
                  .withColumn("u", unsigned(F.col("src")))
                  .withColumn("block", F.shiftright("u", BLOCK_BITS)))
    matched = (per_source.join(broadcast_if_small(blocks, MAX_BLOCK_ROWS), "block")
               .filter(F.col("u").between(F.col("lo"), F.col("hi"))))
    totals = matched.groupBy("first", "last").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.count(F.lit(1)).alias("sources"))
    return (bounds.select("first", "last").join(totals, ["first", "last"], "left")
            .select("first", "last", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
                    F.coalesce("sources", F.lit(0)).cast("long").alias("sources")))
