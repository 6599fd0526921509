"""Near-duplicate documents by SimHash fingerprints.

Close fingerprints are found through pigeonhole blocks: 64 bits are cut into
``max_bits + 3`` blocks, so two fingerprints that differ in at most
``max_bits`` bits agree in at least three of them. Fingerprints meet when they
agree in three blocks, and their distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import given_id, id_or_least, saved
from clickpulse.llm.components import connected_components

BITS = 64
#: Distinct fingerprints that one task compares with each other. Larger groups
#: are cut again by blocks that leave so few bits open that none can be larger.
GROUP = 1 << 15
OPEN_BITS = 12
LINKS = "array<struct<a:bigint,b:bigint>>"


def simhash(words: bytes, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words."""
    parts = words.lower().split()
    if not parts:
        return 0
    if len(parts) < shingle:
        grams = [b" ".join(parts)]
    else:
        grams = map(b" ".join, zip(*(parts[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(gram, 42) for gram in grams], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of whole texts over word shingles, letters A-Z taken as lower case."""

    @F.arrow_udf("long")
    def of(values: pa.Array) -> pa.Array:
        return pa.array([simhash(x or b"", shingle) for x in values.to_pylist()], pa.int64())

    return of(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks that each leave out ``max_bits`` of the blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [_signed((1 << BITS) - 1 - sum(left)) for left in combinations(parts, max_bits)]


def _in_blocks(prints: DataFrame, masks: list[int]) -> DataFrame:
    return prints.select("fp", F.explode(F.lit(masks)).alias("mask")).withColumn(
        "block", F.col("fp").bitwiseAND(F.col("mask"))
    )


def _linked(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints of a group which are reachable from each other in it."""

    @F.arrow_udf(LINKS)
    def links(values: pa.Array) -> pa.Array:
        found = []
        for group in values.to_pylist():
            rest, pairs = np.array(group, np.int64), []
            while len(rest):
                root, queue, rest = int(rest[0]), [rest[0]], rest[1:]
                while queue and len(rest):
                    near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= max_bits
                    if near.any():
                        pairs += [{"a": root, "b": int(x)} for x in rest[near]]
                        queue += list(rest[near])
                        rest = rest[~near]
            found.append(pairs)
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    members = groups.groupBy("mask", "block").agg(F.collect_list("fp").alias("members"))
    return members.where(F.size("members") > 1).select(F.inline(links("members"))).distinct()


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints ``fp``.

    Two fingerprints are connected by links exactly if steps of at most
    ``max_bits`` bits lead from one to the other. A dense group gives a star
    for each component in it and not all of its pairs.
    """
    blocks = _in_blocks(prints, block_masks(max_bits, max_bits + 3))
    sizes = blocks.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1")
    small = blocks.join(sizes.where(F.col("n") <= GROUP), ["mask", "block"])
    crowded = blocks.join(sizes.where(F.col("n") > GROUP), ["mask", "block"]).select("fp").distinct()
    fine = _in_blocks(crowded, block_masks(max_bits, BITS * max_bits // OPEN_BITS)) if max_bits else crowded
    links = _linked(small, max_bits)
    return links.unionByName(_linked(fine, max_bits)) if max_bits else links


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id reachable.

    One row per input row. Texts that are null, empty or blank have the
    fingerprint zero and are linked to each other. A null doc_id counts as the
    least one. Repeated rows stay and share their component.
    """
    prints = saved(docs.select(id_or_least().alias("id"), fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    parts = connected_components(close_fingerprints(firsts.select("fp"), max_bits))
    named = saved(
        firsts.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
            "fp", "first_id", F.coalesce("component", "fp").alias("component")
        ),
        "fingerprint-components",
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(least, "component").select("fp", "component_id"), "fp").select(
        given_id(F.col("id")).alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        given_id(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those that have a smaller doc_id in their component.

    Columns stay as they are. A repeated row is kept once.
    """
    found = near_duplicates(docs, shingle, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(id_or_least().alias("_id")).distinct()
    keyed = docs.withColumns({"_id": id_or_least(), "_text": F.xxhash64("text")})
    return keyed.join(kept, "_id", "left_semi").dropDuplicates(["_id", "_text"]).select(*docs.columns)
