"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors closer than epsilon in all dimensions are closer than epsilon in
their leading principal directions too. Vectors are sorted by their grid cells
in those directions and cut into intervals. Two intervals are joined only if
their boxes come within epsilon of each other, and joining them halves them
again and again while that still leaves parts out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import given_id, id_or_least, partitions, saved
from clickpulse.llm.components import connected_components

DIRECTIONS = 4
#: Vectors that the principal directions are fitted on. Any directions give the same links; good ones save work.
FITTED = 5_000
INTERVAL = 1_024
LEAF = 64


def principal_directions(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal unit columns, the direction of largest spread first."""
    _, directions = np.linalg.eigh(np.cov(vectors, rowvar=False).reshape(vectors.shape[1], -1))
    return directions[:, ::-1][:, :DIRECTIONS]


def _near(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray, reach: float) -> bool:
    gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return float(gap @ gap) <= reach * reach


def join_intervals(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray, least: float, reach: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have a cosine of ``least`` or more."""
    found = np.zeros((len(a), len(b)), bool)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        some, other = places_a[i:j], places_b[k:m]
        if not _near(some.min(0), some.max(0), other.min(0), other.max(0), reach):
            continue
        if j - i <= LEAF and m - k <= LEAF:
            found[i:j, k:m] = a[i:j] @ b[k:m].T >= least
        elif j - i >= m - k:
            todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
    return found


def star_links(found: np.ndarray) -> list[tuple[bool, int, int]]:
    """Few links that connect what a matrix of links connects: ``(on the row side, place, row of its star)``."""
    out, rows = [], found.any(axis=1)
    columns = np.ones(found.shape[1], bool)
    for root in np.flatnonzero(rows).tolist():
        if not rows[root]:
            continue
        rows[root], edge = False, np.array([root])
        while len(edge):
            new = np.flatnonzero(found[edge].any(axis=0) & columns)
            columns[new] = False
            out += [(False, x, root) for x in new.tolist()]
            edge = np.flatnonzero(found[:, new].any(axis=1) & rows)
            rows[edge] = False
            out += [(True, x, root) for x in edge.tolist()]
    return out


def _intervals(units: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """Vectors in grid order, cut into intervals with one label each."""

    @F.arrow_udf("array<double>")
    def places(values: pa.Array) -> pa.Array:
        rows = np.array([np.array(x, np.float64) for x in values.to_pylist()]).reshape(len(values), -1)
        at = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ directions if len(rows) else rows
        return pa.array(list(at), pa.list_(pa.float64()))

    cells = [F.floor(F.col("place")[i] / reach).alias(f"cell{i}") for i in range(directions.shape[1])]
    order = ["label", *(f"cell{i}" for i in range(directions.shape[1])), "vec"]
    sorted_ = units.withColumn("place", places("vector")).select("*", *cells).repartitionByRange(
        partitions(units.sparkSession), *order).sortWithinPartitions(*order).select("label", "vec", "n", "vector", "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            turns = [0, *np.flatnonzero(np.diff(labels)) + 1, len(labels)]
            for begin, end in zip(turns, turns[1:], strict=False):
                for i in range(begin, end, INTERVAL):
                    some = batch.slice(i, min(INTERVAL, end - i))
                    at = np.array(some.column("place").to_pylist())
                    vec = some.column("vec").to_numpy()
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array(labels[i : i + 1], pa.int64()), "interval": pa.array(vec[:1], pa.int64()),
                        "low": [at.min(0).tolist()], "high": [at.max(0).tolist()],
                        "vecs": [vec.tobytes()], "copies": [some.column("n").to_numpy().tobytes()],
                        "vectors": [np.array(some.column("vector").to_pylist(), np.float32).tobytes()], "places": [at.tobytes()],
                    })

    names = "label long, interval long, low array<double>, high array<double>, vecs binary, copies binary, vectors binary, places binary"
    return saved(sorted_.mapInArrow(cut, names), "intervals")


def _interval_pairs(intervals: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals whose boxes are near; they meet in the cells of the first direction."""
    boxes = intervals.select("label", "interval", "low", "high")
    cell = lambda c: F.floor(c / reach)
    own = boxes.withColumn("cell", F.explode(F.sequence(cell(F.col("low")[0]), cell(F.col("high")[0]))))
    wide = boxes.withColumn("cell", F.explode(F.sequence(cell(F.col("low")[0]) - 1, cell(F.col("high")[0]) + 1)))
    a, b = own.alias("a"), wide.alias("b")
    gaps = F.transform(
        F.arrays_zip(F.col("a.low").alias("l"), F.col("a.high").alias("h"), F.col("b.low").alias("m"), F.col("b.high").alias("i")),
        lambda x: F.greatest(F.lit(0.0), x["l"] - x["i"], x["m"] - x["h"]),
    )
    near = F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= reach * reach
    met = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.interval") <= F.col("b.interval")) & near)
    return met.select(F.col("a.interval").alias("left"), F.col("b.interval").alias("right")).distinct()


def _links(intervals: DataFrame, least: float, reach: float) -> DataFrame:
    """``vec``, ``n`` (copies of vectors linked to it) and ``star`` (a vector it is connected with), some rows per vector."""
    data = intervals.select("interval", F.struct("vecs", "copies", "vectors", "places").alias("data"))
    left = data.select(F.col("interval").alias("left"), F.col("data").alias("a"))
    right = data.select(F.col("interval").alias("right"), F.col("data").alias("b"))
    pairs = _interval_pairs(intervals, reach).join(left, "left").join(right, "right")

    def side(x: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        vecs = np.frombuffer(x["vecs"], np.int64)
        rows = np.frombuffer(x["vectors"], np.float32).reshape(len(vecs), -1).astype(np.float64)
        return vecs, np.frombuffer(x["copies"], np.int64), rows / np.linalg.norm(rows, axis=1, keepdims=True), \
            np.frombuffer(x["places"]).reshape(len(vecs), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                same = row["left"] == row["right"]
                (a, n_a, u, at_a), (b, n_b, v, at_b) = side(row["a"]), side(row["b"])
                found = join_intervals(u, v, at_a, at_b, least, reach)
                if same:
                    np.fill_diagonal(found, False)
                vecs, ns, stars = [a], [found @ n_b], [a]
                if not same:
                    vecs.append(b), ns.append(n_a @ found), stars.append(b)
                if links := star_links(found):
                    vecs.append(np.array([a[x] if on_left else b[x] for on_left, x, _ in links]))
                    stars.append(np.array([a[root] for _, _, root in links]))
                    ns.append(np.zeros(len(links), np.int64))
                yield pa.RecordBatch.from_pydict({"vec": np.concatenate(vecs), "n": np.concatenate(ns), "star": np.concatenate(stars)})

    pairs = pairs.repartition(partitions(intervals.sparkSession), "left", "right")
    return saved(pairs.mapInArrow(compare, "vec long, n long, star long"), "vector-links")


def near_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row (``vec_id``, ``embedding``, ``label``).

    Vectors with equal labels and a cosine of ``least`` or more are linked;
    ``n_links`` counts the other rows linked to a row, copies included. A null
    label, a null, empty or zero vector and one with null or non-finite numbers
    link with nothing. Vectors of another length than most never meet. A null
    vec_id counts as the least one.
    """
    reach = float(np.sqrt(2 - 2 * least)) * (1 + 1e-9) + 1e-12
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.select(id_or_least("vec_id").alias("id"), F.col("label").cast("long").alias("label"), "embedding").withColumn("sound", sound)
    keys = [F.col("label"), F.col("embedding").alias("vector")]
    units = saved(rows.where("sound").groupBy(*keys).agg(F.min("id").alias("vec"), F.count("*").alias("n")), "vectors")
    sizes = units.groupBy(F.size("vector").alias("size")).count().collect()  # one row for each length of vector
    counts = units.select("vec", (F.col("n") - 1).alias("n"), F.col("vec").alias("star"))
    for size, _ in sizes:
        some = units.where(F.size("vector") == size)
        fitted = some.orderBy(F.xxhash64("vec"), "vec").limit(FITTED).select("vector").toPandas()["vector"]
        sample = np.array([np.array(x, np.float64) for x in fitted])
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        directions = principal_directions(sample) if len(sample) > 1 else np.eye(size)[:, :DIRECTIONS]
        counts = counts.unionByName(_links(_intervals(some, directions, reach), least, reach))
    parts = connected_components(counts.select(F.col("vec").alias("a"), F.col("star").alias("b")))
    totals = counts.groupBy("vec").agg(F.sum("n").alias("n_links")).join(parts.withColumnRenamed("node", "vec"), "vec", "left")
    known = units.join(totals, "vec").select("label", F.col("vector").alias("embedding"), "n_links", F.coalesce("component", "vec").alias("component"))
    linked = rows.where("sound").join(known, ["label", "embedding"]).select("id", "n_links", "component")
    alone = rows.where("not sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone).select(given_id(F.col("id")).alias("vec_id"), "n_links",
                                            given_id(F.col("component")).alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
