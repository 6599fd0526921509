"""Pieces shared by the corpus operators: reading tables, scratch tables and document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import scratch_dir

#: Stands for a missing id where ids are ordered: below every other id.
NO_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Work above it is not repeated by later steps, and a lost executor costs
    only the steps after it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_or_least(column: str = "doc_id") -> Column:
    """The id as a long; a missing one sorts before all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def given_id(column: Column) -> Column:
    """Turns the stand-in for a missing id back into null."""
    return F.when(column != F.lit(NO_ID), column)


class Members:
    """Tells exactly which ids are in a table, where the rows with these ids are read.

    So long texts need no shuffle to find out whether they are wanted, and no
    Python process besides the one that works on them. Each id has a place in
    a bit set with 64 to 128 places for each row of ``known``, and ``PLACES`` at
    most. The ids of ``known`` that are not in the table but share a place with
    one that is are listed apart, in short lists.
    """

    PLACES = 1 << 26
    LISTS = 1 << 12

    def __init__(self, ids: DataFrame, known: DataFrame) -> None:
        self.places = min(self.PLACES, 64 << known.count().bit_length())
        bits = np.zeros(self.places // 64, np.int64)
        place = ids.select(self._place().alias("place"))
        found = place.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")).toArrow()
        bits[found["at"].to_numpy()] = found["bits"].to_numpy()
        self.bits, self.others = self._one_row(ids.sparkSession, bits, np.array([0, len(bits)])), None
        alike = known.select("id").distinct().join(ids, "id", "left_anti").where(self.holds())
        others = alike.select("id", self._list().alias("list")).toArrow().sort_by("list")
        if len(others):
            ends = np.cumsum(np.bincount(others["list"].to_numpy(), minlength=self.LISTS))
            self.others = self._one_row(ids.sparkSession, others["id"].to_numpy(), np.append(0, ends))

    @staticmethod
    def _one_row(spark: SparkSession, values: np.ndarray, cuts: np.ndarray) -> DataFrame:
        """A table whose only value is the list of the parts between the cuts."""
        parts = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))
        return spark.createDataFrame(pa.table({"parts": pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts)}))

    def _place(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.places))

    def _list(self) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(1)), F.lit(self.LISTS)).cast("int")

    def holds(self) -> Column:
        """Whether the column ``id`` of a row is in the table."""
        place = self._place()
        held = F.getbit(F.get(F.get(self.bits.scalar(), F.lit(0)), F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
        return held if self.others is None else held & ~F.array_contains(F.get(self.others.scalar(), self._list()), F.col("id"))


def per_batch(rows: Callable[[pa.RecordBatch], Iterable[dict[str, list]]],
              schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function from one that turns a batch into column dictionaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in rows(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=schema)

    return run


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; a missing text is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


class Slices:
    """Many short arrays in one."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values, self.sizes = values, sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, which: np.ndarray) -> np.ndarray:
        """The arrays with these numbers, one after the other."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.arange(total) + np.repeat(self.starts[which] - ends + sizes, sizes)]

    def extended(self, other: Slices) -> Slices:
        return Slices(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))
