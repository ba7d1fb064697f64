"""Stored tables into which new rows are merged by key.

Rows lie in buckets by the hash of their key.  A merge reads and rewrites only the
buckets that its rows fall into, with one file each, so the number of files stays
the same however often rows arrive.

Every bucket has two places, used in turn: the new rows are written beside those in
use, which stay readable until the new ones are complete.  A bucket also notes the
last micro-batch merged into it.  If a stream repeats a batch after a failure, the
buckets that hold it already are left alone, so that even counters can be added up
safely.  This relies on folders being renamed as a whole, as HDFS and local disks do.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.sources.tables import overwrite_partitions, read_if_present

#: Merged rows from the stored rows of some buckets and the new rows for them.
#: Every stored key must stay.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class _Bucket(NamedTuple):
    place: int
    version: int
    batch: int


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        """``buckets`` must stay as it was when the table was first written."""
        self._spark, self._path, self._schema, self._buckets = spark, path, schema, buckets
        self._columns = spark.createDataFrame([], schema).columns
        self._bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _stored(self) -> DataFrame | None:
        return read_if_present(self._spark, self._path, f"{self._schema}, _version bigint, _batch bigint, _place int")

    def _current(self) -> dict[int, _Bucket]:
        """The place in use of each bucket; one row per place reaches the driver."""
        stored = self._stored()
        if stored is None:
            return {}
        places = stored.groupBy("_place").agg(F.max("_version").alias("version"), F.max("_batch").alias("batch")).collect()
        return {p._place // 2: _Bucket(*p) for p in sorted(places, key=lambda p: p.version)}

    def _rows(self, places: list[int]) -> DataFrame:
        stored = self._stored()
        if stored is None or not places:
            return self._spark.createDataFrame([], self._schema)
        return stored.where(F.col("_place").isin(places)).select(*self._columns)

    def read(self) -> DataFrame:
        """All rows, as they are now."""
        return self._rows([b.place for b in self._current().values()])

    def merge(self, rows: DataFrame, combine: Combine, batch: int | None = None) -> None:
        """Merge ``rows`` into the stored ones; with ``batch``, only where that micro-batch is not yet in."""
        rows = rows.persist()
        try:
            current = self._current()
            touched = [r[0] for r in rows.select(self._bucket).distinct().collect()]
            due = [b for b in touched if batch is None or b not in current or current[b].batch < batch]
            if not due:
                return
            stored = self._rows([current[b].place for b in due if b in current])
            merged = combine(stored, rows.where(self._bucket.isin(due))).select(*self._columns)

            def of_bucket(value: Callable[[_Bucket], int], first: int) -> Column:
                known = [F.lit(v) for b in due if b in current for v in (b, value(current[b]))]
                return F.coalesce(F.create_map(*known)[self._bucket], F.lit(first)) if known else F.lit(first)

            place = of_bucket(lambda b: b.place ^ 1, -1)
            noted = of_bucket(lambda b: b.batch, -1) if batch is None else F.lit(batch)
            merged = merged.select("*", (of_bucket(lambda b: b.version, 0) + 1).cast("bigint").alias("_version"),
                                   noted.cast("bigint").alias("_batch"),
                                   F.when(place < 0, self._bucket * 2).otherwise(place).cast("int").alias("_place"))
            overwrite_partitions(merged.repartition("_place"), self._path, ["_place"])
        finally:
            rows.unpersist()


def replace_by(*key: str) -> Combine:
    """New rows take the place of stored ones with the same key."""
    return lambda stored, rows: stored.join(rows.select(*key), list(key), "left_anti").unionByName(rows)
