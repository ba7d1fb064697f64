"""Neighbours in order without one task per key.

``lead``/``lag`` over ``Window.partitionBy(key).orderBy(order)`` puts all rows
of a key in one task, so a key holding a third of the rows becomes a third of
the work of one executor.  Here the order key is cut into blocks: rows find
their neighbour inside their (key, block) partition, and the first (or last)
row of a block takes the neighbour from a summary carried across blocks, a
table of one row per non-empty block.

Blocks are cut by count, not by width.  A ``Scale`` stretches the order key where
many rows lie, so that buckets of the stretched key hold about as many rows in a
burst as in quiet times.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces of a scale, each with a width of its own for its buckets; a power of 2.
PIECES = 1_024
#: Buckets that make a block.
BLOCK = 1_024


class Scale(NamedTuple):
    """Buckets of a long order key, numbered in its order."""

    edges: list[int]
    widths: list[int]
    first: list[int]
    rows: int = 0
    keys: int = 1

    @property
    def spread_rows(self) -> int:
        """An upper bound of the rows of intervals between neighbours, with one row for each bucket that they touch."""
        return self.rows + self.buckets * self.keys

    @property
    def buckets(self) -> int:
        """An upper bound of the number of buckets."""
        return self.first[-1] + (self.edges[-1] - self.edges[-2]) // self.widths[-1] + 1

    def bucket(self, value: Column) -> Column:
        """The bucket of a value; values beyond the ends fall into the outermost buckets."""
        inside = F.greatest(F.least(value, F.lit(self.edges[-1] - 1)), F.lit(self.edges[0]))
        edges, widths, first = (F.array(*map(F.lit, numbers)) for numbers in self[:3])
        if len(self.widths) == 1:
            return self.first[0] + F.call_function("div", inside - self.edges[0], F.lit(self.widths[0]))
        # Binary search for the last edge that is not above the value.
        steps = [1 << i for i in reversed(range((len(self.widths) - 1).bit_length()))]
        at = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
            (at + step < len(self.widths)) & (F.get(edges, at + step) <= inside), at + step).otherwise(at),
            lambda at: F.get(first, at) + F.call_function("div", inside - F.get(edges, at), F.get(widths, at)))
        return at.cast("bigint")

    def block(self, value: Column) -> Column:
        return F.call_function("div", self.bucket(value), F.lit(BLOCK))


def scale_of(rows: DataFrame, key: str, value: Column, per_bucket: int = 4) -> Scale:
    """A scale on which about ``per_bucket`` of the ``rows`` fall into a bucket, from one small aggregate."""
    shares = F.array(*[F.lit(i / PIECES) for i in range(1, PIECES)])
    found = rows.agg(F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"),
                     F.percentile_approx(value, shares, 10 * PIECES).alias("cuts"), F.count_distinct(key).alias("keys")).first()
    if not found["n"]:
        return Scale([0, 1], [1], [0])
    # Few rows need few pieces: at least 16 buckets each.
    every = max(1, 16 * per_bucket * PIECES // found["n"])
    edges = sorted({found["low"], *found["cuts"][every - 1::every], found["high"] + 1})
    buckets = max(1, found["n"] // (len(edges) * per_bucket))
    widths = [-(-(b - a) // buckets) for a, b in zip(edges, edges[1:])]
    counts = [-(-(b - a) // w) for a, b, w in zip(edges, edges[1:], widths)]
    return Scale(edges, widths, [0, *accumulate(counts[:-1])], found["n"], found["keys"])


def with_next(df: DataFrame, key: str, order: list[Column], value: Column, block: Column, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same key in ``order`` (NULL for the last).

    ``block`` must be non-decreasing in ``order``.
    """
    b = df.withColumn("_b", block).withColumn("_val", value)
    inside = Window.partitionBy(key, "_b").orderBy(*order)
    b = b.withColumn("_nxt", F.lead("_val").over(inside))
    firsts = b.groupBy(key, "_b").agg(F.min_by("_val", F.struct(*order)).alias("_first"))
    carry = firsts.withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")))
    out_df = b.join(carry.select(key, "_b", "_after"), [key, "_b"], "left")
    return out_df.withColumn(out, F.coalesce(F.col("_nxt"), F.col("_after"))).drop(
        "_b", "_val", "_nxt", "_after")


def with_previous(df: DataFrame, key: str, order: list[Column], value: Column, block: Column, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in ``order`` (NULL for the first)."""
    b = df.withColumn("_b", block).withColumn("_val", value)
    inside = Window.partitionBy(key, "_b").orderBy(*order)
    b = b.withColumn("_prv", F.lag("_val").over(inside))
    lasts = b.groupBy(key, "_b").agg(F.max_by("_val", F.struct(*order)).alias("_last"))
    carry = lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
    out_df = b.join(carry.select(key, "_b", "_before"), [key, "_b"], "left")
    return out_df.withColumn(out, F.coalesce(F.col("_prv"), F.col("_before"))).drop(
        "_b", "_val", "_prv", "_before")
