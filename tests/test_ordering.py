"""Neighbours found block by block against a plain ordering, and blocks of even size in a burst."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stormtally.operators.ordering import BLOCK, scale_of, with_next, with_previous


@pytest.mark.parametrize("width", [1, 5, 50, 10_000])
def test_neighbours_match_sorted_order(spark, width):
    rnd = random.Random(width)
    rows = [(rnd.choice("AAAB"), rnd.randrange(0, 400), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t bigint, seq bigint")
    order = [F.col("t"), F.col("seq")]
    block = F.floor(F.col("t") / width).cast("bigint")
    nxt = {r.seq: r.nxt for r in with_next(df, "k", order, F.col("seq"), block, "nxt").collect()}
    prv = {r.seq: r.prv for r in with_previous(df, "k", order, F.col("seq"), block, "prv").collect()}
    for k in "AB":
        ordered = [s for _, _, s in sorted((t, s, s) for kk, t, s in rows if kk == k)]
        for i, s in enumerate(ordered):
            assert nxt[s] == (ordered[i + 1] if i + 1 < len(ordered) else None)
            assert prv[s] == (ordered[i - 1] if i > 0 else None)


def test_a_burst_is_cut_by_count(spark):
    """Nine reports in ten within one minute of half a year, in microseconds."""
    half_year, minute, n = 184 * 86_400_000_000, 60_000_000, 200_000
    spread = F.when(F.col("id") % 10 == 0, F.pmod(F.xxhash64("id"), F.lit(half_year))).otherwise(
        half_year // 3 + F.pmod(F.xxhash64("id"), F.lit(minute)))
    rows = spark.range(n).select(spread.alias("t")).distinct()
    scale = scale_of(rows, "t", F.col("t"))
    numbered = rows.select("t", scale.bucket(F.col("t")).alias("bucket"), scale.block(F.col("t")).alias("block"))
    buckets = numbered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("low"), F.max("t").alias("high"))
    found = buckets.orderBy("bucket").collect()
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
    assert 0 <= found[0].bucket and found[-1].bucket < scale.buckets <= n
    # Each report is compared with few others, and no task sorts more than a small share.
    assert sum(r.n ** 2 for r in found) / n < 40
    assert numbered.groupBy("block").count().agg(F.max("count")).first()[0] <= 2 * 4 * BLOCK


def test_scale_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(None,), (5,), (5,)], "t bigint")
    for some in (rows, rows.where("t < 0")):
        scale = scale_of(some, "t", F.col("t"))
        assert [r[0] for r in rows.select(scale.bucket(F.coalesce("t", F.lit(-7)))).collect()] == [0, 0, 0]
