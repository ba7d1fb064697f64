"""Randomised properties: rate text against exact rational rounding, cell round trips."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormtally.functions.cells import decode_counter, encode_counter, rate_text


def _expected(n: int, d: int) -> str:
    if d == 0:
        return " - "
    h = (200 * n + d) // (2 * d)  # hundredths, rounded half up
    return f"{h // 100}.{h % 100:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_rate_text_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.t for r in df.select(rate_text(F.col("n"), F.col("d")).alias("t")).collect()]
    assert got == [_expected(n, d) for n, d in pairs]
    for (n, d), text in zip(pairs, got):
        if d:
            assert abs(Fraction(text) - Fraction(n, d)) <= Fraction(1, 200)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=40))
def test_counter_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    back = [r.n for r in df.select(decode_counter(encode_counter(F.col("n"))).alias("n")).collect()]
    assert back == values
