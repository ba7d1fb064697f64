"""Counter cell codecs, the cell round trip and store publication."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stormtally.functions.cells import decode_counter, encode_counter
from stormtally.plans import batch


@pytest.mark.parametrize("hexvalue, expected", [
    ("FF", 255), ("0100", 256), ("FFFFFFFF", 4294967295), ("FFFFFFFFFFFFFFFF", -1),
    ("000000000000002A", 42), ("000000000000002AFF", 42)])
def test_decode_counter(spark, hexvalue, expected):
    df = spark.createDataFrame([(hexvalue,)], "h string")
    assert df.select(decode_counter(F.unhex("h")).alias("n")).first().n == expected


def test_decode_counter_rejects_other_lengths(spark):
    df = spark.createDataFrame([("FFFFFF",)], "h string")
    with pytest.raises(Exception):
        df.select(decode_counter(F.unhex("h"))).collect()


def test_encode_counter(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (2 ** 40,)], "n bigint")
    got = [bytes(r.v) for r in df.select(encode_counter(F.col("n")).alias("v")).collect()]
    assert got == [(0).to_bytes(8, "big"), (1).to_bytes(8, "big"), b"\xff" * 8, (2 ** 40).to_bytes(8, "big")]
