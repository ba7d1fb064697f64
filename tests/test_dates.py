"""The fast strict date check agrees with Spark's strict datetime formatter."""

from __future__ import annotations

from pyspark.sql import functions as F

from stormtally.functions.dates import INCIDENT_DATE_FORMAT, strict_day, strict_hour, strict_timestamp

TEXTS = ["2024-01-01T24:00:00.000", "2024-01-01T23:60:00.000", "2024-01-01T23:59:60.000",
         "2023-02-29T00:00:00.000", "2024-02-29T23:59:59.999", " 2024-01-01T00:00:00.000",
         "2024-01-01T00:00:00.000 ", "9999-12-31T23:59:59.999", "2024-13-01T00:00:00.000",
         "2024-01-01T00:00:00", "2024-01-01T00:00:00.000Z", "2024-01-01 00:00:00.000", "12/31/2024 11:00:00 PM",
         "2024-00-10T00:00:00.000", "2024-04-31T10:00:00.000", "2024-01-01T99:00:00.000",
         "2018-01-01T00:00:00.000", "２０２４-01-01T00:00:00.000", None, "", "id"]


def test_fast_check_equals_formatter(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "d string")
    ref = F.try_to_timestamp("d", F.lit(INCIDENT_DATE_FORMAT))
    rows = df.select("d", strict_timestamp("d").alias("ts"), strict_day("d").alias("day"),
                     strict_hour("d").alias("hour"), ref.alias("ref"),
                     F.when(F.col("d").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"), ref).alias("want")
                     ).collect()
    for r in rows:
        assert r.ts == r.want, r.d
        assert r.day == (r.want.date() if r.want else None), r.d
        assert r.hour == (r.want.hour if r.want else None), r.d


def test_year_zero_is_no_date(spark):
    df = spark.createDataFrame([("0000-01-01T00:00:00.000",), ("0001-01-01T00:00:00.000",)], "d string")
    assert [r[0] for r in df.select(strict_timestamp("d").isNull()).collect()] == [True, False]
