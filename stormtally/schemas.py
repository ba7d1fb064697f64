"""Declared schemas of the raw inputs (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENT_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("location_description", T.StringType()),
])

API_RECORDS = T.ArrayType(INCIDENT_TEXT)

INCIDENT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

REPORT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("station", T.StringType()),
    T.StructField("value", T.StringType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ByteType()),
    T.StructField("day", T.ByteType()),
    T.StructField("station", T.StringType()),
    T.StructField("meantemperature", T.DoubleType()),
    T.StructField("meanvisibility", T.DoubleType()),
    T.StructField("meanwindspeed", T.DoubleType()),
    *[T.StructField(f, T.BooleanType()) for f in ("fog", "rain", "snow", "hail", "thunder", "tornado")],
])
