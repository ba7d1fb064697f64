"""The open-data incident feed and the weather report form.

Stored hourly poll responses are turned into incident messages, and raw
form submissions into typed report messages.  Poll bodies are JSON arrays
decoded with ``from_json`` and flattened with ``inline``; nothing leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally import schemas
from stormtally.functions.conditions import FLAGS
from stormtally.functions.dates import WINDOW_BOUND_FORMAT, WINDOW_BOUND_SHAPE, strict_timestamp
from stormtally.functions.text import parse_plain_number
from stormtally.sources.tables import read_table


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def poll_records(polls: DataFrame) -> DataFrame:
    """One row per record of every successful poll, with its request and window."""
    ok = polls.where(F.col("status") == 200)
    return ok.select("request_id", "window_start", "window_end",
                     F.inline(F.from_json("body", schemas.API_RECORDS)))


def incident_message_value(id_col="id", date_col="date", type_col="primary_type",
                           place_col="location_description") -> F.Column:
    """Compact JSON message text with keys id, date, primaryType, locationDescription; nulls kept."""
    record = F.struct(F.col(id_col).alias("id"), F.col(date_col).alias("date"),
                      F.col(type_col).alias("primaryType"),
                      F.col(place_col).alias("locationDescription"))
    return F.to_json(record, {"ignoreNullFields": "false"})


def feed_messages(polls: DataFrame) -> DataFrame:
    """Records inside their poll's requested window (both bounds inclusive) as messages."""
    recs = poll_records(polls)
    t = strict_timestamp("date")
    lo = strict_timestamp("window_start", WINDOW_BOUND_FORMAT, WINDOW_BOUND_SHAPE)
    hi = strict_timestamp("window_end", WINDOW_BOUND_FORMAT, WINDOW_BOUND_SHAPE)
    kept = recs.where(t.isNotNull() & (t >= lo) & (t <= hi))
    return kept.select("request_id", "id", F.col("date").alias("crime_date"), "primary_type",
                       "location_description", incident_message_value().alias("value"))


def poll_incident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident message per record inside its requested window."""
    return feed_messages(api_responses(spark, tables_dir))


def feed_overlap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids returned by two or more distinct polls, with distinct date texts."""
    recs = poll_records(api_responses(spark, tables_dir)).where(F.col("id").isNotNull())
    per_poll = recs.select("id", "request_id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("polls"))
    per_date = (recs.groupBy("id", "date").agg(F.lit(1).alias("_one"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("dates")))
    return per_poll.where(F.col("polls") > 1).join(per_date, "id").select("id", "polls", "dates")


def poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the window end: polls, failures, empty responses and records returned."""
    polls = api_responses(spark, tables_dir)
    ok = F.col("status") == 200
    size = F.when(ok, F.json_array_length("body"))
    return polls.groupBy(F.to_date(F.substring("window_end", 1, 10)).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & (size == 0)).alias("empty"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("records"))


def report_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_submissions")


def normalize_reports(raw: DataFrame) -> DataFrame:
    """Typed reports from raw form fields: plain numbers or NULL; any non-empty flag text is true."""
    flags = {f: F.coalesce(F.length(F.col(f)) > 0, F.lit(False)) for f in FLAGS}
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | c
    return raw.select("submission_id", "submitted_at",
                      parse_plain_number("temperature").alias("temperature"),
                      parse_plain_number("visibility").alias("visibility"),
                      (~any_flag).alias("clear"), *[c.alias(f) for f, c in flags.items()])


def station_reports(submissions: DataFrame, station: str) -> DataFrame:
    """Cleaned form submissions as reports of one station, in the order of their number and time."""
    reports = normalize_reports(submissions)
    return reports.withColumnsRenamed({"submission_id": "seq", "submitted_at": "arrived_at"}).withColumn("station", F.lit(station))


def report_message_value(df: DataFrame) -> F.Column:
    """JSON report message text with nulls kept."""
    cols = ["temperature", "visibility", "clear", *FLAGS]
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def normalize_report_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean weather form submissions into typed reports with a derived clear flag."""
    return normalize_reports(report_submissions(spark, tables_dir))


def incident_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_updates")


def publication_messages(updates: DataFrame) -> DataFrame:
    """One message per published version of a record, with the hourly poll that it falls into.

    Polls follow the time of publication, so each version is in exactly one, however
    old its incident.  ``missed_by_date`` marks those that a poll for incidents of that
    hour would not have returned.
    """
    hour, date = F.date_trunc("hour", "updated_at"), strict_timestamp("date")
    found = (date >= hour) & (date <= hour + F.expr("INTERVAL 1 HOUR"))
    return updates.select("version_id", hour.alias("poll_start"), incident_message_value().alias("value"),
                          (~F.coalesce(found, F.lit(False))).alias("missed_by_date"))


def poll_incidents_by_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of an incident record as a message of the poll that returns it."""
    return publication_messages(incident_updates(spark, tables_dir))
