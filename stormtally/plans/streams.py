"""Speed-path queries over the stored incident and report topics.

Each function replays a topic table as a batch; the continuous versions in
``stormtally.streaming.jobs`` apply the same operators per micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.cells import safe_rate
from stormtally.functions.messages import decode_incidents, decode_reports, rejected, with_reject_reason
from stormtally.operators import day_join
from stormtally.operators import streams as ops
from stormtally.operators.observations import MAIN_STATION, before_day
from stormtally.operators.ordering import scale_of, with_previous
from stormtally.plans import feed
from stormtally.plans.batch import incidents as incident_lines, observations, yearly_long_before
from stormtally.functions.dates import strict_day, strict_timestamp
from stormtally.functions.text import hashed_id
from stormtally.sources.tables import read_table


def incident_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_messages")


def report_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_messages")


def _incidents(spark, tables_dir):
    return decode_incidents(incident_messages(spark, tables_dir))


def _reports(spark, tables_dir):
    return decode_reports(report_messages(spark, tables_dir))


def decode_incident_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted incident messages as typed rows (copies included)."""
    return _incidents(spark, tables_dir)


def decode_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted report messages as typed rows with a recomputed clear flag."""
    return _reports(spark, tables_dir)


def latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the accepted report with the greatest seq."""
    return ops.latest_per_station(_reports(spark, tables_dir))


def enrich_asof_event_time(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Incidents with a valid date and the station's last report at or before the event time."""
    inc = ops.with_event_time(_incidents(spark, tables_dir)).where(F.col("event_time").isNotNull())
    out = ops.enrich_by_event_time(inc.select("seq", "id", "event_time"), _reports(spark, tables_dir), station)
    return _report_columns(out, ["seq", "id", "event_time"])


def enrich_asof_arrival(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Every accepted incident and the station's report with the greatest seq below its own."""
    out = ops.enrich_by_arrival(_incidents(spark, tables_dir).select("seq", "id"),
                                _reports(spark, tables_dir), station)
    return _report_columns(out, ["seq", "id"])


def _report_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    flags = ["fog", "rain", "snow", "hail", "thunder", "tornado"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f"r_{f}")
    clear = F.when(F.col("r_seq").isNotNull(), ~any_flag)
    return df.select(*keys, F.col("r_seq").alias("report_seq"), F.col("r_temperature").alias("temperature"),
                     F.col("r_visibility").alias("visibility"), clear.alias("clear"),
                     *[F.col(f"r_{f}").alias(f) for f in flags])


def stream_counts_compat(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Speed-path counters in the original manner (arrival-order report, both counters +1)."""
    return ops.compat_counts(_incidents(spark, tables_dir), _reports(spark, tables_dir), station)


def stream_counts_consistent(spark: SparkSession, tables_dir: str,
                             station: str = MAIN_STATION) -> DataFrame:
    """Speed-path counters consistent with the batch view."""
    return ops.consistent_counts(_incidents(spark, tables_dir), _reports(spark, tables_dir), station)


def serving_view_merge(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01",
                       station: str = MAIN_STATION) -> DataFrame:
    """Batch totals before the cutoff day plus streamed counts from it on."""
    k = dt.date.fromisoformat(cutoff)
    batch = yearly_long_before(spark, tables_dir, k, station)
    stream = ops.consistent_counts(_incidents(spark, tables_dir), _reports(spark, tables_dir), station,
                                   since=k)
    both = batch.unionByName(stream)
    return (both.groupBy("year", "condition")
            .agg(F.sum("incidents").cast("bigint").alias("incidents"),
                 F.sum("days").cast("bigint").alias("days")))


def streamed_counts_vs_batch(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01",
                             station: str = MAIN_STATION) -> DataFrame:
    """Streamed counters from the cutoff on against a later batch count of the same days.

    A drift is the streamed number minus that of the batch; a counter that one
    side lacks is 0 there.
    """
    k = dt.date.fromisoformat(cutoff)
    streamed = ops.consistent_counts(_incidents(spark, tables_dir), _reports(spark, tables_dir), station, since=k)
    inc = incident_lines(spark, tables_dir).where(strict_day("date") >= F.lit(k))
    obs = day_join.station_rows(observations(spark, tables_dir).where(~before_day(k)), station)
    wide = (day_join.rows_with_incidents(inc, obs).groupBy("year")
            .agg(*day_join.crime_sums(), *day_join.day_counts()))
    rebuilt = day_join.to_long(wide, ["year"], {"batch_incidents": "crime", "batch_days": "count"})
    both = (streamed.withColumnsRenamed({"incidents": "streamed_incidents", "days": "streamed_days"})
            .join(rebuilt, ["year", "condition"], "full")
            .na.fill(0, ["streamed_incidents", "streamed_days", "batch_incidents", "batch_days"]))
    s_inc, s_days, b_inc, b_days = (F.col(f"{side}_{n}") for side in ("streamed", "batch") for n in ("incidents", "days"))
    return both.where((s_inc > 0) | (s_days > 0) | (b_inc > 0) | (b_days > 0)).select(
        "year", "condition", s_inc, b_inc, (s_inc - b_inc).alias("incident_drift"),
        s_days, b_days, (s_days - b_days).alias("day_drift"),
        (safe_rate(s_inc, s_days) - safe_rate(b_inc, b_days)).alias("rate_drift"))


def serving_rate_report(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01",
                        station: str = MAIN_STATION) -> DataFrame:
    """The display report over the served view: batch totals before the cutoff plus
    streamed counts from it on, one row per year with the 16 rates as text."""
    from stormtally.functions.conditions import CONDITIONS
    from stormtally.plans.batch import rate_report_from_wide
    merged = serving_view_merge(spark, tables_dir, cutoff, station)
    wide = (merged.groupBy("year")
            .pivot("condition", list(CONDITIONS))
            .agg(F.first("incidents").alias("crime"), F.first("days").alias("count")))
    return rate_report_from_wide(wide)


def upsert_stream_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table keyed by id, the latest arrival winning."""
    return ops.latest_per_id(_incidents(spark, tables_dir))


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every undecodable message of both topics with the first failing check."""
    return rejected(incident_messages(spark, tables_dir), "incident").unionByName(
        rejected(report_messages(spark, tables_dir), "report"))


def stream_rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and rejected messages per topic and arrival day."""
    parts = []
    for kind, msgs in (("incident", incident_messages(spark, tables_dir)),
                       ("report", report_messages(spark, tables_dir))):
        parts.append(with_reject_reason(msgs.select("arrived_at", "value"), kind)
                     .select(F.lit(kind).alias("stream"), F.to_date("arrived_at").alias("arrival_date"),
                             "reason"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("stream", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def late_incident_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: messages with a valid event time and how late they arrived."""
    inc = ops.with_event_time(_incidents(spark, tables_dir)).where(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    inc = inc.select(F.to_date("arrived_at").alias("arrival_date"), delay_us.alias("delay_us"))
    return inc.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay_us") > 3_600_000_000).alias("late_hour"),
        F.count_if(F.col("delay_us") > 86_400_000_000).alias("late_day"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def report_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: reports, last arrival and the longest silence between consecutive reports.

    Consecutive reports (by seq) are paired block by block, so a station sending
    most reports is not ordered in a single task.
    """
    reps = _reports(spark, tables_dir).select("station", "seq", "arrived_at")
    seq = F.col("seq")
    paired = with_previous(reps, "station", [seq], F.unix_micros("arrived_at"), scale_of(reps, "station", seq).block(seq), "prev_us")
    gaps = paired.withColumn("gap_us", F.unix_micros("arrived_at") - F.col("prev_us"))
    return gaps.groupBy("station").agg(
        F.count(F.lit(1)).alias("reports"), F.max("arrived_at").alias("last_arrived_at"),
        F.floor(F.max("gap_us") / 1_000_000).cast("bigint").alias("max_gap_seconds"))


def incident_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incidents per event hour, each id at the event time of its first message."""
    inc = ops.with_event_time(_incidents(spark, tables_dir)).where(
        F.col("event_time").isNotNull() & F.col("id").isNotNull())
    first = inc.groupBy("id").agg(F.min_by("event_time", "seq").alias("event_time"))
    return first.groupBy(F.date_trunc("hour", "event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("incidents"))


def report_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and arrival hour: reports, mean temperature, visibility range, wet reports."""
    reps = _reports(spark, tables_dir)
    return reps.groupBy("station", F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.avg("temperature").alias("avg_temperature"),
        F.min("visibility").alias("min_visibility"), F.max("visibility").alias("max_visibility"),
        F.count_if(F.col("rain") | F.col("snow") | F.col("hail")).alias("wet"))


def stream_incidents_in_trailing_hour(spark: SparkSession, tables_dir: str,
                                      end: str = "2024-09-01T12:00:00", minutes: int = 60) -> DataFrame:
    """Incident messages whose event time lies in [end - minutes, end], both ends included."""
    e = dt.datetime.fromisoformat(end)
    start = e - dt.timedelta(minutes=minutes)
    inc = ops.with_event_time(_incidents(spark, tables_dir))
    lo = F.to_timestamp(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
    hi = F.to_timestamp(F.lit(e.strftime("%Y-%m-%d %H:%M:%S")))
    return inc.where(F.col("event_time").between(lo, hi)).select("seq", "id", "crime_date", "primary_type")


def report_messages_by_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports per station and arrival day, with counts of each flag."""
    reps = _reports(spark, tables_dir)
    flags = ["clear", "fog", "rain", "snow", "hail", "thunder", "tornado"]
    return reps.groupBy("station", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), *[F.count_if(F.col(f)).alias(f) for f in flags])


def approx_distinct_stream_incidents_per_day(spark: SparkSession, tables_dir: str,
                                             lg_k: int = 16) -> DataFrame:
    """Estimated distinct incident ids per event day (mergeable HLL sketch, exact while small)."""
    inc = ops.with_event_time(_incidents(spark, tables_dir)).where(F.col("event_time").isNotNull())
    return inc.groupBy(F.to_date("event_time").alias("event_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed_id(), lg_k)).cast("double").alias("distinct_ids"))


def rebuild_speed_view(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Yearly counters from the stored polls and weather forms, as the live path has them in the end.

    An incident returned by several polls counts once, at its earliest date, and takes
    the last form submitted by then.  ``streaming.live_path`` does the same as a chain of
    streams.
    """
    polled = feed.feed_messages(feed.api_responses(spark, tables_dir)).select("id", strict_timestamp("crime_date").alias("event_time"))
    first = polled.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("event_time").alias("event_time"))
    timed = first.unionByName(polled.where(F.col("id").isNull())).withColumn("year", F.year("event_time"))
    reports = feed.station_reports(feed.report_submissions(spark, tables_dir), station)
    return ops.with_report_days(ops.incidents_by_condition(timed, reports, station, "year"), reports, station)


def enrich_latest(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION,
                  batch_size: int = 1_000) -> DataFrame:
    """Every accepted incident with the report that the station's register held when its batch was processed.

    The topics are replayed in micro-batches of ``batch_size`` messages.  Each reads the
    register once, when all reports that arrived before the batch are in it.
    ``streaming.jobs.start_lookup_job`` does this on live topics.
    """
    number = F.floor(F.col("seq") / batch_size).cast("bigint")
    inc = _incidents(spark, tables_dir).select("seq", "id", "crime_date", number.alias("batch"))
    batches = inc.groupBy("batch").agg((F.col("batch") * batch_size).alias("seq"))
    held = _report_columns(ops.enrich_by_arrival(batches, _reports(spark, tables_dir), station), ["batch"])
    return inc.join(held, "batch").select("seq", "id", "crime_date", "batch", *held.columns[1:])
