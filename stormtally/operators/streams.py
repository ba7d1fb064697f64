"""Operators of the speed path over decoded incident and report messages.

They take static or micro-batch DataFrames of decoded messages, so the same
code runs in a batch replay of the topics and inside ``foreachBatch`` of the
streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.functions.conditions import BATCH, FLAGS, SPEED, RuleSet, condition_exprs
from stormtally.functions.dates import strict_timestamp
from stormtally.functions.text import parse_int
from stormtally.operators import day_join
from stormtally.operators.asof import asof_join, micros

REPORT_PAYLOAD = ["seq", "arrived_at", "temperature", "visibility", *FLAGS]


def latest_per_station(reports: DataFrame) -> DataFrame:
    """Last-write-wins register: each station's accepted report with the greatest seq."""
    cols = [c for c in reports.columns if c != "station"]
    latest = F.max_by(F.struct(*cols), F.col("seq"))
    return reports.groupBy("station").agg(latest.alias("r")).select("station", "r.*")


def with_event_time(incidents: DataFrame) -> DataFrame:
    """Add ``event_time``: the strictly valid incident date read as UTC, else NULL."""
    return incidents.withColumn("event_time", strict_timestamp("crime_date"))


def enrich_by_event_time(incidents: DataFrame, reports: DataFrame, station: str) -> DataFrame:
    """Each incident (with ``event_time``) and the station's report with the greatest
    (arrived_at, seq) at or before its event time; report columns prefixed ``r_``."""
    left = incidents.withColumn("_station", F.lit(station))
    right = reports.where(F.col("station") == F.lit(station)).withColumnRenamed("station", "_station")
    out = asof_join(left, right, "_station", micros(F.col("event_time")), micros(F.col("arrived_at")),
                    F.col("seq"), REPORT_PAYLOAD)
    return out.drop("_station")


def enrich_by_arrival(incidents: DataFrame, reports: DataFrame, station: str) -> DataFrame:
    """Each incident and the station's report with the greatest seq below its own."""
    right = reports.where(F.col("station") == F.lit(station)).withColumnRenamed("station", "_station")
    left = incidents.withColumn("_station", F.lit(station))
    out = asof_join(left, right, "_station", F.col("seq"), F.col("seq"), None, REPORT_PAYLOAD, strict=True)
    return out.drop("_station")


def enrich_latest(incidents: DataFrame, latest: DataFrame, station: str) -> tuple[DataFrame, DataFrame]:
    """(enriched, skipped): each incident joined to the station's current register row.

    This is the processing-time lookup of the live path: inside a micro-batch
    the register (one row per station, so a bounded broadcast) is read once
    and every incident takes it; with no report yet the incident is skipped.
    """
    current = F.broadcast(latest.select(F.col("station").alias("_station"),
                                        *[F.col(c).alias(f"r_{c}") for c in REPORT_PAYLOAD]))
    keyed = incidents.withColumn("_station", F.lit(station))
    enriched = keyed.join(current, "_station", "inner").drop("_station")
    skipped = keyed.join(current, "_station", "left_anti").drop("_station")
    return enriched, skipped


def report_conditions(rules: RuleSet | str, prefix: str = "r_") -> dict[str, F.Column]:
    flags = {f: F.col(f"{prefix}{f}") for f in FLAGS}
    return condition_exprs(rules, F.col(f"{prefix}temperature"), F.col(f"{prefix}visibility"), flags)


def compat_counts(incidents: DataFrame, reports: DataFrame, station: str) -> DataFrame:
    """Counters in the original manner: arrival-order report, streaming bands,
    every copy counted, and both counters incremented per incident."""
    enriched = enrich_by_arrival(incidents, reports, station).where(F.col("r_seq").isNotNull())
    enriched = enriched.withColumn("year", parse_int(F.substring_index("crime_date", "-", 1)))
    enriched = enriched.where(F.col("year").isNotNull())
    conds = report_conditions(SPEED)
    wide = (enriched.withColumns({f"c_{n}": c for n, c in conds.items()})
            .groupBy("year").agg(*day_join.day_counts()))
    long = day_join.to_long(wide, ["year"], {"incidents": "count"})
    return (long.where(F.col("incidents") > 0)
            .select("year", "condition", "incidents", F.col("incidents").alias("days")))


def first_event_time_per_id(incidents: DataFrame) -> DataFrame:
    """(id, event_time) of the first message by seq of each id; messages without id all kept.

    Only fixed-width values are aggregated (``min_by(event_time, seq)``), so
    this stays a hash aggregation with map-side combining, even for hot ids.
    """
    timed = with_event_time(incidents).select("id", "seq", "event_time")
    first = (timed.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min_by("event_time", "seq").alias("event_time"), F.min("seq").alias("seq")))
    return first.unionByName(timed.where(F.col("id").isNull()))


def consistent_incident_counts(incidents: DataFrame, reports: DataFrame, station: str,
                               since=None) -> DataFrame:
    """(year, condition, incidents) of de-duplicated incidents matched by event time,
    batch bands; only incidents with event date on or after ``since`` when given."""
    inc = first_event_time_per_id(incidents)
    if since is not None:
        inc = inc.where(F.to_date("event_time") >= F.lit(since).cast("date"))
    return incidents_by_condition(inc.withColumn("year", F.year("event_time")), reports, station, "year")


def incidents_by_condition(timed: DataFrame, reports: DataFrame, station: str, *period: str) -> DataFrame:
    """(period, condition, incidents) of the incidents ``timed`` (event_time and the columns ``period``),
    each matched to the station's last report at its event time, batch bands.

    Incidents without an event time, or before the first report, count nowhere.
    """
    timed = timed.where(F.col("event_time").isNotNull())
    enriched = enrich_by_event_time(timed, reports, station).where(F.col("r_seq").isNotNull())
    conds = report_conditions(BATCH)
    wide = (enriched.withColumns({f"c_{n}": c for n, c in conds.items()})
            .groupBy(*period).agg(*day_join.day_counts()))
    return day_join.to_long(wide, list(period), {"incidents": "count"})


def report_day_conditions(reports: DataFrame, station: str, rules: RuleSet | str = BATCH,
                          since=None) -> DataFrame:
    """Distinct (report date, condition) pairs of the station's accepted reports.

    This is the per-day exposure of the speed path: it is stored as distinct
    rows so that days reported in several micro-batches count once.
    """
    reps = reports.where(F.col("station") == F.lit(station)).withColumn("report_date",
                                                                        F.to_date("arrived_at"))
    if since is not None:
        reps = reps.where(F.col("report_date") >= F.lit(since).cast("date"))
    conds = report_conditions(rules, prefix="")
    met = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]), lambda x: x.isNotNull())
    return (reps.select("report_date", F.explode(met).alias("condition")).distinct())


def consistent_counts(incidents: DataFrame, reports: DataFrame, station: str, since=None) -> DataFrame:
    """Consistent counters: batch bands, event-time matching, de-duplicated incidents
    and per-day exposure; one row per (year, condition) with either count > 0."""
    return with_report_days(consistent_incident_counts(incidents, reports, station, since), reports, station, since)


def with_report_days(counts: DataFrame, reports: DataFrame, station: str, since=None) -> DataFrame:
    """The incident counts beside the days on which the station's reports met each condition."""
    return with_stored_days(counts.where(F.col("incidents") > 0), report_day_conditions(reports, station, BATCH, since))


def with_stored_days(counts: DataFrame, report_days: DataFrame) -> DataFrame:
    """(year, condition, incidents, days) from ``counts`` without days and (report_date, condition) rows.

    A year and condition has a row if either side has one; a day counts once.
    """
    days = (report_days.select("report_date", "condition").distinct()
            .groupBy(F.year("report_date").alias("year"), "condition").agg(F.count(F.lit(1)).alias("days")))
    out = counts.join(days, ["year", "condition"], "full")
    return out.select(F.col("year").cast("int"), "condition",
                      F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                      F.coalesce("days", F.lit(0)).cast("bigint").alias("days"))


def latest_per_id(incidents: DataFrame) -> DataFrame:
    """One row per non-null id from its message with the greatest seq."""
    latest = F.max_by(F.struct("crime_date", "primary_type", "location_description", "seq"), F.col("seq"))
    return (incidents.where(F.col("id").isNotNull()).groupBy("id").agg(latest.alias("m"))
            .select("id", "m.crime_date", "m.primary_type", "m.location_description", "m.seq"))
