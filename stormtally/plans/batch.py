"""Batch path: typed incidents, refined weather, the day join and yearly view.

Each function reads the tables it needs from ``tables_dir`` and returns a
lazy DataFrame; writing is done by the callers in ``stormtally.plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.cells import rate_text, safe_rate
from stormtally.functions.conditions import BATCH, CONDITIONS, FLAGS, band_exprs
from stormtally.functions.dates import observation_date, strict_day
from stormtally.operators import day_join
from stormtally.operators.incidents import drop_incomplete, incidents_per_day as per_day
from stormtally.operators.incidents import type_incidents
from stormtally.operators.joins import broadcast_if_small
from stormtally.operators.observations import MAIN_STATION, before_day, classify, conform, for_station
from stormtally.sources.tables import read_table

YEARLY_VIEW_COLUMNS = (["year"] + [f"{c}_crime" for c in CONDITIONS]
                       + [f"{c}_count" for c in CONDITIONS])


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_csv")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def load_typed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident line typed: id as bigint (NULL when not an integer), text kept."""
    return type_incidents(incidents(spark, tables_dir))


def load_complete_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incidents that have both a date and a type."""
    return type_incidents(drop_incomplete(incidents(spark, tables_dir)))


def classify_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observation rows with renamed measures and the nine batch band flags."""
    return classify(observations(spark, tables_dir), BATCH)


def exposure_by_year(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Per year: observed rows of the station meeting each of the 16 conditions."""
    rows = day_join.station_rows(observations(spark, tables_dir), station)
    return rows.groupBy("year").agg(*day_join.day_counts())


def join_incidents_to_weather(spark: SparkSession, tables_dir: str,
                              station: str = MAIN_STATION) -> DataFrame:
    """Every incident with a day, paired with each observation row of the station that day.

    The observation side is bounded by the station's days; it is broadcast
    after its size is measured, so the incident table is never shuffled.
    """
    inc = (incidents(spark, tables_dir)
           .select(strict_day("date").alias("obs_date"), "primary_type")
           .where(F.col("obs_date").isNotNull()))
    obs = (conform(for_station(observations(spark, tables_dir), station))
           .withColumn("obs_date", observation_date()))
    obs = obs.where(F.col("obs_date").isNotNull())
    joined = inc.join(broadcast_if_small(obs), "obs_date", "inner")
    return joined.select("year", "month", "day", "primary_type", "mean_temperature",
                         "mean_visibility", "mean_windspeed", *FLAGS,
                         *[c.alias(n) for n, c in band_exprs(BATCH).items()])


def joined_row_count(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Number of incident-observation pairs of the day join."""
    rows = day_join.rows_with_incidents(incidents(spark, tables_dir),
                                        day_join.station_rows(observations(spark, tables_dir), station))
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))


def yearly_view(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The 33-column yearly view: 16 incident counters and 16 day counters per year."""
    wide = day_join.yearly_wide(incidents(spark, tables_dir), observations(spark, tables_dir), station)
    return wide.select(*YEARLY_VIEW_COLUMNS)


def yearly_long(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The yearly view in long form: (year, condition, incidents, days)."""
    return day_join.yearly_long(incidents(spark, tables_dir), observations(spark, tables_dir), station)


def yearly_long_before(spark: SparkSession, tables_dir: str, cutoff: dt.date,
                       station: str = MAIN_STATION) -> DataFrame:
    """The long yearly view of the days before ``cutoff``."""
    inc = incidents(spark, tables_dir).where(strict_day("date") < F.lit(cutoff))
    obs = observations(spark, tables_dir).where(before_day(cutoff))
    return day_join.yearly_long(inc, obs, station)


def rebuild_batch_view(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The result of the whole batch path, as the long yearly view."""
    return yearly_long(spark, tables_dir, station)


def condition_rates_long(spark: SparkSession, tables_dir: str,
                         station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day for every year and condition."""
    return yearly_long(spark, tables_dir, station).withColumn(
        "rate", safe_rate(F.col("incidents"), F.col("days")))


def rate_lookup(spark: SparkSession, tables_dir: str, year: int = 2024,
                station: str = MAIN_STATION) -> DataFrame:
    """One year's incidents, days and rate per condition (no rows when the year has no pairs).

    Only incident lines whose text starts with the year are scanned for day
    counts; the year filter on observations reaches the Parquet scan.
    """
    inc = incidents(spark, tables_dir).where(F.col("date").startswith(f"{int(year):04d}"))
    obs = observations(spark, tables_dir).where(F.col("year") == int(year))
    long = day_join.yearly_long(inc, obs, station)
    return (long.where(F.col("year") == int(year))
            .select("condition", "incidents", "days",
                    safe_rate(F.col("incidents"), F.col("days")).alias("rate")))


def rate_report_from_wide(wide: DataFrame, key: str = "year") -> DataFrame:
    """One row per key with the 16 rates as two-decimal text in display order."""
    return wide.select(key, *[rate_text(F.col(f"{c}_crime"), F.col(f"{c}_count")).alias(c)
                              for c in CONDITIONS])


def rate_report(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The display report: one row per year, 16 rates as text (' - ' without days)."""
    return rate_report_from_wide(yearly_view(spark, tables_dir, station))


def preview_incidents(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` typed incidents by id then date (a top-n, not a sort of the table)."""
    typed = type_incidents(incidents(spark, tables_dir)).select("id", "crime_date")
    return typed.orderBy(F.col("id").asc_nulls_last(), F.col("crime_date").asc_nulls_last()).limit(n)


def incidents_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident lines per calendar day; lines without a readable day are left out."""
    return per_day(incidents(spark, tables_dir))


def unmatched_incidents_by_year(spark: SparkSession, tables_dir: str,
                                station: str = MAIN_STATION) -> DataFrame:
    """Per year of an incident day: incident lines, and those whose day the station did not observe."""
    days = per_day(incidents(spark, tables_dir))
    observed = (day_join.station_rows(observations(spark, tables_dir), station)
                .select("obs_date").where(F.col("obs_date").isNotNull()).distinct()
                .withColumn("observed", F.lit(True)))
    joined = days.join(observed, "obs_date", "left")
    return (joined.groupBy(F.year("obs_date").alias("year"))
            .agg(F.sum("incidents").cast("bigint").alias("incidents"),
                 F.sum(F.when(F.col("observed").isNull(), F.col("incidents")).otherwise(0))
                 .cast("bigint").alias("unmatched")))
