"""Queries on the published versions of incident records, which arrive late and are corrected later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.cells import safe_rate
from stormtally.functions.dates import strict_day
from stormtally.functions.text import clean_label
from stormtally.operators import day_join
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans.batch import observations
from stormtally.plans.feed import incident_updates

#: Delays of publication, in days, within which incidents are counted.
LATEST = 30


def counted_versions(updates: DataFrame, columns: dict[str, Column], first: bool = False) -> DataFrame:
    """``columns`` of the last (or ``first``) version of each record; versions without an id are records of their own."""
    rows = updates.select("id", F.struct("updated_at", "version_id").alias("v"), F.struct(*[c.alias(n) for n, c in columns.items()]).alias("r"))
    chosen = (F.min_by if first else F.max_by)("r", "v").alias("r")
    named = rows.where(F.col("id").isNotNull()).groupBy("id").agg(chosen).select("r.*")
    return named.unionByName(rows.where(F.col("id").isNull()).select("r.*"))


def rates_by_type(counts: DataFrame, obs: DataFrame, station: str) -> DataFrame:
    """Incidents per observed day by year, offence type and condition from counts (obs_date, primary_type, n)."""
    rows = day_join.station_rows(obs, station)
    crime = (rows.join(counts, "obs_date").groupBy("year", "primary_type").agg(*day_join.crime_sums()))
    days = rows.groupBy("year").agg(*day_join.day_counts())
    long = day_join.to_long(crime.join(days, "year"), ["year", "primary_type"], {"incidents": "crime", "days": "count"})
    return long.where(F.col("incidents") > 0).withColumn("rate", safe_rate(F.col("incidents"), F.col("days")))


def correct_live_counts(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day by offence type and condition, each record as published last.

    ``streaming.corrections`` keeps the same counters as versions arrive.
    """
    last = counted_versions(incident_updates(spark, tables_dir),
                            {"obs_date": strict_day("date"), "primary_type": clean_label("primary_type")})
    counts = last.where(F.col("obs_date").isNotNull()).groupBy("obs_date", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    return rates_by_type(counts, observations(spark, tables_dir), station)


def nowcast_recent_incidents(spark: SparkSession, tables_dir: str, today: str = "2024-12-01") -> DataFrame:
    """How many incidents the 30 days up to ``today`` will have had once all are published.

    Of earlier incidents it is known by what factor their number grew from one day after
    the incident to the next.  The factors still ahead of a date are applied to what has
    been published of it so far.
    """
    day = dt.date.fromisoformat(today)
    updates = incident_updates(spark, tables_dir)
    first = counted_versions(updates, {"day": strict_day("date"), "seen": F.to_date("updated_at")}, first=True)
    counts = (first.select("day", F.date_diff("seen", "day").alias("delay")).where(F.col("delay").between(0, LATEST))
              .groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n")))
    start = updates.agg(F.min(F.to_date("updated_at")).alias("start"))

    left = F.date_diff(F.lit(day), "day")
    step, n = F.col("step"), F.col("n")
    factors = (counts.join(F.broadcast(start), F.col("day") >= F.col("start")).where(left >= 1)
               .withColumn("step", F.explode(F.sequence(F.lit(0), F.least(left - 1, F.lit(LATEST - 1)))))
               .groupBy("step").agg(F.sum(F.when(F.col("delay") <= step + 1, n)).alias("after"),
                                    F.sum(F.when(F.col("delay") <= step, n)).alias("before"))
               .agg(F.map_from_entries(F.collect_list(F.struct("step", F.try_divide("after", "before")))).alias("growth")))

    published = F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), n)), F.lit(0)).alias("published")
    days = spark.range(LATEST).select(F.date_sub(F.lit(day), F.col("id").cast("int")).alias("day"), F.col("id").cast("int").alias("age"))
    ahead = F.filter(F.sequence(F.lit(0), F.lit(LATEST - 1)), lambda k: k >= F.col("age"))
    expected = F.aggregate(ahead, F.col("published").cast("double"), lambda total, k: total * F.try_element_at("growth", k))
    return (days.join(counts, "day", "left").groupBy("day", "age").agg(published, F.coalesce(F.sum("n"), F.lit(0)).alias("eventual"))
            .join(F.broadcast(factors)).select(F.col("day").alias("incident_date"), "published", expected.alias("expected"), "eventual"))
