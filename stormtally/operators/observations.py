"""Observation-table operators: station filter and classification.

Observations are one row per station and day.  They are small next to the
incidents (days x stations), but every operator stays a DataFrame plan so the
station filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormtally.functions.conditions import BATCH, FLAGS, RuleSet, band_exprs, condition_exprs
from stormtally.functions.dates import observation_date

MAIN_STATION = "990417"

RENAMED_MEASURES = {
    "meantemperature": "mean_temperature",
    "meanvisibility": "mean_visibility",
    "meanwindspeed": "mean_windspeed",
}


def for_station(obs: DataFrame, station: str) -> DataFrame:
    """Rows of one station, compared as text."""
    return obs.where(F.col("station") == F.lit(str(station)))


def before_day(day: dt.date) -> Column:
    """True for observation rows whose (year, month, day) sorts before ``day``."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return (y < day.year) | ((y == day.year) & ((m < day.month) | ((m == day.month) & (d < day.day))))


def conform(obs: DataFrame) -> DataFrame:
    """Rename the raw measure columns to the refined names."""
    return obs.select(*[F.col(c).alias(RENAMED_MEASURES.get(c, c)) for c in obs.columns])


def classify(obs: DataFrame, rules: RuleSet | str = BATCH) -> DataFrame:
    """The refined weather table: every row, measures renamed, nine band flags added."""
    refined = conform(obs).select("year", "month", "day", "station", "mean_temperature",
                                  "mean_visibility", "mean_windspeed", *FLAGS)
    return refined.withColumns(band_exprs(rules))


def with_conditions(obs: DataFrame, rules: RuleSet | str = BATCH,
                    temperature: str = "meantemperature",
                    visibility: str = "meanvisibility") -> DataFrame:
    """Add the 16 condition columns (prefixed ``c_``) and ``obs_date``."""
    exprs = condition_exprs(rules, temperature, visibility)
    return obs.withColumns({f"c_{n}": c for n, c in exprs.items()}).withColumn(
        "obs_date", observation_date())
