"""The day join: incidents matched to one station's observation rows by day.

Instead of joining every incident row to its day's observation (and storing
that join), incidents are first counted per day (a partially aggregated
group-by over the large table), and the per-day counts are joined to the
station's observation rows.  Both sides of the join are bounded by the number
of calendar days, not by the incident volume, so adaptive execution can
broadcast whichever side it measures as small.  An observation row that
matches k incidents carries ``n = k``; the joined-pair counts of every report
are sums of ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormtally.functions.conditions import BATCH, CONDITIONS, RuleSet, stack_expr
from stormtally.operators.incidents import incidents_per_day
from stormtally.operators.observations import for_station, with_conditions


def station_rows(obs: DataFrame, station: str, rules: RuleSet | str = BATCH) -> DataFrame:
    """Observation rows of ``station`` with ``obs_date``, int ``year`` and ``c_*`` conditions."""
    return with_conditions(for_station(obs, station), rules).withColumn(
        "year", F.col("year").cast("int"))


def rows_with_incidents(incidents: DataFrame, rows: DataFrame) -> DataFrame:
    """Each station row with ``n`` = incidents on its day (0 when none).

    Rows with an invalid date never match and keep ``n = 0``.
    """
    per_day = incidents_per_day(incidents).withColumnRenamed("incidents", "n")
    return (rows.join(per_day, "obs_date", "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def grouped_pairs(incidents: DataFrame, rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """(station row, group) pairs with ``n`` = incidents of that group on the row's day.

    Only groups with at least one incident that day appear.
    """
    per_day = incidents_per_day(incidents, by).withColumnRenamed("incidents", "n")
    return rows.join(per_day, "obs_date", "inner")


def crime_sums(conditions: tuple[str, ...] = CONDITIONS, n: str = "n") -> list[Column]:
    """sum of n over rows meeting each condition, named ``<c>_crime``."""
    return [F.sum(F.when(F.col(f"c_{c}"), F.col(n)).otherwise(F.lit(0))).cast("bigint")
            .alias(f"{c}_crime") for c in conditions]


def day_counts(conditions: tuple[str, ...] = CONDITIONS) -> list[Column]:
    """count of rows meeting each condition, named ``<c>_count``."""
    return [F.count_if(F.col(f"c_{c}")).cast("bigint").alias(f"{c}_count") for c in conditions]


def to_long(wide: DataFrame, keys: list[str], pattern: dict[str, str],
            conditions: tuple[str, ...] = CONDITIONS) -> DataFrame:
    """Unpivot ``<c>_<suffix>`` columns into (keys..., condition, value columns...).

    ``pattern`` maps output value column -> wide column suffix, e.g.
    {"incidents": "crime", "days": "count"}.
    """
    names = list(pattern)
    pairs = [(c, ", ".join(f"`{c}_{pattern[v]}`" for v in names)) for c in conditions]
    return wide.selectExpr(*[f"`{k}`" for k in keys], stack_expr(pairs, "condition", names))


def yearly_wide(incidents: DataFrame, obs: DataFrame, station: str,
                rules: RuleSet | str = BATCH) -> DataFrame:
    """Per year with at least one pair: ``pairs`` and the 32 counters of the yearly view."""
    rows = rows_with_incidents(incidents, station_rows(obs, station, rules))
    return (rows.groupBy("year")
            .agg(F.sum("n").cast("bigint").alias("pairs"), *crime_sums(), *day_counts())
            .where(F.col("pairs") > 0))


def yearly_long(incidents: DataFrame, obs: DataFrame, station: str,
                rules: RuleSet | str = BATCH) -> DataFrame:
    """(year, condition, incidents, days) for every year with pairs and all 16 conditions."""
    wide = yearly_wide(incidents, obs, station, rules)
    return to_long(wide, ["year"], {"incidents": "crime", "days": "count"})
