"""What single days and the length of a spell do to incidents, and weather filled in from neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormtally.functions.cells import safe_rate
from stormtally.functions.conditions import CONDITIONS, FLAGS, conditions_met
from stormtally.functions.dates import observation_date
from stormtally.operators import day_join
from stormtally.operators.nearest_station import distance, valid_position
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans.batch import incidents, observations
from stormtally.sources.tables import read_table

EARTH_KM = 6371
#: Measures of an observation, and the values from which on they mean "not measured".
MEASURES = {"temperature": 9999, "visibility": 999, "windspeed": 999}


def _met() -> Column:
    return conditions_met({c: F.col(f"c_{c}") for c in CONDITIONS})


def rate_influence_by_day(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Each yearly rate, and the day without which it would change most."""
    rows = day_join.rows_with_incidents(incidents(spark, tables_dir), day_join.station_rows(observations(spark, tables_dir), station))
    dated = (rows.select("year", "obs_date", "n", F.explode(_met()).alias("condition"))
             .groupBy("year", "condition", "obs_date").agg(F.sum("n").alias("i"), F.count(F.lit(1)).alias("d")))
    totals = dated.groupBy("year", "condition").agg(F.sum("i").alias("incidents"), F.sum("d").alias("days"))
    paired = rows.groupBy("year").agg(F.sum("n").alias("pairs")).where("pairs > 0").select("year")
    left = F.col("days") - F.col("d")
    # The change of the rate times days: exact enough for fractions of these sizes to compare as such.
    change = F.abs(F.col("days") * F.col("i") - F.col("incidents") * F.col("d")).cast("decimal(19,0)") / left.cast("decimal(18,0)")
    top = (dated.where(F.col("obs_date").isNotNull()).join(totals, ["year", "condition"]).where(left > 0)
           .groupBy("year", "condition")
           .agg(F.max_by(F.struct("obs_date", ((F.col("incidents") - F.col("i")) / left).alias("rate")),
                         F.struct(change, -F.unix_date("obs_date"))).alias("top")))
    return (totals.join(paired, "year").join(top, ["year", "condition"], "left")
            .select("year", "condition", "incidents", "days", safe_rate(F.col("incidents"), F.col("days")).alias("rate"),
                    F.col("top.obs_date").alias("top_date"), F.col("top.rate").alias("rate_without")))


def rates_by_spell_day(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Incidents per day on the first, second, third ... day of a spell of each condition.

    ``relative`` compares them with the average day of the same months.
    """
    rows = day_join.rows_with_incidents(incidents(spark, tables_dir), day_join.station_rows(observations(spark, tables_dir), station))
    days = (rows.where(F.col("obs_date").isNotNull()).groupBy("obs_date")
            .agg(F.max("n").alias("n"), *[F.max(f"c_{c}").alias(f"c_{c}") for c in CONDITIONS]))
    usual = days.groupBy(F.trunc("obs_date", "month").alias("month")).agg(F.avg("n").alias("usual"))
    met = (days.withColumn("month", F.trunc("obs_date", "month")).join(usual, "month")
           .select("obs_date", "n", "usual", F.explode(_met()).alias("condition")))
    # Days of a spell are as far apart as their numbers in the order of days.
    order = Window.partitionBy("condition").orderBy("obs_date")
    spells = met.withColumn("spell", F.unix_date("obs_date") - F.row_number().over(order))
    position = F.row_number().over(Window.partitionBy("condition", "spell").orderBy("obs_date"))
    counted = spells.withColumn("spell_day", position).groupBy("condition", "spell_day").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("incidents"), F.sum("usual").alias("usual"))
    return counted.select("condition", "spell_day", "days", "incidents", safe_rate(F.col("incidents"), F.col("days")).alias("rate"),
                          safe_rate(F.col("incidents"), F.col("usual")).alias("relative"))


def fill_missing_weather(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION, within_km: float = 100) -> DataFrame:
    """A station's weather on every day of its time, completed from the nearest station that has it.

    Each measure is filled by itself and the flags together; the ``*_station`` columns
    name where they come from.  ``plans.jobs.store_filled_weather`` writes it for the batch path.
    """
    places = read_table(spark, tables_dir, "stations").where(valid_position()).select("station", "latitude", "longitude")
    own = places.where(F.col("station") == F.lit(station)).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    km = F.round(EARTH_KM * distance(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6)
    near = (places.where(F.col("station") != F.lit(station)).join(F.broadcast(own)).select("station", km.alias("km"))
            .where(F.col("km") <= within_km)
            .unionByName(spark.range(1).select(F.lit(station).alias("station"), F.lit(-1.0).alias("km"))))
    rows = observations(spark, tables_dir).withColumn("obs_date", observation_date()).where(F.col("obs_date").isNotNull())
    series = rows.where(F.col("station") == F.lit(station)).agg(F.min("obs_date").alias("low"), F.max("obs_date").alias("high"))
    dates = series.where(F.col("low").isNotNull()).select(F.explode(F.sequence("low", "high")).alias("obs_date"))

    def valid(name: str) -> Column:
        value = F.col(f"mean{name}")
        return F.when((value < MEASURES[name]) & (value > float("-inf")), value)

    complete = F.lit(True)
    for flag in FLAGS:
        complete = complete & F.col(flag).isNotNull()
    per_day = rows.join(F.broadcast(near), "station").groupBy("station", "km", "obs_date").agg(
        *[F.array_sort(F.collect_set(valid(m))).alias(m) for m in MEASURES],
        *[F.max(F.when(complete, F.col(f))).alias(f) for f in FLAGS])
    sums = {m: F.aggregate(m, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(m), F.lit(0)) for m in MEASURES}
    per_day = per_day.withColumns(sums)

    def nearest(*names: str) -> Column:
        return F.min_by(F.struct("station", *names), F.when(F.col(names[0]).isNotNull(), F.struct("km", "station")))

    found = per_day.groupBy("obs_date").agg(*[nearest(m).alias(m) for m in MEASURES], nearest(*FLAGS).alias("flags"))
    columns = [c for m in MEASURES for c in (F.col(f"{m}.{m}").alias(f"mean_{m}"), F.col(f"{m}.station").alias(f"{m}_station"))]
    return dates.join(found, "obs_date", "left").select(
        "obs_date", *columns, *[F.col(f"flags.{f}").alias(f) for f in FLAGS], F.col("flags.station").alias("flags_station"))


def as_observations(filled: DataFrame, station: str = MAIN_STATION) -> DataFrame:
    """A filled series in the layout of the observations, so that the batch path can read it."""
    return filled.select(F.year("obs_date").cast("smallint").alias("year"), F.month("obs_date").cast("tinyint").alias("month"),
                         F.dayofmonth("obs_date").cast("tinyint").alias("day"), F.lit(station).alias("station"),
                         *[F.col(f"mean_{m}").alias(f"mean{m}") for m in MEASURES], *FLAGS)
