"""The batch stages as ORC tables in Spark's catalog, and an audit of what reaches each.

Every stage reads its input from the catalog by table name, so a stage can be run
again, inspected or queried with SQL on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.conditions import BATCH, CONDITIONS, condition_exprs
from stormtally.functions.dates import observation_date, strict_day
from stormtally.operators import day_join
from stormtally.operators.observations import MAIN_STATION, for_station
from stormtally.plans import batch
from stormtally.sources.tables import overwrite_catalog_table

STAGES = ("incidents", "weather", "weather_by_year", "incidents_weather", "incidents_by_year")


def _station_weather(weather: DataFrame, station: str) -> DataFrame:
    """The refined weather of one station with the 16 conditions, int year and date (null if not a real one)."""
    met = {f"c_{name}": c for name, c in condition_exprs(BATCH).items()}
    return for_station(weather, station).withColumns(met).select(
        F.col("year").cast("int").alias("year"), observation_date().alias("obs_date"), *met)


def store_batch_stages(spark: SparkSession, tables_dir: str, database: str = "default",
                       station: str = MAIN_STATION) -> None:
    """Run the batch path stage by stage, each replacing its table of STAGES in ``database``.

    These are the typed incidents, the refined weather of all stations, the station's
    days under each condition by year, each incident with the weather of its day, and
    the yearly view.
    """
    def store(name: str, rows: DataFrame) -> DataFrame:
        overwrite_catalog_table(rows, f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    incidents = store("incidents", batch.load_typed_incidents(spark, tables_dir))
    weather = _station_weather(store("weather", batch.classify_observations(spark, tables_dir)), station)
    exposure = store("weather_by_year", weather.groupBy("year").agg(*day_join.day_counts()))
    dated = incidents.select(strict_day("crime_date").alias("obs_date"), "primary_type")
    joined = store("incidents_weather", dated.join(weather, "obs_date"))
    counts = joined.groupBy("year").agg(*[F.count_if(f"c_{c}").alias(f"{c}_crime") for c in CONDITIONS])
    store("incidents_by_year", counts.join(exposure, "year").select(*batch.YEARLY_VIEW_COLUMNS))


def _audit(incidents: DataFrame, weather: DataFrame, pairs: DataFrame, view: DataFrame) -> DataFrame:
    """Rows per year in each stage; ``pairs`` holds (year, n) of the joined rows."""
    observed = weather.where(F.col("obs_date").isNotNull()).select("obs_date", F.lit(True).alias("seen")).distinct()
    days = (incidents.groupBy(strict_day("crime_date").alias("obs_date")).agg(F.count(F.lit(1)).alias("n"))
            .join(observed, "obs_date", "left"))
    parts = [days.select(F.year("obs_date").alias("year"), F.col("n").alias("incidents"),
                         F.when(F.col("seen").isNull(), F.col("n")).alias("unmatched")),
             weather.select("year", F.lit(1).alias("observed")),
             pairs.select("year", F.col("n").alias("joined")),
             view.select("year", F.lit(1).alias("in_view"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ("incidents", "observed", "joined", "unmatched")
    return rows.groupBy("year").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                                    (F.count("in_view") > 0).alias("in_view"))


def audit_stored_stages(spark: SparkSession, database: str = "default", station: str = MAIN_STATION) -> DataFrame:
    """Per year, the rows that reached each stored stage, and the incidents whose day was not observed."""
    incidents, weather, _, joined, view = (spark.table(f"{database}.{name}") for name in STAGES)
    return _audit(incidents, _station_weather(weather, station),
                  joined.groupBy("year").agg(F.count(F.lit(1)).alias("n")), view)


def audit_batch_stages(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The same audit straight from the input tables, without storing the stages."""
    weather = _station_weather(batch.classify_observations(spark, tables_dir), station)
    pairs = (day_join.rows_with_incidents(batch.incidents(spark, tables_dir), weather)
             .groupBy("year").agg(F.sum("n").alias("n")).where(F.col("n") > 0))
    return _audit(batch.load_typed_incidents(spark, tables_dir), weather, pairs, pairs)
