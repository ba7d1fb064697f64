"""Data-quality reports and clean-up of the incident and observation tables.

The incident extract has overlapping pages, stray header lines, repeated ids
and dates in several layouts; observations have repeated and corrected
station-days, missing days, NULL/NaN measures and sentinel values.  These
jobs count, quarantine or merge such rows.  All are partially aggregated
group-bys: a hot key (one id, one file, one day) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.dates import observation_date, strict_day
from stormtally.functions.text import clean_label, is_blank, parse_long, text_shape
from stormtally.operators.repeats import split_repeated
from stormtally.plans.batch import incidents, observations

MEASURES = ("meantemperature", "meanvisibility", "meanwindspeed")
FLAG_COLUMNS = ("fog", "rain", "snow", "hail", "thunder", "tornado")
OBSERVATION_COLUMNS = ("year", "month", "day", "station") + MEASURES + FLAG_COLUMNS


def _checks() -> dict[str, F.Column]:
    return {
        "header": F.coalesce(F.col("id") == F.lit("id"), F.lit(False)),
        "bad_id": parse_long("id").isNull(),
        "bad_date": strict_day("date").isNull(),
        "missing_type": is_blank("primary_type"),
    }


def reject_reason() -> F.Column:
    """First failing load check of an incident line, NULL when it passes all."""
    expr = None
    for name, test in _checks().items():
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def incident_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page file: lines, and lines failing each load check."""
    checks = _checks()
    return (incidents(spark, tables_dir).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(checks["header"]).alias("header_rows"),
                 F.count_if(checks["bad_id"]).alias("bad_id"),
                 F.count_if(checks["bad_date"]).alias("bad_date"),
                 F.count_if(checks["missing_type"]).alias("missing_type")))


def split_incidents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows, quarantined lines with reason) of an incident extract."""
    tagged = raw.withColumn("reason", reject_reason())
    clean = (tagged.where(F.col("reason").isNull())
             .select(parse_long("id").alias("id"), F.col("date").alias("crime_date"),
                     "primary_type", "location_description"))
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "id", "date", "primary_type", "location_description", "source_file", "reason")
    return clean, bad


def quarantine_bad_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident lines failing a load check, with the first failing check."""
    return split_incidents(incidents(spark, tables_dir))[1]


def duplicate_incident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more lines: copies, distinct versions and distinct files.

    Ids alone are counted first, so only lines of repeated ids are looked at in full.
    Those are reduced to distinct (id, version, file) with counts, then grouped by id;
    all steps combine map-side, so a hot id is never gathered.
    """
    raw = incidents(spark, tables_dir).withColumn("id", parse_long("id")).where(F.col("id").isNotNull())
    repeated = raw.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1).select("id")
    raw = raw.join(repeated, "id", "left_semi")
    per_version_file = (raw.groupBy("id", "date", "primary_type", "location_description", "source_file")
                        .agg(F.count(F.lit(1)).alias("copies")))
    per_version = (per_version_file.groupBy("id", "date", "primary_type", "location_description")
                   .agg(F.sum("copies").alias("copies")))
    per_file = per_version_file.groupBy("id", "source_file").agg(F.sum("copies").alias("copies"))
    versions = per_version.groupBy("id").agg(F.sum("copies").cast("bigint").alias("copies"),
                                             F.count(F.lit(1)).alias("versions"))
    files = per_file.groupBy("id").agg(F.count(F.lit(1)).alias("files"))
    return versions.join(files, "id").select("id", "copies", "versions", "files")


def dedupe_incidents(raw: DataFrame) -> DataFrame:
    """One current row per integer id: the version in the greatest page file.

    Most ids are on one line, which is the current row as it stands.  Only lines of
    ids that may repeat are grouped, so the others' texts are never shuffled.
    """
    typed = raw.withColumn("id", parse_long("id")).where(F.col("id").isNotNull())
    repeated, single = split_repeated(typed, "id")
    latest = F.max_by(F.struct("date", "primary_type", "location_description"), F.col("source_file"))
    merged = repeated.groupBy("id").agg(latest.alias("v"), F.max("source_file").alias("source_file"),
                                        F.count(F.lit(1)).alias("copies"))
    # As in the groups, a line of no file has no current version.
    version = F.when(F.col("source_file").isNotNull(), F.struct("date", "primary_type", "location_description"))
    kept = single.select("id", version.alias("v"), "source_file", F.lit(1).cast("bigint").alias("copies"))
    return merged.unionByName(kept).select(
        "id", F.col("v.date").alias("crime_date"), F.col("v.primary_type").alias("primary_type"),
        F.col("v.location_description").alias("location_description"), "source_file", "copies")


def dedupe_incidents_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated incident lines merged into one current row per id."""
    return dedupe_incidents(incidents(spark, tables_dir))


def type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw offence type spelling, its cleaned form and how many lines use it."""
    return (incidents(spark, tables_dir).groupBy(F.col("primary_type").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", clean_label("raw").alias("cleaned"), "rows"))


def incidents_without_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose date cannot be read, grouped by the shape of the date text."""
    raw = incidents(spark, tables_dir).select("date")
    return (raw.where(strict_day("date").isNull())
            .groupBy(text_shape("date").alias("shape")).agg(F.count(F.lit(1)).alias("rows")))


def duplicate_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with several rows, and how many of them are distinct.

    Rows are reduced to distinct full rows first (grouping treats NULL as
    equal to NULL and NaN as equal to NaN), then counted per station-day.
    """
    obs = observations(spark, tables_dir)
    distinct_rows = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("station", "year", "month", "day")
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def _valid_days(obs: DataFrame) -> DataFrame:
    return obs.select("station", observation_date().alias("obs_date")).where(F.col("obs_date").isNotNull())


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last valid day, distinct valid days and all rows."""
    obs = observations(spark, tables_dir).withColumn("obs_date", observation_date())
    valid_days = obs.where(F.col("obs_date").isNotNull()).select("station", "obs_date").distinct()
    days = valid_days.groupBy("station").agg(F.min("obs_date").alias("first_day"),
                                             F.max("obs_date").alias("last_day"),
                                             F.count(F.lit(1)).alias("days"))
    rows = obs.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    return days.join(rows, "station").select("station", "first_day", "last_day", "days", "rows")


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days per station and year inside each station's observed range."""
    days = _valid_days(observations(spark, tables_dir)).distinct()
    observed = days.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"))
    ranges = days.groupBy("station").agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi"))
    years = ranges.select("station", "lo", "hi",
                          F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("year"))
    start = F.greatest(F.col("lo"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    end = F.least(F.col("hi"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    expected = years.select("station", "year", (F.datediff(end, start) + 1).cast("bigint").alias("expected_days"))
    return (expected.join(observed, ["station", "year"], "left")
            .select("station", F.col("year").cast("int"), "expected_days",
                    F.coalesce("observed_days", F.lit(0)).cast("bigint").alias("observed_days"))
            .withColumn("missing_days", F.col("expected_days") - F.col("observed_days")))


def observation_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows with invalid dates, NULL/NaN/sentinel measures or NULL flags."""
    obs = observations(spark, tables_dir)
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
        any_nan = any_nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))

    def ge(m, v):
        return F.coalesce(~F.isnan(F.col(m)) & (F.col(m) >= v), F.lit(False))

    sentinel = ge("meantemperature", 9999) | ge("meanvisibility", 999) | ge("meanwindspeed", 999)
    null_flag = F.lit(False)
    for f in FLAG_COLUMNS:
        null_flag = null_flag | F.col(f).isNull()
    return obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(observation_date().isNull()).alias("invalid_date"),
        F.count_if(any_null).alias("null_measure"),
        F.count_if(any_nan).alias("nan_measure"),
        F.count_if(sentinel).alias("sentinel"),
        F.count_if(null_flag).alias("null_flag"))
