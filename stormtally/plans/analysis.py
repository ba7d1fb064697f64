"""Analyses of incidents per observed day beyond the yearly view.

All of them reuse the day join: incidents are counted per day (and per
type, place or hour where needed) before they meet the station's
observation rows, so the large table is scanned once for the columns used
and shuffled only as partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormtally.functions.cells import safe_rate
from stormtally.functions.conditions import BATCH, CONDITIONS, SPEED, condition_exprs, conditions_met, measure
from stormtally.operators import day_join
from stormtally.operators.nearest_station import nearest_station
from stormtally.operators.observations import MAIN_STATION, for_station, with_conditions
from stormtally.functions.dates import strict_day
from stormtally.functions.text import hashed_id
from stormtally.plans.batch import incidents, observations, yearly_long
from stormtally.plans.feed import incident_updates
from stormtally.plans.published import counted_versions
from stormtally.sources.tables import read_table

# Predictors of the Poisson model, baseline bands (visibility_clean,
# temp_chilly) left out.
POISSON_TERMS = ("intercept", "fog", "rain", "snow", "hail", "thunder", "tornado",
                 "visibility_moderate", "visibility_low", "visibility_poor",
                 "temp_very_cold", "temp_cold", "temp_warm", "temp_hot")


def _rows(spark, tables_dir, station, rules=BATCH):
    return day_join.station_rows(observations(spark, tables_dir), station, rules)


def _rows_n(spark, tables_dir, station):
    return day_join.rows_with_incidents(incidents(spark, tables_dir), _rows(spark, tables_dir, station))


def _rated(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", safe_rate(F.col("incidents"), F.col("days")))


def monthly_condition_rates(spark: SparkSession, tables_dir: str,
                            station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day per (year, month, condition) with at least one day."""
    rows = _rows_n(spark, tables_dir, station).withColumn("month", F.col("month").cast("int"))
    wide = rows.groupBy("year", "month").agg(*day_join.crime_sums(), *day_join.day_counts())
    long = day_join.to_long(wide, ["year", "month"], {"incidents": "crime", "days": "count"})
    return _rated(long.where(F.col("days") > 0))


def weekday_condition_rates(spark: SparkSession, tables_dir: str,
                            station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day per ISO weekday and condition, over all years."""
    rows = (_rows_n(spark, tables_dir, station).where(F.col("obs_date").isNotNull())
            .withColumn("weekday", ((F.dayofweek("obs_date") + 5) % 7 + 1).cast("int")))
    wide = rows.groupBy("weekday").agg(*day_join.crime_sums(), *day_join.day_counts())
    long = day_join.to_long(wide, ["weekday"], {"incidents": "crime", "days": "count"})
    return _rated(long.where(F.col("days") > 0))


def rates_by_temperature_degree(spark: SparkSession, tables_dir: str,
                                station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day by whole-degree mean temperature."""
    rows = _rows_n(spark, tables_dir, station)
    t = F.col("meantemperature")
    rows = rows.where(t.isNotNull() & ~F.isnan(t)).withColumn("degree", F.floor(t).cast("int"))
    out = rows.groupBy("degree").agg(F.sum("n").cast("bigint").alias("incidents"),
                                     F.count(F.lit(1)).alias("days"))
    return _rated(out)


def top_incident_days(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION,
                      n: int = 20) -> DataFrame:
    """The ``n`` observation rows with the most incidents, with the conditions they meet."""
    rows = _rows_n(spark, tables_dir, station).where(F.col("obs_date").isNotNull())
    met = conditions_met({c: F.col(f"c_{c}") for c in CONDITIONS})
    return (rows.select("obs_date", F.col("n").alias("incidents"),
                        F.col("meantemperature").alias("mean_temperature"),
                        met.alias("conditions"))
            .orderBy(F.col("incidents").desc(), F.col("obs_date").asc(),
                     F.col("mean_temperature").asc_nulls_last())
            .limit(n))


def _grouped_long(spark, tables_dir, station, by: tuple[str, ...], keys: list[str]):
    """Per (keys..., condition): pairs meeting the condition, for groups ``by`` of incidents."""
    pairs = day_join.grouped_pairs(incidents(spark, tables_dir), _rows(spark, tables_dir, station), by)
    wide = pairs.groupBy(*keys).agg(*day_join.crime_sums())
    return day_join.to_long(wide, keys, {"incidents": "crime"})


def _days_long(spark, tables_dir, station, keys: list[str]):
    wide = _rows(spark, tables_dir, station).groupBy(*keys).agg(*day_join.day_counts())
    return day_join.to_long(wide, keys, {"days": "count"})


def incidents_by_type_and_condition(spark: SparkSession, tables_dir: str,
                                    station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day for each cleaned offence type, year and condition."""
    inc = _grouped_long(spark, tables_dir, station, ("type",), ["year", "type"])
    days = _days_long(spark, tables_dir, station, ["year"])
    out = inc.where(F.col("incidents") > 0).join(days, ["year", "condition"], "left")
    return _rated(out.select("year", F.col("type").alias("primary_type"), "condition",
                             "incidents", F.coalesce("days", F.lit(0)).alias("days")))


def location_condition_rates(spark: SparkSession, tables_dir: str,
                             station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day for each cleaned place and condition, over all years."""
    inc = _grouped_long(spark, tables_dir, station, ("place",), ["place"])
    wide_days = _rows(spark, tables_dir, station).agg(*day_join.day_counts())
    days = day_join.to_long(wide_days, [], {"days": "count"})
    out = inc.where(F.col("incidents") > 0).join(days, ["condition"], "left")
    return _rated(out.select("place", "condition", "incidents",
                             F.coalesce("days", F.lit(0)).alias("days")))


def top_types_per_condition(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION,
                            k: int = 5) -> DataFrame:
    """The ``k`` most frequent cleaned offence types under each condition, over all years."""
    inc = _grouped_long(spark, tables_dir, station, ("type",), ["type"])
    inc = inc.where(F.col("type").isNotNull() & (F.col("incidents") > 0))
    w = Window.partitionBy("condition").orderBy(F.col("incidents").desc(), F.col("type").asc())
    return (inc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("condition", F.col("rank").cast("int"), F.col("type").alias("primary_type"),
                    "incidents"))


def hourly_profile_by_condition(spark: SparkSession, tables_dir: str,
                                station: str = MAIN_STATION) -> DataFrame:
    """Share of each condition's incidents falling in each hour of the day."""
    inc = _grouped_long(spark, tables_dir, station, ("hour",), ["hour"])
    inc = inc.where(F.col("incidents") > 0)
    total = Window.partitionBy("condition")
    return inc.select("condition", F.col("hour").cast("int"), "incidents",
                      (F.col("incidents") / F.sum("incidents").over(total)).alias("share"))


def relative_risk_by_condition(spark: SparkSession, tables_dir: str,
                               station: str = MAIN_STATION) -> DataFrame:
    """Each condition's incidents per day against the year's overall incidents per observed day."""
    rows = _rows_n(spark, tables_dir, station)
    wide = (rows.groupBy("year")
            .agg(F.sum("n").cast("bigint").alias("all_incidents"),
                 F.count(F.lit(1)).alias("all_days"),
                 *day_join.crime_sums(), *day_join.day_counts())
            .where(F.col("all_incidents") > 0))
    long = day_join.to_long(wide, ["year", "all_incidents", "all_days"],
                            {"incidents": "crime", "days": "count"})
    rate = safe_rate(F.col("incidents"), F.col("days"))
    base = safe_rate(F.col("all_incidents"), F.col("all_days"))
    return long.select("year", "condition", rate.alias("rate"), base.alias("base_rate"),
                       (rate / base).alias("relative"))


def year_over_year_rate_change(spark: SparkSession, tables_dir: str,
                               station: str = MAIN_STATION) -> DataFrame:
    """Change of each condition's rate against the previous year (both years with pairs)."""
    long = _rated(yearly_long(spark, tables_dir, station))
    prev = long.select((F.col("year") + 1).alias("year"), "condition",
                       F.col("rate").alias("prev_rate"))
    return (long.join(prev, ["year", "condition"], "inner")
            .select("year", "condition", "rate", "prev_rate",
                    (F.col("rate") - F.col("prev_rate")).alias("change")))


def rolling_condition_rates_30d(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION,
                                window_days: int = 30) -> DataFrame:
    """Trailing ``window_days`` incidents per observed day, for each observed date and condition.

    Rows are first reduced to one row per date (sums over that date's rows), then
    a range window over the day number runs per condition.  The window input is
    bounded by the number of observed dates, whatever the incident volume.
    """
    rows = _rows_n(spark, tables_dir, station).where(F.col("obs_date").isNotNull())
    wide = rows.groupBy("obs_date").agg(*day_join.crime_sums(), *day_join.day_counts())
    long = day_join.to_long(wide, ["obs_date"], {"incidents": "crime", "days": "count"})
    w = (Window.partitionBy("condition").orderBy(F.unix_date("obs_date"))
         .rangeBetween(-(window_days - 1), 0))
    out = long.select("obs_date", "condition",
                      F.sum("incidents").over(w).cast("bigint").alias("incidents"),
                      F.sum("days").over(w).cast("bigint").alias("days"))
    return _rated(out)


def condition_cooccurrence(spark: SparkSession, tables_dir: str,
                           station: str = MAIN_STATION) -> DataFrame:
    """Rows meeting both conditions a < b, per year, for pairs met together at least once.

    One aggregation computes the 120 pair counts per year; the result is
    unpivoted afterwards, so observation rows are never exploded into pairs.
    """
    names = sorted(CONDITIONS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    rows = _rows(spark, tables_dir, station)
    aggs = [F.count_if(F.col(f"c_{a}") & F.col(f"c_{b}")).alias(f"p_{a}__{b}") for a, b in pairs]
    wide = rows.groupBy("year").agg(*aggs)
    body = ", ".join(f"'{a}', '{b}', `p_{a}__{b}`" for a, b in pairs)
    long = wide.selectExpr("year", f"stack({len(pairs)}, {body}) as (condition_a, condition_b, days)")
    return long.where(F.col("days") > 0).select("year", "condition_a", "condition_b",
                                                F.col("days").cast("bigint"))


def multi_station_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed rows per station, year and condition, across all stations."""
    obs = observations(spark, tables_dir)
    exprs = condition_exprs(BATCH, "meantemperature", "meanvisibility")
    wide = (obs.withColumns({f"c_{n}": c for n, c in exprs.items()})
            .groupBy("station", F.col("year").cast("int").alias("year"))
            .agg(*day_join.day_counts()))
    long = day_join.to_long(wide, ["station", "year"], {"days": "count"})
    return long.where(F.col("days") > 0)


def station_exposure_overlap(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Days on which some stations, but not all, report a condition.

    ``chosen_meets`` tells whether ``station`` does; it is NULL without a row of that day.
    """
    rows = with_conditions(observations(spark, tables_dir)).where(F.col("obs_date").isNotNull())
    per_station = rows.groupBy("obs_date", "station").agg(
        *[F.bool_or(F.coalesce(f"c_{c}", F.lit(False))).alias(f"c_{c}") for c in CONDITIONS])
    chosen = F.col("station") == F.lit(station)
    wide = per_station.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("stations"), *day_join.day_counts(),
        *[F.bool_or(F.when(chosen, F.col(f"c_{c}"))).alias(f"{c}_chosen") for c in CONDITIONS])
    long = day_join.to_long(wide, ["obs_date", "stations"], {"meeting": "count", "chosen_meets": "chosen"})
    return (long.where((F.col("meeting") > 0) & (F.col("meeting") < F.col("stations")))
            .select("obs_date", "condition", "stations", "meeting", "chosen_meets"))


def hourly_rates_by_condition_and_type(spark: SparkSession, tables_dir: str,
                                       station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day by offence type, condition and hour, over all years.

    ``relative`` sets the rate against that of the same type and hour on all observed days.
    """
    pairs = day_join.grouped_pairs(incidents(spark, tables_dir), _rows(spark, tables_dir, station), ("type", "hour"))
    wide = pairs.groupBy("type", "hour").agg(F.sum("n").alias("all_incidents"), *day_join.crime_sums())
    inc = day_join.to_long(wide, ["type", "hour", "all_incidents"], {"incidents": "crime"}).where(F.col("incidents") > 0)
    days = day_join.to_long(_rows(spark, tables_dir, station).agg(F.count(F.lit(1)).alias("all_days"), *day_join.day_counts()),
                            ["all_days"], {"days": "count"})
    rate = safe_rate(F.col("incidents"), F.col("days"))
    return inc.join(days, "condition").select(
        F.col("type").alias("primary_type"), "condition", F.col("hour").cast("int").alias("hour"), "incidents", "days",
        rate.alias("rate"), (rate / safe_rate(F.col("all_incidents"), F.col("all_days"))).alias("relative"))


def season_adjusted_condition_effect(spark: SparkSession, tables_dir: str,
                                     station: str = MAIN_STATION) -> DataFrame:
    """How many times as many incidents a day has under each condition as without it.

    ``adjusted`` compares days of the same month of the same year only
    (Mantel-Haenszel rate ratio), so neither season nor trend enters it; ``crude``
    compares all days.  ``months`` counts the months that have days of both kinds.
    """
    rows = _rows_n(spark, tables_dir, station).where(F.col("obs_date").isNotNull())
    months = rows.groupBy("year", "month").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"), *day_join.crime_sums(), *day_join.day_counts())
    sums = []
    for c in CONDITIONS:
        a, m = F.col(f"{c}_crime"), F.col(f"{c}_count")
        b, n = F.col("n") - a, F.col("rows") - m
        for name, value in (("with", a * n / F.col("rows")), ("without", b * m / F.col("rows")), ("a", a), ("b", b), ("m", m),
                            ("n", n), ("months", ((m > 0) & (n > 0)).cast("bigint"))):
            sums.append(F.coalesce(F.sum(value), F.lit(0)).alias(f"{c}_{name}"))
    long = day_join.to_long(months.agg(*sums), [], {k: k for k in ("with", "without", "a", "b", "m", "n", "months")})
    crude = safe_rate(safe_rate(F.col("a"), F.col("m")), safe_rate(F.col("b"), F.col("n")))
    return long.select("condition", safe_rate(F.col("with"), F.col("without")).alias("adjusted"), crude.alias("crude"), "months")


def exposure_by_year_speed_rules(spark: SparkSession, tables_dir: str,
                                 station: str = MAIN_STATION) -> DataFrame:
    """Observed rows of the station per year and condition under the streaming band rules."""
    rows = _rows(spark, tables_dir, station, SPEED)
    long = day_join.to_long(rows.groupBy("year").agg(*day_join.day_counts()), ["year"],
                            {"days": "count"})
    return long.where(F.col("days") > 0)


def profile_differences(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Observation rows whose set of conditions differs between batch and streaming rules."""
    obs = for_station(observations(spark, tables_dir), station)
    batch = conditions_met(condition_exprs(BATCH, "meantemperature", "meanvisibility"))
    speed = conditions_met(condition_exprs(SPEED, "meantemperature", "meanvisibility"))
    return (obs.select("year", "month", "day", batch.alias("batch_conditions"),
                       speed.alias("speed_conditions"))
            .where(F.col("batch_conditions") != F.col("speed_conditions")))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str, station: str = MAIN_STATION,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of incidents per observation row, per condition.

    ``percentile_approx`` keeps a bounded sketch per condition (rank error at
    most 1/accuracy of the sample size), so no condition's sample is gathered.
    """
    rows = _rows_n(spark, tables_dir, station)
    wide = rows.select("n", *[F.col(f"c_{c}") for c in CONDITIONS])
    body = ", ".join(f"'{c}', `c_{c}`" for c in CONDITIONS)
    long = wide.selectExpr("n", f"stack({len(CONDITIONS)}, {body}) as (condition, met)").where("met")
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (long.groupBy("condition").agg(q.alias("q"))
            .select("condition", F.col("q")[0].cast("bigint").alias("median"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_temperature_quantiles_by_station(spark: SparkSession, tables_dir: str,
                                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of daily mean temperature per station and year."""
    obs = observations(spark, tables_dir)
    t = F.col("meantemperature")
    q = F.percentile_approx(t, [0.25, 0.5, 0.75], accuracy)
    return (obs.where(t.isNotNull() & ~F.isnan(t))
            .groupBy("station", F.col("year").cast("int").alias("year")).agg(q.alias("q"))
            .select("station", "year", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_distinct_incidents_by_year(spark: SparkSession, tables_dir: str,
                                      lg_k: int = 16) -> DataFrame:
    """Estimated distinct incident ids per year of an incident day.

    Uses a mergeable HLL sketch (2**lg_k buckets, relative standard error
    about 1.04 / 2**(lg_k/2), 0.4% at 16) that keeps exact coupon lists while
    a group is small, so small groups are counted exactly.
    """
    inc = incidents(spark, tables_dir).select(F.year(strict_day("date")).alias("year"), "id")
    return (inc.where(F.col("year").isNotNull())
            .groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed_id(), lg_k)).cast("double")
                                 .alias("distinct_ids")))


def daily_count_poisson_regression(spark: SparkSession, tables_dir: str,
                                   station: str = MAIN_STATION) -> DataFrame:
    """Maximum-likelihood Poisson (log link) coefficients of incidents per day on conditions.

    Fitted with Spark ML's distributed IRLS.  A predictor that is never 1 in
    the data is left out of the fit and reported as NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    rows = _rows_n(spark, tables_dir, station)
    flags = ("fog", "rain", "snow", "hail", "thunder", "tornado")
    complete = F.lit(True)
    for f in flags:
        complete = complete & F.col(f).isNotNull()
    for m in ("meantemperature", "meanvisibility"):
        complete = complete & F.col(m).isNotNull() & ~F.isnan(F.col(m))
    predictors = POISSON_TERMS[1:]
    data = rows.where(complete).select(F.col("n").cast("double").alias("y"),
                                       *[F.col(f"c_{p}").cast("double").alias(p) for p in predictors])
    present = data.agg(*[F.max(p).alias(p) for p in predictors]).first()
    used = [p for p in predictors if present is not None and present[p] == 1.0]
    assembled = VectorAssembler(inputCols=used, outputCol="features").transform(data)
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="y",
                                        featuresCol="features", regParam=0.0, maxIter=100,
                                        tol=1e-10).fit(assembled)
    coef = dict(zip(used, [float(x) for x in model.coefficients]))
    out = [("intercept", float(model.intercept))] + [(p, coef.get(p)) for p in predictors]
    return spark.createDataFrame(out, "term string, coefficient double")


def forecast_daily_incidents(spark: SparkSession, tables_dir: str, year: int = 2024,
                             station: str = MAIN_STATION) -> DataFrame:
    """Expected and actual incidents of each observed day of a year, by calendar and weather.

    A Poisson regression with a log link is fitted on the days of all earlier years, so
    incidents of the year itself or later never change what is expected.  Days without
    rain, snow or temperature are left out.  Without earlier days nothing is expected.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    bands = ("temp_very_cold", "temp_cold", "temp_warm", "temp_hot")
    known = F.col("rain").isNotNull() & F.col("snow").isNotNull() & measure("meantemperature").isNotNull() & F.col("obs_date").isNotNull()
    # Years are counted from the forecast one, which keeps the fit well conditioned.
    terms = {"years": F.col("year") - year, "rain": F.col("rain"), "snow": F.col("snow"), **{b: F.col(f"c_{b}") for b in bands},
             **{f"month_{m}": F.month("obs_date") == m for m in range(2, 13)},
             **{f"weekday_{d}": F.weekday("obs_date") == d for d in range(1, 7)}}
    days = _rows_n(spark, tables_dir, station).where(known & (F.col("year") <= year)).select(
        "year", "obs_date", F.col("n").alias("actual"), *[c.cast("double").alias(n) for n, c in terms.items()])
    earlier = days.where(F.col("year") < year)
    spread = earlier.agg(*[(F.max(t) > F.min(t)).alias(t) for t in terms]).first()
    used = [t for t in terms if spread[t]]
    wanted = days.where(F.col("year") == year)
    if not used:
        return wanted.select("obs_date", "actual", F.lit(None).cast("double").alias("expected"))
    features = VectorAssembler(inputCols=used, outputCol="features")
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual", featuresCol="features",
                                        predictionCol="expected", maxIter=100, tol=1e-10).fit(features.transform(earlier))
    return model.transform(features.transform(wanted)).select("obs_date", "actual", "expected")


def rates_by_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per observed day by condition, each incident under the weather of the station nearest to it.

    An incident counts once, as published last.  Days are those of the station on which
    the condition held.
    """
    obs = observations(spark, tables_dir)
    days = with_conditions(obs, BATCH).withColumn("year", F.col("year").cast("int"))
    last = counted_versions(incident_updates(spark, tables_dir).where(F.col("id").isNotNull()),
                            {"obs_date": strict_day("date"), "latitude": F.col("latitude"), "longitude": F.col("longitude")})
    placed = (last.where(F.col("obs_date").isNotNull())
              .groupBy("obs_date", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))
    used = read_table(spark, tables_dir, "stations").join(obs.select("station").distinct(), "station", "left_semi")
    per_day = nearest_station(placed, used).groupBy("station", "obs_date").agg(F.sum("n").alias("n"))
    counted = days.join(per_day, ["station", "obs_date"], "left").na.fill(0, ["n"])
    wide = counted.groupBy("station", "year").agg(*day_join.crime_sums(), *day_join.day_counts())
    long = day_join.to_long(wide, ["station", "year"], {"incidents": "crime", "days": "count"})
    return long.where(F.col("incidents") > 0).withColumn("rate", safe_rate(F.col("incidents"), F.col("days")))
