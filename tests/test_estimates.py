"""Approximate aggregates against exact answers, and the Poisson fit against IRLS in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import duck_run
from stormtally.operators import day_join
from stormtally.plans import analysis, batch, reference_sql, streams


def test_approx_distinct_ids_within_two_percent(spark, sf001):
    exact = dict(duck_run(sf001, f"""SELECT CAST(year(CAST({reference_sql.STRICT_TS.format(c='date')} AS DATE)) AS INTEGER) y,
        count(DISTINCT id) FROM incident_csv GROUP BY 1 HAVING y IS NOT NULL"""))
    got = {r.year: r.distinct_ids for r in analysis.approx_distinct_incidents_by_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.02 * n


def test_approx_distinct_stream_ids_within_two_percent(spark, sf001):
    exact = {r.event_day: r.n for r in streams.enrich_asof_event_time(spark, sf001)
             .selectExpr("to_date(event_time) AS event_day", "id").groupBy("event_day")
             .agg(F.countDistinct("id").alias("n")).collect()}
    got = {r.event_day: r.distinct_ids for r in streams.approx_distinct_stream_incidents_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n


def _rank_ok(sample, value, q):
    s = sorted(sample)
    n = len(s)
    lo = np.searchsorted(s, value, side="left")
    hi = np.searchsorted(s, value, side="right") - 1
    target = q * (n - 1)
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_daily_count_quantiles_within_rank_error(spark, sf001):
    rows = day_join.rows_with_incidents(batch.incidents(spark, sf001),
                                        day_join.station_rows(batch.observations(spark, sf001), "990417"))
    got = {r.condition: (r.median, r.p90) for r in analysis.approx_daily_count_quantiles(spark, sf001).collect()}
    local = rows.select("n", *[f"c_{c}" for c in got]).toPandas()
    for c, (med, p90) in got.items():
        sample = local.loc[local[f"c_{c}"], "n"].tolist()
        assert _rank_ok(sample, med, 0.5) and _rank_ok(sample, p90, 0.9), c


def test_temperature_quartiles_within_rank_error(spark, sf001):
    obs = batch.observations(spark, sf001).where("meantemperature IS NOT NULL AND NOT isnan(meantemperature)")
    local = obs.selectExpr("station", "CAST(year AS INT) AS year", "meantemperature").toPandas()
    for r in analysis.approx_temperature_quantiles_by_station(spark, sf001).collect():
        sample = local[(local.station == r.station) & (local.year == r.year)].meantemperature.tolist()
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(sample, v, q)


def _irls(x, y):
    """Maximum-likelihood coefficients of a Poisson model with log link; the first column of x is 1."""
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        step = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_poisson_coefficients_match_numpy_irls(spark, sf001):
    got = {r.term: r.coefficient for r in analysis.daily_count_poisson_regression(spark, sf001).collect()}
    rows = day_join.rows_with_incidents(batch.incidents(spark, sf001),
                                        day_join.station_rows(batch.observations(spark, sf001), "990417"))
    complete = " AND ".join([f"{f} IS NOT NULL" for f in ("fog", "rain", "snow", "hail", "thunder", "tornado")] +
                            ["NOT isnan(meantemperature)", "NOT isnan(meanvisibility)",
                             "meantemperature IS NOT NULL", "meanvisibility IS NOT NULL"])
    terms = [t for t in analysis.POISSON_TERMS[1:] if got[t] is not None]
    local = rows.where(complete).select("n", *[f"c_{t}" for t in terms]).toPandas()
    x = np.column_stack([np.ones(len(local))] + [local[f"c_{t}"].astype(float) for t in terms])
    y = local["n"].astype(float).to_numpy()
    beta = _irls(x, y)
    want = dict(zip(["intercept"] + terms, beta))
    for t, v in want.items():
        assert abs(got[t] - v) < 1e-6 * max(1.0, abs(v)), t


def test_forecast_matches_numpy_irls_on_earlier_years(spark, sf001):
    rows = day_join.rows_with_incidents(batch.incidents(spark, sf001),
                                        day_join.station_rows(batch.observations(spark, sf001), "990417"))
    days = rows.where("obs_date IS NOT NULL AND rain IS NOT NULL AND snow IS NOT NULL AND meantemperature IS NOT NULL "
                      "AND NOT isnan(meantemperature) AND year <= 2023").select("obs_date", "year", "n", "rain", "snow", "meantemperature").toPandas()
    dates, t = [d.timetuple() for d in days.obs_date], days.meantemperature.to_numpy()
    x = np.column_stack([np.ones(len(days)), days.year - 2010, days.rain.astype(float), days.snow.astype(float),
                         *[[d.tm_mon == m for d in dates] for m in range(2, 13)], *[[d.tm_wday == w for d in dates] for w in range(1, 7)],
                         *[(t >= lo) & (t < hi) for lo, hi in ((32, 50), (50, 65), (65, 80), (80, np.inf))]]).astype(float)
    early = (days.year < 2023).to_numpy()
    beta = _irls(x[early], days.n.to_numpy(float)[early])
    want = sorted(zip(days.obs_date[~early], days.n[~early], np.exp(x[~early] @ beta)))
    got = sorted((r.obs_date, r.actual, r.expected) for r in analysis.forecast_daily_incidents(spark, sf001, year=2023).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    np.testing.assert_allclose([g[2] for g in got], [w[2] for w in want], rtol=1e-6)


def test_forecast_without_earlier_days(spark, sf001):
    assert {r.expected for r in analysis.forecast_daily_incidents(spark, sf001, year=2001).collect()} == {None}
