"""Golden case of the batch path on rows built here, including band edges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stormtally.functions.cells import rate_text
from stormtally.functions.conditions import BANDS, BATCH, SPEED, condition_exprs
from stormtally.operators import day_join

OBS_SCHEMA = ("year smallint, month tinyint, day tinyint, station string, meantemperature double, "
              "meanvisibility double, meanwindspeed double, fog boolean, rain boolean, snow boolean, "
              "hail boolean, thunder boolean, tornado boolean")


def _obs(spark):
    # Made-up observation rows placed on the band edges.
    f = False
    rows = [
        (2022, 6, 1, "725340", 70.0, 12.0, 5.0, f, f, f, f, f, f),
        (2023, 12, 31, "725340", 31.9, 1.9, 5.0, f, f, True, f, f, f),
        (2024, 1, 1, "725340", 32.0, 2.0, 5.0, True, True, f, f, f, f),
        (2024, 1, 2, "725340", 50.0, 10.0, 5.0, f, f, f, f, f, f),
        (2024, 2, 29, "725340", 65.0, 30.0, 5.0, f, True, f, True, True, f),
        (2024, 7, 1, "725340", 75.0, 30.1, 5.0, f, f, f, f, f, f),
        (2024, 7, 2, "725340", 80.0, 9.9, 5.0, f, f, f, f, f, f),
        (2024, 7, 3, "725340", None, None, None, None, f, f, f, f, f),
        (2024, 1, 1, "999999", 90.0, 40.0, 5.0, f, f, f, f, f, True),
    ]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def _incidents(spark):
    # Made-up incident lines: row 8 has no observed day, 9 a bad date, 10 no type.
    rows = [
        ("1", "2023-12-31T23:59:59.000", "THEFT", "STREET"),
        ("2", "2024-01-01T00:00:00.000", "THEFT", "STREET"),
        ("3", "2024-01-01T12:00:00.000", "BATTERY", 'SCHOOL, "PUBLIC"'),
        ("4", "2024-01-02T08:00:00.000", "THEFT", ""),
        ("5", "2024-02-29T10:00:00.000", "ASSAULT", "ALLEY"),
        ("6", "2024-07-01T10:00:00.000", "THEFT", "PARK"),
        ("7", "2024-07-03T10:00:00.000", "THEFT", "PARK"),
        ("8", "2024-08-01T10:00:00.000", "THEFT", "PARK"),
        ("9", "not-a-date", "THEFT", "PARK"),
        ("10", "2024-01-02T09:00:00.000", "", "STREET"),
    ]
    return spark.createDataFrame(rows, "id string, date string, primary_type string, location_description string")


EXPECTED = {  # condition: (2023 incidents, 2023 days, 2024 incidents, 2024 days, 2024 rate text)
    "clear": (0, 0, 3, 3, "1.00"), "fog": (0, 0, 2, 1, "2.00"), "rain": (0, 0, 3, 2, "1.50"),
    "snow": (1, 1, 0, 0, " - "), "hail": (0, 0, 1, 1, "1.00"), "thunder": (0, 0, 1, 1, "1.00"),
    "tornado": (0, 0, 0, 0, " - "), "visibility_clean": (0, 0, 2, 2, "1.00"),
    "visibility_moderate": (0, 0, 2, 1, "2.00"), "visibility_low": (0, 0, 2, 2, "1.00"),
    "visibility_poor": (1, 1, 0, 0, " - "), "temp_very_cold": (1, 1, 0, 0, " - "),
    "temp_cold": (0, 0, 2, 1, "2.00"), "temp_chilly": (0, 0, 2, 1, "2.00"),
    "temp_warm": (0, 0, 2, 2, "1.00"), "temp_hot": (0, 0, 0, 1, "0.00"),
}


def test_batch_golden_case(spark):
    long = day_join.yearly_long(_incidents(spark), _obs(spark), "725340")
    got = {(r.year, r.condition): (r.incidents, r.days) for r in long.collect()}
    assert {y for y, _ in got} == {2023, 2024}  # 2022 has no incident
    for c, (i23, d23, i24, d24, _) in EXPECTED.items():
        assert got[(2023, c)] == (i23, d23), c
        assert got[(2024, c)] == (i24, d24), c
    text = long.select("condition", rate_text(F.col("incidents"), F.col("days")).alias("t")).where(
        "year = 2024").collect()
    assert {r.condition: r.t for r in text} == {c: v[4] for c, v in EXPECTED.items()}


def test_dropping_incomplete_lines_changes_clear(spark):
    from stormtally.operators.incidents import drop_incomplete
    long = day_join.yearly_long(drop_incomplete(_incidents(spark)), _obs(spark), "725340")
    row = long.where("year = 2024 AND condition = 'clear'").first()
    assert (row.incidents, row.days) == (2, 3)


@pytest.mark.parametrize("value, expected", [(None, set()), (float("nan"), set())])
def test_null_and_nan_measures_meet_no_band(spark, value, expected):
    df = spark.createDataFrame([(value, value)], "t double, v double")
    exprs = condition_exprs(BATCH, "t", "v", {f: F.lit(False) for f in
                                              ("fog", "rain", "snow", "hail", "thunder", "tornado")})
    row = df.select(*[c.alias(n) for n, c in exprs.items()]).first().asDict()
    assert {b for b in BANDS if row[b]} == expected


def test_each_measure_lies_in_exactly_one_band(spark):
    values = [x / 2 for x in range(-20, 220)] + [2.0, 10.0, 30.0, 32.0, 50.0, 65.0, 75.0, 80.0]
    df = spark.createDataFrame([(v, v) for v in values], "t double, v double")
    for rules in (BATCH, SPEED):
        exprs = condition_exprs(rules, "t", "v")
        vis = sum(F.col(b).cast("int") for b in BANDS[:4])
        tmp = sum(F.col(b).cast("int") for b in BANDS[4:])
        rows = df.select(*[exprs[b].alias(b) for b in BANDS]).select(vis.alias("v"), tmp.alias("t")).collect()
        assert all(r.v == 1 and r.t == 1 for r in rows)


def test_speed_rules_differ_on_edges(spark):
    df = spark.createDataFrame([(77.0, 10.0, 30.0)], "t double, v double, v30 double")
    b = condition_exprs(BATCH, "t", "v")
    s = condition_exprs(SPEED, "t", "v")
    row = df.select(b["visibility_moderate"].alias("bm"), s["visibility_low"].alias("sl"),
                    b["temp_warm"].alias("bw"), s["temp_hot"].alias("sh")).first()
    assert row.bm and row.sl and row.bw and row.sh


def test_rate_text_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (201, 200), (2469, 2), (5, 0), (None, 3)], "n bigint, d bigint")
    got = [r.t for r in df.select(rate_text(F.col("n"), F.col("d")).alias("t")).collect()]
    assert got == ["0.13", "1.01", "1234.50", " - ", " - "]


def test_csv_pages_load_with_declared_schema(spark, scratch_dir):
    from stormtally.plans.jobs import load_incident_pages
    pages = os.path.join(scratch_dir, "pages")
    os.makedirs(pages)
    for i, body in enumerate(['"1","2024-01-01T00:00:00.000","THEFT","SCHOOL, ""PUBLIC"""\n',
                              '"x","bad","",""\n"id","date","primary_type","location_description"\n']):
        with open(os.path.join(pages, f"p{i}.csv"), "w") as f:
            f.write('"id","date","primary_type","location_description"\n' + body)
    typed = load_incident_pages(spark, pages, os.path.join(scratch_dir, "out"))
    rows = sorted(typed.collect(), key=lambda r: (r.crime_date or ""))
    assert len(rows) == 3
    assert [r.id for r in rows] == [1, None, None]
    assert rows[0].location_description == 'SCHOOL, "PUBLIC"'


def test_zero_days_means_zero_incidents(spark, sf001):
    from stormtally.plans import batch
    rows = batch.rebuild_batch_view(spark, sf001).where("days = 0").collect()
    assert all(r.incidents == 0 for r in rows)


def test_clear_excludes_every_flag(spark, sf001):
    from stormtally.plans import batch
    bad = batch.classify_observations(spark, sf001).withColumns(
        {f"c_{n}": c for n, c in condition_exprs(BATCH).items()}).where(
        "c_clear AND (fog OR rain OR snow OR hail OR thunder OR tornado)")
    assert bad.count() == 0
