"""Repeated ids apart from single ones, and the merge of incident lines that rests on it.

Incident lines below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormtally.functions.text import parse_long
from stormtally.operators import repeats
from stormtally.plans.quality import dedupe_incidents

LINES = "id string, date string, primary_type string, location_description string, source_file string"


@pytest.mark.parametrize("places", [64, 1 << 26])
def test_all_rows_of_a_repeated_key_are_on_one_side(spark, places, monkeypatch):
    monkeypatch.setattr(repeats, "PLACES", places)
    rows = spark.range(-200, 200).select("id", F.explode(F.sequence(F.lit(1), F.when(F.col("id") % 10 == 0, 3).otherwise(1))))
    repeated, single = ([r.id for r in side.collect()] for side in repeats.split_repeated(rows, "id"))
    assert sorted(repeated + single) == sorted(r.id for r in rows.collect())
    assert {i for i in range(-200, 200) if i % 10 == 0} <= set(repeated)
    assert not set(repeated) & set(single)
    if places > 64:
        assert len(single) == 360


def test_merged_lines(spark):
    lines = [("1", "d1", "A", "x", "f1"), (" 1 ", "d2", "B", None, "f2"), ("+1", "d3", "C", "y", "f1"),
             ("2", "d4", None, "z", "f1"), ("3", "d5", "D", "x", None), ("4", "d6", "E", "x", None), ("4", "d7", "F", "x", None),
             ("5", None, None, None, "f3"), ("5", "d8", "G", "x", None), (None, "d9", "H", "x", "f1"), ("id", "d", "I", "x", "f1"),
             ("", "d", "J", "x", "f1")]
    got = {tuple(r) for r in dedupe_incidents(spark.createDataFrame(lines, LINES)).collect()}
    assert got == {(1, "d2", "B", None, "f2", 3), (2, "d4", None, "z", "f1", 1), (3, None, None, None, None, 1),
                   (4, None, None, None, None, 2), (5, None, None, None, "f3", 2)}
    assert dedupe_incidents(spark.createDataFrame([], LINES)).collect() == []


def test_texts_of_single_ids_are_not_grouped(spark):
    lines = spark.createDataFrame([("1", "d", "A", "x", "f1")], LINES)
    plan = dedupe_incidents(lines)._jdf.queryExecution().optimizedPlan().toString()
    grouped, single = plan.index("LeftSemi"), plan.index("LeftAnti")
    assert plan.index("max_by") < grouped < single and "max_by" not in plan[grouped:]


def test_whole_numbers(spark):
    texts = ["7", "+7", "-7", " 7", "7 ", "　7\n", "7\n", "7 7", "7.0", "", " ", "x", "9223372036854775807", "9223372036854775808",
             " 9223372036854775808 ", "٧", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_long("t"), parse_long("t", trim=False)).collect()
    assert [r[0] for r in rows] == [7, 7, -7, 7, 7, 7, 7] + [None] * 5 + [2**63 - 1] + [None] * 4
    assert [r[1] for r in rows] == [7, 7, -7] + [None] * 9 + [2**63 - 1] + [None] * 4
