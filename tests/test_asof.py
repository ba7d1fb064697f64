"""As-of join against a brute-force match, and the two streaming counter presets.

Incident and report messages below are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stormtally.functions.messages import decode_incidents, decode_reports
from stormtally.operators import ordering
from stormtally.operators import streams as ops
from stormtally.operators.asof import asof_join


@pytest.mark.parametrize("strict, per_bucket", [(False, 4), (True, 4), (False, 1000), (True, 1)])
def test_asof_join_matches_brute_force(spark, strict, per_bucket, monkeypatch):
    monkeypatch.setattr(ordering, "PIECES", 8)
    monkeypatch.setattr(ordering, "BLOCK", 3)
    rnd = random.Random(7 + per_bucket + strict)
    seqs = rnd.sample(range(10_000), 260)
    right = [(rnd.choice("AB"), rnd.randrange(0, 200), seqs[i], i) for i in range(60)]
    left = [(rnd.choice("ABC"), rnd.randrange(-20, 230), seqs[60 + i]) for i in range(200)]
    left.append(("A", None, 10_001))
    rdf = spark.createDataFrame(right, "k string, t bigint, seq bigint, payload int")
    ldf = spark.createDataFrame(left, "k string, t bigint, lseq bigint")
    got = asof_join(ldf, rdf, "k", F.col("t"), F.col("t"), F.col("seq"), ["payload"], strict, rows_per_bucket=per_bucket)
    got = {r.lseq: r.r_payload for r in got.collect()}

    def brute(k, t):
        if t is None:
            return None
        cands = [r for r in right if r[0] == k and (r[1] < t if strict else r[1] <= t)]
        return max(cands, key=lambda r: (r[1], r[2]))[3] if cands else None

    assert got == {lseq: brute(k, t) for k, t, lseq in left}


def _golden_messages(spark):
    day = "2024-09-01T{}:00.000"
    inc = [(1, "07:00", "a"), (3, "08:00", "b"), (4, "09:30", "c"), (6, "13:00", "d"), (7, "13:00", "d"),
           (8, "10:00", "e")]
    rep = [(2, "08:00", 77, 10, True), (5, "12:00", 60, 31, False)]
    inc_rows = [(s, f"2024-09-01 {t}:00", '{"id":"%s","date":"%s","primaryType":"THEFT"}' % (i, day.format(t)))
                for s, t, i in inc]
    rep_rows = [(s, f"2024-09-01 {t}:00", "S",
                 '{"temperature":%d,"visibility":%d,"rain":%s}' % (tt, v, str(rain).lower()))
                for s, t, tt, v, rain in rep]
    incidents = spark.createDataFrame(inc_rows, "seq bigint, arrived_at string, value string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    reports = spark.createDataFrame(rep_rows, "seq bigint, arrived_at string, station string, value string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    return decode_incidents(incidents), decode_reports(reports)


def test_streaming_golden_compat(spark):
    inc, rep = _golden_messages(spark)
    got = {r.condition: (r.incidents, r.days) for r in ops.compat_counts(inc, rep, "S").collect()}
    assert got == {"clear": (3, 3), "rain": (2, 2), "visibility_clean": (3, 3), "visibility_low": (2, 2),
                   "temp_chilly": (3, 3), "temp_hot": (2, 2)}


def test_streaming_golden_consistent(spark):
    inc, rep = _golden_messages(spark)
    got = {r.condition: (r.incidents, r.days) for r in ops.consistent_counts(inc, rep, "S").collect()}
    assert got == {"clear": (1, 1), "rain": (3, 1), "visibility_clean": (1, 1), "visibility_moderate": (3, 1),
                   "temp_chilly": (1, 1), "temp_warm": (3, 1)}
