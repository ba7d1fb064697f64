"""The paged extract source and the processing-time register lookup.

Page contents and messages below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stormtally.operators.streams import enrich_latest, latest_per_station
from stormtally.sources.messages import arrival_number
from stormtally.sources.paged import read_paged


def test_paged_extract_reads_every_page(spark, scratch_dir):
    rows = [(str(i), f"2024-01-{1 + i % 28:02d}T00:00:00.000", "THEFT" if i % 2 else "", f'PLACE, "{i}"')
            for i in range(23)]
    for offset in range(0, 23, 10):
        with open(os.path.join(scratch_dir, f"page_{offset}.csv"), "w") as f:
            f.write('"id","date","primary_type","location_description"\n')
            for r in rows[offset:offset + 10]:
                f.write(",".join('"' + v.replace('"', '""') + '"' for v in r) + "\n")
    url = "file://" + scratch_dir + "/page_{offset}.csv"
    df = read_paged(spark, url, total=23, page_size=10)
    assert df.rdd.getNumPartitions() == 3
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(tuple(v if v != "" else None for v in r) for r in rows)
    assert got == want
    # Rows beyond the known total are read too; a short page in between is an error.
    assert read_paged(spark, url, total=11, page_size=10).count() == 23
    os.truncate(os.path.join(scratch_dir, "page_0.csv"), 300)
    with pytest.raises(Exception, match="the page at offset 0 holds"):
        read_paged(spark, url, total=23, page_size=10).collect()


def test_arrival_numbers_follow_the_broker_time(spark):
    """Made-up Kafka messages of two topics."""
    rows = spark.createDataFrame([(5, 0, 1_000, "a"), (900_000, 3, 999, "b"), (6, 0, 1_000, "c"), (0, 1, 1_001, "d")],
                                 "offset bigint, partition int, at bigint, name string")
    numbered = rows.withColumn("timestamp", F.timestamp_millis("at")).withColumn("seq", arrival_number())
    assert [r.name for r in numbered.orderBy("seq").collect()] == ["b", "a", "c", "d"]


def test_enrich_latest_uses_the_current_register(spark):
    reports = spark.createDataFrame(
        [("S", 1, None, 50.0, 5.0, False, True, False, False, False, False, False),
         ("S", 4, None, 70.0, 20.0, True, False, False, False, False, False, False),
         ("T", 9, None, 10.0, 1.0, True, False, False, False, False, False, False)],
        "station string, seq bigint, arrived_at timestamp, temperature double, visibility double, "
        "clear boolean, fog boolean, rain boolean, snow boolean, hail boolean, thunder boolean, tornado boolean")
    incidents = spark.createDataFrame([(10, "a"), (11, "b")], "seq bigint, id string")
    enriched, skipped = enrich_latest(incidents, latest_per_station(reports), "S")
    assert sorted((r.id, r.r_seq) for r in enriched.collect()) == [("a", 4), ("b", 4)]
    assert skipped.count() == 0
    enriched, skipped = enrich_latest(incidents, latest_per_station(reports), "U")
    assert enriched.count() == 0 and skipped.count() == 2


def test_poll_source_reads_half_open_windows(spark, scratch_dir):
    import json
    from stormtally.sources.poll import poll_stream
    # Made-up API responses, one file per requested window.
    windows = {"2024-07-01T00:00:00": [{"id": "1", "date": "2024-07-01T00:00:00.000", "primary_type": "THEFT"},
                                       {"id": "2", "date": "2024-07-01T00:59:59.999", "primary_type": "THEFT",
                                        "location_description": "PARK"},
                                       {"id": "3", "date": "2024-07-01T01:00:00.000", "primary_type": "THEFT"}],
               "2024-07-01T01:00:00": [{"id": "3", "date": "2024-07-01T01:00:00.000", "primary_type": "THEFT"}],
               "2024-07-01T02:00:00": []}
    for start, body in windows.items():
        with open(os.path.join(scratch_dir, f"poll_{start}.json"), "w") as f:
            json.dump(body, f)
    stream = poll_stream(spark, "file://" + scratch_dir + "/poll_{start}.json", "2024-07-01T00:00:00",
                         stop="2024-07-01T03:00:00")
    q = (stream.writeStream.format("memory").queryName("polled")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).start())
    q.processAllAvailable()
    q.stop()
    rows = sorted((r.id, r.window_start, r.location_description) for r in spark.table("polled").collect())
    spark.catalog.dropTempView("polled")  # the session is shared with other tests
    assert rows == [("1", "2024-07-01T00:00:00", None), ("2", "2024-07-01T00:00:00", "PARK"),
                    ("3", "2024-07-01T01:00:00", None)]
