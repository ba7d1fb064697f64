"""Tables merged by key: earlier rows stay, repeated batches change nothing, files stay few."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stormtally.plans import jobs
from stormtally.sources.keyed_table import KeyedTable, replace_by

SCHEMA = "id bigint, n bigint"


def added(stored, rows):
    return stored.unionByName(rows).groupBy("id").agg(F.sum("n").alias("n"))


def contents(table):
    return {r.id: r.n for r in table.read().collect()}


def test_repeated_batches_add_nothing(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "id", buckets=4)
    assert contents(table) == {}
    for batch in (0, 0, 1, 1, 0, 2):
        rows = spark.createDataFrame([(i, 1) for i in range(batch, 20)], SCHEMA)
        table.merge(rows, added, batch)
    assert contents(table) == {i: min(i + 1, 3) for i in range(20)}
    table.merge(spark.createDataFrame([(0, 50)], SCHEMA), replace_by("id"))
    table.merge(spark.createDataFrame([(0, 7)], SCHEMA), added, 2)  # still noted as merged
    assert contents(table) == {0: 50, **{i: min(i + 1, 3) for i in range(1, 20)}}


def test_a_batch_that_reached_some_buckets_is_finished(spark, scratch_dir):
    """As if the job had been stopped while the new buckets were being put in place."""
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "id", buckets=4)
    rows = spark.createDataFrame([(i, 1) for i in range(40)], SCHEMA)
    table.merge(rows, added, 0)
    bucket = F.pmod(F.xxhash64("id"), F.lit(4))
    table.merge(rows.where(bucket < 2), added, 1)
    table.merge(rows, added, 1)
    assert contents(table) == {i: 2 for i in range(40)}


def test_files_stay_few(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "id", buckets=4)
    for load in range(6):
        table.merge(spark.createDataFrame([(i, load) for i in range(load, 30 + load)], SCHEMA).repartition(3), replace_by("id"))
    files = [f for _, _, names in os.walk(f"{scratch_dir}/t") for f in names if f.endswith(".parquet")]
    assert len(files) == 8
    assert contents(table) == {i: min(i, 5) for i in range(35)}


def test_a_second_load_keeps_earlier_incidents(spark, scratch_dir):
    """Made-up pages: the second one corrects incident 2 and brings incident 3."""
    def load(name, rows):
        schema = "id string, date string, primary_type string, location_description string, source_file string"
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}/incident_csv.parquet")
        return jobs.write_deduplicated_incidents(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/out", buckets=4)

    load("a", [("1", "d", "THEFT", "STREET", "p1"), ("2", "d", "THEFT", "STREET", "p1"), ("2", "d", "THEFT", "ALLEY", "p2")])
    found = load("b", [("2", "d", "ARSON", "STREET", "p3"), ("3", "d", "THEFT", None, "p3")])
    assert {(r.id, r.primary_type, r.location_description, r.source_file, r.copies) for r in found.collect()} == {
        (1, "THEFT", "STREET", "p1", 1), (2, "ARSON", "STREET", "p3", 1), (3, "THEFT", None, "p3", 1)}
