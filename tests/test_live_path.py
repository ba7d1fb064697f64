"""The live path, stopped between its stages, against the batch replay of all its input."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import normalize_rows
from stormtally import schemas
from stormtally.plans import batch, published, streams
from stormtally.sources.messages import read_topic_files
from stormtally.streaming import corrections, jobs, live_path

ONCE = {"availableNow": True}


def test_an_earlier_date_takes_the_later_one_back(spark, scratch_dir):
    """Made-up messages and reports: fog at 8, rain at 10; incident 7 is first seen at 11 and then at 9."""
    out, day = f"{scratch_dir}/out", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    reports = [(i, day + dt.timedelta(hours=h), "990417", json.dumps({f: True})) for i, (h, f) in enumerate([(8, "fog"), (10, "rain"), (12, "snow")])]
    spark.createDataFrame(reports, schemas.REPORT_MESSAGES).write.parquet(f"{scratch_dir}/reports")
    jobs.start_report_job(spark, read_topic_files(spark, f"{scratch_dir}/reports", schemas.REPORT_MESSAGES), out,
                          checkpoint=f"{scratch_dir}/r", trigger=ONCE).awaitTermination()
    seen = []
    for hour in (11, 9, 10, 13):
        text = json.dumps({"id": None if hour == 13 else "7", "date": f"2024-03-01T{hour:02d}:00:00.000"})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        live_path.start_count_stage(spark, f"{scratch_dir}/topic", out, f"{scratch_dir}/store", checkpoint=f"{scratch_dir}/c",
                                    trigger=ONCE).awaitTermination()
        counts = {r.condition: r.incidents for r in live_path.live_counts(spark, out).collect()}
        seen.append(tuple(counts[c] for c in ("fog", "rain", "snow")))
    assert seen == [(0, 1, 0), (1, 0, 0), (1, 0, 0), (1, 0, 1)]


def test_each_version_is_polled_once(spark, scratch_dir):
    """Made-up API pages of two versions; one hour can't be fetched at first."""
    from stormtally.sources.publications import publication_stream
    hours = {"2024-07-01T00:00:00": [(1, "2024-07-01T00:00:00"), (2, "2024-07-01T00:30:00"), (3, "2024-07-01T00:30:00"),
                                     (4, "2024-07-01T00:59:59"), (5, "2024-07-01T01:00:00")],
             "2024-07-01T01:00:00": [(5, "2024-07-01T01:00:00")]}

    def write(hour):
        after = ("", "")
        for i in range(0, len(hours[hour]) + 1, 2):
            page = [{"version_id": v, "updated_at": t, "id": "7", "date": None} for v, t in hours[hour][i:i + 2]]
            with open(f"{scratch_dir}/{hour}_{after[0]}_{after[1]}.json", "w") as file:
                json.dump(page, file)
            after = (page[-1]["updated_at"], page[-1]["version_id"]) if page else after

    def run():
        stream = publication_stream(spark, f"file://{scratch_dir}/{{start}}_{{after_time}}_{{after_version}}.json", "2024-07-01T00:00:00",
                                    stop="2024-07-01T02:00:00", page_size=2, attempts=1)
        query = live_path.start_publication_stage(stream, f"{scratch_dir}/topic", f"{scratch_dir}/ck", {"processingTime": "0 seconds"})
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    write("2024-07-01T00:00:00")
    try:
        run()
        raise AssertionError("an hour that can't be fetched must fail the batch")
    except Exception as error:
        assert "2024-07-01T01:00:00" in str(error)
    write("2024-07-01T01:00:00")
    for _ in range(2):
        run()
    assert spark.read.parquet(f"{scratch_dir}/topic").count() == 5


def test_incidents_take_the_register_of_their_batch(spark, scratch_dir):
    """Made-up topics: the register changes between two micro-batches."""
    out, now = f"{scratch_dir}/out", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for i, flag in enumerate((None, "fog", "rain")):
        if flag:
            spark.createDataFrame([(i, now, "990417", json.dumps({flag: True}))], schemas.REPORT_MESSAGES).write.mode("append").parquet(f"{scratch_dir}/r")
            jobs.start_report_job(spark, read_topic_files(spark, f"{scratch_dir}/r", schemas.REPORT_MESSAGES), out,
                                  checkpoint=f"{scratch_dir}/ck_r", trigger=ONCE).awaitTermination()
        spark.createDataFrame([(10 + i, now, '{"id": "7"}')], schemas.INCIDENT_MESSAGES).write.mode("append").parquet(f"{scratch_dir}/i")
        jobs.start_lookup_job(spark, read_topic_files(spark, f"{scratch_dir}/i", schemas.INCIDENT_MESSAGES), out,
                              checkpoint=f"{scratch_dir}/ck_i", trigger=ONCE).awaitTermination()
    found = jobs.incidents_with_latest(spark, out).orderBy("seq").collect()
    assert [(r.seq, r.batch_id, r.r_fog, r.r_rain) for r in found] == [(10, 0, None, None), (11, 1, True, False), (12, 2, False, True)]


def test_replayed_batches_keep_the_laws_of_a_register(spark, sf0001):
    rows = streams.enrich_latest(spark, sf0001, batch_size=100)
    decoded = streams.decode_incident_stream(spark, sf0001)
    assert rows.count() == decoded.count() == rows.join(decoded, ["seq"]).count()
    held = sorted((r.batch, r.reports, r.report_seq) for r in rows.groupBy("batch").agg(
        F.count_distinct("report_seq").alias("reports"), F.max("report_seq").alias("report_seq")).collect())
    assert len(held) > 3 and all(n <= 1 for _, n, _ in held)
    seqs = [s if s is not None else -1 for *_, s in held]
    assert seqs == sorted(seqs)
    reports = streams.decode_report_stream(spark, sf0001).where("station = '990417'").withColumnRenamed("seq", "report_seq")
    columns = ["report_seq", "temperature", "visibility", "clear", "fog", "rain", "snow", "hail", "thunder", "tornado"]
    assert rows.select(*columns).where("report_seq IS NOT NULL").distinct().exceptAll(reports.select(*columns)).count() == 0


def test_corrections_take_back_what_older_versions_added(spark, sf0001, scratch_dir):
    updates = pq.read_table(f"{sf0001}/incident_updates.parquet")
    schema = spark.read.parquet(f"{sf0001}/incident_updates.parquet").schema
    os.makedirs(f"{scratch_dir}/updates")
    for part in range(3):  # versions arrive out of order
        pq.write_table(updates.take([i for i in range(updates.num_rows) if i % 3 == part]), f"{scratch_dir}/updates/{part}.parquet")
        corrections.start_correction_job(spark, spark.readStream.schema(schema).parquet(f"{scratch_dir}/updates"), f"{scratch_dir}/out",
                                         f"{scratch_dir}/ck", ONCE).awaitTermination()
    assert normalize_rows(corrections.corrected_rates(spark, f"{scratch_dir}/out", batch.observations(spark, sf0001)).collect()) == \
        normalize_rows(published.correct_live_counts(spark, sf0001).collect())
