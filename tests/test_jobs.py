"""Batch writer jobs: written tables read back equal to the queries they store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from stormtally import schemas
from stormtally.functions.messages import decode_incidents
from stormtally.plans import batch, feed, influence, jobs, quality, streams
from stormtally.sources.messages import read_topic_files
from stormtally.streaming import jobs as stream_jobs


def test_quarantine_and_dedupe_tables(spark, sf0001, scratch_dir):
    clean, bad = jobs.load_clean_incidents(spark, sf0001, scratch_dir)
    assert normalize_rows(bad.collect()) == normalize_rows(quality.quarantine_bad_incidents(spark, sf0001).collect())
    raw = batch.incidents(spark, sf0001).count()
    assert clean.count() + bad.count() == raw
    dedup = jobs.write_deduplicated_incidents(spark, sf0001, scratch_dir)
    assert dedup.count() == dedup.select("id").distinct().count()
    assert dedup.agg(F.sum("copies")).first()[0] == batch.incidents(spark, sf0001).where(
        "id IS NOT NULL AND trim(id) RLIKE '^[+-]?[0-9]+$'").count()


def test_published_messages_decode_back(spark, sf0001, scratch_dir):
    topic = os.path.join(scratch_dir, "feed")
    jobs.publish_feed_messages(spark, sf0001, topic)
    sent = sorted(r.value for r in spark.read.text(topic).collect())
    assert sent == sorted(r.value for r in feed.poll_incident_feed(spark, sf0001).collect())
    # Published feed messages are accepted incident messages.
    msgs = spark.read.text(topic).select(F.lit(1).cast("bigint").alias("seq"),
                                         F.lit(None).cast("timestamp").alias("arrived_at"), "value")
    assert decode_incidents(msgs).count() == len(sent)
    reports = os.path.join(scratch_dir, "reports")
    jobs.publish_report_messages(spark, sf0001, reports)
    texts = [r.value for r in spark.read.text(reports).collect()]
    assert len(texts) == feed.normalize_report_submissions(spark, sf0001).count()
    assert all(t.startswith('{"temperature":') for t in texts)


def test_serving_view_merges_batch_and_stream(spark, sf0001, scratch_dir):
    batch_out = os.path.join(scratch_dir, "batch")
    stream_out = os.path.join(scratch_dir, "stream")
    ck = os.path.join(scratch_dir, "ck")
    jobs.rebuild_batch_view(spark, sf0001, batch_out, cutoff="2024-07-01")
    q = stream_jobs.start_report_job(spark, read_topic_files(spark, f"{sf0001}/report_messages.parquet",
                                                             schemas.REPORT_MESSAGES), stream_out,
                                     checkpoint=f"{ck}/r", trigger={"availableNow": True})
    q.awaitTermination()
    q = stream_jobs.start_counts_job(spark, read_topic_files(spark, f"{sf0001}/incident_messages.parquet",
                                                             schemas.INCIDENT_MESSAGES), stream_out,
                                     checkpoint=f"{ck}/i", trigger={"availableNow": True})
    q.awaitTermination()
    view = jobs.serving_view(spark, batch_out, stream_out)
    assert normalize_rows(view.collect()) == \
        normalize_rows(streams.serving_view_merge(spark, sf0001, cutoff="2024-07-01").collect())
    jobs.rebuild_batch_view(spark, sf0001, f"{batch_out}-other", station="990418", cutoff="9999-01-01")
    if spark.read.parquet(f"{batch_out}-other/yearly_long").count():
        with pytest.raises(ValueError, match="different stations"):
            jobs.serving_view(spark, f"{batch_out}-other", stream_out)


def test_complete_incidents_table(spark, sf0001, scratch_dir):
    written = jobs.write_complete_incidents(spark, sf0001, scratch_dir)
    assert normalize_rows(written.collect()) == normalize_rows(batch.load_complete_incidents(spark, sf0001).collect())
    assert written.where("crime_date IS NULL OR primary_type IS NULL OR trim(primary_type) = ''").count() == 0


def test_preview_runs_over_the_topic(spark, sf0001):
    from stormtally.sources.messages import read_topic_files
    q = stream_jobs.preview(read_topic_files(spark, f"{sf0001}/report_messages.parquet", schemas.REPORT_MESSAGES),
                            n=3, trigger={"availableNow": True})
    q.awaitTermination()
    total = sum(p["numInputRows"] for p in q.recentProgress)
    assert total == spark.read.parquet(f"{sf0001}/report_messages.parquet").count()


def test_filled_weather_is_read_by_the_batch_path(spark, sf0001, scratch_dir):
    filled = jobs.store_filled_weather(spark, sf0001, scratch_dir)
    assert set(filled.columns) == set(batch.observations(spark, sf0001).columns)
    days = influence.fill_missing_weather(spark, sf0001).count()
    assert filled.count() == days > 0
    assert batch.exposure_by_year(spark, scratch_dir).selectExpr("sum(clear_count + fog_count)").first()[0] > 0
