"""Streaming jobs over several micro-batches and a restart equal the batch replay."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from conftest import normalize_rows
from stormtally import schemas
from stormtally.plans import streams
from stormtally.sources.messages import read_topic_files
from stormtally.streaming import jobs

ONCE = {"availableNow": True}


def _split(src: str, dst: str, parts: int) -> None:
    """Copy a topic table into ``parts`` files in seq order (one micro-batch each)."""
    os.makedirs(dst)
    table = pq.read_table(src).sort_by("seq")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))


def _run(spark, inc_dir, rep_dir, out, ck):
    q = jobs.start_report_job(spark, read_topic_files(spark, rep_dir, schemas.REPORT_MESSAGES, 1), out,
                              checkpoint=f"{ck}/reports", trigger=ONCE)
    q.awaitTermination()
    q = jobs.start_incident_job(spark, read_topic_files(spark, inc_dir, schemas.INCIDENT_MESSAGES, 1), out,
                                checkpoint=f"{ck}/incidents", trigger=ONCE)
    q.awaitTermination()
    for mode in ("consistent", "compat"):
        q = jobs.start_counts_job(spark, read_topic_files(spark, inc_dir, schemas.INCIDENT_MESSAGES, 1), out,
                                  mode=mode, checkpoint=f"{ck}/counts_{mode}", trigger=ONCE)
        q.awaitTermination()


def test_jobs_equal_batch_replay_across_batches_and_restart(spark, sf0001, scratch_dir):
    inc_dir, rep_dir = os.path.join(scratch_dir, "inc"), os.path.join(scratch_dir, "rep")
    _split(os.path.join(sf0001, "incident_messages.parquet"), inc_dir, 4)
    _split(os.path.join(sf0001, "report_messages.parquet"), rep_dir, 2)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for _ in range(2):  # the second run resumes from the checkpoints and must add nothing
        _run(spark, inc_dir, rep_dir, out, ck)
        assert normalize_rows(jobs.streamed_counts(spark, out, "consistent").collect()) == \
            normalize_rows(streams.stream_counts_consistent(spark, sf0001).collect())
        assert normalize_rows(jobs.streamed_counts(spark, out, "compat").collect()) == \
            normalize_rows(streams.stream_counts_compat(spark, sf0001).collect())
        assert normalize_rows(jobs.current_incidents(spark, out).collect()) == \
            normalize_rows(streams.upsert_stream_incidents(spark, sf0001).collect())
        assert normalize_rows(jobs.latest_reports(spark, out).collect()) == \
            normalize_rows(streams.latest_reports(spark, sf0001).collect())
        assert normalize_rows(jobs.rejects(spark, out).collect()) == \
            normalize_rows(streams.stream_rejects(spark, sf0001).collect())


def test_counts_take_the_first_accepted_message_and_the_latest_report(spark, scratch_dir):
    """Made-up messages: a rejected copy first, two copies in one batch, reports out of order."""
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def report(seq, hour, **flags):
        return ("990417", seq, day + dt.timedelta(hours=hour), json.dumps({"temperature": 50.0, "visibility": 5.0, **flags}))

    def incident(seq, text):
        return (seq, day + dt.timedelta(days=1, seconds=seq), text)

    def message(number, date):
        return json.dumps({"id": number, "date": date, "primaryType": "THEFT", "locationDescription": None})

    first, later = "2024-03-01T12:00:00.000", "2023-03-01T12:00:00.000"
    batches = [[incident(1, '{"id": "7", "date": 5}'), incident(3, message("8", later)), incident(2, message("8", first))],
               [incident(4, message("7", first)), incident(5, message("8", first)), incident(6, message(None, first)),
                incident(7, message(None, first))]]
    reports = [report(1, 10, rain=True), report(2, 8, fog=True)]
    for name, schema, parts in (("inc", schemas.INCIDENT_MESSAGES, batches), ("rep", schemas.REPORT_MESSAGES, [reports])):
        for part in parts:
            rows = spark.createDataFrame([dict(zip(("seq", "arrived_at", "value"), r[-3:]), station=r[0]) for r in part],
                                         "station string, seq bigint, arrived_at timestamp, value string")
            rows.select(*schema.names).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
    out = f"file://{scratch_dir}/out"
    _run(spark, f"{scratch_dir}/inc", f"{scratch_dir}/rep", out, f"{scratch_dir}/ck")
    counts = {(r.year, r.condition): (r.incidents, r.days) for r in jobs.streamed_counts(spark, out).collect()}
    assert counts[2024, "rain"] == (4, 1) and counts[2024, "fog"] == (0, 1)
    assert {year for year, _ in counts} == {2024}
