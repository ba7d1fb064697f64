"""Batch before a cutoff plus stream after it equals the full batch view.

The test builds a made-up station history (one observation per day), made-up
incidents with unique ids, one report per day at midnight carrying that
day's observation, and incident messages for incidents from the cutoff on.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from stormtally.plans import batch, streams

OBS_SCHEMA = ("year smallint, month tinyint, day tinyint, station string, meantemperature double, "
              "meanvisibility double, meanwindspeed double, fog boolean, rain boolean, snow boolean, "
              "hail boolean, thunder boolean, tornado boolean")
FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")


def _write_tables(spark, folder: str, cutoff: dt.date) -> None:
    rnd = random.Random(11)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    temps = [20.0, 31.9, 32.0, 49.5, 50.0, 64.9, 65.0, 75.0, 79.9, 80.0, 95.0]
    vis = [0.5, 1.99, 2.0, 9.9, 10.0, 29.9, 30.0, 45.0]
    obs, reports, lines, messages = [], [], [], []
    seq = 0
    for i, d in enumerate(days):
        t, v = rnd.choice(temps), rnd.choice(vis)
        flags = [rnd.random() < 0.25 for _ in FLAGS]
        obs.append((d.year, d.month, d.day, "990417", t, v, 5.0, *flags))
        seq += 1
        body = {"temperature": t, "visibility": v, "clear": not any(flags), **dict(zip(FLAGS, flags))}
        reports.append((seq, dt.datetime(d.year, d.month, d.day), "990417", json.dumps(body)))
        for _ in range(rnd.randrange(0, 6)):
            when = dt.datetime(d.year, d.month, d.day) + dt.timedelta(seconds=rnd.randrange(0, 86400))
            text = when.strftime("%Y-%m-%dT%H:%M:%S.") + f"{rnd.randrange(1000):03d}"
            ident = str(len(lines) + 1000)
            lines.append((ident, text, "THEFT", "STREET", "page0.csv"))
            if d >= cutoff:
                seq += 1
                msg = {"id": ident, "date": text, "primaryType": "THEFT", "locationDescription": "STREET"}
                messages.append((seq, when + dt.timedelta(minutes=5), json.dumps(msg)))
    spark.createDataFrame(obs, OBS_SCHEMA).write.parquet(os.path.join(folder, "observations.parquet"))
    spark.createDataFrame(lines, "id string, date string, primary_type string, location_description string, "
                                 "source_file string").write.parquet(os.path.join(folder, "incident_csv.parquet"))
    spark.createDataFrame(reports, "seq bigint, arrived_at timestamp, station string, value string") \
        .write.parquet(os.path.join(folder, "report_messages.parquet"))
    spark.createDataFrame(messages, "seq bigint, arrived_at timestamp, value string") \
        .write.parquet(os.path.join(folder, "incident_messages.parquet"))


def test_served_view_equals_full_batch(spark, scratch_dir):
    cutoff = dt.date(2024, 2, 1)
    _write_tables(spark, scratch_dir, cutoff)
    full = {(r.year, r.condition): (r.incidents, r.days) for r in batch.rebuild_batch_view(spark, scratch_dir).collect()}
    served = {(r.year, r.condition): (r.incidents, r.days)
              for r in streams.serving_view_merge(spark, scratch_dir, cutoff.isoformat()).collect()}
    assert served == full
    streamed = streams.stream_counts_consistent(spark, scratch_dir).collect()
    assert sum(r.incidents for r in streamed) > 0 and sum(r.days for r in streamed) > 0
