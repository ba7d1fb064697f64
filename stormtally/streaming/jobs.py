"""Continuous jobs of the speed path.

Every job reads a topic from its earliest message, runs in micro-batches
(10 seconds by default), keeps its progress in a checkpoint under the shared
``spark.checkpoint.dir`` and writes through ``foreachBatch`` so that each
micro-batch lands in its own ``batch_id`` partition, overwritten on replay.
A restart after a failure therefore neither loses nor repeats rows.

Tables written by the jobs (all Parquet, under the ``out`` folder given):

* ``incidents`` / ``reports``: decoded messages (reports also by arrival
  day in ``reports_by_day``, with the last one per station and day in
  ``report_day_last``);
* ``rejects``: undecodable messages of both topics with their reason;
* ``report_spans``: first and last seq of each station's reports in a batch;
* ``latest_reports``: one row per station, the last report (last write wins);
* ``report_days``: distinct (report_date, condition) exposure rows of the counted station;
* ``incident_table``: one row per incident id, from its latest message;
* ``deltas_consistent``: per batch, (event_day, condition, incidents) increments;
* ``deltas_compat``: per batch, (year, condition, incidents, days) increments.

``latest_reports`` and ``incident_table`` are merged by key (``sources.keyed_table``);
``streamed_counts`` sums the deltas on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.functions.conditions import BATCH
from stormtally.functions.messages import (decode_incidents, decode_reports, rejected)
from stormtally.operators import cells as cell_ops
from stormtally.operators import streams as ops
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans.jobs import cell_store
from stormtally.session import checkpoint_root, configure
from stormtally.sources.keyed_table import KeyedTable
from stormtally.sources.tables import read_if_present

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into its own partition(s), replacing them on replay."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = read_if_present(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.drop("batch_id")


def checkpoint_place(spark: SparkSession, name: str, checkpoint: str | None) -> str:
    return checkpoint or f"{checkpoint_root(spark)}/stormtally/{name}"


def start(stream: DataFrame, fn, name: str, checkpoint: str, trigger: dict | None, output: str = "append"):
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .outputMode(output).foreachBatch(fn))
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


REPORT_SCHEMA = ("station string, seq bigint, arrived_at timestamp, temperature double, visibility double, "
                 "clear boolean, fog boolean, rain boolean, snow boolean, hail boolean, thunder boolean, "
                 "tornado boolean")


def start_report_job(spark: SparkSession, messages: DataFrame, out: str, station: str = MAIN_STATION,
                     checkpoint: str | None = None, trigger: dict | None = None):
    """Decode report messages; keep rejects, the latest report per station and per-day exposure."""
    configure(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        reps = decode_reports(df)
        write_batch(reps, f"{out}/reports", batch_id)
        # Reports by arrival day, and the last report of each station and day:
        # a counting batch reads only the days its incidents span plus one
        # seed row per station from the compact table.
        dated = reps.withColumn("report_date", F.to_date("arrived_at"))
        write_batch(dated, f"{out}/reports_by_day", batch_id, ("report_date",))
        write_batch(_last_report(dated, "station", "report_date"), f"{out}/report_day_last", batch_id)
        write_batch(rejected(df, "report"), f"{out}/rejects/report", batch_id)
        write_batch(ops.report_day_conditions(reps, station, BATCH).withColumn("station", F.lit(station)),
                    f"{out}/report_days", batch_id)
        write_batch(reps.groupBy("station").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")),
                     f"{out}/report_spans", batch_id)
        _register(df.sparkSession, out).merge(
            reps, lambda stored, new: ops.latest_per_station(stored.unionByName(new)), batch_id)
        df.unpersist()

    return start(messages, batch, "reports", checkpoint_place(spark, "reports", checkpoint), trigger)


def _register(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/latest_reports", REPORT_SCHEMA, "station", buckets=1)


def latest_reports(spark: SparkSession, out: str) -> DataFrame:
    """The current latest-report register."""
    return _register(spark, out).read()


INCIDENT_SCHEMA = ("seq bigint, arrived_at timestamp, id string, crime_date string, primary_type string, "
                   "location_description string")


def _incident_table(spark: SparkSession, out: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, f"{out}/incident_table", "id string, crime_date string, primary_type string, "
                      "location_description string, seq bigint", "id", buckets)


def start_incident_job(spark: SparkSession, messages: DataFrame, out: str,
                       checkpoint: str | None = None, trigger: dict | None = None):
    """Decode incident messages; keep rejects, and merge the latest message per id into the incident table."""
    configure(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        inc = decode_incidents(df)
        write_batch(inc, f"{out}/incidents", batch_id)
        write_batch(rejected(df, "incident"), f"{out}/rejects/incident", batch_id)
        _incident_table(df.sparkSession, out).merge(
            ops.latest_per_id(inc), lambda stored, new: ops.latest_per_id(stored.unionByName(new)), batch_id)
        df.unpersist()

    return start(messages, batch, "incidents", checkpoint_place(spark, "incidents", checkpoint), trigger)


def start_lookup_job(spark: SparkSession, messages: DataFrame, out: str, station: str = MAIN_STATION,
                     checkpoint: str | None = None, trigger: dict | None = None):
    """Give each incident the weather that the station's register holds when it is processed.

    The register is read anew in every micro-batch, while the report job keeps it
    current; an incident that comes before the first report has none.
    """
    configure(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        enriched, skipped = ops.enrich_latest(decode_incidents(df), latest_reports(df.sparkSession, out), station)
        write_batch(enriched.unionByName(skipped, allowMissingColumns=True), f"{out}/incidents_with_latest", batch_id)

    return start(messages, batch, "lookup", checkpoint_place(spark, "lookup", checkpoint), trigger)


def incidents_with_latest(spark: SparkSession, out: str) -> DataFrame:
    """Every incident processed by the lookup job, its report (``r_`` columns) and the micro-batch."""
    return spark.read.parquet(f"{out}/incidents_with_latest")


def start_counts_job(spark: SparkSession, messages: DataFrame, out: str, station: str = MAIN_STATION,
                     mode: str = "consistent", checkpoint: str | None = None, trigger: dict | None = None,
                     store: str | None = None):
    """Write per-batch counter increments from the incident topic.

    ``mode="consistent"`` counts each accepted id once, in the micro-batch that
    first holds it and by its message of the smallest seq there (messages without
    id all count), and matches it to the last report at or before its event time.
    ``mode="compat"`` counts every copy against the report that arrived last
    before it; with ``store`` it also adds the increments to the counters of that
    cell store (see ``plans.jobs``), so that lookups show live incidents between batch
    rebuilds.  Keep the checkpoint as long as the store: a stream that starts anew
    numbers its batches from 0, and the store takes those for repeated ones.

    Reports come from the report job's table, so reports must be processed before the
    incidents that refer to them.

    The state of the consistent mode holds every id seen, so that no copy counts
    again however late it comes; use the RocksDB state store, which keeps it on disk.
    """
    configure(spark)
    place = checkpoint_place(spark, f"counts_{mode}", checkpoint)
    if mode != "consistent":
        def count_copies(df: DataFrame, batch_id: int) -> None:
            df = df.persist()
            reports = _reports_for_seqs(df.sparkSession, out, df, station)
            counts = ops.compat_counts(decode_incidents(df), reports, station).select("year", "condition", "incidents", "days")
            write_batch(counts, f"{out}/deltas_{mode}", batch_id)
            if store:
                cell_store(df.sparkSession, store).merge(cell_ops.counter_increments(counts), cell_ops.add_to_cells, batch_id)
            df.unpersist()

        return start(messages, count_copies, f"counts_{mode}", place, trigger)

    # All messages of a micro-batch have the same batch time, on a replay too: an id
    # is new when its first and last ones agree.
    unnamed = F.when(F.col("id").isNull(), F.col("seq"))
    per_id = (ops.with_event_time(decode_incidents(messages)).withColumn("batch_time", F.current_timestamp())
              .groupBy("id", unnamed.alias("unnamed"))
              .agg(F.min_by("event_time", "seq").alias("event_time"), F.min("seq").alias("seq"),
                   F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")))

    def count_ids(df: DataFrame, batch_id: int) -> None:
        new = (df.where(F.col("first_batch") == F.col("last_batch"))
               .select("seq", "event_time", F.to_date("event_time").alias("event_day")).persist())
        reports = reports_for_event_days(df.sparkSession, out, new)
        counts = ops.incidents_by_condition(new, reports, station, "event_day")
        write_batch(counts.where(F.col("incidents") > 0), f"{out}/deltas_{mode}", batch_id)
        new.unpersist()

    return start(per_id, count_ids, f"counts_{mode}", place, trigger, "update")


def _reports_for_seqs(spark: SparkSession, out: str, messages: DataFrame, station: str) -> DataFrame:
    """Stored reports of the station that can be the last one before any of ``messages`` by seq.

    Only the batches of reports that overlap the range of the messages are read, and
    the last batch that ends before it.
    """
    spans = read_if_present(spark, f"{out}/report_spans")
    lo, hi = messages.agg(F.min("seq"), F.max("seq")).first()
    if lo is None or spans is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    spans = spans.where(F.col("station") == F.lit(station))
    within = spans.where((F.col("last_seq") >= F.lit(lo)) & (F.col("first_seq") <= F.lit(hi))).select("batch_id")
    before = spans.where(F.col("last_seq") < F.lit(lo)).agg(F.max_by("batch_id", "last_seq").alias("batch_id"))
    batches = [r.batch_id for r in within.unionByName(before).collect() if r.batch_id is not None]
    return spark.read.parquet(f"{out}/reports").where(F.col("batch_id").isin(batches)).drop("batch_id")


def reports_for_event_days(spark: SparkSession, out: str, timed: DataFrame) -> DataFrame:
    """Stored reports that incidents with an ``event_day`` can match by event time, exactly.

    Those are the reports of the days from the earliest to the latest event
    day, plus, per station, the last report before that range (from the compact
    last-report-per-day table).
    """
    lo, hi = timed.agg(F.min("event_day"), F.max("event_day")).first()
    by_day = read_if_present(spark, f"{out}/reports_by_day")
    if lo is None or by_day is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    cols = [c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")]
    inside = by_day.where(F.col("report_date").between(F.lit(lo), F.lit(hi))).select(*cols)
    before = spark.read.parquet(f"{out}/report_day_last").where(F.col("report_date") < F.lit(lo))
    return inside.unionByName(_last_report(before.select(*cols), "station"))


def _last_report(reports: DataFrame, *keys: str) -> DataFrame:
    """Per key, the report with the greatest (arrived_at, seq)."""
    rest = [c for c in reports.columns if c not in keys]
    return (reports.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("arrived_at", "seq")).alias("r"))
            .select(*keys, "r.*"))


def current_incidents(spark: SparkSession, out: str) -> DataFrame:
    """The incident table: one row per id, from its message with the greatest seq."""
    return _incident_table(spark, out).read()


REPORT_DAYS = "report_date date, condition string, station string"


def streamed_counts(spark: SparkSession, out: str, mode: str = "consistent",
                    since: dt.date | None = None) -> DataFrame:
    """Counters accumulated by the counting job, one row per (year, condition) with a count.

    In consistent mode the day counters come from the distinct report days, and
    ``since`` leaves out incidents and reports of earlier days.
    """
    if mode != "consistent":
        deltas = read_table(spark, f"{out}/deltas_{mode}", "year int, condition string, incidents bigint, days bigint")
        return deltas.groupBy("year", "condition").agg(F.sum("incidents").cast("bigint").alias("incidents"),
                                                       F.sum("days").cast("bigint").alias("days"))
    deltas = read_table(spark, f"{out}/deltas_{mode}", "event_day date, condition string, incidents bigint")
    days = read_table(spark, f"{out}/report_days", REPORT_DAYS)
    if since is not None:
        deltas = deltas.where(F.col("event_day") >= F.lit(since))
        days = days.where(F.col("report_date") >= F.lit(since))
    inc = (deltas.groupBy(F.year("event_day").alias("year"), "condition")
           .agg(F.sum("incidents").cast("bigint").alias("incidents")))
    days = (days.select("report_date", "condition").distinct()
            .groupBy(F.year("report_date").alias("year"), "condition").agg(F.count(F.lit(1)).alias("days")))
    return inc.join(days, ["year", "condition"], "full").na.fill(0, ["incidents", "days"])


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """All rejected messages written by both decode jobs."""
    schema = "stream string, seq bigint, arrived_at timestamp, value string, reason string"
    parts = [read_table(spark, f"{out}/rejects/{kind}", schema) for kind in ("incident", "report")]
    return parts[0].unionByName(parts[1])


def preview(stream: DataFrame, n: int = 10, trigger: dict | None = None):
    """Print the first ``n`` rows of each micro-batch (console sink)."""
    return (stream.writeStream.format("console").option("numRows", str(n))
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())
