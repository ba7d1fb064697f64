"""The live path as a chain of streams: polls and weather forms in, yearly counters out.

    polls ---> incident topic ---> changes of dates ---> counters ---> serving store
    forms ---> report topic ---> register and stored reports ---^

Topics are folders that Spark's file sink writes, each message exactly once however
often a stage is stopped.  An incident returned by several polls counts once, at its
earliest date; when an earlier date turns up, the old one is taken back.  A date waits
until a report later than it has arrived, since only then is it certain which report was
the last one before it.  Reports must arrive in the order of their time.

Tables written below ``out``, besides those of the report job:

* ``date_changes``: (event_time, n), by batch; n is 1 for a date that counts and -1 for one taken back;
* ``live_deltas``: (event_day, condition, incidents) to add for dates that waited no longer, by batch;
* ``live_progress``: the time up to which each batch has counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stormtally import schemas
from stormtally.functions.cells import encode_counter
from stormtally.functions.messages import decode_incidents
from stormtally.operators import cells as cell_ops
from stormtally.operators import streams as ops
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans import feed
from stormtally.plans.jobs import cell_store
from stormtally.session import configure
from stormtally.sources.tables import read_if_present
from stormtally.streaming import jobs

CHANGES = "event_time timestamp, n int"
DELTAS = "event_day date, condition string, incidents bigint"


def _publish(messages: DataFrame, topic: str, name: str, checkpoint: str | None, trigger: dict | None):
    writer = messages.writeStream.queryName(name).format("parquet").option("path", topic)
    writer = writer.option("checkpointLocation", jobs.checkpoint_place(messages.sparkSession, name, checkpoint))
    return writer.trigger(**(trigger or jobs.DEFAULT_TRIGGER)).start()


def start_poll_stage(polls: DataFrame, topic: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Publish one unkeyed message per record inside its poll's window; failed polls hold none and are passed over."""
    configure(polls.sparkSession)
    return _publish(feed.feed_messages(polls).select("value"), topic, "polls", checkpoint, trigger)


def start_publication_stage(updates: DataFrame, topic: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Publish one unkeyed message per published version of a record (see ``sources.publications``)."""
    configure(updates.sparkSession)
    return _publish(feed.publication_messages(updates).select("value"), topic, "publications", checkpoint, trigger)


def start_form_stage(submissions: DataFrame, topic: str, station: str = MAIN_STATION,
                     checkpoint: str | None = None, trigger: dict | None = None):
    """Publish one message per cleaned weather form, for the report job to read."""
    configure(submissions.sparkSession)
    reports = feed.station_reports(submissions, station)
    messages = reports.select(F.col("seq").cast("bigint").alias("seq"), F.col("arrived_at").cast("timestamp").alias("arrived_at"),
                              "station", feed.report_message_value(reports).alias("value"))
    return _publish(messages, topic, "forms", checkpoint, trigger)


def _first_dates(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The change that new records of one incident make to its earliest date."""
    first = min(int(batch["micros"].min()) for batch in batches)
    known = state.get if state.exists else ()
    if not known or first < known[0]:
        state.update((first,))
        yield pd.DataFrame({"micros": [first, *known], "n": [1, -1][:1 + len(known)]})


def date_changes(messages: DataFrame) -> DataFrame:
    """(event_time, n) of the incident messages of a stream; the state holds each id's earliest date."""
    timed = ops.with_event_time(decode_incidents(messages, keep=())).where(F.col("event_time").isNotNull())
    timed = timed.select("id", F.unix_micros("event_time").alias("micros"))
    named = timed.where(F.col("id").isNotNull()).groupBy("id").applyInPandasWithState(
        _first_dates, "micros bigint, n int", "first bigint", "append", GroupStateTimeout.NoTimeout)
    return (named.unionByName(timed.where(F.col("id").isNull()).select("micros", F.lit(1).alias("n")))
            .select(F.timestamp_micros("micros").alias("event_time"), "n"))


def _counted(spark: SparkSession, out: str, changes: DataFrame, station: str) -> DataFrame:
    """(event_day, condition, incidents) of ``changes`` under the last stored report before each."""
    dated = changes.withColumn("event_day", F.to_date("event_time"))
    reports = jobs.reports_for_event_days(spark, out, dated)
    counts = ops.incidents_by_condition(dated, reports, station, "event_day", "n").where(F.col("incidents") > 0)
    return counts.groupBy("event_day", "condition").agg(F.sum(F.col("n") * F.col("incidents")).alias("incidents"))


def _progress(spark: SparkSession, out: str, before: int | None = None):
    """The time up to which incidents were counted (before a batch); None at the start."""
    stored = read_if_present(spark, f"{out}/live_progress")
    if stored is None:
        return None
    return (stored if before is None else stored.where(F.col("batch_id") < before)).agg(F.max("counted_to")).first()[0]


def start_count_stage(spark: SparkSession, topic: str, out: str, store: str, station: str = MAIN_STATION,
                      checkpoint: str | None = None, trigger: dict | None = None, files_per_batch: int | None = None):
    """Count the incidents of a topic, and write the counters of the live view to a cell store.

    A batch counts its own dates and those that waited, up to the latest report.
    """
    configure(spark)
    reader = spark.readStream.schema("value string")
    messages = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(topic)

    def count(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        jobs.write_batch(changes, f"{out}/date_changes", batch_id)
        since = _progress(session, out, before=batch_id)
        latest = jobs.latest_reports(session, out).where(F.col("station") == F.lit(station)).agg(F.max("arrived_at")).first()[0]
        upto = max(filter(None, (since, latest)), default=None)
        if upto is not None:
            due = (F.col("batch_id") <= batch_id) & (F.col("event_time") < F.lit(upto))
            if since is not None:  # earlier batches have counted what lies before
                due = due & ((F.col("batch_id") == batch_id) | (F.col("event_time") >= F.lit(since)))
            stored = read_if_present(session, f"{out}/date_changes")
            if stored is not None:
                jobs.write_batch(_counted(session, out, stored.where(due).select("event_time", "n"), station), f"{out}/live_deltas", batch_id)
            jobs.write_batch(session.range(1).select(F.lit(upto).alias("counted_to")), f"{out}/live_progress", batch_id)
        totals = cell_ops.counter_increments(_totals(session, out, station))
        cells = totals.select("row_key", "cell", encode_counter(F.col("increment")).alias("value"))
        cell_store(session, store).merge(cells, cell_ops.merge_cells)

    return jobs.start(date_changes(messages), count, "live_counts", jobs.checkpoint_place(spark, "live_counts", checkpoint), trigger)


def _totals(spark: SparkSession, out: str, station: str) -> DataFrame:
    """All counters as of now, also those that have gone back to 0."""
    since = _progress(spark, out)
    changes = jobs.read_table(spark, f"{out}/date_changes", CHANGES)
    waiting = changes if since is None else changes.where(F.col("event_time") >= F.lit(since))
    both = jobs.read_table(spark, f"{out}/live_deltas", DELTAS).unionByName(_counted(spark, out, waiting, station))
    counts = both.groupBy(F.year("event_day").alias("year"), "condition").agg(F.sum("incidents").alias("incidents"))
    return ops.with_stored_days(counts, jobs.read_table(spark, f"{out}/report_days", jobs.REPORT_DAYS))


def live_counts(spark: SparkSession, out: str, station: str = MAIN_STATION) -> DataFrame:
    """Counters per year and condition as of now, one row for each with a count.

    Dates that still wait are counted under the last report known so far.
    """
    return _totals(spark, out, station).where((F.col("incidents") > 0) | (F.col("days") > 0))


def run_live_path(spark: SparkSession, polls: DataFrame, submissions: DataFrame, out: str, store: str,
                  station: str = MAIN_STATION, checkpoints: str | None = None) -> None:
    """Carry everything that has arrived through all stages, one after the other, and stop.

    Run it again, or after a failure at any place, and it goes on from there.
    """
    def place(name: str) -> str:
        return jobs.checkpoint_place(spark, f"live-{name}", f"{checkpoints}/{name}" if checkpoints else None)

    once = {"availableNow": True}
    start_poll_stage(polls, f"{out}/incident_topic", place("polls"), once).awaitTermination()
    start_form_stage(submissions, f"{out}/report_topic", station, place("forms"), once).awaitTermination()
    reports = spark.readStream.schema(schemas.REPORT_MESSAGES).parquet(f"{out}/report_topic")
    jobs.start_report_job(spark, reports, out, station, place("reports"), once).awaitTermination()
    start_count_stage(spark, f"{out}/incident_topic", out, store, station, place("counts"), once).awaitTermination()
