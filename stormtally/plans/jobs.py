"""Batch jobs that write tables: the rebuild of the batch view and its publication.

``rebuild_batch_view`` runs the whole batch path and writes every stage's
table under an output folder; ``publish_cells`` merges a yearly view into a
serving cell store, replacing only the published years' counter cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormtally.operators import cells as cell_ops
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans import batch, influence, quality, serving
from stormtally.plans.quality import split_incidents
from stormtally.sources.keyed_table import KeyedTable, replace_by
from stormtally.sources.tables import overwrite_table, read_incident_pages, table_path


def load_incident_pages(spark: SparkSession, pages: str, out: str) -> DataFrame:
    """Read CSV page files with the declared text schema and write the typed incident table."""
    from stormtally.operators.incidents import type_incidents
    typed = type_incidents(read_incident_pages(spark, pages))
    overwrite_table(typed, f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents")


def load_clean_incidents(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write lines passing every load check to ``clean_incidents`` and the rest to ``quarantine``."""
    clean, bad = split_incidents(batch.incidents(spark, tables_dir))
    overwrite_table(clean, f"{out}/clean_incidents")
    overwrite_table(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean_incidents"), spark.read.parquet(f"{out}/quarantine")


def rebuild_batch_view(spark: SparkSession, tables_dir: str, out: str, station: str = MAIN_STATION,
                       store: str | None = None, cutoff: str | None = None) -> DataFrame:
    """Run the batch path and write its tables; returns the long yearly view as written.

    Tables: ``incidents`` (typed), ``weather`` (refined, all stations),
    ``exposure_by_year``, ``incidents_weather`` (the joined rows),
    ``yearly_view`` (33 columns) and ``yearly_long``, the long view of the days
    before ``cutoff`` (default: today) with that day and the station, to which
    streamed increments are added from the cutoff on.  With ``store`` the yearly
    view is also published to that cell store.
    """
    overwrite_table(batch.load_typed_incidents(spark, tables_dir), f"{out}/incidents")
    overwrite_table(batch.classify_observations(spark, tables_dir), f"{out}/weather")
    overwrite_table(batch.exposure_by_year(spark, tables_dir, station), f"{out}/exposure_by_year")
    overwrite_table(batch.join_incidents_to_weather(spark, tables_dir, station), f"{out}/incidents_weather")
    overwrite_table(batch.yearly_view(spark, tables_dir, station), f"{out}/yearly_view")
    day = dt.date.fromisoformat(cutoff) if cutoff else dt.date.today()
    long = batch.yearly_long_before(spark, tables_dir, day, station)
    overwrite_table(long.select("*", F.lit(day).alias("cutoff"), F.lit(station).alias("station")), f"{out}/yearly_long")
    if store:
        publish_cells(spark, spark.read.parquet(f"{out}/yearly_view"), store)
    return spark.read.parquet(f"{out}/yearly_long")


def cell_store(spark: SparkSession, store: str) -> KeyedTable:
    """The serving cell store at ``store``: few rows, merged by year."""
    return KeyedTable(spark, store, "row_key string, cell string, value binary", "row_key", buckets=8)


def publish_cells(spark: SparkSession, yearly_view: DataFrame, store: str) -> None:
    """Merge a 33-column yearly view into the cell store at ``store``.

    Its counters replace those stored; years and cells outside the view stay.
    """
    cell_store(spark, store).merge(cell_ops.export_cells(yearly_view), cell_ops.merge_cells)


def seed_store(spark: SparkSession, cells: DataFrame, store: str) -> None:
    """Put the cells of a dump into a cell store."""
    cell_store(spark, store).merge(cells, cell_ops.merge_cells)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The cells of the store, with everything published and streamed so far."""
    return cell_store(spark, store).read()


def live_rates(spark: SparkSession, store: str, year: str | int) -> DataFrame:
    """One year's incidents, days and rate per condition from the store, live incidents included."""
    return serving.rates_of_year(read_store(spark, store), year)


def store_filled_weather(spark: SparkSession, tables_dir: str, out: str, station: str = MAIN_STATION) -> DataFrame:
    """Write the station's completed weather as the ``observations`` table of the folder ``out``."""
    rows = influence.as_observations(influence.fill_missing_weather(spark, tables_dir, station), station)
    overwrite_table(rows, table_path(out, "observations"))
    return batch.observations(spark, out)


def write_complete_incidents(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write typed incidents that have both a date and a type."""
    overwrite_table(batch.load_complete_incidents(spark, tables_dir), f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents")


def write_deduplicated_incidents(spark: SparkSession, tables_dir: str, out: str, buckets: int = 64) -> DataFrame:
    """Merge one current row per incident id into the table ``incidents_by_id``.

    Rows of ids that are stored already are replaced, and all others stay, so a load
    may hold just the latest pages.  Choose ``buckets`` once, so that each holds about
    1 GB in the end.
    """
    rows = quality.dedupe_incidents_by_id(spark, tables_dir)
    table = KeyedTable(spark, f"{out}/incidents_by_id",
                       "id bigint, crime_date string, primary_type string, location_description string, "
                       "source_file string, copies bigint", "id", buckets)
    table.merge(rows, replace_by("id"))
    return table.read()


def publish_feed_messages(spark: SparkSession, tables_dir: str, topic: str) -> None:
    """Append one unkeyed JSON incident message per record kept from the stored polls."""
    from stormtally.plans.feed import poll_incident_feed
    from stormtally.sources.messages import write_messages
    write_messages(poll_incident_feed(spark, tables_dir), topic)


def publish_report_messages(spark: SparkSession, tables_dir: str, topic: str) -> None:
    """Append one JSON report message (nulls kept) per cleaned form submission."""
    from stormtally.plans.feed import normalize_report_submissions, report_message_value
    from stormtally.sources.messages import write_messages
    reports = normalize_report_submissions(spark, tables_dir)
    write_messages(reports.select(report_message_value(reports).alias("value")), topic)


def serving_view(spark: SparkSession, batch_out: str, stream_out: str) -> DataFrame:
    """The stored batch view plus the streamed increments of the days from its cutoff on.

    The view covers the days before the cutoff that is stored with it, so no day
    counts twice.  Both must be of the same station.  While the view holds no
    rows, everything streamed counts.
    """
    from stormtally.streaming.jobs import REPORT_DAYS, read_table, streamed_counts
    stored = spark.read.parquet(f"{batch_out}/yearly_long")
    cutoff = stored.agg(F.max("cutoff")).first()[0]
    streamed = read_table(spark, f"{stream_out}/report_days", REPORT_DAYS)
    stations = [r.station for r in stored.select("station").union(streamed.select("station")).distinct().limit(3).collect()]
    if len(stations) > 1:
        raise ValueError(f"the batch view and the stream are of different stations: {sorted(stations)}")
    both = stored.select("year", "condition", "incidents", "days").unionByName(
        streamed_counts(spark, stream_out, since=cutoff))
    return both.groupBy("year", "condition").agg(F.sum("incidents").cast("bigint").alias("incidents"),
                                                 F.sum("days").cast("bigint").alias("days"))
