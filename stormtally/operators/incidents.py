"""Incident-table operators: typing, day extraction and per-day counts.

The incident table is the large input.  Every operator here is a narrow
projection or a partially aggregated group-by: the day counts are combined
map-side before the shuffle, so a backfill day holding a large share of all
rows moves one partial count per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormtally.functions.dates import strict_day, strict_hour
from stormtally.functions.text import clean_label, is_blank, parse_long

TYPED_COLUMNS = ("id", "crime_date", "primary_type", "location_description")


def type_incidents(raw: DataFrame) -> DataFrame:
    """Typed incident rows: id as a 64-bit integer (NULL when not an integer),
    the other fields as the original text.  Nothing is dropped."""
    return raw.select(parse_long("id").alias("id"),
                      F.col("date").alias("crime_date"),
                      "primary_type", "location_description")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep rows whose date and type both hold a non-blank character."""
    return raw.where(~is_blank("date") & ~is_blank("primary_type"))


GROUPINGS = {
    "type": lambda: clean_label("primary_type"),
    "place": lambda: clean_label("location_description"),
    "hour": lambda: strict_hour("date"),
}


def incidents_per_day(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Incident rows per calendar day (and optional grouping), rows without a day left out.

    ``by`` names groupings from ``GROUPINGS``: ``type`` (cleaned offence type),
    ``place`` (cleaned location) and ``hour`` (hour of the date text).
    """
    cols = [strict_day("date").alias("obs_date")] + [GROUPINGS[g]().alias(g) for g in by]
    # Rows without a day are dropped after the (partial) aggregation, so the
    # date text is parsed once per row rather than in a filter and a projection.
    return (raw.select(*cols)
            .groupBy("obs_date", *by)
            .agg(F.count(F.lit(1)).alias("incidents"))
            .where(F.col("obs_date").isNotNull()))


