"""Counts per day and offence type that stay right while the source corrects its records.

The state of the stream holds, for every record id, the day and type under which it
counts now.  A newer version takes that back and adds its own, so each id counts once,
as published last, whatever the order in which its versions arrive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stormtally.functions.dates import strict_day
from stormtally.functions.text import clean_label
from stormtally.operators.observations import MAIN_STATION
from stormtally.plans.published import rates_by_type
from stormtally.session import configure
from stormtally.streaming import jobs

VERSION = ["published", "version_id", "day", "primary_type"]


def _corrected(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new versions of one record add and take back; a version without a valid day has none."""
    versions = [tuple(None if pd.isna(v) else v for v in row) for batch in batches for row in batch[VERSION].itertuples(index=False)]
    newest = max(versions, key=lambda v: v[:2])
    held = state.get if state.exists else None
    if held is not None and held[:2] >= newest[:2]:
        return
    state.update((int(newest[0]), int(newest[1]), None if newest[2] is None else int(newest[2]), newest[3]))
    changes = [(*v[2:], n) for v, n in ((held, -1), (newest, 1)) if v is not None and v[2] is not None]
    if changes:
        yield pd.DataFrame(changes, columns=["day", "primary_type", "n"]).astype({"day": "int64"})


def start_correction_job(spark: SparkSession, updates: DataFrame, out: str, checkpoint: str | None = None,
                         trigger: dict | None = None):
    """Keep counts per day and type from a stream of published versions (see ``corrected_rates``)."""
    configure(spark)
    versions = updates.select("id", F.unix_micros(F.col("updated_at").cast("timestamp")).alias("published"), "version_id",
                              F.unix_date(strict_day("date")).cast("bigint").alias("day"), clean_label("primary_type").alias("primary_type"))
    named = versions.where(F.col("id").isNotNull()).groupBy("id").applyInPandasWithState(
        _corrected, "day bigint, primary_type string, n int",
        "published bigint, version_id bigint, day bigint, primary_type string", "append", GroupStateTimeout.NoTimeout)
    others = versions.where(F.col("id").isNull() & F.col("day").isNotNull()).select("day", "primary_type", F.lit(1).alias("n"))

    def count(changes: DataFrame, batch_id: int) -> None:
        counts = changes.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("obs_date"), "primary_type").agg(F.sum("n").alias("n"))
        jobs.write_batch(counts, f"{out}/corrected_counts", batch_id)

    return jobs.start(named.unionByName(others), count, "corrections", jobs.checkpoint_place(spark, "corrections", checkpoint), trigger)


def corrected_rates(spark: SparkSession, out: str, observations: DataFrame, station: str = MAIN_STATION) -> DataFrame:
    """Incidents per observed day by year, offence type and condition, as the stream has them now."""
    changes = jobs.read_table(spark, f"{out}/corrected_counts", "obs_date date, primary_type string, n bigint")
    return rates_by_type(changes.groupBy("obs_date", "primary_type").agg(F.sum("n").alias("n")), observations, station)
