"""Polling of an incident API by the time at which records were published.

A poll for recent incidents misses those published late.  This source asks for the
versions published in each hour instead, so late and corrected records arrive as well.
Progress is a bound of publication time: every micro-batch covers the whole hours
since the last one, and Spark keeps the bound in the stream's checkpoint.  Within an
hour, pages follow one another by publication time and version number.  A page that
can't be fetched is asked for again, and at last fails the batch; the next attempt
starts from the same bound, so no hour is skipped.

Options, besides those of ``sources.poll``:

* ``url``: URL template with the placeholders ``{start}``, ``{end}``, ``{after_time}`` and
  ``{after_version}``; the API returns, in order of (updated_at, version_id), at most
  ``page_size`` versions of the window that come after the given one (both are empty for
  the first page);
* ``page_size``: versions in a full page (default 1000);
* ``attempts``: how often a page is asked for (default 3);
* ``settle_minutes``: how long after its end an hour is polled (default 5), for versions that
  the API shows with a delay.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from stormtally.sources.poll import WindowReader

SCHEMA = "version_id bigint, updated_at timestamp, id string, date string, primary_type string, location_description string"
TEXTS = ("id", "date", "primary_type", "location_description")


def fetched(url: str, attempts: int, wait_seconds: float = 1.0,
            opened: Callable = urllib.request.urlopen) -> list[dict]:
    """The records at ``url``; tried again after a failure, waiting longer each time."""
    for left in range(attempts - 1, -1, -1):
        try:
            with opened(url) as response:
                return json.loads(response.read().decode("utf-8"))
        except (OSError, ValueError):
            if not left:
                raise
            time.sleep(wait_seconds * (attempts - left))
    return []


class PublicationSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "incident_publications"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return _PublicationReader(self.options)


class _PublicationReader(WindowReader):
    def __init__(self, options):
        super().__init__(options)
        self.page_size = int(options.get("page_size", 1000))
        self.attempts = int(options.get("attempts", 3))
        self.settle = dt.timedelta(minutes=int(options.get("settle_minutes", 5)))

    def read(self, partition):
        after = ("", "")
        while True:
            page = fetched(self.url.format(start=partition.start, end=partition.end, after_time=after[0], after_version=after[1]),
                           self.attempts)
            for record in page:
                published = record["updated_at"]
                # The API may treat either bound as it likes; an hour includes its start only.
                if partition.start <= published[:19] < partition.end:
                    moment = dt.datetime.fromisoformat(published).replace(tzinfo=dt.timezone.utc)
                    yield (int(record["version_id"]), moment, *[record.get(f) for f in TEXTS])
            if len(page) < self.page_size:
                return
            after = (page[-1]["updated_at"], page[-1]["version_id"])


def publication_stream(spark: SparkSession, url: str, start: str, **options) -> DataFrame:
    """The versions published from ``start`` on (zone-less UTC text, a whole hour), each once."""
    spark.dataSource.register(PublicationSource)
    reader = spark.readStream.format(PublicationSource.name()).option("url", url).option("start", start)
    return reader.options(**{name: str(value) for name, value in options.items()}).load()
