"""Paged bulk extract of an incident API as a Spark data source.

The open-data API returns CSV pages selected by ``$limit``/``$offset`` (with
the column list and sort order in the query).  Instead of downloading pages
one after another on one machine, each page is an input partition fetched
by an executor, so the extract is as parallel as the cluster.

Options:

* ``url``: page URL template with ``{offset}`` and ``{limit}`` placeholders;
  put the column list and an ``$order`` on the id in it, so pages do not
  overlap (``file://`` URLs work for local page files);
* ``page_size``: rows per page (default 50000);
* ``total``: number of rows, as far as known.  The task of the last page goes on until a
  page is not full, so rows added since are read too.

Any other page that holds fewer rows than asked for fails the job, since rows would be
missing.  Each page's header line is skipped; values stay text.
"""

from __future__ import annotations

import csv
import io
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "id string, date string, primary_type string, location_description string"


class _Page(InputPartition):
    def __init__(self, offset: int, last: bool):
        self.offset = offset
        self.last = last


class PagedCsvSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_incidents"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _PagedCsvReader(self.options)


class _PagedCsvReader(DataSourceReader):
    def __init__(self, options):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 50000))
        self.total = int(options["total"])

    def partitions(self):
        offsets = range(0, max(self.total, 1), self.page_size)
        return [_Page(offset, offset == offsets[-1]) for offset in offsets]

    def _rows(self, offset: int) -> list[list[str]]:
        with urllib.request.urlopen(self.url.format(offset=offset, limit=self.page_size)) as response:
            text = response.read().decode("utf-8")
        rows = csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True)
        next(rows, None)
        return [row for row in rows if row]

    def read(self, partition: _Page):
        offset, full = partition.offset, True
        while full:
            rows = self._rows(offset)
            full = len(rows) >= self.page_size
            if not full and not partition.last:
                raise ValueError(f"the page at offset {offset} holds {len(rows)} rows instead of {self.page_size}")
            for row in rows:
                values = [(v if v != "" else None) for v in row[:4]]
                yield tuple(values + [None] * (4 - len(values)))
            if not partition.last:
                return
            offset += self.page_size


def read_paged(spark: SparkSession, url: str, total: int, page_size: int = 50000):
    """The incident extract as a DataFrame of text columns, one partition per page."""
    spark.dataSource.register(PagedCsvSource)
    return (spark.read.format(PagedCsvSource.name()).option("url", url)
            .option("page_size", str(page_size)).option("total", str(total)).load())
