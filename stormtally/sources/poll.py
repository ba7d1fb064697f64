"""Time-windowed polling of the incident API as a streaming source.

Offsets are window bounds: each micro-batch covers the whole windows between
the last committed bound and the current time (or a fixed ``stop``), and
every window is an input partition fetched by an executor.  Windows are
half-open ``[start, end)`` on the record's date, so consecutive batches never
return a record twice, and a failed fetch fails the batch (to be retried from
the checkpoint) instead of skipping the window.

Options:

* ``url``: URL template with ``{start}`` and ``{end}`` placeholders, written as
  zone-less ``yyyy-MM-ddTHH:mm:ss`` bounds; it should filter the cursor column
  server-side (e.g. a ``$where`` on the date), the reader filters again;
* ``start``: first bound (zone-less, in the API's zone);
* ``window_minutes``: window length (default 60);
* ``stop``: optional last bound, for replays;
* ``zone``: the API's zone for "now" (default ``UTC``).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = ("window_start string, window_end string, id string, date string, primary_type string, "
          "location_description string")
FIELDS = ("id", "date", "primary_type", "location_description")
_FMT = "%Y-%m-%dT%H:%M:%S"


class _Window(InputPartition):
    def __init__(self, start: str, end: str):
        self.start = start
        self.end = end


class IncidentPollSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "incident_poll"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return _PollReader(self.options)


class WindowReader(DataSourceStreamReader):
    """Offsets and partitions of a stream that is read window by window, ``settle`` after each has ended."""

    settle = dt.timedelta(0)

    def __init__(self, options):
        self.url = options["url"]
        self.start = dt.datetime.strptime(options["start"], _FMT)
        self.step = dt.timedelta(minutes=int(options.get("window_minutes", 60)))
        self.stop = dt.datetime.strptime(options["stop"], _FMT) if options.get("stop") else None
        self.zone = ZoneInfo(options.get("zone", "UTC"))

    def initialOffset(self):
        return {"end": self.start.strftime(_FMT)}

    def latestOffset(self):
        now = dt.datetime.now(self.zone).replace(tzinfo=None) - self.settle
        limit = min(now, self.stop) if self.stop else now
        whole = (limit - self.start) // self.step
        return {"end": (self.start + whole * self.step).strftime(_FMT)}

    def partitions(self, start, end):
        lo = dt.datetime.strptime(start["end"], _FMT)
        hi = dt.datetime.strptime(end["end"], _FMT)
        out = []
        while lo < hi:
            out.append(_Window(lo.strftime(_FMT), (lo + self.step).strftime(_FMT)))
            lo += self.step
        return out

    def commit(self, end):
        pass


class _PollReader(WindowReader):
    def read(self, partition: _Window):
        url = self.url.format(start=partition.start, end=partition.end)
        with urllib.request.urlopen(url) as response:
            records = json.loads(response.read().decode("utf-8"))
        for rec in records:
            date = rec.get("date")
            # Half-open window on the date text's first 19 characters.
            if date is None or not (partition.start <= date[:19] < partition.end):
                continue
            yield (partition.start, partition.end, *[rec.get(f) for f in FIELDS])


def poll_stream(spark: SparkSession, url: str, start: str, window_minutes: int = 60,
                stop: str | None = None, zone: str = "UTC") -> DataFrame:
    """A streaming DataFrame of incident records polled window by window."""
    spark.dataSource.register(IncidentPollSource)
    reader = (spark.readStream.format(IncidentPollSource.name()).option("url", url)
              .option("start", start).option("window_minutes", str(window_minutes)).option("zone", zone))
    if stop:
        reader = reader.option("stop", stop)
    return reader.load()
