"""Remote event search as a Spark data source: one search per time slice, run on the executors.

The window ``[start, end)`` is cut into slices of ``slice_seconds``; each
slice is one input partition, so slices are fetched in parallel by the
executors and a long window never funnels through one process.  Each row
is one search reply: the slice bounds and the reply body (JSON with a
``results`` array), which :func:`opsflow.sources.events.unpack_results`
turns into one row per result.  A slice has as many replies as the service
needs to hand over all its results, and they are passed on one by one.

The client is built on the executors by an importable factory named in
the ``transport`` option (``package.module:function``), called with the
reader options.  It must offer ``search(query, start, end)``, which yields
the reply bodies of the slice, or, if the service returns its results in
limited pages, ``page(query, start, end, position)``, which returns the body
of one page.  Pages are asked for until one is empty.  A request that
fails is repeated, from the page it was for; the job fails if it keeps
failing, so it never returns fewer results.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SEARCH_SCHEMA = "slice_start timestamp, slice_end timestamp, body string"
UTC_TIME = pa.timestamp("us", "UTC")

#: Times that a failed request is sent, and seconds before the first repetition; the wait doubles each time.
ATTEMPTS, WAIT = 5, 0.5


class TimeSlice(InputPartition):
    def __init__(self, start: dt.datetime, end: dt.datetime):
        super().__init__((start, end))
        self.start = start
        self.end = end


def _parse_time(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def time_slices(start: dt.datetime, end: dt.datetime, seconds: int) -> list[TimeSlice]:
    out, cur = [], start
    step = dt.timedelta(seconds=seconds)
    while cur < end:
        nxt = min(cur + step, end)
        out.append(TimeSlice(cur, nxt))
        cur = nxt
    return out


def fetch_pages(client, query: str, start: dt.datetime, end: dt.datetime, wait: float = WAIT) -> Iterator[str]:
    """The bodies of all pages with results."""
    position = 0
    while True:
        for attempt in range(1, ATTEMPTS + 1):
            try:
                body = client.page(query, start, end, position)
                found = len(json.loads(body)["results"])
                break
            except (OSError, ValueError, KeyError):  # no connection or no answer, a body cut off, an error reply
                if attempt == ATTEMPTS:
                    raise
                time.sleep(wait * 2 ** (attempt - 1))
        if not found:
            return
        yield body
        position += found


class SearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        start, end = _parse_time(self.options["start"]), _parse_time(self.options["end"])
        return time_slices(start, end, int(self.options.get("slice_seconds", "3600")))

    def read(self, partition: TimeSlice):
        module, _, name = self.options["transport"].partition(":")
        client = getattr(importlib.import_module(module), name)(self.options)
        asked = self.options.get("query", ""), partition.start, partition.end
        # A batch for every reply: tuples would be gathered by the thousand before they are passed on.
        for body in fetch_pages(client, *asked) if hasattr(client, "page") else client.search(*asked):
            yield pa.RecordBatch.from_arrays([pa.array([partition.start], UTC_TIME), pa.array([partition.end], UTC_TIME), pa.array([body], pa.string())],
                                             ["slice_start", "slice_end", "body"])


class SearchSource(DataSource):
    """``spark.read.format("event_search")`` with options start, end, slice_seconds, query, transport."""

    @classmethod
    def name(cls) -> str:
        return "event_search"

    def schema(self) -> str:
        return SEARCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchReader(self.options)


def read_search(spark: SparkSession, transport: str, query: str, start, end, slice_seconds: int = 3600,
                **options) -> DataFrame:
    """Reply bodies of a remote search over ``[start, end)``, one row per reply."""
    spark.dataSource.register(SearchSource)

    def fmt(t) -> str:
        return t if isinstance(t, str) else t.isoformat()

    reader = (spark.read.format(SearchSource.name()).option("transport", transport).option("query", query)
              .option("start", fmt(start)).option("end", fmt(end)).option("slice_seconds", str(slice_seconds)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
