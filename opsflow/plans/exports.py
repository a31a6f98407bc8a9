"""Event export: every event of named indexes over a trailing window, one CSV output per index per run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import as_datetime, relative_time, utc
from opsflow.operators.alerts import scan_index
from opsflow.sinks.files import batch_name, write_csv
from opsflow.sources.events import attr_keys, widen_attrs

EVENT_COLUMNS = ["index_name", "event_id", "ts", "host", "source", "sourcetype"]


def trailing_window(events: DataFrame, as_of, days: int = 0, minutes: int = 0, snap_to_day: bool = True) -> DataFrame:
    """Events with ``ts`` in ``[as_of - span (snapped to midnight), as_of)``."""
    end = utc(as_of)
    start = relative_time(end, days=days, minutes=minutes, snap_to_day=snap_to_day)
    return events.where((F.col("ts") >= start) & (F.col("ts") < end))


def export_indexes(events: DataFrame, indexes: Sequence[str], as_of, out_root: str, days: int = 15,
                   snap_to_day: bool = True) -> DataFrame:
    """Write each index's window as comma CSV ``<root>/<index>_yyyyMMdd_HHmmss`` and return the exported rows.

    Files hold the event columns, then one column per distinct attribute
    key of that index and window (sorted; absent keys empty).  An existing
    output of the same run is an error, never overwritten.
    """
    window = trailing_window(events, as_of, days=days, snap_to_day=snap_to_day).select(*EVENT_COLUMNS, "attrs")
    for index in indexes:
        rows = scan_index(window, index)
        keys = attr_keys(rows, "attrs")
        wide = widen_attrs(rows, "attrs", keys).drop("attrs")
        write_csv(wide, f"{out_root.rstrip('/')}/{batch_name(index, as_datetime(as_of), style='underscore')}")
    return window.where(F.col("index_name").isin(list(indexes))).select(*EVENT_COLUMNS, "attrs")
