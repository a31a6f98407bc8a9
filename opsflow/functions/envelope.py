"""Event envelopes: a record nested under ``fields`` with a send time, keys in code-point order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_TYPE = "_json"
SEND_TIME_FIELD = "api_response_created_on"


def sorted_text_map(keys: Column, values: Column) -> Column:
    """A string map from parallel key and value arrays, entries sorted by key."""
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    return F.map_from_entries(F.array_sort(entries))


def event_envelope(keys: Column, values: Column, send_time: Column) -> Column:
    """``{"sourcetype": "_json", "fields": {...}}`` as JSON text; the send time is added before sorting."""
    all_keys = F.concat(keys, F.array(F.lit(SEND_TIME_FIELD)))
    all_values = F.concat(values, F.array(send_time))
    body = F.struct(F.lit(SOURCE_TYPE).alias("sourcetype"), sorted_text_map(all_keys, all_values).alias("fields"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def row_payload(columns: list[str]) -> Column:
    """A JSON object of a row's non-NULL columns, values as strings, in the given column order."""
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
