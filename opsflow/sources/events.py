"""Event sources: index scans, attribute widening, index unions and search replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def widen_attrs(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """One column per requested key holding ``column[key]`` exactly as stored (NULL when absent).

    A key that is named like a column of ``df``, whatever its case, goes to ``attr_<key>``, so it never replaces
    the event's own value.
    """
    own = {c.lower() for c in df.columns}
    return df.select("*", *(F.try_element_at(F.col(column), F.lit(k)).alias(f"attr_{k}" if k.lower() in own else k) for k in keys))


def attr_keys(df: DataFrame, column: str) -> list[str]:
    """The distinct keys of a map column, sorted (a distributed distinct; only key names reach the driver)."""
    keys = df.select(F.explode(F.map_keys(F.col(column))).alias("k")).distinct()
    return [r.k for r in keys.orderBy("k").collect()]


def union_indexes(events: DataFrame, alerts_index: str, syslog_index: str) -> DataFrame:
    """Alert and syslog rows stacked by column name; the columns one side lacks are NULL."""
    alerts = events.where(F.col("index_name") == F.lit(alerts_index)).select(
        "event_id", "index_name", "ts",
        F.col("fields.node_name").alias("node"),
        F.col("fields.short_desc").alias("short_desc"),
    )
    syslog = events.where(F.col("index_name") == F.lit(syslog_index)).select(
        "event_id", "index_name", "ts",
        F.col("host").alias("node"),
        F.try_element_at(F.col("attrs"), F.lit("severity")).alias("severity"),
    )
    return alerts.unionByName(syslog, allowMissingColumns=True).select(
        "event_id", "index_name", "ts", "node", "short_desc", "severity")


SEARCH_RESULTS_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])


def unpack_results(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of a search reply's JSON ``results`` array, as a string map."""
    parsed = df.withColumn("_reply", F.from_json(F.col(body), SEARCH_RESULTS_SCHEMA))
    return parsed.select("*", F.explode(F.col("_reply.results")).alias("result")).drop("_reply")
