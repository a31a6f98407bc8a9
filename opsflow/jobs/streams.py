"""Streaming jobs over ``alert_events``: each reads the table's files as a stream, runs it to the end
of what has arrived, and returns the result it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators import merge
from opsflow.session import run_dir
from opsflow.sources.tables import Tables
from opsflow.streaming import events as streams

EXPORT_INDEX = "os_metrics"


def dedup_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each event emitted once although it may be delivered several times."""
    out = run_dir(spark, "dedup_events_stream")
    streams.dedup_events(streams.table_stream(spark, root, "alert_events"), f"{out}/events", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/events")


DEDUP_EVENTS_STREAM_SQL = "SELECT DISTINCT event_id, ts, indexed_at, index_name, host FROM alert_events"


def export_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Newly arrived events of one index exported to day-partitioned files, each exactly once."""
    out = run_dir(spark, "export_events_stream")
    streams.export_index(streams.table_stream(spark, root, "alert_events"), EXPORT_INDEX, f"{out}/export",
                         f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/export").select("event_id", "ts", "indexed_at", "host", "attrs", "day")


EXPORT_EVENTS_STREAM_SQL = """
SELECT event_id, ts, indexed_at, host, attrs, CAST(ts AS DATE) AS day FROM alert_events WHERE index_name = 'os_metrics'
"""


def latest_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The newest alert per identity with its ticket number, maintained as alerts arrive."""
    out = run_dir(spark, "latest_alerts_stream")
    t = Tables(spark, root)
    streams.latest_alerts(streams.table_stream(spark, root, "alert_events"), t.tickets, f"{out}/state",
                          f"{out}/checkpoint")
    return merge.read_table(spark, f"{out}/state").select("node_identifier", "event_id", "ts", "dv_number")


LATEST_ALERTS_STREAM_SQL = """
WITH alerts AS (
  SELECT *, lower(fields.node_name) || ' ' || fields.objectName || ' ' || fields.monitorName AS node_identifier
  FROM alert_events
  WHERE index_name = 'ops_alerts' AND fields.short_desc IS NOT NULL AND fields.short_desc <> 'Heartbeat Check'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_identifier ORDER BY ts DESC, event_id DESC) rn
           FROM alerts WHERE node_identifier IS NOT NULL) WHERE rn = 1),
tk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_identifier
         ORDER BY try_strptime(dv_sys_updated_on, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, dv_sys_id DESC) rn
       FROM tickets) WHERE rn = 1)
SELECT n.node_identifier, n.event_id, n.ts, tk.dv_number FROM newest n LEFT JOIN tk ON tk.node_identifier = n.node_identifier
"""


def alert_counts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per index and hour, maintained by a stream with two days of allowed lateness."""
    out = run_dir(spark, "alert_counts_hourly")
    streams.hourly_counts(streams.table_stream(spark, root, "alert_events"), f"{out}/counts", f"{out}/checkpoint")
    return merge.read_table(spark, f"{out}/counts").select("index_name", "window_start", "window_end", "events")


def urgency_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every change in an alert identity's urgency, reported as alerts arrive, late ones included."""
    out = run_dir(spark, "urgency_changes_stream")
    streams.urgency_changes(streams.table_stream(spark, root, "alert_events"), f"{out}/changes", f"{out}/checkpoint")
    return streams.read_urgency_changes(spark, f"{out}/changes")


URGENCY_CHANGES_STREAM_SQL = """
WITH a AS (SELECT DISTINCT event_id, ts, fields.urgency AS urgency,
                  lower(fields.node_name) || ' ' || fields.objectName || ' ' || fields.monitorName AS node_identifier
           FROM alert_events
           WHERE index_name = 'ops_alerts' AND fields.short_desc IS NOT NULL AND fields.short_desc <> 'Heartbeat Check'),
p AS (SELECT *, lag(urgency) OVER w AS previous_urgency, row_number() OVER w AS n FROM a WHERE node_identifier IS NOT NULL
      WINDOW w AS (PARTITION BY node_identifier ORDER BY ts, event_id))
SELECT node_identifier, event_id, ts, previous_urgency, urgency FROM p WHERE n > 1 AND urgency IS DISTINCT FROM previous_urgency
"""
