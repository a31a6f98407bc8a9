"""Event-index jobs: scans, time ranges, windows, sessions, outliers, lateness and attribute profiles.

Each job is ``job(spark, root) -> DataFrame`` over ``alert_events`` below
``root``; SQL constants state the exact results where one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsflow.functions.alerts import field, host_key, is_heartbeat, seconds_between
from opsflow.functions.times import relative_time, utc
from opsflow.operators import alerts as ops
from opsflow.operators import timeseries as ts_ops
from opsflow.operators.intervals import WEEK
from opsflow.operators.relational import one_row_per_id
from opsflow.operators.slices import copy_in_slices
from opsflow.session import run_dir
from opsflow.sources.events import union_indexes as stack_indexes, widen_attrs
from opsflow.sources.tables import Tables

RUN_TIME = "2025-06-30 12:00:00"
MONTH_START, MONTH_END = "2025-06-01 00:00:00", "2025-07-01 00:00:00"
RANGE_START, RANGE_END = "2025-06-10 00:00:00", "2025-06-11 00:00:00"
WIDEN_KEYS = ["level", "logger", "message", "thread", "trace_id"]

_ALERTS_SQL = """
alerts AS (
  SELECT *,
         lower(fields.node_name) || ' ' || fields.objectName || ' ' || fields.monitorName AS node_identifier,
         lower(regexp_replace(split_part(fields.node_name, '.', 1), '^\\s+|\\s+$', '', 'g')) AS node
  FROM alert_events
  WHERE index_name = 'ops_alerts' AND fields.short_desc IS NOT NULL AND fields.short_desc <> 'Heartbeat Check')
"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).alert_events


def _node_alerts(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Alerts with ``node`` (host key of the node name), NULL nodes dropped; one row per event id
    unless ``distinct`` is off (for jobs that count distinct event ids anyway, saving a shuffle)."""
    alerts = ops.labelled_alerts(_events(spark, root))
    if distinct:
        alerts = one_row_per_id(alerts, "event_id")
    return alerts.withColumn("node", host_key(F.col("node_name"))).where(F.col("node").isNotNull())


def scan_index(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows of the ``net_syslog`` index."""
    return ops.scan_index(_events(spark, root), "net_syslog").select(
        "event_id", "ts", "indexed_at", "host", "source", "attrs")


SCAN_INDEX_SQL = "SELECT event_id, ts, indexed_at, host, source, attrs FROM alert_events WHERE index_name = 'net_syslog'"


def union_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Alert and syslog rows stacked by column name; columns one side lacks are NULL."""
    return stack_indexes(_events(spark, root), "ops_alerts", "net_syslog")


UNION_INDEXES_SQL = """
SELECT event_id, index_name, ts, fields.node_name AS node, fields.short_desc AS short_desc,
       CAST(NULL AS VARCHAR) AS severity
FROM alert_events WHERE index_name = 'ops_alerts'
UNION ALL
SELECT event_id, index_name, ts, host AS node, CAST(NULL AS VARCHAR) AS short_desc, attrs['severity'] AS severity
FROM alert_events WHERE index_name = 'net_syslog'
"""


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """Alert-index rows in the 60 minutes before the run time."""
    as_of = utc(RUN_TIME)
    events = ops.scan_index(_events(spark, root), "ops_alerts")
    return events.where((F.col("ts") >= relative_time(as_of, minutes=60)) & (F.col("ts") < as_of)).select(
        "event_id", "ts", "host")


RECENT_EVENTS_SQL = f"""
SELECT event_id, ts, host FROM alert_events
WHERE index_name = 'ops_alerts' AND ts >= TIMESTAMPTZ '{RUN_TIME}+00' - INTERVAL 60 MINUTE
  AND ts < TIMESTAMPTZ '{RUN_TIME}+00'
"""


def events_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored and distinct event counts per index in an absolute half-open range."""
    events = _events(spark, root).where((F.col("ts") >= utc(RANGE_START)) & (F.col("ts") < utc(RANGE_END)))
    return events.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events"))


EVENTS_IN_RANGE_SQL = f"""
SELECT index_name, count(*) AS events, count(DISTINCT event_id) AS distinct_events FROM alert_events
WHERE ts >= TIMESTAMPTZ '{RANGE_START}+00' AND ts < TIMESTAMPTZ '{RANGE_END}+00' GROUP BY index_name
"""


def widen_event_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Application-log rows with one column per requested attribute key."""
    events = ops.scan_index(_events(spark, root), "app_logs")
    return widen_attrs(events.select("event_id", "ts", "attrs"), "attrs", WIDEN_KEYS).drop("attrs")


WIDEN_EVENT_ATTRS_SQL = "SELECT event_id, ts, " + ", ".join(
    f"attrs['{k}'] AS {k}" for k in WIDEN_KEYS) + " FROM alert_events WHERE index_name = 'app_logs'"


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events indexed more than one hour after they happened."""
    micros = F.unix_micros("indexed_at") - F.unix_micros("ts")
    late = _events(spark, root).select("event_id", "index_name", "ts", "indexed_at").where(micros > F.lit(3_600_000_000))
    return one_row_per_id(late, "event_id").select(
        "event_id", "index_name", "ts", "indexed_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


LATE_EVENTS_SQL = """
SELECT DISTINCT event_id, index_name, ts, indexed_at,
       CAST(floor((epoch_us(indexed_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM alert_events WHERE epoch_us(indexed_at) - epoch_us(ts) > 3600000000
"""


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stored more than once, with their number of copies."""
    counts = _events(spark, root).groupBy("event_id").agg(
        F.first("index_name").alias("index_name"), F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


DUPLICATE_EVENTS_SQL = """
SELECT event_id, any_value(index_name) AS index_name, count(*) AS copies FROM alert_events
GROUP BY event_id HAVING count(*) >= 2
"""


def attr_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per index and attribute key: events having it, empty values, distinct values."""
    events = one_row_per_id(_events(spark, root).where(F.col("attrs").isNotNull()).select(
        "event_id", "index_name", "attrs"), "event_id")
    pairs = events.select("event_id", "index_name", F.explode("attrs").alias("attr_key", "value"))
    return pairs.groupBy("index_name", "attr_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("value") == F.lit(""), F.lit(1))).alias("empty"),
        F.count_distinct("value").alias("distinct_values"),
    )


ATTR_KEY_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT event_id, index_name, attrs FROM alert_events WHERE attrs IS NOT NULL),
p AS (SELECT event_id, index_name, unnest(map_keys(attrs)) AS attr_key, unnest(map_values(attrs)) AS value FROM e)
SELECT index_name, attr_key, count(*) AS events, count(*) FILTER (WHERE value = '') AS empty,
       count(DISTINCT value) AS distinct_values
FROM p GROUP BY index_name, attr_key
"""


def distinct_nodes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sending hosts per day (HyperLogLog++, about 1% relative error)."""
    events = _events(spark, root).select(F.to_date("ts").alias("day"), host_key(F.col("host")).alias("h")).where(
        F.col("h").isNotNull())
    return events.groupBy("day").agg(F.approx_count_distinct("h", rsd=0.01).cast("double").alias("approx_hosts"))


def ingest_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of indexing delay per index."""
    events = one_row_per_id(_events(spark, root).select("event_id", "index_name", "ts", "indexed_at"), "event_id")
    delays = events.select("index_name", seconds_between(F.col("ts"), F.col("indexed_at")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000)
    return delays.groupBy("index_name").agg(q.alias("q")).select(
        "index_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def noisy_nodes_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most distinct alerts, ranked 1..k (ties by node)."""
    per_node = _node_alerts(spark, root, distinct=False).groupBy("node").agg(
        F.count_distinct("event_id").alias("events"))
    top = per_node.orderBy(F.col("events").desc(), F.col("node").asc()).limit(k)
    # A global window over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("node").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "node", "events")


NOISY_NODES_TOPK_SQL = f"""
WITH {_ALERTS_SQL},
n AS (SELECT node, count(DISTINCT event_id) AS events FROM alerts WHERE node IS NOT NULL GROUP BY node)
SELECT CAST(row_number() OVER (ORDER BY events DESC, node) AS INTEGER) AS rank, node, events
FROM n ORDER BY events DESC, node LIMIT 10
"""


def alert_rate_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alerts per node over 15-minute windows sliding every 5 minutes."""
    return ts_ops.windowed_distinct_counts(_node_alerts(spark, root, distinct=False), ["node"], "ts", "15 minutes",
                                           "5 minutes",
                                           "event_id")


ALERT_RATE_SLIDING_SQL = f"""
WITH {_ALERTS_SQL},
a AS (SELECT DISTINCT event_id, node, epoch_us(ts) AS us FROM alerts WHERE node IS NOT NULL),
w AS (SELECT event_id, node, (us // 300000000 - k) * 300000000 AS ws FROM a, range(0, 3) t(k))
SELECT node, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 900000000) AS window_end,
       count(DISTINCT event_id) AS events
FROM w GROUP BY node, ws
"""


def alert_episodes(spark: SparkSession, root: str, gap_seconds: int = 600) -> DataFrame:
    """Runs of a node's alerts no more than ``gap_seconds`` apart."""
    alerts = _node_alerts(spark, root).select("node", "event_id", "ts", "node_identifier")
    # Most nodes have few alerts a day: with slices of a week, there are far fewer slices than alerts.
    sessions = ts_ops.gap_sessions(alerts, ["node"], "ts", gap_seconds, bucket_seconds=WEEK)
    return sessions.groupBy("node", F.col("session_start").alias("episode_start")).agg(
        (F.max("ts") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("episode_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("node_identifier").alias("identities"),
    )


ALERT_EPISODES_SQL = f"""
WITH {_ALERTS_SQL},
a AS (SELECT DISTINCT event_id, node, ts, node_identifier FROM alerts WHERE node IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY node ORDER BY ts, event_id) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY node ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS ep FROM p)
SELECT node, min(ts) AS episode_start, max(ts) + INTERVAL 10 MINUTE AS episode_end, count(*) AS events,
       count(DISTINCT node_identifier) AS identities
FROM s GROUP BY node, ep
"""


def alert_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Node-hours with more alerts than the node's hourly mean plus three standard deviations."""
    return ts_ops.hourly_outliers(_node_alerts(spark, root, distinct=False), "node", "ts", "event_id", MONTH_START,
                                  MONTH_END)


ALERT_ANOMALIES_SQL = f"""
WITH {_ALERTS_SQL},
a AS (SELECT DISTINCT event_id, node, ts FROM alerts WHERE node IS NOT NULL
      AND ts >= TIMESTAMPTZ '{MONTH_START}+00' AND ts < TIMESTAMPTZ '{MONTH_END}+00'),
h AS (SELECT node, date_trunc('hour', ts) AS hour, count(DISTINCT event_id) AS events FROM a GROUP BY ALL),
grid AS (SELECT n.node, g.hour, COALESCE(h.events, 0) AS events
         FROM (SELECT DISTINCT node FROM h) n
         CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '{MONTH_START}+00',
                                                   TIMESTAMPTZ '{MONTH_END}+00' - INTERVAL 1 HOUR,
                                                   INTERVAL 1 HOUR)) AS hour) g
         LEFT JOIN h ON h.node = n.node AND h.hour = g.hour),
st AS (SELECT node, avg(events) AS mean, stddev_pop(events) AS stddev FROM grid GROUP BY node)
SELECT h.node, h.hour, h.events, st.mean, st.stddev FROM h JOIN st ON st.node = h.node
WHERE h.events > st.mean + 3 * st.stddev
"""


def missing_heartbeats(spark: SparkSession, root: str, seconds: int = 3600) -> DataFrame:
    """Gaps longer than an hour between consecutive heartbeats of each node."""
    beats = _events(spark, root).where(is_heartbeat()).select(
        host_key(field("node_name")).alias("node"), "ts").where(F.col("node").isNotNull())
    return ts_ops.gaps_longer_than(beats, ["node"], "ts", seconds)


MISSING_HEARTBEATS_SQL = """
WITH b AS (SELECT DISTINCT lower(regexp_replace(split_part(fields.node_name, '.', 1), '^\\s+|\\s+$', '', 'g')) AS node,
                  ts FROM alert_events
           WHERE index_name = 'ops_alerts' AND fields.short_desc = 'Heartbeat Check' AND fields.node_name IS NOT NULL),
p AS (SELECT node, lag(ts) OVER (PARTITION BY node ORDER BY ts) AS gap_start, ts AS gap_end FROM b)
SELECT node, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""


def alert_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per index and hour of event time (batch form of the hourly stream)."""
    return ts_ops.windowed_distinct_counts(_events(spark, root), ["index_name"], "ts", "1 hour", None, "event_id")


ALERT_COUNTS_HOURLY_SQL = """
SELECT index_name, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT event_id) AS events
FROM alert_events GROUP BY ALL
"""


COPY_SLICES = 64


def copy_in_even_slices(spark: SparkSession, root: str) -> DataFrame:
    """The event table copied in key ranges of about equal size, with the bounds and rows of each copy."""
    out = run_dir(spark, "copy_in_even_slices")
    copy_in_slices(_events(spark, root), "event_id", COPY_SLICES, f"{out}/events")
    return spark.read.parquet(f"{out}/events").groupBy("slice_no").agg(
        F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id"), F.count(F.lit(1)).alias("rows"))
