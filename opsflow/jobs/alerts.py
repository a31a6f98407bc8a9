"""Alert jobs: identities, dedup, ticket lookup, enrichment and matching alerts to assets.

Each job is ``job(spark, root) -> DataFrame`` over the tables below ``root``;
the SQL constants state the same results over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.alerts import field, host_key, parse_ticket_time
from opsflow.jobs.assets import CURATE_ASSETS_SQL, RULES
from opsflow.functions.times import utc
from opsflow.operators import alerts as ops
from opsflow.operators.relational import newest_n, one_row_per_id
from opsflow.operators.similarity import cluster_rows
from opsflow.plans import curation
from opsflow.plans.enrichment import enrich_alerts as enrich
from opsflow.sources.tables import Tables

NEWEST_ALERT_LIMIT = 40

# Alert rows with their identity, shared by the statements below.
_ALERTS_SQL = """
alerts AS (
  SELECT *,
         lower(fields.node_name) || ' ' || fields.objectName || ' ' || fields.monitorName AS node_identifier
  FROM alert_events
  WHERE index_name = 'ops_alerts' AND fields.short_desc IS NOT NULL AND fields.short_desc <> 'Heartbeat Check')
"""
_HOST_KEY_SQL = "lower(regexp_replace(split_part({x}, '.', 1), '^\\s+|\\s+$', '', 'g'))"
_CURRENT_TICKETS_SQL = """
current_tickets AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY node_identifier
             ORDER BY try_strptime(dv_sys_updated_on, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, dv_sys_id DESC) AS rn
    FROM tickets) WHERE rn = 1)
"""


def _distinct_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled alert rows, one per event id (repeated deliveries are identical copies)."""
    return one_row_per_id(ops.labelled_alerts(Tables(spark, root).alert_events), "event_id")


def alert_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every non-heartbeat alert row with its identity, ticket summary and rewritten description."""
    alerts = ops.labelled_alerts(Tables(spark, root).alert_events)
    return alerts.select("event_id", "ts", "node_identifier", "ticket_short_desc", "full_desc")


ALERT_IDENTITIES_SQL = f"""
WITH {_ALERTS_SQL}
SELECT event_id, ts, node_identifier,
       fields.externalSystem || ' Alert on ' || fields.node_name || ' for ' || fields.monitorName || ' on '
         || fields.objectName AS ticket_short_desc,
       node_identifier || ' -Alert@: ' || fields.full_desc AS full_desc
FROM alerts
"""


def newest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The newest 40 alert rows, then one per identity (so fewer than 40 may remain)."""
    alerts = ops.labelled_alerts(Tables(spark, root).alert_events)
    newest = newest_n(alerts, NEWEST_ALERT_LIMIT, "ts", "event_id")
    return ops.newest_per_identity(newest).select("node_identifier", "event_id", "ts")


NEWEST_ALERTS_SQL = f"""
WITH {_ALERTS_SQL},
top AS (SELECT node_identifier, event_id, ts FROM alerts ORDER BY ts DESC, event_id DESC LIMIT {NEWEST_ALERT_LIMIT}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY node_identifier ORDER BY ts DESC, event_id DESC) AS rn
           FROM top WHERE node_identifier IS NOT NULL)
SELECT node_identifier, event_id, ts FROM ranked WHERE rn = 1
"""


def latest_alert_per_identity(spark: SparkSession, root: str) -> DataFrame:
    """Newest alert of every identity with its number of distinct alerts.

    One aggregation: ``max_by`` and the distinct count are combined map-side,
    so an identity with a huge number of alerts still ships few rows.
    """
    alerts = ops.labelled_alerts(Tables(spark, root).alert_events).where(F.col("node_identifier").isNotNull())
    out = alerts.groupBy("node_identifier").agg(
        F.max_by(F.struct("event_id", "ts"), F.struct("ts", "event_id")).alias("latest"),
        F.count_distinct("event_id").alias("events"),
    )
    return out.select("node_identifier", "latest.event_id", "latest.ts", "events")


LATEST_ALERT_PER_IDENTITY_SQL = f"""
WITH {_ALERTS_SQL}
SELECT node_identifier, arg_max(event_id, (ts, event_id)) AS event_id, max(ts) AS ts,
       count(DISTINCT event_id) AS events
FROM alerts WHERE node_identifier IS NOT NULL GROUP BY node_identifier
"""


def lookup_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct alert with the current ticket of its identity (NULLs without one)."""
    t = Tables(spark, root)
    alerts = _distinct_alerts(spark, root).where(F.col("node_identifier").isNotNull()).select(
        "event_id", "node_identifier")
    return ops.lookup_tickets(alerts, t.tickets, outputs=["dv_number", "dv_state", "dv_sys_updated_on"])


LOOKUP_TICKETS_SQL = f"""
WITH {_ALERTS_SQL}, {_CURRENT_TICKETS_SQL},
a AS (SELECT DISTINCT event_id, node_identifier FROM alerts WHERE node_identifier IS NOT NULL)
SELECT a.event_id, a.node_identifier, t.dv_number, t.dv_state, t.dv_sys_updated_on
FROM a LEFT JOIN current_tickets t ON t.node_identifier = a.node_identifier
"""


def ticket_times(spark: SparkSession, root: str) -> DataFrame:
    """Ticket text times parsed to timestamps; bad or missing values become NULL."""
    tickets = Tables(spark, root).tickets
    return tickets.select(
        "dv_sys_id",
        parse_ticket_time(F.col("dv_created_time")).alias("created_at"),
        parse_ticket_time(F.col("dv_sys_updated_on")).alias("updated_at"),
    )


TICKET_TIMES_SQL = """
SELECT dv_sys_id, try_strptime(dv_created_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS created_at,
       try_strptime(dv_sys_updated_on, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS updated_at
FROM tickets
"""


def ticket_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many alerting identities have a ticket."""
    t = Tables(spark, root)
    alerts = ops.labelled_alerts(t.alert_events).where(F.col("node_identifier").isNotNull())
    day_ids = alerts.select(F.to_date("ts").alias("day"), "node_identifier").distinct()
    ticketed = t.tickets.select(F.col("node_identifier").alias("_tk")).distinct().withColumn("_has", F.lit(1))
    flagged = day_ids.join(ticketed, day_ids["node_identifier"] == ticketed["_tk"], "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("identities"),
        F.count("_has").alias("with_ticket"),
    ).withColumn("share", F.col("with_ticket") / F.col("identities"))


TICKET_COVERAGE_SQL = f"""
WITH {_ALERTS_SQL},
d AS (SELECT DISTINCT CAST(ts AS DATE) AS day, node_identifier FROM alerts WHERE node_identifier IS NOT NULL),
tk AS (SELECT DISTINCT node_identifier FROM tickets)
SELECT d.day, count(*) AS identities, count(tk.node_identifier) AS with_ticket,
       count(tk.node_identifier) / count(*) AS share
FROM d LEFT JOIN tk ON tk.node_identifier = d.node_identifier GROUP BY d.day
"""


def _items_by_host(items: DataFrame) -> DataFrame:
    return items.select("item_id", host_key(F.col("name")).alias("host"))


def alert_ci_match(spark: SparkSession, root: str) -> DataFrame:
    """Each alerting node's host key with the number of items of that host key and the smallest id."""
    t = Tables(spark, root)
    nodes = ops.scan_index(t.alert_events, "ops_alerts").select(host_key(field("node_name")).alias("node")).where(
        F.col("node").isNotNull()).distinct()
    items = _items_by_host(t.config_items).groupBy("host").agg(
        F.count(F.lit(1)).alias("items"), F.min("item_id").alias("item_id"))
    return nodes.join(items, nodes["node"] == items["host"], "left").select(
        "node", F.coalesce(F.col("items"), F.lit(0)).alias("items"), "item_id")


ALERT_CI_MATCH_SQL = f"""
WITH nodes AS (SELECT DISTINCT {_HOST_KEY_SQL.format(x='fields.node_name')} AS node FROM alert_events
               WHERE index_name = 'ops_alerts' AND fields.node_name IS NOT NULL),
items AS (SELECT {_HOST_KEY_SQL.format(x='name')} AS host, count(*) AS items, min(item_id) AS item_id
          FROM config_items GROUP BY 1)
SELECT n.node, COALESCE(i.items, 0) AS items, i.item_id FROM nodes n LEFT JOIN items i ON i.host = n.node
"""


def _events_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows with the host key of their node (repeated deliveries are removed by the distinct counts)."""
    alerts = ops.labelled_alerts(Tables(spark, root).alert_events)
    return alerts.select(host_key(F.col("node_name")).alias("host"), "event_id")


def group_alert_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alerts and matched items reaching each support group.

    Every alert has one host key, so the alert side is first reduced to a
    count per host key; host keys then reach groups through items,
    relations and links.  Counts add up over distinct (host key, group)
    pairs because the alert sets of different host keys are disjoint.
    """
    t = Tables(spark, root)
    per_host = _events_per_host(spark, root).where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count_distinct("event_id").alias("host_events"))
    items = _items_by_host(t.config_items)
    names = t.support_groups.where(F.col("name").isNotNull()).select("group_id", F.col("name").alias("support_group"))
    item_groups = (
        t.ci_relations.select("child_id", "parent_id")
        .join(t.group_links.select("ci_id", "group_id"), F.col("parent_id") == F.col("ci_id"))
        .join(names, "group_id")
        .select(F.col("child_id").alias("item_id"), "support_group")
        .distinct()
    )
    reach = per_host.join(items, "host").join(item_groups, "item_id")
    by_host = reach.select("support_group", "host", "host_events").distinct().groupBy("support_group").agg(
        F.sum("host_events").alias("events"))
    by_item = reach.groupBy("support_group").agg(F.count_distinct("item_id").alias("items"))
    return by_host.join(by_item, "support_group").select("support_group", "events", "items")


GROUP_ALERT_LOAD_SQL = f"""
WITH {_ALERTS_SQL},
a AS (SELECT DISTINCT event_id, {_HOST_KEY_SQL.format(x='fields.node_name')} AS host FROM alerts),
i AS (SELECT item_id, {_HOST_KEY_SQL.format(x='name')} AS host FROM config_items),
ig AS (SELECT DISTINCT r.child_id AS item_id, g.name AS support_group
       FROM ci_relations r JOIN group_links gl ON gl.ci_id = r.parent_id
       JOIN support_groups g ON g.group_id = gl.group_id WHERE g.name IS NOT NULL)
SELECT ig.support_group, count(DISTINCT a.event_id) AS events, count(DISTINCT i.item_id) AS items
FROM a JOIN i ON i.host = a.host JOIN ig ON ig.item_id = i.item_id
GROUP BY ig.support_group
"""


def alerts_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alerts and node host keys per criticality rank of the curated asset they name."""
    t = Tables(spark, root)
    curated = curation.curate_assets(t.config_items, t.ci_relations, t.business_apps, t.offerings,
                                     t.biz_services, t.group_links, t.support_groups, t.locations, RULES)
    ranks = curated.select(host_key(F.col("name")).alias("host"), "criticality_rank").distinct()
    per_host = _events_per_host(spark, root).where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count_distinct("event_id").alias("host_events"))
    return per_host.join(ranks, "host").groupBy("criticality_rank").agg(
        F.sum("host_events").alias("events"), F.count(F.lit(1)).alias("nodes"))


ALERTS_BY_RANK_SQL = f"""
WITH curated AS ({CURATE_ASSETS_SQL}),
{_ALERTS_SQL},
a AS (SELECT DISTINCT event_id, {_HOST_KEY_SQL.format(x='fields.node_name')} AS host FROM alerts),
c AS (SELECT DISTINCT {_HOST_KEY_SQL.format(x='name')} AS host, criticality_rank FROM curated)
SELECT c.criticality_rank, count(DISTINCT a.event_id) AS events, count(DISTINCT a.host) AS nodes
FROM a JOIN c ON c.host = a.host GROUP BY c.criticality_rank
"""


def enrich_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-ready alerts: newest per identity, flattened, labelled and joined to their ticket."""
    t = Tables(spark, root)
    return enrich(t.alert_events, t.tickets)


ENRICH_ALERTS_SQL = f"""
WITH {_ALERTS_SQL}, {_CURRENT_TICKETS_SQL},
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY node_identifier ORDER BY ts DESC, event_id DESC) AS rn
    FROM alerts WHERE node_identifier IS NOT NULL) WHERE rn = 1)
SELECT n.fields.alert_creation_date, n.fields.alertId, n.fields.alertKey, n.fields.assignment_group,
       'Availability issue' AS category, n.fields.correlationFlag, n.fields.customer_name, n.fields.companyName,
       n.fields.deviceType, n.fields.diskName, n.fields.externalSystem,
       n.node_identifier || ' -Alert@: ' || n.fields.full_desc AS full_desc, n.fields.hostname, n.fields.impact,
       n.fields.monitorName, n.fields.objectName,
       n.fields.externalSystem || ' Alert on ' || n.fields.node_name || ' for ' || n.fields.monitorName || ' on '
         || n.fields.objectName AS ticket_short_desc,
       t.dv_correlation_id, n.fields.memoryThreshold, n.fields.modelClass, n.fields.modelType, n.fields.node_ip,
       lower(n.fields.node_name) AS node_name, n.fields.platform, 'Event Management Desk' AS requestFor,
       'Monitoring_StdOps_12/5' AS serviceOffering, n.fields.short_desc, n.source, n.fields.urgency,
       n.node_identifier, 'STD_NEAP' AS NEAPname, 'Standard Episode' AS episode_title, t.dv_number, t.dv_state,
       t.dv_priority, t.dv_active, t.dv_created_time, t.dv_sys_id, t.dv_sys_updated_on
FROM newest n LEFT JOIN current_tickets t ON t.node_identifier = n.node_identifier
"""


def alert_text_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Alerts grouped into clusters of similar descriptions (MinHash bands, text-band components).

    One row per distinct alert: its cluster (the smallest text id of the
    cluster; NULL without any description words) and the cluster's number
    of alerts.
    """
    alerts = ops.select_alerts(Tables(spark, root).alert_events).select("event_id", F.col("fields.full_desc").alias("description"))
    clusters = cluster_rows(alerts, "event_id", "description")
    return one_row_per_id(alerts, "event_id").join(clusters, "event_id", "left").select(
        "event_id", "description", "cluster", "cluster_size")


BACKLOG_AS_OF = "2025-06-30 12:00:00"


def ticket_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open tickets per priority and age bucket at the run time (age from the parsed creation time)."""
    tickets = Tables(spark, root).tickets.where(F.col("dv_active") == F.lit("true"))
    created = parse_ticket_time(F.col("dv_created_time"))
    days = (F.unix_micros(utc(BACKLOG_AS_OF)) - F.unix_micros(created)) / F.lit(86_400_000_000)
    bucket = (F.when(created.isNull(), "unknown").when(days < 1, "0-1d").when(days < 7, "1-7d")
              .when(days < 30, "7-30d").otherwise("30d+"))
    return tickets.groupBy("dv_priority", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("tickets"), F.min(created).alias("oldest_created"))


TICKET_BACKLOG_SQL = f"""
WITH t AS (SELECT dv_priority, try_strptime(dv_created_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS created
           FROM tickets WHERE dv_active = 'true'),
a AS (SELECT *, (epoch_us(TIMESTAMPTZ '{BACKLOG_AS_OF}+00') - epoch_us(created)) / 86400000000 AS days FROM t)
SELECT dv_priority, CASE WHEN created IS NULL THEN 'unknown' WHEN days < 1 THEN '0-1d' WHEN days < 7 THEN '1-7d'
                         WHEN days < 30 THEN '7-30d' ELSE '30d+' END AS age_bucket,
       count(*) AS tickets, min(created) AS oldest_created
FROM a GROUP BY ALL
"""
