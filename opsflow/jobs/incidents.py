"""Incident jobs: triggers and next actions of tickets, outages across servers, and availability of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.jobs.alerts import _ALERTS_SQL, _CURRENT_TICKETS_SQL, _HOST_KEY_SQL
from opsflow.jobs.events import ALERT_EPISODES_SQL, MONTH_END, MONTH_START, alert_episodes
from opsflow.operators.alerts import labelled_alerts
from opsflow.plans import incidents as plan
from opsflow.sources.tables import Tables

AS_OF = "2025-06-30 12:00:00"
QUIET_HOURS = 24


def _alerts(t: Tables) -> DataFrame:
    return labelled_alerts(t.alert_events).where(F.col("node_identifier").isNotNull()).select("node_identifier", "event_id", "ts")


def ticket_triggers(spark: SparkSession, root: str) -> DataFrame:
    """For every ticket, the alert that led to it and how long the ticket took to be created."""
    t = Tables(spark, root)
    return plan.ticket_triggers(t.tickets, _alerts(t))


TICKET_TRIGGERS_SQL = f"""
WITH {_ALERTS_SQL},
t AS (SELECT dv_sys_id, node_identifier, try_strptime(dv_created_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS created_at FROM tickets),
m AS (SELECT t.dv_sys_id, max(a.ts) AS ts, arg_max(a.event_id, (a.ts, a.event_id)) AS event_id
      FROM t JOIN alerts a ON a.node_identifier = t.node_identifier AND a.ts <= t.created_at GROUP BY t.dv_sys_id)
SELECT t.dv_sys_id, t.node_identifier, t.created_at, m.event_id, m.ts AS alert_ts,
       (epoch_us(t.created_at) - epoch_us(m.ts)) // 1000000 AS delay_seconds
FROM t LEFT JOIN m ON m.dv_sys_id = t.dv_sys_id
"""


def plan_ticket_actions(spark: SparkSession, root: str) -> DataFrame:
    """For every alert identity, whether its ticket must be created, reopened or resolved at the run time."""
    t = Tables(spark, root)
    return plan.plan_ticket_actions(_alerts(t), t.tickets, AS_OF, QUIET_HOURS)


PLAN_TICKET_ACTIONS_SQL = f"""
WITH {_ALERTS_SQL}, {_CURRENT_TICKETS_SQL},
l AS (SELECT node_identifier, max(ts) AS last_alert FROM alerts
      WHERE node_identifier IS NOT NULL AND ts < TIMESTAMPTZ '{AS_OF}+00' GROUP BY 1),
b AS (SELECT COALESCE(l.node_identifier, t.node_identifier) AS node_identifier, l.last_alert, t.dv_number, t.dv_active,
             COALESCE(l.last_alert >= TIMESTAMPTZ '{AS_OF}+00' - INTERVAL {QUIET_HOURS} HOUR, false) AS alerting
      FROM l FULL JOIN current_tickets t ON t.node_identifier = l.node_identifier)
SELECT node_identifier, last_alert, dv_number,
       CASE WHEN alerting AND dv_number IS NULL THEN 'create' WHEN alerting AND dv_active <> 'true' THEN 'reopen'
            WHEN NOT alerting AND dv_active = 'true' THEN 'resolve' ELSE 'none' END AS action
FROM b
"""


def _node_applications(t: Tables) -> DataFrame:
    return plan.node_applications(t.config_items, t.ci_relations, t.business_apps)


_NODE_APPLICATIONS_SQL = f"""
node_apps AS (SELECT DISTINCT {_HOST_KEY_SQL.format(x='i.name')} AS node, b.application_id
              FROM config_items i JOIN ci_relations r ON r.child_id = i.item_id JOIN business_apps b ON b.application_id = r.parent_id)
"""


def correlate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes of servers under one application that overlap in time, joined into incidents."""
    return plan.correlate_incidents(alert_episodes(spark, root), _node_applications(Tables(spark, root)))


CORRELATE_INCIDENTS_SQL = f"""
WITH RECURSIVE episodes AS MATERIALIZED ({ALERT_EPISODES_SQL}), {_NODE_APPLICATIONS_SQL},
e AS MATERIALIZED (SELECT row_number() OVER (ORDER BY node, episode_start) AS id, * FROM episodes),
ea AS MATERIALIZED (SELECT e.*, application_id FROM e JOIN node_apps USING (node)),
links AS MATERIALIZED (SELECT DISTINCT a.id AS a, b.id AS b FROM ea a JOIN ea b ON a.application_id = b.application_id
                       AND a.episode_start < b.episode_end AND b.episode_start < a.episode_end),
reach(id, other) AS (SELECT id, id FROM e UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
g AS (SELECT id, min(other) AS incident FROM reach GROUP BY id),
i AS (SELECT incident, min(episode_start) AS incident_start, arg_min(node, (episode_start, node)) AS lead_node,
             count(DISTINCT node) AS nodes, CAST(sum(events) AS BIGINT) AS events
      FROM e JOIN g USING (id) GROUP BY incident)
SELECT e.node, e.episode_start, i.incident_start, i.lead_node, i.nodes, i.events
FROM e JOIN g USING (id) JOIN i USING (incident)
"""


def application_availability(spark: SparkSession, root: str) -> DataFrame:
    """The month's outages, down time and availability of every business application."""
    t = Tables(spark, root)
    return plan.application_availability(alert_episodes(spark, root), _node_applications(t), t.business_apps, MONTH_START, MONTH_END)


APPLICATION_AVAILABILITY_SQL = f"""
WITH episodes AS ({ALERT_EPISODES_SQL}), {_NODE_APPLICATIONS_SQL},
h AS (SELECT application_id, epoch_us(greatest(episode_start, TIMESTAMPTZ '{MONTH_START}+00')) AS lo,
             epoch_us(least(episode_end, TIMESTAMPTZ '{MONTH_END}+00')) AS hi FROM episodes JOIN node_apps USING (node)),
m AS (SELECT *, max(hi) OVER (PARTITION BY application_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM h WHERE lo < hi),
c AS (SELECT *, sum(CASE WHEN before IS NULL OR lo > before THEN 1 ELSE 0 END)
                OVER (PARTITION BY application_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS outage FROM m),
o AS (SELECT application_id, outage, (max(hi) - min(lo)) / 1000000 AS seconds FROM c GROUP BY ALL),
t AS (SELECT application_id, count(*) AS outages, sum(seconds) AS down, max(seconds) AS longest FROM o GROUP BY 1)
SELECT b.application_id, COALESCE(outages, 0) AS outages, COALESCE(down, 0) AS down_seconds, COALESCE(longest, 0) AS longest_seconds,
       1 - COALESCE(down, 0) / (epoch_us(TIMESTAMPTZ '{MONTH_END}+00') - epoch_us(TIMESTAMPTZ '{MONTH_START}+00')) * 1000000 AS availability
FROM business_apps b LEFT JOIN t ON t.application_id = b.application_id
"""
