"""Alert operators: select, flatten, label, identify, deduplicate and attach tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.alerts import (
    alert_detail,
    alert_identity,
    alert_summary,
    is_alert,
    parse_ticket_time,
)
from opsflow.operators.relational import first_per_key
from opsflow.session import materialize

# The 26 values an alert event carries in its ``fields`` struct.
ALERT_FIELDS = [
    "alert_creation_date", "alertId", "alertKey", "assignment_group", "category", "correlationFlag",
    "cpuThreshold", "customer_name", "companyName", "deviceType", "diskName", "externalSystem", "full_desc",
    "hostname", "impact", "node_name", "monitorName", "objectName", "modelClass", "modelType", "node_ip",
    "platform", "short_desc", "sourceName", "urgency", "memoryThreshold",
]

TICKET_FIELDS = [
    "dv_assigned_to", "dv_state", "dv_sys_id", "dv_correlation_id", "dv_number", "dv_priority", "dv_active",
    "dv_created_time", "dv_sys_updated_on",
]


def scan_index(events: DataFrame, name: str) -> DataFrame:
    """Stored rows of one named index (a filter the Parquet scan can push down)."""
    return events.where(F.col("index_name") == F.lit(name))


def select_alerts(events: DataFrame) -> DataFrame:
    """Non-heartbeat alert rows; repeated deliveries stay."""
    return events.where(is_alert())


def flatten_fields(df: DataFrame, names: Sequence[str] = ALERT_FIELDS, prefix: str = "fields") -> DataFrame:
    """Lift ``prefix.x`` to a top-level column ``x`` for each name (nested renames would do nothing)."""
    others = [c for c in df.columns if c != prefix and c not in names]
    return df.select(*others, *[F.col(prefix).getField(n).alias(n) for n in names])


def with_constants(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Set constant text columns (overwriting inputs of the same name)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def labelled_alerts(events: DataFrame) -> DataFrame:
    """Alert rows flattened with identity, summary and detail, each step seeing the earlier ones.

    The summary keeps the node's original case; the identity lower-cases it;
    then the node itself is lower-cased and the description rewritten.
    """
    flat = flatten_fields(select_alerts(events))
    flat = flat.withColumn(
        "ticket_short_desc",
        alert_summary(F.col("externalSystem"), F.col("node_name"), F.col("monitorName"), F.col("objectName")),
    )
    flat = flat.withColumn("node_identifier", alert_identity(F.col("node_name"), F.col("objectName"), F.col("monitorName")))
    flat = flat.withColumn("node_name", F.lower(F.col("node_name")))
    return flat.withColumn("full_desc", alert_detail(F.col("node_identifier"), F.col("full_desc")))


def newest_per_identity(alerts: DataFrame, key: str = "node_identifier") -> DataFrame:
    """Newest alert per identity by ``ts``, ties by higher ``event_id``; NULL identities dropped."""
    return first_per_key(alerts.where(F.col(key).isNotNull()), [key], [F.col("ts").desc(), F.col("event_id").desc()])


def current_tickets(tickets: DataFrame, key: str = "node_identifier") -> DataFrame:
    """One ticket per identity: latest parsed update time (NULL or unparseable oldest), ties by higher sys id."""
    parsed = tickets.withColumn("_updated", parse_ticket_time(F.col("dv_sys_updated_on")))
    return first_per_key(
        parsed, [key], [F.col("_updated").desc_nulls_last(), F.col("dv_sys_id").desc()]
    ).drop("_updated")


def lookup_tickets(alerts: DataFrame, tickets: DataFrame, key: str = "node_identifier",
                   outputs: Sequence[str] = TICKET_FIELDS) -> DataFrame:
    """Attach the current ticket of each alert's identity; alerts without one keep NULL ticket columns.

    The ticket side is one row per identity, so the join never multiplies
    alerts.  It is written before the join: Spark can split a hot identity on
    the alert side only if the other side doesn't come from a window.
    """
    cur = materialize(current_tickets(tickets, key).select(F.col(key).alias("_ticket_key"), *outputs), "current-tickets")
    return alerts.join(cur, alerts[key] == cur["_ticket_key"], "left").drop("_ticket_key")
