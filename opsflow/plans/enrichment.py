"""Alert enrichment: ticket-ready alerts, newest per identity, with their current ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsflow.operators.alerts import labelled_alerts, lookup_tickets, newest_per_identity, with_constants
from opsflow.operators.relational import newest_n, select_lenient

# Constant columns every enriched alert carries.
ENRICHMENT_CONSTANTS = {
    "category": "Availability issue",
    "requestFor": "Event Management Desk",
    "serviceOffering": "Monitoring_StdOps_12/5",
    "NEAPname": "STD_NEAP",
    "episode_title": "Standard Episode",
}

# Output columns, in order.
ENRICHED_COLUMNS = [
    "alert_creation_date", "alertId", "alertKey", "assignment_group", "category", "correlationFlag",
    "customer_name", "companyName", "deviceType", "diskName", "externalSystem", "full_desc", "hostname",
    "impact", "monitorName", "objectName", "ticket_short_desc", "dv_correlation_id", "memoryThreshold",
    "modelClass", "modelType", "node_ip", "node_name", "platform", "requestFor", "serviceOffering",
    "short_desc", "source", "urgency", "node_identifier", "NEAPname", "episode_title", "dv_number",
    "dv_state", "dv_priority", "dv_active", "dv_created_time", "dv_sys_id", "dv_sys_updated_on",
]


def enrich_alerts(events: DataFrame, tickets: DataFrame, limit: int | None = None,
                  constants: dict[str, str] = ENRICHMENT_CONSTANTS) -> DataFrame:
    """Ticket-ready alerts, one per identity.

    With ``limit`` only the newest ``limit`` alert rows are taken, *before*
    deduplication, so fewer identities than ``limit`` may remain.
    """
    alerts = labelled_alerts(events)
    if limit is not None:
        alerts = newest_n(alerts, limit, "ts", "event_id")
    alerts = with_constants(alerts, constants)
    newest = newest_per_identity(alerts)
    return select_lenient(lookup_tickets(newest, tickets), ENRICHED_COLUMNS)
