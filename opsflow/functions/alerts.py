"""Column expressions for monitoring alerts and host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_INDEX = "ops_alerts"
HEARTBEAT_TEXT = "Heartbeat Check"
TICKET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def field(name: str) -> Column:
    """One value of the nested ``fields`` struct of an alert event."""
    return F.col("fields").getField(name)


def is_alert(index: str = ALERT_INDEX, heartbeat: str = HEARTBEAT_TEXT) -> Column:
    """Stored rows of the alert index that are not heartbeats (a NULL description is not an alert)."""
    desc = field("short_desc")
    return (F.col("index_name") == F.lit(index)) & desc.isNotNull() & (desc != F.lit(heartbeat))


def is_heartbeat(index: str = ALERT_INDEX, heartbeat: str = HEARTBEAT_TEXT) -> Column:
    return (F.col("index_name") == F.lit(index)) & (field("short_desc") == F.lit(heartbeat))


def alert_identity(node: Column, obj: Column, monitor: Column) -> Column:
    """``lower(node) object monitor``; any NULL part gives NULL (``concat`` semantics)."""
    return F.concat(F.lower(node), F.lit(" "), obj, F.lit(" "), monitor)


def alert_summary(system: Column, node: Column, monitor: Column, obj: Column) -> Column:
    """``{system} Alert on {node} for {monitor} on {obj}`` with the node in its original case."""
    return F.concat(system, F.lit(" Alert on "), node, F.lit(" for "), monitor, F.lit(" on "), obj)


def alert_detail(identity: Column, description: Column) -> Column:
    """``{identity} -Alert@: {description}``."""
    return F.concat(identity, F.lit(" -Alert@: "), description)


def host_key(name: Column) -> Column:
    """Host part of a name: text before the first dot, white space stripped, lower-cased."""
    head = F.substring_index(name, ".", 1)
    return F.lower(F.regexp_replace(head, r"^\s+|\s+$", ""))


def parse_ticket_time(text: Column, fmt: str = TICKET_TIME_FORMAT) -> Column:
    """Ticket text time to a timestamp; NULL for NULL or any text not in ``fmt`` (never an error)."""
    return F.try_to_timestamp(text, F.lit(fmt))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
