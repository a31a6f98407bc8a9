"""From alerts to incidents: what triggered a ticket, what its ticket needs, and which alerts are one outage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.alerts import host_key, parse_ticket_time
from opsflow.functions.times import as_datetime, utc
from opsflow.operators.alerts import current_tickets
from opsflow.operators.graph import connected_components
from opsflow.operators.intervals import WEEK, chained_spans, latest_before
from opsflow.session import materialize


def ticket_triggers(tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each ticket with the latest alert of its identity at or before its creation, and the seconds between them.

    A ticket without such an alert, or whose creation time can't be read, stays with nulls.
    """
    created = tickets.select("dv_sys_id", "node_identifier", parse_ticket_time(F.col("dv_created_time")).alias("created_at"))
    found = latest_before(created, alerts, ["node_identifier"], "created_at", "ts", ["event_id"])
    micros = F.unix_micros("created_at") - F.unix_micros("ts")
    return found.select("dv_sys_id", "node_identifier", "created_at", "event_id", F.col("ts").alias("alert_ts"),
                        F.floor(micros / 1_000_000).cast("long").alias("delay_seconds"))


def plan_ticket_actions(alerts: DataFrame, tickets: DataFrame, as_of, quiet_hours: int) -> DataFrame:
    """What the current ticket of every alert identity needs: ``create``, ``reopen``, ``resolve`` or ``none``.

    An identity is alerting if its last alert before ``as_of`` is at most ``quiet_hours`` old. Then it needs an
    active ticket; otherwise its ticket should not be active any more.
    """
    last = alerts.where(F.col("ts") < utc(as_of)).groupBy("node_identifier").agg(F.max("ts").alias("last_alert"))
    ticket = current_tickets(tickets).select("node_identifier", "dv_number", "dv_active")
    alerting = F.coalesce(F.col("last_alert") >= utc(as_of) - F.make_dt_interval(hours=F.lit(quiet_hours)), F.lit(False))
    active = F.col("dv_active") == "true"
    action = (F.when(alerting & F.col("dv_active").isNull(), "create").when(alerting & ~active, "reopen")
              .when(~alerting & active, "resolve").otherwise("none"))
    return last.join(ticket, "node_identifier", "full").select("node_identifier", "last_alert", "dv_number", action.alias("action"))


def node_applications(items: DataFrame, relations: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct (node, application_id): the applications above the items whose name has the host key ``node``."""
    parents = relations.select("child_id", "parent_id").join(
        applications.select(F.col("application_id").alias("parent_id")), "parent_id")
    named = items.select(F.col("item_id").alias("child_id"), host_key(F.col("name")).alias("node"))
    return parents.join(named, "child_id").select("node", F.col("parent_id").alias("application_id")).distinct()


def correlate_incidents(episodes: DataFrame, node_apps: DataFrame) -> DataFrame:
    """Each alert episode with the incident it belongs to: when and on which node that began, its nodes and events.

    Episodes (node, episode_start, episode_end, events) whose nodes share an application and which overlap in time
    are one incident, directly or through others. Per application, overlapping episodes form chains; a graph of
    chains then joins those that share an episode, so no pairs of episodes are listed. A chain is known by 16 bytes,
    and each episode carries those of its chains.
    """
    spans = materialize(episodes.select("node", "episode_start", "episode_end", "events").join(node_apps, "node", "left"), "episode-applications")
    chained = chained_spans(spans.where("application_id IS NOT NULL"), ["application_id"], "episode_start", "episode_end", slice_seconds=WEEK)
    chain = F.unhex(F.md5(F.concat_ws(" ", "application_id", F.unix_micros("chain_start").cast("string"))))
    chains = chained.select("node", "episode_start", "events", chain.alias("chain")).groupBy("node", "episode_start").agg(
        F.first("events").alias("events"), F.collect_set("chain").alias("chains")).withColumn("first_chain", F.array_min("chains"))
    chains = materialize(chains, "episode-chains")
    links = chains.where(F.size("chains") > 1).select("first_chain", F.explode("chains").alias("chain")).where("first_chain != chain").distinct()
    joined = connected_components(links, "first_chain", "chain").select(F.col("node_id").alias("first_chain"), "component")
    alone = F.unhex(F.md5(F.concat_ws(" ", F.lit("alone"), F.unix_micros("episode_start").cast("string"), "node")))
    placed = materialize(chains.join(joined, "first_chain", "left").select(
        "node", "episode_start", "events", F.coalesce("component", "first_chain").alias("incident")).unionByName(
        spans.where("application_id IS NULL").select("node", "episode_start", "events", alone.alias("incident"))), "episode-incidents")
    incidents = placed.groupBy("incident").agg(
        F.min(F.struct("episode_start", "node")).alias("lead"), F.count_distinct("node").alias("nodes"), F.sum("events").alias("events"))
    return placed.drop("events").join(incidents, "incident").select(
        "node", "episode_start", F.col("lead.episode_start").alias("incident_start"), F.col("lead.node").alias("lead_node"), "nodes", "events")


def application_availability(episodes: DataFrame, node_apps: DataFrame, applications: DataFrame, start, end) -> DataFrame:
    """How often and how long each application was down in ``[start, end)``: while any of its nodes was alerting.

    Down times that overlap or touch are one outage. Applications that were never down have a row too.
    """
    lo, hi = utc(start), utc(end)
    inside = episodes.select("node", F.greatest("episode_start", lo).alias("down_from"), F.least("episode_end", hi).alias("down_to"))
    hits = inside.where("down_from < down_to").join(node_apps, "node")
    outages = chained_spans(hits, ["application_id"], "down_from", "down_to", touching=True).groupBy("application_id", "chain_start").agg(
        ((F.unix_micros(F.max("down_to")) - F.unix_micros("chain_start"))).alias("micros"))
    totals = outages.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("outages"), F.sum("micros").alias("down"), F.max("micros").alias("longest"))
    zero = F.lit(0).cast("long")
    down, period = F.coalesce("down", zero) / 1_000_000, (as_datetime(end) - as_datetime(start)).total_seconds()
    return applications.select("application_id").join(totals, "application_id", "left").select(
        "application_id", F.coalesce("outages", zero).alias("outages"), down.alias("down_seconds"),
        (F.coalesce("longest", zero) / 1_000_000).alias("longest_seconds"), (1 - down / period).alias("availability"))
