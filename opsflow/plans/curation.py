"""Asset curation: one row per in-scope item name with its most critical application.

The naive form joins five branch tables (service, application, offering,
group, tier) on item id only, which multiplies an item's relations with
each other (d^4 rows for d relations) before a DISTINCT and a top-1 per
name throw almost all of it away.  Here every branch is reduced *before*
it meets the item:

1. Per parent (an application, an offering or anything a group is linked
   to) one summary row: passing-offering fields with its service,
   application fields with its rank and best tier, the smallest linked
   group name.  Built with one union and one aggregation keyed on parent id.
2. Relations meet the parent summaries once, on parent id (a shuffle join
   that adaptive execution turns into a broadcast when the summaries are
   small at runtime, and splits when a parent is hot).
3. One aggregation per child picks, independently per branch, the first
   passing offering, the best-ranked application, the smallest group and
   the first tier (combined map-side); a child without a passing offering
   drops out, and the rest meet the items in scope.
4. One pick per name: lowest rank, then lowest item id.

Every output row is a combination the full product contains, with the
minimum rank of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.assets import CurationRules, offering_passes
from opsflow.operators.assets import (
    application_ranks,
    item_applications,
    item_groups,
    item_locations,
    item_offerings,
    item_services,
    item_tiers,
    offering_services,
    scoped_items,
    tier_relations,
)
from opsflow.operators.relational import bounded_broadcast, first_per_key
from opsflow.session import materialize

CURATED_COLUMNS = [
    "item_id", "created_at", "updated_at", "name", "asset_tag", "op_team", "service", "application",
    "environment", "offering", "criticality", "support_group", "tier_name", "tier", "location",
    "ip_address", "service_window", "application_team", "class_name", "criticality_rank", "priority_order",
]

ITEM_COLUMNS = ["item_id", "created_at", "updated_at", "name", "asset_tag", "op_team", "ip_address",
                "class_name", "location_id"]


def parent_summaries(relations: DataFrame, apps: DataFrame, offerings: DataFrame, services: DataFrame,
                     links: DataFrame, groups: DataFrame, rules: CurationRules = CurationRules()) -> DataFrame:
    """One row per parent id: its passing-offering info, application info (with best tier) and smallest group."""
    off = offering_services(offerings.where(offering_passes(F.col("name"), rules)), services).select(
        F.col("offering_id").alias("parent_id"),
        F.struct(
            F.col("offering_id"),
            F.col("name").alias("offering"),
            F.col("criticality"),
            F.col("service"),
        ).alias("off"),
    )

    tiers = first_per_key(
        tier_relations(relations, rules),
        ["tier_child_id"],
        [F.col("tier_name").asc_nulls_last(), F.col("application_team").asc_nulls_last()],
    )
    app = (
        application_ranks(apps, rules)
        .join(tiers, F.col("application_id") == F.col("tier_child_id"), "left")
        .select(
            F.col("application_id").alias("parent_id"),
            F.struct(
                F.col("application_id"),
                F.col("name").alias("application"),
                F.col("environment"),
                F.col("service_window"),
                F.col("criticality_rank"),
                F.col("tier_name"),
                F.col("tier"),
                F.col("application_team"),
            ).alias("app"),
        )
    )

    grp_names = bounded_broadcast(groups.where(F.col("name").isNotNull()).select("group_id", F.col("name").alias("group_name")))
    grp = links.join(grp_names, "group_id", "inner").select(F.col("ci_id").alias("parent_id"), "group_name")

    keyed = (
        off.select("parent_id", "off", F.lit(None).alias("app"), F.lit(None).cast("string").alias("group_name"))
        .unionByName(app.select("parent_id", F.lit(None).alias("off"), "app", F.lit(None).cast("string").alias("group_name")),
                     allowMissingColumns=True)
        .unionByName(grp.select("parent_id", F.lit(None).alias("off"), F.lit(None).alias("app"), "group_name"),
                     allowMissingColumns=True)
    )
    return keyed.groupBy("parent_id").agg(
        F.first("off", ignorenulls=True).alias("off"),
        F.first("app", ignorenulls=True).alias("app"),
        F.min("group_name").alias("group_name"),
    )


def curate_items(items: DataFrame, relations: DataFrame, apps: DataFrame, offerings: DataFrame,
                 services: DataFrame, links: DataFrame, groups: DataFrame, locations: DataFrame,
                 rules: CurationRules = CurationRules()) -> DataFrame:
    """One row per in-scope item with a passing offering: its picks per branch and its rank.

    Relations meet the parent summaries on parent id, then are reduced per
    child with partial (map-side) aggregation before the shuffle on child id,
    so the only relation-sized shuffle is the one by parent id.  The reduced
    rows then meet the items in scope.  The summaries are written first, as
    Spark can't split a hot parent while they come from an aggregation.
    """
    parents = materialize(parent_summaries(relations, apps, offerings, services, links, groups, rules), "parent-summaries")
    rel = relations.select(F.col("child_id"), F.col("parent_id"))
    enriched = rel.join(parents, "parent_id", "left")

    rank = F.coalesce(F.col("app.criticality_rank"), F.lit("29"))
    app_pick = F.struct(
        F.col("app.application").alias("application"),
        F.col("app.environment").alias("environment"),
        F.col("app.service_window").alias("service_window"),
        rank.alias("criticality_rank"),
    )
    app_order = F.struct(rank, F.col("app.application_id").isNull(), F.col("app.application_id"))
    tier_pick = F.struct(
        F.col("app.tier_name").alias("tier_name"),
        F.col("app.tier").alias("tier"),
        F.col("app.application_team").alias("application_team"),
    )
    tier_order = F.when(
        F.col("app.tier_name").isNotNull(),
        F.struct(F.col("app.tier_name"), F.col("app.application_team").isNull(), F.col("app.application_team")),
    )
    per_child = enriched.groupBy("child_id").agg(
        F.min_by(F.col("off"), F.col("off.offering_id")).alias("off"),
        F.min_by(app_pick, app_order).alias("app"),
        F.min_by(tier_pick, tier_order).alias("tier"),
        F.min("group_name").alias("support_group"),
    ).where(F.col("off").isNotNull())

    scoped = item_locations(scoped_items(items, rules).select(*ITEM_COLUMNS), locations)
    item_keys = ITEM_COLUMNS + ["location"]
    return scoped.join(per_child, scoped["item_id"] == per_child["child_id"], "inner").select(
        *item_keys,
        F.col("off.service").alias("service"),
        F.col("app.application").alias("application"),
        F.col("app.environment").alias("environment"),
        F.col("off.offering").alias("offering"),
        F.col("off.criticality").alias("criticality"),
        "support_group",
        F.col("tier.tier_name").alias("tier_name"),
        F.col("tier.tier").alias("tier"),
        F.col("app.service_window").alias("service_window"),
        F.col("tier.application_team").alias("application_team"),
        F.col("app.criticality_rank").alias("criticality_rank"),
    )


def curate_assets(items: DataFrame, relations: DataFrame, apps: DataFrame, offerings: DataFrame,
                  services: DataFrame, links: DataFrame, groups: DataFrame, locations: DataFrame,
                  rules: CurationRules = CurationRules()) -> DataFrame:
    """One row per in-scope item name: lowest rank, then lowest item id, with that item's picks."""
    per_item = curate_items(items, relations, apps, offerings, services, links, groups, locations, rules)
    best = first_per_key(per_item, ["name"], [F.col("criticality_rank").asc(), F.col("item_id").asc()])
    return best.withColumn("priority_order", F.lit(1)).select(*CURATED_COLUMNS)


def most_critical_app(items: DataFrame, relations: DataFrame, apps: DataFrame,
                      rules: CurationRules = CurationRules()) -> DataFrame:
    """Per in-scope item name, its most critical application (rank `29` and NULL without one)."""
    scoped = scoped_items(items, rules).select("item_id", "name")
    ranked = application_ranks(apps, rules).select(
        F.col("application_id"), F.col("name").alias("application"), "criticality_rank")
    rel = relations.select("child_id", "parent_id")
    app_rel = rel.join(ranked, rel["parent_id"] == ranked["application_id"], "inner")
    cand = scoped.join(app_rel, scoped["item_id"] == app_rel["child_id"], "left").select(
        "name", "item_id", "application", "application_id",
        F.coalesce(F.col("criticality_rank"), F.lit("29")).alias("criticality_rank"))
    best = first_per_key(
        cand, ["name"],
        [F.col("criticality_rank").asc(), F.col("item_id").asc(), F.col("application_id").asc_nulls_last()])
    return best.select("name", "item_id", "application", "criticality_rank")


def branch_relations(items: DataFrame, relations: DataFrame, rules: CurationRules = CurationRules()) -> DataFrame:
    """The relations that the branches of ``items`` need: with an item as the child, or a tier offering as the parent."""
    ids = items.select(F.col("item_id").alias("wanted_id")).distinct()
    needed = F.col("wanted_id").isNotNull() | F.col("parent_name").like(rules.tier_pattern)
    columns = ["rel_id", "child_id", "parent_id", "type_name", "parent_name", "child_team"]
    return relations.select(*columns).join(ids, F.col("child_id") == F.col("wanted_id"), "left").where(needed).select(*columns)


def item_candidates(items: DataFrame, relations: DataFrame, apps: DataFrame, offerings: DataFrame,
                    services: DataFrame, links: DataFrame, groups: DataFrame, locations: DataFrame,
                    rules: CurationRules = CurationRules()) -> DataFrame:
    """All distinct branch combinations per in-scope item, before the offering rule and ranking.

    Each branch is first reduced to its distinct output values per item, so
    the join on item id multiplies distinct values, not raw relation rows.
    The relations are read once: those of items in scope and those to tier
    offerings are written, and all branches read that smaller table.
    """
    scoped = scoped_items(items, rules).select("item_id", "name", "location_id")
    relations = materialize(branch_relations(scoped, relations, rules), "item-relations")
    svc = item_services(scoped, relations, offerings, services).select("item_id", "service").distinct()
    app = item_applications(scoped, relations, apps, locations, rules).select(
        "item_id", "application", "environment", "criticality_rank", "service_window", "location").distinct()
    off = item_offerings(scoped, relations, offerings).select("item_id", "offering", "criticality").distinct()
    grp = item_groups(scoped, relations, links, groups).select("item_id", "support_group").distinct()
    tier = item_tiers(scoped, relations, apps, rules).select("item_id", "tier_name", "tier", "application_team").distinct()
    out = (
        scoped.join(svc, "item_id").join(app, "item_id").join(off, "item_id").join(grp, "item_id")
        .join(tier, "item_id", "left")
    )
    return out.select(
        "item_id", "name", "service", "application", "environment", "offering", "criticality",
        "support_group", "tier_name", "tier", "location", "service_window", "application_team",
        "criticality_rank",
    )
