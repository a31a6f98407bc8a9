"""Joins over the configuration tables: items, their relations and what lies above them.

Each function returns one row per item and relation (the branch tables of
the curation).  They are equi-joins on ids; the small fixed-size lookups
(services, locations, support groups, offerings) go through
:func:`bounded_broadcast`, the growing tables are shuffle-joined and left
to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.assets import CurationRules, criticality_rank, in_scope, service_tier
from opsflow.operators.relational import bounded_broadcast


def scoped_items(items: DataFrame, rules: CurationRules = CurationRules()) -> DataFrame:
    """Items in curation scope (division, team, not retired, not an application)."""
    return items.where(in_scope(F.col("division"), F.col("op_team"), F.col("install_status"), F.col("class_name"), rules))


def item_relations(items: DataFrame, relations: DataFrame, how: str = "left") -> DataFrame:
    """Items with each relation where the item is the child (one NULL row without relations)."""
    rel = relations.select(
        F.col("child_id"),
        F.col("rel_id"),
        F.col("parent_id"),
        F.col("type_name"),
    )
    return items.join(rel, items["item_id"] == rel["child_id"], how).drop("child_id")


def item_locations(items: DataFrame, locations: DataFrame) -> DataFrame:
    """Each item with the full name of its own location (NULL when none or dangling)."""
    loc = bounded_broadcast(locations.select("location_id", F.col("full_name").alias("location")))
    return items.join(loc, "location_id", "left")


def offering_services(offerings: DataFrame, services: DataFrame) -> DataFrame:
    """Offerings with the name of their business service."""
    svc = bounded_broadcast(services.select(F.col("service_id").alias("svc_id"), F.col("name").alias("service")))
    return offerings.join(svc, offerings["service_id"] == svc["svc_id"], "left")


def item_services(items: DataFrame, relations: DataFrame, offerings: DataFrame, services: DataFrame) -> DataFrame:
    """Every item and relation, with the offering above it and that offering's service."""
    off = bounded_broadcast(offering_services(offerings, services).select(
        F.col("offering_id"), F.col("svc_id").alias("service_id"), F.col("service")))
    rel = item_relations(items.select("item_id"), relations)
    return rel.join(off, rel["parent_id"] == off["offering_id"], "left").select(
        "item_id", "rel_id", "offering_id", "service_id", "service")


def application_ranks(apps: DataFrame, rules: CurationRules = CurationRules()) -> DataFrame:
    """Business applications with their two-digit criticality rank."""
    return apps.withColumn("criticality_rank", criticality_rank(F.col("environment"), F.col("criticality"), rules))


def item_applications(items: DataFrame, relations: DataFrame, apps: DataFrame, locations: DataFrame,
                      rules: CurationRules = CurationRules()) -> DataFrame:
    """Every item and relation with the application above it, its rank, the relation type and the item's location."""
    app = application_ranks(apps, rules).select(
        F.col("application_id"),
        F.col("name").alias("application"),
        "environment",
        "criticality",
        "service_window",
        F.col("criticality_rank").alias("app_rank"),
    )
    located = item_locations(items.select("item_id", "location_id"), locations)
    rel = item_relations(located, relations)
    return rel.join(app, rel["parent_id"] == app["application_id"], "left").select(
        "item_id",
        "rel_id",
        "application",
        "environment",
        "criticality",
        "service_window",
        F.coalesce(F.col("app_rank"), F.lit("29")).alias("criticality_rank"),
        "type_name",
        "location",
    )


def item_offerings(items: DataFrame, relations: DataFrame, offerings: DataFrame) -> DataFrame:
    """Every item and relation with the offering directly above it."""
    off = bounded_broadcast(offerings.select(
        "offering_id", F.col("name").alias("offering"), "criticality", "environment"))
    rel = item_relations(items.select("item_id"), relations)
    return rel.join(off, rel["parent_id"] == off["offering_id"], "left").select(
        "item_id", "rel_id", "offering", "criticality", "environment")


def item_groups(items: DataFrame, relations: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Every item, relation and link of the relation's parent, with the linked group's name."""
    grp = bounded_broadcast(groups.select(F.col("group_id").alias("grp_id"), F.col("name").alias("support_group")))
    lnk = links.select("link_id", F.col("ci_id"), "group_id").join(grp, F.col("group_id") == F.col("grp_id"), "left")
    rel = item_relations(items.select("item_id"), relations)
    return rel.join(lnk, rel["parent_id"] == lnk["ci_id"], "left").select(
        "item_id", "rel_id", "link_id", "support_group")


def tier_relations(relations: DataFrame, rules: CurationRules = CurationRules()) -> DataFrame:
    """Relations from a child to a tier offering (parent name LIKE the tier pattern)."""
    return relations.where(F.col("parent_name").like(rules.tier_pattern)).select(
        F.col("child_id").alias("tier_child_id"),
        F.col("child_team").alias("application_team"),
        F.col("parent_name").alias("tier_name"),
        service_tier(F.col("parent_name"), rules.tier_map()).alias("tier"),
    )


def item_tiers(items: DataFrame, relations: DataFrame, apps: DataFrame,
               rules: CurationRules = CurationRules()) -> DataFrame:
    """Distinct two-hop paths item -> application -> tier offering."""
    app_ids = apps.select(F.col("application_id"))
    first_hop = item_relations(items.select("item_id", "name"), relations, how="inner").join(
        app_ids, F.col("parent_id") == F.col("application_id"), "inner")
    tiers = tier_relations(relations, rules)
    return first_hop.join(tiers, first_hop["application_id"] == tiers["tier_child_id"], "inner").select(
        "item_id", "name", "application_team", "tier_name", "tier").distinct()


def item_servers(items: DataFrame, servers: DataFrame) -> DataFrame:
    """Items with the host name from a server subtype table sharing their id."""
    return items.join(servers.select(F.col("item_id"), F.col("host_name")), "item_id", "left")


def decode_codes(df: DataFrame, column: str, codes: DataFrame, table: str, element: str,
                 label_col: str = "label") -> DataFrame:
    """Attach the label of ``column``'s code from a shared code list ``(table_name, element, value, label)``.

    Only the rows of the code list for this table and element are used
    (so equal codes of other fields never match); the filtered list is a
    size-checked broadcast.
    """
    chosen = codes.where((F.col("table_name") == F.lit(table)) & (F.col("element") == F.lit(element))).select(
        F.col("value").alias("_code"), F.col("label").alias(label_col))
    chosen = bounded_broadcast(chosen.dropDuplicates(["_code"]))
    return df.join(chosen, df[column] == chosen["_code"], "left").drop("_code")


def asset_register(items: DataFrame, servers: DataFrame, codes: DataFrame, locations: DataFrame, relations: DataFrame,
                   offerings: DataFrame) -> DataFrame:
    """Every item with its host name, location, labels of its codes, and the distinct service levels of its offerings.

    What has no match is null, but an offering whose name has no service level stands for itself.
    """
    levels = decode_codes(offerings, "name", codes, "offerings", "name", "level").select(
        F.col("offering_id").alias("parent_id"), F.coalesce("level", "name").alias("level"))
    above = relations.select(F.col("child_id").alias("item_id"), "parent_id").join(bounded_broadcast(levels), "parent_id")
    offering_levels = above.groupBy("item_id").agg(F.sort_array(F.collect_set("level")).alias("offering_levels"))
    places = bounded_broadcast(locations.select("location_id", F.col("full_name").alias("location")))
    named = item_servers(items.select("item_id", "name", "install_status", F.col("service_level").alias("level_code"), "location_id"), servers)
    named = decode_codes(named, "install_status", codes, "config_items", "install_status", "status")
    named = decode_codes(named, "level_code", codes, "config_items", "service_level", "service_level")
    return named.join(places, "location_id", "left").join(offering_levels, "item_id", "left").select(
        "item_id", "name", "host_name", "location", "status", "service_level",
        F.coalesce("offering_levels", F.array().cast("array<string>")).alias("offering_levels"))
