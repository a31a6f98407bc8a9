"""Asset-curation jobs over a data folder: ``job(spark, root) -> DataFrame``.

Each job reads the configuration tables below ``root`` and returns a lazy
DataFrame.  The SQL constants beside them state the same results for a
SQL engine over the same tables (views named like the tables); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.assets import CurationRules, criticality_label, offering_passes, service_tier
from opsflow.functions.times import utc
from opsflow.operators import assets as ops
from opsflow.plans import curation
from opsflow.sources.tables import Tables

RULES = CurationRules()

# Scope and ranking written out in SQL, shared by the statements below.
_SCOPE_SQL = """
    division IN ('Division North', 'div-0a1b2c3d4e5f60718293a4b5c6d7e8f9')
    AND op_team = 'StdOps' AND install_status <> '7' AND class_name <> 'cmdb_ci_appl'
"""
_RANK_SQL = """
    COALESCE(lpad(CAST(
        (CASE environment WHEN 'Production' THEN 0 WHEN 'Development' THEN 4 WHEN 'Validation' THEN 8
                          WHEN 'Pre-production' THEN 12 WHEN 'Pre-Production' THEN 12 END)
      + (CASE criticality WHEN '1 - most critica' THEN 1 WHEN '2 - somewhat cri' THEN 2
                          WHEN '3 - less critica' THEN 3 WHEN '4 - not critical' THEN 4 END)
    AS VARCHAR), 2, '0'), '29')
"""
_TIER_SQL = """
    CASE WHEN regexp_full_match(parent_name,
        '\\[RESERVED - DO NOT USE\\] AppSvc_Tier_(EU|NA|APAC|CORE)_(Bronze|Silver|Gold|Platinum)_(24/7|12/5)_StdOps')
    THEN regexp_extract(parent_name,
        '^\\[RESERVED - DO NOT USE\\] AppSvc_Tier_(EU|NA|APAC|CORE)_(Bronze|Silver|Gold|Platinum)_(24/7|12/5)_StdOps$', 2)
    ELSE '--' END
"""
_PASSING_SQL = """
    (contains(name, 'SADM') OR (contains(name, 'LNX7') AND NOT contains(name, '[RESERVED - DO NOT USE]')))
"""


def scoped_items(spark: SparkSession, root: str) -> DataFrame:
    """Configuration items in curation scope."""
    items = Tables(spark, root).config_items
    return ops.scoped_items(items, RULES).select("item_id", "name", "install_status", "class_name")


SCOPED_ITEMS_SQL = f"SELECT item_id, name, install_status, class_name FROM config_items WHERE {_SCOPE_SQL}"


def passing_offerings(spark: SparkSession, root: str) -> DataFrame:
    """Offerings whose name passes the curation offering rule."""
    off = Tables(spark, root).offerings
    return off.where(offering_passes(F.col("name"), RULES)).select("offering_id", "name")


PASSING_OFFERINGS_SQL = f"SELECT offering_id, name FROM offerings WHERE {_PASSING_SQL}"


def app_criticality_rank(spark: SparkSession, root: str) -> DataFrame:
    """Two-digit priority rank of every business application."""
    apps = Tables(spark, root).business_apps
    return ops.application_ranks(apps, RULES).select("application_id", "environment", "criticality", "criticality_rank")


APP_CRITICALITY_RANK_SQL = f"SELECT application_id, environment, criticality, {_RANK_SQL} AS criticality_rank FROM business_apps"


def offering_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Service tier of every tier offering from its exact name."""
    off = Tables(spark, root).offerings
    return off.where(F.col("name").like(RULES.tier_pattern)).select(
        "offering_id", "name", service_tier(F.col("name"), RULES.tier_map()).alias("tier"))


OFFERING_TIERS_SQL = (
    "SELECT offering_id, name, " + _TIER_SQL.replace("parent_name", "name") + " AS tier "
    "FROM offerings WHERE name LIKE '%AppSvc_Tier%'"
)


def criticality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Short criticality labels for offerings."""
    off = Tables(spark, root).offerings
    return off.select("offering_id", "criticality", criticality_label(F.col("criticality")).alias("label"))


CRITICALITY_LABELS_SQL = """
SELECT offering_id, criticality,
       CASE criticality WHEN '1 - most critical' THEN 'Critical' WHEN '2 - somewhat critical' THEN 'High'
                        WHEN '3 - less critical' THEN 'Standard' WHEN '4 - not critical' THEN 'Low'
                        ELSE criticality END AS label
FROM offerings
"""


def item_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each configuration item with the full name of its own location."""
    t = Tables(spark, root)
    return ops.item_locations(t.config_items.select("item_id", "location_id"), t.locations).select("item_id", "location")


ITEM_LOCATIONS_SQL = """
SELECT i.item_id, l.full_name AS location FROM config_items i LEFT JOIN locations l ON i.location_id = l.location_id
"""


def item_services(spark: SparkSession, root: str) -> DataFrame:
    """Every item and relation with the offering above it and that offering's service."""
    t = Tables(spark, root)
    return ops.item_services(t.config_items, t.ci_relations, t.offerings, t.biz_services)


ITEM_SERVICES_SQL = """
SELECT i.item_id, r.rel_id, o.offering_id, s.service_id, s.name AS service
FROM config_items i
LEFT JOIN ci_relations r ON r.child_id = i.item_id
LEFT JOIN offerings o ON o.offering_id = r.parent_id
LEFT JOIN biz_services s ON s.service_id = o.service_id
"""


def item_applications(spark: SparkSession, root: str) -> DataFrame:
    """Every item and relation with the application above it, its rank, relation type and location."""
    t = Tables(spark, root)
    return ops.item_applications(t.config_items, t.ci_relations, t.business_apps, t.locations, RULES)


ITEM_APPLICATIONS_SQL = f"""
WITH ranked AS (SELECT *, {_RANK_SQL} AS rnk FROM business_apps)
SELECT i.item_id, r.rel_id, a.name AS application, a.environment, a.criticality, a.service_window,
       COALESCE(a.rnk, '29') AS criticality_rank, r.type_name, l.full_name AS location
FROM config_items i
LEFT JOIN ci_relations r ON r.child_id = i.item_id
LEFT JOIN ranked a ON a.application_id = r.parent_id
LEFT JOIN locations l ON l.location_id = i.location_id
"""


def item_offerings(spark: SparkSession, root: str) -> DataFrame:
    """Every item and relation with the offering directly above it."""
    t = Tables(spark, root)
    return ops.item_offerings(t.config_items, t.ci_relations, t.offerings)


ITEM_OFFERINGS_SQL = """
SELECT i.item_id, r.rel_id, o.name AS offering, o.criticality, o.environment
FROM config_items i
LEFT JOIN ci_relations r ON r.child_id = i.item_id
LEFT JOIN offerings o ON o.offering_id = r.parent_id
"""


def item_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every item, relation and group link of the relation's parent."""
    t = Tables(spark, root)
    return ops.item_groups(t.config_items, t.ci_relations, t.group_links, t.support_groups)


ITEM_GROUPS_SQL = """
SELECT i.item_id, r.rel_id, gl.link_id, g.name AS support_group
FROM config_items i
LEFT JOIN ci_relations r ON r.child_id = i.item_id
LEFT JOIN group_links gl ON gl.ci_id = r.parent_id
LEFT JOIN support_groups g ON g.group_id = gl.group_id
"""


def item_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Items reaching an application tier in two hops."""
    t = Tables(spark, root)
    return ops.item_tiers(t.config_items, t.ci_relations, t.business_apps, RULES)


ITEM_TIERS_SQL = f"""
SELECT DISTINCT i.item_id, i.name, r2.child_team AS application_team, r2.parent_name AS tier_name,
       {_TIER_SQL.replace('parent_name', 'r2.parent_name')} AS tier
FROM config_items i
JOIN ci_relations r1 ON r1.child_id = i.item_id
JOIN business_apps a ON a.application_id = r1.parent_id
JOIN ci_relations r2 ON r2.child_id = a.application_id
WHERE r2.parent_name LIKE '%AppSvc_Tier%'
"""


def _curation_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return (t.config_items, t.ci_relations, t.business_apps, t.offerings, t.biz_services, t.group_links,
            t.support_groups, t.locations)


def item_candidates(spark: SparkSession, root: str) -> DataFrame:
    """All distinct branch combinations per in-scope item."""
    return curation.item_candidates(*_curation_inputs(spark, root), RULES)


ITEM_CANDIDATES_SQL = f"""
WITH scoped AS (SELECT item_id, name, location_id FROM config_items WHERE {_SCOPE_SQL}),
ranked AS (SELECT *, {_RANK_SQL} AS rnk FROM business_apps),
svc AS (
  SELECT DISTINCT i.item_id, s.name AS service FROM scoped i
  LEFT JOIN ci_relations r ON r.child_id = i.item_id
  LEFT JOIN offerings o ON o.offering_id = r.parent_id
  LEFT JOIN biz_services s ON s.service_id = o.service_id),
app AS (
  SELECT DISTINCT i.item_id, a.name AS application, a.environment, COALESCE(a.rnk, '29') AS criticality_rank,
         a.service_window, l.full_name AS location FROM scoped i
  LEFT JOIN ci_relations r ON r.child_id = i.item_id
  LEFT JOIN ranked a ON a.application_id = r.parent_id
  LEFT JOIN locations l ON l.location_id = i.location_id),
off AS (
  SELECT DISTINCT i.item_id, o.name AS offering, o.criticality FROM scoped i
  LEFT JOIN ci_relations r ON r.child_id = i.item_id
  LEFT JOIN offerings o ON o.offering_id = r.parent_id),
grp AS (
  SELECT DISTINCT i.item_id, g.name AS support_group FROM scoped i
  LEFT JOIN ci_relations r ON r.child_id = i.item_id
  LEFT JOIN group_links gl ON gl.ci_id = r.parent_id
  LEFT JOIN support_groups g ON g.group_id = gl.group_id),
tier AS (
  SELECT DISTINCT i.item_id, r2.parent_name AS tier_name,
         {_TIER_SQL.replace('parent_name', 'r2.parent_name')} AS tier, r2.child_team AS application_team
  FROM scoped i
  JOIN ci_relations r1 ON r1.child_id = i.item_id
  JOIN business_apps a ON a.application_id = r1.parent_id
  JOIN ci_relations r2 ON r2.child_id = a.application_id
  WHERE r2.parent_name LIKE '%AppSvc_Tier%')
SELECT s.item_id, s.name, svc.service, app.application, app.environment, off.offering, off.criticality,
       grp.support_group, tier.tier_name, tier.tier, app.location, app.service_window, tier.application_team,
       app.criticality_rank
FROM scoped s
JOIN svc ON svc.item_id = s.item_id
JOIN app ON app.item_id = s.item_id
JOIN off ON off.item_id = s.item_id
JOIN grp ON grp.item_id = s.item_id
LEFT JOIN tier ON tier.item_id = s.item_id
"""


def most_critical_app(spark: SparkSession, root: str) -> DataFrame:
    """Per in-scope item name, its most critical application."""
    t = Tables(spark, root)
    return curation.most_critical_app(t.config_items, t.ci_relations, t.business_apps, RULES)


MOST_CRITICAL_APP_SQL = f"""
WITH scoped AS (SELECT item_id, name FROM config_items WHERE {_SCOPE_SQL}),
ranked AS (SELECT application_id, name AS application, {_RANK_SQL} AS rnk FROM business_apps),
cand AS (
  SELECT s.name, s.item_id, a.application, a.application_id, COALESCE(a.rnk, '29') AS criticality_rank
  FROM scoped s
  LEFT JOIN (SELECT r.child_id, ra.* FROM ci_relations r JOIN ranked ra ON ra.application_id = r.parent_id) a
    ON a.child_id = s.item_id),
best AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY criticality_rank, item_id,
                                application_id NULLS LAST) AS rn FROM cand)
SELECT name, item_id, application, criticality_rank FROM best WHERE rn = 1
"""


def curate_assets(spark: SparkSession, root: str) -> DataFrame:
    """One row per in-scope item name with its most critical application and a passing offering."""
    return curation.curate_assets(*_curation_inputs(spark, root), RULES)


CURATE_ASSETS_SQL = f"""
WITH scoped AS (
  SELECT i.*, l.full_name AS location FROM config_items i LEFT JOIN locations l ON l.location_id = i.location_id
  WHERE {_SCOPE_SQL.replace('division', 'i.division').replace('op_team', 'i.op_team')
                   .replace('install_status', 'i.install_status').replace('class_name', 'i.class_name')}),
rels AS (SELECT s.item_id, r.parent_id FROM scoped s JOIN ci_relations r ON r.child_id = s.item_id),
ranked AS (SELECT *, {_RANK_SQL} AS rnk FROM business_apps),
off AS (
  SELECT item_id, offering_id, offering, criticality, service FROM (
    SELECT rels.item_id, o.offering_id, o.name AS offering, o.criticality, s.name AS service,
           row_number() OVER (PARTITION BY rels.item_id ORDER BY o.offering_id) AS rn
    FROM rels JOIN offerings o ON o.offering_id = rels.parent_id
    LEFT JOIN biz_services s ON s.service_id = o.service_id
    WHERE {_PASSING_SQL.replace('name', 'o.name')}) WHERE rn = 1),
app AS (
  SELECT item_id, application, environment, service_window, criticality_rank FROM (
    SELECT rels.item_id, a.name AS application, a.environment, a.service_window,
           COALESCE(a.rnk, '29') AS criticality_rank,
           row_number() OVER (PARTITION BY rels.item_id ORDER BY COALESCE(a.rnk, '29'),
                              a.application_id NULLS LAST) AS rn
    FROM rels LEFT JOIN ranked a ON a.application_id = rels.parent_id) WHERE rn = 1),
grp AS (
  SELECT rels.item_id, min(g.name) AS support_group
  FROM rels JOIN group_links gl ON gl.ci_id = rels.parent_id JOIN support_groups g ON g.group_id = gl.group_id
  GROUP BY rels.item_id),
tier AS (
  SELECT item_id, tier_name, tier, application_team FROM (
    SELECT rels.item_id, r2.parent_name AS tier_name, {_TIER_SQL.replace('parent_name', 'r2.parent_name')} AS tier,
           r2.child_team AS application_team,
           row_number() OVER (PARTITION BY rels.item_id ORDER BY r2.parent_name, r2.child_team NULLS LAST) AS rn
    FROM rels JOIN business_apps a ON a.application_id = rels.parent_id
    JOIN ci_relations r2 ON r2.child_id = a.application_id
    WHERE r2.parent_name LIKE '%AppSvc_Tier%') WHERE rn = 1),
per_item AS (
  SELECT s.item_id, s.created_at, s.updated_at, s.name, s.asset_tag, s.op_team, off.service, app.application,
         app.environment, off.offering, off.criticality, grp.support_group, tier.tier_name, tier.tier, s.location,
         s.ip_address, app.service_window, tier.application_team, s.class_name, app.criticality_rank
  FROM scoped s
  JOIN off ON off.item_id = s.item_id
  JOIN app ON app.item_id = s.item_id
  LEFT JOIN grp ON grp.item_id = s.item_id
  LEFT JOIN tier ON tier.item_id = s.item_id),
best AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY criticality_rank, item_id) AS rn FROM per_item)
SELECT item_id, created_at, updated_at, name, asset_tag, op_team, service, application, environment, offering,
       criticality, support_group, tier_name, tier, location, ip_address, service_window, application_team,
       class_name, criticality_rank, CAST(1 AS INTEGER) AS priority_order
FROM best WHERE rn = 1
"""


def item_servers(spark: SparkSession, root: str) -> DataFrame:
    """Items with the host name of the server row sharing their id, NULL for items without one."""
    t = Tables(spark, root)
    return ops.item_servers(t.config_items.select("item_id", "name", "class_name"), t.servers)


ITEM_SERVERS_SQL = """
SELECT i.item_id, i.name, i.class_name, s.host_name
FROM config_items i LEFT JOIN servers s ON s.item_id = i.item_id
"""


def decode_service_level(spark: SparkSession, root: str) -> DataFrame:
    """Service level of every item, by its code, and of every offering, by its exact name, from the shared code list.

    Returns record (``item`` or ``offering``), id, value (the code or name) and service_level. Where the code list has no
    entry, that is NULL for an item, and the name itself for an offering.
    """
    t = Tables(spark, root)
    items = t.config_items.select(F.lit("item").alias("record"), F.col("item_id").alias("id"), F.col("service_level").alias("value"))
    offerings = t.offerings.select(F.lit("offering").alias("record"), F.col("offering_id").alias("id"), F.col("name").alias("value"))
    return ops.decode_codes(items, "value", t.choices, "config_items", "service_level", "service_level").unionByName(
        ops.decode_codes(offerings, "value", t.choices, "offerings", "name", "service_level").withColumn(
            "service_level", F.coalesce("service_level", "value")))


DECODE_SERVICE_LEVEL_SQL = """
WITH levels AS (SELECT DISTINCT table_name, element, value, label FROM choices)
SELECT 'item' AS record, i.item_id AS id, i.service_level AS value, c.label AS service_level
FROM config_items i
LEFT JOIN levels c ON c.table_name = 'config_items' AND c.element = 'service_level' AND c.value = i.service_level
UNION ALL
SELECT 'offering', o.offering_id, o.name, COALESCE(c.label, o.name)
FROM offerings o LEFT JOIN levels c ON c.table_name = 'offerings' AND c.element = 'name' AND c.value = o.name
"""


STALE_AS_OF = "2025-06-30 12:00:00"
STALE_DAYS = 30


def stale_items(spark: SparkSession, root: str) -> DataFrame:
    """In-scope items whose last change (the later of created and updated) is over 30 days before the run time."""
    items = ops.scoped_items(Tables(spark, root).config_items, RULES)
    last = F.greatest(F.col("created_at"), F.col("updated_at"))
    age = F.floor((F.unix_micros(utc(STALE_AS_OF)) - F.unix_micros(last)) / F.lit(86_400_000_000)).cast("long")
    return items.select("item_id", "name", "op_team", last.alias("last_change"), age.alias("days_stale")).where(
        F.col("days_stale") > STALE_DAYS)


STALE_ITEMS_SQL = f"""
SELECT item_id, name, op_team, greatest(created_at, updated_at) AS last_change,
       CAST(floor((epoch_us(TIMESTAMPTZ '{STALE_AS_OF}+00') - epoch_us(greatest(created_at, updated_at))) / 86400000000)
            AS BIGINT) AS days_stale
FROM config_items WHERE {_SCOPE_SQL}
  AND floor((epoch_us(TIMESTAMPTZ '{STALE_AS_OF}+00') - epoch_us(greatest(created_at, updated_at))) / 86400000000) > {STALE_DAYS}
"""


def asset_register(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration item in words: labels for codes, host name, location, and the service levels above it."""
    t = Tables(spark, root)
    return ops.asset_register(t.config_items, t.servers, t.choices, t.locations, t.ci_relations, t.offerings)


ASSET_REGISTER_SQL = """
WITH l AS (SELECT DISTINCT r.child_id, COALESCE(c.label, o.name) AS level
           FROM ci_relations r JOIN offerings o ON o.offering_id = r.parent_id
           LEFT JOIN choices c ON c.table_name = 'offerings' AND c.element = 'name' AND c.value = o.name),
levels AS (SELECT child_id, list(level ORDER BY level) AS levels FROM l GROUP BY child_id)
SELECT i.item_id, i.name, s.host_name, p.full_name AS location, st.label AS status, sl.label AS service_level,
       COALESCE(levels.levels, []) AS offering_levels
FROM config_items i
LEFT JOIN servers s ON s.item_id = i.item_id
LEFT JOIN locations p ON p.location_id = i.location_id
LEFT JOIN (SELECT DISTINCT * FROM choices) st ON st.table_name = 'config_items' AND st.element = 'install_status' AND st.value = i.install_status
LEFT JOIN (SELECT DISTINCT * FROM choices) sl ON sl.table_name = 'config_items' AND sl.element = 'service_level' AND sl.value = i.service_level
LEFT JOIN levels ON levels.child_id = i.item_id
"""
