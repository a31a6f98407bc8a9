"""Small made-up cases for the curation and alert rules (all ids, names and texts are invented for the test)."""

import datetime as dt


from opsflow.plans.curation import curate_assets, most_critical_app
from opsflow.plans.enrichment import enrich_alerts

ITEM = ("item_id string, name string, asset_tag string, division string, op_team string, install_status string, "
        "class_name string, ip_address string, service_level string, location_id string, created_at timestamp, "
        "updated_at timestamp")
REL = ("rel_id string, child_id string, parent_id string, type_id string, child_name string, parent_name string, "
       "type_name string, child_team string, created_at timestamp, updated_at timestamp")
APP = ("application_id string, name string, op_team string, class_name string, environment string, criticality string, "
       "service_window string, created_at timestamp, updated_at timestamp")
OFF = "offering_id string, name string, service_id string, criticality string, environment string, created_at timestamp, updated_at timestamp"
T0 = dt.datetime(2025, 6, 1)


def item(i, name, status="1", division="Division North", team="StdOps", klass="cmdb_ci_linux_server"):
    return (i, name, None, division, team, status, klass, None, None, "loc1", T0, T0)


def rel(rid, child, parent, parent_name="x", team=None):
    return (rid, child, parent, None, None, parent_name, None, team, T0, T0)


def app(aid, env, crit):
    return (aid, aid, None, "cmdb_ci_business_app", env, crit, "window", T0, T0)


def off(oid, name, svc="svc1"):
    return (oid, name, svc, "crit-" + oid, "env", T0, T0)


def run(spark, items, rels, apps, offs):
    services = spark.createDataFrame([("svc1", "Service One", T0, T0)], "service_id string, name string, created_at timestamp, updated_at timestamp")
    groups = spark.createDataFrame([("g1", "Group One", True)], "group_id string, name string, active boolean")
    links = spark.createDataFrame([("l1", "off1", "g1")], "link_id string, ci_id string, group_id string")
    locs = spark.createDataFrame([("loc1", "Site One")], "location_id string, full_name string")
    return curate_assets(spark.createDataFrame(items, ITEM), spark.createDataFrame(rels, REL),
                         spark.createDataFrame(apps, APP), spark.createDataFrame(offs, OFF), services, links, groups,
                         locs)


def test_scope_offering_rule_and_rank(spark):
    items = [
        item("i1", "host-1"), item("i2", "host-2", status=None), item("i3", "host-3"), item("i4", "host-4"),
        item("i5", "host-5", team="stdops"), item("i6", "host-6"),
    ]
    offs = [off("off1", "Hosting_LNX7_EU"), off("off2", "[RESERVED - DO NOT USE] Hosting_LNX7_EU"),
            off("off3", "[RESERVED - DO NOT USE] Admin_SADM_CORE")]
    apps = [app("a1", "Production", "1 - most critica"), app("a2", "Production", "1 - most critical"),
            app("a3", None, "2 - somewhat cri")]
    rels = [
        rel("r1", "i1", "off1"), rel("r2", "i1", "a1"),      # passing offering, rank 01
        rel("r3", "i2", "off1"),                              # NULL status: out of scope
        rel("r4", "i3", "off2"), rel("r5", "i3", "a1"),       # only a reserved LNX7 offering: dropped
        rel("r6", "i4", "off3"), rel("r7", "i4", "a2"),       # reserved SADM passes; full label ranks 29
        rel("r8", "i5", "off1"),                              # team in other case: out of scope
        rel("r9", "i6", "off1"), rel("r10", "i6", "a3"),      # NULL environment ranks 29
    ]
    got = {r.name: (r.item_id, r.criticality_rank, r.offering, r.support_group, r.location)
           for r in run(spark, items, rels, apps, offs).collect()}
    assert got == {
        "host-1": ("i1", "01", "Hosting_LNX7_EU", "Group One", "Site One"),
        "host-4": ("i4", "29", "[RESERVED - DO NOT USE] Admin_SADM_CORE", None, "Site One"),
        "host-6": ("i6", "29", "Hosting_LNX7_EU", "Group One", "Site One"),
    }


def test_one_row_per_name_with_the_lowest_rank(spark):
    items = [item("i1", "shared"), item("i2", "shared"), item("i3", "Shared ")]
    offs = [off("off1", "Hosting_LNX7_EU")]
    apps = [app("a5", "Development", "1 - most critica"), app("a4", "Production", "4 - not critical")]
    rels = [rel("r1", "i1", "off1"), rel("r2", "i1", "a5"), rel("r3", "i2", "off1"), rel("r4", "i2", "a4"),
            rel("r5", "i3", "off1")]
    got = {r.name: (r.item_id, r.criticality_rank, r.priority_order) for r in run(spark, items, rels, apps, offs).collect()}
    assert got == {"shared": ("i2", "04", 1), "Shared ": ("i3", "29", 1)}


def test_tiers_two_hops_exact_map(spark):
    items = [item("i1", "h1"), item("i2", "h2"), item("i3", "h3")]
    offs = [off("off1", "Hosting_LNX7_EU")]
    apps = [app("a1", "Production", "1 - most critica"), app("a2", "Production", "1 - most critica"),
            app("a3", "Production", "1 - most critica")]
    rels = [rel("r1", "i1", "off1"), rel("r2", "i1", "a1"),
            rel("r3", "a1", "t1", "[RESERVED - DO NOT USE] AppSvc_Tier_EU_Gold_24/7_StdOps", "app-team"),
            rel("r4", "i2", "off1"), rel("r5", "i2", "a2"),
            rel("r6", "a2", "t2", "[RESERVED - DO NOT USE] AppSvc_Tier_NA_Trial_24/7_StdOps"),
            rel("r7", "i3", "off1"), rel("r8", "i3", "a3"), rel("r9", "a3", "t3", "AppSvcXTier_EU_Gold_24/7")]
    got = {r.name: (r.tier_name, r.tier, r.application_team) for r in run(spark, items, rels, apps, offs).collect()}
    assert got["h1"] == ("[RESERVED - DO NOT USE] AppSvc_Tier_EU_Gold_24/7_StdOps", "Gold", "app-team")
    assert got["h2"] == ("[RESERVED - DO NOT USE] AppSvc_Tier_NA_Trial_24/7_StdOps", "--", None)
    assert got["h3"] == ("AppSvcXTier_EU_Gold_24/7", "--", None)


def test_most_critical_app_without_applications(spark):
    items = spark.createDataFrame([item("i1", "h1"), item("i2", "h1")], ITEM)
    rels = spark.createDataFrame([rel("r1", "i2", "a1")], REL)
    apps = spark.createDataFrame([app("a1", "Validation", "3 - less critica")], APP)
    got = [tuple(r) for r in most_critical_app(items, rels, apps).collect()]
    assert got == [("h1", "i2", "a1", "11")]


FIELDS = ["alert_creation_date", "alertId", "alertKey", "assignment_group", "category", "correlationFlag",
          "cpuThreshold", "customer_name", "companyName", "deviceType", "diskName", "externalSystem", "full_desc",
          "hostname", "impact", "node_name", "monitorName", "objectName", "modelClass", "modelType", "node_ip",
          "platform", "short_desc", "sourceName", "urgency", "memoryThreshold"]


def event(eid, ts, node, desc="Disk full", obj="C:", monitor="Disk", index="ops_alerts"):
    values = {f: None for f in FIELDS}
    values.update(node_name=node, short_desc=desc, objectName=obj, monitorName=monitor, externalSystem="mon",
                  full_desc="detail")
    return (eid, ts, ts, index, "src", "st", None, tuple(values[f] for f in FIELDS), None)


def test_enrichment_rules(spark):
    fields = ", ".join(f"{f}: string" for f in FIELDS)
    schema = (f"event_id bigint, ts timestamp, indexed_at timestamp, index_name string, source string, sourcetype string, "
              f"host string, fields struct<{fields}>, attrs map<string,string>")
    t = dt.datetime(2025, 6, 30, 10)
    rows = [
        event(1, t, "WEB1"), event(2, t, "web1"),                      # same identity and time: higher id wins
        event(3, t, None),                                              # NULL node: dropped
        event(4, t, "web2", desc="Heartbeat Check"),                    # heartbeat: dropped
        event(5, t - dt.timedelta(hours=1), "web3"), event(6, t, "web3", index="os_metrics"),
    ]
    tickets = spark.createDataFrame([
        ("web1 C: Disk", "x", "New", "s1", None, "INC1", "1", "true", "2025-06-01 00:00:00", "2025-06-02 00:00:00"),
        ("web1 C: Disk", "x", "Closed", "s2", None, "INC2", "1", "false", "2025-06-01 00:00:00", "not recorded"),
    ], "node_identifier string, dv_assigned_to string, dv_state string, dv_sys_id string, dv_correlation_id string, "
       "dv_number string, dv_priority string, dv_active string, dv_created_time string, dv_sys_updated_on string")
    out = {r.node_identifier: r for r in enrich_alerts(spark.createDataFrame(rows, schema), tickets).collect()}
    assert set(out) == {"web1 C: Disk", "web3 C: Disk"}
    web1 = out["web1 C: Disk"]
    assert web1.ticket_short_desc == "mon Alert on web1 for Disk on C:"
    assert web1.full_desc == "web1 C: Disk -Alert@: detail"
    assert web1.dv_number == "INC1" and web1.category == "Availability issue"
    assert out["web3 C: Disk"].dv_number is None
    limited = enrich_alerts(spark.createDataFrame(rows, schema), tickets, limit=2).collect()
    assert [r.node_identifier for r in limited] == ["web1 C: Disk"]
    summary = enrich_alerts(spark.createDataFrame([event(1, t, "WEB1")], schema), tickets).first()
    assert summary.ticket_short_desc == "mon Alert on WEB1 for Disk on C:" and summary.node_name == "web1"
