"""Item history, reconciliation and the applied item table against plain loops over the same records."""

import datetime as dt

import pytest

from opsflow.jobs import inbox
from opsflow.operators import merge
from opsflow.plans import item_exports
from opsflow.sources.tables import Tables
from table_checks import ODD, SF_MEDIUM, SF_SMALL

ROOTS = pytest.mark.parametrize("root", [SF_SMALL, ODD, SF_MEDIUM, None], ids=["sf0.001", "odd", "sf0.01", "made up"])
FIELDS = item_exports.VALUES
DAY = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def inputs(spark, root):
    """Files, their records and the items; without a folder, made-up ones with returning values, ties and bad times."""
    if root:
        t = Tables(spark, root)
        files = inbox.data_files(t.inbox_files)
        return files, inbox.inbox_records(files), t.config_items
    files = spark.createDataFrame([(f"f{i}", DAY + dt.timedelta(hours=9 * (7 * i % 10))) for i in range(10)] + [("none", DAY)],
                                  "path string, modified_at timestamp")
    times = ["not a time", "", "2025-05-01 00:00:00", "2025-05-01 00:00:01", "2025-05-03 10:00:00", "2025-06-03 10:00:00", "2025-06-03 10:00:01"]
    rows = [(f"f{i % 10}", i // 10 + 1, ["x", "y", "z", ""][i * i % 7 % 4], "n", "", "1.1.1.1", str(i % 3 % 2), "t", "", times[i * 5 % 7])
            for i in range(170)]
    records = spark.createDataFrame(rows, ["path", "record_no", *inbox.RECORD_COLUMNS]).selectExpr("*", "'extra' AS header")
    return files, records, spark.createDataFrame([("x", "n", None, "1.1.1.1", "0", "t"), ("q", *[None] * 5)],
                                                 "item_id string, name string, asset_tag string, ip_address string, install_status string, op_team string")


def parsed(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return dt.datetime.min


def age(record):
    return parsed(record.sys_updated_on), record.path, record.record_no


@ROOTS
def test_history(spark, root):
    _, records, _ = inputs(spark, root)
    expected, at = [], {}
    for r in records.collect():
        if r.sys_id and parsed(r.sys_updated_on) > dt.datetime.min:
            key = (r.sys_id, parsed(r.sys_updated_on))
            at[key] = max(at.get(key, r), r, key=age)
    for (item, start), r in sorted(at.items()):
        values = tuple(r[f] for f in FIELDS)
        if expected and expected[-1][0] == item:
            if expected[-1][4:] == values:
                continue
            expected[-1] = (*expected[-1][:2], start, False, *expected[-1][4:])
        expected.append((item, start, None, True, *values))
    found = item_exports.item_history(records).selectExpr(
        "sys_id", "CAST(valid_from AS timestamp_ntz)", "CAST(valid_to AS timestamp_ntz)", "is_current", *FIELDS).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected and expected


@ROOTS
def test_reconciliation(spark, root):
    _, records, items = inputs(spark, root)
    last = {}
    for r in records.collect():
        if r.sys_id:
            last[r.sys_id] = max(last.get(r.sys_id, r), r, key=age)
    stored = {r.item_id: r for r in items.collect()}
    expected = {}
    for item in last.keys() | stored.keys():
        r, s, differing = last.get(item), stored.get(item), []
        if r and s:
            differing = [c for c in item_exports.COMPARED if r[c] != (s[c] or "")]
        state = "not exported" if not r else "unknown item" if not s else "differs" if differing else "same"
        expected[item] = (state, differing, r and r.path)
    found = item_exports.reconcile_exports(records, items).collect()
    assert {r.item_id: (r.state, r.differing, r.path) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("root", [ODD, None], ids=["odd", "made up"])
def test_applied_files(spark, root, scratch_dir):
    files, records, _ = inputs(spark, root)
    order = sorted((f.modified_at, f.path) for f in files.select("path", "modified_at").collect())
    rows, table, expected = records.collect(), {}, {}
    for _, path in order:
        newest, counts = {}, [0, 0, 0]
        for r in rows:
            if r.path == path and r.sys_id:
                newest[r.sys_id] = max(newest.get(r.sys_id, r), r, key=age)
        for item, r in newest.items():
            counts[0 if item not in table else 1 if age(r) > age(table[item]) else 2] += 1
            table[item] = max(table.get(item, r), r, key=age)
        expected[path] = (*counts, len(table))
    first = [path for _, path in order[:len(order) // 2]]
    for part in (files.where(files.path.isin(first)), files.where(~files.path.isin(first))):  # half of the files, then the others
        found = item_exports.apply_exports(spark, f"{scratch_dir}/items", part, records).collect()
        assert {r.path: tuple(r[1:]) for r in found} == {r.path: expected[r.path] for r in found}
    again = item_exports.apply_exports(spark, f"{scratch_dir}/items", files, records).collect()
    assert not any(r.inserted or r.updated for r in again)
    stored = merge.read_table(spark, f"{scratch_dir}/items").collect()
    assert {r.sys_id: age(r) for r in stored} == {k: age(r) for k, r in table.items()} and len(stored) == len(table)
