import csv
import io
import json

import pytest

from table_checks import ODD, SF_MEDIUM, SF_SMALL, assert_same, sql_rows
from opsflow.jobs import inbox
from opsflow.sources.inbox import RECORD_COLUMNS

ROOTS = pytest.mark.parametrize("root", [SF_SMALL, ODD, SF_MEDIUM], ids=["sf0.001", "odd", "sf0.01"])


def python_records(root):
    """Brute-force parse of every data file with the standard csv module."""
    out = {}
    for path, content in sql_rows(root, "SELECT path, content FROM inbox_files"):
        if path.endswith("/"):
            continue
        rows = [r for r in csv.reader(io.StringIO(content, newline=""), delimiter="|") if r]
        out[path] = (rows[0], rows[1:]) if rows else ([], [])
    return out


@ROOTS
def test_records_match_python_parse(spark, root):
    want = []
    for path, (header, recs) in python_records(root).items():
        for no, rec in enumerate(recs, start=1):
            named = dict(zip(header, rec))
            want.append((path, no, *[named.get(c, "") for c in RECORD_COLUMNS]))
    got = [tuple(r) for r in inbox.read_inbox_records(spark, root).collect()]
    assert sorted(got) == sorted(want)


@ROOTS
def test_quality_counts(spark, root):
    want = {}
    for path, (header, recs) in python_records(root).items():
        ids = [dict(zip(header, r)).get("sys_id", "") for r in recs]
        seen, repeated = set(), 0
        for i in ids:
            if i and i in seen:
                repeated += 1
            seen.add(i)
        want[path] = (len(recs), sum(1 for i in ids if i == ""), repeated,
                      sum(1 for r in recs if len(r) != len(header)))
    got = {r.path: (r.records, r.missing_id, r.repeated, r.wrong_width) for r in inbox.inbox_quality(spark, root).collect()}
    assert got == want


@ROOTS
def test_latest_batch(spark, root):
    recs = python_records(root)
    want = {}
    for path in recs:
        box = path.split("/")[1]
        if box not in want or path > want[box]:
            want[box] = path
    got = {r.inbox: (r.path, r.records) for r in inbox.read_latest_batch(spark, root).collect()}
    assert got == {b: (p, len(recs[p][1])) for b, p in want.items()}


@ROOTS
def test_status(spark, root):
    assert_same(inbox.inbox_status(spark, root), inbox.INBOX_STATUS_SQL, root)


@ROOTS
def test_envelopes(spark, root):
    recs = python_records(root)
    rows = inbox.record_envelopes(spark, root).collect()
    assert len(rows) == sum(len(r[1]) for r in recs.values())
    for r in rows:
        header, data = recs[r.path]
        rec = data[r.record_no - 1]
        env = json.loads(r.envelope)
        expected = {h: (rec[i] if i < len(rec) else "") for i, h in enumerate(header)}
        expected["api_response_created_on"] = "2025-06-30 12:00:00"
        assert env["sourcetype"] == "_json"
        assert env["fields"] == expected
        assert list(env["fields"]) == sorted(expected)


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_roundtrip_and_snapshot(spark, root):
    assert_same(inbox.delimited_roundtrip(spark, root), inbox.DELIMITED_ROUNDTRIP_SQL, root)
    assert_same(inbox.snapshot_inventory(spark, root), inbox.SNAPSHOT_INVENTORY_SQL, root)
