import datetime as dt
import glob
import os

import pytest

from table_checks import SF_SMALL, sql_rows


def test_every_row_gets_a_ledger_entry(spark, scratch_dir):
    from opsflow.sinks.delivery import deliver, write_ledger

    class FlakyTransport:
        """Made-up receiver for the test: accepts, rejects, times out or breaks by record number."""

        def post(self, body, timeout, key=None, token=None):
            n = int(key)
            if n % 4 == 0:
                return 200
            if n % 4 == 1:
                return 503
            if n % 4 == 2:
                raise TimeoutError("no reply")
            raise ConnectionError("refused")

    rows = spark.createDataFrame([(i, f'{{"n": {i}}}') for i in range(40)], "record_no int, payload string")
    ledger = write_ledger(deliver(rows, "payload", "record_no", FlakyTransport()), scratch_dir + "/ledger")
    got = {r.record_no: (r.status, r.ok, r.error is not None) for r in ledger.collect()}
    assert len(got) == 40
    for n, (status, ok, has_error) in got.items():
        assert ok == (n % 4 == 0)
        assert status == {0: 200, 1: 503}.get(n % 4)
        assert has_error == (n % 4 in (2, 3))


def test_no_token_sends_nothing(spark):
    from opsflow.sinks.delivery import deliver

    class Counting:
        def post(self, body, timeout, key=None, token=None):
            raise AssertionError("must not be called")

    rows = spark.createDataFrame([(1, "{}")], "k int, payload string")
    out = deliver(rows, "payload", "k", Counting(), token=lambda: None).collect()
    assert out[0].status is None and not out[0].ok


def test_export_files_have_sorted_attribute_columns_and_are_never_overwritten(spark, scratch_dir):
    from opsflow.plans.exports import export_indexes
    from opsflow.sources.tables import read_table

    events = read_table(spark, SF_SMALL, "alert_events")
    as_of = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)
    export_indexes(events, ["app_logs"], as_of, scratch_dir, days=15)
    target = os.path.join(scratch_dir, "app_logs_20250630_120000")
    header = open(sorted(glob.glob(target + "/part-*.csv"))[0], encoding="utf-8").readline().strip().split(",")
    keys = [r[0] for r in sql_rows(SF_SMALL, """
        SELECT DISTINCT unnest(map_keys(attrs)) AS k FROM alert_events WHERE index_name = 'app_logs'
        AND ts >= TIMESTAMPTZ '2025-06-15 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-30 12:00:00+00' ORDER BY k""")]
    assert header == ["index_name", "event_id", "ts", "host", "source", "sourcetype"] + keys
    with pytest.raises(Exception):
        export_indexes(events, ["app_logs"], as_of, scratch_dir, days=15)
