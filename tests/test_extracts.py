import datetime as dt

import pytest

from table_checks import ODD, SF_SMALL, assert_same, sql_rows
from opsflow.functions.times import replay_start
from opsflow.jobs import extracts

CASES = [
    (extracts.changed_items, extracts.CHANGED_ITEMS_SQL),
    (extracts.replay_extract_window, extracts.REPLAY_EXTRACT_WINDOW_SQL),
    (extracts.backfill_months, extracts.BACKFILL_MONTHS_SQL),
    (extracts.extract_batch_rows, extracts.EXTRACT_BATCH_ROWS_SQL),
    (extracts.run_extracts, extracts.RUN_EXTRACTS_SQL),
    (extracts.restart_extracts, extracts.RESTART_EXTRACTS_SQL),
    (extracts.merge_item_changes, extracts.MERGE_ITEM_CHANGES_SQL),
    (extracts.merge_ticket_state, extracts.MERGE_TICKET_STATE_SQL),
    (extracts.export_indexes, extracts.EXPORT_INDEXES_SQL),
]


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_run_log_chains_windows(spark, root):
    rows = extracts.extract_run_log(spark, root).collect()
    assert len(rows) == 6
    by = {(r.source_key, r.run_at.replace(tzinfo=None)): r for r in rows}
    first = dt.datetime(2025, 6, 30, 0, 0)
    second = dt.datetime(2025, 6, 30, 12, 0)
    for key, start in [("itsm|config_items", "2025-06-23"), ("itsm|ci_relations", "2025-06-29")]:
        assert by[(key, first)].data_from.replace(tzinfo=None) == dt.datetime.fromisoformat(start)
        assert by[(key, second)].data_from.replace(tzinfo=None) == first
        table = key.split("|")[1]
        for run_from, run_to in [(start + " 00:00:00", "2025-06-30 00:00:00"), ("2025-06-30 00:00:00", "2025-06-30 12:00:00")]:
            n = sql_rows(root, f"""SELECT count(*) FROM {table} WHERE
                (created_at >= TIMESTAMPTZ '{run_from}+00' AND created_at < TIMESTAMPTZ '{run_to}+00')
                OR (updated_at >= TIMESTAMPTZ '{run_from}+00' AND updated_at < TIMESTAMPTZ '{run_to}+00')""")[0][0]
            run = by[(key, dt.datetime.fromisoformat(run_to))]
            assert run.row_count == n and run.status == "succeeded" and "SELECT" in run.query
    full = [r for r in rows if r.source_key == "itsm|offerings"]
    assert all(r.data_from is None for r in full)


def test_replay_start_rules():
    utc = dt.timezone.utc
    monday = dt.datetime(2025, 6, 30, 12, tzinfo=utc)
    assert replay_start(monday, dt.datetime(2025, 6, 29, tzinfo=utc)) == dt.datetime(2025, 6, 23, tzinfo=utc)
    assert replay_start(monday, dt.datetime(2025, 6, 10, tzinfo=utc)) == dt.datetime(2025, 6, 10, tzinfo=utc)
    tuesday = dt.datetime(2025, 7, 1, 12, tzinfo=utc)
    assert replay_start(tuesday, dt.datetime(2025, 6, 29, tzinfo=utc)) == dt.datetime(2025, 6, 29, tzinfo=utc)


def test_keep_duplicates_gives_one_row_per_matching_column(spark):
    rows = extracts.changed_items(spark, SF_SMALL, keep_duplicates=True).collect()
    both = sql_rows(SF_SMALL, """SELECT count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-06-30 12:00:00+00') + count(*) FILTER (WHERE updated_at >= TIMESTAMPTZ
        '2025-06-23 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-30 12:00:00+00') FROM config_items""")[0][0]
    assert len(rows) == both
