import pytest

from table_checks import ODD, SF_MEDIUM, SF_SMALL, assert_same, sql_rows
from opsflow.jobs import alerts, events

CASES = [
    (alerts.alert_identities, alerts.ALERT_IDENTITIES_SQL),
    (alerts.newest_alerts, alerts.NEWEST_ALERTS_SQL),
    (alerts.latest_alert_per_identity, alerts.LATEST_ALERT_PER_IDENTITY_SQL),
    (alerts.lookup_tickets, alerts.LOOKUP_TICKETS_SQL),
    (alerts.ticket_times, alerts.TICKET_TIMES_SQL),
    (alerts.ticket_coverage, alerts.TICKET_COVERAGE_SQL),
    (alerts.alert_ci_match, alerts.ALERT_CI_MATCH_SQL),
    (alerts.group_alert_load, alerts.GROUP_ALERT_LOAD_SQL),
    (alerts.alerts_by_rank, alerts.ALERTS_BY_RANK_SQL),
    (alerts.enrich_alerts, alerts.ENRICH_ALERTS_SQL),
    (alerts.ticket_backlog, alerts.TICKET_BACKLOG_SQL),
    (events.scan_index, events.SCAN_INDEX_SQL),
    (events.union_indexes, events.UNION_INDEXES_SQL),
    (events.recent_events, events.RECENT_EVENTS_SQL),
    (events.events_in_range, events.EVENTS_IN_RANGE_SQL),
    (events.widen_event_attrs, events.WIDEN_EVENT_ATTRS_SQL),
    (events.late_events, events.LATE_EVENTS_SQL),
    (events.duplicate_events, events.DUPLICATE_EVENTS_SQL),
    (events.attr_key_profile, events.ATTR_KEY_PROFILE_SQL),
    (events.noisy_nodes_topk, events.NOISY_NODES_TOPK_SQL),
    (events.alert_rate_sliding, events.ALERT_RATE_SLIDING_SQL),
    (events.alert_episodes, events.ALERT_EPISODES_SQL),
    (events.alert_anomalies, events.ALERT_ANOMALIES_SQL),
    (events.missing_heartbeats, events.MISSING_HEARTBEATS_SQL),
    (events.alert_counts_hourly, events.ALERT_COUNTS_HOURLY_SQL),
]


@pytest.mark.parametrize("root", [SF_SMALL, ODD, SF_MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("root", [ODD, SF_MEDIUM], ids=["odd", "sf0.01"])
def test_distinct_hosts_within_five_percent(spark, root):
    got = {r.day: r.approx_hosts for r in events.distinct_nodes_approx(spark, root).collect()}
    exact = dict(sql_rows(root, """
        SELECT CAST(ts AS DATE), count(DISTINCT lower(regexp_replace(split_part(host, '.', 1), '^\\s+|\\s+$', '', 'g')))
        FROM alert_events WHERE host IS NOT NULL GROUP BY 1"""))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("root", [ODD, SF_MEDIUM], ids=["odd", "sf0.01"])
def test_delay_quantiles_within_rank_error(spark, root):
    got = {r.index_name: r for r in events.ingest_delay_quantiles(spark, root).collect()}
    for index, p50, p95, p99 in [(r.index_name, r.p50, r.p95, r.p99) for r in got.values()]:
        delays = sorted(x[0] for x in sql_rows(root, f"""
            SELECT DISTINCT event_id, (epoch_us(indexed_at) - epoch_us(ts)) / 1e6 FROM alert_events
            WHERE index_name = '{index}'""") for x in [x[1:]])
        n = len(delays)
        for q, v in [(0.5, p50), (0.95, p95), (0.99, p99)]:
            lo = delays[max(0, int((q - 0.01) * n) - 1)]
            hi = delays[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi
