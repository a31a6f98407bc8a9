"""Incident jobs against SQL over the same tables, and joins by time against plain loops on made-up rows."""

import datetime as dt
import random

import pytest

from opsflow.jobs import incidents
from opsflow.operators.intervals import chained_spans, latest_before
from opsflow.plans import incidents as plan
from table_checks import ODD, SF_MEDIUM, SF_SMALL, assert_same

CASES = [
    (incidents.ticket_triggers, incidents.TICKET_TRIGGERS_SQL),
    (incidents.plan_ticket_actions, incidents.PLAN_TICKET_ACTIONS_SQL),
    (incidents.correlate_incidents, incidents.CORRELATE_INCIDENTS_SQL),
    (incidents.application_availability, incidents.APPLICATION_AVAILABILITY_SQL),
]
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("root", [SF_SMALL, ODD, SF_MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("seconds", [60, 3600, 10**7])
def test_latest_event_before(spark, seconds):
    chance = random.Random(seconds)
    events = [(chance.choice(["a", "a", "b", "c", None]), chance.choice([None, *range(40)]), i) for i in range(150)]
    moments = [(chance.choice(["a", "b", "d", None]), chance.choice([None, *range(-5, 60)]), f"m{i}") for i in range(120)] * 2
    found = latest_before(
        spark.createDataFrame([(k, at(m), n) for k, m, n in moments], "key string, made timestamp, name string"),
        spark.createDataFrame([(k, at(m), n) for k, m, n in events * 2], "key string, ts timestamp, id long"),
        ["key"], "made", "ts", ["id"], seconds).collect()

    def latest(key, minutes):
        before = [(m, n) for k, m, n in events if key is not None and k == key and None not in (m, minutes) and m <= minutes]
        return max(before, default=(None, None))

    expected = [(k, m, n, *latest(k, m)) for k, m, n in moments]
    minutes = {at(m).timestamp(): m for m in range(-5, 60)}
    plain = [(r.key, minutes[r.made.timestamp()] if r.made else None, r.name, minutes[r.ts.timestamp()] if r.ts else None, r.id) for r in found]
    assert sorted(plain, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("touching", [False, True])
@pytest.mark.parametrize("seconds", [60, 600, 10**7])
def test_chains_of_spans(spark, seconds, touching):
    chance = random.Random(seconds)
    spans = [(chance.choice("ab"), start := chance.randrange(400), start + chance.choice([1, 2, 3, 60])) for _ in range(90)]
    found = chained_spans(spark.createDataFrame([(k, at(s), at(e)) for k, s, e in spans], "key string, lo timestamp, hi timestamp"),
                          ["key"], "lo", "hi", touching, seconds).collect()
    expected = []
    for key in "ab":
        first = end = None
        for _, low, high in sorted(s for s in spans if s[0] == key):
            if end is None or low > end or (low == end and not touching):
                first, end = low, high
            end = max(end, high)
            expected.append((key, low, high, first))
    minutes = {at(m).timestamp(): m for m in range(500)}
    assert sorted((r.key, *(minutes[r[c].timestamp()] for c in ("lo", "hi", "chain_start"))) for r in found) == sorted(expected)


def test_only_episodes_of_several_chains_reach_the_graph(spark, monkeypatch):
    join_up, linked = plan.connected_components, []

    def noted(edges, src, dst):
        linked.append(edges.count())
        return join_up(edges, src, dst)

    monkeypatch.setattr(plan, "connected_components", noted)
    episodes = spark.createDataFrame(
        [("a", at(0), at(20), 1), ("b", at(10), at(30), 2), ("c", at(25), at(40), 4), ("c", at(90), at(99), 8), ("d", at(0), at(99), 16)],
        "node string, episode_start timestamp, episode_end timestamp, events long")
    apps = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y")], "node string, application_id string")
    found = {(r.node, r.episode_start.timestamp()): (r.lead_node, r.nodes, r.events) for r in plan.correlate_incidents(episodes, apps).collect()}
    one = ("a", 3, 7)
    assert found == {("a", at(0).timestamp()): one, ("b", at(10).timestamp()): one, ("c", at(25).timestamp()): one,
                     ("c", at(90).timestamp()): ("c", 1, 8), ("d", at(0).timestamp()): ("d", 1, 16)}
    assert linked == [1]
