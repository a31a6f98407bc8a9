import datetime as dt
import random

import pytest

from opsflow.operators import timeseries as ts_ops


def _made_up_events(seed=3, n_hot=600, n_cold=120):
    """Made-up alert times: one hot node with most rows, gaps around hour boundaries, ties and repeats."""
    rng = random.Random(seed)
    base = dt.datetime(2025, 6, 1, 0, 0)
    rows, eid = [], 0
    t = base
    for _ in range(n_hot):
        t += dt.timedelta(seconds=rng.choice([30, 300, 600, 601, 3599, 3600, 3601, 5400]))
        eid += 1
        rows.append(("hot", t, eid))
        if rng.random() < 0.05:
            eid += 1
            rows.append(("hot", t, eid))  # same time, another event
    for node in ("a", "b"):
        t = base + dt.timedelta(minutes=7)
        for _ in range(n_cold // 2):
            t += dt.timedelta(seconds=rng.choice([59, 600, 7200, 86400]))
            eid += 1
            rows.append((node, t, eid))
    return rows


def _brute_sessions(rows, gap):
    out = {}
    by = {}
    for node, t, eid in rows:
        by.setdefault(node, []).append((t, eid))
    for node, items in by.items():
        items.sort()
        start, prev = None, None
        for t, eid in items:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out[(node, eid)] = start
            prev = t
    return out


def _brute_gaps(rows, seconds):
    by = {}
    for node, t, _ in rows:
        by.setdefault(node, set()).add(t)
    out = set()
    for node, times in by.items():
        times = sorted(times)
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > seconds:
                out.add((node, a, b, int((b - a).total_seconds())))
    return out


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_sessions_cross_slices_like_brute_force(spark, bucket):
    rows = _made_up_events()
    df = spark.createDataFrame(rows, "node string, ts timestamp, event_id long")
    got = {(r.node, r.event_id): r.session_start
           for r in ts_ops.gap_sessions(df, ["node"], "ts", 600, bucket_seconds=bucket).collect()}
    assert got == _brute_sessions(rows, 600)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_gaps_cross_slices_like_brute_force(spark, bucket):
    rows = _made_up_events(seed=5)
    df = spark.createDataFrame(rows, "node string, ts timestamp, event_id long")
    got = {(r.node, r.gap_start, r.gap_end, r.gap_seconds)
           for r in ts_ops.gaps_longer_than(df, ["node"], "ts", 3600, bucket_seconds=bucket).collect()}
    assert got == _brute_gaps(rows, 3600)


def test_hourly_outliers_count_empty_hours(spark):
    # Made-up counts: a node quiet for a day except one busy hour.
    base = dt.datetime(2025, 6, 1)
    rows = [("n", base + dt.timedelta(hours=5, seconds=i), i) for i in range(50)]
    rows += [("n", base + dt.timedelta(hours=h), 1000 + h) for h in range(0, 24, 6)]
    df = spark.createDataFrame(rows, "node string, ts timestamp, event_id long")
    out = ts_ops.hourly_outliers(df, "node", "ts", "event_id", "2025-06-01 00:00:00", "2025-06-02 00:00:00").collect()
    assert [(r.node, r.hour, r.events) for r in out] == [("n", base + dt.timedelta(hours=5), 50)]
    counts = [50] + [1] * 4 + [0] * 19
    mean = sum(counts) / 24
    assert abs(out[0].mean - mean) < 1e-9
