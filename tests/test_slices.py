"""Even key ranges: how many rows each holds, for keys with gaps, repeats and no spread at all."""

import os

import pytest

from opsflow.jobs import events
from opsflow.operators.slices import copy_in_slices, even_cuts
from opsflow.sources.jdbc import read_in_even_slices, write_jdbc_table
from opsflow.sources.tables import read_table
from table_checks import ODD, SF_SMALL


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_event_slices_are_even(spark, root):
    stored = [r[0] for r in read_table(spark, root, "alert_events").select("event_id").collect()]
    slices = sorted(events.copy_in_even_slices(spark, root).collect())
    assert [s.slice_no for s in slices] == list(range(1, min(64, len(set(stored))) + 1))
    assert all(a.last_id < b.first_id for a, b in zip(slices, slices[1:], strict=False))
    assert [s.rows for s in slices] == [sum(s.first_id <= e <= s.last_id for e in stored) for s in slices]
    assert sum(s.rows for s in slices) == len(stored)
    assert max(s.rows for s in slices) <= 1.25 * len(stored) / len(slices) + max(map(stored.count, set(stored[:50])))


@pytest.mark.parametrize("ids", [[7] * 500 + list(range(30)), [5] * 900 + [10**k for k in range(9)], [3] * 50, list(range(0, 90_000, 90))])
def test_hot_and_few_keys(spark, tmp_path, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    copy_in_slices(rows, "id", 10, str(tmp_path / "out"))
    copied = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.id for r in copied) == sorted(ids)
    found = {}
    for r in copied:
        found.setdefault(r.slice_no, []).append(r.id)
    assert len(found) == min(10, len(set(ids)))
    assert max(map(len, found.values())) <= 1.25 * len(ids) / len(found) + max(map(ids.count, set(ids)))


def test_database_table_in_even_slices(spark):
    url, driver = f"jdbc:derby:memory:slices{os.getpid()};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(i * i,) for i in range(200)] + [(None,)], "ID int")
    write_jdbc_table(rows, url, "squares", driver)
    for n in (1, 4):
        read = read_in_even_slices(spark, url, "squares", '"ID"', even_cuts(rows, "ID", n), driver)
        assert read.rdd.getNumPartitions() == n
        assert sorted(r[0] or -1 for r in read.collect()) == sorted(r[0] or -1 for r in rows.collect())
