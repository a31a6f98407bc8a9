import os

import pyarrow.parquet as pq
import pytest

from table_checks import ODD, SF_SMALL, assert_same
from opsflow.jobs import events, streams
from opsflow.operators import merge
from opsflow.streaming import events as stream_ops

CASES = [
    (streams.dedup_events_stream, streams.DEDUP_EVENTS_STREAM_SQL),
    (streams.export_events_stream, streams.EXPORT_EVENTS_STREAM_SQL),
    (streams.latest_alerts_stream, streams.LATEST_ALERTS_STREAM_SQL),
    (streams.urgency_changes_stream, streams.URGENCY_CHANGES_STREAM_SQL),
    (streams.alert_counts_hourly_stream, events.ALERT_COUNTS_HOURLY_SQL),
]


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def _arrival_chunks(root, parts):
    """The event table split in arrival order into ``parts`` Arrow tables, to be placed one by one."""
    table = pq.read_table(f"{root}/alert_events.parquet")
    table = table.sort_by([("indexed_at", "ascending")])
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]


@pytest.mark.parametrize("root", [ODD], ids=["odd"])
def test_restart_neither_repeats_nor_loses(spark, scratch_dir, root):
    chunks = _arrival_chunks(root, 4)
    land = f"{scratch_dir}/landing"
    os.makedirs(land)
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, f"{land}/alert_events-{i}.parquet")
    schema_src = f"{land}/alert_events-0.parquet"
    schema = spark.read.parquet(schema_src).schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(land)

    stream_ops.dedup_events(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    stream_ops.latest_alerts(stream(), spark.read.parquet(f"{root}/tickets.parquet"), f"{scratch_dir}/state",
                             f"{scratch_dir}/ckpt2")
    stream_ops.hourly_counts(stream(), f"{scratch_dir}/counts", f"{scratch_dir}/ckpt3")
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, f"{land}/alert_events-{i}.parquet")
    stream_ops.dedup_events(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    stream_ops.latest_alerts(stream(), spark.read.parquet(f"{root}/tickets.parquet"), f"{scratch_dir}/state",
                             f"{scratch_dir}/ckpt2")
    stream_ops.hourly_counts(stream(), f"{scratch_dir}/counts", f"{scratch_dir}/ckpt3")
    assert_same(merge.read_table(spark, f"{scratch_dir}/counts").select("index_name", "window_start", "window_end",
                                                                        "events"),
                events.ALERT_COUNTS_HOURLY_SQL, root)
    assert_same(spark.read.parquet(f"{scratch_dir}/out"), streams.DEDUP_EVENTS_STREAM_SQL, root)
    assert_same(merge.read_table(spark, f"{scratch_dir}/state").select("node_identifier", "event_id", "ts", "dv_number"),
                streams.LATEST_ALERTS_STREAM_SQL, root)


def test_late_alerts_take_back_changes(spark, scratch_dir):
    """One arriving piece of the events at a time, each piece after a restart."""
    land = f"{scratch_dir}/landing"
    os.makedirs(land)
    for i, chunk in enumerate(_arrival_chunks(ODD, 5)):
        pq.write_table(chunk, f"{land}/alert_events-{i}.parquet")
        stream = spark.readStream.schema(spark.read.parquet(land).schema).parquet(land)
        stream_ops.urgency_changes(stream, f"{scratch_dir}/out", f"{scratch_dir}/progress")
    assert_same(stream_ops.read_urgency_changes(spark, f"{scratch_dir}/out"), streams.URGENCY_CHANGES_STREAM_SQL, ODD)
