"""Repeated runs, first runs and inputs beyond common limits."""

import datetime as dt
import shutil
from table_checks import SF_SMALL

from opsflow.plans.compliance import run_collection
from opsflow.sources.events import attr_keys, widen_attrs
from opsflow.streaming.events import table_stream

RUN = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)


def test_events_with_many_keys_and_keys_named_like_columns(spark):
    events = spark.createDataFrame([("own", {f"key{i}": str(i) for i in range(1500)} | {"Host": "other"})], "host string, attrs map<string,string>")
    keys = attr_keys(events, "attrs")
    row = widen_attrs(events, "attrs", keys).first()
    assert len(keys) == 1501 and row["host"] == "own" and row["attr_Host"] == "other" and row["key1499"] == "1499"


def test_a_rerun_without_lines_replaces_the_day(spark, scratch_dir):
    output = spark.read.parquet(f"{SF_SMALL}/automation_output.parquet")
    day = dt.date(2025, 6, 30)
    run_collection(output, day, f"{scratch_dir}/current", f"{scratch_dir}/history")
    assert spark.read.parquet(f"{scratch_dir}/history").count() > 0
    run_collection(output.where("false"), day, f"{scratch_dir}/current", f"{scratch_dir}/history")
    assert spark.read.parquet(f"{scratch_dir}/history").count() == 0


def test_tables_stored_as_folders_are_streamed(spark, scratch_dir):
    events = spark.read.parquet(f"{SF_SMALL}/alert_events.parquet")
    events.repartition(3).write.parquet(f"{scratch_dir}/folder/alert_events.parquet")
    shutil.copytree(SF_SMALL, f"{scratch_dir}/file", ignore=lambda folder, names: [n for n in names if n != "alert_events.parquet"])
    for kind in ("folder", "file"):
        stream = table_stream(spark, f"{scratch_dir}/{kind}", "alert_events", max_files=1)
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/{kind}-progress").trigger(
            availableNow=True).start(f"{scratch_dir}/{kind}-out").awaitTermination()
        assert spark.read.parquet(f"{scratch_dir}/{kind}-out").count() == events.count()
