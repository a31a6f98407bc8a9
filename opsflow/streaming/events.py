"""Structured Streaming jobs over arriving events and export files.

Every job takes a streaming DataFrame (or a folder to stream from), an
output location and a checkpoint location.  Progress lives in the
checkpoint, so a stopped job restarted on the same checkpoint resumes after
the last committed micro-batch: file sinks commit exactly once, and the
``foreachBatch`` sinks merge idempotently by key, so a replayed batch
changes nothing.  State is bounded by event-time watermarks.

``run_available`` drives a query over everything that has arrived
(``availableNow``) and waits for it, which is how batch-scheduled runs of
a stream are written.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsflow.operators import merge
from opsflow.operators.alerts import current_tickets, labelled_alerts
from opsflow.operators.relational import first_per_key
from opsflow.sinks.objects import is_folder, move_files
from opsflow.sources.delimited import delimited_records
from opsflow.sources.inbox import FILE_SCHEMA, INBOX_FILES, read_objects, stored_objects
from opsflow.sources.tables import table_path

LATENESS = "2 days"
# Files that a batch takes of a backlog, so that it fits the cluster.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, root: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of one table, at most ``max_files`` in a batch.

    A table stored as a folder is streamed from that folder; one stored as single files from ``root``, where more
    files named ``<name>*.parquet`` may arrive.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", str(max_files))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None,
                  state_partitions: int | None = None) -> None:
    """Process everything available now, then stop.

    ``state_partitions`` sets how many partitions a new stateful query keeps
    its state in (fixed in the checkpoint at the first start; by default the
    cluster's parallelism rather than a constant).
    """
    previous = None
    if spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        wanted = state_partitions or spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_batch(path: str, rows: DataFrame, keys, order=None) -> None:
    """Merge one micro-batch's rows into a keyed table, computing the rows once (the merge reads them twice)."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge.merge_into(rows.sparkSession, path, rows, keys, order)
    finally:
        rows.unpersist()


def dedup_events(events: DataFrame, out: str, checkpoint: str, lateness: str = LATENESS,
                 state_partitions: int | None = None) -> None:
    """Emit each event id once; dedup state is kept for ``lateness`` of event time."""
    unique = events.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    run_available(unique.select("event_id", "ts", "indexed_at", "index_name", "host").writeStream
                  .format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                  .outputMode("append"), events.sparkSession, state_partitions)


def export_index(events: DataFrame, index: str, out: str, checkpoint: str) -> None:
    """Append newly arrived rows of one index to day-partitioned files, exactly once across restarts."""
    rows = events.where(F.col("index_name") == F.lit(index)).select(
        "event_id", "ts", "indexed_at", "host", "attrs", F.to_date("ts").alias("day"))
    run_available(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                  .partitionBy("day").outputMode("append"))


def latest_alerts(events: DataFrame, tickets: DataFrame, state_path: str, checkpoint: str,
                  lateness: str = "3 days", state_partitions: int | None = None) -> None:
    """Maintain the newest alert per identity with its ticket number in a keyed state table.

    Repeated deliveries are dropped with watermark-bounded state; each
    micro-batch is reduced to its newest alert per identity, joined to the
    static ticket lookup, and merged so that an older alert never replaces
    a newer one (so late and replayed batches are harmless).
    """
    alerts = labelled_alerts(events).where(F.col("node_identifier").isNotNull()).select(
        "event_id", "ts", "node_identifier")
    alerts = alerts.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    lookup = current_tickets(tickets).select(F.col("node_identifier").alias("_key"), "dv_number")
    order = [F.col("ts").desc(), F.col("event_id").desc()]

    def upsert(batch: DataFrame, _epoch: int) -> None:
        newest = first_per_key(batch, ["node_identifier"], order)
        with_ticket = newest.join(lookup, newest["node_identifier"] == lookup["_key"], "left").drop("_key")
        merge_batch(state_path, with_ticket, ["node_identifier"], order)

    run_available(alerts.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint),
                  events.sparkSession, state_partitions)


def hourly_counts(events: DataFrame, state_path: str, checkpoint: str, lateness: str = LATENESS,
                  state_partitions: int | None = None) -> None:
    """Distinct events per index and event-time hour, updated as events (up to ``lateness`` late) arrive.

    Counts are emitted in update mode and merged by (index, hour), so the
    table always holds each window's latest total.
    """
    unique = events.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    counts = unique.groupBy("index_name", F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.select("index_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "events")

    def upsert(batch: DataFrame, _epoch: int) -> None:
        merge_batch(state_path, batch, ["index_name", "window_start"])

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint),
                  events.sparkSession, state_partitions)


def consume_inbox(spark: SparkSession, inbox_root: str, out: str, checkpoint: str, archive_dir: str | None = None) -> None:
    """Count the records of each export file as it arrives, exactly once; then move consumed files to ``archive_dir``.

    The table at ``out`` lists the files that are done. Those still in an inbox are moved after each run, so a run
    that stopped before this step is made up for by the next.
    """
    files = stored_objects(spark.readStream.format("binaryFile").schema(FILE_SCHEMA).load(f"{inbox_root.rstrip('/')}/{INBOX_FILES}"))

    def write(batch: DataFrame, _epoch: int) -> None:
        per_file = delimited_records(batch, "content", keep=("path",)).groupBy("path").agg(
            F.count(F.lit(1)).alias("records"))
        result = batch.select("path").distinct().join(per_file, "path", "left").select(
            "path",
            F.regexp_extract(F.col("path"), r"^exports/([^/]+)/", 1).alias("inbox"),
            F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"),
        )
        merge_batch(out, result, ["path"])

    run_available(files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    write(read_objects(spark, inbox_root).where("content = ''"), 0)  # the stream leaves out files without content
    if archive_dir:
        left = read_objects(spark, inbox_root).join(merge.read_table(spark, out).select("path"), "path", "left_semi")
        move_files(left.select(F.col("location").alias("source"), F.concat(F.lit(archive_dir + "/"), "path").alias("target")))


# What is kept of each identity's alerts: its recent ones in order, and whether older ones were let go.
_ALERTS_KEPT = "times array<long>, ids array<long>, urgencies array<string>, let_go boolean"
_URGENCIES = "node_identifier string, event_id long, micros long, previous_urgency string, urgency string, changed boolean"


def _compare_urgencies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put new alerts in their place among the identity's recent ones; compare each, and the one that follows it, anew."""
    times, ids, urgencies, let_go = state.get if state.exists else ([], [], [], False)
    alerts = list(zip(times, ids, urgencies, strict=True))
    known = {event for _, event, _ in alerts}
    oldest = alerts[0][:2] if let_go else (float("-inf"), 0)
    touched = set()
    for batch in batches:
        for alert in zip(batch["micros"].tolist(), batch["event_id"].tolist(), batch["urgency"].tolist(), strict=True):
            if alert[1] not in known and alert[:2] > oldest:
                known.add(alert[1])
                touched.add(alert[1])
                alerts.append(alert)
    alerts.sort(key=lambda a: a[:2])
    found = []
    for before, alert in zip([None, *alerts], alerts, strict=False):
        if alert[1] in touched or (before and before[1] in touched):
            found.append((*key, alert[1], alert[0], before and before[2], alert[2], bool(before) and before[2] != alert[2]))
    first = max(bisect.bisect_left([a[0] for a in alerts], state.getCurrentWatermarkMs() * 1000) - 1, 0)
    times, ids, urgencies = (list(part) for part in zip(*alerts[first:], strict=True)) if alerts else ([], [], [])
    state.update((times, ids, urgencies, bool(let_go or first)))
    yield pd.DataFrame(found, columns=["node_identifier", "event_id", "micros", "previous_urgency", "urgency", "changed"])


def urgency_changes(events: DataFrame, out: str, checkpoint: str, lateness: str = "3 days", state_partitions: int | None = None) -> None:
    """Report every alert whose urgency differs from that of its identity's alert just before it.

    The state holds each identity's alerts of the last ``lateness`` of event time and the one before them. A late
    alert is put in its place there, and the alert after it is compared again. Each micro-batch writes only what it
    compared, to a folder of its own, which a repeated batch replaces; ``read_urgency_changes`` takes the latest word
    on each alert.
    """
    alerts = labelled_alerts(events).where(F.col("node_identifier").isNotNull()).withWatermark("ts", lateness).select(
        "node_identifier", "event_id", "ts", F.unix_micros("ts").alias("micros"), "urgency")
    compared = alerts.groupBy("node_identifier").applyInPandasWithState(
        _compare_urgencies, _URGENCIES, _ALERTS_KEPT, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={epoch}")

    run_available(compared.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint),
                  events.sparkSession, state_partitions)


def read_urgency_changes(spark: SparkSession, out: str) -> DataFrame:
    """The changes of urgency that hold after all batches so far."""
    latest = first_per_key(spark.read.parquet(out), ["event_id"], [F.col("batch").desc()])
    return latest.where("changed").select("node_identifier", "event_id", F.timestamp_micros("micros").alias("ts"), "previous_urgency", "urgency")
