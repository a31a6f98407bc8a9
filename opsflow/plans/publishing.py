"""Publishing: inbox records and incidents sent to receivers, with a delivery ledger.

``publish_records`` takes the newest file of an inbox, wraps every record
as a JSON event, posts them from the executors, writes the ledger once
and then moves the file to the inbox's processed folder.  ``retry_failed``
resends only ledger rows that were not accepted and replaces the ledger
with the merged one.  ``create_incidents`` posts one payload per enriched
alert without a ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.envelope import event_envelope, row_payload
from opsflow.functions.times import as_datetime
from opsflow.session import materialize
from opsflow.sinks.delivery import EVENT_SUCCESS, INCIDENT_SUCCESS, deliver, write_ledger
from opsflow.sinks.objects import move_files
from opsflow.sources.delimited import delimited_records
from opsflow.sources.inbox import processed_path, read_objects

LEDGER_COLUMNS = ["record_no", "record_id", "payload", "status", "ok"]


def newest_file(files: DataFrame, inbox: str) -> DataFrame:
    """The inbox's data file with the greatest path, even an empty one (one row, or none)."""
    data = files.where(F.col("path").startswith(f"exports/{inbox}/inbox/") & ~F.col("path").endswith("/"))
    return data.where(F.col("path") == data.agg(F.max("path")).first()[0])


def record_payloads(file_rows: DataFrame, as_of) -> DataFrame:
    """One row per record: number, id (its ``sys_id``) and envelope payload."""
    send_time = F.lit(f"{as_datetime(as_of):%Y-%m-%d %H:%M:%S}")
    records = delimited_records(file_rows, "content", keep=("path",))
    values = F.transform(F.sequence(F.lit(1), F.size("header")),
                         lambda i: F.coalesce(F.try_element_at(F.col("fields"), i), F.lit("")))
    pos = F.array_position(F.col("header"), F.lit("sys_id"))
    return records.select(
        "record_no",
        F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).alias("record_id"),
        event_envelope(F.col("header"), values, send_time).alias("payload"),
    )


def publish_records(spark: SparkSession, inbox_root: str, inbox: str, transport, as_of, ledger_path: str,
                    timeout: float = 2.5, partitions: int | None = None) -> DataFrame:
    """Send every record of the inbox's newest file; return the ledger (one row per record).

    A file is parsed by one task, so its records are spread round-robin over
    ``partitions`` tasks (default: the cluster's parallelism) before posting.
    """
    chosen = newest_file(read_objects(spark, inbox_root), inbox)
    payloads = record_payloads(chosen, as_of).repartition(partitions or spark.sparkContext.defaultParallelism)
    sent = deliver(payloads, "payload", "record_no", transport, timeout=timeout, success=EVENT_SUCCESS)
    ledger = write_ledger(sent.select(*LEDGER_COLUMNS, "error"), ledger_path)
    move_files(chosen.select(F.col("location").alias("source"), processed_path(F.col("location")).alias("target")))
    return ledger.select(*LEDGER_COLUMNS)


def retry_failed(spark: SparkSession, ledger_path: str, transport, merged_path: str | None = None,
                 timeout: float = 2.5, success=EVENT_SUCCESS) -> DataFrame:
    """Resend ledger rows that were not accepted; write the merged ledger with attempts and last status.

    The merged ledger can be retried again. Without ``merged_path`` it replaces the stored one (it is
    written once to the shared folder first, so nothing is re-sent).
    """
    ledger = spark.read.parquet(ledger_path)
    if "attempts" not in ledger.columns:
        ledger = ledger.withColumns({"attempts": F.lit(1), "last_status": F.col("status")})
    resent = deliver(ledger.where(~F.col("ok")).select("record_no", "record_id", "payload"), "payload", "record_no", transport,
                     timeout=timeout, success=success)
    retried = resent.select("record_no", F.col("status").alias("retry_status"), F.col("ok").alias("retry_ok"))
    sent_again = F.col("retry_ok").isNotNull()
    merged = ledger.join(retried, "record_no", "left").select(
        "record_no",
        "record_id",
        (F.col("attempts") + sent_again.cast("int")).alias("attempts"),
        F.when(sent_again, F.col("retry_status")).otherwise(F.col("last_status")).alias("last_status"),
        F.coalesce(F.col("retry_ok"), F.col("ok")).alias("ok"),
        "payload",
    )
    if merged_path is None:
        return write_ledger(materialize(merged, "ledger-merge"), ledger_path, mode="overwrite")
    return write_ledger(merged, merged_path)


def create_incidents(enriched: DataFrame, transport, ledger_path: str, token=None, timeout: float = 2.5) -> DataFrame:
    """Post one incident per enriched alert without a ticket; ``token`` gives nothing -> nothing is sent."""
    columns = enriched.columns
    untracked = enriched.where(F.col("dv_sys_id").isNull()).select(
        "node_identifier", row_payload(columns).alias("payload"))
    sent = deliver(untracked, "payload", "node_identifier", transport, timeout=timeout, success=INCIDENT_SUCCESS,
                   token=token if token is not None else (lambda: None))
    return write_ledger(sent.select("node_identifier", "payload", "status", "ok", "error"), ledger_path).select(
        "node_identifier", "payload", "status", "ok")
