"""Inbox and file jobs over ``inbox_files`` and ``config_items``: records, quality, batches, round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.envelope import event_envelope
from opsflow.functions.times import RUN_TIME_TEXT
from opsflow.plans import item_exports
from opsflow.sinks.files import snapshot_table, write_delimited
from opsflow.session import run_dir
from opsflow.sources.delimited import delimited_records, read_delimited
from opsflow.sources.inbox import RECORD_COLUMNS, data_files, inbox_records, inbox_status as status_of, latest_files
from opsflow.sources.tables import Tables

CHECKED_INBOXES = ["cmdb_ci", "cmdb_rel", "cmdb_app", "cmdb_old", "cmdb_new"]


def read_inbox_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every inbox data file, as text columns named by the header."""
    return inbox_records(Tables(spark, root).inbox_files).select("path", "record_no", *RECORD_COLUMNS)


def inbox_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per data file: records, records without an id, repeated ids, and records of the wrong width.

    The parsed records are written once, partitioned by outcome: records
    without an id under ``table=quarantine`` (with path and record number),
    the others under ``table=clean``; the counts are then read from that
    written table.
    """
    files = data_files(Tables(spark, root).inbox_files)
    records = inbox_records(files).withColumn(
        "wrong_width", F.size("fields") != F.size("header")).drop("header", "fields")
    out = run_dir(spark, "inbox_quality")
    table = F.when(F.col("sys_id") == F.lit(""), F.lit("quarantine")).otherwise(F.lit("clean"))
    sorted_out = records.select("path", "record_no", *RECORD_COLUMNS, "wrong_width", table.alias("table"))
    sorted_out.write.partitionBy("table").parquet(out)
    written = spark.read.schema(sorted_out.schema).parquet(out)
    id_ = F.when(F.col("sys_id") != F.lit(""), F.col("sys_id"))
    per_file = written.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("table") == F.lit("quarantine"), F.lit(1))).alias("missing_id"),
        (F.count(id_) - F.count_distinct(id_)).alias("repeated"),
        F.count(F.when(F.col("wrong_width"), F.lit(1))).alias("wrong_width"),
    )
    zero = F.lit(0).cast("long")
    return files.select("path").join(per_file, "path", "left").select(
        "path", *[F.coalesce(F.col(c), zero).alias(c) for c in ("records", "missing_id", "repeated", "wrong_width")])


def read_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per inbox, its last data file in name order and that file's record count."""
    files = Tables(spark, root).inbox_files
    latest = latest_files(files)
    chosen = files.join(latest.select("path"), "path", "left_semi")
    counts = delimited_records(chosen, "content").groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    return latest.join(counts, "path", "left").select(
        "inbox", "path", F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"))


def inbox_status(spark: SparkSession, root: str) -> DataFrame:
    """Each checked inbox as ready, empty, backlog or missing by its number of data files."""
    return status_of(Tables(spark, root).inbox_files, CHECKED_INBOXES)


INBOX_STATUS_SQL = """
WITH checked AS (SELECT unnest(['cmdb_ci', 'cmdb_rel', 'cmdb_app', 'cmdb_old', 'cmdb_new']) AS inbox),
o AS (SELECT c.inbox, count(f.path) AS objects, count(f.path) FILTER (WHERE NOT ends_with(f.path, '/')) AS files
      FROM checked c LEFT JOIN inbox_files f ON starts_with(f.path, 'exports/' || c.inbox || '/inbox/')
      GROUP BY c.inbox)
SELECT inbox, files, CASE WHEN objects = 0 THEN 'missing' WHEN files = 0 THEN 'empty' WHEN files = 1 THEN 'ready'
                          ELSE 'backlog' END AS status FROM o
"""


def record_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each inbox record wrapped as a JSON event envelope with the run's send time and sorted keys."""
    records = delimited_records(data_files(Tables(spark, root).inbox_files), "content")
    width = F.size("header")
    values = F.transform(F.sequence(F.lit(1), width),
                         lambda i: F.coalesce(F.try_element_at(F.col("fields"), i), F.lit("")))
    return records.select("path", "record_no", event_envelope(F.col("header"), values, F.lit(RUN_TIME_TEXT)).alias(
        "envelope"))


def delimited_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Configuration items written pipe-separated with header and read back as text."""
    items = Tables(spark, root).config_items
    path = f"{run_dir(spark, 'delimited_roundtrip')}/items"
    write_delimited(items, path, sep="|")
    return read_delimited(spark, path, sep="|").select(*items.columns)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The configuration-item table copied whole to a Parquet snapshot (read back) and a CSV copy."""
    items = Tables(spark, root).config_items
    out = run_dir(spark, "snapshot_inventory")
    snapshot_table(items, f"{out}/snapshot", "parquet")
    snapshot_table(items, f"{out}/csv", "csv")
    return spark.read.parquet(f"{out}/snapshot")


SNAPSHOT_INVENTORY_SQL = "SELECT * FROM config_items"

DELIMITED_ROUNDTRIP_SQL = """
SELECT COALESCE(item_id, '') AS item_id, COALESCE(name, '') AS name, COALESCE(asset_tag, '') AS asset_tag,
       COALESCE(division, '') AS division, COALESCE(op_team, '') AS op_team,
       COALESCE(install_status, '') AS install_status, COALESCE(class_name, '') AS class_name,
       COALESCE(ip_address, '') AS ip_address, COALESCE(service_level, '') AS service_level,
       COALESCE(location_id, '') AS location_id,
       COALESCE(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS created_at,
       COALESCE(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS updated_at
FROM config_items
"""


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every exported configuration item, with the time it was valid."""
    return item_exports.item_history(inbox_records(Tables(spark, root).inbox_files))


def reconcile_exports(spark: SparkSession, root: str) -> DataFrame:
    """Items missing from the export files, unknown to the item table, or different in both."""
    t = Tables(spark, root)
    return item_exports.reconcile_exports(inbox_records(t.inbox_files), t.config_items)


def apply_export_files(spark: SparkSession, root: str) -> DataFrame:
    """All export files applied to a new item table in order of arrival, and what each file changed."""
    files = data_files(Tables(spark, root).inbox_files)
    return item_exports.apply_exports(spark, f"{run_dir(spark, 'apply_export_files')}/items", files, inbox_records(files))
