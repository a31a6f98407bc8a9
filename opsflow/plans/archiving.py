"""Archiving export files: save their records once, then move them out of their inboxes.

A run first writes the records of all new files under ``records/run=<n>``, then the names of these files under
``files/run=<n>``, and only then moves them. The names are what counts: a run that stopped before writing them is
done anew and replaces its own records; one that stopped later left files that only have to be moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sinks.objects import move_files
from opsflow.sources.inbox import RECORD_COLUMNS, inbox_records, processed_path, read_objects

FILES = "path string, run int"
RECORDS = ", ".join(["path string", "record_no int", *(f"{c} string" for c in RECORD_COLUMNS), "run int"])


def _saved(spark: SparkSession, state: str, table: str, schema: str) -> DataFrame:
    """A table of the runs so far, empty before the first."""
    spark.createDataFrame([], schema.replace(", run int", "")).write.mode("ignore").parquet(f"{state}/{table}/run=0")
    return spark.read.schema(schema).parquet(f"{state}/{table}")


def save_new_files(spark: SparkSession, root: str, state: str) -> None:
    """Save the records of the inbox files under ``root`` that no earlier run has saved, in the tables under ``state``."""
    files = _saved(spark, state, "files", FILES)
    new = read_objects(spark, root).join(files, "path", "left_anti")
    run = (files.agg(F.max("run")).first()[0] or 0) + 1
    inbox_records(new).select("path", "record_no", *RECORD_COLUMNS).write.mode("overwrite").parquet(f"{state}/records/run={run}")
    new.select("path").repartition("path").write.mode("overwrite").parquet(f"{state}/files/run={run}")


def saved_records(spark: SparkSession, state: str) -> DataFrame:
    """Each record of the saved files once, with the run that saved it."""
    return _saved(spark, state, "records", RECORDS).join(_saved(spark, state, "files", FILES), ["path", "run"], "left_semi")


def archive_inbox(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Save new files, move all saved ones to the folder ``processed`` beside their inbox, and list them.

    Returns path, archived_path, run and records (how many were saved) for each file so far.
    """
    save_new_files(spark, root, state)
    files = _saved(spark, state, "files", FILES)
    left = read_objects(spark, root).join(files, "path", "left_semi")
    move_files(left.select(F.col("location").alias("source"), processed_path(F.col("location")).alias("target")))
    counts = saved_records(spark, state).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    return files.join(counts, "path", "left").select(
        "path", processed_path(F.col("path")).alias("archived_path"), "run", F.coalesce("records", F.lit(0).cast("long")).alias("records"))
