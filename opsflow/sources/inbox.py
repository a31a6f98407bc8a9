"""Inboxes of export files: listing, status, latest batch and records.

An object listing is a DataFrame of ``path`` (and optionally ``content``);
folder markers are paths ending in ``/``.  Files sit under
``exports/<inbox>/inbox/``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sinks.objects import list_files
from opsflow.sources.delimited import delimited_records, named_fields

INBOX_FILES = "exports/*/inbox/*"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
INBOX_PATTERN = r"^exports/([^/]+)/"
RECORD_COLUMNS = ["sys_id", "name", "asset_tag", "ip_address", "install_status", "op_team", "comments",
                  "sys_updated_on"]


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """The files in all inboxes under ``root``, empty ones included: path below ``root``, location, modified_at, content.

    Only a query that uses ``content`` opens the files.
    """
    pattern = f"{root.rstrip('/')}/{INBOX_FILES}"
    listed = list_files(spark, pattern)
    # Spark's readers leave out files without content.
    files = stored_objects(spark.createDataFrame([f for f in listed if not f[1]], "path string, length long, millis long").select(
        "path", F.timestamp_millis("millis").alias("modificationTime"), F.lit(b"").alias("content")))
    if any(length for _, length, _ in listed):
        files = files.unionByName(stored_objects(spark.read.schema(FILE_SCHEMA).format("binaryFile").load(pattern)))
    return files


def stored_objects(files: DataFrame) -> DataFrame:
    """Files read by Spark's ``binaryFile`` format, with columns like a stored object listing."""
    return files.select(F.regexp_extract("path", r"(exports/.*)$", 1).alias("path"), F.col("path").alias("location"),
                        F.col("modificationTime").alias("modified_at"), F.col("content").cast("string").alias("content"))


def processed_path(path: Column) -> Column:
    """Where a file of an inbox goes once it is done: the folder ``processed`` beside its inbox."""
    return F.regexp_replace(path, r"(exports/[^/]+)/inbox/([^/]*)$", "$1/processed/$2")


def with_inbox(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``inbox``: the path segment after ``exports/``."""
    return listing.withColumn("inbox", F.regexp_extract(F.col(path_col), INBOX_PATTERN, 1))


def data_files(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Objects that are files, not folder markers."""
    return listing.where(~F.col(path_col).endswith("/"))


def inbox_status(listing: DataFrame, inboxes: Sequence[str]) -> DataFrame:
    """Per checked inbox: data files and status ``ready`` (1), ``backlog`` (more), ``empty`` (0), ``missing``.

    The listing is aggregated per inbox first; the checked inboxes are a
    short parameter list joined to the counts.
    """
    spark = listing.sparkSession
    checked = spark.createDataFrame([(i,) for i in inboxes], "inbox string")
    objects = listing.select(
        "path", F.regexp_extract(F.col("path"), r"^exports/([^/]+)/inbox/", 1).alias("inbox")
    ).where(F.col("inbox") != F.lit(""))
    counts = objects.groupBy("inbox").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(~F.col("path").endswith("/"), F.lit(1))).alias("files"),
    )
    out = checked.join(counts, "inbox", "left")
    files = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("objects").isNull(), F.lit("missing"))
        .when(files == 0, F.lit("empty"))
        .when(files == 1, F.lit("ready"))
        .otherwise(F.lit("backlog"))
    )
    return out.select("inbox", files.alias("files"), status.alias("status"))


def inbox_records(files: DataFrame, sep: str = "|", columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Every record of every data file, with one text column per named header column."""
    records = delimited_records(data_files(files), "content", sep, keep=("path",))
    return named_fields(records, columns)


def latest_files(files: DataFrame) -> DataFrame:
    """Per inbox, its greatest data-file path (name order)."""
    data = with_inbox(data_files(files))
    return data.groupBy("inbox").agg(F.max("path").alias("path"))
