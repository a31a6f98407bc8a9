"""What the export files say about configuration items: their history, their last state, and how it differs.

All functions take the files' records (``opsflow.sources.inbox.inbox_records``): path, record_no and one text column
for each field. Records without a ``sys_id`` are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from opsflow.functions.alerts import parse_ticket_time
from opsflow.operators import merge
from opsflow.operators.intervals import with_neighbour
from opsflow.operators.relational import first_per_key
from opsflow.session import materialize
from opsflow.sources.inbox import RECORD_COLUMNS

VALUES = ("name", "asset_tag", "ip_address", "install_status", "op_team", "comments")
COMPARED = ("name", "asset_tag", "ip_address", "install_status", "op_team")


def _dated(records: DataFrame) -> DataFrame:
    return records.where("sys_id != ''").select(
        "path", "record_no", *RECORD_COLUMNS, parse_ticket_time(F.col("sys_updated_on")).alias("updated_at"))


def newest_first() -> list[Column]:
    """Order of an item's records: latest update (unreadable ones oldest), then greatest path and record number."""
    return [F.col("updated_at").desc_nulls_last(), F.col("path").desc(), F.col("record_no").desc()]


def item_history(records: DataFrame) -> DataFrame:
    """Every version of every item: its values, and from when to when it had them.

    Records in a row with equal values are one version; values that return later are a new one. Records whose time
    can't be read are left out; of several at one time the one from the greatest path, then record number counts.
    """
    dated = first_per_key(_dated(records).where("updated_at IS NOT NULL"), ["sys_id", "updated_at"], newest_first()[1:])
    followed = with_neighbour(dated.select("sys_id", "updated_at", *VALUES), ["sys_id"], "updated_at", VALUES, "previous")
    changes = followed.where(F.col("previous").isNull() | (F.col("previous") != F.struct(*VALUES))).drop("previous")
    versions = with_neighbour(changes, ["sys_id"], "updated_at", ["updated_at"], "next", after=True)
    return versions.select("sys_id", F.col("updated_at").alias("valid_from"), F.col("next.updated_at").alias("valid_to"),
                           F.col("next").isNull().alias("is_current"), *VALUES)


def last_records(records: DataFrame) -> DataFrame:
    """The newest record of each item."""
    return first_per_key(_dated(records), ["sys_id"], newest_first())


def reconcile_exports(records: DataFrame, items: DataFrame, compared: Sequence[str] = COMPARED) -> DataFrame:
    """Each item of the table or the files, with whether both know it and which columns differ.

    A null in the table equals the empty text in the files.
    """
    exported = last_records(records).select(F.col("sys_id").alias("item_id"), "path", F.struct(*compared).alias("_file"))
    stored = items.select("item_id", F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in compared]).alias("_table"))
    differing = F.array_compact(F.array(*[F.when(F.col(f"_file.{c}") != F.col(f"_table.{c}"), F.lit(c)) for c in compared]))
    state = (F.when(F.col("_file").isNull(), "not exported").when(F.col("_table").isNull(), "unknown item")
             .when(F.size(differing) > 0, "differs").otherwise("same"))
    return exported.join(stored, "item_id", "full").select("item_id", state.alias("state"), differing.alias("differing"), "path")


def _running_total(rows: DataFrame, ts: str, tie: str, amount: str, name: str) -> DataFrame:
    """``amount`` added up in order of ``ts`` and ``tie``: within each day, after the total of the days before."""
    daily = rows.groupBy(F.to_date(ts).alias("_day")).agg(F.sum(amount).alias("_sum"))
    before = daily.select("_day", F.sum("_sum").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("_day").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_day", F.to_date(ts)).withColumn("_within", within).join(before, "_day").withColumn(
        name, F.col("_within") + F.coalesce("_before", F.lit(0))).drop("_day", "_within", "_before")


def apply_exports(spark: SparkSession, table: str, files: DataFrame, records: DataFrame) -> DataFrame:
    """Bring the item table at ``table`` up to date with ``files`` (path, modified_at), one after another.

    Returns for each file how many items it inserted and updated, how many of its records were outdated, and how
    many items the table had after it. The table keeps one row for each item, its newest record; a file applied
    again changes nothing. All files are applied in one pass: a record is compared with the newest one before it.
    """
    newest = first_per_key(_dated(records), ["path", "sys_id"], newest_first())
    applied = materialize(newest.join(files.select("path", "modified_at"), "path"), "exports")
    age = F.struct(F.coalesce("updated_at", F.lit("0001-01-01").cast("timestamp")).alias("updated_at"), "path", "record_no")
    steps = applied.select("sys_id", "path", "modified_at", age.alias("age"))
    try:
        stored = materialize(merge.read_table(spark, table), "items-before")
        known = stored.count()
        steps = steps.unionByName(stored.select("sys_id", F.lit(None).cast("string").alias("path"),
                                                F.lit(None).cast("timestamp").alias("modified_at"), age.alias("age")))
    except AnalysisException:
        known = 0
    before = F.max("age").over(Window.partitionBy("sys_id").orderBy("modified_at", "path").rowsBetween(Window.unboundedPreceding, -1))
    judged = steps.withColumn("before", before).where("path IS NOT NULL").groupBy("path").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("age") > F.col("before")).alias("updated"),
        F.count_if(F.col("age") <= F.col("before")).alias("outdated"))
    zero = F.lit(0).cast("long")
    counts = materialize(files.select("path", "modified_at").join(judged, "path", "left").select(
        "path", "modified_at", *[F.coalesce(c, zero).alias(c) for c in ("inserted", "updated", "outdated")]), "export-counts")
    merge.merge_into(spark, table, applied.drop("modified_at"), ["sys_id"], newest_first())
    return _running_total(counts, "modified_at", "path", "inserted", "items").select(
        "path", "inserted", "updated", "outdated", (F.col("items") + known).alias("items"))
