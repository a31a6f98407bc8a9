"""Database tables and queries over JDBC, read in parallel slices.

Without split options a JDBC read is one task over one connection; with a
numeric split column, bounds and a partition count Spark opens one
connection per slice.  A whole query can be pushed to the database as a
derived table (``dbtable="(sql) q"``), which, unlike the ``query`` option,
can be combined with the split options.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Split:
    """Parallel read settings: a numeric (or date) column, its bounds and the number of slices."""

    column: str
    lower: int | str
    upper: int | str
    partitions: int


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    split: Split | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table or view; with ``split``, in parallel slices of the split column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split is not None:
        reader = (reader.option("partitionColumn", split.column).option("lowerBound", str(split.lower))
                  .option("upperBound", str(split.upper)).option("numPartitions", str(split.partitions)))
    return reader.load()


def read_in_even_slices(spark: SparkSession, url: str, table: str, column: str, cuts: Sequence[int], properties: dict | None = None) -> DataFrame:
    """Read a table in one slice for each key range that ends at one of ``cuts``, and one for what lies beyond them.

    ``opsflow.operators.slices.even_cuts`` finds cuts for slices of about equal size, from an earlier copy of the
    table. Rows added since, and rows without a key, are read too.
    """
    ends = [f"{column} <= {cut}" for cut in cuts]
    starts = [f"{column} > {cut}" for cut in cuts]
    slices = [" AND ".join(part) for part in zip(starts, ends[1:], strict=False)]
    if cuts:
        slices = [f"{ends[0]} OR {column} IS NULL", *slices, starts[-1]]
    return spark.read.jdbc(url, table, predicates=slices or ["1 = 1"], properties=properties or {})


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
               split: Split | None = None) -> DataFrame:
    """Run ``sql`` at the database and return its rows (optionally split like a table)."""
    return read_jdbc_table(spark, url, f"({sql}) q", properties, split)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
                     batch_size: int = 10_000) -> None:
    """Write rows to a database table, one connection per task, in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
