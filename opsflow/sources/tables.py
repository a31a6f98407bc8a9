"""Reading the stored tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Readers only
name the table; column pruning and filter pushdown into the Parquet scan
are left to Catalyst, so a job that needs two columns of a wide table
reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONFIG_TABLES = (
    "config_items",
    "ci_relations",
    "business_apps",
    "offerings",
    "biz_services",
    "support_groups",
    "group_links",
    "locations",
)
EVENT_TABLES = ("alert_events", "tickets")
FILE_TABLES = ("inbox_files", "automation_output")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).config_items``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
