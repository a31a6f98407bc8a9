"""Spark session settings and the shared work folder.

Every job in this package is a lazy DataFrame plan; the session settings
below are the ones the plans are written against:

* UTC session time zone, so `date_format`, `to_date` and hour windows mean
  the same thing on every executor.
* Adaptive query execution with partition coalescing and skew-join
  splitting, so a hot key (one node can carry a third of all events) is
  split at runtime instead of stalling one task.
* Arrow for the few pandas UDFs (delimited-file parsing, delivery).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pandas UDF batches hold whole export files; keep them to a modest number of rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "opsflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between runs (checkpoints,
    run logs, stream progress) write below this folder, which on a cluster
    is shared storage visible to every executor.  Only a local-mode
    session without the setting gets a fresh folder on this machine (where
    driver and executors share one disk); on a cluster a missing setting is
    a configuration error.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
        if value:
            spark.sparkContext.setCheckpointDir(value)
            value = spark.sparkContext.getCheckpointDir() or value
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
        value = tempfile.mkdtemp(prefix="opsflow-shared-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/opsflow/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared folder and return a read of it.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once and keeps the result columnar.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
