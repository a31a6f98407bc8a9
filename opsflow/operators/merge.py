"""Keyed upserts into a Parquet table partitioned by key hash.

The table is partitioned into ``buckets`` by a hash of the key.  A merge
reads only the buckets the batch touches (partition pruning), resolves
each key to one row, writes the result once to the shared folder (which
cuts the lineage, so the table may be overwritten while it was an input),
and replaces only those
buckets with dynamic partition overwrite.  Rerunning the same batch
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from opsflow.operators.relational import first_per_key
from opsflow.session import materialize

BUCKET_COL = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def create_table(df: DataFrame, path: str, keys: Sequence[str], buckets: int = 64) -> None:
    """Write ``df`` as a new keyed table."""
    (df.withColumn(BUCKET_COL, bucket_of(keys, buckets)).write.mode("overwrite")
       .partitionBy(BUCKET_COL).parquet(path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET_COL)


def merge_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
               order: Sequence[Column] | None = None, buckets: int = 64) -> None:
    """Upsert ``batch`` into the table at ``path``.

    Without ``order`` a batch row replaces the stored row of its key.  With
    ``order`` the first row by ``order`` among the stored and the new rows
    wins, so an older row never replaces a newer one.  A batch that holds a
    key twice stores its first row by ``order``, or by a hash of the rows.
    """
    columns = batch.columns
    batch = first_per_key(batch, list(keys), list(order or [F.xxhash64(F.to_json(F.struct(*columns)))]))
    batch = batch.withColumn(BUCKET_COL, bucket_of(keys, buckets))
    touched = [r[0] for r in batch.select(BUCKET_COL).distinct().collect()]
    if not touched:
        return
    try:
        current = spark.read.parquet(path).where(F.col(BUCKET_COL).isin(touched))
    except AnalysisException:
        current = None
    columns = batch.columns
    if current is None:
        merged = batch
    elif order is None:
        kept = current.select(*columns).join(batch.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(batch)
    else:
        merged = first_per_key(current.select(*columns).unionByName(batch), list(keys), list(order))
    merged = materialize(merged, "merge-stage")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BUCKET_COL).parquet(path))
