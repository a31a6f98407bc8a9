"""Generic relational building blocks: bounded broadcast, top-1 per key, dedup.

These encode the few physical choices the jobs make by hand; everything
else is left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup may have to be shipped whole to every
# executor.  Lookups above it take a shuffle join instead.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so on a large side it
    stops early and the join falls back to a shuffle join, where adaptive
    execution can still pick a broadcast from runtime sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rn") -> DataFrame:
    """Keep one row per key: the first in ``order``.

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit: each
    map task keeps only its best row per key before the shuffle, so a hot
    key ships one row per task, not all its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) == 1).drop(rank_col)


def newest_n(df: DataFrame, n: int, ts: str, tiebreak: str) -> DataFrame:
    """The ``n`` newest rows (a top-k: planned as TakeOrderedAndProject)."""
    return df.orderBy(F.col(ts).desc(), F.col(tiebreak).desc()).limit(n)


def distinct_with_copies(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct key tuples with the number of rows of each; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def one_row_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop repeated deliveries of rows that share an id (the copies are identical)."""
    return df.dropDuplicates([id_col])


def select_configured(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep the configured fields in order; a missing one is an error."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"configured fields missing from the source: {', '.join(missing)}")
    return df.select(*fields)


def select_lenient(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fixed output columns; a field the input lacks becomes a NULL string."""
    return df.select(*[F.col(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in fields])


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order by the keys ascending with NULLs last (use only where the order is the result)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def preview_rows(df: DataFrame, n: int, offset: int = 0) -> DataFrame:
    """``n`` rows after skipping ``offset`` (a preview: which rows is not promised without an order)."""
    return df.offset(offset).limit(n) if offset else df.limit(n)
