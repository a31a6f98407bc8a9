"""Key ranges with about equally many rows, for readers or writers that work side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A cut lies within one row in so many of where it should.
ACCURACY = 100_000


def _quantiles(keys: DataFrame, column: str, n: int) -> list:
    return keys.select(F.percentile_approx(column, [i / n for i in range(1, n + 1)], ACCURACY)).first()[0] or []


def even_cuts(rows: DataFrame, column: str, n: int) -> list:
    """The greatest key of each of ``n`` ranges of a number or time column, but for the last, which has no end.

    The ranges hold about equally many rows, however unevenly the keys are spread. All rows of a key are in one
    range, so a key that very many rows have can make its range larger. With fewer than ``n`` keys, each has its
    own range.
    """
    keys = rows.select(column).where(F.col(column).isNotNull()).distinct()
    cuts = set(_quantiles(rows, column, n))
    if len(cuts) < n:  # some keys have more rows than a range should: cut between others too
        few = [row[0] for row in keys.limit(n).collect()]
        for extra in few if len(few) < n else _quantiles(keys, column, n):
            if len(cuts) < n:
                cuts.add(extra)
    return sorted(cuts)[:-1]


def slice_number(column: str, cuts: Sequence) -> Column:
    """In which range, from 1, a key lies: a search that halves the sorted ``cuts`` at every step."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low + 1)
        middle = (low + high) // 2
        return F.when(F.col(column) <= F.lit(cuts[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(cuts))


def copy_in_slices(rows: DataFrame, column: str, n: int, path: str) -> None:
    """Copy ``rows`` to ``path``, each of ``n`` even key ranges to a folder of its own, ``slice_no=<number>``."""
    cuts = even_cuts(rows, column, n)
    placed = rows.withColumn("slice_no", slice_number(column, cuts))
    placed.repartitionByRange(column).write.mode("overwrite").partitionBy("slice_no").parquet(path)
