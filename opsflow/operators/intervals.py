"""Joins by time: the latest event before a moment, and spans that overlap one another.

As in ``opsflow.operators.timeseries``, a key's rows are cut into slices of time. Rows are put in order within a
slice only; one row for each slice then carries what later slices need to know. So a key with very many rows is
spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.session import materialize

DAY = 86_400
WEEK = 7 * DAY


def _slice(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def latest_before(moments: DataFrame, events: DataFrame, keys: Sequence[str], at: str, ts: str, columns: Sequence[str],
                  slice_seconds: int = DAY) -> DataFrame:
    """Each row of ``moments`` with ``ts`` and ``columns`` of the latest event of its keys at or before its ``at``.

    Of events at the same time the one with the greatest ``columns`` counts. These are null where no event came
    before, a key is null or ``at`` is. Both sides are put in one order by time, so no pairs are formed, and one
    event can serve any number of rows.
    """
    keys, found = list(keys), [ts, *columns]
    sides = (
        events.select(*keys, F.col(ts).alias("_time"), F.struct(*found).alias("_event"))
        .where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, "_time"])),
        moments.select(*keys, F.col(at).alias("_time"), F.struct(*moments.columns).alias("_moment")),
    )
    both = materialize(sides[0].unionByName(sides[1], allowMissingColumns=True).withColumn("_slice", _slice("_time", slice_seconds)),
                       "events-and-moments")
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_time", F.col("_moment").isNotNull(), "_event")
    in_slice = both.withColumn("_latest", F.last("_event", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "_slice").agg(F.max("_event").alias("_last")).select(
        *keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    rows = in_slice.where("_moment IS NOT NULL").join(carried, [*keys, "_slice"], "left")
    latest = F.coalesce("_latest", "_carried")
    return rows.select("_moment.*", *[latest[c].alias(c) for c in found])


def chained_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str, touching: bool = False,
                  slice_seconds: int = DAY) -> DataFrame:
    """Each span with ``chain_start``: the first start among all spans of its keys that overlaps join to it.

    Spans ``[start, end)`` of one key belong to one chain if they overlap, or with ``touching`` also if one starts
    where another ends, directly or through other spans. Only the latest end so far is compared, so no pairs are
    formed. Spans have a length above zero.
    """
    keys = list(keys)
    sliced = materialize(spans.withColumn("_slice", _slice(start, slice_seconds)), "spans")
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(start)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = sliced.groupBy(*keys, "_slice").agg(F.max(end).alias("_end")).select(
        *keys, "_slice", F.max("_end").over(earlier).alias("_before"))
    last_end = F.greatest(F.max(end).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), "_before")
    apart = F.col(start) > last_end if touching else F.col(start) >= last_end
    marked = materialize(sliced.join(reached, [*keys, "_slice"]).withColumn(
        "_first", F.when(F.coalesce(apart, F.lit(True)), F.col(start))).drop("_before"), "spans")
    carried = marked.groupBy(*keys, "_slice").agg(F.max("_first").alias("_last")).select(
        *keys, "_slice", F.max("_last").over(earlier).alias("_carried"))
    started = F.max("_first").over(in_slice.rangeBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("_started", started).join(carried, [*keys, "_slice"]).withColumn(
        "chain_start", F.coalesce("_started", "_carried")).drop("_slice", "_first", "_started", "_carried")


def with_neighbour(rows: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str], name: str, after: bool = False,
                   slice_seconds: int = DAY) -> DataFrame:
    """Each row with a struct ``name``: ``columns`` of the row of its keys just before it in time, or just ``after`` it.

    It is null for the first row (the last one). No two rows of the same keys have the same ``ts``.
    """
    keys, value = list(keys), F.struct(*columns)
    sliced = materialize(rows.withColumn("_slice", _slice(ts, slice_seconds)), "neighbours")
    order = (lambda c: F.col(c).desc()) if after else F.col
    border = (F.min_by if after else F.max_by)(value, F.col(ts))
    carried = sliced.groupBy(*keys, "_slice").agg(border.alias("_border")).select(
        *keys, "_slice", F.lag("_border").over(Window.partitionBy(*keys).orderBy(order("_slice"))).alias("_carried"))
    inside = F.lag(value).over(Window.partitionBy(*keys, "_slice").orderBy(order(ts)))
    return sliced.withColumn("_inside", inside).join(carried, [*keys, "_slice"]).withColumn(
        name, F.coalesce("_inside", "_carried")).drop("_slice", "_inside", "_carried")
