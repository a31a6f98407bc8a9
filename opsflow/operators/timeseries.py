"""Event-time operators: windowed counts, consecutive gaps, gap-based sessions, hourly outliers.

Ordered work per key (gaps between consecutive events, sessions) is done in
two levels so that no key's whole history lands in one task:

1. rows are cut into (key, time bucket) slices and ordered within a slice;
2. one small summary row per slice (its last time, its last session start)
   is ordered per key and carried into the next slice.

A slice holds at most one bucket of one key's events, and the per-key
summaries hold one row per bucket, so a hot key that carries a third of
all events is still spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import as_datetime, utc
from opsflow.session import materialize

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def windowed_distinct_counts(df: DataFrame, keys: Sequence[str], ts: str, width: str, slide: str | None,
                             distinct_col: str, name: str = "events") -> DataFrame:
    """Distinct ``distinct_col`` per key and time window ``[start, start + width)``.

    Windows are aligned to the epoch; with ``slide`` they overlap.  Then rows with equal ``distinct_col`` must have
    equal times: they are counted once for each step of ``slide``, which ``width`` is a multiple of, and the few
    counts are added up for each window.
    """
    steps = df.groupBy(*keys, F.window(F.col(ts), slide or width).alias("w")).agg(F.count_distinct(F.col(distinct_col)).alias(name))
    out = steps
    if slide:
        started = steps.select(*keys, F.timestamp_micros(F.unix_micros("w.start")).alias("_step"), name)
        out = started.groupBy(*keys, F.window("_step", width, slide).alias("w")).agg(F.sum(name).alias(name))
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)


def consecutive_pairs(df: DataFrame, keys: Sequence[str], ts: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each row with ``prev_ts``: the previous time of its key (NULL for the key's first row).

    The input is written once first, so the slice pass and the summary pass
    read it instead of recomputing it.
    """
    keys = list(keys)
    sliced = materialize(df.withColumn("_bucket", _bucket(ts, bucket_seconds)), "ordered-slices")
    in_slice = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts))
    sliced = sliced.withColumn("_prev_in", F.lag(F.col(ts)).over(in_slice))
    summary = sliced.groupBy(*keys, "_bucket").agg(F.max(F.col(ts)).alias("_last"))
    carry = summary.withColumn(
        "_prev_slice_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*keys, "_bucket", "_prev_slice_last")
    joined = sliced.join(carry, keys + ["_bucket"], "inner")
    return joined.withColumn("prev_ts", F.coalesce(F.col("_prev_in"), F.col("_prev_slice_last"))).drop(
        "_prev_in", "_prev_slice_last")


def gaps_longer_than(df: DataFrame, keys: Sequence[str], ts: str, seconds: int,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pairs of consecutive distinct times per key more than ``seconds`` apart."""
    times = df.select(*keys, ts).distinct()
    pairs = consecutive_pairs(times, keys, ts, bucket_seconds)
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("prev_ts"))
    return pairs.where(micros > F.lit(seconds * 1_000_000)).select(
        *keys,
        F.col("prev_ts").alias("gap_start"),
        F.col(ts).alias("gap_end"),
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
    )


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start`` to each row: a new session starts more than ``gap_seconds`` after the previous row."""
    keys = list(keys)
    pairs = consecutive_pairs(df, keys, ts, bucket_seconds)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("prev_ts"))
    pairs = pairs.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts)))
    # A range frame: rows with equal times see each other's start, whatever order lag() gave them.
    running = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, 0)
    pairs = materialize(pairs.withColumn("_start_in", F.max("_start").over(running)), "session-slices")
    summary = pairs.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_slice_start"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.max("_slice_start").over(before)).select(*keys, "_bucket", "_carry")
    return pairs.join(carry, keys + ["_bucket"], "inner").withColumn(
        "session_start", F.coalesce(F.col("_start_in"), F.col("_carry"))
    ).drop("_start", "_start_in", "_carry", "_bucket", "prev_ts")


def hourly_outliers(df: DataFrame, key: str, ts: str, distinct_col: str, start: str, end: str,
                    sigmas: float = 3.0) -> DataFrame:
    """Key-hours whose distinct count exceeds the key's hourly mean plus ``sigmas`` population deviations.

    Hours without events count as zero: mean and deviation come from the
    per-key sum and sum of squares over the fixed number of hours in
    ``[start, end)``, so the empty hours are never materialised.
    """
    lo, hi = as_datetime(start), as_datetime(end)
    hours = F.lit(float((hi - lo).total_seconds() // 3600))
    in_range = df.where((F.col(ts) >= utc(lo)) & (F.col(ts) < utc(hi)))
    per_hour = in_range.groupBy(key, F.date_trunc("hour", F.col(ts)).alias("hour")).agg(
        F.count_distinct(F.col(distinct_col)).alias("events"))
    stats = per_hour.groupBy(key).agg(
        F.sum("events").alias("_s"), F.sum(F.col("events") * F.col("events")).alias("_q")
    ).select(
        key,
        (F.col("_s") / hours).alias("mean"),
        F.sqrt(F.greatest(F.col("_q") / hours - F.pow(F.col("_s") / hours, 2), F.lit(0.0))).alias("stddev"),
    )
    return per_hour.join(stats, key).where(
        F.col("events") > F.col("mean") + F.lit(sigmas) * F.col("stddev")
    ).select(key, "hour", "events", "mean", "stddev")
