"""Gaps and sessions over event times, split so a busy key spreads out.

A window partitioned only by the key would put all of a busy key's events
(one client may send a tenth of all requests) into one task.  Here each
key's timeline is cut into time buckets: the previous event is looked up
inside the bucket by a window over (key, bucket), and for the first event
of a bucket it comes from a per-bucket summary (one row per key and
bucket) carried forward over the key's buckets.  The session start is
carried the same way.  Keys are packed into one struct column so that null
key values form ordinary groups in windows and joins alike.

Where only sums over each session are wanted, ``session_totals`` needs no join:
the parts of sessions within a bucket are summed up first, and then the few
parts of each key are put together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.timeparts import MICROS_PER_HOUR

KEY = "_key"
BUCKET = "_bucket"


def _bucketed(df: DataFrame, keys: Sequence[str], ts: str, bucket_micros: int) -> DataFrame:
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys])).withColumn(
        BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))


def with_previous(df: DataFrame, keys: Sequence[str], ts: str,
                  bucket_micros: int | None = MICROS_PER_HOUR, until: str | None = None) -> DataFrame:
    """Add ``_prev_ts``: the key's previous event time (null for its first event).

    Rows tied on time are ordered arbitrarily among themselves, so a tied
    row's previous time equals its own.  Without ``bucket_micros`` one window
    takes all rows of a key, which must be few; their events may then last, each
    ``until`` a time before the next one begins.
    """
    if bucket_micros is None:
        return df.withColumn("_prev_ts", F.lag(until or ts).over(Window.partitionBy(*keys).orderBy(ts)))
    b = _bucketed(df, keys, ts, bucket_micros)
    in_bucket = Window.partitionBy(KEY, BUCKET).orderBy(ts)
    summary = b.groupBy(KEY, BUCKET).agg(F.max(ts).alias("_bmax"))
    over_buckets = Window.partitionBy(KEY).orderBy(BUCKET)
    carried = summary.select(KEY, BUCKET, F.lag("_bmax").over(over_buckets).alias("_carry"))
    return (b.withColumn("_prev_in", F.lag(ts).over(in_bucket))
            .join(carried, [KEY, BUCKET])
            .withColumn("_prev_ts", F.coalesce("_prev_in", "_carry"))
            .drop("_prev_in", "_carry"))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
               bucket_micros: int | None = MICROS_PER_HOUR, until: str | None = None) -> DataFrame:
    """Add ``session_start``: a new session starts when the gap exceeds ``gap_seconds``.

    A gap of exactly ``gap_seconds`` continues the session.  ``bucket_micros`` and
    ``until`` as in ``with_previous``.
    """
    p = with_previous(df, keys, ts, bucket_micros, until)
    gap_micros = int(round(gap_seconds * 1_000_000))
    starts = p.withColumn("_start", F.when(
        F.col("_prev_ts").isNull()
        | (F.unix_micros(F.col(ts)) - F.unix_micros("_prev_ts") > gap_micros), F.col(ts)))
    if bucket_micros is None:
        # The latest start so far; rows tied on time share it, whichever of them comes first.
        latest = F.max("_start").over(Window.partitionBy(*keys).orderBy(ts))
        return starts.withColumn("session_start", latest).drop("_start", "_prev_ts")
    in_bucket = (Window.partitionBy(KEY, BUCKET).orderBy(ts, F.col("_start").asc_nulls_last())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summary = starts.groupBy(KEY, BUCKET).agg(F.max("_start").alias("_blast"))
    earlier = (Window.partitionBy(KEY).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(KEY, BUCKET, F.last("_blast", ignorenulls=True).over(earlier).alias("_carry"))
    return (starts.withColumn("_last_in", F.last("_start", ignorenulls=True).over(in_bucket))
            .join(carried, [KEY, BUCKET])
            .withColumn("session_start", F.coalesce("_last_in", "_carry"))
            .drop("_last_in", "_carry", "_start", "_prev_ts", KEY, BUCKET))


def session_totals(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float, sums: Mapping[str, Column],
                   bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per session of ``sessionize``: keys, ``session_start``, ``session_end`` and ``sums`` over its rows.

    Every row is shuffled once, by key and bucket.  A bucket leaves no more
    parts of sessions than gaps fit into it, so a busy key has few of them.
    """
    rows = df.select(*keys, ts, *[c.alias(name) for name, c in sums.items()],
                     F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).alias(BUCKET))
    added = [F.sum(name).alias(name) for name in sums]
    parts = (sessionize(rows, [*keys, BUCKET], ts, gap_seconds, bucket_micros=None)
             .groupBy(*keys, BUCKET, F.col("session_start").alias("_from")).agg(F.max(ts).alias("_until"), *added))
    return (sessionize(parts, keys, "_from", gap_seconds, bucket_micros=None, until="_until")
            .groupBy(*keys, "session_start").agg(F.max("_until").alias("session_end"), *added))


def gaps(df: DataFrame, keys: Sequence[str], ts: str, min_gap_seconds: float,
         bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Consecutive events of a key more than ``min_gap_seconds`` apart.

    Returns the keys with ``gap_start``, ``gap_end`` and ``gap_seconds``.
    """
    p = with_previous(df.select(*keys, ts), keys, ts, bucket_micros)
    gap = (F.unix_micros(F.col(ts)) - F.unix_micros("_prev_ts")) / F.lit(1_000_000.0)
    return (p.withColumn("gap_seconds", gap)
            .filter(F.col("gap_seconds") > min_gap_seconds)
            .select(*keys, F.col("_prev_ts").alias("gap_start"), F.col(ts).alias("gap_end"),
                    "gap_seconds"))
