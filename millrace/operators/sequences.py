"""Running values along an ordered key, split into buckets.

A running sum or "last non-null so far" over a window partitioned only by
the key would put a whole key (one big file, one busy client) into one task.
Both are computed here in two levels: inside (key, bucket) by a window, and
across buckets from a summary with one row per key and bucket, whose size
is the number of buckets, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_seq_key"
BUCKET = "_seq_bucket"


def _prepare(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys])).withColumn(BUCKET, bucket)


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               bucket: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's earlier rows (in ``order``).

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example ``line_no div 10000``).  With ``inclusive`` the row itself counts.
    """
    b = _prepare(df, keys, bucket)
    within = (Window.partitionBy(KEY, BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    totals = b.groupBy(KEY, BUCKET).agg(F.sum(value).alias("_btotal"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(KEY, BUCKET, F.coalesce(F.sum("_btotal").over(before), F.lit(0)).alias("_boff"))
    return (b.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, [KEY, BUCKET])
            .withColumn(name, F.col("_boff") + F.col("_in"))
            .drop("_in", "_boff", KEY, BUCKET))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row within its key."""
    b = _prepare(df, keys, bucket)
    within = (Window.partitionBy(KEY, BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasts = b.groupBy(KEY, BUCKET).agg(F.max_by(value, F.when(F.col(value).isNotNull(),
                                                              F.struct(*order))).alias("_blast"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(KEY, BUCKET, F.last("_blast", ignorenulls=True).over(before).alias("_carry"))
    return (b.withColumn("_in", F.last(value, ignorenulls=True).over(within))
            .join(carried, [KEY, BUCKET])
            .withColumn(name, F.coalesce("_in", "_carry"))
            .drop("_in", "_carry", KEY, BUCKET))


def neighbor_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                    bucket: Column, name: str, following: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the key's previous row (or next, with ``following``).

    Null for a key's first (or last) row.  Inside (key, bucket) a window
    lag or lead finds the neighbour; at a bucket's edge it comes from the
    nearest non-empty bucket's last (or first) row, carried over a summary
    with one row per key and bucket.
    """
    b = _prepare(df, keys, bucket)
    packed = F.struct(*[F.col(v) for v in values])
    rank = F.struct(*[F.col(c) for c in order])
    within = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    edge = (F.min_by(packed, rank) if following else F.max_by(packed, rank)).alias("_edge")
    summary = b.groupBy(KEY, BUCKET).agg(edge)
    across = Window.partitionBy(KEY).orderBy(BUCKET)
    if following:
        frame = across.rowsBetween(1, Window.unboundedFollowing)
        carried = F.first("_edge", ignorenulls=True).over(frame)
        near = F.lead(packed).over(within)
    else:
        frame = across.rowsBetween(Window.unboundedPreceding, -1)
        carried = F.last("_edge", ignorenulls=True).over(frame)
        near = F.lag(packed).over(within)
    edges = summary.select(KEY, BUCKET, carried.alias("_carry"))
    return (b.withColumn("_near", near)
            .join(edges, [KEY, BUCKET])
            .withColumn(name, F.coalesce("_near", "_carry"))
            .drop("_near", "_carry", KEY, BUCKET))
