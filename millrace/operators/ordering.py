"""Positions in a total order without funnelling rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single task.  Instead the rows are range-sorted across all tasks, each row
gets its index within its sorted partition, and a table with one row per
partition (so its size is bounded by the partition count) supplies each
partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order ``order``.

    ``order`` must be a total order (break every tie) for positions to be
    reproducible.  The sorted, tagged rows are checkpointed to the shared
    work folder so that the partition offsets and the rows they are joined to
    come from the same materialisation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*[F.col(c) for c in df.columns],
                    (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(name)))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and every row before it in ``order``.

    Rows are range-sorted and checkpointed with their partition index; each
    sorted partition computes its own running sum, and a table with one row
    per partition adds the totals of the partitions before it.  ``order``
    must be a total order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    in_part = (Window.partitionBy("_pid").orderBy("_mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = tagged.groupBy("_pid").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (tagged.withColumn("_run", F.sum(value).over(in_part))
            .join(F.broadcast(offsets), "_pid")
            .select(*[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_run")).alias(name)))
