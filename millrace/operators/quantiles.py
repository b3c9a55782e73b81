"""Exact quantiles of large groups without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_covering(df: DataFrame, keys: Sequence[str], value: str, percent: int, name: str,
                   width: int = 1_000_000) -> DataFrame:
    """Per group, the smallest value that at least ``percent`` % of its values don't exceed.

    ``value`` is a whole number that isn't null.  Values are first counted in
    ranges of ``width``; only the range in which the quantile falls is then
    counted value by value, so both steps work on counts.  Null keys are a group.
    """
    total = Window.partitionBy(*keys)

    def reached(column: str):
        return F.sum("n").over(total.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow))

    ranges = (df.groupBy(*keys, F.floor(F.col(value) / width).alias("_range")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_upto", reached("_range")).withColumn("_need", F.sum("n").over(total) * percent))
    last = (ranges.filter(F.col("_upto") * 100 >= F.col("_need"))
            .groupBy(*keys).agg(F.min(F.struct("_range", "_upto", "n", "_need")).alias("_r"))
            .select(*(F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)), "_r"))
    same = F.floor(F.col(value) / width) == F.col("_r._range")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{i}"))
    within = (df.join(last, same).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("n"), F.first("_r").alias("_r"))
              .withColumn("_upto", reached(value) + F.col("_r._upto") - F.col("_r.n")))
    return within.filter(F.col("_upto") * 100 >= F.col("_r._need")).groupBy(*keys).agg(F.min(value).alias(name))
