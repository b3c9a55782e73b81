"""File layout of stored tables: file counts, compaction and statistics.

Rewrites always go to a new location and never touch the source files, so
a failed rewrite leaves the original table intact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import read_table, refuse_own_input


def file_count(df: DataFrame, rows_per_file: int = 1_000_000, least: int = 8) -> int:
    """How many files to store a table in: about ``rows_per_file`` rows each, at least ``least``."""
    return max(least, math.ceil(df.count() / rows_per_file))


def rewrite_as_files(df: DataFrame, path: str, n_files: int, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as at most ``n_files`` files; rows equal on ``by`` share a file.

    Without ``by`` rows are dealt round-robin, giving exactly ``n_files``
    files when there are at least that many rows.  With ``by`` rows are
    hash-partitioned on those columns (nulls included), so every group
    lands in exactly one file.  Explicit partition counts are not coalesced
    by adaptive execution.
    """
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    refuse_own_input(df, path)
    parts = df.repartition(n_files, *by) if by else df.repartition(n_files)
    parts.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def compact(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the table at ``src`` into ``dst`` as files of at most ``rows_per_file`` rows.

    The row count comes from Parquet footers.  Partitions are merged
    without a shuffle to about ceil(rows / rows_per_file) tasks, and each
    task splits its output at ``rows_per_file`` rows, so there are at most
    ceil(rows / rows_per_file) + (number of tasks) files.
    """
    table = spark.read.parquet(src)
    refuse_own_input(table, dst)
    rows = table.count()
    target = max(1, math.ceil(rows / rows_per_file))
    (table.coalesce(target).write.mode("overwrite")
     .option("maxRecordsPerFile", rows_per_file).parquet(dst))
    return read_table(spark, dst, table.schema)


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Row count of every data file of a stored table."""
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
