"""Relational database extraction and publishing over JDBC.

Extraction splits a table into key ranges read in parallel, one task per
range; the ranges only divide the work: the first also takes keys below
the lower bound and nulls, the last everything from its start upwards, so
every row is read exactly once whatever the bounds.  Incremental
extraction reads rows whose cursor passed a stored mark and advances the
mark only after the batch has landed.  Publishing replaces a database
table's content in batched inserts.

The database must be reachable from every executor; a database that only
the driver process can see is not a valid target on a cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def key_ranges(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``n`` ranges between the bounds.

    Together they cover every row once, keys outside the bounds and nulls
    included (nulls and keys below the second range go to the first).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max(1, (upper - lower) // n)
    cuts = [lower + stride * i for i in range(1, n)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_in_ranges(read_where: Callable[[str], DataFrame], predicates: Sequence[str]) -> DataFrame:
    """Union of one read per predicate (each read is its own set of tasks)."""
    parts = [read_where(p) for p in predicates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_extract(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
                 n: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``n`` parallel key ranges."""
    return spark.read.jdbc(url, table, predicates=key_ranges(split_col, lower, upper, n),
                           properties=properties or {})


def jdbc_cursor_range(spark: SparkSession, url: str, table: str, cursor: str, after: str | None,
                      upto: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows with after < cursor <= upto, the filter pushed to the database."""
    cond = f"{cursor} <= '{upto}'" + (f" AND {cursor} > '{after}'" if after is not None else "")
    query = f"(SELECT * FROM {table} WHERE {cond}) extract_batch"
    return spark.read.jdbc(url, query, properties=properties or {})


def jdbc_publish(df: DataFrame, url: str, table: str, batch_size: int = 10_000, writers: int = 8,
                 properties: dict[str, str] | None = None) -> None:
    """Replace a database table's content with ``df`` in batched inserts.

    The table is truncated rather than dropped, keeping its column types; a
    rerun replaces the content again, so retries never duplicate rows.
    """
    (df.coalesce(writers).write.mode("overwrite").option("truncate", "true")
     .option("batchsize", batch_size).jdbc(url, table, properties=properties or {}))
