"""Table maintenance jobs: appends by name, partition replacement, overwrites.

They re-express, over plain Parquet tables, what a transactional table
format offers: schema-checked appends, replacing only some partitions, and
whole-table replacement.  Parquet writes are not atomic; one writer per
table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.accounts import ACCOUNT_COLUMNS
from millrace.session import fresh_location
from millrace.sources.tables import (overwrite_partitions, read_table, source_table,
                                     table_append, write_table)


def table_append_by_name(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append inserted accounts from the change feed to a stored account table.

    The appended batch lacks ``updated_at``; it is matched by column name and
    null-filled.  Rows are appended even when the account already exists.
    """
    root = root or fresh_location(spark, "append_by_name")
    target = f"{root}/accounts"
    write_table(source_table(spark, source_dir, "accounts").select(*ACCOUNT_COLUMNS), target)
    inserts = (source_table(spark, source_dir, "account_changelog")
               .dropDuplicates(["change_id"]).filter(F.col("op") == "insert")
               .select("segment", "country_code", "email", "full_name", "account_id",
                       F.col("committed_at").alias("created_at")))
    return table_append(spark, inserts, target).select(*ACCOUNT_COLUMNS)


def partition_overwrite(spark: SparkSession, source_dir: str, first_batch: int = 10,
                        last_batch: int = 19, root: str | None = None) -> DataFrame:
    """Replace batches ``first_batch..last_batch`` with a corrected re-extract.

    The re-extract keeps rows with a total price; a batch whose rows were all
    dropped is absent from the new data and so keeps its old rows.
    """
    root = root or fresh_location(spark, "partition_overwrite")
    feed = source_table(spark, source_dir, "order_feed")
    target = f"{root}/order_feed"
    write_table(feed, target, partition_by=["_batch_id"])
    fixed = feed.filter(F.col("_batch_id").between(first_batch, last_batch)
                        & F.col("total_price").isNotNull())
    overwrite_partitions(fixed, target, ["_batch_id"], schema=feed.schema)
    return read_table(spark, target, feed.schema).select(*feed.columns)


TABLE_APPEND_SQL = """
SELECT account_id, full_name, email, country_code, segment, created_at, updated_at FROM accounts
UNION ALL
SELECT account_id, full_name, email, country_code, segment, committed_at, NULL
FROM (SELECT DISTINCT * FROM account_changelog) WHERE op = 'insert'"""

PARTITION_OVERWRITE_SQL = """
SELECT * FROM order_feed WHERE _batch_id NOT BETWEEN 10 AND 19
UNION ALL
SELECT * FROM order_feed WHERE _batch_id BETWEEN 10 AND 19 AND total_price IS NOT NULL
UNION ALL
SELECT * FROM order_feed o WHERE _batch_id BETWEEN 10 AND 19
  AND NOT EXISTS (SELECT 1 FROM order_feed n WHERE n._batch_id = o._batch_id AND n.total_price IS NOT NULL)"""
