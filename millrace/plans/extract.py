"""Extraction from the sales database into the raw landing area.

The jobs take the source as a function that reads the table restricted by a
SQL predicate, so the same code runs over JDBC (the predicate goes to the
database) or over a stored copy of the table (the predicate is pushed to
the Parquet scan).  The registered queries use the given table files as the
stand-in for the database table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import fresh_location
from millrace.sources.jdbc import key_ranges, read_in_ranges
from millrace.sources.landing import land_raw, read_landed, tag_batch
from millrace.sources.tables import source_table

MARK_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                            T.StructField("batch_id", T.LongType()),
                            T.StructField("mark", T.LongType())])


def parallel_extract(read_where: Callable[[str], DataFrame], split_col: str, lower: int, upper: int,
                     n: int, source: str, batch_id: int, raw_path: str) -> DataFrame:
    """Read a table in key ranges, land it tagged with source and batch; return the batch."""
    rows = read_in_ranges(read_where, key_ranges(split_col, lower, upper, n))
    tagged = tag_batch(rows, source, batch_id)
    land_raw(tagged, raw_path)
    landed = read_landed(rows.sparkSession, raw_path, tagged.schema)
    return landed.filter((F.col("_source") == source) & (F.col("_batch_id") == batch_id))


def stored_mark(spark: SparkSession, marks_path: str, source: str) -> tuple[int, int] | None:
    """(last batch id, mark) of ``source`` from the append-only mark log, or None.

    Marks are microseconds since the epoch: an instant that passed through a
    local time would be ambiguous in the hour when clocks go back.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(marks_path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    last = (spark.read.schema(MARK_SCHEMA).parquet(marks_path).filter(F.col("source") == source)
            .orderBy(F.desc("batch_id")).limit(1).collect())
    return (last[0]["batch_id"], last[0]["mark"]) if last else None


def incremental_extract(spark: SparkSession, table: DataFrame, cursor: str, source: str,
                        raw_path: str, marks_path: str, upto: int | None = None) -> DataFrame:
    """Land rows with stored mark < cursor <= upto; advance the mark after landing.

    ``upto`` is in microseconds since the epoch and defaults to the greatest cursor present, so rows tied at it are
    all taken now and none next time.  The mark log is appended only after
    the batch is stored; a run stopped before that reruns the same range.
    """
    prev = stored_mark(spark, marks_path, source)
    batch_id = prev[0] + 1 if prev else 0
    after = prev[1] if prev else None
    if upto is None:
        upto = table.agg(F.unix_micros(F.max(cursor))).first()[0]
    if upto is None:
        return table.limit(0)
    cond = F.col(cursor) <= F.timestamp_micros(F.lit(upto).cast("long"))
    if after is not None:
        cond = cond & (F.col(cursor) > F.timestamp_micros(F.lit(after).cast("long")))
    batch = table.filter(cond)
    land_raw(tag_batch(batch, source, batch_id), raw_path)
    (spark.createDataFrame([(source, batch_id, upto)], MARK_SCHEMA)
     .write.mode("append").parquet(marks_path))
    landed = read_landed(spark, raw_path, tag_batch(batch, source, batch_id).schema)
    return (landed.filter((F.col("_source") == source) & (F.col("_batch_id") == batch_id))
            .select(*table.columns))


# --------------------------------------------------------------------------- jobs

def db_parallel_extract(spark: SparkSession, source_dir: str, n: int = 4, lower: int = 2_000_100,
                        upper: int = 2_000_600, batch_id: int = 0, root: str | None = None) -> DataFrame:
    """Accounts read in ``n`` key ranges of account_id and landed as one tagged batch."""
    root = root or fresh_location(spark, "db_extract")
    accounts = source_table(spark, source_dir, "accounts")
    return parallel_extract(lambda pred: accounts.where(pred), "account_id", lower, upper, n,
                            "salesdb.public.accounts", batch_id, f"{root}/raw")


def db_incremental_extract(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Products whose updated_at passed the stored mark, landed; the mark advanced."""
    root = root or fresh_location(spark, "db_incremental")
    products = source_table(spark, source_dir, "products")
    return incremental_extract(spark, products, "updated_at", "salesdb.public.products",
                               f"{root}/raw", f"{root}/marks")


PARALLEL_EXTRACT_SQL = """
SELECT *, 'salesdb.public.accounts' AS _source, CAST(0 AS BIGINT) AS _batch_id FROM accounts"""

INCREMENTAL_EXTRACT_SQL = "SELECT * FROM products WHERE updated_at IS NOT NULL"
