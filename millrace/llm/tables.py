"""Reading inputs and storing intermediate tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import fresh_location


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under new names: ``pick(df, key="doc_id")``.

    Names match exactly and the first match wins, so further columns whose
    names clash with these, or differ from them only in case, do no harm.
    """
    at = {}
    for i, name in enumerate(df.columns):
        at.setdefault(name, i)
    plain = df.toDF(*(f"_c{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"_c{at[old]}").alias(new) for new, old in columns.items()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps start from the stored rows: they see one materialisation,
    and a lost executor repeats only the step at hand.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def batch_function(run: Callable[..., pa.Array], result: str, *columns: str) -> Column:
    """A column computed from whole Arrow arrays of other columns.

    It counts as non-deterministic, because Spark would otherwise evaluate it
    a second time for a filter on its result.
    """
    names = run.__code__.co_varnames[:len(columns)]
    run.__annotations__ = dict.fromkeys((*names, "return"), pa.Array)
    return F.arrow_udf(run, result).asNondeterministic()(*columns)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark schema string."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch from row tuples; at least one row."""
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
