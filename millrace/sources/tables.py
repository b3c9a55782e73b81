"""Reading and writing Parquet tables.

Writers refuse a destination that one of the DataFrame's own inputs
lives under: Spark deletes the destination before it has finished reading,
which would destroy the input.  Readers of partitioned tables take an
explicit schema, because partition values are otherwise typed again by
inference on read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full name of ``path``, with its store, as plain text without escapes."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString().rstrip("/")


def input_folders(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read, not the single files in them."""
    found, leaves = [], df._jdf.queryExecution().optimizedPlan().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if (leaf.getClass().getSimpleName() == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"):
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(j).toString() for j in range(roots.size())]
    return found


def refuse_own_input(df: DataFrame, dest: str) -> None:
    """Raise when ``dest`` holds an input of ``df`` or lies inside one."""
    target = qualified_path(df.sparkSession, dest) + "/"
    for folder in input_folders(df):
        source = qualified_path(df.sparkSession, folder) + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"refusing to overwrite {dest}: {folder} is an input")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = (), max_records_per_file: int | None = None) -> None:
    """Store ``df`` as Parquet, refusing to overwrite its own input.

    Rows are rebalanced on the partition columns first, so each partition gets
    few large files, however many tasks hold rows of it.
    """
    if mode == "overwrite":
        refuse_own_input(df, path)
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table, with ``schema`` fixing partition column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   order: Iterable[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored rows in ``df``'s column order.

    Reading back cuts the lineage, so later steps restart from stored data
    instead of recomputing after a lost executor.
    """
    schema = df.schema
    write_table(df, path, partition_by=partition_by)
    back = read_table(df.sparkSession, path, schema)
    cols = list(order) if order is not None else [f.name for f in schema.fields]
    return back.select(*cols)


def table_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's whole content, partitions the new rows lack included.

    Static overwrite mode is forced so that stale partitions are removed.
    Folder names can't tell an empty text from null, so the columns themselves
    stay in the files, and folders are named by copies (``<column>_part``) that
    put an equals sign before every value.
    """
    refuse_own_input(df, path)
    parts = {f"{c}_part": F.concat(F.lit("="), F.col(c).cast("string")) for c in partition_by}
    (df.withColumns(parts).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*parts).parquet(path))
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         schema: T.StructType | None = None) -> DataFrame:
    """Replace only the partitions present in ``df`` and keep every other one.

    A partition absent from ``df`` is never touched, so this cannot empty a
    partition: send such deletes through :func:`table_overwrite` instead.
    """
    refuse_own_input(df, path)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return read_table(df.sparkSession, path, schema or df.schema).select(*df.columns)


def _type_map(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def check_append_schema(target: T.StructType, batch: T.StructType,
                        skip: Iterable[str] = ()) -> None:
    """Refuse extra columns or changed types in an appended batch."""
    skipped = {s.lower() for s in skip}
    tmap = _type_map(target)
    for f in batch.fields:
        name = f.name.lower()
        if name in skipped:
            continue
        if name not in tmap:
            raise ValueError(f"appended column {f.name!r} is not in the table")
        if tmap[name] != f.dataType:
            raise ValueError(
                f"column {f.name!r} has type {f.dataType.simpleString()}, "
                f"table has {tmap[name].simpleString()}")


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, null-filling the missing ones."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        cols.append(F.col(src).alias(f.name) if src else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_append(spark: SparkSession, df: DataFrame, path: str,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` to the table at ``path`` by column name.

    Missing columns are null-filled; an extra column or a different type
    fails before anything is written, leaving the table untouched.
    """
    stored = spark.read.parquet(path)
    check_append_schema(stored.schema, df.schema, skip=partition_by)
    target_schema = stored.schema
    aligned = align_to(df, target_schema)
    writer = aligned.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(spark, path, target_schema)


def union_evolving(frames: Sequence[DataFrame]) -> DataFrame:
    """Union batches written under older and newer schemas by column name.

    Columns a batch lacks are null-filled; a column whose type differs
    between batches raises instead of being coerced.
    """
    seen: dict[str, T.DataType] = {}
    for frame in frames:
        for f in frame.schema.fields:
            prev = seen.get(f.name.lower())
            if prev is not None and prev != f.dataType:
                raise ValueError(
                    f"column {f.name!r} is {prev.simpleString()} in one batch "
                    f"and {f.dataType.simpleString()} in another")
            seen.setdefault(f.name.lower(), f.dataType)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
