"""Groups of tables that are replaced together, once all new ones are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import write_table

VERSION = "v="
MARKER = "_SUCCESS"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly below a folder; nothing if it isn't there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions stored under ``root`` (metadata listing only)."""
    return sorted(int(name.removeprefix(VERSION)) for name in folder_names(spark, root)
                  if name.startswith(VERSION) and folder_exists(spark, f"{root}/{name}/{MARKER}"))


class TableGroup:
    """Tables below one folder, each version of all of them in a folder of its own.

    Readers see the latest complete version.  A version counts as complete when
    its marker file is there, which is written after all its tables, so a run
    that breaks off changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def current(self, *names: str) -> list[DataFrame] | None:
        """The tables as they are now; None if none were ever stored."""
        versions = committed_versions(self.spark, self.root)
        if not versions:
            return None
        return [self.spark.read.parquet(f"{self.root}/{VERSION}{versions[-1]}/{name}") for name in names]

    def replace(self, **tables: DataFrame) -> None:
        """Store new versions of all tables and switch to them."""
        number = max([-1, *committed_versions(self.spark, self.root)]) + 1
        for name, table in tables.items():
            write_table(table, f"{self.root}/{VERSION}{number}/{name}")
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{VERSION}{number}/{MARKER}")
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
