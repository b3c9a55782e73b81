"""Search index of provenance events: which events have a value, hour by hour.

The index is stored by day.  Event ids rise in the order events are stored, so a
refresh reads only events beyond the highest indexed id, late ones included,
and rewrites only the days that they touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timeparts import utc_date, utc_hour
from millrace.plans.provenance import search
from millrace.session import fresh_location
from millrace.sources.tables import overwrite_partitions, source_table, store_and_read
from millrace.sources.versions import folder_exists

INDEXED_FIELDS = ("event_type", "flowfile_uuid", "filename", "processor_id", "relationship")
INDEX_SCHEMA = "field string, value string, hour_start timestamp, event_ids array<bigint>, day date"


def postings(events: DataFrame) -> DataFrame:
    """(field, value, hour_start, event_ids, day) of events; null fields are not listed."""
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in INDEXED_FIELDS))
    return (events.select("event_id", utc_hour("event_ts").alias("hour_start"), F.inline(fields))
            .filter("value IS NOT NULL").groupBy("field", "value", "hour_start")
            .agg(F.sort_array(F.collect_set("event_id")).alias("event_ids")).withColumn("day", utc_date("hour_start")))


def stored_index(spark: SparkSession, root: str) -> DataFrame | None:
    """The index below ``root``, or None before its first refresh."""
    path = f"{root}/index"
    return spark.read.schema(INDEX_SCHEMA).parquet(path) if folder_exists(spark, path) else None


def refresh_index(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Add the events that the index below ``root`` doesn't know yet; returns the whole index."""
    index = stored_index(spark, root)
    if index is not None:
        # Every event has a type, so that field alone knows all ids.
        known = index.filter("field = 'event_type'").agg(F.max(F.array_max("event_ids"))).first()[0]
        events = events.filter(F.col("event_id") > F.lit(-1 if known is None else known))
    added = store_and_read(postings(events), fresh_location(spark, "index_additions"))
    if index is not None:
        if added.isEmpty():
            return index
        before = index.join(added.select("day").distinct(), "day", "left_semi").select(added.columns)
        merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("event_ids"))))
        added = store_and_read(before.unionByName(added).groupBy("field", "value", "hour_start", "day")
                               .agg(merged.alias("event_ids")), fresh_location(spark, "index_days"))
    overwrite_partitions(added.repartition("day", "field"), f"{root}/index", ["day"])
    return stored_index(spark, root)


def indexed_search(events: DataFrame, index: DataFrame, start: Column, end: Column, **fields: str) -> DataFrame:
    """The events that ``provenance.search`` finds for these values, reading only those that the index names."""
    hours = index.filter((F.col("day") >= utc_date(start)) & (F.col("day") <= utc_date(end))
                         & (F.col("hour_start") >= utc_hour(start)) & (F.col("hour_start") < end))
    named = [hours.filter((F.col("field") == name) & (F.col("value") == value)).select(F.explode("event_ids").alias("event_id"))
             for name, value in fields.items() if value is not None]
    wanted = reduce(lambda a, b: a.join(b, "event_id", "left_semi"), named)
    return search(events.join(wanted, "event_id", "left_semi"), start, end, **fields)


def provenance_index_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the search index below ``root`` up to date with all stored events."""
    root = root or fresh_location(spark, "provenance_index")
    return refresh_index(spark, source_table(spark, source_dir, "flow_events"), root).drop("day")


# --------------------------------------------------------------------------- reference SQL

PROVENANCE_INDEX_SQL = """
WITH named AS (
  SELECT event_id, event_ts, unnest(['event_type', 'flowfile_uuid', 'filename', 'processor_id', 'relationship']) AS field,
         unnest([event_type, flowfile_uuid, filename, processor_id, relationship]) AS value FROM flow_events)
SELECT field, value, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, list_sort(list(DISTINCT event_id)) AS event_ids
FROM named WHERE value IS NOT NULL GROUP BY ALL"""
