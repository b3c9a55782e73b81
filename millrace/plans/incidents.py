"""Incidents of the ingest cluster: silent nodes, full queues and runs of application errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timeparts import MICROS_PER_DAY, seconds_between
from millrace.operators.intervals import overlapping_pairs
from millrace.operators.sequences import carry_forward
from millrace.operators.sessions import sessionize
from millrace.plans.applogs import RECORDS_CTE, parse_record_headers
from millrace.plans.queues import BACKPRESSURE_FLAGS_SQL, HEARTBEAT_GAPS_SQL, node_gaps, pressure_flags
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read

# Errors of a node up to this far apart belong to one run.
ERROR_GAP_SECONDS = 300


def full_queue_runs(status: DataFrame) -> DataFrame:
    """Unbroken runs of full samples per connection: (connection_id, start_at, end_at)."""
    times = pressure_flags(status).groupBy("connection_id", "sampled_at").agg(F.bool_or("flagged").alias("full"))
    marked = times.withColumn("relief_at", F.when(~F.col("full"), F.col("sampled_at")))
    day = F.floor(F.unix_micros("sampled_at") / F.lit(MICROS_PER_DAY))
    since = carry_forward(marked, ["connection_id"], ["sampled_at"], "relief_at", day, "last_relief")
    return (since.filter("full").groupBy("connection_id", "last_relief")
            .agg(F.min("sampled_at").alias("start_at"), F.max("sampled_at").alias("end_at")).drop("last_relief"))


def error_runs(lines: DataFrame) -> DataFrame:
    """Runs of ERROR records per node, at most five minutes apart: (node_id, start_at, end_at)."""
    errors = (parse_record_headers(lines).filter((F.col("level") == "ERROR") & F.col("ts").isNotNull())
              .select(F.substring_index("file_name", "/", 1).alias("node_id"), "ts"))
    return (sessionize(errors, ["node_id"], "ts", ERROR_GAP_SECONDS).groupBy("node_id", "session_start")
            .agg(F.max("ts").alias("end_at")).select("node_id", F.col("session_start").alias("start_at"), "end_at"))


def cluster_incidents(beats: DataFrame, status: DataFrame, lines: DataFrame) -> DataFrame:
    """All incidents as (kind, source, start, end)."""
    silences = node_gaps(beats).select("node_id", "gap_start", "gap_end")
    kinds = {"silence": silences, "full_queue": full_queue_runs(status), "error_run": error_runs(lines)}
    first, *others = (rows.toDF("source", "start", "end").select(F.lit(kind).alias("kind"), "source", "start", "end")
                      for kind, rows in kinds.items())
    for rows in others:
        first = first.unionByName(rows)
    return first


def incident_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents of different kinds that happened at the same time anywhere in the cluster."""
    tables = (source_table(spark, source_dir, name) for name in ("node_heartbeats", "queue_status", "app_log"))
    incidents = store_and_read(cluster_incidents(*tables), fresh_location(spark, "incidents"))
    shared = seconds_between(F.least("a.end", "b.end"), F.greatest("a.start", "b.start"))
    return overlapping_pairs(incidents, "kind", "start", "end").select(
        *(F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "ab" for name in ("kind", "source", "start", "end")),
        shared.alias("overlap_seconds"))


# --------------------------------------------------------------------------- reference SQL

INCIDENT_OVERLAPS_SQL = f"""
WITH {RECORDS_CTE},
times AS (SELECT connection_id, sampled_at, bool_or(flagged) AS is_full FROM ({BACKPRESSURE_FLAGS_SQL}) GROUP BY ALL),
queue_runs AS (SELECT *, count(*) FILTER (WHERE NOT is_full) OVER (PARTITION BY connection_id ORDER BY sampled_at) AS run FROM times),
errors AS (SELECT DISTINCT split_part(file_name, '/', 1) AS node, ts FROM records WHERE level = 'ERROR' AND ts IS NOT NULL),
error_starts AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY node ORDER BY ts)) <= 300000000, false) AS goes_on
                 FROM errors),
error_runs AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY node ORDER BY ts) AS run FROM error_starts),
incidents AS (
  SELECT 'silence' AS kind, node_id AS source, gap_start AS s, gap_end AS e FROM ({HEARTBEAT_GAPS_SQL})
  UNION ALL
  SELECT 'full_queue', connection_id, min(sampled_at), max(sampled_at) FROM queue_runs WHERE is_full GROUP BY connection_id, run
  UNION ALL
  SELECT 'error_run', node, min(ts), max(ts) FROM error_runs GROUP BY node, run)
SELECT a.kind AS kind_a, a.source AS source_a, a.s AS start_a, a.e AS end_a,
       b.kind AS kind_b, b.source AS source_b, b.s AS start_b, b.e AS end_b,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_seconds
FROM incidents a JOIN incidents b ON a.kind < b.kind AND a.s <= b.e AND b.s <= a.e"""
