"""Reports across the ingest service's records: latency, hand-overs, node health, access and log archives."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.timeparts import utc_date, utc_hour
from millrace.operators.quantiles import least_covering
from millrace.plans import applogs, weblogs
from millrace.plans.provenance import distinct_events
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read

MEBIBYTE = 2 ** 20


def node_of(file_name: str) -> Column:
    """The node that wrote a log file: its name up to the first slash."""
    return F.substring_index(file_name, "/", 1)


def _same(left: list[str], right: list[str]) -> Column:
    joined = F.lit(True)
    for a, b in zip(left, right):
        joined = joined & F.col(a).eqNullSafe(F.col(b))
    return joined


def _with_waits(waits: DataFrame, keys: list[str], summary: DataFrame, name: str) -> DataFrame:
    """Add the least wait (in seconds) that 95% of a group's waits don't exceed."""
    slowest = least_covering(waits, keys, "wait", 95, "_p95").withColumnsRenamed({k: f"_{k}" for k in keys})
    return (summary.join(slowest, _same(keys, [f"_{k}" for k in keys]), "left")
            .withColumn(name, F.col("_p95") / 1e6).drop("_p95", *(f"_{k}" for k in keys)))


# --------------------------------------------------------------------------- latency

def file_latencies(events: DataFrame, file_batches: DataFrame, loads: DataFrame) -> DataFrame:
    """Per received order file: received_at, and landed_at once all its batches are in silver."""
    received = (events.filter("event_type = 'RECEIVE' and event_ts is not null").groupBy("flowfile_uuid")
                .agg(F.min("event_ts").alias("received_at")))
    parts = file_batches.distinct().join(received, "flowfile_uuid")
    done = loads.filter("committed_at is not null").select("_source", "_batch_id", "started_at", "committed_at").distinct()
    loaded = (parts.join(done, ["_source", "_batch_id"], "left")
              .groupBy("flowfile_uuid", "received_at", "_source", "_batch_id")
              .agg(F.min(F.when(F.col("started_at") >= F.col("received_at"), F.col("committed_at"))).alias("at")))
    return loaded.groupBy("flowfile_uuid", "received_at").agg(
        F.when(F.count("at") == F.count(F.lit(1)), F.max("at")).alias("landed_at"))


def ingest_to_silver_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: how long order files take from receipt until all their rows are in silver."""
    files = file_latencies(*(source_table(spark, source_dir, t) for t in ("flow_events", "file_batches", "silver_loads")))
    files = files.select(utc_date("received_at").alias("received_date"),
                         (F.unix_micros("landed_at") - F.unix_micros("received_at")).alias("wait"))
    days = files.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("n_files"), F.count("wait").alias("n_landed"),
        (F.avg("wait") / 1e6).alias("avg_latency_seconds"), (F.max("wait") / 1e6).alias("max_latency_seconds"))
    return _with_waits(files.filter("wait is not null"), ["received_date"], days, "p95_latency_seconds").select(
        "received_date", "n_files", "n_landed", "avg_latency_seconds", "p95_latency_seconds", "max_latency_seconds")


def handovers(events: DataFrame) -> DataFrame:
    """(from_processor, to_processor, wait in microseconds) between following events of a flowfile."""
    following = Window.partitionBy("flowfile_uuid").orderBy("event_ts", "event_id")
    steps = distinct_events(events).select(
        F.col("processor_id").alias("from_processor"), "event_ts",
        F.lead(F.struct("processor_id", "event_ts")).over(following).alias("next"))
    return steps.filter("next is not null").select(
        "from_processor", F.col("next.processor_id").alias("to_processor"),
        (F.unix_micros("next.event_ts") - F.unix_micros("event_ts")).alias("wait"))


def processor_handover_waits(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """How often items pass between two processors, and how long they wait."""
    root = root or fresh_location(spark, "handovers")
    steps = store_and_read(handovers(source_table(spark, source_dir, "flow_events")), f"{root}/steps")
    keys = ["from_processor", "to_processor"]
    pairs = steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_handovers"), (F.avg("wait") / 1e6).alias("avg_wait_seconds"),
                                     (F.max("wait") / 1e6).alias("max_wait_seconds"))
    return _with_waits(steps, keys, pairs, "p95_wait_seconds").select(
        *keys, "n_handovers", "avg_wait_seconds", "p95_wait_seconds", "max_wait_seconds")


# --------------------------------------------------------------------------- nodes and users

def cluster_health_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beats, full queues, errors and failing requests of each node, hour by hour."""
    beats = source_table(spark, source_dir, "node_heartbeats").select("node_id", F.col("beat_at").alias("ts"))
    status = source_table(spark, source_dir, "queue_status")
    full = ((F.col("queued_count") >= F.col("threshold_count"))
            | F.coalesce(F.col("queued_bytes") >= F.col("threshold_bytes"), F.lit(False)))
    records = applogs.parse_record_headers(source_table(spark, source_dir, "app_log").dropDuplicates(["file_name", "line_no"]))
    requests = weblogs.parsed_requests(spark, source_dir)

    def hourly(rows: DataFrame, ts: str, **measures: Column) -> DataFrame:
        return (rows.filter(F.col(ts).isNotNull()).groupBy("node_id", utc_hour(ts).alias("hour_start"))
                .agg(*(m.alias(name) for name, m in measures.items())))

    parts = [
        hourly(beats, "ts", n_beats=F.count_distinct("ts")),
        hourly(status, "sampled_at", n_full_queues=F.count_distinct(F.when(full, F.col("connection_id")))),
        hourly(records.withColumn("node_id", node_of("file_name")), "ts", n_error_records=F.count_if(F.col("level") == "ERROR")),
        hourly(requests.withColumn("node_id", node_of("file_name")), "ts", n_requests=F.count(F.lit(1)),
               n_server_errors=F.count_if(F.col("status") >= 500)),
    ]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part, allowMissingColumns=True)
    measures = joined.columns[2:]
    return joined.groupBy("node_id", "hour_start").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))


def group_access_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, errors and distinct users per day and user group."""
    rules = source_table(spark, source_dir, "identity_rules")
    unit = F.regexp_extract("user_name", ", OU=([^,]*)", 1)
    group, _ = weblogs.mapped_name(rules, "group", F.when(unit != "", unit))
    user, _ = weblogs.mapped_name(rules, "identity", F.col("user_name"))
    requests = weblogs.parsed_requests(spark, source_dir).select(
        utc_date("ts").alias("access_date"), group.alias("group_name"), user.alias("user"), "status")
    return requests.groupBy("access_date", "group_name").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.count_distinct("user").alias("n_users"))


# --------------------------------------------------------------------------- log archives

def archive_expiry(archives: DataFrame, max_files: int, max_total_bytes: int) -> DataFrame:
    """Mark each node's archives (node_id, file_name, chunk, bytes) beyond its newest ones or their total size."""
    newest = Window.partitionBy("node_id").orderBy(F.desc("file_name"), F.desc("chunk"))
    total = F.sum("bytes").over(newest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return archives.select("node_id", "file_name", "chunk", "bytes",
                           ((F.row_number().over(newest) > max_files) | (total > max_total_bytes)).alias("expired"))


def expire_log_archives(spark: SparkSession, source_dir: str, max_files: int = 30, max_total_bytes: int = 100 * MEBIBYTE,
                        root: str | None = None) -> DataFrame:
    """Roll the application log into archives, then delete those that the limits expire."""
    root = root or fresh_location(spark, "expire_archives")
    lines = applogs.roll_logs(spark, source_dir, root=root)
    archives = lines.groupBy(node_of("file_name").alias("node_id"), "file_name", "chunk").agg(F.sum("bytes").alias("bytes"))
    marked = store_and_read(archive_expiry(archives, max_files, max_total_bytes), f"{root}/expiry")
    expired = {(r.file_name, r.chunk) for r in marked.filter("expired").select("file_name", "chunk").toLocalIterator()}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/archive")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(path):
        name = unquote(folder.getPath().getName().removeprefix("source_file="))
        for chunk in fs.listStatus(folder.getPath()) if folder.isDirectory() else []:
            if (name, int(chunk.getPath().getName().removeprefix("chunk="))) in expired:
                fs.delete(chunk.getPath(), True)  # written by this run just before
    return marked


# --------------------------------------------------------------------------- reference SQL

CLUSTER_HEALTH_SQL = f"""
WITH {applogs.RECORDS_CTE}, {weblogs.PARSED_REQUESTS_CTE},
parts AS (
  SELECT node_id, beat_at AS ts, count(DISTINCT beat_at) AS beats, 0 AS queues, 0 AS errors, 0 AS requests, 0 AS failed FROM node_heartbeats GROUP BY ALL
  UNION ALL
  SELECT split_part(file_name, '/', 1), ts, 0, 0, count(*) FILTER (WHERE level = 'ERROR'), 0, 0 FROM records GROUP BY ALL
  UNION ALL
  SELECT split_part(file_name, '/', 1), ts, 0, 0, 0, count(*), count(*) FILTER (WHERE status >= 500) FROM parsed WHERE parsed GROUP BY ALL
  UNION ALL
  SELECT node_id, time_bucket(INTERVAL 1 HOUR, sampled_at), 0,
         count(DISTINCT connection_id) FILTER (WHERE queued_count >= threshold_count OR queued_bytes >= threshold_bytes), 0, 0, 0
  FROM queue_status GROUP BY ALL)
SELECT node_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, CAST(sum(beats) AS BIGINT) AS n_beats, CAST(sum(queues) AS BIGINT) AS n_full_queues,
       CAST(sum(errors) AS BIGINT) AS n_error_records, CAST(sum(requests) AS BIGINT) AS n_requests, CAST(sum(failed) AS BIGINT) AS n_server_errors
FROM parts WHERE ts IS NOT NULL GROUP BY ALL"""

LATENCY_SQL = """
WITH r AS (SELECT flowfile_uuid, min(event_ts) AS got FROM flow_events WHERE event_type = 'RECEIVE' GROUP BY 1),
p AS (SELECT DISTINCT b.flowfile_uuid, r.got, b._source, b._batch_id FROM file_batches b JOIN r USING (flowfile_uuid)),
l AS (SELECT p.*, (SELECT min(committed_at) FROM silver_loads s WHERE s._source = p._source AND s._batch_id = p._batch_id
                   AND s.started_at >= p.got) AS done FROM p),
f AS (SELECT flowfile_uuid, got, CASE WHEN count(*) = count(done) THEN (epoch_us(max(done)) - epoch_us(got)) / 1e6 END AS s
      FROM l GROUP BY 1, 2)
SELECT CAST(timezone('UTC', got) AS DATE) AS received_date, count(*) AS n_files, count(s) AS n_landed,
       round(avg(s), 3) AS avg_latency_seconds, quantile_disc(s, 0.95) AS p95_latency_seconds, max(s) AS max_latency_seconds
FROM f GROUP BY 1"""

HANDOVER_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM flow_events),
n AS (SELECT processor_id AS from_processor, lead(processor_id) OVER w AS to_processor, lead(event_id) OVER w AS following,
             (epoch_us(lead(event_ts) OVER w) - epoch_us(event_ts)) / 1e6 AS s
      FROM e WINDOW w AS (PARTITION BY flowfile_uuid ORDER BY event_ts, event_id))
SELECT from_processor, to_processor, count(*) AS n_handovers, round(avg(s), 3) AS avg_wait_seconds,
       quantile_disc(s, 0.95) AS p95_wait_seconds, max(s) AS max_wait_seconds
FROM n WHERE following IS NOT NULL GROUP BY 1, 2"""
