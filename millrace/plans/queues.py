"""Queue status and node heartbeat reports of the ingest service.

The service samples every connection (queue) once a minute and every node
beats every five seconds.  These jobs keep the status history compact,
flag and forecast back pressure, summarise capacity and throughput, and
find silences between heartbeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.timeparts import utc_date, utc_hour, utc_minute
from millrace.operators import sessions
from millrace.operators.layout import file_count
from millrace.session import fresh_location
from millrace.sources.tables import read_table, source_table, write_table

HEARTBEAT_GAP_SECONDS = 40.0  # 8 missed beats at a 5-second interval


def _status(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "queue_status")


def last_sample_per_minute(status: DataFrame, keep_minutes: int | None = 1440) -> DataFrame:
    """Each connection's last sample per minute, for its newest ``keep_minutes`` minutes.

    The last sample has the greatest sampled_at, then queued_count, then
    queued_bytes (null lowest); one ``max(struct)`` aggregate picks it.
    """
    last = (status.groupBy("connection_id", utc_minute("sampled_at").alias("minute"))
            .agg(F.max(F.struct("sampled_at", "queued_count", "queued_bytes",
                                "input_count", "output_count")).alias("s"))
            .select("connection_id", "minute", "s.*"))
    if keep_minutes is None:
        return last
    newest = Window.partitionBy("connection_id").orderBy(F.desc("minute"))
    return (last.withColumn("_rank", F.row_number().over(newest))
            .filter(F.col("_rank") <= keep_minutes).drop("_rank"))


def pressure_flags(status: DataFrame) -> DataFrame:
    """Count and byte limit flags per distinct sample; reaching the limit counts."""
    d = status.distinct()
    count_reached = F.col("queued_count") >= F.col("threshold_count")
    bytes_reached = F.coalesce(F.col("queued_bytes") >= F.col("threshold_bytes"), F.lit(False))
    return d.select("connection_id", "sampled_at", "queued_count", "queued_bytes",
                    count_reached.alias("count_reached"), bytes_reached.alias("bytes_reached"),
                    (count_reached | bytes_reached).alias("flagged"))


def forecast(status: DataFrame, lookback_s: int = 300, horizon_s: int = 180,
             min_r2: float = 0.90) -> DataFrame:
    """Least-squares trend of each queue over its last ``lookback_s`` seconds.

    x is seconds from the connection's last sample T (so x <= 0), y the
    queued count.  Fewer than two distinct x give nulls; a constant y gives
    slope 0 and the constant as forecast; a fit with r2 below ``min_r2``
    gives no forecast.  Time to the limit is 0 when the fitted value at T is
    already at the limit, else (limit - intercept) / slope for a rising queue.
    """
    ends = status.groupBy("connection_id").agg(F.max("sampled_at").alias("_T"))
    pts = (status.join(ends, "connection_id")
           .withColumn("x", (F.unix_micros("sampled_at") - F.unix_micros("_T")) / F.lit(1e6))
           .filter(F.col("x") >= -lookback_s).distinct()
           .withColumn("y", F.col("queued_count").cast("double")))
    fit = pts.groupBy("connection_id").agg(
        F.max("_T").alias("last_sampled_at"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("x").alias("_nx"),
        F.min("y").alias("_ymin"), F.max("y").alias("_ymax"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.regr_r2("y", "x").alias("_r2"),
        F.max(F.when(F.col("x") == 0, F.col("threshold_count"))).alias("_limit"))
    enough = F.col("_nx") >= 2
    constant = F.col("_ymin") == F.col("_ymax")
    slope = F.when(enough & constant, F.lit(0.0)).when(enough, F.col("_slope"))
    r2 = F.when(enough & ~constant, F.col("_r2"))
    good = enough & ~constant & (F.col("_r2") >= min_r2)
    fc = (F.when(enough & constant, F.col("_ymin"))
          .when(good, F.col("_icpt") + F.lit(float(horizon_s)) * F.col("_slope")))
    stl = (F.when(good & (F.col("_icpt") >= F.col("_limit")), F.lit(0.0))
           .when(good & (F.col("_slope") > 0), (F.col("_limit") - F.col("_icpt")) / F.col("_slope")))
    return fit.select("connection_id", "last_sampled_at", "n_points", slope.alias("slope"),
                      r2.alias("r2"), fc.alias("forecast_count"), stl.alias("seconds_to_limit"))


def capacity(status: DataFrame) -> DataFrame:
    """Highest fill and flagged minutes per connection and UTC day."""
    d = status.distinct()
    flagged = ((F.col("queued_count") >= F.col("threshold_count"))
               | F.coalesce(F.col("queued_bytes") >= F.col("threshold_bytes"), F.lit(False)))
    return (d.withColumn("_minute", utc_minute("sampled_at"))
            .groupBy("connection_id", utc_date("sampled_at").alias("sample_date"))
            .agg(F.max(F.try_divide("queued_count", "threshold_count")).alias("max_fill"),
                 F.count_distinct("_minute").alias("n_minutes"),
                 F.count_distinct(F.when(flagged, F.col("_minute"))).alias("n_flagged_minutes")))


def hourly_throughput(status: DataFrame) -> DataFrame:
    """Items in and out and peak backlog per connection and UTC hour of kept samples."""
    kept = last_sample_per_minute(status.distinct())
    return (kept.groupBy("connection_id", utc_hour("minute").alias("hour"))
            .agg(F.sum("input_count").alias("items_in"), F.sum("output_count").alias("items_out"),
                 F.max("queued_count").alias("peak_queued"), F.count(F.lit(1)).alias("n_minutes")))


def depth_percentiles(status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of queued count per connection (rank error 1/accuracy)."""
    pct = F.percentile_approx("queued_count", [0.5, 0.95], accuracy)
    return (status.distinct().groupBy("connection_id")
            .agg(F.count(F.lit(1)).alias("n_samples"), pct.alias("_p"))
            .select("connection_id", "n_samples", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95")))


def level_shifts(status: DataFrame, samples: int = 30, spreads: int = 5) -> DataFrame:
    """Moments when a queue's depth moved to another level: (connection_id, shift_at, level_before, level_after).

    Each minute's last sample is compared as the first of ``samples`` with as many
    before it.  The means must differ by ``spreads`` times the spread within
    both groups, and by more than at any sample near by.  Sums of whole numbers
    decide, so rounding doesn't.
    """
    kept = last_sample_per_minute(status, keep_minutes=None)
    exact = F.col("queued_count").cast("decimal(19,0)")
    own = Window.partitionBy("connection_id").orderBy("sampled_at")
    before, after = own.rowsBetween(-samples, -1), own.rowsBetween(0, samples - 1)
    sums = kept.select("connection_id", "sampled_at", *(
        column.over(frame).alias(f"{name}_{side}") for side, frame in (("before", before), ("after", after))
        for name, column in (("n", F.count(F.lit(1))), ("sum", F.sum("queued_count")), ("squares", F.sum(exact * exact)))))
    full = (F.col("n_before") == samples) & (F.col("n_after") == samples)
    jumps = sums.withColumn("jump", F.when(full, F.abs(F.col("sum_before") - F.col("sum_after"))))

    def square(column: str) -> Column:
        value = F.col(column).cast("decimal(19,0)")
        return value * value

    within = samples * (F.col("squares_before") + F.col("squares_after")) - square("sum_before") - square("sum_after")
    highest = [F.coalesce(F.max("jump").over(own.rowsBetween(*rows)), F.lit(-1)) for rows in ((1 - samples, -1), (1, samples - 1))]
    return (jumps.withColumn("earlier", highest[0]).withColumn("later", highest[1])
            .filter((F.col("jump") > 0) & (2 * square("jump") >= spreads ** 2 * within)
                    & (F.col("jump") > F.col("earlier")) & (F.col("jump") >= F.col("later")))
            .select("connection_id", F.col("sampled_at").alias("shift_at"), (F.col("sum_before") / samples).alias("level_before"),
                    (F.col("sum_after") / samples).alias("level_after")))


def node_gaps(beats: DataFrame) -> DataFrame:
    """Silences longer than 40 seconds between a node's distinct beats."""
    distinct_beats = beats.select("node_id", "beat_at").distinct()
    return sessions.gaps(distinct_beats, ["node_id"], "beat_at", HEARTBEAT_GAP_SECONDS)


def availability(beats: DataFrame) -> DataFrame:
    """Beats and gaps per node and UTC day; a gap counts on its start day."""
    distinct_beats = beats.select("node_id", "beat_at").distinct()
    per_day = (distinct_beats.groupBy("node_id", utc_date("beat_at").alias("beat_date"))
               .agg(F.count(F.lit(1)).alias("n_beats")))
    g = (node_gaps(beats).groupBy("node_id", utc_date("gap_start").alias("beat_date"))
         .agg(F.count(F.lit(1)).alias("n_gaps"), F.sum("gap_seconds").alias("gap_seconds"),
              F.max("gap_seconds").alias("longest_gap_seconds")))
    return (per_day.join(g, ["node_id", "beat_date"], "left")
            .select("node_id", "beat_date", "n_beats",
                    F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"),
                    F.coalesce("gap_seconds", F.lit(0.0)).alias("gap_seconds"),
                    F.coalesce("longest_gap_seconds", F.lit(0.0)).alias("longest_gap_seconds")))


def zorder_values(df: DataFrame, cols: tuple[str, str], bits: int = 16) -> DataFrame:
    """Add ``z_value``: the two columns' bucket bits interleaved, first column's bit first.

    Buckets are floor((v - min) * 2^bits / (max - min)) by whole-number
    division, capped at 2^bits - 1; nulls and constant or all-null columns
    give bucket 0.  The column ranges come from one aggregate row.
    """
    stats = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    top = (1 << bits) - 1
    buckets = []
    for i, c in enumerate(cols):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None or hi is None or lo == hi:
            buckets.append(F.lit(0).cast("long"))
            continue
        whole = F.call_function("div", (F.col(c).cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")) * F.lit(1 << bits),
                                F.lit(hi - lo).cast("decimal(20,0)"))
        b = F.least(whole, F.lit(top).cast("long"))
        buckets.append(F.when(F.col(c).isNull(), F.lit(0).cast("long")).otherwise(b))
    staged = df.withColumn("_za", buckets[0]).withColumn("_zb", buckets[1])
    a, b = F.col("_za"), F.col("_zb")
    z = F.lit(0).cast("long")
    for i in range(bits):  # bit i of each bucket goes to positions 2i+1 (first) and 2i (second)
        z = (z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(F.lit(1)), 2 * i + 1))
             .bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), 2 * i)))
    return staged.withColumn("z_value", z).drop("_za", "_zb")


def write_clustered(df: DataFrame, path: str, n_files: int) -> None:
    """Write rows in z_value order, each file holding one contiguous z range."""
    (df.repartitionByRange(n_files, "z_value").sortWithinPartitions("z_value")
     .write.mode("overwrite").parquet(path))


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Rows, ranges and null counts per stored data file of a queue status table."""
    t = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file_path"))
    return t.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("sampled_at").alias("min_sampled_at"), F.max("sampled_at").alias("max_sampled_at"),
        F.min("queued_count").alias("min_queued_count"), F.max("queued_count").alias("max_queued_count"),
        F.count_if(F.col("queued_bytes").isNull()).alias("n_null_queued_bytes"))


# --------------------------------------------------------------------------- jobs

def status_history_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last sample per connection and minute for the newest 1,440 minutes."""
    return (last_sample_per_minute(_status(spark, source_dir))
            .select("connection_id", "minute", "sampled_at", "queued_count", "queued_bytes"))


def backpressure_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples at their item or byte back-pressure limit."""
    return pressure_flags(_status(spark, source_dir))


def backpressure_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-minute trend per queue: size in three minutes and time to the limit."""
    return forecast(_status(spark, source_dir))


def queue_capacity_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest fill and back-pressured minutes per connection and day."""
    return capacity(_status(spark, source_dir))


def queue_throughput_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly items in and out and peak backlog per connection."""
    return hourly_throughput(_status(spark, source_dir))


def approx_queue_depth_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of queued count per connection."""
    return depth_percentiles(_status(spark, source_dir))


def queue_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the depth of a queue suddenly moved to another level."""
    return level_shifts(_status(spark, source_dir))


def heartbeat_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silences over 40 seconds between a node's heartbeats."""
    return node_gaps(source_table(spark, source_dir, "node_heartbeats"))


def node_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beats and silences per node and day."""
    return availability(source_table(spark, source_dir, "node_heartbeats"))


def zorder_cluster(spark: SparkSession, source_dir: str, n_files: int | None = None,
                   root: str | None = None) -> DataFrame:
    """Queue samples clustered by (queued_count, queued_bytes) z-order into files."""
    n_files = n_files or file_count(_status(spark, source_dir))
    root = root or fresh_location(spark, "zorder")
    rows = _status(spark, source_dir).select("connection_id", "sampled_at", "queued_count",
                                             "queued_bytes")
    write_clustered(zorder_values(rows, ("queued_count", "queued_bytes")), f"{root}/queue_status",
                    n_files)
    return read_table(spark, f"{root}/queue_status")


def file_statistics(spark: SparkSession, source_dir: str, n_files: int | None = None,
                    root: str | None = None) -> DataFrame:
    """Per-file statistics of queue status stored as ``n_files`` files."""
    n_files = n_files or file_count(_status(spark, source_dir))
    root = root or fresh_location(spark, "file_stats")
    write_table(_status(spark, source_dir).repartition(n_files), f"{root}/queue_status")
    return file_stats(spark, f"{root}/queue_status")


# --------------------------------------------------------------------------- reference SQL

STATUS_HISTORY_CTE = """
d AS (SELECT DISTINCT * FROM queue_status),
m AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, sampled_at) AS minute,
             row_number() OVER (PARTITION BY connection_id, time_bucket(INTERVAL 1 MINUTE, sampled_at)
                                ORDER BY sampled_at DESC, queued_count DESC, queued_bytes DESC NULLS LAST,
                                         input_count DESC, output_count DESC) AS rn
      FROM d),
per_minute AS (SELECT * FROM m WHERE rn = 1),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY minute DESC) AS r2
                        FROM per_minute) WHERE r2 <= 1440)
"""

STATUS_HISTORY_SQL = "WITH " + STATUS_HISTORY_CTE + """
SELECT connection_id, minute, sampled_at, queued_count, queued_bytes FROM kept"""

BACKPRESSURE_FLAGS_SQL = """
SELECT connection_id, sampled_at, queued_count, queued_bytes,
       queued_count >= threshold_count AS count_reached,
       coalesce(queued_bytes >= threshold_bytes, false) AS bytes_reached,
       queued_count >= threshold_count OR coalesce(queued_bytes >= threshold_bytes, false) AS flagged
FROM (SELECT DISTINCT * FROM queue_status)"""

CAPACITY_SQL = """
SELECT connection_id, CAST(timezone('UTC', sampled_at) AS DATE) AS sample_date,
       max(queued_count / threshold_count) AS max_fill,
       count(DISTINCT time_bucket(INTERVAL 1 MINUTE, sampled_at)) AS n_minutes,
       count(DISTINCT CASE WHEN queued_count >= threshold_count
                            OR coalesce(queued_bytes >= threshold_bytes, false)
                           THEN time_bucket(INTERVAL 1 MINUTE, sampled_at) END) AS n_flagged_minutes
FROM (SELECT DISTINCT * FROM queue_status) GROUP BY 1, 2"""

THROUGHPUT_SQL = "WITH " + STATUS_HISTORY_CTE + """
SELECT connection_id, time_bucket(INTERVAL 1 HOUR, minute) AS hour, sum(input_count) AS items_in,
       sum(output_count) AS items_out, max(queued_count) AS peak_queued, count(*) AS n_minutes
FROM kept GROUP BY 1, 2"""

HEARTBEAT_GAPS_CTE = """
b AS (SELECT DISTINCT node_id, beat_at FROM node_heartbeats),
l AS (SELECT node_id, lag(beat_at) OVER (PARTITION BY node_id ORDER BY beat_at) AS gap_start,
             beat_at AS gap_end FROM b),
g AS (SELECT node_id, gap_start, gap_end,
             (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
      FROM l WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 40)
"""

HEARTBEAT_GAPS_SQL = "WITH " + HEARTBEAT_GAPS_CTE + "SELECT * FROM g"

AVAILABILITY_SQL = "WITH " + HEARTBEAT_GAPS_CTE + """,
days AS (SELECT node_id, CAST(timezone('UTC', beat_at) AS DATE) AS beat_date, count(*) AS n_beats
         FROM b GROUP BY 1, 2),
gd AS (SELECT node_id, CAST(timezone('UTC', gap_start) AS DATE) AS beat_date, count(*) AS n_gaps,
              sum(gap_seconds) AS gap_seconds, max(gap_seconds) AS longest_gap_seconds FROM g GROUP BY 1, 2)
SELECT d.node_id, d.beat_date, d.n_beats, coalesce(gd.n_gaps, 0) AS n_gaps,
       coalesce(gd.gap_seconds, 0.0) AS gap_seconds, coalesce(gd.longest_gap_seconds, 0.0) AS longest_gap_seconds
FROM days d LEFT JOIN gd USING (node_id, beat_date)"""

ZORDER_SQL = """
WITH r AS (SELECT min(queued_count) AS lo_c, max(queued_count) AS hi_c,
                  min(queued_bytes) AS lo_b, max(queued_bytes) AS hi_b FROM queue_status),
bk AS (
  SELECT q.connection_id, q.sampled_at, q.queued_count, q.queued_bytes,
         CASE WHEN r.hi_c IS NULL OR r.hi_c = r.lo_c OR q.queued_count IS NULL THEN 0
              ELSE least(CAST(floor(CAST(q.queued_count - r.lo_c AS HUGEINT) * 65536 / (r.hi_c - r.lo_c)) AS BIGINT), 65535) END AS a,
         CASE WHEN r.hi_b IS NULL OR r.hi_b = r.lo_b OR q.queued_bytes IS NULL THEN 0
              ELSE least(CAST(floor(CAST(q.queued_bytes - r.lo_b AS HUGEINT) * 65536 / (r.hi_b - r.lo_b)) AS BIGINT), 65535) END AS b
  FROM queue_status q, r)
SELECT connection_id, sampled_at, queued_count, queued_bytes,
       CAST(list_sum([(((a >> i) & 1) << (2 * i + 1)) + (((b >> i) & 1) << (2 * i)) FOR i IN range(16)]) AS BIGINT) AS z_value
FROM bk"""

LEVEL_SHIFTS_SQL = """
WITH kept AS (SELECT connection_id, sampled_at, queued_count::HUGEINT AS q FROM (
  SELECT *, row_number() OVER (PARTITION BY connection_id, time_bucket(INTERVAL 1 MINUTE, sampled_at)
                               ORDER BY sampled_at DESC, queued_count DESC) AS place FROM queue_status) WHERE place = 1),
sums AS (SELECT *, count(*) OVER b AS nb, count(*) OVER a AS na, sum(q) OVER b AS sb, sum(q) OVER a AS sa,
                sum(q * q) OVER b AS qb, sum(q * q) OVER a AS qa FROM kept
         WINDOW b AS (PARTITION BY connection_id ORDER BY sampled_at ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
                a AS (PARTITION BY connection_id ORDER BY sampled_at ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)),
jumps AS (SELECT *, CASE WHEN nb = 30 AND na = 30 THEN abs(sb - sa) END AS jump FROM sums),
near AS (SELECT *, coalesce(max(jump) OVER (PARTITION BY connection_id ORDER BY sampled_at ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING), -1) AS earlier,
                coalesce(max(jump) OVER (PARTITION BY connection_id ORDER BY sampled_at ROWS BETWEEN 1 FOLLOWING AND 29 FOLLOWING), -1) AS later
         FROM jumps)
SELECT connection_id, sampled_at AS shift_at, sb / 30 AS level_before, sa / 30 AS level_after FROM near
WHERE jump > 0 AND 2 * jump * jump >= 25 * (30 * (qb + qa) - sb * sb - sa * sa) AND jump > earlier AND jump >= later"""
