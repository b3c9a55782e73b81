"""Web request log of the ingest service's interface.

Raw lines are parsed once into typed fields (unparsable lines kept and
flagged) and the reports read the parsed rows: sessions, hourly error
rates, top paths, approximate distinct clients and size quantiles, and user
name normalisation by ordered pattern rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.timeparts import utc_date, utc_hour
from millrace.operators import sessions
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Any character may occur in the text fields, line breaks included.
# client - user [dd/MMM/yyyy:HH:mm:ss +zzzz] "request" status bytes "referrer" "agent"
REQUEST_LINE = (
    r'(?s)^(\S+) - (.+?) \[([0-9]{2}/(?:' + MONTHS + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*)"\z')
REQUEST_FIELDS = ["client", "user", "time", "request", "status", "bytes", "referrer", "agent"]
SESSION_GAP_SECONDS = 30 * 60
# Sketches of 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14

PARSED_COLUMNS = ["file_name", "line_no", "client", "user_name", "ts", "method", "path", "protocol",
                  "status", "bytes", "referrer", "agent", "parsed"]


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of each request line; a line failing anywhere has parsed false.

    Each (file_name, line_no) is kept once.  ``user`` and ``referrer`` '-'
    become null; the time is an instant in UTC.  The request splits into
    method (before the first space), protocol (after the last space) and
    path (in between).
    """
    return parse_request_fields(lines.dropDuplicates(["file_name", "line_no"]))


def parse_request_fields(d: DataFrame) -> DataFrame:
    """Parse every request line as it comes (no de-duplication); see ``parse_request_lines``."""
    # The line is matched once, with a mark between its fields: the line's hash, which the line itself can't hold.
    # Each step names what the next one uses more than once, so that nothing is computed again for every column.
    marked = d.select("file_name", "line_no", "line", F.concat(F.lit("<"), F.hex(F.xxhash64("line")), F.lit(">")).alias("_mark"))
    between = F.concat_ws("", *[c for i in range(len(REQUEST_FIELDS)) for c in (F.lit(f"${i + 1}"), F.col("_mark"))])
    split = marked.select("file_name", "line_no", F.split(F.regexp_replace("line", F.lit(REQUEST_LINE), between), F.col("_mark"), -1).alias("_all"))
    # One piece, the line itself, if it doesn't match; it has no second field and so no time.
    fields = split.select("file_name", "line_no", *[F.get("_all", F.lit(i)).alias(f"_{name}") for i, name in enumerate(REQUEST_FIELDS)])
    g = {name: F.col(f"_{name}") for name in REQUEST_FIELDS}
    typed = fields.select("*", F.try_to_timestamp(g["time"], F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("_ts"),
                          g["status"].try_cast("int").alias("_code"), g["bytes"].try_cast("bigint").alias("_size"))
    ok = F.col("_ts").isNotNull() & F.col("_code").isNotNull() & F.col("_size").isNotNull()
    req = g["request"]
    method, protocol = F.substring_index(req, " ", 1), F.substring_index(req, " ", -1)
    path_length = F.length(req) - F.length(method) - F.length(protocol) - 2  # below 0 without a second space

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return typed.select(
        "file_name", "line_no",
        keep(g["client"]).alias("client"),
        keep(F.when(g["user"] != "-", g["user"])).alias("user_name"),
        keep(F.col("_ts")).alias("ts"),
        keep(method).alias("method"),
        keep(F.when(path_length >= 0, F.substring(req, F.length(method) + 2, path_length))).alias("path"),
        keep(F.when(F.instr(req, " ") > 0, protocol)).alias("protocol"),
        keep(F.col("_code")).alias("status"),
        keep(F.col("_size")).alias("bytes"),
        keep(F.when(g["referrer"] != "-", g["referrer"])).alias("referrer"),
        keep(g["agent"]).alias("agent"),
        ok.alias("parsed"))


def parsed_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed request rows with parsed true (not stored)."""
    return parse_request_lines(source_table(spark, source_dir, "request_log")).filter("parsed")


def request_sessions_of(requests: DataFrame) -> DataFrame:
    """Sessions per (client, user): a gap over 30 minutes starts a new one."""
    return sessions.session_totals(requests, ["client", "user_name"], "ts", SESSION_GAP_SECONDS, {
        "n_requests": F.lit(1), "total_bytes": F.col("bytes"), "n_errors": (F.col("status") >= 400).cast("int")})


def error_rates(requests: DataFrame) -> DataFrame:
    """Requests and client/server error rates per UTC hour."""
    agg = requests.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status").between(400, 499)).alias("n_client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("n_server_errors"))
    return agg.withColumn("error_rate", (F.col("n_client_errors") + F.col("n_server_errors"))
                          / F.col("n_requests"))


def top_paths(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested paths per UTC day; ties by path in byte order."""
    per_path = requests.groupBy(utc_date("ts").alias("day"), "path").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_errors"))
    w = Window.partitionBy("day").orderBy(F.desc("n_requests"), F.asc("path"))
    return (per_path.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "path", "n_requests", "n_errors"))


def distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog++ distinct clients per UTC day."""
    return requests.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("client", rsd).alias("approx_clients"))


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Exact requests and a mergeable sketch of the clients per UTC day."""
    return requests.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.hll_sketch_agg("client", F.lit(SKETCH_BITS)).alias("clients"))


def reach_by_range(days: DataFrame) -> DataFrame:
    """Requests and distinct clients of every range of days, from one sketch per day.

    The days from each first day on are merged one after the other, so each
    range takes a single merge.
    """
    later = days.select(F.col("day").alias("first_day")).join(days, F.col("day") >= F.col("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return later.select("first_day", F.col("day").alias("last_day"), F.sum("n_requests").over(so_far).alias("n_requests"),
                        F.hll_sketch_estimate(F.hll_union_agg("clients").over(so_far)).alias("approx_clients"))


def size_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of response bytes per status class."""
    pct = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (requests.groupBy((F.floor(F.col("status") / 100) * 100).cast("int").alias("status_class"))
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("status_class", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def identity_expression(rules: list, name: Column) -> tuple[Column, Column]:
    """(identity, rule_id) for a name under ordered rules: first full match wins."""
    identity, rule_id = name, F.lit(None).cast("int")
    for r in reversed(rules):
        pattern = rf"^(?:{r['pattern']})\z"
        rewritten = F.regexp_replace(name, F.lit(pattern), F.lit(r["replacement"]))
        if r["transform"] == "UPPER":
            rewritten = F.upper(rewritten)
        elif r["transform"] == "LOWER":
            rewritten = F.lower(rewritten)
        hit = name.rlike(pattern)
        identity = F.when(hit, rewritten).otherwise(identity)
        rule_id = F.when(hit, F.lit(r["rule_id"]).cast("int")).otherwise(rule_id)
    return identity, rule_id


def mapped_name(rules_table: DataFrame, kind: str, name: Column) -> tuple[Column, Column]:
    """(normalised name, rule_id) by the ordered rules of ``kind``.

    The rules are configuration; they are read once and compiled into one
    chained expression, so matching runs inside the JVM without a join.
    """
    return identity_expression(rules_table.filter(F.col("kind") == kind).orderBy("rule_id").collect(), name)


def map_names(names: DataFrame, rules_table: DataFrame, kind: str = "identity") -> DataFrame:
    """Normalise distinct user names with the ordered rules of ``kind``."""
    identity, rule_id = mapped_name(rules_table, kind, F.col("user_name"))
    return names.select("user_name", identity.alias("identity"), rule_id.alias("rule_id"))


# --------------------------------------------------------------------------- jobs

def request_log_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parse the request log; stored partitioned by UTC day, bad lines flagged."""
    root = root or fresh_location(spark, "request_log")
    parsed = parse_request_lines(source_table(spark, source_dir, "request_log"))
    stored = store_and_read(parsed.withColumn("day", utc_date("ts")), f"{root}/requests",
                            partition_by=["day"])
    return stored.select(*PARSED_COLUMNS)


def request_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each client and user separated by 30 idle minutes."""
    return request_sessions_of(parsed_requests(spark, source_dir)).select(
        "client", "user_name", "session_start", "session_end", "n_requests", "total_bytes", "n_errors")


def request_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly request volume and error rates."""
    return error_rates(parsed_requests(spark, source_dir))


def request_top_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty most requested paths per day."""
    return top_paths(parsed_requests(spark, source_dir))


def approx_distinct_clients_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct clients per day."""
    return distinct_clients(parsed_requests(spark, source_dir))


def client_reach_by_period(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Distinct clients over any range of days, answered from the summaries stored per day."""
    root = root or fresh_location(spark, "client_reach")
    return reach_by_range(store_and_read(daily_client_sketches(parsed_requests(spark, source_dir)), f"{root}/days"))


def approx_request_bytes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate response size quantiles per status class."""
    return size_quantiles(parsed_requests(spark, source_dir))


def map_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user names mapped by the identity rules."""
    names = (parse_request_lines(source_table(spark, source_dir, "request_log"))
             .filter(F.col("user_name").isNotNull()).select("user_name").distinct())
    return map_names(names, source_table(spark, source_dir, "identity_rules"))


# --------------------------------------------------------------------------- reference SQL

PARSED_REQUESTS_CTE = r"""
dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS dup
                      FROM request_log) WHERE dup = 1),
rx AS (SELECT file_name, line_no,
              regexp_extract(line, '^(\S+) - (.+?) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*)"$',
                             ['client', 'usr', 'tm', 'req', 'st', 'by', 'ref', 'agent']) AS g,
              regexp_matches(line, '^(\S+) - (.+?) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*)"\z') AS m
       FROM dl),
ty AS (SELECT *, try_strptime(g.tm, '%d/%b/%Y:%H:%M:%S %z') AS ts0, TRY_CAST(g.st AS INTEGER) AS st,
              TRY_CAST(g.by AS BIGINT) AS nb FROM rx),
req AS (SELECT *, m AND ts0 IS NOT NULL AND st IS NOT NULL AND nb IS NOT NULL AS ok FROM ty),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN ok THEN g.client END AS client,
         CASE WHEN ok AND g.usr <> '-' THEN g.usr END AS user_name,
         CASE WHEN ok THEN ts0 END AS ts,
         CASE WHEN ok THEN regexp_extract(g.req, '^([^ ]*)', 1) END AS method,
         CASE WHEN ok AND regexp_matches(g.req, '^[^ ]* .* [^ ]*$') THEN regexp_extract(g.req, '^[^ ]* (.*) [^ ]*$', 1) END AS path,
         CASE WHEN ok AND strpos(g.req, ' ') > 0 THEN regexp_extract(g.req, ' ([^ ]*)$', 1) END AS protocol,
         CASE WHEN ok THEN st END AS status,
         CASE WHEN ok THEN nb END AS bytes,
         CASE WHEN ok AND g.ref <> '-' THEN g.ref END AS referrer,
         CASE WHEN ok THEN g.agent END AS agent,
         coalesce(ok, false) AS parsed
  FROM req),
good AS (SELECT * FROM parsed WHERE parsed)
"""

REQUEST_LOG_SQL = "WITH " + PARSED_REQUESTS_CTE + "SELECT * FROM parsed"

REQUEST_SESSIONS_SQL = "WITH " + PARSED_REQUESTS_CTE + """,
s AS (SELECT *, lag(ts) OVER (PARTITION BY client, user_name ORDER BY ts) AS prev FROM good),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY client, user_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT client, user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
       sum(bytes) AS total_bytes, count(*) FILTER (WHERE status >= 400) AS n_errors
FROM f GROUP BY client, user_name, sid"""

ERROR_RATES_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM good GROUP BY 1"""

TOP_PATHS_SQL = "WITH " + PARSED_REQUESTS_CTE + """,
pp AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, path, count(*) AS n_requests,
              count(*) FILTER (WHERE status >= 400) AS n_errors FROM good GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, path ASC) AS r FROM pp)
SELECT day, CAST(r AS INTEGER) AS rank, path, n_requests, n_errors FROM rk WHERE r <= 20"""

IDENTITIES_SQL = "WITH " + PARSED_REQUESTS_CTE + """,
names AS (SELECT DISTINCT user_name FROM parsed WHERE user_name IS NOT NULL),
rules AS (SELECT * FROM identity_rules WHERE kind = 'identity'),
hits AS (SELECT n.user_name, r.rule_id, r.pattern, r.replacement, r.transform,
                row_number() OVER (PARTITION BY n.user_name ORDER BY r.rule_id) AS o
         FROM names n JOIN rules r ON regexp_full_match(n.user_name, r.pattern)),
first_hit AS (SELECT * FROM hits WHERE o = 1)
SELECT n.user_name,
       CASE WHEN h.rule_id IS NULL THEN n.user_name
            WHEN h.transform = 'UPPER' THEN upper(regexp_replace(n.user_name, h.pattern, replace(h.replacement, '$', '\\')))
            WHEN h.transform = 'LOWER' THEN lower(regexp_replace(n.user_name, h.pattern, replace(h.replacement, '$', '\\')))
            ELSE regexp_replace(n.user_name, h.pattern, replace(h.replacement, '$', '\\')) END AS identity,
       h.rule_id
FROM names n LEFT JOIN first_hit h USING (user_name)"""
