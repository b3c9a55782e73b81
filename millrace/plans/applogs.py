"""Application log of the ingest service.

Raw lines are assembled into records (a header line plus the stack-trace
lines after it), parsed, routed to destinations by the logger
configuration, archived in size-limited chunks, and summarised by error
signature.  Token counts run the classic word count over the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import tokens
from millrace.functions.timeparts import parse_utc, utc_date
from millrace.operators.sequences import carry_forward, prefix_sum
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read

LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR"]
# yyyy-MM-dd HH:mm:ss,SSS LEVEL [thread] logger message
RECORD_START = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) "
                r"(TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?\z")
LINES_PER_BUCKET = 10_000
DEFAULT_ROLL_BYTES = 100 * 2 ** 20
RECORD_COLUMNS = ["file_name", "line_no", "ts", "level", "thread", "logger", "message", "stack",
                  "parsed"]


def _level_rank(c: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in enumerate(LEVELS + ["OFF"]):
        rank = F.when(c == name, F.lit(i)).otherwise(rank)
    return rank


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group each file's lines into records in line order.

    A line matching the record header opens a record; later lines that do
    not are its stack, joined by line feeds.  Lines before a file's first
    header form one record with parsed false and only the stack set.  The
    owning header of every line is carried forward per file in buckets of
    line numbers, so a very long file is spread over many tasks.
    """
    opens = F.col("line").rlike(RECORD_START)
    tagged = lines.withColumn("_head", F.when(opens, F.col("line_no")))
    owned = carry_forward(tagged, ["file_name"], ["line_no"], "_head",
                          F.floor(F.col("line_no") / LINES_PER_BUCKET), "_owner")
    first_line = owned.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    owned = (owned.join(first_line, "file_name")
             .withColumn("_rec", F.coalesce("_owner", "_first"))
             .withColumn("_is_head", F.col("_head").isNotNull()))
    grouped = owned.groupBy("file_name", "_rec").agg(
        F.max(F.when(F.col("_is_head"), F.col("line"))).alias("_header"),
        F.sort_array(F.collect_list(F.when(~F.col("_is_head"), F.struct("line_no", "line"))))
        .alias("_stack_lines"))
    g = {n: F.regexp_extract("_header", RECORD_START, i + 1)
         for i, n in enumerate(["ts", "level", "thread", "logger", "message"])}
    parsed = F.col("_header").isNotNull()
    stack = F.when(F.size("_stack_lines") > 0,
                   F.array_join(F.transform("_stack_lines", lambda x: x["line"]), "\n"))
    return grouped.select(
        "file_name", F.col("_rec").alias("line_no"),
        F.when(parsed, parse_utc(g["ts"], "yyyy-MM-dd HH:mm:ss,SSS")).alias("ts"),
        F.when(parsed, g["level"]).alias("level"),
        F.when(parsed, g["thread"]).alias("thread"),
        F.when(parsed, g["logger"]).alias("logger"),
        F.when(parsed, g["message"]).alias("message"),
        stack.alias("stack"),
        parsed.alias("parsed"))


def parse_record_headers(lines: DataFrame) -> DataFrame:
    """Lines that open a record, with time, level, thread, logger and message."""
    heads = lines.filter(F.col("line").rlike(RECORD_START))
    g = {n: F.regexp_extract("line", RECORD_START, i + 1)
         for i, n in enumerate(["ts", "level", "thread", "logger", "message"])}
    return heads.select("file_name", "line_no", parse_utc(g["ts"], "yyyy-MM-dd HH:mm:ss,SSS").alias("ts"),
                        g["level"].alias("level"), g["thread"].alias("thread"), g["logger"].alias("logger"),
                        g["message"].alias("message"))


def logger_routes(loggers: DataFrame, config: DataFrame) -> DataFrame:
    """Effective level and destinations of each distinct logger name.

    Ancestors are the name itself, each dotted prefix and ROOT, nearest
    first.  The level comes from the nearest ancestor with a level;
    destinations are the appenders of every ancestor up to and including the
    first that is not additive.
    """
    parts = F.split(F.col("logger"), r"\.")
    prefixes = F.transform(F.sequence(F.size(parts), F.lit(1), F.lit(-1)),
                           lambda i: F.array_join(F.slice(parts, 1, i), "."))
    chain = F.concat(prefixes, F.array(F.lit("ROOT")))
    anc = loggers.select("logger", F.posexplode(chain).alias("dist", "logger_name"))
    cfg = config.select("logger_name", "level", "appenders", "additive")
    hits = anc.join(cfg, "logger_name")
    per_logger = hits.groupBy("logger").agg(
        F.min_by("level", F.when(F.col("level").isNotNull(), F.col("dist"))).alias("effective_level"),
        F.min(F.when(~F.col("additive"), F.col("dist"))).alias("_stop"))
    dests = (hits.join(per_logger, "logger")
             .filter(F.col("_stop").isNull() | (F.col("dist") <= F.col("_stop")))
             .select("logger", F.explode("appenders").alias("destination"))
             .distinct())
    return per_logger.select("logger", "effective_level").join(dests, "logger", "left")


def route(records: DataFrame, config: DataFrame) -> DataFrame:
    """One row per passing record and distinct destination."""
    ok = records.filter("parsed")
    routes = logger_routes(ok.select("logger").distinct(), config)
    joined = ok.join(routes, "logger")
    passes = _level_rank(F.col("level")) >= _level_rank(F.col("effective_level"))
    return (joined.filter(passes & F.col("destination").isNotNull() & (F.col("effective_level") != "OFF"))
            .select("file_name", "line_no", "logger", "level", "effective_level", "destination"))


def chunk_lines(lines: DataFrame, max_bytes: int = DEFAULT_ROLL_BYTES) -> DataFrame:
    """Chunk number of each line: the file's earlier bytes divided by ``max_bytes``."""
    sized = lines.withColumn("bytes", (F.octet_length("line") + 1).cast("bigint"))
    summed = prefix_sum(sized, ["file_name"], ["line_no"], "bytes",
                        F.floor(F.col("line_no") / LINES_PER_BUCKET), "_before")
    return summed.withColumn("chunk", F.floor(F.col("_before") / F.lit(max_bytes)).cast("int"))


def write_archives(chunked: DataFrame, path: str) -> None:
    """Write each file's chunk as its own text archive, lines in order."""
    (chunked.repartition("file_name", "chunk").sortWithinPartitions("file_name", "chunk", "line_no")
     .select(F.col("file_name").alias("source_file"), "chunk", "line")
     .write.mode("overwrite").partitionBy("source_file", "chunk").text(path))


def error_signatures(records: DataFrame) -> DataFrame:
    """ERROR records per UTC day, logger and exception class of their stack."""
    first = F.substring_index("stack", "\n", 1)
    sig = F.when(F.col("stack").isNotNull(), F.trim(F.substring_index(first, ":", 1)))
    return (records.filter(F.col("level") == "ERROR")
            .groupBy(utc_date("ts").alias("day"), "logger", sig.alias("signature"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def count_tokens(lines: DataFrame, col: str = "line", name: str = "token") -> DataFrame:
    """Occurrences of each whitespace token; partial counts are combined map-side."""
    return (lines.select(F.explode(tokens(col)).alias(name)).groupBy(name)
            .agg(F.count(F.lit(1)).alias("count")))


# --------------------------------------------------------------------------- jobs

def app_log_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Assemble and parse application log records; stored partitioned by UTC day."""
    root = root or fresh_location(spark, "app_log")
    records = assemble_records(source_table(spark, source_dir, "app_log"))
    stored = store_and_read(records.withColumn("day", utc_date("ts")), f"{root}/records",
                            partition_by=["day"])
    return stored.select(*RECORD_COLUMNS)


def route_logs(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Passing records and their destinations under the logger configuration.

    Routing needs only record headers, which are single lines, so stack traces
    are never assembled; the headers are stored once for both of their uses.
    """
    root = root or fresh_location(spark, "route_logs")
    headers = parse_record_headers(source_table(spark, source_dir, "app_log"))
    records = store_and_read(headers.select("file_name", "line_no", "logger", "level", F.lit(True).alias("parsed")),
                             f"{root}/headers")
    return route(records, source_table(spark, source_dir, "logger_config"))


def roll_logs(spark: SparkSession, source_dir: str, max_bytes: int = DEFAULT_ROLL_BYTES,
              root: str | None = None) -> DataFrame:
    """Chunk every line by hour file and size; archives written per file and chunk."""
    root = root or fresh_location(spark, "roll_logs")
    chunked = chunk_lines(source_table(spark, source_dir, "app_log"), max_bytes)
    stored = store_and_read(chunked.select("file_name", "line_no", "line", "bytes", "chunk"),
                            f"{root}/chunks")
    write_archives(stored, f"{root}/archive")
    return stored.select("file_name", "line_no", "bytes", "chunk")


def error_signature_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERROR records per day, logger and exception signature."""
    return error_signatures(assemble_records(source_table(spark, source_dir, "app_log")))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitespace token counts over all application log lines."""
    return count_tokens(source_table(spark, source_dir, "app_log"))


# --------------------------------------------------------------------------- message templates

ANY_WORD = "<*>"
# A word is a variable part if so many times fewer kinds of message have it in its place than have the fixed words.
RARER = 10


def message_words(message: str | Column) -> Column:
    """The words of a message, those with a digit replaced by ``<*>``."""
    return F.transform(F.regexp_extract_all(message, F.lit(r"(\S+)")), lambda w: F.when(w.rlike(r"\p{Nd}"), ANY_WORD).otherwise(w))


def template_records(records: DataFrame, root: str) -> DataFrame:
    """Each record of (file_name, line_no, message) with its template.

    Messages of as many words are compared place by place.  A word's support is
    the number of different messages that have it in its place.  The better
    supported half of a message's words is fixed; of the others those with much
    less support become ``<*>``.  Work is shared out by single words, so a
    message kind that fills the log weighs no more than any other.
    """
    worded = store_and_read(records.select("file_name", "line_no", message_words("message").alias("words")), f"{root}/worded")
    kinds = store_and_read(worded.select("words").distinct().withColumn("kind", F.monotonically_increasing_id()), f"{root}/kinds")
    placed = kinds.select("kind", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    support = placed.groupBy("n", "place", "word").agg(F.count(F.lit(1)).alias("support"))
    supported = (placed.join(support, ["n", "place", "word"]).groupBy("kind")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "word", "support"))).alias("parts")))
    fixed = F.get(F.sort_array("parts.support", asc=False), F.ceil(F.size("parts") / 2).cast("int") - 1)
    shown = F.transform("parts", lambda p: F.when(p["support"] * RARER < F.col("fixed"), ANY_WORD).otherwise(p["word"]))
    templates = kinds.join(supported, "kind", "left").withColumn("fixed", fixed).select(
        "words", F.coalesce(F.array_join(shown, " "), F.lit("")).alias("template"))
    return store_and_read(worded.join(templates, "words").select("file_name", "line_no", "template"), f"{root}/record_templates")


def log_message_templates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The few templates behind all log messages, and how many records each has."""
    root = root or fresh_location(spark, "log_templates")
    records = parse_record_headers(source_table(spark, source_dir, "app_log").dropDuplicates(["file_name", "line_no"]))
    return template_records(records, root).groupBy("template").agg(F.count(F.lit(1)).alias("n_records"))


# --------------------------------------------------------------------------- reference SQL

RECORDS_CTE = r"""
hd AS (SELECT *, regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?$') AS is_head
       FROM app_log),
own AS (SELECT *, coalesce(max(CASE WHEN is_head THEN line_no END)
                               OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING),
                           min(line_no) OVER (PARTITION BY file_name)) AS rec
        FROM hd),
grp AS (SELECT file_name, rec,
               max(CASE WHEN is_head THEN line END) AS header,
               string_agg(CASE WHEN NOT is_head THEN line END, chr(10) ORDER BY line_no) AS stack
        FROM own GROUP BY file_name, rec),
records AS (
  SELECT file_name, rec AS line_no,
         timezone('UTC', try_strptime(regexp_extract(header, '^([0-9-]+ [0-9:]+,[0-9]{3})', 1), '%Y-%m-%d %H:%M:%S,%g')) AS ts,
         CASE WHEN header IS NOT NULL THEN regexp_extract(header, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?$', 2) END AS level,
         CASE WHEN header IS NOT NULL THEN regexp_extract(header, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?$', 3) END AS thread,
         CASE WHEN header IS NOT NULL THEN regexp_extract(header, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?$', 4) END AS logger,
         CASE WHEN header IS NOT NULL THEN regexp_extract(header, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (TRACE|DEBUG|INFO|WARN|ERROR) \[(.*?)\] (\S+)(?: (.*))?$', 5) END AS message,
         stack, header IS NOT NULL AS parsed
  FROM grp)
"""

APP_LOG_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM records"

ERROR_SIGNATURES_SQL = "WITH " + RECORDS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, logger,
       CASE WHEN stack IS NOT NULL THEN trim(split_part(split_part(stack, chr(10), 1), ':', 1)) END AS signature,
       count(*) AS n_records
FROM records WHERE level = 'ERROR' GROUP BY ALL"""

ROUTE_LOGS_SQL = "WITH " + RECORDS_CTE + """,
lg AS (SELECT DISTINCT logger FROM records WHERE parsed),
anc AS (SELECT logger, 'ROOT' AS name, 1000000 AS dist FROM lg
        UNION ALL
        SELECT logger, array_to_string(list_slice(string_split(logger, '.'), 1, i), '.') AS name,
               len(string_split(logger, '.')) - i AS dist
        FROM lg, range(1, 200) t(i) WHERE i <= len(string_split(logger, '.'))),
hits AS (SELECT a.logger, a.dist, c.level, c.appenders, c.additive
         FROM anc a JOIN logger_config c ON c.logger_name = a.name),
per AS (SELECT logger, arg_min(level, dist) FILTER (WHERE level IS NOT NULL) AS effective_level,
               min(dist) FILTER (WHERE NOT additive) AS stop FROM hits GROUP BY logger),
dest AS (SELECT DISTINCT h.logger, unnest(h.appenders) AS destination
         FROM hits h JOIN per p USING (logger) WHERE p.stop IS NULL OR h.dist <= p.stop),
rank_of AS (SELECT * FROM (VALUES ('TRACE', 0), ('DEBUG', 1), ('INFO', 2), ('WARN', 3), ('ERROR', 4),
                                  ('OFF', 5)) v(lv, r))
SELECT r.file_name, r.line_no, r.logger, r.level, p.effective_level, d.destination
FROM records r JOIN per p USING (logger) JOIN dest d USING (logger)
JOIN rank_of rl ON rl.lv = r.level JOIN rank_of re ON re.lv = p.effective_level
WHERE r.parsed AND rl.r >= re.r AND p.effective_level <> 'OFF' AND d.destination IS NOT NULL"""

ROLL_LOGS_SQL = """
SELECT file_name, line_no, CAST(octet_length(encode(line)) + 1 AS BIGINT) AS bytes,
       CAST(floor(coalesce(sum(octet_length(encode(line)) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 104857600) AS INTEGER) AS chunk
FROM app_log"""

TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS token FROM app_log)
WHERE token <> '' GROUP BY token"""
