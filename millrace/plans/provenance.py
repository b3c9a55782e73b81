"""Provenance events of the ingest flows.

Every flowfile the service handles leaves events (received, forked,
routed, sent, dropped, ...) with a parent link for derived flowfiles.  These
jobs load the events, search them, trace and group lineages, measure
end-to-end latency, choose content to retain, summarise processors, and
rewrite the stored event table's files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timeparts import parse_utc, seconds_between, utc_date
from millrace.operators import graph, layout
from millrace.operators.ordering import global_running_sum
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read, write_table

# Event types of the provenance repository, exact case.
EVENT_TYPES = ["RECEIVE", "CREATE", "FETCH", "FORK", "CLONE", "JOIN", "CONTENT_MODIFIED",
               "ATTRIBUTES_MODIFIED", "ROUTE", "SEND", "DROP", "EXPIRE"]
MAX_ATTRIBUTE_CHARS = 65_536
GIB = 2 ** 30

INGESTED_COLUMNS = ["event_id", "event_ts", "event_date", "event_type", "flowfile_uuid",
                    "parent_uuids", "filename", "transit_uri", "processor_id", "component_type",
                    "alternate_identifier_uri", "relationship", "details", "file_size",
                    "lineage_start_ts", "attributes"]


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "flow_events")


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once: rows equal in event_id are repeated deliveries."""
    return events.dropDuplicates(["event_id"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _json_object(text: Column, value_type: str) -> Column:
    """``text`` as a map if it is one JSON object and nothing else.

    The parser ignores what follows a complete value.  The text is therefore
    read as the first of two elements of an array.  The second is named by the
    text's hash, which the text itself can't bring along, so it is found in its
    place only if nothing but the object came before it.
    """
    mark = F.xxhash64(text).cast("string")
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"'), mark, F.lit('":""}]')), f"array<map<string,{value_type}>>",
                       {"allowSingleQuotes": "false"})
    return _once(read, lambda r: F.when((F.size(r) == 2) & F.map_contains_key(F.get(r, F.lit(1)), mark), F.get(r, F.lit(0))))


def _all_strings(typed: Column) -> Column:
    return typed.isNotNull() & F.forall(F.map_values(typed), lambda v: F.schema_of_variant(v) == "STRING")


def attributes_all_strings(text: Column) -> Column:
    """True when ``text`` is a JSON object whose values are all strings."""
    return _once(_json_object(text, "variant"), _all_strings)


def _last_values(attributes: Column, max_chars: int, text_of: Callable[[Column], Column] = lambda v: v) -> Column:
    """A map with each key once, keeping its last value, as cut text; see ``attribute_map``."""
    keys = F.map_keys(attributes)
    last_only = F.filter(F.map_entries(attributes), lambda e, i: ~F.array_contains(
        F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(1))), e["key"])
        | (i == F.size(keys) - 1))
    repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.transform_values(F.when(repeats, F.map_from_entries(last_only)).otherwise(attributes),
                              lambda k, v: F.substring(text_of(v), 1, max_chars))


def attribute_map(text: Column, max_chars: int = MAX_ATTRIBUTE_CHARS) -> Column:
    """Parse a JSON object of strings into a map, a repeated key keeping its last
    value, every value cut to its first ``max_chars`` characters; null when invalid."""
    return F.when(attributes_all_strings(text),
                  _once(_json_object(text, "string"), lambda m: _last_values(m, max_chars)))


def attribute_map_at_once(text: Column, max_chars: int = MAX_ATTRIBUTE_CHARS) -> Column:
    """``attribute_map`` for whole tables: the text is parsed once, for the check and the values."""
    return _once(_json_object(text, "variant"), lambda typed: F.when(
        _all_strings(typed), _last_values(typed, max_chars, lambda v: F.try_variant_get(v, "$", "string"))))


def validate_events(events: DataFrame, judged_path: str) -> tuple[DataFrame, DataFrame]:
    """(valid events with parsed attributes and event_date, quarantine with reasons).

    The judged events are stored once under ``judged_path`` and then split.
    Valid ones are stored with their parsed attributes, others with the text.
    """
    d = distinct_events(events).withColumn("parsed", attribute_map_at_once(F.col("attributes")))
    checks = [
        (F.col("event_ts").isNull(), "event_ts"),
        (~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), "event_type"),
        (F.col("parsed").isNull(), "attributes"),
    ]
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(label)) for bad, label in checks]))
    judged = store_and_read(d.withColumn("reasons", reasons)
                            .withColumn("attributes", F.when(F.size("reasons") > 0, F.col("attributes"))), judged_path)
    valid = (judged.filter(F.size("reasons") == 0)
             .withColumn("event_date", utc_date("event_ts"))
             .withColumn("attributes", F.col("parsed"))
             .select(*INGESTED_COLUMNS))
    return valid, judged.filter(F.size("reasons") > 0).drop("parsed")


def search(events: DataFrame, start: Column, end: Column, **fields: str) -> DataFrame:
    """Events with start <= event_ts < end and every given field equal to its value.

    The range and equalities are plain comparisons, pushed down to the
    Parquet scan.
    """
    cond = (F.col("event_ts") >= start) & (F.col("event_ts") < end)
    for name, value in fields.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    hits = distinct_events(events.filter(cond))
    return hits.select("event_id", "event_ts", "event_type", "flowfile_uuid", "filename", "processor_id",
                       "relationship", "details", "file_size",
                       attribute_map(F.col("attributes")).alias("attributes"))


def lineage_edges(events: DataFrame) -> DataFrame:
    """(parent, child) links: each event's flowfile is a child of each parent uuid."""
    return (events.select(F.explode("parent_uuids").alias("parent"), F.col("flowfile_uuid").alias("child"))
            .filter(F.col("parent").isNotNull()).distinct())


def processor_days(events: DataFrame) -> DataFrame:
    """Events, flowfiles, bytes and drops per processor and UTC day; each event must come once."""
    return (events.groupBy("processor_id", utc_date("event_ts").alias("event_date"))
            .agg(F.min("component_type").alias("component_type"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("flowfile_uuid").alias("n_flowfiles"),
                 F.sum("file_size").alias("total_bytes"),
                 F.count_if(F.col("event_type") == "DROP").alias("n_drop")))


def retention(events: DataFrame, now: Column, max_age_days: int = 30,
              max_bytes: int = 10 * GIB) -> DataFrame:
    """Mark each flowfile's content kept or expired, newest first, ties by uuid."""
    items = (distinct_events(events).groupBy("flowfile_uuid")
             .agg(F.max(F.struct("event_ts", "file_size")).alias("_l"))
             .select("flowfile_uuid", F.col("_l.event_ts").alias("ts"), F.col("_l.file_size").alias("size")))
    ranked = global_running_sum(items, [F.desc("ts"), F.asc("flowfile_uuid")], "size", "cum_bytes")
    young = seconds_between(now, F.col("ts")) <= max_age_days * 86_400
    return ranked.select("flowfile_uuid", "ts", "size", F.col("cum_bytes").cast("bigint"),
                         (young & (F.col("cum_bytes") <= max_bytes)).alias("kept"))


def end_to_end(events: DataFrame) -> DataFrame:
    """Per root flowfile: first event to last event of any descendant."""
    ev = distinct_events(events)
    per_ff = ev.groupBy("flowfile_uuid").agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("event_type") == "DROP").alias("_drop"),
        F.bool_or(F.size("parent_uuids") > 0).alias("_has_parent"))
    roots = per_ff.filter(~F.col("_has_parent")).select(F.col("flowfile_uuid").alias("node"))
    reach = graph.descendants(lineage_edges(ev), roots, per_root=True)
    stats = per_ff.withColumnRenamed("flowfile_uuid", "node")
    joined = reach.join(stats, "node", "left")
    out = joined.groupBy("root").agg(
        F.min(F.when(F.col("node") == F.col("root"), F.col("_first"))).alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count(F.lit(1)).alias("n_flowfiles"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_events"),
        F.coalesce(F.bool_or("_drop"), F.lit(False)).alias("dropped"))
    return out.select(F.col("root").alias("root_uuid"), "first_ts", "last_ts",
                      seconds_between("last_ts", "first_ts").alias("latency_seconds"),
                      "n_flowfiles", "n_events", "dropped")


def slowest_chains(events: DataFrame) -> DataFrame:
    """Per root flowfile: the chain of descendants that was processed for the longest time.

    A flowfile's own time goes from its first event to its last; the waits
    between flowfiles don't count.  Lineages with a cycle have no chain.
    """
    own_time = F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))
    flowfiles = events.groupBy(F.col("flowfile_uuid").alias("node")).agg(
        own_time.alias("weight"), F.bool_or(F.size("parent_uuids") > 0).alias("has_parent"))
    paths = graph.heaviest_paths(flowfiles, lineage_edges(events))
    roots = flowfiles.filter(~F.col("has_parent")).select("node")
    steps = paths.filter("next IS NOT NULL").select(F.col("node").alias("parent"), F.col("next").alias("child"))
    members = graph.descendants(steps, roots, per_root=True)
    chains = members.groupBy(F.col("root").alias("node")).agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("members"))
    found = roots.join(chains, "node").join(paths.select("node", "total"), "node", "left")
    settled = F.col("total").isNotNull()
    return found.select(F.col("node").alias("root_uuid"), F.when(settled, F.col("members.node")).alias("chain"),
                        (F.col("total") / F.lit(1e6)).alias("busy_seconds"), (~settled).alias("has_cycle"))


# --------------------------------------------------------------------------- jobs

def flow_event_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load, de-duplicate and validate events; stored partitioned by event day."""
    root = root or fresh_location(spark, "flow_events")
    valid, quarantine = validate_events(_events(spark, source_dir), f"{root}/judged")
    write_table(quarantine, f"{root}/quarantine")
    return store_and_read(valid, f"{root}/events", partition_by=["event_date"])


def provenance_search(spark: SparkSession, source_dir: str, start: str = "2026-03-10 00:00:00",
                      end: str = "2026-03-11 00:00:00", event_type: str | None = "DROP",
                      flowfile_uuid: str | None = None, filename: str | None = None,
                      processor_id: str | None = None, relationship: str | None = None) -> DataFrame:
    """Events in [start, end) (UTC) matching the given fields."""
    return search(_events(spark, source_dir), parse_utc(F.lit(start), "yyyy-MM-dd HH:mm:ss"),
                  parse_utc(F.lit(end), "yyyy-MM-dd HH:mm:ss"), event_type=event_type,
                  flowfile_uuid=flowfile_uuid, filename=filename, processor_id=processor_id,
                  relationship=relationship)


def text_search(events: DataFrame, start: Column, end: Column, **texts: str | None) -> DataFrame:
    """Events with start <= event_ts < end in which each given text occurs, as it is, in its field."""
    wanted = (F.col("event_ts") >= start) & (F.col("event_ts") < end)
    for name, text in texts.items():
        if text is not None:
            wanted = wanted & F.col(name).contains(text)
    return distinct_events(events.filter(wanted)).select(
        "event_id", "event_ts", "event_type", "flowfile_uuid", "filename", "transit_uri", "alternate_identifier_uri", "details")


def provenance_text_search(spark: SparkSession, source_dir: str, start: str = "2026-03-10 00:00:00",
                           end: str = "2026-03-17 00:00:00", transit_uri: str | None = "sftp://drop.example.test/",
                           alternate_identifier_uri: str | None = None, details: str | None = None) -> DataFrame:
    """Events in [start, end) (UTC) by text in their addresses or details."""
    return text_search(_events(spark, source_dir), parse_utc(F.lit(start), "yyyy-MM-dd HH:mm:ss"),
                       parse_utc(F.lit(end), "yyyy-MM-dd HH:mm:ss"), transit_uri=transit_uri,
                       alternate_identifier_uri=alternate_identifier_uri, details=details)


def processor_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per processor and day: events, flowfiles, bytes and drops."""
    return processor_days(distinct_events(_events(spark, source_dir)))


def retention_select(spark: SparkSession, source_dir: str, now: str = "2026-04-01 00:00:00") -> DataFrame:
    """Kept or expired content by age (30 days) and total size (10 GiB)."""
    return retention(_events(spark, source_dir), parse_utc(F.lit(now), "yyyy-MM-dd HH:mm:ss"))


def lineage_trace(spark: SparkSession, source_dir: str, day: str = "2026-03-05",
                  max_depth: int = 100) -> DataFrame:
    """Descendants of the flowfiles received on ``day`` (UTC) with least depth."""
    ev = _events(spark, source_dir)
    roots = (ev.filter((F.col("event_type") == "RECEIVE") & (utc_date("event_ts") == F.lit(day).cast("date")))
             .select(F.col("flowfile_uuid").alias("node")))
    reached = graph.descendants(lineage_edges(ev), roots, max_depth=max_depth)
    return reached.select(F.col("node").alias("flowfile_uuid"), "depth")


def lineage_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected lineages named by their smallest flowfile uuid, with sizes."""
    ev = _events(spark, source_dir)
    edges = lineage_edges(ev).select(F.col("parent").alias("a"), F.col("child").alias("b"))
    nodes = ev.select(F.col("flowfile_uuid").alias("node"))
    return graph.named_components(edges, nodes).select(
        F.col("node").alias("flowfile_uuid"), F.col("component").alias("component_id"), F.col("size").alias("component_size"))


def flow_end_to_end_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latency from each root flowfile's first event to its lineage's last event."""
    return end_to_end(_events(spark, source_dir))


def lineage_slowest_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the time of each ingest lineage went: its slowest chain of flowfiles."""
    return slowest_chains(_events(spark, source_dir))


def compact_small_files(spark: SparkSession, source_dir: str, rows_per_file: int = 1_000_000,
                        small_rows: int = 1_000, root: str | None = None) -> DataFrame:
    """Events stored as ~``small_rows``-row files, compacted to a new location."""
    root = root or fresh_location(spark, "compact")
    write_table(_events(spark, source_dir), f"{root}/small", max_records_per_file=small_rows)
    return layout.compact(spark, f"{root}/small", f"{root}/compacted", rows_per_file)


def repartition_files(spark: SparkSession, source_dir: str, n_files: int | None = None,
                      by: tuple[str, ...] = ("processor_id",), root: str | None = None) -> DataFrame:
    """Events rewritten as at most ``n_files`` files, equal ``by`` values together."""
    root = root or fresh_location(spark, "repartition")
    events = _events(spark, source_dir)
    return layout.rewrite_as_files(events, f"{root}/events", n_files or layout.file_count(events), by)


# --------------------------------------------------------------------------- reference SQL

_DISTINCT_EVENTS = """
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS dup FROM flow_events) WHERE dup = 1)
"""

PROCESSOR_DAYS_SQL = "WITH " + _DISTINCT_EVENTS + """
SELECT processor_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, min(component_type) AS component_type,
       count(*) AS n_events, count(DISTINCT flowfile_uuid) AS n_flowfiles, sum(file_size) AS total_bytes,
       count(*) FILTER (WHERE event_type = 'DROP') AS n_drop
FROM ev GROUP BY 1, 2"""

RETENTION_SQL = "WITH " + _DISTINCT_EVENTS + """,
items AS (SELECT flowfile_uuid, max(event_ts) AS ts,
                 arg_max(file_size, (event_ts, file_size)) AS size FROM ev GROUP BY 1),
run AS (SELECT *, sum(size) OVER (ORDER BY ts DESC, flowfile_uuid ASC ROWS UNBOUNDED PRECEDING) AS cum FROM items)
SELECT flowfile_uuid, ts, size, CAST(cum AS BIGINT) AS cum_bytes,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(ts)) <= CAST(2592000000000 AS BIGINT)
       AND cum <= 10737418240 AS kept
FROM run"""

LINEAGE_TRACE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT unnest(parent_uuids) AS parent, flowfile_uuid AS child FROM flow_events),
roots AS (SELECT DISTINCT flowfile_uuid AS node FROM flow_events
          WHERE event_type = 'RECEIVE' AND CAST(timezone('UTC', event_ts) AS DATE) = DATE '2026-03-05'),
walk(node, depth) AS (
  SELECT node, 0 FROM roots
  UNION
  SELECT e.child, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.node WHERE w.depth < 100)
SELECT node AS flowfile_uuid, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY node"""

PROVENANCE_SEARCH_SQL = "WITH " + _DISTINCT_EVENTS + """
SELECT event_id FROM ev WHERE event_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND event_ts < TIMESTAMPTZ '2026-03-11 00:00:00+00' AND event_type = 'DROP'"""

TEXT_SEARCH_SQL = """
SELECT DISTINCT ON (event_id) event_id, event_ts, event_type, flowfile_uuid, filename, transit_uri, alternate_identifier_uri, details
FROM flow_events WHERE event_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-17 00:00:00+00'
  AND contains(transit_uri, 'sftp://drop.example.test/')"""

LINEAGE_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT unnest(parent_uuids) AS a, flowfile_uuid AS b FROM flow_events),
und AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT flowfile_uuid AS node FROM flow_events UNION SELECT src FROM und),
reach(start, node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.start, u.dst FROM reach r JOIN und u ON u.src = r.node),
comp AS (SELECT start AS node, min(node) AS component_id, count(*) AS component_size FROM reach GROUP BY start)
SELECT node AS flowfile_uuid, component_id, component_size FROM comp"""

END_TO_END_SQL = "WITH RECURSIVE " + _DISTINCT_EVENTS + """,
edges AS (SELECT DISTINCT unnest(parent_uuids) AS parent, flowfile_uuid AS child FROM ev),
per_ff AS (SELECT flowfile_uuid, min(event_ts) AS f, max(event_ts) AS l, count(*) AS n,
                  bool_or(event_type = 'DROP') AS dropped, bool_or(len(parent_uuids) > 0) AS has_parent
           FROM ev GROUP BY 1),
roots AS (SELECT flowfile_uuid AS root FROM per_ff WHERE NOT has_parent),
reach(root, node) AS (
  SELECT root, root FROM roots
  UNION
  SELECT r.root, e.child FROM reach r JOIN edges e ON e.parent = r.node)
SELECT r.root AS root_uuid,
       min(CASE WHEN r.node = r.root THEN p.f END) AS first_ts, max(p.l) AS last_ts,
       (epoch_us(max(p.l)) - epoch_us(min(CASE WHEN r.node = r.root THEN p.f END))) / 1e6 AS latency_seconds,
       count(*) AS n_flowfiles, coalesce(sum(p.n), 0) AS n_events, coalesce(bool_or(p.dropped), false) AS dropped
FROM reach r LEFT JOIN per_ff p ON p.flowfile_uuid = r.node GROUP BY r.root"""

SLOWEST_CHAIN_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT unnest(parent_uuids) AS parent, flowfile_uuid AS child FROM flow_events),
own AS (SELECT flowfile_uuid AS node, epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS busy,
               bool_or(coalesce(len(parent_uuids), 0) > 0) AS has_parent FROM flow_events GROUP BY 1),
paths(root, node, chain, busy, cyclic) AS (
  SELECT node, node, [node], busy, false FROM own WHERE NOT has_parent
  UNION ALL
  SELECT p.root, e.child, list_append(p.chain, e.child), p.busy + o.busy, list_contains(p.chain, e.child)
  FROM paths p JOIN edges e ON e.parent = p.node JOIN own o ON o.node = e.child WHERE NOT p.cyclic),
ranked AS (SELECT *, bool_or(cyclic) OVER (PARTITION BY root) AS has_cycle,
                  row_number() OVER (PARTITION BY root ORDER BY busy DESC, len(chain), chain) AS place FROM paths)
SELECT root AS root_uuid, CASE WHEN NOT has_cycle THEN chain END AS chain,
       CASE WHEN NOT has_cycle THEN busy / 1e6 END AS busy_seconds, has_cycle
FROM ranked WHERE place = 1"""
