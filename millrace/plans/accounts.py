"""Account state from a snapshot and its change feed.

The account table is extracted once; afterwards every insert, update and
delete arrives on a change feed, with repeated and late deliveries.  These
jobs apply the feed, build a versioned history and a slowly changing
dimension, read past states, and measure delivery lateness.

Scale notes.  The current state is one ``max(struct)`` aggregate per account
(combined map-side).  Global version numbers come from a distributed sort
with per-partition offsets, never a single-task window.  The previous and
next change of an account are found inside buckets of versions and carried
across bucket edges, so a very busy account does not land in one task.  The point-in-time join is an
as-of merge of orders and interval starts on one sorted stream per account,
so it never pairs every order with every interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.timeparts import MICROS_PER_DAY, parse_utc, seconds_between, utc_date
from millrace.operators import changes
from millrace.operators.ordering import global_position
from millrace.operators.sequences import neighbor_values
from millrace.plans.sales import clean_orders
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read

ATTRS = ["full_name", "email", "country_code", "segment"]
ACCOUNT_COLUMNS = ["account_id", *ATTRS, "created_at", "updated_at"]
HISTORY_COLUMNS = ["account_id", "_version", "_op", "_changed_at", "_change_id", *ATTRS]
# Per-account neighbours are found inside buckets of this many versions, so
# an account with very many changes is spread over many tasks.
VERSIONS_PER_BUCKET = 100_000


def distinct_changes(changelog: DataFrame) -> DataFrame:
    """Each change once: rows equal in change_id are repeated deliveries."""
    return changelog.dropDuplicates(["change_id"])


# --------------------------------------------------------------------------- current state

def apply_changes(accounts: DataFrame, changelog: DataFrame) -> DataFrame:
    """Apply the whole change feed; only each account's last change matters.

    The last change has the greatest (committed_at, change_id); repeated
    deliveries give the same maximum, so no de-duplication pass is needed.
    """
    last = changelog.groupBy("account_id").agg(
        F.max(F.struct("committed_at", "change_id", "op", *ATTRS)).alias("c"),
        F.min("committed_at").alias("first_change_at"))
    a = accounts.withColumn("_in_a", F.lit(True)).alias("a")
    j = a.join(last.alias("l"), F.col("a.account_id") == F.col("l.account_id"), "full_outer")
    has_change = F.col("l.c").isNotNull()
    out = j.filter(~has_change | (F.col("l.c.op") != "delete")).select(
        F.coalesce("a.account_id", "l.account_id").alias("account_id"),
        *[F.when(has_change, F.col(f"l.c.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in ATTRS],
        F.when(F.col("a._in_a").isNotNull(), F.col("a.created_at"))
        .otherwise(F.col("l.first_change_at")).alias("created_at"),
        F.when(has_change, F.col("l.c.committed_at")).otherwise(F.col("a.updated_at")).alias("updated_at"))
    return out


# --------------------------------------------------------------------------- history

def build_history(accounts: DataFrame, changelog: DataFrame) -> DataFrame:
    """Version 0 is the snapshot; then one version per effective change.

    Versions number the distinct changes by (committed_at, change_id) over
    the whole feed.  The operation follows from whether the account exists
    just before the change: before its first change that is membership in
    the snapshot, afterwards whether the previous change was not a delete.
    A delete of an absent account leaves a gap in the versions.
    """
    numbered = global_position(distinct_changes(changelog),
                               [F.col("committed_at"), F.col("change_id")], "_version")
    in_snapshot = accounts.select("account_id", F.lit(True).alias("_in_snapshot"))
    c = neighbor_values(numbered.join(in_snapshot, "account_id", "left"), ["account_id"], ["_version"],
                        ["op"], F.floor(F.col("_version") / VERSIONS_PER_BUCKET), "_prev")
    prev_op = F.col("_prev.op")
    present_before = (F.when(F.col("_prev").isNull(), F.col("_in_snapshot").isNotNull())
                      .otherwise(prev_op != "delete"))
    with_op = c.withColumn("_present", present_before).withColumn(
        "_op", F.when(F.col("op") == "delete", F.when(F.col("_present"), F.lit("delete")))
        .when(~F.col("_present"), F.lit("insert")).otherwise(F.lit("update")))
    versions = with_op.filter(F.col("_op").isNotNull()).select(
        "account_id", F.col("_version").cast("bigint"), "_op",
        F.col("committed_at").alias("_changed_at"), F.col("change_id").alias("_change_id"),
        *[F.when(F.col("_op") == "delete", F.lit(None).cast("string")).otherwise(F.col(a)).alias(a)
          for a in ATTRS])
    snapshot = accounts.select(
        "account_id", F.lit(0).cast("bigint").alias("_version"), F.lit("insert").alias("_op"),
        F.col("updated_at").alias("_changed_at"), F.lit(None).cast("bigint").alias("_change_id"),
        *ATTRS)
    return snapshot.unionByName(versions)


def scd2_intervals(history: DataFrame) -> DataFrame:
    """Validity intervals per account from its history.

    A row opens an interval when it is not a delete and either follows an
    absence or differs (null-safe) in some attribute from the open one; an
    interval ends at the next opening or delete.
    """
    bucket = F.floor(F.col("_version") / VERSIONS_PER_BUCKET)
    prev = neighbor_values(history, ["account_id"], ["_version"], ["_op", *ATTRS], bucket, "_prev")
    same = F.lit(True)
    for a in ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    prev_op = F.col("_prev._op")
    opens = (F.col("_op") != "delete") & (F.col("_prev").isNull() | (prev_op == "delete") | ~same)
    bounds = prev.withColumn("_opens", opens).filter(F.col("_opens") | (F.col("_op") == "delete"))
    ends = neighbor_values(bounds, ["account_id"], ["_version"], ["_changed_at"], bucket, "_next",
                           following=True)
    return (ends.withColumn("valid_to", F.col("_next._changed_at")).filter("_opens")
            .select("account_id", F.col("_changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *ATTRS, "_version"))


def as_of_attach(orders: DataFrame, intervals: DataFrame) -> DataFrame:
    """Attach to each order the account interval valid at its order_ts.

    Orders and interval starts are merged into one stream per account and
    sorted by time (interval starts before orders at equal times, later
    versions last); each order takes the last interval start at or before it
    and matches when it is still inside that interval.  One window per
    account: carrying per (account, day) instead was measured about four
    times slower, and no account is known to be hot.
    """
    o = orders.select("account_id", F.col("order_ts").alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_iv"), "order_id", "order_ts",
                      *[F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")],
                      *[F.lit(None).cast("string").alias(c) for c in ("country_code", "segment")])
    i = intervals.select("account_id", F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
                         F.col("_version").alias("_iv"), F.lit(None).cast("bigint").alias("order_id"),
                         F.lit(None).cast("timestamp").alias("order_ts"),
                         "valid_from", "valid_to", "country_code", "segment")
    # A change older than the snapshot row it follows leaves an interval that ends before it starts.
    stream = o.unionByName(i.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
    w = (Window.partitionBy("account_id").orderBy("_t", "_kind", "_iv")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    packed = F.last(F.when(F.col("_kind") == 0, F.struct("valid_from", "valid_to", "country_code",
                                                          "segment")), ignorenulls=True).over(w)
    filled = stream.withColumn("_iv_row", packed).filter(F.col("_kind") == 1)
    inside = (F.col("_iv_row").isNotNull() & (F.col("_iv_row.valid_from") <= F.col("order_ts"))
              & (F.col("_iv_row.valid_to").isNull() | (F.col("order_ts") < F.col("_iv_row.valid_to"))))
    return filled.select(
        "order_id", "account_id", "order_ts",
        F.when(inside, F.col("_iv_row.country_code")).alias("country_code"),
        F.when(inside, F.col("_iv_row.segment")).alias("segment"),
        F.coalesce(inside, F.lit(False)).alias("matched"))


def segment_moves(intervals: DataFrame) -> DataFrame:
    """Accounts moving between segments, per UTC month of the move.

    Segments are compared trimmed and lower-cased (empty is null).  A move is
    an interval that starts exactly where the account's previous interval
    ended with a different segment; an account re-created after a delete
    does not move.
    """
    seg = F.lower(F.trim("segment"))
    w = Window.partitionBy("account_id").orderBy("valid_from", "_version")
    steps = intervals.select(
        "account_id", "valid_from", F.when(F.length(seg) > 0, seg).alias("to_segment"),
        F.lag(F.when(F.length(seg) > 0, seg)).over(w).alias("from_segment"),
        F.lag("valid_to").over(w).alias("_prev_end"))
    moves = steps.filter((F.col("_prev_end") == F.col("valid_from"))
                         & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return (moves.groupBy(F.trunc(utc_date("valid_from"), "month").alias("month"), "from_segment", "to_segment")
            .agg(F.count_distinct("account_id").alias("n_accounts"), F.count(F.lit(1)).alias("n_moves")))


def arrival_report(changelog: DataFrame) -> DataFrame:
    """Delivery delay and out-of-order arrivals per UTC commit date.

    A change is out of order when a change of the same account that was
    committed later (by committed_at, change_id) arrived strictly earlier:
    the minimum arrival time over the later commits, taken inside the commit
    day and carried from the account's later days through a per-day summary.
    """
    ch = distinct_changes(changelog).withColumn(
        "_b", F.floor(F.unix_micros("committed_at") / F.lit(MICROS_PER_DAY)))
    later_in_day = (Window.partitionBy("account_id", "_b")
                    .orderBy(F.desc("committed_at"), F.desc("change_id"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    per_day = ch.groupBy("account_id", "_b").agg(F.min("arrived_at").alias("_day_min"))
    later_days = Window.partitionBy("account_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("account_id", "_b", F.min("_day_min").over(later_days).alias("_later_min"))
    min_later_arrival = F.least(F.min("arrived_at").over(later_in_day), F.col("_later_min"))
    delay = seconds_between("arrived_at", "committed_at")
    flagged = ch.join(carried, ["account_id", "_b"]).select(
        utc_date("committed_at").alias("commit_date"), delay.alias("_delay"),
        F.coalesce(min_later_arrival < F.col("arrived_at"), F.lit(False)).alias("_ooo"))
    return flagged.groupBy("commit_date").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("_delay") > 3600).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count_if("_ooo").alias("n_out_of_order"))


# --------------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (source_table(spark, source_dir, "accounts"),
            source_table(spark, source_dir, "account_changelog"))


def account_changelog_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current accounts after the whole change feed, stored."""
    root = root or fresh_location(spark, "accounts_merged")
    accounts, changelog = _inputs(spark, source_dir)
    return store_and_read(apply_changes(accounts, changelog).select(*ACCOUNT_COLUMNS), f"{root}/accounts")


def account_history_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Versioned account history, stored (unique on account and version).

    The jobs below take it as ``history``, and build it only if it isn't given.
    """
    accounts, changelog = _inputs(spark, source_dir)
    root = root or fresh_location(spark, "account_history")
    return store_and_read(build_history(accounts, changelog).select(*HISTORY_COLUMNS), f"{root}/history")


def scd2_account_dimension(spark: SparkSession, source_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Slowly changing account dimension with validity intervals."""
    history = account_history_build(spark, source_dir) if history is None else history
    return scd2_intervals(history)


def point_in_time_order_accounts(spark: SparkSession, source_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Orders with the account attributes valid at their order time."""
    history = account_history_build(spark, source_dir) if history is None else history
    orders, _ = clean_orders(source_table(spark, source_dir, "order_feed"))
    return as_of_attach(orders.filter(F.col("account_id").isNotNull()), scd2_intervals(history))


def segment_migration_monthly(spark: SparkSession, source_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Accounts moving between segments per month, from the account dimension."""
    history = account_history_build(spark, source_dir) if history is None else history
    return segment_moves(scd2_intervals(history))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted, updated and deleted accounts between snapshot and merged state."""
    accounts, changelog = _inputs(spark, source_dir)
    new = apply_changes(accounts, changelog).select(*ACCOUNT_COLUMNS)
    return changes.snapshot_diff(accounts.select(*ACCOUNT_COLUMNS), new, ["account_id"])


def read_as_of(spark: SparkSession, source_dir: str, version: int | None = None,
               ts: str | None = "2026-03-15 00:00:00", history: DataFrame | None = None) -> DataFrame:
    """Accounts as of a history version or a UTC time (inclusive)."""
    history = account_history_build(spark, source_dir) if history is None else history
    ts_col = parse_utc(F.lit(ts), "yyyy-MM-dd HH:mm:ss") if ts is not None else None
    return changes.read_as_of(history, ["account_id"], ATTRS, version=version, ts=ts_col)


def history_rollback(spark: SparkSession, source_dir: str, version: int = 1000, history: DataFrame | None = None) -> DataFrame:
    """Changes that return the accounts to ``version``; the history stays as is."""
    history = account_history_build(spark, source_dir) if history is None else history
    return changes.rollback_changes(history, ["account_id"], ATTRS, version)


def change_audit(spark: SparkSession, source_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Inserts, updates and deletes of the history per UTC day of change."""
    history = account_history_build(spark, source_dir) if history is None else history
    return changes.change_counts(history, utc_date("_changed_at").alias("change_date"))


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of change delivery per UTC commit day."""
    return arrival_report(source_table(spark, source_dir, "account_changelog"))


def merge_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Upsert each account's last change into the snapshot; stored at a new location."""
    root = root or fresh_location(spark, "accounts_upserted")
    accounts, changelog = _inputs(spark, source_dir)
    source = changes.latest_per_key(changelog, ["account_id"], ["committed_at", "change_id"],
                                    ["op", *ATTRS])
    s: dict[str, Column] = {a: F.col(f"s.{a}") for a in ATTRS}
    merged = changes.merge_upsert(
        accounts, source, ["account_id"],
        set_values={**s, "updated_at": F.col("s.committed_at")},
        insert_values={"account_id": F.col("s.account_id"), **s,
                       "created_at": F.col("s.committed_at"), "updated_at": F.col("s.committed_at")},
        delete_when=F.col("s.op") == "delete")
    return store_and_read(merged.select(*ACCOUNT_COLUMNS), f"{root}/accounts")


def update_where(spark: SparkSession, source_dir: str,
                 at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Normalise segments that are not trimmed lower case, stamping ``at`` (UTC)."""
    accounts = source_table(spark, source_dir, "accounts")
    norm = F.lower(F.trim("segment"))
    cond = F.col("segment").isNotNull() & (F.col("segment") != norm)
    return changes.update_where(accounts, cond, {
        "segment": norm, "updated_at": parse_utc(F.lit(at), "yyyy-MM-dd HH:mm:ss")})


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop landed lines whose trimmed quantity reads as a negative number."""
    lines = source_table(spark, source_dir, "order_line_feed")
    qty = F.trim("quantity").try_cast("decimal(38,10)")
    return changes.delete_where(lines, qty < 0)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status moves between consecutive landed versions of each order."""
    feed = source_table(spark, source_dir, "order_feed").distinct()
    status = F.lower(F.trim("order_status"))
    w = Window.partitionBy("order_id").orderBy(
        "updated_at", "_batch_id", "_landed_at", F.col("_status").asc_nulls_first())
    moves = (feed.withColumn("_status", status)
             .select("order_id", F.lag("_status").over(w).alias("from_status"),
                     F.col("_status").alias("to_status"), F.row_number().over(w).alias("_n"))
             .filter(F.col("_n") > 1))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("order_id").alias("n_orders"))


# --------------------------------------------------------------------------- reference SQL
# The same results as plain SQL over the raw tables, used by the tests.

_ATTRS_SQL = "full_name, email, country_code, segment"

ACCOUNT_MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_changelog),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                                    ORDER BY committed_at DESC, change_id DESC) AS rn
                        FROM ch) WHERE rn = 1),
first AS (SELECT account_id, min(committed_at) AS first_at FROM ch GROUP BY account_id)
SELECT coalesce(a.account_id, l.account_id) AS account_id,
       CASE WHEN l.account_id IS NOT NULL THEN l.full_name ELSE a.full_name END AS full_name,
       CASE WHEN l.account_id IS NOT NULL THEN l.email ELSE a.email END AS email,
       CASE WHEN l.account_id IS NOT NULL THEN l.country_code ELSE a.country_code END AS country_code,
       CASE WHEN l.account_id IS NOT NULL THEN l.segment ELSE a.segment END AS segment,
       CASE WHEN a.account_id IS NOT NULL THEN a.created_at ELSE f.first_at END AS created_at,
       CASE WHEN l.account_id IS NOT NULL THEN l.committed_at ELSE a.updated_at END AS updated_at
FROM accounts a FULL JOIN last l ON a.account_id = l.account_id
LEFT JOIN first f ON f.account_id = l.account_id
WHERE l.account_id IS NULL OR l.op <> 'delete'
"""

HISTORY_CTE = """
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS dup FROM account_changelog)
       WHERE dup = 1),
num AS (SELECT *, row_number() OVER (ORDER BY committed_at, change_id) AS v FROM ch),
seq AS (SELECT n.*, lag(n.op) OVER (PARTITION BY n.account_id ORDER BY n.v) AS prev_op,
               s.account_id IS NOT NULL AS in_snap
        FROM num n LEFT JOIN (SELECT account_id FROM accounts) s ON s.account_id = n.account_id),
hist_typed AS (SELECT *, CASE WHEN op = 'delete' THEN CASE WHEN present THEN 'delete' END
                         WHEN NOT present THEN 'insert' ELSE 'update' END AS hop
          FROM (SELECT *, CASE WHEN prev_op IS NULL THEN in_snap ELSE prev_op <> 'delete' END AS present
                FROM seq)),
hist AS (
  SELECT account_id, CAST(0 AS BIGINT) AS _version, 'insert' AS _op, updated_at AS _changed_at,
         CAST(NULL AS BIGINT) AS _change_id, full_name, email, country_code, segment
  FROM accounts
  UNION ALL
  SELECT account_id, CAST(v AS BIGINT), hop, committed_at, change_id,
         CASE WHEN hop = 'delete' THEN NULL ELSE full_name END,
         CASE WHEN hop = 'delete' THEN NULL ELSE email END,
         CASE WHEN hop = 'delete' THEN NULL ELSE country_code END,
         CASE WHEN hop = 'delete' THEN NULL ELSE segment END
  FROM hist_typed WHERE hop IS NOT NULL)
"""

HISTORY_SQL = "WITH " + HISTORY_CTE + "SELECT * FROM hist"

SCD2_CTE = HISTORY_CTE + """,
h2 AS (SELECT *, lag(_op) OVER w AS pop,
              (full_name IS NOT DISTINCT FROM lag(full_name) OVER w
               AND email IS NOT DISTINCT FROM lag(email) OVER w
               AND country_code IS NOT DISTINCT FROM lag(country_code) OVER w
               AND segment IS NOT DISTINCT FROM lag(segment) OVER w) AS same
       FROM hist WINDOW w AS (PARTITION BY account_id ORDER BY _version)),
b AS (SELECT *, _op <> 'delete' AND (pop IS NULL OR pop = 'delete' OR NOT same) AS opens FROM h2),
bb AS (SELECT *, lead(_changed_at) OVER (PARTITION BY account_id ORDER BY _version) AS valid_to
       FROM b WHERE opens OR _op = 'delete'),
scd2 AS (SELECT account_id, _changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
                full_name, email, country_code, segment, _version FROM bb WHERE opens)
"""

SCD2_SQL = "WITH " + SCD2_CTE + "SELECT * FROM scd2"


def _point_in_time_sql() -> str:
    from millrace.plans.sales import SILVER_ORDERS_CTE
    return "WITH " + SILVER_ORDERS_CTE + "," + SCD2_CTE + """
SELECT o.order_id, o.account_id, o.order_ts, i.country_code, i.segment,
       i.account_id IS NOT NULL AS matched
FROM silver_orders o
LEFT JOIN scd2 i ON i.account_id = o.account_id AND i.valid_from <= o.order_ts
                AND (i.valid_to IS NULL OR o.order_ts < i.valid_to)
WHERE o.account_id IS NOT NULL"""


POINT_IN_TIME_SQL = _point_in_time_sql()

SNAPSHOT_DIFF_SQL = "WITH merged AS (" + ACCOUNT_MERGE_SQL + """)
SELECT coalesce(n.account_id, o.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete'
            ELSE 'update' END AS _op,
       CASE WHEN n.account_id IS NOT NULL THEN n.full_name ELSE o.full_name END AS full_name,
       CASE WHEN n.account_id IS NOT NULL THEN n.email ELSE o.email END AS email,
       CASE WHEN n.account_id IS NOT NULL THEN n.country_code ELSE o.country_code END AS country_code,
       CASE WHEN n.account_id IS NOT NULL THEN n.segment ELSE o.segment END AS segment,
       CASE WHEN n.account_id IS NOT NULL THEN n.created_at ELSE o.created_at END AS created_at,
       CASE WHEN n.account_id IS NOT NULL THEN n.updated_at ELSE o.updated_at END AS updated_at
FROM accounts o FULL JOIN merged n ON o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL
   OR o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
   OR o.country_code IS DISTINCT FROM n.country_code OR o.segment IS DISTINCT FROM n.segment
   OR o.created_at IS DISTINCT FROM n.created_at OR o.updated_at IS DISTINCT FROM n.updated_at
"""

READ_AS_OF_SQL = "WITH " + HISTORY_CTE + """,
upto AS (SELECT * FROM hist WHERE _changed_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
                        FROM upto) WHERE rn = 1)
SELECT account_id, full_name, email, country_code, segment, _version, _changed_at
FROM last WHERE _op <> 'delete'"""

ROLLBACK_SQL = "WITH " + HISTORY_CTE + """,
now_state AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
                             FROM hist) WHERE rn = 1 AND _op <> 'delete'),
then_state AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
                              FROM hist WHERE _version <= 1000) WHERE rn = 1 AND _op <> 'delete')
SELECT coalesce(t.account_id, n.account_id) AS account_id,
       CASE WHEN n.account_id IS NULL THEN 'insert' WHEN t.account_id IS NULL THEN 'delete'
            ELSE 'update' END AS _op,
       CASE WHEN t.account_id IS NOT NULL THEN t.full_name ELSE n.full_name END AS full_name,
       CASE WHEN t.account_id IS NOT NULL THEN t.email ELSE n.email END AS email,
       CASE WHEN t.account_id IS NOT NULL THEN t.country_code ELSE n.country_code END AS country_code,
       CASE WHEN t.account_id IS NOT NULL THEN t.segment ELSE n.segment END AS segment
FROM now_state n FULL JOIN then_state t ON n.account_id = t.account_id
WHERE n.account_id IS NULL OR t.account_id IS NULL
   OR n.full_name IS DISTINCT FROM t.full_name OR n.email IS DISTINCT FROM t.email
   OR n.country_code IS DISTINCT FROM t.country_code OR n.segment IS DISTINCT FROM t.segment"""

CHANGE_AUDIT_SQL = "WITH " + HISTORY_CTE + """
SELECT CAST(timezone('UTC', _changed_at) AS DATE) AS change_date,
       count(*) FILTER (WHERE _op = 'insert') AS n_insert,
       count(*) FILTER (WHERE _op = 'update') AS n_update,
       count(*) FILTER (WHERE _op = 'delete') AS n_delete,
       count(DISTINCT _version) AS n_versions
FROM hist WHERE _version > 0 GROUP BY 1"""

LATE_CHANGE_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS dup FROM account_changelog)
            WHERE dup = 1),
f AS (SELECT CAST(timezone('UTC', committed_at) AS DATE) AS commit_date,
             (epoch_us(arrived_at) - epoch_us(committed_at)) / 1e6 AS delay,
             coalesce(min(arrived_at) OVER (PARTITION BY account_id ORDER BY committed_at DESC, change_id DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < arrived_at,
                      false) AS ooo
      FROM ch)
SELECT commit_date, count(*) AS n_changes, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE ooo) AS n_out_of_order
FROM f GROUP BY 1"""

MERGE_UPSERT_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_changelog),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                                 ORDER BY committed_at DESC, change_id DESC) AS rn
                     FROM ch) WHERE rn = 1)
SELECT coalesce(a.account_id, s.account_id) AS account_id,
       CASE WHEN s.account_id IS NOT NULL THEN s.full_name ELSE a.full_name END AS full_name,
       CASE WHEN s.account_id IS NOT NULL THEN s.email ELSE a.email END AS email,
       CASE WHEN s.account_id IS NOT NULL THEN s.country_code ELSE a.country_code END AS country_code,
       CASE WHEN s.account_id IS NOT NULL THEN s.segment ELSE a.segment END AS segment,
       CASE WHEN a.account_id IS NOT NULL THEN a.created_at ELSE s.committed_at END AS created_at,
       CASE WHEN s.account_id IS NOT NULL THEN s.committed_at ELSE a.updated_at END AS updated_at
FROM accounts a FULL JOIN s ON a.account_id = s.account_id
WHERE s.account_id IS NULL OR s.op <> 'delete'
"""

UPDATE_WHERE_SQL = """
SELECT account_id, full_name, email, country_code,
       CASE WHEN segment IS NOT NULL AND segment <> lower(trim(segment)) THEN lower(trim(segment))
            ELSE segment END AS segment,
       created_at,
       CASE WHEN segment IS NOT NULL AND segment <> lower(trim(segment))
            THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM accounts"""

DELETE_WHERE_SQL = """
SELECT * FROM order_line_feed
WHERE NOT coalesce(TRY_CAST(trim(quantity) AS DECIMAL(38,10)) < 0, false)"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_feed),
s AS (SELECT order_id, lower(trim(order_status)) AS st,
             row_number() OVER w AS rn, lag(lower(trim(order_status))) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY order_id
                          ORDER BY updated_at, _batch_id, _landed_at, lower(trim(order_status)) NULLS FIRST))
SELECT prev AS from_status, st AS to_status, count(*) AS n_transitions,
       count(DISTINCT order_id) AS n_orders
FROM s WHERE rn > 1 GROUP BY 1, 2"""

SEGMENT_MIGRATION_SQL = "WITH " + SCD2_CTE + """,
st AS (SELECT account_id, valid_from, nullif(lower(trim(segment)), '') AS to_segment,
              lag(nullif(lower(trim(segment)), '')) OVER w AS from_segment, lag(valid_to) OVER w AS prev_end
       FROM scd2 WINDOW w AS (PARTITION BY account_id ORDER BY valid_from, _version))
SELECT CAST(date_trunc('month', CAST(timezone('UTC', valid_from) AS DATE)) AS DATE) AS month,
       from_segment, to_segment, count(DISTINCT account_id) AS n_accounts, count(*) AS n_moves
FROM st WHERE prev_end = valid_from AND from_segment IS DISTINCT FROM to_segment
GROUP BY ALL"""
