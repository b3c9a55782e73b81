"""Customers: erasure of deleted accounts, buying segments and cohort retention."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.similarity import grams, jaccard, similar_texts
from millrace.plans.sales import SILVER_ORDERS_SQL, clean_orders, silver_sales_frame
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read
from millrace.sources.versions import TableGroup

PERSONAL_COLUMNS = ("full_name", "email")
SEGMENTS = 4


# --------------------------------------------------------------------------- erasure

def erased_accounts(changelog: DataFrame) -> DataFrame:
    """(account_id, deleted_at) of accounts whose last change is a delete."""
    last = changelog.groupBy("account_id").agg(F.max(F.struct("committed_at", "change_id", "op")).alias("last"))
    return last.filter("last.op = 'delete'").select("account_id", F.col("last.committed_at").alias("deleted_at"))


def without_personal_data(table: DataFrame, erased: DataFrame) -> DataFrame:
    """``table`` with names and addresses of the erased accounts set to null, all else as it is."""
    gone = erased.select(F.col("account_id").alias("_erased"))
    marked = table.join(gone, F.col("account_id") == F.col("_erased"), "left")
    return marked.select(*(F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c
                           for c in table.columns))


def erase_deleted_accounts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Erase personal data of deleted accounts from the stored accounts and their change feed; report what was erased.

    ``root`` keeps both tables.  The first run takes them from ``source_dir``,
    later ones rewrite what is stored.  Readers of ``root`` see the new tables
    once both are complete.
    """
    root = root or fresh_location(spark, "erased_accounts")
    names = ("accounts", "account_changelog")
    stored = TableGroup(spark, f"{root}/tables")
    tables = dict(zip(names, stored.current(*names) or (source_table(spark, source_dir, name) for name in names)))
    erased = store_and_read(erased_accounts(tables["account_changelog"]), fresh_location(spark, "erased_ids"))
    held = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
    report = erased
    for name, count in zip(names, ("n_account_rows", "n_change_rows")):
        rows = tables[name].filter(held).groupBy("account_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(rows, "account_id", "left")
    report = store_and_read(report.select("account_id", "deleted_at", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_account_rows", "n_change_rows"))), fresh_location(spark, "erasures"))
    stored.replace(**{name: without_personal_data(table, erased) for name, table in tables.items()})
    return report


# --------------------------------------------------------------------------- duplicates

def _comparable(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def duplicate_pairs(accounts: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of accounts with similar names or similar e-mail addresses, and both similarities.

    Of an address only the part before its last @ is compared.  Similar texts
    are found among the distinct ones; accounts are paired afterwards.
    """
    people = accounts.select("account_id", _comparable(F.col("full_name")).alias("name"),
                             _comparable(F.regexp_replace("email", "@[^@]*$", "")).alias("email"))
    found = None
    for field in ("name", "email"):
        owners = people.filter(F.col(field) != "").select("account_id", F.col(field).alias("text"))
        alike = similar_texts(owners.select("text"), threshold)
        repeated = owners.groupBy("text").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        pairs = alike.unionByName(repeated.select(F.col("text").alias("text_a"), F.col("text").alias("text_b")))
        both = (pairs.join(owners.toDF("a", "text_a"), "text_a").join(owners.toDF("b", "text_b"), "text_b")
                .filter((F.col("a") < F.col("b")) | ((F.col("a") > F.col("b")) & (F.col("text_a") != F.col("text_b"))))
                .select(F.least("a", "b").alias("account_a"), F.greatest("a", "b").alias("account_b")))
        found = both if found is None else found.unionByName(both).distinct()
    for side in "ab":
        found = found.join(people.toDF(f"account_{side}", f"name_{side}", f"email_{side}"), f"account_{side}")
    return found.select("account_a", "account_b", jaccard(grams("name_a"), grams("name_b")).alias("name_similarity"),
                        jaccard(grams("email_a"), grams("email_b")).alias("email_similarity"))


def account_duplicate_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that probably belong to the same customer."""
    return duplicate_pairs(source_table(spark, source_dir, "accounts"))


# --------------------------------------------------------------------------- waiting times

def waiting_times(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per segment, the share of customers still waiting to order again after each number of days.

    A wait goes from one order date of an account to its next.  The last one is
    open until the newest order date of all and counts as waiting up to there.
    """
    dates = orders.filter("account_id IS NOT NULL").select("account_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("account_id").orderBy("order_date"))
    newest = dates.agg(F.max("order_date").alias("newest"))
    segment = F.lower(F.trim("segment"))
    known = accounts.select("account_id", F.when(segment != "", segment).alias("segment"))
    waits = dates.withColumn("next", following).join(F.broadcast(newest)).join(known, "account_id", "left")
    lengths = (waits.groupBy("segment", F.datediff(F.coalesce("next", "newest"), "order_date").alias("days"))
               .agg(F.count(F.lit(1)).alias("n_ending"), F.count("next").alias("n_ordered")))
    longer = Window.partitionBy("segment").orderBy(F.desc("days"))
    waiting = lengths.withColumn("n_waiting", F.sum("n_ending").over(longer))
    shorter = Window.partitionBy("segment").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return waiting.select("segment", "days", "n_waiting", "n_ordered",
                          F.product(1 - F.col("n_ordered") / F.col("n_waiting")).over(shorter).alias("share_waiting"))


def reorder_waiting_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers of each segment take to order again, counting those who haven't yet."""
    orders, _ = clean_orders(source_table(spark, source_dir, "order_feed"))
    return waiting_times(orders, source_table(spark, source_dir, "accounts"))


# --------------------------------------------------------------------------- behaviour

def buying_behaviour(sales: DataFrame) -> DataFrame:
    """Per account: days since its last order, distinct orders and units bought."""
    per_account = (sales.filter("order_date is not null and account_id is not null").groupBy("account_id")
                   .agg(F.max("order_date").alias("last"), F.count_distinct("order_id").alias("n_orders"),
                        F.sum("quantity").cast("decimal(22,2)").alias("n_units")))
    newest = per_account.agg(F.max("last").alias("newest"))
    return per_account.join(F.broadcast(newest)).select(
        "account_id", F.datediff("newest", "last").alias("recency_days"), "n_orders", "n_units")


def segment_accounts(behaviour: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Add ``segment``: k-means groups over standardised recency, log orders and log units."""
    axes = {"_recency": F.col("recency_days").cast("double"), "_orders": F.log(F.col("n_orders").cast("double")),
            "_units": F.log(F.col("n_units").cast("double"))}
    points = behaviour.withColumns(axes)
    moments = points.agg(*(f(a).alias(f"{n}{a}") for a in axes for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    scaled = points.withColumns({a: (F.col(a) - (moments[f"m{a}"] or 0.0)) / moments[f"s{a}"] if moments[f"s{a}"] else F.lit(0.0)
                                 for a in axes})
    groups = min(k, scaled.select(*axes).distinct().limit(k).count())
    if groups < 2:
        return behaviour.withColumn("segment", F.lit(0))
    ready = VectorAssembler(inputCols=list(axes), outputCol="_point").transform(scaled)
    model = KMeans(k=groups, featuresCol="_point", predictionCol="segment", seed=7, maxIter=300, tol=1e-9).fit(ready)
    return model.transform(ready).select(*behaviour.columns, "segment")


def account_buying_segments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Four groups of accounts with similar buying behaviour."""
    root = root or fresh_location(spark, "buying_segments")
    behaviour = store_and_read(buying_behaviour(silver_sales_frame(spark, source_dir)), f"{root}/behaviour")
    return segment_accounts(behaviour)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order and later week: how many of the accounts ordered again."""
    weeks = (orders.filter("account_id is not null")
             .select("account_id", F.trunc("order_date", "week").alias("week")).distinct())
    first = weeks.groupBy("account_id").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(first, "account_id")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def account_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts of customers and how many of them return."""
    return cohort_retention(clean_orders(source_table(spark, source_dir, "order_feed"))[0])


# --------------------------------------------------------------------------- reference SQL

ERASED_ACCOUNTS_SQL = """
WITH last AS (SELECT account_id, arg_max(op, (committed_at, change_id)) AS op, max(committed_at) AS deleted_at
              FROM account_changelog GROUP BY 1)
SELECT account_id, deleted_at,
       (SELECT count(*) FROM accounts a WHERE a.account_id = l.account_id AND coalesce(full_name, email) IS NOT NULL) AS n_account_rows,
       (SELECT count(*) FROM account_changelog c WHERE c.account_id = l.account_id AND coalesce(full_name, email) IS NOT NULL) AS n_change_rows
FROM last l WHERE op = 'delete'"""

COHORT_SQL = "WITH silver AS (" + SILVER_ORDERS_SQL + """),
w AS (SELECT DISTINCT account_id, CAST(date_trunc('week', order_date) AS DATE) AS week FROM silver WHERE account_id IS NOT NULL),
f AS (SELECT account_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_week, CAST(datediff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM w JOIN f USING (account_id) JOIN s USING (cohort_week) GROUP BY 1, 2, 3"""

DUPLICATE_PAIRS_SQL = """
WITH people AS (SELECT account_id, lower(trim(full_name)) AS name, lower(trim(regexp_replace(email, '@[^@]*$', ''))) AS email FROM accounts),
sets AS (SELECT account_id,
                CASE WHEN len(name) > 2 THEN list_distinct([substr(name, i, 3) for i in range(1, len(name) - 1)]) WHEN name <> '' THEN [name] END AS n,
                CASE WHEN len(email) > 2 THEN list_distinct([substr(email, i, 3) for i in range(1, len(email) - 1)]) WHEN email <> '' THEN [email] END AS e
         FROM people),
pairs AS (SELECT a.account_id AS account_a, b.account_id AS account_b,
                 len(list_intersect(a.n, b.n)) / len(list_distinct(a.n || b.n)) AS name_similarity,
                 len(list_intersect(a.e, b.e)) / len(list_distinct(a.e || b.e)) AS email_similarity
          FROM sets a JOIN sets b ON a.account_id < b.account_id)
SELECT * FROM pairs WHERE name_similarity >= 0.6 OR email_similarity >= 0.6"""

WAITING_TIMES_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
d AS (SELECT DISTINCT account_id, order_date FROM o WHERE account_id IS NOT NULL),
w AS (SELECT account_id, order_date, lead(order_date) OVER (PARTITION BY account_id ORDER BY order_date) AS next, max(order_date) OVER () AS newest FROM d),
s AS (SELECT nullif(lower(trim(a.segment)), '') AS segment, CAST(coalesce(next, newest) - order_date AS INTEGER) AS days, next IS NOT NULL AS ended
      FROM w LEFT JOIN accounts a USING (account_id)),
g AS (SELECT segment, days, count(*) AS n, count(*) FILTER (WHERE ended) AS n_ordered FROM s GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY segment ORDER BY days DESC) AS BIGINT) AS n_waiting FROM g)
SELECT segment, days, n_waiting, n_ordered, product(1 - n_ordered / n_waiting) OVER (PARTITION BY segment ORDER BY days) AS share_waiting FROM r"""
