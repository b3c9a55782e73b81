"""The sales pipeline: raw extracts to silver detail to gold aggregates.

Raw order headers and lines arrive as text from incremental extraction,
with repeated landings, late versions and dirty values.  Silver turns them
into one clean, typed row per order and per sale line, quarantining what
fails the field rules.  Gold aggregates silver sales into reporting
revenue.  Money stays decimal end to end; sums are exact and rounded once.

Scale notes.  Version choice is a single aggregate per order, combined before
the shuffle; the latest landing of lines and their de-duplication share one
shuffle and one sort; orders and lines are joined on the same key they were clustered by; Spark
broadcasts accounts and products only if their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parse import order_timestamp, reasons, strict_decimal
from millrace.functions.timeparts import utc_date
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read, write_table

ORDER_STATUSES = ("open", "shipped", "cancelled", "returned")
GOLD_KEYS = ("country_code", "order_year", "currency")
REVENUE_TYPE = "decimal(30,4)"
LINE_REVENUE_TYPE = "decimal(30,6)"

ORDER_COLUMNS = ["order_id", "account_id", "order_status", "order_ts", "order_date",
                 "total_price", "currency", "store_code", "updated_at", "_batch_id"]
LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "unit_price",
                "discount", "revenue", "_batch_id"]
SALES_COLUMNS = ["order_id", "line_no", "product_id", "account_id", "order_date", "order_year",
                 "currency", "store_code", "country_code", "segment", "brand", "category",
                 "quantity", "unit_price", "discount", "revenue", "is_orphan"]
GOLD_COLUMNS = ["country_code", "order_year", "currency", "n_lines", "n_orders", "revenue"]

# Lines that a task of a large table gets at most, apart from those of a single large order.
LINES_PER_TASK = 250_000


def spread_by_order(rows: DataFrame, n_lines: int, selected: bool = False) -> DataFrame:
    """Deal the rows of ``n_lines`` lines over tasks by order, so that a task's memory stays the same as tables grow.

    Spark joins shuffled partitions until they hold 64 MB, which can be millions
    of lines.  A table that fits one task is left to Spark.  Rows ``selected`` by a
    join on order_id are already dealt by order, in such joined partitions; Spark
    deals them anew only into another number of parts.
    """
    if n_lines <= LINES_PER_TASK:
        return rows
    # Not fewer than the join with orders has, or the rows would be shuffled again.
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + selected
    return rows.repartition(max(least, -(-n_lines // LINES_PER_TASK)), "order_id")


def round_money(c: Column) -> Column:
    """Round half up to 4 decimals and fix the reporting type."""
    return F.round(c, 4).cast(REVENUE_TYPE)


# --------------------------------------------------------------------------- field rules

def order_field_checks(row: str | None = None) -> list[tuple[Column, str]]:
    """Failure conditions of an order version's fields, each with its reason."""
    def c(name: str) -> Column:
        return F.col(f"{row}.{name}" if row else name)
    status = F.lower(F.trim(c("order_status")))
    price = strict_decimal(c("total_price"), 14, 2)
    currency = F.upper(F.trim(c("currency")))
    return [
        (~status.isin(*ORDER_STATUSES), "order_status"),
        (order_timestamp(c("order_ts")).isNull(), "order_ts"),
        (price.isNull() | (price < 0), "total_price"),
        (~currency.rlike(r"^[A-Z]{3}\z"), "currency"),
    ]


def line_field_checks() -> list[tuple[Column, str]]:
    """Failure conditions of a landed line's fields, each with its reason."""
    qty = strict_decimal("quantity", 12, 2)
    price = strict_decimal("unit_price", 14, 2)
    disc = strict_decimal("discount", 4, 2)
    return [
        (qty.isNull() | (qty <= 0), "quantity"),
        (price.isNull() | (price < 0), "unit_price"),
        (F.col("discount").isNotNull() & (disc.isNull() | (disc < 0) | (disc > 1)), "discount"),
    ]


# --------------------------------------------------------------------------- silver orders

def _as_it_is(judged: DataFrame) -> DataFrame:
    return judged


def clean_orders(order_feed: DataFrame,
                 keep: Callable[[DataFrame], DataFrame] = _as_it_is) -> tuple[DataFrame, DataFrame]:
    """Choose each order's latest version and validate it.

    The latest version has the greatest (updated_at, _batch_id, _landed_at).
    Two aggregates over the order find the greatest row under that order and
    the least row among the latest ones; when they differ the latest
    versions conflict.  Both are ordinary max/min aggregates, so they are
    combined map-side before the shuffle and a hot order cannot overload a
    task.  Returns (accepted, quarantined); ``keep`` may store the judged
    orders first, so that using both reads the feed once.
    """
    payload = [c for c in order_feed.columns
               if c not in ("order_id", "updated_at", "_batch_id", "_landed_at")]
    row = F.struct(*[F.col(c) for c in payload])
    newest_first = F.struct(-F.unix_micros("updated_at"), -F.col("_batch_id"),
                            -F.unix_micros("_landed_at"))
    picked = order_feed.groupBy("order_id").agg(
        F.max(F.struct(F.col("updated_at").alias("updated_at"), F.col("_batch_id").alias("_batch_id"),
                       F.col("_landed_at").alias("_landed_at"), row.alias("r"))).alias("hi"),
        F.min(F.struct(newest_first.alias("k"), row.alias("r"))).alias("lo"),
    )
    conflict = ~F.col("hi.r").eqNullSafe(F.col("lo.r"))
    checks = [(conflict, "conflict")] + order_field_checks("hi.r")
    judged = keep(picked.select(
        "order_id",
        F.col("hi.updated_at").alias("updated_at"),
        F.col("hi._batch_id").alias("_batch_id"),
        F.col("hi._landed_at").alias("_landed_at"),
        F.col("hi.r").alias("r"),
        F.when(conflict, F.array(F.lit("conflict"))).otherwise(reasons(*checks[1:])).alias("reasons"),
    ))
    ts = order_timestamp("r.order_ts")
    accepted = judged.filter(F.size("reasons") == 0).select(
        "order_id",
        F.col("r.account_id").alias("account_id"),
        F.lower(F.trim("r.order_status")).alias("order_status"),
        ts.alias("order_ts"),
        utc_date(ts).alias("order_date"),
        strict_decimal("r.total_price", 14, 2).alias("total_price"),
        F.upper(F.trim("r.currency")).alias("currency"),
        F.trim("r.store_code").alias("store_code"),
        "updated_at", "_batch_id",
    )
    quarantined = judged.filter(F.size("reasons") > 0).select(
        "order_id", "reasons", "updated_at", "_batch_id", "_landed_at",
        *[F.col(f"r.{c}").alias(c) for c in payload])
    return accepted, quarantined


# --------------------------------------------------------------------------- silver lines

def clean_lines(order_line_feed: DataFrame, keep: Callable[[DataFrame], DataFrame] = _as_it_is,
                selected: bool = False) -> tuple[DataFrame, DataFrame]:
    """Keep each order's latest landing of lines and validate every line.

    A later landing (greater _batch_id) replaces all of an order's lines; rows
    equal apart from _landed_at count once.  The lines are shuffled and sorted
    once, by order with the newest landing first and equal rows side by side.
    Both choices read the rows in that order, so a task holds no table of the
    rows it has seen, and the later join with orders reuses the clustering.
    Returns (accepted, quarantined); ``keep`` as in ``clean_orders``, ``selected``
    as in ``spread_by_order``.
    """
    payload = [c for c in order_line_feed.columns if c not in ("order_id", "_batch_id", "_landed_at")]
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("_batch_id"), *payload)
    lines = order_line_feed.filter(F.col("order_id").isNotNull()).drop("_landed_at")
    latest = (spread_by_order(lines, order_line_feed.count(), selected)
              .select("*", F.first("_batch_id").over(newest_first).alias("_latest"),
                      # Equal rows share a rank; only the first of them has it as its row number.
                      (F.rank().over(newest_first) == F.row_number().over(newest_first)).alias("_once"))
              .filter((F.col("_batch_id") == F.col("_latest")) & F.col("_once"))
              .drop("_latest", "_once"))
    judged = keep(latest.withColumn("reasons", reasons(*line_field_checks())))
    qty = strict_decimal("quantity", 12, 2)
    price = strict_decimal("unit_price", 14, 2)
    disc = F.coalesce(strict_decimal("discount", 4, 2), F.lit(0).cast("decimal(4,2)"))
    accepted = judged.filter(F.size("reasons") == 0).select(
        "order_id", "line_no", "product_id",
        qty.alias("quantity"), price.alias("unit_price"), disc.alias("discount"),
        (qty * price * (F.lit(1) - disc)).cast(LINE_REVENUE_TYPE).alias("revenue"),
        "_batch_id")
    quarantined = judged.filter(F.size("reasons") > 0)
    return accepted, quarantined


# --------------------------------------------------------------------------- silver sales

def enrich_sales(lines: DataFrame, orders: DataFrame, accounts: DataFrame,
                 products: DataFrame) -> DataFrame:
    """One row per clean line with its order, account geography and product.

    Every line is kept; missing matches give nulls and set ``is_orphan``.
    """
    o = orders.select(
        "order_id",
        F.col("account_id").alias("o_account_id"),
        "order_date", "currency", "store_code",
        F.lit(True).alias("_has_order"))
    a = accounts.select(
        F.col("account_id").alias("a_account_id"),
        F.upper(F.trim("country_code")).alias("country_code"),
        F.lower(F.trim("segment")).alias("segment"))
    p = products.select(
        F.col("product_id").alias("p_product_id"),
        F.trim("brand").alias("brand"),
        F.lower(F.trim("category")).alias("category"))
    joined = (lines.join(o, "order_id", "left")
              .join(a, F.col("o_account_id") == F.col("a_account_id"), "left")
              .join(p, F.col("product_id") == F.col("p_product_id"), "left"))

    def nonblank(c: str) -> Column:
        return F.when(F.length(F.col(c)) > 0, F.col(c))

    orphan = (F.col("_has_order").isNull() | F.col("p_product_id").isNull()
              | (F.col("o_account_id").isNotNull() & F.col("a_account_id").isNull()))
    return joined.select(
        "order_id", "line_no", "product_id",
        F.col("o_account_id").alias("account_id"),
        "order_date",
        F.year("order_date").alias("order_year"),
        "currency", "store_code",
        nonblank("country_code").alias("country_code"),
        nonblank("segment").alias("segment"),
        nonblank("brand").alias("brand"),
        nonblank("category").alias("category"),
        "quantity", "unit_price", "discount", "revenue",
        orphan.alias("is_orphan"))


def silver_sales_frame(spark: SparkSession, source_dir: str,
                       order_filter: Column | None = None) -> DataFrame:
    """Silver sales computed from the raw feeds in one plan (not stored).

    ``order_filter`` restricts both feeds (for example to early batches).
    """
    of = source_table(spark, source_dir, "order_feed")
    lf = source_table(spark, source_dir, "order_line_feed")
    if order_filter is not None:
        of, lf = of.filter(order_filter), lf.filter(order_filter)
    orders, _ = clean_orders(of)
    lines, _ = clean_lines(lf)
    return enrich_sales(lines, orders, source_table(spark, source_dir, "accounts"),
                        source_table(spark, source_dir, "products"))


# --------------------------------------------------------------------------- gold

def revenue_by(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines, distinct orders and exact revenue per group; null keys are groups.

    Spark plans the distinct count as two aggregations, first by the group
    keys plus order_id, then by the keys, so a large group is spread over
    many tasks before it is reduced.
    """
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        round_money(F.sum("revenue")).alias("revenue"))


def gold_revenue(sales: DataFrame) -> DataFrame:
    """Gold revenue per country, order year and currency over lines with an order."""
    return revenue_by(sales.filter(F.col("order_year").isNotNull()), GOLD_KEYS).select(*GOLD_COLUMNS)


def rollup_revenue(sales: DataFrame) -> DataFrame:
    """Levels 0-2: (currency, country, year), (currency, country), currency."""
    with_order = sales.filter(F.col("order_year").isNotNull())
    agg = with_order.rollup("currency", "country_code", "order_year").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        round_money(F.sum("revenue")).alias("revenue"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2))
    return (agg.withColumn("level", level).filter(F.col("level").isNotNull())
            .select(F.col("level").cast("int"), "currency", "country_code", "order_year",
                    "n_lines", "n_orders", "revenue"))


def cube_revenue(sales: DataFrame, n_lines: int = 0) -> DataFrame:
    """Every subset of (country, category, year) within each currency.

    ``grouping`` is a bitmask: 4 country, 2 category, 1 year rolled up.
    Currency is part of every grouping set, so no currencies are added up.

    An order has one currency and one year, but may have lines of several
    categories.  Each order is summed up first, and one of its rows is marked to
    stand for it wherever category or country are rolled up.  So orders are
    counted by adding marks, without a table of all orders in every grouping set.
    ``n_lines`` is the size of a large table, see ``spread_by_order``.
    """
    columns = ["currency", "country_code", "category", "order_year"]
    with_order = sales.filter(F.col("order_year").isNotNull()).select("order_id", *columns, "revenue")
    per_order = (spread_by_order(with_order, n_lines).groupBy("order_id", *columns)
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue")))

    def first(*of: str, by: Sequence[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("order_id", *of).orderBy(*by)) == 1).cast("long")

    marked = per_order.select(
        *columns, "n_lines", "revenue",
        first(by=["country_code", "category"]).alias("_order"),
        first("country_code", by=["category"]).alias("_in_country"),
        first("category", by=["country_code"]).alias("_in_category"))
    sets = [("currency", *rest) for n in range(4) for rest in combinations(columns[1:], n)]
    agg = marked.groupingSets(sets, *columns).agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("_in_both"),
        *[F.sum(mark).alias(mark) for mark in ("_order", "_in_country", "_in_category")],
        round_money(F.sum("revenue")).alias("revenue"))
    rolled_up = F.col("grouping").bitwiseAND(6)
    n_orders = (F.when(rolled_up == 6, F.col("_order")).when(rolled_up == 2, F.col("_in_country"))
                .when(rolled_up == 4, F.col("_in_category")).otherwise(F.col("_in_both")))
    return agg.select("currency", "grouping", "country_code", "category", "order_year", "n_lines",
                      n_orders.alias("n_orders"), "revenue")


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products per (country, currency); ties to lower id."""
    per_product = (sales.filter(F.col("order_year").isNotNull())
                   .groupBy("country_code", "currency", "product_id")
                   .agg(F.sum("revenue").alias("_rev")))
    w = Window.partitionBy("country_code", "currency").orderBy(F.desc("_rev"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("country_code", "currency", F.col("rank").cast("int"), "product_id",
                    round_money(F.col("_rev")).alias("revenue")))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Monthly revenue per (country, currency) with running total and change."""
    monthly = (sales.filter(F.col("order_year").isNotNull())
               .groupBy("country_code", "currency", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("revenue").alias("_rev")))
    w = Window.partitionBy("country_code", "currency").orderBy("month")
    running = F.sum("_rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("_rev").over(w)
    return monthly.select(
        "country_code", "currency", "month",
        round_money(F.col("_rev")).alias("revenue"),
        round_money(running).alias("running_revenue"),
        round_money(prev).alias("prev_revenue"),
        round_money(F.col("_rev") - prev).alias("change"))


def account_revenue(sales: DataFrame) -> DataFrame:
    """Per (account, currency): orders, lines, exact revenue, first and last dates."""
    return (sales.filter(F.col("order_year").isNotNull() & F.col("account_id").isNotNull())
            .groupBy("account_id", "currency")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_lines"),
                 round_money(F.sum("revenue")).alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def status_pivot(orders: DataFrame) -> DataFrame:
    """Clean orders per month, one count column per status."""
    counts = (orders.groupBy(F.trunc("order_date", "month").alias("month"))
              .pivot("order_status", list(ORDER_STATUSES)).count())
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(f"n_{s}") for s in ORDER_STATUSES]
    out = counts.select("month", *cols)
    return out.withColumn("n_total", sum((F.col(f"n_{s}") for s in ORDER_STATUSES), F.lit(0)))


def product_pairs(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Orders holding each pair of different products, pairs in >= min_orders orders.

    Each order is reduced to its distinct products, and products found in
    fewer than ``min_orders`` orders are dropped since no pair with them can
    qualify; pairs are formed by a self-join on order_id restricted to
    product_a < product_b, so only the pairs an order really holds are
    produced.
    """
    basket = (sales.filter(F.col("order_year").isNotNull())
              .select("order_id", "product_id").distinct())
    frequent = (basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_orders).select("product_id"))
    basket = basket.join(frequent, "product_id", "left_semi")
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
            .filter(F.col("n_orders") >= min_orders))


def store_shares(sales: DataFrame) -> DataFrame:
    """Each store's orders, revenue and share of its currency's revenue per month.

    Revenue is summed per (currency, month, store) with partial aggregation,
    so the store holding a fifth of all orders never gathers in one task;
    the share window then runs over one row per store.
    """
    per_store = (sales.filter(F.col("order_year").isNotNull())
                 .groupBy("currency", F.trunc("order_date", "month").alias("month"), "store_code")
                 .agg(F.count_distinct("order_id").alias("n_orders"), F.sum("revenue").alias("_rev")))
    total = F.sum("_rev").over(Window.partitionBy("currency", "month"))
    return per_store.select(
        "currency", "month", "store_code", "n_orders", round_money(F.col("_rev")).alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), total.cast("double")).alias("revenue_share"))


def changed_group_refresh(old_gold: DataFrame, old_sales: DataFrame,
                          new_sales: DataFrame, landed: DataFrame) -> DataFrame:
    """Recompute only gold groups touched by changed silver lines.

    A line counts as changed when it is in one silver state and not the
    other (as a multiset row).  Its group key on either side marks the group
    changed; changed groups come from the new silver, the rest are copied
    from the old gold; a changed group with no lines left disappears.  Only the
    orders in ``landed`` (order_id) can have changed, so only their lines are
    compared.
    """
    key_cols = list(GOLD_KEYS)
    old_rows = old_sales.filter(F.col("order_year").isNotNull())
    new_rows = new_sales.filter(F.col("order_year").isNotNull())
    before, after = (rows.join(landed, "order_id", "left_semi") for rows in (old_rows, new_rows))
    # A row that is as often in one state as in the other adds up to nothing.
    both = before.withColumn("_more", F.lit(1)).unionByName(after.withColumn("_more", F.lit(-1)))
    diff = both.groupBy(*old_sales.columns).agg(F.sum("_more").alias("_more")).filter(F.col("_more") != 0)
    changed = diff.select(*key_cols).distinct()
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key_cols]
    cond_expr = cond[0]
    for extra in cond[1:]:
        cond_expr = cond_expr & extra
    kept = old_gold.alias("g").join(changed.alias("c"), cond_expr, "left_anti")
    touched = new_rows.alias("g").join(changed.alias("c"), cond_expr, "left_semi")
    return kept.select(*GOLD_COLUMNS).unionByName(gold_revenue(touched))


# --------------------------------------------------------------------------- jobs

def silver_orders_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean silver orders from the order feed; quarantine stored beside them."""
    root = root or fresh_location(spark, "silver_orders")
    accepted, quarantined = clean_orders(source_table(spark, source_dir, "order_feed"),
                                          lambda judged: store_and_read(judged, f"{root}/judged"))
    write_table(quarantined, f"{root}/quarantine")
    return store_and_read(accepted.select(*ORDER_COLUMNS), f"{root}/orders")


def silver_lines_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean silver sale lines from the line feed; quarantine stored beside them."""
    root = root or fresh_location(spark, "silver_lines")
    accepted, quarantined = clean_lines(source_table(spark, source_dir, "order_line_feed"),
                                         lambda judged: store_and_read(judged, f"{root}/judged"))
    write_table(quarantined, f"{root}/quarantine")
    return store_and_read(accepted.select(*LINE_COLUMNS), f"{root}/lines")


def silver_sales_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Enriched silver sales, stored partitioned by order year."""
    root = root or fresh_location(spark, "silver_sales")
    sales = silver_sales_frame(spark, source_dir).select(*SALES_COLUMNS)
    return store_and_read(sales, f"{root}/sales", partition_by=["order_year"])


def gold_revenue_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Gold revenue per country, order year and currency, stored."""
    root = root or fresh_location(spark, "gold_revenue")
    return store_and_read(gold_revenue(silver_sales_frame(spark, source_dir)), f"{root}/gold")


def account_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and currency revenue summary from silver sales."""
    return account_revenue(silver_sales_frame(spark, source_dir))


def gold_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with currency/country subtotals; never across currencies."""
    return rollup_revenue(silver_sales_frame(spark, source_dir))


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over every subset of country, category and year per currency."""
    return cube_revenue(silver_sales_frame(spark, source_dir),
                        source_table(spark, source_dir, "order_line_feed").count())


def gold_top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top-k products by revenue per country and currency."""
    return top_products(silver_sales_frame(spark, source_dir), k)


def gold_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue trend per country and currency."""
    return monthly_trend(silver_sales_frame(spark, source_dir))


def order_status_monthly_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders per month by status."""
    orders, _ = clean_orders(source_table(spark, source_dir, "order_feed"))
    return status_pivot(orders)


def product_pair_counts(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    return product_pairs(silver_sales_frame(spark, source_dir), min_orders)


def store_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue share of every store within its currency."""
    return store_shares(silver_sales_frame(spark, source_dir))


def gold_incremental_refresh(spark: SparkSession, source_dir: str, split_batch: int = 100,
                             root: str | None = None) -> DataFrame:
    """Refresh gold built from batches before ``split_batch`` with all batches.

    The silver and gold of the earlier batches are stored first.  After that only
    orders with later rows are cleaned again; they replace their old lines in
    the stored silver.
    """
    root = root or fresh_location(spark, "gold_refresh")
    early = F.col("_batch_id") < split_batch
    old_sales = store_and_read(silver_sales_frame(spark, source_dir, early).select(*SALES_COLUMNS), f"{root}/silver_old")
    old_gold = store_and_read(gold_revenue(old_sales), f"{root}/gold_old")
    feeds = [source_table(spark, source_dir, name) for name in ("order_feed", "order_line_feed")]
    later = [feed.filter(~early).select("order_id") for feed in feeds]
    landed = store_and_read(later[0].unionByName(later[1]).distinct(), f"{root}/landed_orders")
    orders, lines = (feed.join(landed, "order_id", "left_semi") for feed in feeds)
    again = enrich_sales(clean_lines(lines, selected=True)[0], clean_orders(orders)[0], *(source_table(spark, source_dir, t) for t in ("accounts", "products")))
    again = store_and_read(again.select(*SALES_COLUMNS), f"{root}/silver_again")
    new_sales = old_sales.join(landed, "order_id", "left_anti").unionByName(again)
    return store_and_read(changed_group_refresh(old_gold, old_sales, new_sales, landed), f"{root}/gold_new")


# --------------------------------------------------------------------------- reference SQL
# The same results written as plain SQL over the raw tables (views named
# like the tables), used by the tests to check the DataFrame jobs.

_DEC2 = r"'^[+-]?[0-9]+(\.[0-9]{1,2})?$'"

SILVER_ORDERS_CTE = f"""
v AS (SELECT DISTINCT * FROM order_feed),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY order_id
                         ORDER BY updated_at DESC, _batch_id DESC, _landed_at DESC) AS rk
  FROM v),
top AS (SELECT * FROM ranked WHERE rk = 1),
single AS (SELECT order_id FROM top GROUP BY order_id HAVING count(*) = 1),
typed AS (
  SELECT t.order_id, t.account_id,
         lower(trim(t.order_status)) AS order_status,
         CASE WHEN regexp_full_match(trim(t.order_ts), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trim(t.order_ts), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(t.order_ts), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              THEN try_strptime(trim(t.order_ts), '%Y-%m-%dT%H:%M:%SZ') END AS ts_naive,
         CASE WHEN regexp_matches(trim(t.total_price), {_DEC2})
              THEN TRY_CAST(trim(t.total_price) AS DECIMAL(14,2)) END AS total_price,
         upper(trim(t.currency)) AS currency, trim(t.store_code) AS store_code,
         t.updated_at, t._batch_id
  FROM top t JOIN single s USING (order_id)),
silver_orders AS (
  SELECT order_id, account_id, order_status,
         timezone('UTC', ts_naive) AS order_ts, CAST(ts_naive AS DATE) AS order_date,
         total_price, currency, store_code, updated_at, _batch_id
  FROM typed
  WHERE order_status IN ('open', 'shipped', 'cancelled', 'returned')
    AND ts_naive IS NOT NULL AND total_price IS NOT NULL AND total_price >= 0
    AND regexp_full_match(currency, '[A-Z]{{3}}'))
"""

SILVER_LINES_CTE = f"""
latest AS (
  SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price, discount, _source, _batch_id
  FROM (SELECT *, max(_batch_id) OVER (PARTITION BY order_id) AS mb FROM order_line_feed)
  WHERE _batch_id = mb),
typed_lines AS (
  SELECT order_id, line_no, product_id, _batch_id, discount AS raw_discount,
         CASE WHEN regexp_matches(trim(quantity), {_DEC2}) THEN TRY_CAST(trim(quantity) AS DECIMAL(12,2)) END AS q,
         CASE WHEN regexp_matches(trim(unit_price), {_DEC2}) THEN TRY_CAST(trim(unit_price) AS DECIMAL(14,2)) END AS p,
         CASE WHEN regexp_matches(trim(discount), {_DEC2}) THEN TRY_CAST(trim(discount) AS DECIMAL(4,2)) END AS d
  FROM latest),
silver_lines AS (
  SELECT order_id, line_no, product_id, q AS quantity, p AS unit_price,
         coalesce(d, CAST(0 AS DECIMAL(4,2))) AS discount,
         CAST(q * p * (1 - coalesce(d, CAST(0 AS DECIMAL(4,2)))) AS DECIMAL(30,6)) AS revenue,
         _batch_id
  FROM typed_lines
  WHERE q IS NOT NULL AND q > 0 AND p IS NOT NULL AND p >= 0
    AND (raw_discount IS NULL OR (d IS NOT NULL AND d >= 0 AND d <= 1)))
"""

SILVER_SALES_CTE = SILVER_ORDERS_CTE + "," + SILVER_LINES_CTE + """,
silver_sales AS (
  SELECT l.order_id, l.line_no, l.product_id, o.account_id, o.order_date,
         CAST(year(o.order_date) AS INTEGER) AS order_year, o.currency, o.store_code,
         nullif(upper(trim(a.country_code)), '') AS country_code,
         nullif(lower(trim(a.segment)), '') AS segment,
         nullif(trim(p.brand), '') AS brand,
         nullif(lower(trim(p.category)), '') AS category,
         l.quantity, l.unit_price, l.discount, l.revenue,
         (o.order_id IS NULL OR p.product_id IS NULL
          OR (o.account_id IS NOT NULL AND a.account_id IS NULL)) AS is_orphan
  FROM silver_lines l
  LEFT JOIN silver_orders o ON l.order_id = o.order_id
  LEFT JOIN accounts a ON o.account_id = a.account_id
  LEFT JOIN products p ON l.product_id = p.product_id)
"""

SILVER_ORDERS_SQL = "WITH " + SILVER_ORDERS_CTE + "SELECT * FROM silver_orders"
SILVER_LINES_SQL = "WITH " + SILVER_LINES_CTE + "SELECT * FROM silver_lines"
SILVER_SALES_SQL = "WITH " + SILVER_SALES_CTE + "SELECT * FROM silver_sales"

GOLD_REVENUE_SQL = "WITH " + SILVER_SALES_CTE + """
SELECT country_code, order_year, currency, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders,
       CAST(round(sum(revenue), 4) AS DECIMAL(30,4)) AS revenue
FROM silver_sales WHERE order_year IS NOT NULL
GROUP BY ALL"""

ACCOUNT_REVENUE_SQL = "WITH " + SILVER_SALES_CTE + """
SELECT account_id, currency, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(round(sum(revenue), 4) AS DECIMAL(30,4)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM silver_sales WHERE order_year IS NOT NULL AND account_id IS NOT NULL
GROUP BY ALL"""

GOLD_ROLLUP_SQL = "WITH " + SILVER_SALES_CTE + """,
base AS (SELECT * FROM silver_sales WHERE order_year IS NOT NULL)
SELECT 0 AS level, currency, country_code, order_year, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders, CAST(round(sum(revenue), 4) AS DECIMAL(30,4)) AS revenue
FROM base GROUP BY currency, country_code, order_year
UNION ALL
SELECT 1, currency, country_code, NULL, count(*), count(DISTINCT order_id),
       CAST(round(sum(revenue), 4) AS DECIMAL(30,4))
FROM base GROUP BY currency, country_code
UNION ALL
SELECT 2, currency, NULL, NULL, count(*), count(DISTINCT order_id),
       CAST(round(sum(revenue), 4) AS DECIMAL(30,4))
FROM base GROUP BY currency"""

REVENUE_CUBE_SQL = "WITH " + SILVER_SALES_CTE + """
SELECT currency,
       CAST(grouping(country_code, category, order_year) AS INTEGER) AS "grouping",
       country_code, category, order_year, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders, CAST(round(sum(revenue), 4) AS DECIMAL(30,4)) AS revenue
FROM silver_sales WHERE order_year IS NOT NULL
GROUP BY GROUPING SETS (
  (currency, country_code, category, order_year), (currency, country_code, category),
  (currency, country_code, order_year), (currency, country_code),
  (currency, category, order_year), (currency, category), (currency, order_year), (currency))"""

TOP_PRODUCTS_SQL = "WITH " + SILVER_SALES_CTE + """,
per_product AS (
  SELECT country_code, currency, product_id, sum(revenue) AS rev
  FROM silver_sales WHERE order_year IS NOT NULL GROUP BY ALL),
product_rank AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, currency
                               ORDER BY rev DESC, product_id ASC) AS rk FROM per_product)
SELECT country_code, currency, CAST(rk AS INTEGER) AS rank, product_id,
       CAST(round(rev, 4) AS DECIMAL(30,4)) AS revenue
FROM product_rank WHERE rk <= 10"""

MONTHLY_TREND_SQL = "WITH " + SILVER_SALES_CTE + """,
monthly AS (
  SELECT country_code, currency, CAST(date_trunc('month', order_date) AS DATE) AS month,
         sum(revenue) AS rev
  FROM silver_sales WHERE order_year IS NOT NULL GROUP BY ALL)
SELECT country_code, currency, month,
       CAST(round(rev, 4) AS DECIMAL(30,4)) AS revenue,
       CAST(round(sum(rev) OVER w, 4) AS DECIMAL(30,4)) AS running_revenue,
       CAST(round(lag(rev) OVER w, 4) AS DECIMAL(30,4)) AS prev_revenue,
       CAST(round(rev - lag(rev) OVER w, 4) AS DECIMAL(30,4)) AS change
FROM monthly
WINDOW w AS (PARTITION BY country_code, currency ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

STATUS_PIVOT_SQL = "WITH " + SILVER_ORDERS_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) FILTER (WHERE order_status = 'open') AS n_open,
       count(*) FILTER (WHERE order_status = 'shipped') AS n_shipped,
       count(*) FILTER (WHERE order_status = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE order_status = 'returned') AS n_returned,
       count(*) AS n_total
FROM silver_orders GROUP BY 1"""

PRODUCT_PAIRS_SQL = "WITH " + SILVER_SALES_CTE + """,
basket AS (SELECT DISTINCT order_id, product_id FROM silver_sales WHERE order_year IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

STORE_SHARE_SQL = "WITH " + SILVER_SALES_CTE + """,
per_store AS (
  SELECT currency, CAST(date_trunc('month', order_date) AS DATE) AS month, store_code,
         count(DISTINCT order_id) AS n_orders, sum(revenue) AS rev
  FROM silver_sales WHERE order_year IS NOT NULL GROUP BY ALL)
SELECT currency, month, store_code, n_orders, CAST(round(rev, 4) AS DECIMAL(30,4)) AS revenue,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY currency, month) AS DOUBLE) AS revenue_share
FROM per_store"""
