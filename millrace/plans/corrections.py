"""Corrections of earlier sales results: recovered orders and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import order_timestamp, strict_decimal
from millrace.functions.timeparts import parse_utc, utc_date
from millrace.plans.sales import ORDER_COLUMNS, clean_lines, clean_orders, silver_orders_build
from millrace.session import fresh_location
from millrace.sources.tables import source_table, store_and_read
from millrace.sources.versions import TableGroup

DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
MONEY = "decimal(38,6)"


def day_first_timestamp(text: str):
    """'dd/MM/yyyy HH:mm' as UTC; null for any other text or a time that doesn't exist."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DAY_FIRST), parse_utc(trimmed, "dd/MM/yyyy HH:mm"))


def recover_orders(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders whose only fault is a day-first time, as silver rows; the rest of the quarantine)."""
    ts = day_first_timestamp("order_ts")
    good = (F.size("reasons") == 1) & F.array_contains("reasons", "order_ts") & ts.isNotNull()
    recovered = quarantine.filter(good).select(
        "order_id", "account_id", F.lower(F.trim("order_status")).alias("order_status"), ts.alias("order_ts"),
        utc_date(ts).alias("order_date"), strict_decimal("total_price", 14, 2).alias("total_price"),
        F.upper(F.trim("currency")).alias("currency"), F.trim("store_code").alias("store_code"), "updated_at", "_batch_id")
    return recovered.select(*ORDER_COLUMNS), quarantine.filter(~F.coalesce(good, F.lit(False)))


def quarantine_recovery(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Move orders with a day-first time from quarantine to silver; returns those moved.

    ``root`` keeps both tables, ``orders`` and ``quarantine``.  The first run
    fills them from the silver build; later runs start from what is stored, so
    they find nothing more to recover and change neither table.
    """
    root = root or fresh_location(spark, "quarantine_recovery")
    silver = TableGroup(spark, f"{root}/silver")
    if silver.current() is None:
        silver_orders_build(spark, source_dir, root=f"{root}/build")
        silver.replace(orders=spark.read.parquet(f"{root}/build/orders"), quarantine=spark.read.parquet(f"{root}/build/quarantine"))
    orders, quarantine = silver.current("orders", "quarantine")
    recovered, rest = recover_orders(quarantine)
    recovered = store_and_read(recovered, fresh_location(spark, "recovered_orders"))
    if not recovered.isEmpty():
        silver.replace(orders=orders.unionByName(recovered), quarantine=rest)
    return recovered


def _day_revenue(orders: DataFrame, lines: DataFrame, side: str) -> DataFrame:
    """Distinct orders and revenue per order date and currency."""
    sold = lines.select("order_id", "revenue").join(orders.select("order_id", "order_date", "currency"), "order_id")
    return sold.groupBy("order_date", "currency").agg(
        F.count_distinct("order_id").alias(f"{side}_orders"), F.sum("revenue").cast(MONEY).alias(f"{side}_revenue"))


def first_reports(order_feed: DataFrame, line_feed: DataFrame) -> DataFrame:
    """What each day's report said at 06:00 UTC on the day after.

    An order can only count for the days that its versions name.  For each such
    day the feeds are cut at that day's report, and the silver rules then run on
    (order, day) instead of on the order, so all days are reported in one pass.
    """
    days = (order_feed.select("order_id", utc_date(order_timestamp("order_ts")).alias("day"))
            .filter("day is not null").distinct()
            .withColumn("cut", F.unix_date(F.date_add("day", 1)).cast("long") * 24 + 6))

    def as_reported(feed: DataFrame) -> DataFrame:
        landed = feed.join(days, "order_id").filter(F.unix_micros("_landed_at") < F.col("cut") * 3_600_000_000)
        return landed.withColumn("order_id", F.struct("order_id", "day")).drop("day", "cut")

    orders, _ = clean_orders(as_reported(order_feed))
    lines, _ = clean_lines(as_reported(line_feed))
    return _day_revenue(orders.filter(F.col("order_date") == F.col("order_id.day")), lines, "first")


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and final revenue of every day and currency, and the change between them."""
    order_feed, line_feed = (source_table(spark, source_dir, t) for t in ("order_feed", "order_line_feed"))
    final = _day_revenue(clean_orders(order_feed)[0], clean_lines(line_feed)[0], "final")
    both = first_reports(order_feed, line_feed).join(final, ["order_date", "currency"], "full_outer")
    counts = [F.coalesce(f"{s}_orders", F.lit(0)).cast("bigint").alias(f"{s}_orders") for s in ("first", "final")]
    sums = [F.coalesce(f"{s}_revenue", F.lit(0).cast(MONEY)) for s in ("first", "final")]
    return both.select("order_date", "currency", *counts, sums[0].alias("first_revenue"), sums[1].alias("final_revenue"),
                       (sums[1] - sums[0]).cast(MONEY).alias("change"))
