"""Products: sets bought together and demand in the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.itemsets import shared_sets
from millrace.plans.sales import silver_sales_frame

# Days of sales that the forecast looks back on.
LOOK_BACK_DAYS = 28


def product_sets_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Sets of three or more products that several orders contain, each as large as those orders allow."""
    sales = silver_sales_frame(spark, source_dir).filter("order_year IS NOT NULL")
    baskets = sales.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    return shared_sets(baskets.select("products"), 3, min_orders).toDF("products", "n_orders")


def weekly_demand(sales: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Expected units of each product in the seven days from ``cutoff`` on, by default the day after the last order.

    Seven times the mean daily quantity of the last four weeks, or of the days
    since the first order if those are fewer.  A mean over several weeks errs
    less than repeating the last one, as it evens out chance.  Orders from the
    cutoff on are not looked at.
    """
    dated = sales.filter("order_date IS NOT NULL")
    if cutoff:
        dated = dated.filter(F.col("order_date") < F.lit(cutoff).cast("date"))
    until = F.lit(cutoff).cast("date") if cutoff else F.date_add(F.max("order_date"), 1)
    span = dated.agg(F.min("order_date").alias("first_day"), until.alias("until"))
    days = F.least(F.lit(LOOK_BACK_DAYS), F.datediff("until", "first_day"))
    recent = F.when(F.datediff("until", "order_date") <= LOOK_BACK_DAYS, F.col("quantity"))
    return (dated.join(F.broadcast(span)).groupBy("product_id", days.alias("days"))
            .agg(F.coalesce(F.sum(recent), F.lit(0)).cast("double").alias("sold"))
            .select("product_id", (7 * F.col("sold") / F.col("days")).alias("units")))


def product_demand_forecast(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> DataFrame:
    """How many units of each product will be ordered in the coming week."""
    return weekly_demand(silver_sales_frame(spark, source_dir), cutoff)
