"""Product sets by their laws; the demand forecast against repeating the last week."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators.itemsets import shared_sets
from millrace.plans import products, sales


@pytest.fixture(scope="module")
def sold(spark, data_dir):
    return sales.silver_sales_frame(spark, os.path.join(data_dir, "sf0.01")).persist()


def test_sets_are_complete_and_counted(sold):
    baskets = {r.order_id: set(r.p) for r in sold.filter("order_year IS NOT NULL").groupBy("order_id").agg(F.collect_set("product_id").alias("p")).collect()}
    found = shared_sets(sold.filter("order_year IS NOT NULL").groupBy("order_id").agg(F.collect_set("product_id").alias("p")).select("p")).collect()
    assert len(found) > 100 and len({tuple(r["items"]) for r in found}) == len(found)
    for r in found:
        holders = [basket for basket in baskets.values() if basket >= set(r["items"])]
        assert len(holders) == r.n_baskets >= 2 and set.intersection(*holders) == set(r["items"])


@pytest.mark.parametrize("cutoff", ["2026-03-16", "2026-03-20"])
def test_forecast_errs_less_than_the_last_week_repeated(sold, cutoff):
    def week(start: int) -> dict:
        day = F.date_add(F.lit(cutoff).cast("date"), start)
        return {r.product_id: float(r.n) for r in sold.filter((F.col("order_date") >= day) & (F.col("order_date") < F.date_add(day, 7)))
                .groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}

    forecast = {r.product_id: r.units for r in products.weekly_demand(sold, cutoff).collect()}
    real, last = week(0), week(-7)
    assert min(forecast.values()) >= 0 and forecast.keys() >= last.keys()
    error, naive = (sum(abs(guess.get(p, 0) - real.get(p, 0)) for p in forecast) for guess in (forecast, last))
    assert error <= naive
    later = sold.withColumn("quantity", F.when(F.col("order_date") < cutoff, F.col("quantity")).otherwise(1000))
    assert {r.product_id: r.units for r in products.weekly_demand(later, cutoff).collect()} == pytest.approx(forecast)
