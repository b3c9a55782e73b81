"""Sets of items that several baskets have in common, and nothing more in common than the set.

Such a set is what some baskets share, so all of them are found by intersecting
baskets, then the results with baskets again, until nothing new turns up.  Two
baskets that share three items share one besides their two most common items.
Only baskets that meet in such an item are intersected, so an item that is in
every tenth basket brings nobody together by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir


def _rarest_first(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """Add ``by_rarity``: the items of each set, the rarest first."""
    return (sets.select("items", F.explode("items").alias("item")).join(frequency, "item").groupBy("items")
            .agg(F.array_sort(F.collect_list(F.struct("baskets", "item"))).alias("ranked"))
            .join(sets, "items").select(*sets.columns, F.col("ranked.item").alias("by_rarity")))


def shared_sets(baskets: DataFrame, min_size: int = 3, min_baskets: int = 2) -> DataFrame:
    """(items, n_baskets) for every set that at least ``min_baskets`` baskets have and that is complete.

    ``baskets`` has one column, an array of items.  Complete means that no
    further item is in all baskets with the set.  Repeated items count once.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    distinct = (baskets.toDF("items").select(F.array_sort(F.array_distinct("items")).alias("items"))
                .filter(F.size("items") >= min_size).groupBy("items").agg(F.count(F.lit(1)).alias("times")))
    distinct = distinct.checkpoint(eager=True)
    frequency = distinct.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    ranked = _rarest_first(distinct, frequency).checkpoint(eager=True)

    def telling(sets: DataFrame, side: str) -> DataFrame:
        """Each set under those of its items one of which it shares with any set it has ``min_size`` items in common with."""
        few = F.slice("by_rarity", F.lit(1), F.size("by_rarity") - (min_size - 1))
        return sets.select(F.col("items").alias(side), F.explode(few).alias("item"))

    known = distinct.filter("times > 1").select("items")
    frontier = ranked
    while True:
        met = telling(frontier, "a").join(telling(ranked, "b"), "item").filter(F.col("a") != F.col("b"))
        common = (met.select(F.array_sort(F.array_intersect("a", "b")).alias("items"))
                  .filter(F.size("items") >= min_size).distinct())
        new = common.join(known, "items", "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        known = known.unionByName(new).checkpoint(eager=True)
        frontier = _rarest_first(new, frequency)
    rarest = _rarest_first(known, frequency).select("items", F.get("by_rarity", F.lit(0)).alias("item"))
    holders = distinct.select(F.col("items").alias("basket"), "times", F.explode("items").alias("item"))
    return (rarest.join(holders, "item").filter(F.size(F.array_except("items", "basket")) == 0)
            .groupBy("items").agg(F.sum("times").alias("n_baskets")).filter(F.col("n_baskets") >= min_baskets))
