"""Pairs of overlapping time intervals, without comparing every interval with every other.

Time is cut into buckets of several sizes, each four times the one before.  An
interval belongs to the smallest size that is at least its length, where it
touches two buckets at most, and looks for partners there and at every larger
size that has any.  A pair therefore meets at the size of its longer interval,
however different the two lengths are, and short intervals are never copied
into the many small buckets that a long one spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.timeparts import MICROS_PER_MINUTE

GROWTH = 4
# The largest size is longer than all time that timestamps cover.
SIZES = 18


def _bucket(ts: Column, size: Column, unit: int) -> Column:
    return F.floor(F.unix_micros(ts) / (F.lit(unit) * F.pow(F.lit(GROWTH), size).cast("long")))


def overlapping_pairs(intervals: DataFrame, kind: str, start: str, end: str,
                      unit_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Pairs of intervals of different kinds that share at least one instant, ends included.

    One row per pair with structs ``a`` and ``b`` of the columns of
    ``intervals``; a's kind precedes b's.  Intervals with a null kind, start or
    end have no partners.
    """
    length = F.unix_micros(end) - F.unix_micros(start)
    own_size = F.size(F.filter(F.sequence(F.lit(0), F.lit(SIZES - 1)),
                               lambda s: F.lit(unit_micros) * F.pow(F.lit(GROWTH), s).cast("long") < length))
    sized = intervals.filter(length >= 0).select(F.struct("*").alias("i"), own_size.alias("size"))
    used = [row.size for row in sized.select("size").distinct().collect()]

    def placed(rows: DataFrame) -> DataFrame:
        """Each interval once per bucket that it touches at the row's size."""
        first, last = (_bucket(F.col(f"i.{ts}"), F.col("at_size"), unit_micros) for ts in (start, end))
        return rows.withColumn("bucket", F.explode(F.sequence(first, last)))

    at_home = placed(sized.withColumn("at_size", F.col("size")))
    larger = F.filter(F.array(*map(F.lit, used)).cast("array<int>"), lambda s: s >= F.col("size"))
    visiting = placed(sized.withColumn("at_size", F.explode(larger)))
    home, guest = at_home.alias("h"), visiting.alias("g")
    home_kind, guest_kind = F.col(f"h.i.{kind}"), F.col(f"g.i.{kind}")
    shared_start = F.greatest(F.col(f"h.i.{start}"), F.col(f"g.i.{start}"))
    met = home.join(guest, (F.col("h.at_size") == F.col("g.at_size")) & (F.col("h.bucket") == F.col("g.bucket"))
                    & (F.col(f"h.i.{start}") <= F.col(f"g.i.{end}")) & (F.col(f"g.i.{start}") <= F.col(f"h.i.{end}"))
                    # Both are at home if their sizes are equal: one of the two meetings counts.
                    & F.when(F.col("h.size") == F.col("g.size"), home_kind < guest_kind).otherwise(home_kind != guest_kind)
                    # Pairs may share two buckets: the one where the shared time starts counts.
                    & (F.col("h.bucket") == _bucket(shared_start, F.col("h.at_size"), unit_micros)))
    first = home_kind < guest_kind
    return met.select(F.when(first, F.col("h.i")).otherwise(F.col("g.i")).alias("a"),
                      F.when(first, F.col("g.i")).otherwise(F.col("h.i")).alias("b"))
