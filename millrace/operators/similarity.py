"""Pairs of similar short texts, without comparing every text with every other.

Texts are compared by their sets of three-character sequences.  Two texts can
only be as similar as asked if they share k of their rarest sequences: of n
sequences the n - t n + k rarest are enough.  Texts meet where they share three
of them, as names made of the same few syllables often share one.  Very short
and very long texts meet at a single one: the former may have no three in
common, and the latter have too many threes.

Pairs that meet are first compared by 64-bit sets of their sequences' hashes.
Every bit in which these differ stands for a sequence that only one text has,
so no similar pair is lost, and few others are left to be compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

GRAM = 3
# Keeps products like 0.6 * 35 from being rounded up to the next whole number.
SLACK = 1e-9
# Shared sequences at which texts meet, and the most sequences a text may have for that.
TOGETHER = 3
LONG = 24


def grams(text: str | Column) -> Column:
    """The distinct three-character sequences of a text, a shorter text being its only one; null if empty."""
    value = F.col(text) if isinstance(text, str) else text
    length = F.char_length(value)
    return (F.when(length >= GRAM, F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(length - GRAM + 1, F.lit(1))),
                                                                lambda i: F.substring(value, i, GRAM))))
            .when(length > 0, F.array(value)))


def jaccard(a: str | Column, b: str | Column) -> Column:
    """Shared elements of two sets over all elements; null if either is null."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _meeting_points(threshold: float) -> Column:
    """(at, key) for all places where a text with the columns n and rare can meet similar ones.

    ``at`` counts the rarer sequences before the place's first one.
    """
    n, rare = F.col("n"), F.col("rare")
    least = F.ceil(threshold * n - SLACK).cast("int")
    usual = (least >= TOGETHER) & (n <= LONG)
    last = n - least + TOGETHER - 1
    threes = F.flatten(F.transform(F.sequence(F.lit(0), last - 2), lambda i: F.flatten(
        F.transform(F.sequence(i + 1, last - 1), lambda j: F.transform(F.sequence(j + 1, last), lambda k: F.struct(
            i.alias("at"), F.xxhash64(F.get(rare, i), F.get(rare, j), F.get(rare, k)).alias("key")))))))
    ones = F.transform(F.sequence(F.lit(0), n - least), lambda i: F.struct(i.alias("at"), F.xxhash64(F.get(rare, i)).alias("key")))
    # Also usual texts meet at single sequences if they can be similar to an unusual one.
    near_unusual = (n <= (TOGETHER - 1) / threshold ** 2 + SLACK) | (n >= threshold * (LONG + 1) - SLACK)
    none = F.array().cast("array<struct<at:int,key:bigint>>")
    return F.concat(F.when(usual, threes).otherwise(none), F.when(~usual | near_unusual, ones).otherwise(none))


def possible_pairs(known: DataFrame, threshold: float) -> DataFrame:
    """(a, b) for all pairs of rows (id, grams) that may be similar enough, and few others."""
    single = known.select("id", F.explode("grams").alias("gram"))
    common = single.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64("gram"), F.lit(64)).cast("int"))
    sets = (single.join(common, "gram").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("texts", "gram"))).alias("by_rarity"), F.bit_or(bit).alias("bits"))
            .select("id", "bits", F.size("by_rarity").alias("n"), F.col("by_rarity.gram").alias("rare")).checkpoint(eager=True))
    places = sets.select("id", "bits", "n", F.inline(_meeting_points(threshold)))
    a, b = places.alias("a"), places.alias("b")
    both = F.col("a.n") + F.col("b.n")
    # What two texts still share from their first common sequence on must do for the whole.
    enough = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= threshold / (1 + threshold) * both - SLACK
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= (1 - threshold) / (1 + threshold) * both + SLACK
    # A text has up to hundreds of places, which the planner does not foresee: never send them all to every task.
    return a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & enough & apart).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """(text_a, text_b) for all pairs of different texts whose similarity is at least ``threshold``.

    ``texts`` has one column; repeated, null and empty texts count once or not
    at all.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    known = (texts.toDF("text").filter("text <> ''").distinct()
             .withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True))
    met = possible_pairs(known.select("id", grams("text").alias("grams")), threshold)
    for side in "ab":
        met = met.join(known.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return met.filter(jaccard(grams("text_a"), grams("text_b")) >= threshold).select("text_a", "text_b")
