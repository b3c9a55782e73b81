"""Stable shards for keyed rows by jump consistent hashing.

A shard follows from the key and the number of shards alone: no ring and no
table of assignments is kept.  When one shard is appended, the rows that move
are those the new shard takes, about 1/(n+1) of all; no row moves between old
shards.  Everything here is column expressions, evaluated inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import pick, read_table, stored, text_or_empty

# Multiplier of the 64-bit linear congruential generator that jump consistent hashing defines.
MULTIPLIER = 2862933555777941757
# A key needs about ln(shards) jumps; more than this many has a probability below 1e-50.
MAX_JUMPS = 128

_LOW32 = 0xFFFFFFFF
_M_LOW, _M_HIGH = MULTIPLIER & _LOW32, MULTIPLIER >> 32


def _advanced(high: Column, low: Column) -> tuple[Column, Column]:
    """(high, low) 32-bit words of ``state * MULTIPLIER + 1`` modulo 2**64.

    Products are taken in pieces that stay below 2**63, because Spark's
    arithmetic reports an overflow instead of wrapping.
    """
    def times_low_word(word: Column) -> tuple[Column, Column]:
        return word.bitwiseAND(0xFFFF) * F.lit(_M_LOW), F.shiftright(word, 16) * F.lit(_M_LOW)

    first, second = times_low_word(low)
    bottom = first + F.shiftleft(second.bitwiseAND(0xFFFF), 16) + F.lit(1)
    cross_first, cross_second = times_low_word(high)
    top = (F.shiftright(bottom, 32) + F.shiftright(second, 16)
           + (low * F.lit(_M_HIGH)).bitwiseAND(_LOW32)
           + cross_first.bitwiseAND(_LOW32) + F.shiftleft(cross_second.bitwiseAND(0xFFFF), 16))
    return top.bitwiseAND(_LOW32), bottom.bitwiseAND(_LOW32)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit integer ``key``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    high, low = _advanced(F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW32))
    start = F.struct(high.alias("high"), low.alias("low"),
                     F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        h, lo = _advanced(state["high"], state["low"])
        drawn = F.lit(float(1 << 31)) / (F.shiftright(state["high"], 1) + 1).cast("double")
        ahead = F.floor((state["next"] + 1).cast("double") * drawn).cast("long")
        moved = F.struct(h.alias("high"), lo.alias("low"),
                         state["next"].alias("shard"), ahead.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def landed(state: Column) -> Column:
        return F.when(state["next"] >= shards, state["shard"]).otherwise(
            F.raise_error(F.lit("a key needed more jumps than allowed")).cast("long"))

    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, landed).cast("int")


def key_hash(*keys: str | Column) -> Column:
    """A 64-bit hash of keys of any type; null keys hash like any other value."""
    return F.xxhash64(*keys)


def with_slots(sharded: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap.

    Rows are stored once with the input partition they came from and their
    place in it.  Each (shard, partition) group counts by itself and starts
    where the groups before it end, so no task gathers a whole shard and a key
    that many rows share does no harm.
    """
    tagged = stored(sharded.withColumn("_at", F.monotonically_increasing_id()), "shard_rows")
    tagged = tagged.withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_at"))
    return (tagged.withColumn("_place", place).join(starts, [shard, "_part"])
            .select(*sharded.columns, (F.col("_start") + F.col("_place") - 1).alias(slot)))


def shard_by_key(rows: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Every row's shard among ``shards``, its slot there, and its shard if one were appended.

    Returns the key under its own name, then ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``law`` (``key``: key and shard count decide),
    ``shard``, ``slot`` and ``grown_shard``.  A null text counts as empty.
    Rows with equal keys, null keys included, share a shard and keep separate
    slots.  Further columns are ignored; an empty table gives an empty result.
    """
    hashed = key_hash("key")
    sharded = pick(rows, key=key, text=text).select(
        "key",
        (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(hashed, shards).alias("shard"),
        jump_shard(hashed, shards + 1).alias("grown_shard"))
    return with_slots(sharded).select(
        F.col("key").alias(key), "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 16 shards by their doc_id."""
    return shard_by_key(read_table(spark, source_dir, "documents"), "doc_id", "text", 16)
