"""Jump consistent hashing against its published definition, slots, and odd rows."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from millrace.llm.sharding import jump_shard, shard_by_key


def published(key: int, shards: int) -> int:
    """The algorithm as its authors state it, on unsigned 64-bit integers."""
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


def test_jump_shard_matches_the_published_algorithm(spark):
    keys = [0, 1, 2, 42, -1, -2**63, 2**63 - 1, 2**32, 2**32 - 1] + [(i * 0x9E3779B97F4A7C15) % 2**63 for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 16, 17, 1000):
        got = {r.k: r.s for r in df.select("k", jump_shard(F.col("k"), shards).alias("s")).collect()}
        assert got == {k: published(k % 2**64, shards) for k in keys}


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, documents):
    rows = [(i, f"text {i % 7}") for i in range(2000)] + [(None, "lost key"), (None, None), (5, "text 5"), (5, "é")]
    got = shard_by_key(documents(rows).repartition(5), "doc_id", "text", 16).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
        assert r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in got if r.doc_id is None} == {9, 1}
    assert {(r["size"], r.text_crc32) for r in got if r.doc_id == 5} == {(7, zlib.crc32(b"text 5")), (3, zlib.crc32("é".encode()))}


def test_empty_table_and_clashing_columns(spark, documents):
    assert shard_by_key(documents([]), "doc_id", "text", 16).collect() == []
    clash = documents([(1, "a")]).withColumn("shard", F.lit("x")).withColumn("_at", F.lit(1)).toDF(
        "doc_id", "text", "TEXT", "Doc_ID", "slot", "shard", "_at")
    assert [r["size"] for r in shard_by_key(clash, "doc_id", "text", 4).collect()] == [2]
