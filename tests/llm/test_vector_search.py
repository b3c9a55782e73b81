"""Ball tree search against scoring all vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import vector_search
from millrace.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query, q in usable:
        if query % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query)[:k]
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    return out


@pytest.mark.parametrize("shard_rows", [50_000, 90])
def test_search_is_exact(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    pick = random.Random(1)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [round((c + pick.gauss(0, .2)) * 8) / 8 for c in pick.choice(centres)]) for i in range(700)]  # many ties
    rows += [(1000, None), (1010, [1.0, None]), (1020, [math.nan]), (1030, [math.inf]), (None, [1.0]), (1040, []), (1050, [2.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x")).repartition(3)
    got = top_inner_products(df, "vec_id", "embedding", F.col("key") % 10 == 0).collect()
    assert {tuple(r) for r in got} == brute(rows, 10) and len(got) == len(brute(rows, 10))


def test_small_tables(spark):
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (1, [2.0]), (10, [-0.0001])]):
        got = top_inner_products(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("key") % 10 == 0)
        assert {tuple(r) for r in got.collect()} == brute(rows, 10)
