"""Fingerprints by their definition, and groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import simhash
from millrace.llm.simhash import (allot_thresholds, candidates, correlated_groups, fingerprint, group_fingerprints,
                                  near_duplicates, Partition, plan_partitions)


def defined(text: str | None, shingle: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition(monkeypatch):
    pick = random.Random(2)
    texts = [None, "", " \t", "one", "Two Words", "É no\xa0break", "same same same same same"]
    texts += ["".join(pick.choice(["a", "B", "c ", "\n", "é ", "\x1c", " ", "dd "]) for _ in range(pick.randint(1, 90)))
              for _ in range(200)]
    texts.append(" ".join(str(i) for i in range(70_000)))
    wanted = [defined(t) for t in texts]
    assert [fingerprint(t, 3) for t in texts] == wanted
    monkeypatch.setattr(simhash, "SLICE_BYTES", 5)
    assert [fingerprint(t, 3) for t in texts[:-1]] == wanted[:-1]


def components(values: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest key reachable from each key over all close pairs."""
    least = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_groups_equal_those_of_all_pairs(spark, distance):
    pick = random.Random(distance)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {}
    for key in range(150):
        value = pick.choice(centres)
        for _ in range(pick.randint(0, 4)):
            value ^= 1 << pick.randrange(64)
        values[key] = value
    rows = spark.createDataFrame([(k, v - (v >> 63 << 64)) for k, v in values.items()], "key long, fingerprint long")
    found = rows.join(group_fingerprints(rows, distance), "fingerprint")
    assert {r.key: r.component_id for r in found.collect()} == components(values, distance)


def test_every_partitioning_finds_all_close_pairs(spark):
    pick = random.Random(9)
    base = [pick.getrandbits(64) for _ in range(40)]
    near = [v ^ sum(1 << b for b in pick.sample(range(64), 2)) for v in base]
    signed = [v - (v >> 63 << 64) for v in base + near]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    groups = [tuple(range(0, 20)), tuple(range(20, 64))]
    for thresholds in ((0, 1), (1, 0), (2, -1), (-1, 2)):
        parts = [Partition(g, t) for g, t in zip(groups, thresholds) if t >= 0]
        assert {r.fingerprint for r in candidates(rows, parts).collect()} == set(signed)


def test_plan_covers_the_distance():
    draw = np.random.default_rng(4).integers(0, 2, (5000, 64)).astype(float)
    draw[:, 9] = draw[:, 40]
    both = (draw.T @ draw).astype(int)
    assert any({9, 40} <= set(g) for g in correlated_groups(5000, both, 3))
    for n in (0, 10, 5000, 10**10):
        for count in (1, 2, 3):
            plan = plan_partitions(n, both if n else both * 0, 2, count)
            assert sum(p.threshold + 1 for p in plan) == 3
    assert allot_thresholds([{-1: 0, 0: 5, 1: 9}, {-1: 0, 0: 1, 1: 2}], 0)[1] == [-1, 1]


def test_odd_rows(spark, documents):
    rows = [(4, None), (3, ""), (9, "a b c d"), (9, "a b c d"), (None, "a b c d"), (None, "lost and alone here")]
    clash = documents(rows).withColumn("fingerprint", F.lit("x")).withColumn("TEXT ", F.lit(1))
    got = near_duplicates(clash, "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == sorted(
        (str(k), f"{defined(t):016x}", {None: "3", "": "3", "a b c d": "9"}.get(t, "None")) for k, t in rows)
    assert near_duplicates(documents([]), "doc_id", "text").collect() == []
