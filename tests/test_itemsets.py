"""Shared sets against trying every set of items."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from millrace.operators.itemsets import shared_sets


@pytest.mark.parametrize("least", [2, 4])
def test_shared_sets_equal_trying_all(spark, least):
    pick = random.Random(5)
    baskets = [[1] * (pick.random() < 0.5) + [pick.randint(2, 14) for _ in range(pick.randint(1, 8))] for _ in range(120)]
    baskets += [[*range(30, 55)]] * 3 + [[*range(30, 50), 99], [1, 2], []]
    counts = {}
    for basket in baskets[:120]:
        for size in range(3, 10):
            for chosen in combinations(sorted(set(basket)), size):
                counts[chosen] = counts.get(chosen, 0) + 1
    grown = {s: max((n for t, n in counts.items() if len(t) == len(s) + 1 and set(s) < set(t)), default=0) for s in counts}
    wanted = {s: n for s, n in counts.items() if n >= least and grown[s] < n}
    wanted |= {tuple(range(30, 50)): 4} | ({tuple(range(30, 55)): 3} if least == 2 else {})
    got = shared_sets(spark.createDataFrame([(b,) for b in baskets], "products array<long>"), min_baskets=least).collect()
    assert len(got) == len(wanted) and {tuple(r["items"]): r.n_baskets for r in got} == wanted

