"""Raked masses meet their targets, and samples follow them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import mixing
from millrace.llm.mixing import rake, sample_to_targets, topic_by_pattern


def test_rake_meets_all_margins():
    draw = np.random.default_rng(1)
    members = [np.repeat(np.arange(5), 12), np.tile(np.repeat(np.arange(4), 3), 5), np.tile(np.arange(3), 20)]
    available = draw.uniform(50, 100, 60)
    targets = [draw.dirichlet(np.full(n, 50)) for n in (5, 4, 3)]
    kept = rake(available, members, targets, 0.4 * available.sum())
    assert (kept <= available + 1e-9).all()
    for which, shares in zip(members, targets):
        assert np.bincount(which, kept) / kept.sum() == pytest.approx(shares, abs=1e-6)
    assert kept.sum() == pytest.approx(0.4 * available.sum())
    assert (rake(available, members, targets, available.sum() * 2) <= available).all()


def test_sample_has_the_wanted_shares(documents):
    rows = [(i, "word " * (1 + i % 9), "en" if i % 4 else "de", f"s{i % 3}") for i in range(6000)]
    wanted = {"source": {"s0": 0.5, "s1": 0.25, "s2": 0.25}, "lang": {"en": 0.6, "de": 0.4}}
    got = sample_to_targets(documents(rows), "doc_id", "text", "source", "lang", F.lit("all"), 0.4, wanted=wanted).toPandas()
    kept = got[got.sampled]
    assert len(got) == 6000 and kept.tokens.sum() / got.tokens.sum() == pytest.approx(0.4, abs=0.03)
    for name, shares in wanted.items():
        found = kept.groupby(name).tokens.sum() / kept.tokens.sum()
        assert found.to_dict() == pytest.approx(shares, abs=0.04)


def test_every_value_has_its_own_target(documents, monkeypatch):
    rows = [(i, "word " * 10, "en" if i % 2 else "de", f"s{i // 4}") for i in range(1200)]
    for wanted, some in ((None, 0.5), ({"source": {"s7": 1.0, "s290": 1.0}}, 1.0)):
        found = []
        for held in (mixing.HELD_CELLS, 2):
            monkeypatch.setattr(mixing, "HELD_CELLS", held)
            got = sample_to_targets(documents(rows), "doc_id", "text", "source", "lang", F.lit("all"), wanted=wanted).toPandas()
            found.append(got.sort_values("doc_id").probability.to_numpy())
            monkeypatch.undo()
        expected = [some if not wanted or i // 4 in (7, 290) else 0.0 for i in range(1200)]
        assert found[0] == pytest.approx(expected) and found[1] == pytest.approx(expected)


def test_odd_rows(documents, monkeypatch):
    rows = [(1, None, None, None), (None, "a b", "en", "x"), (2, "", "en", None), (3, "licensed under", "de", "y"), (3, "me@a.b", "de", "z")]
    got = sample_to_targets(documents(rows), "doc_id", "text", "source", "lang", topic_by_pattern("text")).collect()
    assert len(got) == 5 and {r.topic for r in got} == {"general", "licence", "contact"}
    assert all(0 <= r.probability <= 1 for r in got)
    monkeypatch.setattr(mixing, "HELD_CELLS", 2)
    assert len(sample_to_targets(documents(rows), "doc_id", "text", "source", "lang", topic_by_pattern("text")).collect()) == 5
    assert sample_to_targets(documents([]), "doc_id", "text", "source", "lang", topic_by_pattern("text")).collect() == []
