"""Conversation repair against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from millrace.llm import conversations
from millrace.llm.conversations import conversation_digests, find_repairs, placed_turns, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """(cost, edits, lines) by trying edits in order of their cost, then their letters."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, said, lines = heapq.heappop(waiting)
        if i == len(turns) and SOUND.fullmatch(said):
            return faults, cost, edits, lines
        if (i, said[-2:]) in done:
            continue
        done.add((i, said[-2:]))
        steps = [("I", i, r, f"{ROLES[r]}:", 3) for r in "ua"]
        if i < len(turns):
            role, text = turns[i]
            more = 3 * (faults[i] == "truncated")
            steps.append(("D", i + 1, "", None, 4))
            if faults[i] in ("", "truncated"):
                steps += [("R", i + 1, r, f"{ROLES[r]}:{text}", 3 + more) for r in "ua"]
                steps.append(("K", i + 1, role[:1] or "x", f"{role}:{text}", more))
        for edit, at, r, line, price in steps:
            if re.fullmatch(r"s?(ua)*u?", said + r):
                heapq.heappush(waiting, (cost + price, edits + edit, at, said + r, lines + ((line,) if line is not None else ())))


def invented(pick, most):
    return [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             pick.choice(["Yes.", "No!", "Why?", "so", " ", "", "More. ", f"{pick.random()}."])) for _ in range(pick.randint(1, most))]


@pytest.mark.parametrize("stretch", [2, 16])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    pick = random.Random(stretch)
    tables = {i: invented(pick, 12 if i else 40) for i in range(150)}
    rows = [(i, n, role, text, "x") for i, turns in tables.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = placed_turns(spark.createDataFrame(rows, "talk int, n int, role string, text string, key string"), "talk", "n", "role", "text")
    repairs = find_repairs(turns).persist()
    digests = {r.key.key: r.sha256 for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    assert repairs.count() == len(tables)
    for r in repairs.collect():
        faults, cost, edits, lines = plain_repair(tables[r.key.key])
        roles = [role[:1] for role, _ in tables[r.key.key]]
        assert (r.cost, r.edits, r.gaps) == (cost, edits, 0)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert digests.get(r.key.key, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_ties_and_empty_tables(spark):
    schema = "talk int, n int, role string, text string"
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 3, "user", "Hi."), (None, 6, "assistant", "Ho."), (2, None, "user", "Hi.")]
    found = {r.key.key: r for r in find_repairs(placed_turns(spark.createDataFrame(rows, schema), "talk", "n", "role", "text")).collect()}
    assert (found[None].edits, found[None].gaps, found[None].blank, found[None].duplicate) == ("DKDK", 2, 1, 1)
    assert (found[2].edits, found[2].cost, found[2].gaps) == ("KI", 3, 0)
    assert find_repairs(placed_turns(spark.createDataFrame([], schema), "talk", "n", "role", "text")).collect() == []
