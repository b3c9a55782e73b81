"""Slowest chains and overlapping intervals against plain enumeration."""

from __future__ import annotations

import datetime as dt
import random

from millrace.operators import graph
from millrace.operators.graph import heaviest_paths
from millrace.operators.intervals import overlapping_pairs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def paths_from(node, children):
    """All paths that start at a node of an acyclic graph."""
    return [[node]] + [[node, *rest] for child in children.get(node, ()) for rest in paths_from(child, children)]


def test_heaviest_paths_equal_enumeration(spark):
    pick = random.Random(1)
    nodes = {f"n{i:02}": pick.choice([0, 0, 1, 2, 3]) for i in range(60)}
    names = [*nodes]
    edges = {(names[a], names[b]) for a, b in (sorted(pick.sample(range(60), 2)) for _ in range(80))}
    loop = [("x", "y"), ("y", "z"), ("z", "y"), ("above", "x"), ("n00", "n00x")]
    table = spark.createDataFrame([*nodes.items(), *((n, 1) for n in ("x", "y", "z", "above", "n00x"))], "node string, weight int")
    got = {r.node: r for r in heaviest_paths(table, spark.createDataFrame([*edges, *edges, *loop], "parent string, child string")).collect()}
    assert not got.keys() & {"x", "y", "z", "above"}
    nodes["n00x"] = 1
    children = {}
    for parent, child in [*edges, ("n00", "n00x")]:
        children.setdefault(parent, []).append(child)
    assert got.keys() == nodes.keys()
    for node, row in got.items():
        total, length, path = min((-sum(nodes[n] for n in p), len(p), p) for p in paths_from(node, children))
        assert (row.total, row.length, row.next) == (-total, length, path[1] if length > 1 else None)


def test_a_long_chain_is_settled_in_one_go(spark):
    table = spark.createDataFrame([(i, 1) for i in range(20)], "node long, weight int")
    links = spark.createDataFrame([(i, i + 1) for i in range(19)], "parent long, child long")
    assert {r.node: r.total for r in heaviest_paths(table, links).collect()} == {i: 20 - i for i in range(20)}


def test_overlaps_equal_comparing_all_pairs(spark):
    pick = random.Random(2)
    lengths = [0, 0, 1, 30, 60, 240, 3600, 86_400, 2_000_000]
    rows = []
    for i in range(250):
        start = START + dt.timedelta(seconds=pick.randint(0, 200_000))
        rows.append((i, pick.choice("pqr"), start, start + dt.timedelta(seconds=pick.choice(lengths))))
    df = spark.createDataFrame([*rows, (900, None, START, START), (901, "p", START, None)], "id int, kind string, s timestamp, e timestamp")
    met = overlapping_pairs(df, "kind", "s", "e")
    got = [(r.a.id, r.b.id) for r in met.collect()]
    wanted = {(a[0], b[0]) for a in rows for b in rows if a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]}
    assert len(got) == len(set(got)) and set(got) == wanted
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_components_by_name_move_numbers_only(spark, monkeypatch):
    moved, plain = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda e, n: moved.extend(e.dtypes + n.dtypes) or plain(e, n))
    links = spark.createDataFrame([("é", "z"), ("z", "y"), ("b", "b"), ("lost", None), ("é", "z")], "a string, b string")
    nodes = spark.createDataFrame([("z",), ("alone",), (None,), ("alone",)], "node string")
    assert sorted(map(tuple, graph.named_components(links, nodes).collect())) == [
        ("alone", "alone", 1), ("b", "b", 1), ("y", "y", 3), ("z", "y", 3), ("é", "y", 3)]
    assert {kind for _, kind in moved} == {"bigint"}
