"""Reachability and connected components over edge tables, by iterated joins.

Both run a loop of DataFrame joins on the driver that stops at a fixpoint;
each round's result is checkpointed to the shared work folder so the plan
stays short and a lost executor only repeats one round.  Only counts come
back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import global_position
from millrace.session import ensure_checkpoint_dir

# Levels of a search after which they are stored as one table.
LEVELS_TOGETHER = 16


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def descendants(edges: DataFrame, roots: DataFrame, max_depth: int | None = None,
                per_root: bool = False) -> DataFrame:
    """Nodes reachable from ``roots`` through ``edges`` (parent, child), with least depth.

    ``roots`` has a column ``node``.  Without ``per_root`` the result has
    (node, depth): the least number of links from any root.  With
    ``per_root`` it has (root, node, depth) for every root separately.
    Visited nodes are removed from each new frontier, so cycles end, and the
    search goes on until nothing new is found unless ``max_depth`` stops it.

    Links are stored once.  Each level stores only its own new nodes; now and
    then the levels are stored as one, which keeps the plan short.
    """
    e = _cut(edges.select("parent", "child").distinct())
    keys = ["root", "node"] if per_root else ["node"]
    start = roots.select(*((F.col("node").alias("root"),) if per_root else ()), "node").distinct()
    frontier = visited = _cut(start.withColumn("depth", F.lit(0)))
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (frontier.join(e, frontier["node"] == e["parent"])
                .select(*(["root"] if per_root else []), F.col("child").alias("node")).distinct())
        frontier = _cut(step.join(visited.select(*keys), keys, "left_anti").withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % LEVELS_TOGETHER == 0:
            visited = _cut(visited)
    return visited.withColumn("depth", F.col("depth").cast("int"))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so at the
    fixpoint every component carries its minimum.  Returns (node, component).
    """
    und = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
           .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
           .filter(F.col("src") != F.col("dst")).distinct())
    und = _cut(und)
    all_nodes = und.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = _cut(all_nodes.distinct().withColumn("label", F.col("node")))
    while True:
        via = (und.join(labels.withColumnRenamed("node", "src"), "src")
               .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        stepped = (labels.join(via, "node", "left")
                   .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (stepped.alias("s")
                  .join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                          .alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def named_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``connected_components`` for nodes with long names, which the rounds need not move.

    Nodes are numbered in the order of their names, so the smallest number is
    the smallest name.  Null names belong to no component.  Returns
    (node, component, size).
    """
    linked = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    names = (nodes.select("node").filter("node IS NOT NULL").unionByName(linked.select(F.col("a").alias("node")))
             .unionByName(linked.select(F.col("b").alias("node"))).distinct())
    numbers = _cut(global_position(names, [F.col("node")], "number"))
    for side in "ab":
        linked = (linked.join(numbers.withColumnRenamed("node", side), side)
                  .drop(side).withColumnRenamed("number", side))
    labels = connected_components(linked, numbers.select(F.col("number").alias("node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    heads = (sizes.join(numbers, sizes["component"] == numbers["number"])
             .select(F.col("component").alias("head"), F.col("node").alias("component"), "size"))
    return (labels.select(F.col("node").alias("number"), F.col("component").alias("head"))
            .join(heads, "head").join(numbers, "number").select("node", "component", "size"))


def heaviest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The heaviest path that starts at each node of an acyclic graph, as its next node.

    ``nodes`` has (node, weight) with weights of 0 or more, ``edges`` has
    (parent, child).  A path may end anywhere.  Among equally heavy ones the one
    with the fewest nodes wins, then the one with the smaller node where they
    first differ.  Returns (node, total, length, next); next is null where the path
    ends.  Nodes that lead into a cycle have no heaviest path and are left out.

    Nodes are settled from the ends upwards: one as soon as all its children
    are.  There are as many rounds as the longest path has nodes, and each
    touches only the nodes still open.
    """
    links = _cut(edges.select("parent", "child").distinct())
    children = links.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("open_children"))
    none = F.lit(None).cast(f"struct<lighter: bigint, length: bigint, child: {nodes.schema['node'].dataType.simpleString()}>")
    waiting = _cut(nodes.select("node", F.col("weight").cast("bigint").alias("weight"))
                   .join(children, "node", "left").withColumn("open_children", F.coalesce("open_children", F.lit(0)))
                   .withColumn("best", none))
    rounds: list[DataFrame] = []
    while True:
        goes_on = F.coalesce(F.col("best.lighter") < 0, F.lit(False))  # more nodes without more weight lose
        ready = waiting.filter("open_children = 0").select(
            "node", F.when(goes_on, F.col("weight") - F.col("best.lighter")).otherwise(F.col("weight")).alias("total"),
            F.when(goes_on, F.col("best.length") + 1).otherwise(F.lit(1)).cast("bigint").alias("length"),
            F.when(goes_on, F.col("best.child")).alias("next"))
        if rounds and ready.isEmpty():
            break
        rounds.append(ready)
        found = (links.join(ready, links["child"] == ready["node"])
                 .groupBy(F.col("parent").alias("node"))
                 .agg(F.count(F.lit(1)).alias("settled"), F.min(F.struct((-F.col("total")).alias("lighter"), "length", "child")).alias("found")))
        waiting = _cut(waiting.filter("open_children > 0").join(found, "node", "left").select(
            "node", "weight", (F.col("open_children") - F.coalesce("settled", F.lit(0))).alias("open_children"),
            F.least("best", "found").alias("best")))
        if len(rounds) == LEVELS_TOGETHER:
            rounds = [_cut(_union(rounds))]
    return _union(rounds)


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for table in others:
        first = first.unionByName(table)
    return first
