"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn, then user and assistant turns
by turns, the assistant last.  Turns may be kept, given the other role, deleted or
inserted, each at a cost.  Iterative-deepening A* finds the cheapest edits: a
depth-first search tries them in alphabetical order under a bound that rises until
a path fits, and remembers with how much left each state has failed.  The first
path found is the answer, so ties go to the edits that come first in the alphabet.

Conversations are searched in stretches of a few turns, once for every state that
the stretch may start and end in, and neighbouring stretches are joined level by
level.  However long a conversation is, its turns spread over many tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import arrow_schema, batch_function, pick, record_batch, stored
from millrace.operators.ordering import global_position

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, CHANGE_ROLE: 3, DELETE: 4, INSERT: 3}
# A turn that breaks off costs this much more unless it is deleted.
TRUNCATED_COST = 3
# Turns searched together, and stretches joined at once.
STRETCH = 16

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
# Inserts that end a conversation from each state.
CLOSING = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
LEGAL_PAIRS = {"su", "ua", "au"}

_PLAN = "entry int, exit int, cost long, edits string"
_PART = f"first string, last string, illegal long, plans array<struct<{_PLAN}>>"


def _possible(roles: str, faults: str, entry: int, exit: int) -> bool:
    """Whether any edits lead from one state to the other."""
    opening = any(role == "s" and fault != "d" for role, fault in zip(roles, faults))
    return exit >= USER or exit == entry or (exit == SYSTEM and entry == EMPTY and opening)


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(roles: str, faults: str, entry: int, exit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through some turns from state ``entry`` to ``exit``.

    ``roles`` has each turn's initial; ``faults`` has ``d`` for turns that must
    go, ``t`` for truncated ones.  The last edit is never an insert.
    """
    n = len(roles)
    if not _possible(roles, faults, entry, exit):
        return None
    unavoidable = [0] * (n + 1)
    for i in reversed(range(n)):
        unavoidable[i] = unavoidable[i + 1] + {"d": COST[DELETE], "t": TRUNCATED_COST}.get(faults[i], 0)
    edits: list[str] = []
    failed: dict[tuple[int, int], int] = {}
    beyond: list[int] = []

    def search(i: int, state: int, left: int, inserted: bool) -> bool:
        if i == n and state == exit and not inserted:
            return True
        if exit < USER and state > exit or i == n:
            return False
        least = COST[DELETE] * (n - i) if state == exit < USER else unavoidable[i]
        if least > left:
            beyond.append(least - left)
            return False
        if failed.get((i, state), -1) >= left:
            return False
        said = USER if state != USER else ASSISTANT
        more = TRUNCATED_COST * (faults[i] == "t")
        steps = [(DELETE, i + 1, state, COST[DELETE]), (INSERT, i, said, COST[INSERT])]
        if faults[i] != "d":
            if (roles[i], state) in KEPT:
                steps.append((KEEP, i + 1, KEPT[roles[i], state], more))
            steps.append((CHANGE_ROLE, i + 1, said, COST[CHANGE_ROLE] + more))
        for edit, at, then, cost in steps:
            edits.append(edit)
            if cost > left:
                beyond.append(cost - left)
            elif search(at, then, left - cost, edit == INSERT):
                return True
            edits.pop()
        failed[i, state] = left
        return False

    bound = unavoidable[0]
    while not search(0, entry, bound, False):
        bound += min(beyond)
        failed.clear()
        beyond.clear()
    return bound, "".join(edits)


def _solve(roles: str, faults: str, opens: bool) -> dict:
    """The cheapest way through a stretch for each pair of states at its ends."""
    ways = ((entry, exit, cheapest_edits(roles, faults, entry, exit))
            for entry in ((EMPTY,) if opens else range(4)) for exit in range(4))
    return {"first": roles[0], "last": roles[-1], "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
            "plans": [{"entry": p, "exit": q, "cost": way[0], "edits": way[1]} for p, q, way in ways if way]}


def _join(parts: list[dict]) -> dict:
    """Neighbouring stretches as one."""
    illegal = sum(p["illegal"] for p in parts) + sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(parts, parts[1:]))
    best = {(p["entry"], p["exit"]): (p["cost"], p["edits"]) for p in parts[0]["plans"]}
    for part in parts[1:]:
        joined: dict[tuple[int, int], tuple[int, str]] = {}
        for (entry, middle), (cost, edits) in best.items():
            for p in part["plans"]:
                if p["entry"] == middle:
                    way = cost + p["cost"], edits + p["edits"]
                    joined[entry, p["exit"]] = min(way, joined.get((entry, p["exit"]), way))
        best = joined
    return {"first": parts[0]["first"], "last": parts[-1]["last"], "illegal": illegal,
            "plans": [{"entry": p, "exit": q, "cost": way[0], "edits": way[1]} for (p, q), way in best.items()]}


def _solved(roles: str, faults: str, stretch: str) -> Column:
    target = arrow_schema(f"part struct<{_PART}>").field("part").type

    def run(initials: pa.Array, marks: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([_solve(r, f, n == 0) for r, f, n in
                         zip(initials.to_pylist(), marks.to_pylist(), numbers.to_pylist())], target)

    return batch_function(run, f"struct<{_PART}>", roles, faults, stretch)


def _joined(parts: str) -> Column:
    target = arrow_schema(f"part struct<{_PART}>").field("part").type

    def run(lists: pa.Array) -> pa.Array:
        return pa.array([_join([entry["part"] for entry in row]) for row in lists.to_pylist()], target)

    return batch_function(run, f"struct<{_PART}>", parts)


def _closed(part: str) -> Column:
    """Cost and edits of a whole conversation."""
    schema = "struct<cost long, edits string>"
    target = arrow_schema(f"way {schema}").field("way").type

    def run(parts: pa.Array) -> pa.Array:
        ways = (min((p["cost"] + len(CLOSING[p["exit"]]) * COST[INSERT], p["edits"] + CLOSING[p["exit"]])
                    for p in part["plans"]) for part in parts.to_pylist())
        return pa.array([{"cost": cost, "edits": edits} for cost, edits in ways], target)

    return batch_function(run, schema, part)


def placed_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its ``place`` in its conversation, from 0: (key, place, turn, role, text).

    ``key`` is the conversation in a struct, so that a null one is a
    conversation too.  Turns are ordered by number, nulls first, then by role
    and text; null roles and texts count as empty.  Further columns are ignored.
    """
    turns = (pick(rows, key=conversation, turn=turn, role=role, text=text)
             .select(F.struct("key").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")))
    sorted_turns = global_position(turns, [F.col("key"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "at")
    first = sorted_turns.groupBy("key").agg(F.min("at").alias("first"))
    return stored(sorted_turns.join(first, "key")
                  .select("key", (F.col("at") - F.col("first")).alias("place"), "turn", "role", "text"), "placed_turns")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``placed_turns``.

    One row per conversation: ``key``, ``gaps`` (turn numbers missing between
    the least and the greatest), the turns whose first fault is ``blank`` (no
    visible character), ``duplicate`` (role and text of an earlier turn) or
    ``truncated`` (no closing mark at the end), ``illegal`` (neighbours whose
    roles can't follow each other), ``cost`` and ``edits``: K for keep, R for
    change the role, D for delete, I for insert, in order.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    judged = turns.select(
        "key", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.struct("role", F.sha2("text", 256)).alias("said"), (body == "").alias("empty"),
        (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("open"))
    first_said = judged.groupBy("key", "said").agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("new"))
    fault = F.when(F.col("empty"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
    marked = stored(judged.join(first_said, ["key", "place"], "left")
                    .select("key", "place", "turn", "initial", fault.alias("fault")), "judged_turns")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    totals = marked.groupBy("key").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("k")
    stretches = (marked.groupBy("key", F.expr(f"place div {STRETCH}").alias("stretch"))
                 .agg(F.array_sort(F.collect_list(F.struct("place", "initial", mark.alias("mark")))).alias("turns"))
                 .select("key", "stretch", F.array_join("turns.initial", "").alias("roles"),
                         F.array_join("turns.mark", "").alias("faults")))
    parts = stored(stretches.select("key", "stretch", _solved("roles", "faults", "stretch").alias("part")), "turn_stretches")
    while not parts.filter("stretch > 0").isEmpty():
        together = (parts.groupBy("key", F.expr(f"stretch div {STRETCH}").alias("stretch"))
                    .agg(F.array_sort(F.collect_list(F.struct("stretch", "part"))).alias("parts")))
        parts = stored(together.select("key", "stretch", _joined("parts").alias("part")), "turn_stretches")
    return (parts.select("key", F.col("part.illegal").alias("illegal"), _closed("part").alias("way"))
            .join(totals, "key").select("key", "gaps", "blank", "duplicate", "truncated", "illegal", "way.cost", "way.edits"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (key, line, edit, role, text), lines from 0; inserted turns have no text."""
    schema = f"key {turns.schema['key'].dataType.simpleString()}, place long, line long, edit string, new_role string"
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                letters = np.frombuffer(batch.column(1)[row].as_py().encode(), np.uint8)
                place = np.cumsum(letters != ord(INSERT)) - (letters != ord(INSERT))
                said = np.flatnonzero(letters != ord(DELETE))
                opens = len(said) % 2  # an odd number of turns starts with the system's
                for at in range(0, len(said), 1 << 16):
                    own = said[at:at + (1 << 16)]
                    line = np.arange(at, at + len(own))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(np.full(len(own), row))), pa.array(place[own]), pa.array(line),
                        pa.array(letters[own].view("S1").astype(str)),
                        pa.array(np.where((line - opens) % 2, "assistant", "user"))], schema=target)

    lines = repairs.select("key", "edits").mapInArrow(run, schema)
    kept = turns.select("key", "place", "role", "text")
    inserted = lines.filter(F.col("edit") == INSERT).select("key", "line", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    role = F.when(F.col("edit") == CHANGE_ROLE, F.col("new_role")).otherwise(F.col("role"))
    return (lines.filter(F.col("edit") != INSERT).join(kept, ["key", "place"])
            .select("key", "line", "edit", role.alias("role"), "text").unionByName(inserted))


def conversation_digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of every conversation of ``repaired_turns``, its turns as ``role:text`` lines: (key, sha256).

    A hash must see a conversation's bytes one after the other.  They pass
    through one task in order, but are never held together.
    """
    schema = f"key {lines.schema['key'].dataType.simpleString()}, sha256 string"
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or key != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            if done:
                yield record_batch(done, target)
                done = []
        if digest:
            yield record_batch([(current, digest.hexdigest())], target)

    return (lines.select("key", "line", F.concat("role", F.lit(":"), "text").alias("said"))
            .repartition("key").sortWithinPartitions("key", "line").select("key", "said").mapInArrow(run, schema))

