"""The search index, message templates, client reach and level shifts keep their promises."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from millrace.functions.timeparts import parse_utc
from millrace.plans import applogs, provenance, queues, weblogs
from millrace.plans.provenance_index import indexed_search, postings, refresh_index, stored_index
from millrace.session import fresh_location
from millrace.sources.tables import source_table

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def as_set(df) -> set[str]:
    return set(map(str, df.collect()))


def test_index_grows_with_late_events_and_answers_searches(spark, data_dir):
    events = source_table(spark, os.path.join(data_dir, "sf0.001"), "flow_events")
    root = fresh_location(spark, "index_test")
    middle = events.approxQuantile("event_id", [0.6], 0.0)[0]
    refresh_index(spark, events.filter(F.col("event_id") <= middle), root)
    refresh_index(spark, events, root)
    files = stored_index(spark, root).inputFiles()
    index = refresh_index(spark, events, root)
    assert sorted(index.inputFiles()) == sorted(files)  # nothing new, nothing written
    assert as_set(index.select("field", "value", "hour_start", "event_ids")) == as_set(postings(events).drop("day"))
    start, end = (parse_utc(F.lit(t), "yyyy-MM-dd HH:mm:ss") for t in ("2026-03-10 00:30:00", "2026-03-11 07:15:00"))
    some = events.filter((F.col("event_ts") >= start) & (F.col("event_ts") < end) & F.col("relationship").isNotNull()).first()
    for fields in ({"event_type": "DROP"}, {"event_type": some.event_type, "processor_id": some.processor_id, "relationship": some.relationship},
                   {"filename": some.filename}, {"filename": "not there"}):
        found = indexed_search(events, index, start, end, **fields)
        assert as_set(found) == as_set(provenance.search(events, start, end, **fields))


def templates_of(spark, messages):
    """The template of each message, in order."""
    records = spark.createDataFrame([("f", i, m) for i, m in enumerate(messages)], "file_name string, line_no long, message string")
    found = applogs.template_records(records, fresh_location(spark, "template_test")).collect()
    assert len(found) == len(messages)
    return [r.template for r in sorted(found, key=lambda r: r.line_no)]


def test_planted_templates_are_recovered(spark):
    pick = random.Random(1)
    name = lambda: "".join(pick.choice("abcdefgh") for _ in range(8))
    planted = {"Queue <*> is full": lambda: f"Queue {name()} is full", "User <*> moved file <*> to archive": lambda: f"User {name()} moved file {name()} to archive",
               "Took <*> for <*>": lambda: f"Took {pick.randint(1, 99)}ms for {pick.randint(1, 9)}", "Started": lambda: "Started", "": lambda: " "}
    wanted = [t for t in planted for _ in range(60)]
    assert templates_of(spark, [planted[t]() for t in wanted]) == wanted


def test_every_template_fits_its_messages(spark, data_dir):
    lines = source_table(spark, os.path.join(data_dir, "sf0.001"), "app_log")
    messages = [r.message for r in applogs.parse_record_headers(lines).collect()] + ["a b c d", "a b c", "1 2 3", "x"]
    members: dict[str, list[list[str]]] = {}
    for message, template in zip(messages, templates_of(spark, messages)):
        words, shown = message.split(), template.split()
        assert len(words) == len(shown) and all(s in ("<*>", w) for s, w in zip(shown, words))
        members.setdefault(template, []).append(["<*>" if any(c.isdecimal() for c in w) else w for w in words])
    for template, all_words in members.items():
        places = [*zip(*all_words)]
        assert sum(len(set(words)) == 1 for words in places) >= len(places) / 2
    assert len(members) < len({m for m in messages}) / 3


def test_reach_of_every_range(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.first_day, r.last_day): r for r in weblogs.client_reach_by_period(spark, folder).collect()}
    seen: dict[dt.date, list[str]] = {}
    for r in weblogs.parsed_requests(spark, folder).select(F.to_date("ts").alias("day"), "client").collect():
        seen.setdefault(r.day, []).append(r.client)
    assert len(got) == len(seen) * (len(seen) + 1) // 2
    for (first, last), r in got.items():
        clients = [c for day, own in seen.items() if first <= day <= last for c in own]
        exact = len(set(clients))
        assert r.n_requests == len(clients) and abs(r.approx_clients - exact) <= (2 if exact < 35 else 0.06 * exact)


def test_planted_shifts_are_found(spark):
    levels = {"steps": lambda i: (100 if i < 60 else 900 if i < 130 else 300) + i % 5, "constant": lambda i: 70, "rising": lambda i: 10 * i}
    rows = [(q, START + dt.timedelta(minutes=i), level(i), None, 0, 0) for q, level in levels.items() for i in range(200)]
    schema = "connection_id string, sampled_at timestamp, queued_count long, queued_bytes long, input_count long, output_count long"
    got = queues.level_shifts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.connection_id, (r.shift_at - START.replace(tzinfo=None)).total_seconds() / 60) for r in got) == [("steps", 60), ("steps", 130)]
    assert all(abs(r.level_before - r.level_after) > 590 for r in got)
