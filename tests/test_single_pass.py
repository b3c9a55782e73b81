"""Steps that read, parse or sort their rows once, whatever the number of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millrace.plans import provenance, sales, weblogs

LINES = ("order_id long, line_no int, product_id long, quantity string, unit_price string, discount string, "
         "_source string, _batch_id long, _landed_at timestamp")
EVENTS = ("event_id long, event_ts timestamp, event_type string, flowfile_uuid string, parent_uuids array<string>, "
          "filename string, transit_uri string, processor_id string, component_type string, "
          "alternate_identifier_uri string, relationship string, details string, file_size long, "
          "lineage_start_ts timestamp, attributes string")


def _landed(second: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 6, 0, second, tzinfo=dt.timezone.utc)


def test_latest_lines_take_one_sort_and_no_table_of_seen_rows(spark):
    rows = [(1, 1, 7, "1", "2.00", None, "s", 1, _landed(0)),  # replaced by batch 2
            (1, 1, 7, "3", "2.00", None, "s", 2, _landed(1)),
            (1, 1, 7, "3", "2.00", None, "s", 2, _landed(2)),  # the same row, landed again
            (1, 1, 7, "4", "2.00", None, "s", 2, _landed(2)),
            (1, 2, 7, "5", "2.00", None, "s", None, _landed(3)),
            (2, 1, 7, "6", "2.00", None, "s", None, _landed(3)),
            (None, 1, 7, "7", "2.00", None, "s", 2, _landed(3)),
            (3, 1, 7, "x", "2.00", None, "s", 1, _landed(3))]
    accepted, quarantined = sales.clean_lines(spark.createDataFrame(rows, LINES))
    assert sorted((r.order_id, int(r.quantity)) for r in accepted.collect()) == [(1, 3), (1, 4)]
    assert [(r.order_id, r.reasons) for r in quarantined.collect()] == [(3, ["quantity"])]
    plan = accepted._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_request_lines_are_matched_once(spark):
    # Made-up log lines; one holds what a replacement could take for a reference to a group.
    head = "10.0.0.1 - ana [01/Mar/2026:01:00:20 +0100]"
    lines = [f'{head} "GET /a b HTTP/1.1" 200 5 "-" "x$1 \\2"', f'{head} "GET /a" 200 5 "r" ""', f'{head} "GET" 200 5 "r" "x"',
             f'{head} "GET /a HTTP/1.1" 99999999999 5 "r" "x"', "no request", "", None]
    parsed = weblogs.parse_request_fields(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                                                                "file_name string, line_no long, line string"))
    got = {r.line_no: r for r in parsed.withColumn("second", F.unix_seconds("ts")).collect()}
    assert [got[i].parsed for i in range(7)] == [True] * 3 + [False] * 4
    assert [(got[i].method, got[i].path, got[i].protocol) for i in range(4)] == [
        ("GET", "/a b", "HTTP/1.1"), ("GET", None, "/a"), ("GET", None, None), (None, None, None)]
    assert (got[0].client, got[0].user_name, got[0].referrer, got[0].agent) == ("10.0.0.1", "ana", None, "x$1 \\2")
    assert got[0].second == int(dt.datetime(2026, 3, 1, 0, 0, 20, tzinfo=dt.timezone.utc).timestamp())
    plan = parsed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp") + plan.count("rlike") == 1


def test_stored_events_keep_their_parsed_attributes(spark, tmp_path):
    texts = ['{"a":"x","b":"1","a":"z"}', '{"a":1}', None, '{"a":"' + "é" * 70000 + '"}', '{}']
    rows = [(i, _landed(i), "SEND" if i < 4 else "NONE", "u", [], "f", None, "p", "c", None, None, None, 1, _landed(0), t)
            for i, t in enumerate(texts)]
    valid, quarantine = provenance.validate_events(spark.createDataFrame(rows, EVENTS), str(tmp_path / "judged"))
    assert {r.event_id: r.attributes for r in valid.collect()} == {0: {"a": "z", "b": "1"}, 3: {"a": "é" * 65536}}
    assert {r.event_id: (r.reasons, r.attributes) for r in quarantine.collect()} == {
        1: (["attributes"], '{"a":1}'), 2: (["attributes"], None), 4: (["event_type"], "{}")}
    assert "from_json" not in valid._jdf.queryExecution().analyzed().toString()


def test_changed_groups_come_from_one_count_of_both_states(spark):
    old = spark.createDataFrame([(1, "DE", 2026, "EUR", 1), (1, "DE", 2026, "EUR", 1), (2, None, 2026, "EUR", 5), (3, "FR", 2026, "EUR", 7)],
                                "order_id long, country_code string, order_year int, currency string, revenue int").selectExpr(
        "order_id", "country_code", "order_year", "currency", "cast(revenue as decimal(30,6)) revenue")
    new = old.filter("order_id = 3").unionByName(old.filter("order_id = 1").limit(1))
    # One of two equal lines went, the group without a country lost its only line, and France is copied as it was.
    gold = sales.gold_revenue(old).withColumn("n_orders", F.when(F.col("country_code") == "FR", 99).otherwise(F.col("n_orders")))
    found = sales.changed_group_refresh(gold, old, new, old.select("order_id").distinct())
    assert sorted((r.country_code, r.n_lines, r.n_orders, int(r.revenue)) for r in found.collect()) == [("DE", 1, 1, 1), ("FR", 1, 99, 7)]
    assert "Except" not in found._jdf.queryExecution().analyzed().toString()


def test_tasks_get_few_lines_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100, raising=False)
    lines = spark.range(2000).selectExpr("id order_id", "1 line_no", "id product_id", "'1' quantity", "'2.00' unit_price", "null discount",
                                         "'s' _source", "1L _batch_id", "timestamp'2026-03-01' _landed_at")
    tasks = sales.clean_lines(lines)[0].groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000 and max(r["count"] for r in tasks) < 200


def test_cube_counts_orders_without_a_table_of_them_in_every_grouping(spark):
    # Order 1 has two countries, as if its account came twice; order 3 lacks keys.
    rows = [(1, "EUR", "DE", "toys", 2026), (1, "EUR", "DE", "toys", 2026), (1, "EUR", "DE", "books", 2026), (1, "EUR", "FR", "toys", 2026),
            (1, "EUR", "FR", "books", 2026), (2, "EUR", "DE", "toys", 2025), (3, "EUR", None, None, 2026), (3, "EUR", None, "toys", 2026),
            (4, "USD", "DE", "toys", 2026), (5, "USD", "DE", None, None)]
    lines = spark.createDataFrame(rows, "order_id long, currency string, country_code string, category string, order_year int").withColumn(
        "revenue", F.lit("1.5").cast("decimal(30,6)"))
    cube = sales.cube_revenue(lines)
    wanted = []
    for grouping in range(8):
        kept = [True, not grouping & 4, not grouping & 2, not grouping & 1]
        groups = {}
        for order, *keys in rows:
            if keys[3]:
                groups.setdefault(tuple(k if keep else None for k, keep in zip(keys, kept)), []).append(order)
        wanted += [(k[0], grouping, *k[1:], len(g), len(set(g)), len(g) * 1.5) for k, g in groups.items()]
    assert sorted(map(str, wanted)) == sorted(str((*r[:-1], float(r.revenue))) for r in cube.collect())
    plan = cube._jdf.queryExecution().sparkPlan().toString()
    assert not any("spark_grouping_id" in keys.partition("]")[0] and "order_id" in keys.partition("]")[0] for keys in plan.split("keys=[")[1:])
