"""Hand-made rows that a careless reader, pattern or guard gets wrong."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from millrace.functions.parse import order_timestamp, strict_decimal
from millrace.operators.graph import descendants
from millrace.plans import accounts, applogs, extract, provenance, queues, sales, weblogs
from millrace.sources import tables

BREAKS = ["\n", "\r", "\x85", " "]
UTC = dt.timezone.utc


def test_lineages_end_only_where_nothing_follows(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(40, 0), (5, 5)], "parent long, child long")
    found = descendants(edges, spark.createDataFrame([(0,)], "node long"))
    assert {r.node: r.depth for r in found.collect()} == {i: i for i in range(41)}
    assert descendants(edges, spark.createDataFrame([(0,)], "node long"), max_depth=3).count() == 4


def test_overwrites_spare_their_inputs(spark, tmp_path):
    path = str(tmp_path / "my table")
    tables.write_table(spark.createDataFrame([(1, "a")], "k long, v string"), path)
    for named in (path, f"file:{path}", f"file://{path}/"):
        stored = spark.read.parquet(named)
        for dest in (path, f"file:{path}", str(tmp_path), f"{path}/inside"):
            with pytest.raises(ValueError):
                tables.write_table(stored, dest)
            with pytest.raises(ValueError):
                tables.table_overwrite(stored, dest, partition_by=["v"])
    assert spark.read.parquet(path).count() == 1
    tables.write_table(spark.read.parquet(path), f"{path} copy")


def test_overwritten_partitions_keep_empty_text(spark, tmp_path):
    rows = [(1, "", "x"), (2, None, ""), (3, "DE", None), (4, "a/b =%", "=")]
    df = spark.createDataFrame(rows, "k long, country string, v string")
    for part in (["country"], ["country", "v"]):
        back = tables.table_overwrite(df, str(tmp_path / "t"), partition_by=part)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_values_with_line_breaks_are_not_plain_values(spark):
    df = spark.createDataFrame([(f"1.50{b}", f"2026-03-01 00:00:00{b}") for b in BREAKS + [""]], "n string, t string")
    got = df.select(strict_decimal("n", 12).alias("n"), order_timestamp("t").alias("t")).collect()
    assert [r.n is None and r.t is None for r in got] == [True] * 4 + [False]
    checks = dict((name, bad) for bad, name in sales.order_field_checks())
    money = spark.createDataFrame([("EUR\n",), ("EUR",), (" eur ",)], "currency string")
    assert [r[0] for r in money.select(checks["currency"]).collect()] == [True, False, False]


def test_log_lines_may_hold_line_breaks(spark):
    # made-up log lines for the test
    request = '192.0.2.1 - ann [01/Mar/2026:10:00:00 +0000] "GET /a{0}b HTTP/1.1" 200 5 "-" "agent{0}x"'
    lines = [request.format(b) for b in BREAKS] + [request.format("") + "\r"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = sorted(weblogs.parse_request_lines(df).collect(), key=lambda r: r.line_no)
    assert [(r.parsed, r.agent, r.path) for r in got] == [(True, f"agent{b}x", f"/a{b}b") for b in BREAKS] + [(False, None, None)]
    record = "2026-03-01 10:00:00,000 ERROR [main] a.B first{0}second"
    df = spark.createDataFrame([("f", i, record.format(b)) for i, b in enumerate(BREAKS)], "file_name string, line_no long, line string")
    got = sorted(applogs.assemble_records(df).collect(), key=lambda r: r.line_no)
    assert [(r.message, r.stack) for r in got] == [(f"first{b}second", None) for b in BREAKS]


def test_attributes_must_be_one_json_object(spark):
    texts = ['{"a":"x"}', ' {"a":"x"} ', "{}", "{'a':'x'}", '{"a":"x"} junk', '{"a":"x"}{"b":"y"}', '{"a":1}', "[1]", '{"a":"x"}}', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(F.coalesce(provenance.attributes_all_strings(F.col("t")), F.lit(False)),
                    provenance.attribute_map(F.col("t"))).collect()
    assert [r[0] for r in got] == [True] * 3 + [False] * 8
    assert [r[1] for r in got] == [{"a": "x"}, {"a": "x"}, {}] + [None] * 8


def test_zorder_buckets_never_round_up(spark):
    low, high = -3, 3 * 10**17 + 7
    values = [low, high, None] + [low + -(-b * (high - low) // 65_536) - back for b in (1, 777, 65_535) for back in (0, 1)]
    df = spark.createDataFrame([(v, 0) for v in values], "a long, b long")
    got = {r.a: r.z_value for r in queues.zorder_values(df, ("a", "b")).collect()}
    for v in values:
        bucket = 0 if v is None else min((v - low) * 65_536 // (high - low), 65_535)
        assert got[v] == sum((bucket >> i & 1) << (2 * i + 1) for i in range(16))


def test_orders_find_the_open_interval_past_a_late_snapshot_row(spark):
    day = [dt.datetime(2026, 3, d, tzinfo=UTC) for d in range(1, 9)]
    orders = spark.createDataFrame([(1, 7, day[6])], "order_id long, account_id long, order_ts timestamp")
    intervals = spark.createDataFrame([(7, day[4], day[2], "US", "old", 0), (7, day[2], None, "DE", "new", 1)],
                                      "account_id long, valid_from timestamp, valid_to timestamp, country_code string, segment string, _version long")
    assert [(r.country_code, r.matched) for r in accounts.as_of_attach(orders, intervals).collect()] == [("DE", True)]


def test_zero_totals_give_no_share(spark):
    sold = spark.createDataFrame([(1, "s1", "EUR", dt.date(2026, 3, 1), 2026, 0)],
                                 "order_id long, store_code string, currency string, order_date date, order_year int, revenue int")
    assert sales.store_shares(sold.withColumn("revenue", F.col("revenue").cast("decimal(30,6)"))).first().revenue_share is None
    status = spark.createDataFrame([("c", dt.datetime(2026, 3, 1, tzinfo=UTC), 5, 0, 0, 10)],
                                   "connection_id string, sampled_at timestamp, queued_count long, threshold_count long, queued_bytes long, threshold_bytes long")
    assert queues.capacity(status).first().max_fill is None


def test_extracts_take_each_row_once_when_clocks_go_back(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        start = dt.datetime(2026, 11, 1, 4, tzinfo=UTC)  # local clocks go back two hours later
        times = [start + dt.timedelta(minutes=20 * i) for i in range(12)]
        seen = []
        for n in range(1, 13):
            table = spark.createDataFrame([(i, t) for i, t in enumerate(times[:n])], "k long, updated_at timestamp")
            batch = extract.incremental_extract(spark, table, "updated_at", "s", str(tmp_path / "raw"), str(tmp_path / "marks"))
            seen.append([r.k for r in batch.select("k").collect()])
        assert seen == [[i] for i in range(12)]
    finally:
        monkeypatch.undo()
        time.tzset()
