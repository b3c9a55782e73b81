"""Small, hand-built cases for the operators, including odd rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions.parse import order_timestamp, strict_decimal, tokens
from millrace.operators import changes, graph, sessions
from millrace.operators.ordering import global_position, global_running_sum
from millrace.plans import applogs, provenance, queues, sales, weblogs
from millrace.sources import tables
from millrace.sources.jdbc import key_ranges

T0 = dt.datetime(2026, 3, 1)  # naive UTC: the test process runs with TZ=UTC


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_tokens_split_only_on_classic_separators(spark):
    df = spark.createDataFrame([(1, "  a\tA a, a\fb"), (2, ""), (3, None), (4, "x\x0by"), (5, "x y")],
                               "id int, t string")
    got = (df.select("id", F.explode(tokens("t")).alias("w")).groupBy("w").count()
           .orderBy("w").collect())
    assert [(r["w"], r["count"]) for r in got] == [
        ("A", 1), ("a", 2), ("a,", 1), ("b", 1), ("x\x0by", 1), ("x y", 1)]


def test_strict_decimal_and_order_time(spark):
    df = spark.createDataFrame([(" 1.50 ",), ("n/a",), ("-1",), ("1.234",), (None,), ("5%",)], "v string")
    got = [r[0] for r in df.select(strict_decimal("v", 14, 2)).collect()]
    assert [str(x) if x is not None else None for x in got] == ["1.50", None, "-1.00", None, None, None]
    ts = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01T10:00:00Z",), ("01/03/2026 10:00",),
                                ("2026-02-30 10:00:00",)], "v string")
    parsed = [r[0] for r in ts.select(order_timestamp("v")).collect()]
    assert parsed[0] == parsed[1] and parsed[0] is not None
    assert parsed[2] is None and parsed[3] is None


def test_merge_upsert_null_keys_and_duplicates(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "d"), (None, "e")], "k int, v string")
    merged = changes.merge_upsert(target, source, ["k"], set_values={"v": F.col("s.v")},
                                  insert_values={"k": F.col("s.k"), "v": F.col("s.v")})
    assert sorted(merged.collect(), key=str) == sorted(
        [(1, "a"), (2, None), (3, "d"), (None, "c"), (None, "e")], key=str)
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(ValueError):
        changes.merge_upsert(target, dup, ["k"], set_values={}, insert_values={})


def test_update_reads_old_row_and_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped = changes.update_where(df, F.lit(True), {"a": F.col("b"), "b": F.col("a")})
    assert swapped.collect()[0] == (2, 1)
    x = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    kept = changes.delete_where(x, F.col("x") > 2)
    assert sorted(kept.collect(), key=str) == sorted([(1,), (None,)], key=str)


def test_read_as_of_and_rollback(spark):
    hist = spark.createDataFrame([
        (1, 0, "insert", at(0), "old"), (1, 1, "update", at(10), "new"), (1, 2, "delete", at(20), None)],
        "k int, _version long, _op string, _changed_at timestamp, v string")
    state = [changes.read_as_of(hist, ["k"], ["v"], version=v).select("v").collect() for v in (0, 1, 2)]
    assert state == [[("old",)], [("new",)], []]
    back = changes.rollback_changes(hist, ["k"], ["v"], 1).collect()
    assert [(r["_op"], r["v"]) for r in back] == [("insert", "new")]


def test_snapshot_diff_round_trip(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, v string")
    diff = {r["k"]: (r["_op"], r["v"]) for r in changes.snapshot_diff(old, new, ["k"]).collect()}
    assert diff == {2: ("update", "b"), 3: ("delete", "c"), 4: ("insert", "d")}


def test_global_position_and_running_sum(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit(2).alias("v"))
    pos = global_position(df.repartition(7), [F.col("k")], "p")
    assert all(r["p"] == r["k"] + 1 for r in pos.collect())
    run = global_running_sum(df.repartition(5), [F.desc("k")], "v", "c")
    assert all(r["c"] == 2 * (1000 - r["k"]) for r in run.collect())


def test_gaps_and_sessions_across_buckets(spark):
    beats = spark.createDataFrame([("n", at(s)) for s in (0, 40, 81, 3600 * 3, 3600 * 3 + 10)],
                                  "node_id string, beat_at timestamp")
    g = sessions.gaps(beats, ["node_id"], "beat_at", 40.0, bucket_micros=60_000_000).orderBy("gap_start").collect()
    assert [(r["gap_start"], r["gap_end"]) for r in g] == [(at(40), at(81)), (at(81), at(3600 * 3))]
    s = (sessions.sessionize(beats, ["node_id"], "beat_at", 40.0, bucket_micros=60_000_000)
         .groupBy("session_start").count().orderBy("session_start").collect())
    assert [(r[0], r[1]) for r in s] == [(at(0), 2), (at(81), 1), (at(3600 * 3), 2)]


def test_sessions_treat_null_user_as_a_group(spark):
    rows = [("c", None, at(0)), ("c", None, at(60)), ("c", "u", at(0)), ("c", "u", at(3600))]
    df = spark.createDataFrame(rows, "client string, user_name string, ts timestamp")
    got = sessions.sessionize(df, ["client", "user_name"], "ts", 1800).groupBy(
        "user_name", "session_start").count().collect()
    assert sorted((r[0], r[1], r[2]) for r in got if r[0] is None) == [(None, at(0), 2)]
    assert len([r for r in got if r[0] == "u"]) == 2


def test_session_totals_equal_sums_over_sessionized_rows(spark):
    """With ties, null keys and values, gaps of exactly the limit and sessions over several buckets."""
    seconds = [0, 0, 50, 90, 91, 131, 172, 172, 212, 400, 3600, 3639, 3680]
    rows = [(client, user, at(s + shift), s if s % 4 else None) for client, user, shift in (("c", None, 0), ("c", "u", 7), (None, None, 31), ("d", "u", 55))
            for s in seconds for _ in range(2 if client == "d" else 1)]
    df = spark.createDataFrame(rows, "client string, user_name string, ts timestamp, bytes long")
    keys = ["client", "user_name"]
    for bucket in (60_000_000, 7_000_000, 3_600_000_000):
        totals = sessions.session_totals(df, keys, "ts", 40.0, {"n": F.lit(1), "bytes": F.col("bytes")}, bucket_micros=bucket)
        wanted = (sessions.sessionize(df, keys, "ts", 40.0).groupBy(*keys, "session_start")
                  .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))
        assert totals.schema.simpleString() == wanted.schema.simpleString()
        assert sorted(map(str, totals.collect())) == sorted(map(str, wanted.collect()))


def test_request_sessions_shuffle_rows_once(spark):
    # made-up requests for the test
    df = spark.createDataFrame([("c", "u", at(0), 200, 5)], "client string, user_name string, ts timestamp, status int, bytes long")
    plan = weblogs.request_sessions_of(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_lineage_cycle_and_components(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "parent string, child string")
    roots = spark.createDataFrame([("a",)], "node string")
    got = {r["node"]: r["depth"] for r in graph.descendants(edges, roots).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
    und = spark.createDataFrame([("d", "e"), ("e", "f"), ("x", "y")], "a string, b string")
    comp = {r["node"]: r["component"] for r in graph.connected_components(und).collect()}
    assert comp == {"d": "d", "e": "d", "f": "d", "x": "x", "y": "x"}


def test_retention_limits(spark):
    ev = spark.createDataFrame([
        (1, at(300), "a", 4), (2, at(200), "b", 6), (3, at(100), "c", 1)],
        "event_id long, event_ts timestamp, flowfile_uuid string, file_size long")
    got = provenance.retention(ev, F.lit(at(400)), max_age_days=30, max_bytes=10).orderBy(F.desc("ts")).collect()
    assert [(r["cum_bytes"], r["kept"]) for r in got] == [(4, True), (10, True), (11, False)]


def test_backpressure_boundaries_and_forecast(spark):
    schema = ("connection_id string, sampled_at timestamp, queued_count long, queued_bytes long, "
              "threshold_count long, threshold_bytes long")
    rows = [("q", at(0), 9999, None, 10000, 1 << 30), ("q", at(60), 10000, 5, 10000, 1 << 30)]
    flags = queues.pressure_flags(spark.createDataFrame(rows, schema)).orderBy("sampled_at").collect()
    assert [r["flagged"] for r in flags] == [False, True]
    assert flags[0]["bytes_reached"] is False
    rising = [("r", at(60 * i), 1000 * (i + 1), 0, 10000, 1 << 30) for i in range(5)]
    noisy = [("n", at(60 * i), 1000 if i % 2 == 0 else 9000, 0, 10000, 1 << 30) for i in range(5)]
    flat = [("f", at(60 * i), 5, 0, 10000, 1 << 30) for i in range(5)]
    single = [("s", at(0), 7, 0, 10000, 1 << 30)]
    fc = {r["connection_id"]: r for r in queues.forecast(spark.createDataFrame(
        rising + noisy + flat + single, schema)).collect()}
    assert fc["r"]["forecast_count"] == pytest.approx(8000.0)
    assert fc["r"]["seconds_to_limit"] == pytest.approx(300.0)
    assert fc["n"]["forecast_count"] is None
    assert fc["f"]["forecast_count"] == 5 and fc["f"]["slope"] == 0 and fc["f"]["seconds_to_limit"] is None
    assert fc["s"]["slope"] is None and fc["s"]["forecast_count"] is None


def test_request_line_parsing(spark):
    # made-up log lines for the test
    lines = [
        '192.0.2.8 - ana [01/Jan/2024:00:00:07 +0000] "GET /view HTTP/1.1" 200 655 "-" "probe/1.0"',
        '192.0.2.9 - CN=a b, OU=x [01/Jan/2024:00:00:07 +0000] "GET /a?b=c d HTTP/1.1" 404 1 "r" "x \\"q\\""',
        '192.0.2.9 - - [31/Feb/2024:00:00:07 +0000] "GET / HTTP/1.1" 200 1 "-" "x"',
        '192.0.2.9 - - [01/jan/2024:00:00:07 +0000] "GET / HTTP/1.1" 200 1 "-" "x"',
        '192.0.2.9 - - [01/Jan/2024:00:00:07 +0000] "GET /',
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = weblogs.parse_request_lines(df).withColumn("_us", F.unix_micros("ts"))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert got[1]["user_name"] == "ana" and got[1]["status"] == 200 and got[1]["bytes"] == 655
    assert got[1]["referrer"] is None and got[1]["_us"] == 1_704_067_207_000_000
    assert got[2]["user_name"] == "CN=a b, OU=x" and got[2]["path"] == "/a?b=c d" and got[2]["agent"] == 'x \\"q\\"'
    assert [got[i]["parsed"] for i in (3, 4, 5)] == [False, False, False]
    assert got[5]["client"] is None


def test_app_records_and_signatures(spark):
    # made-up log lines for the test
    lines = ["orphan line", "2024-01-01 00:00:07,179 WARN [worker 1] a.b.Loader slow batch",
             "2024-01-01 00:00:08,000 ERROR [t] a.b.C boom", "java.io.IOException: remote closed",
             "\tat a.b.C.run(C.java:1)", "2024-01-01 00:00:09,000 INFO [t] a.bc"]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    recs = {r["line_no"]: r for r in applogs.assemble_records(df).collect()}
    assert recs[1]["parsed"] is False and recs[1]["stack"] == "orphan line"
    assert recs[2]["thread"] == "worker 1" and recs[2]["logger"] == "a.b.Loader" and recs[2]["message"] == "slow batch"
    assert recs[3]["stack"] == "java.io.IOException: remote closed\n\tat a.b.C.run(C.java:1)"
    assert recs[6]["message"] == "" and recs[6]["stack"] is None
    sig = applogs.error_signatures(applogs.assemble_records(df)).collect()
    assert [(r["logger"], r["signature"]) for r in sig] == [("a.b.C", "java.io.IOException")]


def test_route_logs_nearest_ancestor(spark):
    config = spark.createDataFrame([("ROOT", "INFO", ["APP"], True), ("a.b", "WARN", None, True)],
                                   "logger_name string, level string, appenders array<string>, additive boolean")
    recs = spark.createDataFrame([("f", 1, "a.b.C", "INFO", True), ("f", 2, "a.bc", "INFO", True)],
                                 "file_name string, line_no long, logger string, level string, parsed boolean")
    got = applogs.route(recs, config).collect()
    assert [(r["logger"], r["destination"]) for r in got] == [("a.bc", "APP")]


def test_roll_chunks(spark):
    df = spark.createDataFrame([("f", i + 1, "x" * 59) for i in range(3)], "file_name string, line_no long, line string")
    got = [r["chunk"] for r in applogs.chunk_lines(df, 100).orderBy("line_no").collect()]
    assert got == [0, 0, 1]


def test_identity_rules(spark):
    rules = spark.createDataFrame([
        (1, "identity", r"^CN=(.*?), OU=(.*?), O=(.*?), L=(.*?), ST=(.*?), C=(.*?)$", "$1@$2", "NONE"),
        (2, "identity", r"^(.*?)/instance@(.*?)$", "$1@$2", "UPPER")],
        "rule_id int, kind string, pattern string, replacement string, transform string")
    names = spark.createDataFrame([("CN=ana, OU=ops, O=x, L=y, ST=z, C=US",), ("bo/instance@R",), ("plain",)],
                                  "user_name string")
    got = {r["user_name"]: (r["identity"], r["rule_id"]) for r in weblogs.map_names(names, rules).collect()}
    assert got["CN=ana, OU=ops, O=x, L=y, ST=z, C=US"] == ("ana@ops", 1)
    assert got["bo/instance@R"] == ("BO@R", 2)
    assert got["plain"] == ("plain", None)


def test_attribute_validation(spark):
    df = spark.createDataFrame([('{"a":"x","a":"z"}',), ('{"a":1}',), ("nope",), ('{"a":"' + "y" * 70000 + '"}',)],
                               "j string")
    got = [r[0] for r in df.select(provenance.attribute_map(F.col("j"))).collect()]
    assert got[0] == {"a": "z"} and got[1] is None and got[2] is None
    assert len(got[3]["a"]) == 65536
    own = '{"a":"x"}'
    junk = [f"{own}]", f"{own}] junk", f"{own},{own}", f"{own} x", f"[{own}]", f'{own},{{"":""}}]', "", "{}", f" {own} "]
    table = spark.createDataFrame([(j,) for j in junk], "j string")
    assert [r[0] for r in table.select(provenance.attribute_map(F.col("j"))).collect()] == [None] * 7 + [{}, {"a": "x"}]


def test_attributes_are_read_once_for_each_kind_of_value(spark):
    found = spark.createDataFrame([("{}",)], "j string").select(provenance.attribute_map(F.col("j")).alias("m"))
    assert found._jdf.queryExecution().analyzed().toString().count("from_json(") == 2


def test_key_ranges_cover_everything(spark):
    df = spark.createDataFrame([(k,) for k in (None, -5, 0, 3, 7, 10, 99)], "k int")
    preds = key_ranges("k", 0, 10, 3)
    total = sum(df.where(p).count() for p in preds)
    assert total == df.count()


def test_writers_refuse_own_input_and_check_appends(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    tables.write_table(df, path)
    stored = spark.read.parquet(path)
    with pytest.raises(ValueError):
        tables.write_table(stored, path)
    with pytest.raises(ValueError):
        tables.table_append(spark, spark.createDataFrame([(1, "a", 2)], "k long, v string, extra int"), path)
    with pytest.raises(ValueError):
        tables.table_append(spark, spark.createDataFrame([("1",)], "k string"), path)
    assert spark.read.parquet(path).count() == 1
    tables.table_append(spark, spark.createDataFrame([(2,)], "k long"), path)
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted([(1, "a"), (2, None)], key=str)
    with pytest.raises(ValueError):
        tables.union_evolving([df, spark.createDataFrame([("x",)], "k string")])


def test_order_version_conflict_is_quarantined(spark):
    base = (10, 1, "open", "2026-03-01 00:00:00", "1.00", "EUR", "S", at(0), "src", 1, at(5))
    other = (10, 1, "shipped", "2026-03-01 00:00:00", "1.00", "EUR", "S", at(0), "src", 1, at(5))
    schema = ("order_id long, account_id long, order_status string, order_ts string, total_price string, "
              "currency string, store_code string, updated_at timestamp, _source string, _batch_id long, "
              "_landed_at timestamp")
    accepted, quarantined = sales.clean_orders(spark.createDataFrame([base, base, other], schema))
    assert accepted.count() == 0
    assert quarantined.collect()[0]["reasons"] == ["conflict"]
    accepted, _ = sales.clean_orders(spark.createDataFrame([base, base], schema))
    assert accepted.count() == 1


def test_file_layout_rewrites(spark, tmp_path):
    from millrace.operators import layout
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("k"))
    out = layout.rewrite_as_files(df, str(tmp_path / "n"), 4)
    files = layout.rows_per_file(spark, str(tmp_path / "n")).collect()
    assert len(files) == 4 and sum(r["n_rows"] for r in files) == 500
    grouped = layout.rewrite_as_files(df, str(tmp_path / "g"), 3, by=["k"])
    per_key = (grouped.select("k", F.col("_metadata.file_path").alias("f")).groupBy("k")
               .agg(F.count_distinct("f").alias("n")).collect())
    assert all(r["n"] == 1 for r in per_key)
    assert sorted(out.collect()) == sorted(df.collect())
    df.repartition(50).write.parquet(str(tmp_path / "small"))
    compacted = layout.compact(spark, str(tmp_path / "small"), str(tmp_path / "big"), rows_per_file=120)
    sizes = [r["n_rows"] for r in layout.rows_per_file(spark, str(tmp_path / "big")).collect()]
    assert max(sizes) <= 120 and len(sizes) < 50
    assert sorted(compacted.collect()) == sorted(df.collect())


def test_partitions_get_few_files(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 40).select("id", (F.col("id") % 5).alias("day"))
    tables.write_table(rows, str(tmp_path / "days"), partition_by=["day"])
    files = [len([*folder.glob("*.parquet")]) for folder in (tmp_path / "days").glob("day=*")]
    assert len(files) == 5 and max(files) <= 2
    assert spark.read.parquet(str(tmp_path / "days")).count() == 2000


def test_file_statistics_sum_to_table(spark, tmp_path):
    schema = ("connection_id string, sampled_at timestamp, queued_count long, queued_bytes long")
    rows = [("c", at(i), i, None if i % 3 == 0 else i) for i in range(30)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "q"))
    stats = queues.file_stats(spark, str(tmp_path / "q")).collect()
    assert sum(r["n_rows"] for r in stats) == 30
    assert sum(r["n_null_queued_bytes"] for r in stats) == 10
    assert min(r["min_queued_count"] for r in stats) == 0 and max(r["max_queued_count"] for r in stats) == 29


def test_neighbor_values_across_buckets(spark):
    from millrace.operators.sequences import neighbor_values
    rows = [("a", v, f"x{v}") for v in (1, 2, 5, 9, 10)] + [(None, 3, "n3"), (None, 4, None), ("b", 6, "y6")]
    df = spark.createDataFrame(rows, "k string, v long, s string")
    bucket = F.floor(F.col("v") / 3)
    prev = {(r["k"], r["v"]): (r["_p"]["s"] if r["_p"] else "-") for r in
            neighbor_values(df, ["k"], ["v"], ["s"], bucket, "_p").collect()}
    assert prev[("a", 1)] == "-" and prev[("a", 5)] == "x2" and prev[("a", 9)] == "x5"
    assert prev[(None, 4)] == "n3" and prev[("b", 6)] == "-"
    nxt = {(r["k"], r["v"]): (r["_n"]["s"] if r["_n"] else "-") for r in
           neighbor_values(df, ["k"], ["v"], ["s"], bucket, "_n", following=True).collect()}
    assert nxt[("a", 2)] == "x5" and nxt[("a", 10)] == "-" and nxt[(None, 3)] is None
