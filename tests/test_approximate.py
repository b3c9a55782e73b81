"""Estimates within their allowed error, and jobs whose results SQL states only in part."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import oracle
from millrace.plans import provenance, queues, weblogs
from millrace.plans.service_refresh import service_logs_refresh
from millrace.session import fresh_location


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def assert_near_rank(value: int, values: list[int], quantile: float) -> None:
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == value]
    n = len(values)
    assert ranks and min(abs(r - quantile * n) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_clients(spark, folder):
    clients = defaultdict(list)
    for r in weblogs.parsed_requests(spark, folder).collect():
        clients[r.ts.date()].append(r.client)
    got = weblogs.approx_distinct_clients_daily(spark, folder).collect()
    assert {r.day: r.n_requests for r in got} == {day: len(c) for day, c in clients.items()}
    for r in got:
        exact = len(set(clients[r.day]))
        assert abs(r.approx_clients - exact) <= max(2, 0.06 * exact)


def test_quantiles(spark, folder):
    sizes, depths = defaultdict(list), defaultdict(list)
    for r in weblogs.parsed_requests(spark, folder).collect():
        sizes[r.status // 100 * 100].append(r.bytes)
    for r in weblogs.approx_request_bytes_quantiles(spark, folder).collect():
        for value, q in ((r.p50, .5), (r.p90, .9), (r.p99, .99)):
            assert_near_rank(value, sizes[r.status_class], q)
    for r in spark.read.parquet(f"{folder}/queue_status.parquet").distinct().collect():
        depths[r.connection_id].append(r.queued_count)
    got = queues.approx_queue_depth_percentiles(spark, folder).collect()
    assert {r.connection_id: r.n_samples for r in got} == {c: len(v) for c, v in depths.items()}
    for r in got:
        assert_near_rank(r.p50, depths[r.connection_id], .5)
        assert_near_rank(r.p95, depths[r.connection_id], .95)


def test_provenance_search(spark, folder):
    found = provenance.provenance_search(spark, folder)
    oracle.assert_same(found.select("event_id"), oracle.duck(folder), provenance.PROVENANCE_SEARCH_SQL)


def test_event_ingest_accounts_for_every_event(spark, data_dir):
    for name in ("sf0.001", "odd"):
        source, root = os.path.join(data_dir, name), fresh_location(spark, "event_ingest_test")
        valid = provenance.flow_event_ingest(spark, source, root=root)
        bad = spark.read.parquet(f"{root}/quarantine")
        events = spark.read.parquet(f"{source}/flow_events.parquet").select("event_id").distinct()
        assert valid.select("event_id").unionByName(bad.select("event_id")).distinct().count() == events.count()
        assert valid.join(bad, "event_id").count() == 0
        assert all(r.reasons and set(r.reasons) <= {"event_ts", "event_type", "attributes"} for r in bad.collect())
        assert valid.filter("event_ts is null or attributes is null").count() == 0


def test_file_statistics_cover_the_table(spark, folder):
    got = queues.file_statistics(spark, folder).selectExpr(
        "sum(n_rows) n_rows", "min(min_queued_count) lo", "max(max_queued_count) hi", "sum(n_null_queued_bytes) n_null").first()
    status = spark.read.parquet(f"{folder}/queue_status.parquet")
    wanted = status.selectExpr("count(*)", "min(queued_count)", "max(queued_count)", "count_if(queued_bytes is null)").first()
    assert tuple(got) == tuple(wanted)


def test_service_refresh_is_repeatable(spark, folder):
    root = fresh_location(spark, "service_refresh_test")
    first, second = (sorted(map(tuple, service_logs_refresh(spark, folder, root=root).collect())) for _ in range(2))
    assert first == second and all(n > 0 for _, n in first)
