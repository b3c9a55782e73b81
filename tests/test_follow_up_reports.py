"""Reports against plain SQL over the same tables, and the laws that they promise."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

import oracle
from millrace.functions.timeparts import utc_date
from millrace.plans import corrections, customers, operations, provenance, sales, weblogs
from millrace.session import fresh_location
from millrace.sources.tables import source_table
from millrace.sources.versions import TableGroup


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql", [
    (operations.cluster_health_hourly, operations.CLUSTER_HEALTH_SQL), (operations.ingest_to_silver_latency, operations.LATENCY_SQL), (operations.processor_handover_waits, operations.HANDOVER_SQL),
    (provenance.provenance_text_search, provenance.TEXT_SEARCH_SQL), (customers.account_duplicate_pairs, customers.DUPLICATE_PAIRS_SQL),
    (customers.erase_deleted_accounts, customers.ERASED_ACCOUNTS_SQL),
], ids=lambda p: getattr(p, "__name__", ""))
def test_matches_sql(spark, folder, job, sql):
    got = job(spark, folder)
    rounded = {c: F.round(c, 3) for c in got.columns if c.startswith("avg_")}
    oracle.assert_same(got.withColumns(rounded), oracle.duck(folder), sql)


def test_cohorts(spark, folder):
    oracle.assert_same(customers.account_cohort_retention(spark, folder), oracle.duck(folder), customers.COHORT_SQL)


def test_erasure_leaves_everything_else(spark, folder):
    root = fresh_location(spark, "erasure_test")
    first = customers.erase_deleted_accounts(spark, folder, root=root).collect()
    tables = TableGroup(spark, f"{root}/tables").current("accounts", "account_changelog")
    again = customers.erase_deleted_accounts(spark, folder, root=root).collect()
    assert {r.account_id for r in again} == {r.account_id for r in first}
    assert all(r.n_account_rows == r.n_change_rows == 0 for r in again)
    gone = [r.account_id for r in first]
    for name, new in zip(("accounts", "account_changelog"), tables):
        old = source_table(spark, folder, name)
        masked = old.withColumns({c: F.when(~F.coalesce(F.col("account_id").isin(gone), F.lit(False)), F.col(c)) for c in customers.PERSONAL_COLUMNS})
        assert masked.exceptAll(new).count() == new.exceptAll(masked).count() == 0


def test_recovered_orders_leave_quarantine(spark, folder):
    root = fresh_location(spark, "recovery_test")
    recovered = corrections.quarantine_recovery(spark, folder, root=root)
    silver = TableGroup(spark, f"{root}/silver")
    orders, rest = silver.current("orders", "quarantine")
    every = source_table(spark, folder, "order_feed").select("order_id").distinct().count()
    assert orders.count() + rest.count() == every and orders.join(rest, "order_id").count() == 0
    assert recovered.count() > 0 and recovered.exceptAll(orders).count() == 0
    assert corrections.quarantine_recovery(spark, folder, root=root).count() == 0
    again, rest_again = silver.current("orders", "quarantine")
    assert again.exceptAll(orders).count() == orders.exceptAll(again).count() == rest.exceptAll(rest_again).count() == 0


def test_a_broken_off_replacement_changes_nothing(spark, tmp_path):
    group = TableGroup(spark, str(tmp_path / "group"))
    assert group.current("a") is None
    group.replace(a=spark.range(3), b=spark.range(1))
    with pytest.raises(Exception):
        group.replace(a=spark.range(5), b=spark.range(1).select(F.raise_error(F.lit("stopped on purpose")).alias("id")))
    assert [t.count() for t in group.current("a", "b")] == [3, 1]
    group.replace(a=group.current("a")[0].filter("id > 0"), b=spark.range(2))
    assert [t.count() for t in group.current("a", "b")] == [2, 2]


def test_restatements(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.order_date, r.currency): r for r in corrections.revenue_restatements(spark, folder).collect()}
    assert all(r.change == r.final_revenue - r.first_revenue for r in got.values())
    feeds = [source_table(spark, folder, t) for t in ("order_feed", "order_line_feed")]
    for day in sorted({d for d, _ in got})[3:22:9]:  # built anew as of that day's report
        landed = [f.filter(F.unix_micros("_landed_at") < (F.unix_date(F.lit(day)).cast("long") + 1) * 86_400_000_000 + 21_600_000_000) for f in feeds]
        orders, lines = sales.clean_orders(landed[0])[0], sales.clean_lines(landed[1])[0]
        built = lines.select("order_id", "revenue").join(orders.filter(F.col("order_date") == F.lit(day)), "order_id")
        wanted = {r.currency: (r.n, r.s) for r in built.groupBy("currency").agg(F.count_distinct("order_id").alias("n"), F.sum("revenue").alias("s")).collect()}
        assert {c: (r.first_orders, r.first_revenue) for (d, c), r in got.items() if d == day and r.first_orders} == wanted


def test_segments_are_stable_groups(spark, data_dir):
    got = customers.account_buying_segments(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    import numpy as np

    points = np.column_stack([got.recency_days.astype(float), np.log(got.n_orders), np.log(got.n_units.astype(float))])
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    assert set(got.segment) == {0, 1, 2, 3}
    centres = np.array([points[got.segment == s].mean(axis=0) for s in range(4)])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (away[np.arange(len(got)), got.segment] <= 1.01 * away.min(axis=1) + 0.001).all()


def test_access_by_group_equals_mapped_names(spark, folder):
    """Plain counting, with names mapped by the job that maps identities and by the group rules as regular expressions."""
    identity = {r.user_name: r.identity for r in weblogs.map_identities(spark, folder).collect()}
    rules = source_table(spark, folder, "identity_rules").filter("kind = 'group'").orderBy("rule_id").collect()
    change = {"UPPER": str.upper, "LOWER": str.lower, "NONE": str}

    def group_of(user: str | None) -> str | None:
        found = re.search(", OU=([^,]+)", user or "")
        if not found:
            return None
        for rule in rules:
            if re.fullmatch(rule.pattern, found[1]):
                return change[rule.transform](re.sub(rf"^(?:{rule.pattern})$", re.sub(r"\$(\d)", r"\\\1", rule.replacement), found[1]))
        return found[1]

    wanted: dict[tuple, list] = {}
    for r in weblogs.parsed_requests(spark, folder).select(utc_date("ts").alias("day"), "user_name", "status").collect():
        wanted.setdefault((r.day, group_of(r.user_name)), []).append((r.status, identity.get(r.user_name)))
    got = {(r.access_date, r.group_name): (r.n_requests, r.n_errors, r.n_users) for r in operations.group_access_report(spark, folder).collect()}
    assert len({group for _, group in got}) > 1
    assert got == {key: (len(rows), sum(status >= 400 for status, _ in rows), len({who for _, who in rows if who is not None}))
                   for key, rows in wanted.items()}


def test_expired_archives_are_deleted(spark, data_dir):
    root = fresh_location(spark, "expiry_test")
    got = operations.expire_log_archives(spark, os.path.join(data_dir, "sf0.001"), max_total_bytes=50_000, root=root).toPandas()
    assert got.expired.any() and not got.expired.all()
    left = spark.read.text(f"{root}/archive").select("source_file", "chunk").distinct().collect()
    assert {(r.source_file, r.chunk) for r in left} == {(r.file_name, r.chunk) for r in got[~got.expired].itertuples()}
    for _, node in got.groupby("node_id"):
        kept, expired = ([(r.file_name.encode(), r.chunk) for r in node[node.expired == e].itertuples()] for e in (False, True))
        assert not kept or not expired or min(kept) > max(expired)
        assert node[~node.expired].bytes.sum() <= 50_000
