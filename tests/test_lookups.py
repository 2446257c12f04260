"""Lookups, maintenance and approximate figures on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from oplens.operators import analytics as N
from oplens.operators import lookups as K
from oplens.schema import ROLLUPS
from oplens.sources.store import Store
from tests.rows import A, B, frame, log_row

T = dt.datetime.fromisoformat


def _logs(spark):
    return frame(spark, [
        log_row(A, "2040-03-01 10:00:00", "get", latency=9, request_id="r1", transport="ws", websocket_id=A, ws_operation_id="1"),
        log_row(A, "2040-03-01 10:00:05", "get", latency=3, request_id="r1", transport="ws", websocket_id=A, ws_operation_id="2"),
        log_row(A, "2040-03-01 10:00:05", "get", latency=9, request_id="r0", transport="http", websocket_id=A),
        log_row(A, "2040-03-02 09:00:00", "Get", latency=1, request_id="R1"),
        log_row(B, "2040-03-01 10:00:00", "get", latency=7, request_id="r1", transport="ws", websocket_id=A)])


def test_lookups_match_exactly_and_within_one_tenant(spark):
    logs = _logs(spark)
    assert sorted(r.latency for r in K.find_request(logs, A, "r1").collect()) == [3, 9]
    assert sorted(r.request_id for r in K.websocket_operations(logs, A, A).collect()) == ["r1", "r1"]
    assert [r.latency for r in K.websocket_operations(logs, A, A, "2").collect()] == [3]
    history = [(r["rank"], r.timestamp, r.request_id) for r in K.operation_history(logs, A, "get", n=2).collect()]
    assert history == [(1, T("2040-03-01 10:00:05"), "r0"), (2, T("2040-03-01 10:00:05"), "r1")]


def test_slowest_requests_prefer_newer_ones_among_equals(spark):
    top = N.slowest_requests(_logs(spark), 2).where(F.col("project_id") == A).orderBy("rank").collect()
    assert [(r["rank"], r.latency, r.request_id) for r in top] == [(1, 9, "r0"), (2, 9, "r1")]


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_repeated_requests_are_told_apart_without_moving_whole_rows(spark):
    at = "2040-03-01 10:00:00"
    rows = [log_row(A, at, request_id="r1"), log_row(A, at, request_id="r1"), log_row(A, at, request_id="r1", error=""),
            log_row(A, at + ".000001", request_id="r1"), log_row(A, at, request_id="r2", client_name="ab", operation_type="c"),
            log_row(A, at, request_id="r2", client_name="a", operation_type="bc"), log_row(A, at, request_id="r3"),
            log_row(B, at, request_id="r3"), log_row(None, at), log_row(None, at)]
    found = N.duplicate_requests(frame(spark, rows))
    assert _joins(found) == 0
    assert {tuple(r) for r in found.collect()} == {
        (A, "r1", 4, 3, T(at), T(at + ".000001")), (A, "r2", 2, 2, T(at), T(at)), (None, "r-1", 2, 1, T(at), T(at))}


def test_days_are_compared_with_the_day_before_only(spark):
    rows = [log_row(p, f"2040-03-0{day} 10:00:00", "get", latency=latency)
            for p, day, latency in [(A, 1, 0), (A, 2, 4), (A, 3, 6), (A, 5, 8), (B, 6, 1), (None, 1, 2), (None, 2, 3)]]
    changes = N.daily_p99_change(frame(spark, rows))
    assert _joins(changes) == 1  # the quantiles are worked out once, not once for each side of a comparison
    assert {(r.project_id, r.day.day, r.p99, r.prev_p99, r.ratio) for r in changes.collect()} == {
        (A, 1, 0, None, None), (A, 2, 4, 0, None), (A, 3, 6, 4, 1.5), (A, 5, 8, None, None), (B, 6, 1, None, None),
        (None, 1, 2, None, None), (None, 2, 3, None, None)}


def test_tenant_buckets_cover_all_rows_and_stay_in_range(spark):
    got = {r.project_id: r for r in N.tenant_bucket_assignment(_logs(spark), 16).collect()}
    assert {p: r.rows for p, r in got.items()} == {A: 4, B: 1}
    assert all(0 <= r.tenant_bucket < 16 for r in got.values())


def test_approximate_figures_of_small_groups_are_near_the_exact_ones(spark):
    rows = [log_row(A, "2040-03-01 10:00:00", f"op{i % 50}", latency=i) for i in range(1, 1001)]
    logs = frame(spark, rows)
    assert abs(N.approx_distinct_operations(logs).first().approx_operations - 50) <= 1
    q = N.approx_latency_quantiles(logs).first()
    assert q.n == 1000 and abs(q.p50 - 500) <= 11 and abs(q.p90 - 900) <= 11 and abs(q.p99 - 990) <= 11


def test_withdrawn_batch_leaves_raw_table_and_rollups(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    rows = [log_row(A, "2040-03-01 10:00:00", "get", latency=5)] * 2
    store.ingest_batch(frame(spark, rows), "day-1")
    store.ingest_batch(frame(spark, rows), "day-2")
    store.ingest_batch(frame(spark, rows).distinct(), "day-1")
    store.ingest_batch(frame(spark, []), "day-2")
    assert store.read_raw().count() == 1
    for spec in ROLLUPS:
        assert [r["count"] for r in store.rollup(spec).collect()] == [1]


def test_maintenance_keeps_each_table_for_its_own_time(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    store.ingest_batch(frame(spark, [log_row(A, t, "get") for t in
                                     ("2040-02-15 11:59:59", "2040-02-15 12:00:01", "2040-02-15 13:00:00", "2040-03-14 12:05:00", "2040-03-15 11:00:00")]), "load-1")
    store.maintain("2040-03-15 12:00:00")
    assert store.read_raw().count() == 4
    # An hour that began at 12:00 has expired, though its last rows have not.
    kept = {spec.name: store.rollup(spec).count() for spec in ROLLUPS}
    assert kept == {"5m": 2, "1h": 3, "5m_per_op": 2, "1h_per_op": 3}
