"""Stores in use: request lookups, newest-first reads, rollups added later, repairs and SQL table functions."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oplens.operators import analytics as N
from oplens.operators import lookups as K
from oplens.operators import rollups as R
from oplens.operators import synthetic as G
from oplens.schema import ROLLUP_1H_PER_OP, ROLLUP_5M, ROLLUPS, RollupSpec
from oplens.sources.store import Store
from tests.rows import A, B, frame, golden_batches, log_row

T = dt.datetime.fromisoformat
BY_ROLE = RollupSpec("1h_per_role", "per_role", 3600, False, "1 MONTH", column="role")


def _scanned(df):
    """Rows that the file scans of a query gave out."""
    df.collect()
    plan, total = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plan.append(node.executedPlan())
        if "Scan" in node.nodeName():
            total += node.metrics().apply("numOutputRows").value()
        plan += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_request_lookups_skip_row_groups(spark, work_dir):
    ids = spark.range(40_000).selectExpr("md5(string(id)) AS request_id", "id AS latency")
    rows = frame(spark, [log_row(A, "2040-03-01 10:00:00")]).drop("request_id", "latency").crossJoin(ids)
    store = Store(spark, work_dir, buckets=2, max_records_per_file=2000)
    store.append_raw(rows, "load-1")
    wanted = ids.where("latency = 777").first().request_id
    found = K.find_request(store.read_raw(), A, wanted, store.buckets)
    assert [r.latency for r in found.collect()] == [777]
    assert _scanned(found) <= 6000


def test_newest_rows_come_from_the_last_months(spark, work_dir):
    store = Store(spark, work_dir, buckets=1)
    store.append_raw(frame(spark, [log_row(p, f"20{y}-{m:02}-03 10:00:00", "old" if y < 31 else "new", latency=m)
                                   for p in (A, B) for y in (30, 31) for m in range(1, 13)]), "load-1")
    recent = store.newest_first(lambda rows: rows, 3)
    assert recent.count() == 4
    assert [(r.timestamp.month, r.latency) for r in K.latest_logs(recent, 3).orderBy("rank").collect()] == [(12, 12), (12, 12), (11, 11)]
    old = store.newest_first(lambda rows: rows.where("operation_name = 'old'"), 2)
    assert K.operation_history(old, A, "old", n=1).first().timestamp == T("2030-12-03 10:00:00")
    assert store.newest_first(lambda rows: rows, 1000).count() == 48
    assert Store(spark, f"{work_dir}-none").newest_first(lambda rows: rows, 5).count() == 0


def test_added_rollup_gets_its_history_once(spark, work_dir):
    store, batches = Store(spark, work_dir), [frame(spark, b) for b in golden_batches()]
    store.ingest_batch(batches[0], "load-0")
    store.ingest_batch(batches[1], "load-1")
    store.add_rollup(BY_ROLE)
    store.ingest_batch(batches[2], "load-2")
    assert store.fill_rollup(BY_ROLE, most=1) == 1
    store.ingest_batch(batches[1].limit(1), "load-1")
    assert store.fill_rollup(BY_ROLE) == 0
    got = store.rollup(BY_ROLE)
    assert got.columns[:3] == ["project_id", "time_bucket", "role"]
    assert got.agg(F.sum("count")).first()[0] == 6 == store.read_raw().count()


def test_repair_finds_and_corrects_just_the_wrong_keys(spark, work_dir):
    store = Store(spark, work_dir)
    for i, b in enumerate(golden_batches()):
        store.ingest_batch(frame(spark, b), f"load-{i}")
    truth = {spec: sorted(map(tuple, R.rollup(store.read_raw(), spec.name).collect())) for spec in ROLLUPS}
    assert all(store.differences(spec).isEmpty() for spec in ROLLUPS)
    for spec in (ROLLUP_5M, ROLLUP_1H_PER_OP):
        store.append_states(spec, store.read_states(spec).where("batch = 'load-2'").drop("batch", "period", "tenant_bucket"), "twice")
        store.append_states(spec, store.read_states(spec).drop("batch", "period", "tenant_bucket").limit(0), "load-1")
        wrong = store.differences(spec).cache()
        found = {(r.project_id, r.time_bucket.hour, r.stored_count, r.raw_count) for r in wrong.collect()}
        assert found == {(A, 10, 6, 4), (A, 11, 0, 1), (B, 10, 0, 1)}
        assert store.repair(spec, wrong)
        assert sorted(map(tuple, store.rollup(spec).collect())) == truth[spec]
        assert not store.repair(spec, store.differences(spec))


def test_table_functions_merge_whole_hours(spark, work_dir):
    store = Store(spark, work_dir)
    store.ingest_batch(frame(spark, [log_row(A, f"2040-03-01 {h}:30:00", "get", latency=10 * i, error="x" if i == 2 else None)
                                     for i, h in enumerate(("09", "10", "10", "11"))]), "load-1")
    store.publish_views("inuse", "inuse_internal")
    spark.sql("USE inuse")
    try:
        call = "SELECT * FROM operation_logs_1h_agg_per_op_between(TIMESTAMP_NTZ'2040-03-01 {}', TIMESTAMP_NTZ'2040-03-01 12:00:00')"
        row = spark.sql(call.format("10:00:00")).first()
        assert (row.operation_name, row["count"], row.err_count, row.latency_avg, row.latency_p90) == ("get", 3, 1, 20.0, 28.0)
        with pytest.raises((PySparkException, Py4JJavaError), match="whole hours"):
            spark.sql(call.format("10:05:00")).collect()
    finally:
        spark.sql("USE default")


def test_open_websockets_over_days(spark):
    def row(socket, at, **more):
        return log_row(A, f"2040-03-{at}", transport="ws", websocket_id=socket, **more)

    rows = [row("s1", "01 23:00:00"), row("s1", "04 00:00:00"), row("s2", "01 23:30:00"), row("s2", "01 23:59:59"), row("s3", "04 00:00:01"),
            row("s4", "01 23:59:59"), log_row(A, "2040-03-09 00:00:00", websocket_id="s1"), log_row(A, "2040-03-09 00:00:00", transport="ws")]
    got = sorted(tuple(r)[1:] for r in N.concurrent_websockets(frame(spark, rows)).collect())
    assert got == [(dt.date(2040, 3, 1), 3, T("2040-03-01 23:59:59"), 3, 2), (dt.date(2040, 3, 2), 1, T("2040-03-02 00:00:00"), 0, 0),
                   (dt.date(2040, 3, 3), 1, T("2040-03-03 00:00:00"), 0, 0), (dt.date(2040, 3, 4), 1, T("2040-03-04 00:00:00"), 1, 2)]


def test_generated_tables_follow_their_rules_and_faults_show(spark):
    catalog = G.generate_query_catalog(spark, 30, seed=5)
    rows = G.generate_logs(spark, catalog, rows=20_000, projects=3, seed=5, with_draws=True)
    checks = G.generation_checks(catalog, rows, 3, 30).collect()
    assert len(checks) == 8 + 3 + 3 + 30 and all(r.ok for r in checks)
    assert sum(r.share for r in checks if r.rule == "operation") == pytest.approx(1)
    bent = rows.withColumn("latency", F.col("latency") + F.when(F.col("role") == "user", 9000).otherwise(0)).where("operation <> 7")
    wrong = {(r.rule, r.item) for r in G.generation_checks(catalog, bent, 3, 30).collect() if not r.ok}
    assert {("latency_order", "all"), ("operation", "7")} <= wrong and len(wrong) < 5
