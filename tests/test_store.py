import pytest
from pyspark.sql import functions as F

from oplens.operators import lookups as K
from oplens.schema import LOG_COLUMNS, ROLLUP_1H, ROLLUP_5M, ROLLUPS
from oplens.sources.store import Store
from tests.rows import A, B, frame, golden_batches, log_row


def _rows(df):
    return sorted(tuple(r) for r in df.select(*LOG_COLUMNS).collect())


def test_replayed_batch_replaces_itself(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    b1, b2, b3 = [frame(spark, b) for b in golden_batches()]
    store.ingest_batch(b1, "load-1")
    store.ingest_batch(b2, "load-2")
    store.ingest_batch(b1, "load-1")
    store.ingest_batch(b3, "load-3")
    everything = b1.unionByName(b2).unionByName(b3)
    assert _rows(store.read_raw()) == _rows(everything)
    from oplens.operators.rollups import rollup
    for spec in ROLLUPS:
        assert sorted(map(tuple, store.rollup(spec).collect())) == sorted(map(tuple, rollup(everything, spec.name).collect()))


def test_project_range_prunes_partitions(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    rows = [log_row(A, "2040-03-01 10:00:00", latency=1), log_row(A, "2040-03-02 00:00:00", latency=2),
            log_row(B, "2040-03-01 11:00:00", latency=3), log_row(A, "2040-02-10 11:00:00", latency=4)]
    store.append_raw(frame(spark, rows), "load-1")
    out = K.project_range(store.read_raw(), A, "2040-03-01 00:00:00", "2040-03-02 00:00:00", buckets=4)
    assert [r.latency for r in out.collect()] == [1]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tenant_bucket" in plan and "period" in plan
    assert "PushedFilters" in plan



def test_state_tables_use_their_own_bucket_count(spark, work_dir):
    rows = [log_row(A, "2040-03-01 10:00:00", latency=1), log_row(B, "2040-03-01 10:01:00", latency=5),
            log_row(A, "2040-03-02 00:00:00", latency=2)]
    store = Store(spark, work_dir, buckets=4)
    store.ingest_batch(frame(spark, rows), "load-1")
    st = store.read_states(ROLLUP_5M)
    # One tenant bucket per period: the small state table is not split into many tiny files.
    assert {r.tenant_bucket for r in st.select("tenant_bucket").distinct().collect()} == {0}
    one = st.where(F.col("project_id") == A)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "project_id" in plan
    wide = Store(spark, f"{work_dir}-wide", buckets=4, state_buckets=4)
    wide.ingest_batch(frame(spark, rows), "load-1")
    for spec in ROLLUPS:
        assert sorted(map(tuple, wide.rollup(spec).collect())) == sorted(map(tuple, store.rollup(spec).collect()))

def test_compaction_switches_and_keeps_answers(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    for i, b in enumerate(golden_batches()):
        store.ingest_batch(frame(spark, b), f"load-{i}")
    before = sorted(map(tuple, store.rollup(ROLLUP_1H).collect()))
    assert not store.compact(ROLLUP_1H, keep_batches=["load-2"])
    assert store.compact(ROLLUP_1H, keep_batches=["load-1"])
    batches = {r.batch for r in store.read_states(ROLLUP_1H).select("batch").distinct().collect()}
    assert "load-1" in batches and "load-0" not in batches and len(batches) == 2
    st = store.read_states(ROLLUP_1H)
    assert st.where("measure IS NULL").groupBy("project_id", "time_bucket").count().where("count > 1").count() == 0
    assert sorted(map(tuple, store.rollup(ROLLUP_1H).collect())) == before
    # A second run finds nothing to fold.
    number = store.snapshots.at().number
    assert not store.compact(ROLLUP_1H) and store.snapshots.at().number == number
    # A replay of a folded batch changes nothing.
    again = store.read_states(ROLLUP_1H).drop("batch", "period", "tenant_bucket")
    store.append_states(ROLLUP_1H, again, "load-0", replay=True)
    assert sorted(map(tuple, store.rollup(ROLLUP_1H).collect())) == before
    # New rows under its id would be lost, so that is an error.
    with pytest.raises(ValueError):
        store.append_states(ROLLUP_1H, again, "load-0")
    with pytest.raises(ValueError):
        store.ingest_batch(frame(spark, golden_batches()[0]).withColumn("batch", F.lit("load-0")), None)
    assert sorted(map(tuple, store.rollup(ROLLUP_1H).collect())) == before


def test_compaction_leaves_partitions_with_one_state_per_key(spark, work_dir):
    store = Store(spark, work_dir)
    days = {"a": "2040-02-20", "b": "2040-03-01", "c": "2040-03-02"}
    for name, day in days.items():
        store.ingest_batch(frame(spark, [log_row(A, f"{day} 10:00:00")]), f"load-{name}")
    store.ingest_batch(frame(spark, [log_row(A, "2040-03-02 10:01:00", latency=9)]), "load-d")
    assert store.compact(ROLLUP_5M)
    live = {p.batch for p in store.snapshots.at().of(store.state_table(ROLLUP_5M))}
    assert {"load-a", "load-b"} < live and not {"load-c", "load-d"} & live
    assert sorted(r["count"] for r in store.rollup(ROLLUP_5M).collect()) == [1, 1, 2]


def test_expiry_rewrites_only_the_boundary(spark, work_dir):
    store = Store(spark, work_dir, buckets=1)
    times = ["2024-01-05 00:00:00", "2024-01-29 12:00:00", "2024-01-29 23:00:00", "2024-01-30 01:00:00",
             "2024-01-31 13:00:00", "2024-02-10 00:00:00", "2023-12-01 00:00:00"]
    store.append_raw(frame(spark, [log_row(A, ts, latency=i) for i, ts in enumerate(times)]), "load-1")
    before = {p.period: p.write for p in store.snapshots.at().parts}
    store.expire("2024-02-29 12:00:00")
    assert sorted(r.latency for r in store.read_raw().collect()) == [2, 4, 5]
    after = {p.period: p.write for p in store.snapshots.at().parts}
    assert sorted(after) == ["2024-01-01", "2024-02-01"]
    assert after["2024-02-01"] == before["2024-02-01"] and after["2024-01-01"] != before["2024-01-01"]
    store.expire("2024-02-29 12:00:00")
    assert {p.period: p.write for p in store.snapshots.at().parts} == after


def test_purge_leaves_only_live_rows_on_disk(spark, work_dir):
    def rows_on_disk():
        return spark.read.option("recursiveFileLookup", "true").schema("latency long").parquet(f"{work_dir}/operation_logs").count()

    store = Store(spark, work_dir, buckets=4)
    rows = [log_row(p, f"2024-0{m}-10 10:00:00", latency=m) for p in (A, B) for m in (1, 2, 3)]
    store.ingest_batch(frame(spark, rows), "load-1")
    store.ingest_batch(frame(spark, rows), "load-2")
    store.ingest_batch(frame(spark, rows[:3]), "load-2")
    assert store.read_raw().count() == 9 and rows_on_disk() == 15
    kept = store.snapshots.at().number
    store.maintain("2024-04-05 00:00:00")
    assert store.purge(keep=[kept]) == []
    assert rows_on_disk() == 9 == store.read_raw(kept).count() and store.read_raw().count() == 3
    assert store.purge() == [] and rows_on_disk() == 3
    assert len(store.snapshots.numbers()) == 1
    assert [r["count"] for r in store.rollup(ROLLUP_1H).where(F.col("project_id") == A).collect()] == [2]
    # Another store object has not written these folders, so it deletes nothing and names what nobody reads.
    store.append_raw(frame(spark, []), "load-1")
    left = Store(spark, work_dir, buckets=4).purge()
    assert left and all(f.startswith(work_dir) for f in left) and rows_on_disk() == 3


def test_erased_tenant_leaves_no_file_and_no_other_change(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    for i, b in enumerate(golden_batches()):
        store.ingest_batch(frame(spark, b), f"load-{i}")
    rest = {spec: sorted(map(tuple, store.rollup(spec).where(F.col("project_id") != A).collect())) for spec in ROLLUPS}
    assert store.erase_tenant(A)
    store.purge()
    for table in ("operation_logs", "internal"):
        on_disk = spark.read.option("recursiveFileLookup", "true").schema("project_id string").parquet(f"{work_dir}/{table}")
        assert {r.project_id for r in on_disk.collect()} == {B}
    assert {spec: sorted(map(tuple, store.rollup(spec).collect())) for spec in ROLLUPS} == rest
    assert not store.erase_tenant(A) and not store.erase_tenant("unknown")


def test_snapshots_show_all_tables_as_they_were(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    batches = [frame(spark, b) for b in golden_batches()]
    seen = {}
    for i, b in enumerate([*batches, batches[0].limit(1)]):
        store.ingest_batch(b, f"load-{i % 3}")
        seen[store.snapshots.at().number] = None
        seen[store.snapshots.at().number] = store.read_raw().count()
    store.compact(ROLLUP_1H)
    assert list(seen.values()) == [3, 5, 7, 5]
    for number, rows in seen.items():
        assert store.read_raw(number).count() == rows
        assert all(store.rollup(spec, number).agg(F.sum("count")).first()[0] == rows for spec in ROLLUPS)


def test_many_batches_in_one_write(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    rows = [frame(spark, b).withColumn("batch", F.lit(f"load-{i}")) for i, b in enumerate(golden_batches())]
    store.ingest_batch(rows[0].unionByName(rows[1]).unionByName(rows[2]), None)
    assert store.read_raw().count() == 7
    # One batch gets fewer rows, one none.
    store.ingest_batch(rows[0].limit(1), None, batches=["load-1"])
    assert {r.batch: r["count"] for r in store.read_raw().groupBy("batch").count().collect()} == {"load-0": 1, "load-2": 2}
    assert all(store.rollup(spec).agg(F.sum("count")).first()[0] == 3 for spec in ROLLUPS)
    states = store.read_states(ROLLUP_1H).where("batch = 'load-0'").drop("period", "tenant_bucket")
    store.append_states(ROLLUP_1H, states, None)
    assert store.rollup(ROLLUP_1H).agg(F.sum("count")).first()[0] == 3


def test_a_large_tenant_is_written_as_several_files(spark, work_dir):
    rows = spark.range(60_000).selectExpr("md5(string(id)) AS request_id", "id AS latency")
    one = frame(spark, [log_row(A, "2040-03-01 10:00:00")]).drop("request_id", "latency").crossJoin(rows)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store = Store(spark, work_dir)
        store.append_raw(one.repartition(8), "load-1")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = store.read_raw().select("_metadata.file_path").distinct().count()
    assert len(store.snapshots.at().parts) == 1 and files > 3


def test_publish_views_twice(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    everything = None
    for i, b in enumerate(golden_batches()):
        store.ingest_batch(frame(spark, b), f"load-{i}")
        everything = frame(spark, b) if everything is None else everything.unionByName(frame(spark, b))
    store.publish_views()
    store.publish_views()
    assert spark.sql("SELECT count(*) FROM analytics.operation_logs").first()[0] == 7
    v = spark.sql("SELECT * FROM analytics.operation_logs_5m_agg WHERE project_id = '%s' ORDER BY time_bucket" % A).collect()
    assert [r["count"] for r in v] == [4, 1, 1]
    assert "request_size_sum" not in spark.table("analytics.operation_logs_5m_agg").columns
    assert "request_size_sum" in spark.table("analytics_internal.operation_logs_5m_agg").columns


def test_rewritten_batch_leaves_only_the_new_rows(spark, work_dir):
    store = Store(spark, work_dir, buckets=4)
    rows = [log_row(A, "2040-02-10 10:00:00", latency=1), log_row(B, "2040-03-01 10:01:00", latency=5)]
    store.ingest_batch(frame(spark, rows), "load-1")
    store.ingest_batch(frame(spark, rows[:1]), "load-1")
    assert [r.latency for r in store.read_raw().collect()] == [1]
    assert all([r["count"] for r in store.rollup(spec).collect()] == [1] for spec in ROLLUPS)
    store.ingest_batch(frame(spark, rows).limit(0), "load-1")
    assert store.read_raw().count() == 0
    assert all(store.rollup(spec).count() == 0 for spec in ROLLUPS)


def test_views_of_an_empty_store(spark, work_dir):
    Store(spark, work_dir).publish_views("none", "none_internal")
    assert spark.table("none.operation_logs_1h_agg").count() == 0


@pytest.mark.parametrize("mode", ["exact", "sketch"])
def test_compaction_shuffles_states_once(spark, work_dir, monkeypatch, mode):
    from pyspark.sql.readwriter import DataFrameWriter
    store = Store(spark, work_dir, buckets=4, state_buckets=2, mode=mode)
    for i, b in enumerate(golden_batches()):
        store.ingest_batch(frame(spark, b), f"load-{i}")
    before, plans, write = sorted(map(tuple, store.rollup(ROLLUP_1H).collect())), [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    assert store.compact(ROLLUP_1H)
    assert [p.count("Exchange ") for p in plans] == [1]
    assert sorted(map(tuple, store.rollup(ROLLUP_1H).collect())) == before
