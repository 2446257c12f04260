"""Every job of the library as a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that
store data (loads, streams, maintenance) write a fresh store below the
cluster's shared checkpoint folder and return what they stored, read
back. Parameters that the jobs fix are module constants, named for what
they mean.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.functions import states as S
from oplens.operators import analytics as A
from oplens.operators import legacy as G
from oplens.operators import lookups as K
from oplens.operators import retention as T
from oplens.operators import rollups as R
from oplens.operators.quantiles import value_histogram_stats
from oplens.plans.tables import HOT_TENANT, logs, logs_in_arrival_order, table
from oplens.schema import (LOG_COLUMNS, LOG_TABLE, ROLLUP_1H, ROLLUP_1H_PER_OP, ROLLUP_5M, ROLLUP_5M_PER_OP, ROLLUPS,
                           ROLLUPS_BY_NAME, RollupSpec)
from oplens.session import new_work_dir
from oplens.sources import csv_headed as H
from oplens.sources import csv_lines as L
from oplens.sources.store import Store, run_concurrently

# Fixed parameters of the jobs.
RANGE_START = "2040-03-01 00:00:00"          # project_range
RANGE_END = "2040-03-02 00:00:00"
SUMMARY_START = "2040-02-20 00:00:00"        # summarize_range
SUMMARY_END = "2040-03-06 00:00:00"
RAW_EXPIRY_AS_OF = "2040-03-20 00:00:00"     # expire_logs
MAINTENANCE_AS_OF = "2040-03-15 12:00:00"    # expire_rollups, retention_maintenance
DOWNSAMPLE_AS_OF = "2040-03-16 00:00:00"     # downsample_metrics
PURGE_INSTANTS = ("2040-03-15 12:00:00", "2040-03-20 00:00:00", "2040-04-20 00:00:00")  # purge_expired_data
WITHDRAWN_DAY = "2040-03-01"                 # correct_loaded_batches
EXPORT_BATCH_SIZE = 100_000                  # export_csv_batches
ARRIVAL_BATCHES = 31                         # most batches when a table is replayed as it arrived, one a day
ARRIVAL_BATCH_ROWS = 20_000                  # least rows of such a batch
STATES_START = "2040-02-29 22:00:00"         # rollup_range_from_states
STATES_END = "2040-03-10 05:00:00"
RELEASE = ("2040-02-22 14:00:00", "2040-03-07 14:00:00", "2040-03-14 14:00:00")  # compare_ranges_in_sql
PATTERN_RULES = (                            # downsample_by_patterns
    T.DownsampleRule("^(ads[.])?click_cost", "min", ((0, 3600), (86400, 60)), pattern=True),
    T.DownsampleRule("[.](latency_ms|queue_depth)", "max", ((0, 60), (86400, 300)), pattern=True),
    T.DownsampleRule(None, "max", ((0, 60), (3600, 300), (86400, 3600))),
)
GENERATED_PROJECTS, GENERATED_OPERATIONS = 2, 100  # generate_query_catalog_checks
TOP_N = 10


def _store(spark: SparkSession, name: str, mode: str = S.EXACT) -> Store:
    return Store(spark, new_work_dir(spark, name), buckets=16, mode=mode)


def _stored_states(spark: SparkSession, data_dir: str, spec: RollupSpec) -> DataFrame:
    """The raw table's states of one rollup, stored and read back."""
    store = _store(spark, f"states-{spec.name}")
    store.append_states(spec, R.build_states(logs(spark, data_dir), spec), "load-1")
    return store.read_states(spec)


def _arrival_batches(spark: SparkSession, data_dir: str, name: str = "operation_logs") -> DataFrame:
    """Raw rows tagged with an arrival batch: runs of rows in load order, at most ARRIVAL_BATCHES of them.

    Later batches carry the late rows that file order mixes in, so their
    states land in buckets that earlier batches already wrote.
    """
    df = logs_in_arrival_order(spark, data_dir, name)
    rows = df.agg(F.count(F.lit(1))).first()[0]
    per_batch = max(ARRIVAL_BATCH_ROWS, -(-rows // ARRIVAL_BATCHES))
    # Every file starts at a batch of its own, so that many files spread over all batches.
    run = F.xxhash64("file_name") + (F.col("row_index") / F.lit(per_batch)).cast("long")
    return df.select(F.format_string("arrival-%02d", F.pmod(run, F.lit(ARRIVAL_BATCHES))).alias("batch"), *LOG_COLUMNS)


# ---------------------------------------------------------------------------
# Rollups
# ---------------------------------------------------------------------------

def _rollup_job(spark: SparkSession, data_dir: str, spec: RollupSpec, mode: str) -> DataFrame:
    """Store each arrival batch's states in the rollup's state table; read final numbers through its client view."""
    store = _store(spark, f"rollup-{spec.name}-{mode}", mode)
    batches = _arrival_batches(spark, data_dir)
    store.append_states(spec, R.build_states(batches, spec, mode, store.k, extra_keys=["batch"]), None)
    store.publish_views()
    return spark.table(f"analytics.{spec.table}")


def rollup_5m(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_5M, S.EXACT)


def rollup_1h(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_1H, S.EXACT)


def rollup_5m_per_op(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_5M_PER_OP, S.EXACT)


def rollup_1h_per_op(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_1H_PER_OP, S.EXACT)


def rollup_5m_sketch(spark, data_dir):
    out = _rollup_job(spark, data_dir, ROLLUP_5M, S.SKETCH)
    return out.select("project_id", "time_bucket", "response_size_max", "response_size_p90", "response_size_p99",
                      "latency_avg", "latency_max", "latency_p90", "latency_p99", "err_count", "count")


def rollup_1h_sketch(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_1H, S.SKETCH)


def rollup_5m_per_op_sketch(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_5M_PER_OP, S.SKETCH)


def rollup_1h_per_op_sketch(spark, data_dir):
    return _rollup_job(spark, data_dir, ROLLUP_1H_PER_OP, S.SKETCH)


def project_daily_summary(spark, data_dir):
    """Daily project figures merged from hourly states (sums widened to decimal)."""
    states = _stored_states(spark, data_dir, ROLLUP_1H)
    merged = R.merge_states(R.rebucket(states, ROLLUP_1H, "day"), ROLLUP_1H, keys=["project_id", "day"],
                            wide_sums=True)
    return A.project_daily_summary_from_states(merged)


def _hourly_figures(store: Store) -> DataFrame:
    return store.rollup(ROLLUP_1H).select("project_id", "time_bucket", "count", "err_count", "latency_avg", "latency_max",
                                          "latency_p99")


def reroll_5m_to_hourly(spark, data_dir):
    """Hourly project figures merged from five-minute states."""
    states = _stored_states(spark, data_dir, ROLLUP_5M)
    hourly = R.merge_states(R.rebucket(states, ROLLUP_5M, 3600), ROLLUP_5M)
    return R.finalize_states(hourly, ROLLUP_5M).select(
        "project_id", "time_bucket", "request_size_avg", "response_size_avg", "response_size_max",
        "response_size_p90", "latency_avg", "latency_max", "latency_p99", "err_count", "count")


def summarize_range(spark, data_dir):
    """Per project, operation and day over a bucket-aligned range, from hourly per-operation states."""
    states = _stored_states(spark, data_dir, ROLLUP_1H_PER_OP)
    out = R.summarize_range(states, ROLLUP_1H_PER_OP, SUMMARY_START, SUMMARY_END, grain="day")
    return out.select("project_id", "operation_name", "day", "latency_avg", "latency_p99", "err_count", "count")


def quantile_profile(spark, data_dir):
    """p50, p90, p95 and p99 latency per project and day from one merged state."""
    states = _stored_states(spark, data_dir, ROLLUP_1H)
    return R.quantile_profile(R.rebucket(states, ROLLUP_1H, "day"), ROLLUP_1H, ["project_id", "day"], "latency")


def compact_rollup_states(spark, data_dir):
    """Hourly states written by arrival batches, compacted, then finalized."""
    store = _store(spark, "compact")
    batches = _arrival_batches(spark, data_dir)
    store.append_states(ROLLUP_1H, R.build_states(batches, ROLLUP_1H, extra_keys=["batch"]), None)
    store.compact(ROLLUP_1H)
    return store.rollup(ROLLUP_1H).select("project_id", "time_bucket", "latency_avg", "latency_max",
                                          "latency_p99", "err_count", "count")


def backfill_rollups(spark, data_dir):
    """Build the four state tables from stored raw rows (twice: setup is repeatable)."""
    store = _store(spark, "backfill")
    raw = logs(spark, data_dir)
    for _ in range(2):
        run_concurrently(spark, [lambda spec=spec: store.append_states(spec, R.build_states(raw, spec), "backfill")
                                 for spec in ROLLUPS])
    parts = []
    for spec in ROLLUPS:
        merged = store.rollup(spec)
        parts.append(merged.agg(F.count(F.lit(1)).alias("keys"), F.sum("count").alias("total_count"),
                                F.sum("err_count").alias("total_err"))
                     .select(F.lit(spec.name).alias("rollup"), "keys", "total_count", "total_err"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_rows_by_bucket(spark, data_dir):
    """Rows that arrived after their five-minute bucket was closed, per project and bucket.

    A bucket is closed (rolled up) once a row of a later bucket has arrived:
    the event-time high-water mark of a stream with no allowed delay. Rows
    arrive file by file (in name order), each file in row order. The mark
    before a row combines three running maxima, so no task scans the whole
    table: within the row's arrival chunk, over earlier chunks of its file,
    and over earlier files (one row per file).
    """
    df = logs_in_arrival_order(spark, data_dir).select(
        "project_id", "file_name", "row_index", C.bucket_5m().alias("time_bucket"), "timestamp")
    chunk = (F.col("row_index") / F.lit(ARRIVAL_BATCH_ROWS)).cast("long")
    df = df.withColumn("_chunk", chunk)
    within = Window.partitionBy("file_name", "_chunk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_mark_in_chunk", F.max("timestamp").over(within))
    chunk_max = df.groupBy("file_name", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    file_marks = (chunk_max.groupBy("file_name").agg(F.max("_cmax").alias("_fmax"))
                  .select("file_name", F.max("_fmax").over(earlier_files).alias("_mark_files")))
    chunk_marks = (chunk_max.select("file_name", "_chunk", F.max("_cmax").over(earlier).alias("_mark_chunks"))
                   .join(file_marks, "file_name")
                   .select("file_name", "_chunk", F.greatest("_mark_chunks", "_mark_files").alias("_mark_before")))
    marked = df.join(chunk_marks, ["file_name", "_chunk"])
    mark = F.greatest(F.col("_mark_in_chunk"), F.col("_mark_before"))
    late = C.bucket_5m(mark) > F.col("time_bucket")
    return (marked.groupBy("project_id", "time_bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, C.epoch_seconds(mark) - C.epoch_seconds("timestamp"))).alias("max_delay_s"))
            .where(F.col("late_rows") > 0))


def rollup_from_sql(spark, data_dir):
    """Client SQL over published views: daily per-operation figures merged from hourly states."""
    store = _store(spark, "sqlviews")
    store.ingest_batch(logs(spark, data_dir), "load-1")
    store.publish_views()
    spec = ROLLUP_1H_PER_OP
    daily = f"(SELECT *, to_date(time_bucket) AS day FROM analytics_internal.{spec.table})"
    merged = S.merged_sql(spec, store.mode, daily, ["project_id", "operation_name", "day"], wide_sums=True)
    final = ", ".join(f"{e} AS `{a}`" for e, a in S.finalize_exprs(spec))
    return spark.sql(f"SELECT project_id, operation_name, day, {final} FROM ({merged})")


def rollup_range_from_states(spark, data_dir):
    """Latency and errors over a range of whole hours in four groupings, from the published hourly states."""
    store = _store(spark, "range")
    spec = ROLLUP_1H_PER_OP
    store.append_states(spec, R.build_states(logs(spark, data_dir), spec), "load-1")
    store.publish_views()
    states = R.in_range(spark.table(f"analytics_internal.{spec.table}"), spec, STATES_START, STATES_END)
    states = R.rebucket(states, spec, "day").withColumn("grouping", F.lit(""))
    columns = {"project_id": "string", "operation_name": "string", "day": "date"}
    out = None
    for name, keys in {"all": [], "project": ["project_id"], "operation": ["operation_name"],
                       "project_day": ["project_id", "day"]}.items():
        keys = ["grouping", *keys]
        figures = R.finalize_states(R.merge_states(states, spec, keys=keys, wide_sums=True), spec, keys)
        part = figures.select(
            F.lit(name).alias("grouping"), *[F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()],
            "latency_avg", "latency_p90", "latency_p99", "err_count", "count")
        out = part if out is None else out.unionByName(part)
    return out


def compare_ranges_in_sql(spark, data_dir):
    """Each operation's volume, errors and p99 latency before and after a release, in one client statement."""
    store = _store(spark, "release")
    spec = ROLLUP_1H_PER_OP
    store.append_states(spec, R.build_states(logs(spark, data_dir), spec), "load-1")
    store.publish_views()
    before = spark.catalog.currentDatabase()
    spark.sql("USE analytics")
    try:
        return spark.sql(f"""
            SELECT project_id, operation_name, coalesce(b.count, 0) AS count_before, coalesce(a.count, 0) AS count_after,
                   b.err_count / b.count AS error_rate_before, a.err_count / a.count AS error_rate_after,
                   b.latency_p99 AS p99_before, a.latency_p99 AS p99_after
            FROM {spec.table}_between(TIMESTAMP_NTZ'{RELEASE[0]}', TIMESTAMP_NTZ'{RELEASE[1]}') b
            FULL JOIN {spec.table}_between(TIMESTAMP_NTZ'{RELEASE[1]}', TIMESTAMP_NTZ'{RELEASE[2]}') a
            USING (project_id, operation_name)""")
    finally:
        spark.catalog.setCurrentDatabase(before)


def hot_tenant_rollup_skew(spark, data_dir):
    """All four rollups of a log table that one tenant dominates, merged from partial states of many batches."""
    store = _store(spark, "hot-tenant")
    batches = _arrival_batches(spark, data_dir, "hot_tenant_logs")
    run_concurrently(spark, [lambda spec=spec: store.append_states(
        spec, R.build_states(batches, spec, extra_keys=["batch"]), None) for spec in ROLLUPS])
    columns = {"request_size_avg": "double", "response_size_avg": "double", "response_size_max": "bigint",
               "response_size_p90": "double", "response_size_p99": "double", "latency_avg": "double",
               "latency_max": "bigint", "latency_p90": "double", "latency_p99": "double", "err_count": "bigint",
               "count": "bigint"}
    out = None
    for spec in ROLLUPS:
        figures = store.rollup(spec)
        known = {"operation_name": "string"} | columns
        part = figures.select(F.lit(spec.name).alias("rollup"), "project_id", "time_bucket", *[
            F.col(c) if c in figures.columns else F.lit(None).cast(kind).alias(c) for c, kind in known.items()])
        out = part if out is None else out.unionByName(part)
    return out


def publish_sql_views(spark, data_dir):
    """Publish the client views (twice, to show it is repeatable) and count their rows."""
    store = _store(spark, "publish")
    store.ingest_batch(logs(spark, data_dir), "load-1")
    store.publish_views()
    names = store.publish_views()
    parts = [spark.sql(f"SELECT '{n.split('.', 1)[1]}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Analytics over raw rows
# ---------------------------------------------------------------------------

def error_rate_hourly(spark, data_dir):
    return A.error_rate_hourly(logs(spark, data_dir))


def error_incidents(spark, data_dir):
    return A.error_incidents(logs(spark, data_dir))


def error_code_breakdown(spark, data_dir):
    return A.error_code_breakdown(logs(spark, data_dir))


def top_operations_by_p99(spark, data_dir):
    return A.top_operations_by_p99(logs(spark, data_dir), TOP_N)


def payload_size_summary(spark, data_dir):
    return A.payload_size_summary(logs(spark, data_dir))


def role_usage_daily(spark, data_dir):
    return A.role_usage_daily(logs(spark, data_dir))


def client_usage(spark, data_dir):
    return A.client_usage(logs(spark, data_dir))


def instance_load(spark, data_dir):
    return A.instance_load(logs(spark, data_dir))


def concurrent_websockets(spark, data_dir):
    return A.concurrent_websockets(logs(spark, data_dir))


def websocket_session_summary(spark, data_dir):
    return A.websocket_session_summary(logs(spark, data_dir))


def operation_type_mix(spark, data_dir):
    return A.operation_type_mix(logs(spark, data_dir))


def worst_error_buckets(spark, data_dir):
    return A.worst_error_buckets(logs(spark, data_dir), TOP_N)


def daily_p99_change(spark, data_dir):
    return A.daily_p99_change(logs(spark, data_dir))


def transport_consistency(spark, data_dir):
    return A.transport_consistency(logs(spark, data_dir))


def duplicate_requests(spark, data_dir):
    return A.duplicate_requests(logs(spark, data_dir))


def slowest_requests(spark, data_dir):
    return A.slowest_requests(logs(spark, data_dir), TOP_N)


def tenant_bucket_assignment(spark, data_dir):
    return A.tenant_bucket_assignment(logs(spark, data_dir), 16)


def tenant_row_share(spark, data_dir):
    return A.tenant_row_share(logs(spark, data_dir))


def distinct_operations_per_project(spark, data_dir):
    return A.distinct_operations_per_project(logs(spark, data_dir))


def approx_distinct_operations(spark, data_dir):
    return A.approx_distinct_operations(logs(spark, data_dir))


def approx_latency_quantiles(spark, data_dir):
    return A.approx_latency_quantiles(logs(spark, data_dir))


def operation_catalog_stats(spark, data_dir):
    return A.operation_catalog_stats(logs(spark, data_dir), table(spark, data_dir, "query_catalog"))


def logical_view(spark, data_dir):
    return K.logical_view(logs(spark, data_dir))


def latest_logs(spark, data_dir):
    """The newest rows of the store, read from its latest periods."""
    store = _store(spark, "latest")
    store.append_raw(logs(spark, data_dir), "load-1")
    return K.latest_logs(store.newest_first(lambda rows: rows, 100), 100)


# ---------------------------------------------------------------------------
# Lookups, with parameters picked from the data
# ---------------------------------------------------------------------------

def _most_frequent(df: DataFrame, col: str) -> str | None:
    """The most frequent non-null value of ``col`` (ties: smallest); a one-row result."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).collect())
    return row[0][0] if row else None


def project_range(spark, data_dir):
    """One tenant's rows in [start, end), read from the partitioned store with pruning."""
    store = _store(spark, "range")
    store.append_raw(logs(spark, data_dir), "load-1")
    out = K.project_range(store.read_raw(), HOT_TENANT, RANGE_START, RANGE_END, buckets=store.buckets)
    return out.select(*LOG_COLUMNS)


def find_request(spark, data_dir):
    """All stored rows of the hot tenant's most repeated request id."""
    store = _store(spark, "requests")
    store.append_raw(logs(spark, data_dir), "load-1")
    df = store.read_raw()
    rid = _most_frequent(df.where(F.col("project_id") == HOT_TENANT), "request_id")
    return K.find_request(df, HOT_TENANT, rid if rid is not None else "", store.buckets).select(*LOG_COLUMNS)


def websocket_operations(spark, data_dir):
    """Rows of the hot tenant's busiest websocket connection."""
    df = logs(spark, data_dir)
    ws = _most_frequent(df.where((F.col("project_id") == HOT_TENANT) & (F.col("transport") == "ws")), "websocket_id")
    return K.websocket_operations(df, HOT_TENANT, ws if ws is not None else "")


def operation_history(spark, data_dir):
    """Latest 100 runs of the hot tenant's most frequent named operation."""
    store = _store(spark, "history")
    store.append_raw(logs(spark, data_dir), "load-1")
    name = _most_frequent(store.read_raw().where(F.col("project_id") == HOT_TENANT), "operation_name") or ""
    own = (F.col("project_id") == HOT_TENANT) & (F.col("operation_name") == name)
    return K.operation_history(store.newest_first(lambda rows: rows.where(own), 100), HOT_TENANT, name, n=100)


# ---------------------------------------------------------------------------
# CSV batches
# ---------------------------------------------------------------------------

def _lines(spark, data_dir):
    return table(spark, data_dir, "log_csv_lines").select("file_name", "line_no", "line")


def read_log_csv(spark, data_dir):
    return L.parse_lines(_lines(spark, data_dir))


def route_files(spark, data_dir):
    return L.route_files(_lines(spark, data_dir))


def enforce_error_budget(spark, data_dir):
    return L.file_budget(L.classify_log_lines(_lines(spark, data_dir)))


def conform_logs(spark, data_dir):
    return L.conformed_rows(L.classify_log_lines(_lines(spark, data_dir)))


def quarantine_bad_lines(spark, data_dir):
    """Malformed lines written to the quarantine folder, read back."""
    store = _store(spark, "quarantine")
    classified = L.classify_log_lines(_lines(spark, data_dir))
    store.append_quarantine(L.quarantined_lines(classified, L.file_budget(classified)), "load-1")
    return (spark.read.schema("file_name string, line_no int, line string, reason string, "
                              "file_rejected boolean, batch string")
            .parquet(store.quarantine_path).drop("batch"))


def bulk_load_csv(spark, data_dir):
    """Load every batch file of the lines table into a fresh store; the per-file report."""
    from oplens.sources.csv_load import load_lines
    return load_lines(_store(spark, "bulkload"), _lines(spark, data_dir), "load-1")


def validate_generator_csv(spark, data_dir):
    return L.validate_generator_files(table(spark, data_dir, "generator_csv_lines"))


def load_generator_csv(spark, data_dir):
    return L.load_generator_rows(table(spark, data_dir, "generator_csv_lines"))


def export_csv_batches(spark, data_dir):
    """Write the raw table as headed CSV batches, then read the files back as typed rows."""
    from oplens.sources.csv_files import read_text_lines, write_csv_batches
    out_dir = new_work_dir(spark, "export")
    written = write_csv_batches(logs(spark, data_dir), out_dir, EXPORT_BATCH_SIZE)
    written.count()  # the files are the job's output; run the writer once
    lines = read_text_lines(spark, f"{out_dir}/operation_logs-*.csv", "\n")
    records = H.join_records(lines).where(F.col("line_no") > 1)
    fields = L.split_csv_line("line")
    return records.select(*L.typed_values({name: F.get(fields, i) for i, name in enumerate(LOG_COLUMNS)}))


def load_generated_logs(spark, data_dir):
    """Load headed files of synthetic logs by column name; hourly figures per project."""
    from oplens.sources.csv_load import load_headed_lines
    store = _store(spark, "generated")
    load_headed_lines(store, table(spark, data_dir, "generator_csv_lines"), "load-1", spanning=False)
    return _hourly_figures(store)


def restore_exported_logs(spark, data_dir):
    """Load exported files, whose values may hold newlines, back into a store; its raw rows."""
    from oplens.sources.csv_load import load_headed_lines
    store = _store(spark, "restored")
    load_headed_lines(store, table(spark, data_dir, "exported_csv_lines"), "load-1", required=LOG_COLUMNS, others=False)
    return store.read_raw().select(*LOG_COLUMNS)


def consolidate_sources(spark, data_dir):
    """Bring five sources into one store, each as a batch of its own; hourly figures with each source's part."""
    from oplens.sources.csv_load import load_headed_lines, load_lines
    store = _store(spark, "consolidated")
    store.ingest_batch(logs(spark, data_dir), "live")
    load_lines(store, _lines(spark, data_dir), "batch")
    load_headed_lines(store, table(spark, data_dir, "generator_csv_lines"), "generated", spanning=False)
    load_headed_lines(store, table(spark, data_dir, "exported_csv_lines"), "exported", required=LOG_COLUMNS, others=False)
    store.ingest_batch(migrate_legacy_logs(spark, data_dir), "legacy")
    sources = ["live", "batch", "generated", "exported", "legacy"]
    held = (store.read_raw().groupBy("project_id", C.bucket_1h().alias("time_bucket"))
            .agg(*[F.count_if(F.col("batch") == s).alias(s) for s in sources]))
    return held.join(_hourly_figures(store), ["project_id", "time_bucket"], "full")


# ---------------------------------------------------------------------------
# Legacy layout and metrics
# ---------------------------------------------------------------------------

def migrate_legacy_logs(spark, data_dir):
    return G.migrate_legacy(table(spark, data_dir, "legacy_operation_logs"))


def legacy_error_flag_mismatch(spark, data_dir):
    return G.error_flag_mismatch(table(spark, data_dir, "legacy_operation_logs"))


def legacy_hourly_rollup(spark, data_dir):
    """Hourly project figures over migrated legacy rows and current rows together."""
    both = G.migrate_legacy(table(spark, data_dir, "legacy_operation_logs")).unionByName(logs(spark, data_dir))
    keyed = both.select("project_id", C.bucket_1h().alias("time_bucket"), "latency", "error")
    stats = value_histogram_stats(keyed, ["project_id", "time_bucket"], "latency", [0.99])
    return stats.select("project_id", "time_bucket", "count", "err_count", F.col("avg").alias("latency_avg"),
                        F.col("max").alias("latency_max"), F.col("q0").alias("latency_p99"))


def generate_logs(spark, data_dir):
    """Synthetic log rows shaped like the raw table: as many rows and tenants, same start.

    Operations are drawn from the query catalog table; two rows per
    event-time second, seed 0.
    """
    from oplens.operators.synthetic import generate_logs as generate
    shape = logs(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("project_id").alias("projects"),
                                      F.min("timestamp").alias("start")).collect()[0]
    start = (shape.start or datetime(2040, 1, 1)).strftime("%Y-%m-%d %H:%M:%S")
    catalog = table(spark, data_dir, "query_catalog")
    return generate(spark, catalog, rows=shape.rows, projects=max(shape.projects, 1), rows_per_second=2,
                    start=start, seed=0)


def generate_query_catalog_checks(spark, data_dir):
    """Generate an operation catalog and as many log rows as the raw table has, and check them against the rules."""
    from oplens.operators import synthetic
    rows = logs(spark, data_dir).count()
    catalog = synthetic.generate_query_catalog(spark, GENERATED_OPERATIONS)
    drawn = synthetic.generate_logs(spark, catalog, rows=rows, projects=GENERATED_PROJECTS, with_draws=True)
    return synthetic.generation_checks(catalog, drawn, GENERATED_PROJECTS, GENERATED_OPERATIONS)


def downsample_by_patterns(spark, data_dir):
    """Metric points downsampled by age, with rules chosen by regular expressions on the name."""
    points = T.downsample_by_age(table(spark, data_dir, "metric_points"), DOWNSAMPLE_AS_OF, PATTERN_RULES)
    return points.select("metric", "precision_s", "bucket", T.applied_rule(PATTERN_RULES).alias("rule"), "value", "points")


def downsample_metrics(spark, data_dir):
    return T.downsample_by_age(table(spark, data_dir, "metric_points"), DOWNSAMPLE_AS_OF)


# ---------------------------------------------------------------------------
# Store, retention and streams
# ---------------------------------------------------------------------------

def _daily(rows: DataFrame) -> DataFrame:
    """Raw rows with one batch per calendar date."""
    return rows.withColumn("batch", F.concat(F.lit("day-"), C.day_of().cast("string")))


def correct_loaded_batches(spark, data_dir):
    """Load one batch a day, then write each again without exact repeats and a bad day without rows; hourly figures."""
    store = _store(spark, "corrected")
    raw = _daily(logs(spark, data_dir))
    withdrawn = f"day-{WITHDRAWN_DAY}"
    store.ingest_batch(raw, None)
    store.ingest_batch(raw.distinct().where(F.col("batch") != withdrawn), None, batches=[withdrawn])
    stored = (store.read_raw().groupBy("project_id", C.bucket_1h().alias("time_bucket"))
              .agg(F.count(F.lit(1)).alias("raw_rows")))
    return _hourly_figures(store).join(stored, ["project_id", "time_bucket"], "left")


def _keys_per_table(store: Store, tables: Callable[[RollupSpec | None], DataFrame], name: str) -> DataFrame:
    """Per table, the number of raw rows or of distinct rollup keys among ``tables(spec)``."""
    out = None
    for spec in (None, *store.rollups):
        rows = tables(spec)
        counted = (rows.select(*spec.keys).distinct() if spec else rows).agg(F.count(F.lit(1)).alias(name))
        part = counted.select(F.lit(spec.name if spec else "raw").alias("table_name"), name)
        out = part if out is None else out.unionByName(part)
    return out


def purge_expired_data(spark, data_dir):
    """Maintain a store of daily batches at three instants; what each table keeps, and what its files still hold."""
    store = _store(spark, "purged")
    store.ingest_batch(_daily(logs(spark, data_dir)), None)

    def on_disk(spec: RollupSpec | None) -> DataFrame:
        table, schema = (store.state_table(spec), store.state_schema(spec)) if spec else (LOG_TABLE, store.raw_schema())
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{store.root}/{table}")

    found = []  # five counts for each instant; the next one deletes what they were taken from
    for as_of in PURGE_INSTANTS:
        store.maintain(as_of)
        store.purge()
        kept = _keys_per_table(store, lambda spec: store.read_states(spec) if spec else store.read_raw(), "rows_kept")
        found += [(as_of, *r) for r in kept.join(_keys_per_table(store, on_disk, "rows_on_disk"), "table_name").collect()]
    return (spark.createDataFrame(found, "as_of string, table_name string, rows_kept long, rows_on_disk long")
            .withColumn("as_of", F.col("as_of").cast("timestamp_ntz")))


def erase_tenant(spark, data_dir):
    """Erase one tenant from the raw table and its rollups, files included; rows or keys erased and left per table."""
    store = _store(spark, "erased")
    store.ingest_batch(logs(spark, data_dir), "load-1")
    own = F.col("project_id") == HOT_TENANT
    before = store.snapshots.at().number
    erased = _keys_per_table(store, lambda spec: (store.read_states(spec, before) if spec else store.read_raw(before)).where(own),
                             "rows_erased").collect()  # one count per table
    store.erase_tenant(HOT_TENANT)
    store.purge()
    left = _keys_per_table(store, lambda spec: store.read_states(spec) if spec else store.read_raw(), "rows_left")
    return spark.createDataFrame(erased, "table_name string, rows_erased long").join(left, "table_name")


def append_partitioned_logs(spark, data_dir):
    """Append the raw table to the store twice under one batch id; read it back."""
    store = _store(spark, "append")
    raw = logs(spark, data_dir)
    store.append_raw(raw, "load-1")
    store.append_raw(raw, "load-1")
    return store.read_raw().select(*LOG_COLUMNS, "tenant_bucket", "period")


def expire_logs(spark, data_dir):
    """Raw rows kept after expiry at a fixed instant, read back from the store."""
    store = _store(spark, "expire")
    store.append_raw(logs(spark, data_dir), "load-1")
    store.expire(RAW_EXPIRY_AS_OF)
    return store.read_raw().select(*LOG_COLUMNS)


def expire_rollups(spark, data_dir):
    """Five-minute states that are kept at a fixed instant, read back from the store."""
    store = _store(spark, "expire-rollups")
    store.append_states(ROLLUP_5M, R.build_states(logs(spark, data_dir), ROLLUP_5M), "load-1")
    store.expire(MAINTENANCE_AS_OF)
    return store.rollup(ROLLUP_5M).select("project_id", "time_bucket", "count", "latency_max")


def retention_maintenance(spark, data_dir):
    """Load raw rows and four rollups, run maintenance, report what each table keeps."""
    store = _store(spark, "maintenance")
    store.ingest_batch(logs(spark, data_dir), "load-1")
    store.maintain(MAINTENANCE_AS_OF)
    raw = store.read_raw().agg(F.count(F.lit(1)).alias("rows_kept")).select(
        F.lit("raw").alias("table_name"), "rows_kept", F.col("rows_kept").alias("state_rows"))
    parts = [raw]
    for spec in ROLLUPS:
        st = store.read_states(spec).where("measure IS NULL")
        per_key = st.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(F.count(F.lit(1)).alias("rows_kept"), F.coalesce(F.sum("_n"), F.lit(0)).alias("state_rows"))
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), "rows_kept", "state_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stream_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def stream_ingest_logs(spark, data_dir):
    """Stream the raw table into the store (stopped and restarted); read the store back."""
    from oplens.streaming.ingest import ingest_raw, read_log_table_stream
    store = _store(spark, "stream-raw")
    ckpt = f"{store.root}/_checkpoints/raw"
    _stream_twice(lambda: ingest_raw(read_log_table_stream(spark, f"{data_dir}/operation_logs.parquet"), store, ckpt,
                                     available_now=True))
    return store.read_raw().select(*LOG_COLUMNS)


def stream_maintain_rollups(spark, data_dir):
    """Stream raw rows into the store and all four rollups; the hourly project rollup."""
    from oplens.streaming.ingest import maintain_rollups, read_log_table_stream
    store = _store(spark, "stream-rollups")
    ckpt = f"{store.root}/_checkpoints/rollups"
    _stream_twice(lambda: maintain_rollups(read_log_table_stream(spark, f"{data_dir}/operation_logs.parquet"), store,
                                           ckpt, available_now=True))
    return store.rollup(ROLLUP_1H)


def stream_per_op_rollups(spark, data_dir):
    """Stream raw rows into the five-minute per-operation rollup only; its final figures."""
    from oplens.streaming.ingest import maintain_rollups, read_log_table_stream
    store = _store(spark, "stream-per-op")
    ckpt = f"{store.root}/_checkpoints/per-op"
    _stream_twice(lambda: maintain_rollups(read_log_table_stream(spark, f"{data_dir}/operation_logs.parquet"), store,
                                           ckpt, rollups=[ROLLUP_5M_PER_OP], with_raw=False, available_now=True))
    return store.rollup(ROLLUP_5M_PER_OP)


def load_csv_folder_stream(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Load the CSV files of ``folder`` with the streaming loader (run to the end, then restarted)."""
    from oplens.streaming.ingest import load_csv_stream, read_csv_file_stream
    ckpt = f"{store.root}/_checkpoints/csv"
    _stream_twice(lambda: load_csv_stream(read_csv_file_stream(spark, folder, max_files_per_trigger=8), store,
                                          ckpt, available_now=True))
    return (spark.read.schema("file_name string, target_table string, rows long, bad_rows long, "
                              "accepted boolean, batch string")
            .parquet(store.reports_path).drop("batch"))
