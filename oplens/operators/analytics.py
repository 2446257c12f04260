"""Read-side analytics over raw operation logs.

Every function takes the raw log DataFrame (or a store scan of it) and
returns a DataFrame; nothing is collected to the driver. Per-group exact
percentiles go through :func:`oplens.operators.quantiles.value_histogram_stats`
so that a hot tenant is pre-aggregated and spread before its final fold.
Top-k reports rank inside each project with a window over already
aggregated rows, never over raw rows of a tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.operators.quantiles import value_histogram_stats


def _err() -> F.Column:
    return F.count_if(C.is_error())


def error_rate_hourly(logs: DataFrame) -> DataFrame:
    """Per project and hour: rows, failed rows and their share."""
    return (logs.groupBy("project_id", C.bucket_1h().alias("time_bucket"))
            .agg(F.count(F.lit(1)).alias("count"), _err().alias("err_count"))
            .withColumn("error_rate", F.col("err_count") / F.col("count")))


def error_code_breakdown(logs: DataFrame) -> DataFrame:
    """Per project and error code: failed rows, distinct failed operations, last failure."""
    return (logs.where(C.is_error())
            .groupBy("project_id", "error_code")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_distinct(C.operation_key()).alias("operations"),
                 F.max("timestamp").alias("last_seen")))


def top_operations_by_p99(logs: DataFrame, n: int = 10) -> DataFrame:
    """Per project, the ``n`` operations with the highest exact p99 latency."""
    keyed = logs.select("project_id", C.operation_key().alias("operation_name"), "latency", "error")
    stats = value_histogram_stats(keyed, ["project_id", "operation_name"], "latency", [0.99])
    w = Window.partitionBy("project_id").orderBy(
        F.col("q0").desc_nulls_last(), F.col("count").desc(), F.col("operation_name").asc())
    return (stats.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("project_id", F.col("rank").cast("int"), "operation_name",
                    F.col("q0").alias("latency_p99"), "count", "err_count"))


def payload_size_summary(logs: DataFrame) -> DataFrame:
    """Per project: missing counts, totals, means, maximum and p99 of payload sizes."""
    req = (logs.groupBy("project_id")
           .agg(F.count_if(F.col("request_size").isNull()).alias("request_missing"),
                F.sum(F.col("request_size").cast("decimal(38,0)")).alias("_rt"),
                F.count("request_size").alias("_rn")))
    resp = value_histogram_stats(logs.select("project_id", "response_size"), ["project_id"],
                                 "response_size", [0.99], with_errors=False)
    return (req.join(resp, "project_id")
            .select("project_id", "request_missing",
                    F.coalesce(F.col("_rt"), F.lit(0).cast("decimal(38,0)")).alias("request_total"),
                    F.when(F.col("_rn") > 0, F.col("_rt").cast("double") / F.col("_rn")).alias("request_avg"),
                    (F.col("count") - F.col("n")).alias("response_missing"),
                    F.col("sum").alias("response_total"), F.col("avg").alias("response_avg"),
                    F.col("max").alias("response_max"), F.col("q0").alias("response_p99")))


def role_usage_daily(logs: DataFrame) -> DataFrame:
    """Per project, day and role: rows, failed rows and mean latency."""
    return (logs.groupBy("project_id", C.day_of().alias("day"), "role")
            .agg(F.count(F.lit(1)).alias("count"), _err().alias("err_count"),
                 F.avg("latency").alias("latency_avg")))


def client_usage(logs: DataFrame) -> DataFrame:
    """Per project and client name: rows, failures, distinct instances, first and last seen."""
    return (logs.groupBy("project_id", "client_name")
            .agg(F.count(F.lit(1)).alias("count"), _err().alias("err_count"),
                 F.count_distinct("instance_uid").alias("instances"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def instance_load(logs: DataFrame) -> DataFrame:
    """Per server instance and hour: rows, distinct tenants, failures, mean and max latency."""
    return (logs.groupBy("instance_uid", C.bucket_1h().alias("time_bucket"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_distinct("project_id").alias("projects"),
                 _err().alias("err_count"), F.avg("latency").alias("latency_avg"),
                 F.max("latency").alias("latency_max")))


def websocket_session_summary(logs: DataFrame) -> DataFrame:
    """Per websocket connection: lifetime, messages, distinct socket operations, failures."""
    return (logs.where((F.col("transport") == "ws") & F.col("websocket_id").isNotNull())
            .groupBy("project_id", "websocket_id")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("ws_operation_id").alias("ws_operations"), _err().alias("err_count"))
            .select("project_id", "websocket_id", "first_seen", "last_seen",
                    C.epoch_seconds("last_seen").alias("_l"), C.epoch_seconds("first_seen").alias("_f"),
                    "messages", "ws_operations", "err_count")
            .select("project_id", "websocket_id", "first_seen", "last_seen",
                    (F.col("_l") - F.col("_f")).cast("bigint").alias("duration_s"),
                    "messages", "ws_operations", "err_count"))


def operation_type_mix(logs: DataFrame) -> DataFrame:
    """Per project, day and operation type: rows, share of the day's rows, failures."""
    per_type = (logs.groupBy("project_id", C.day_of().alias("day"), "operation_type")
                .agg(F.count(F.lit(1)).alias("count"), _err().alias("err_count")))
    # The day total is a window over already aggregated rows: a handful per day.
    w = Window.partitionBy("project_id", "day")
    return per_type.select("project_id", "day", "operation_type", "count",
                           (F.col("count") / F.sum("count").over(w)).alias("share"), "err_count")


def worst_error_buckets(logs: DataFrame, n: int = 10) -> DataFrame:
    """Per project, the ``n`` five-minute buckets with the most failures."""
    buckets = (logs.groupBy("project_id", C.bucket_5m().alias("time_bucket"))
               .agg(_err().alias("err_count"), F.count(F.lit(1)).alias("count"))
               .where(F.col("err_count") > 0))
    w = Window.partitionBy("project_id").orderBy(F.col("err_count").desc(), F.col("time_bucket").asc())
    return (buckets.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("project_id", F.col("rank").cast("int"), "time_bucket", "err_count", "count",
                    (F.col("err_count") / F.col("count")).alias("error_rate")))


def daily_p99_change(logs: DataFrame) -> DataFrame:
    """Per project, operation and day: exact p99 latency against the previous calendar day."""
    keyed = logs.select("project_id", C.operation_key().alias("operation_name"),
                        C.day_of().alias("day"), "latency")
    daily = (value_histogram_stats(keyed, ["project_id", "operation_name", "day"], "latency", [0.99],
                                   with_errors=False)
             .select("project_id", "operation_name", "day", F.col("q0").alias("p99")))
    # The row before is that of the latest earlier day, which need not be yesterday.
    days = Window.partitionBy("project_id", "operation_name").orderBy("day")
    known = F.col("project_id").isNotNull() & F.col("operation_name").isNotNull()
    yesterday = known & (F.lag("day").over(days) == F.date_sub("day", 1))
    return (daily.withColumn("prev_p99", F.when(yesterday, F.lag("p99").over(days)))
            .select("project_id", "operation_name", "day", "p99", "prev_p99",
                    F.when(F.col("prev_p99") != 0, F.col("p99") / F.col("prev_p99")).alias("ratio")))


def project_daily_summary_from_states(merged_daily: DataFrame) -> DataFrame:
    """Client columns of the daily project summary from daily-merged hourly states."""
    from oplens.functions import states as S
    return merged_daily.select(
        "project_id", "day", "count", "err_count",
        F.coalesce(F.col("request_size_sum"), F.lit(0)).cast("decimal(38,0)").alias("request_bytes"),
        F.coalesce(F.col("response_size_sum"), F.lit(0)).cast("decimal(38,0)").alias("response_bytes"),
        F.expr(S.avg_sql("latency")).alias("latency_avg"), "latency_max",
        "latency_p99")


def transport_consistency(logs: DataFrame) -> DataFrame:
    """Rows per project, stored transport and transport implied by the socket id."""
    return (logs.groupBy("project_id", "transport", C.derive_transport().alias("derived_transport"))
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_requests(logs: DataFrame) -> DataFrame:
    """Request ids seen more than once per tenant: copies, distinct rows, first and last seen.

    Rows are read once and compared by a digest of all their values, so
    queries and other long texts are never moved. Identical rows (NULLs
    equal) are collapsed, then counted per request. Every step aggregates
    partially, so a request repeated very often is no burden on one task.
    """
    from oplens.schema import LOG_COLUMNS
    rows = logs.select("project_id", "request_id", "timestamp", C.row_digest(LOG_COLUMNS).alias("_row"))
    per_row = rows.groupBy("project_id", "request_id", "_row").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("timestamp"))
    return (per_row.groupBy("project_id", "request_id")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") > 1))


def slowest_requests(logs: DataFrame, n: int = 10) -> DataFrame:
    """Per tenant, the ``n`` slowest rows by latency, newest first among equals.

    Ranking happens in two steps so that no task sees a whole tenant: each
    task keeps its own top ``n`` per tenant (a window over a partition
    spread by a row hash), and only those candidates are ranked per tenant.
    The candidates hold every row of the true top ``n``, so the result is
    exact.
    """
    order = [F.col("latency").desc(), F.col("timestamp").desc(), F.col("request_id").asc()]
    cols = ["project_id", "latency", "timestamp", "request_id", "operation_name"]
    salted = logs.select(*cols, C.spread_key(["request_id", "timestamp", "latency"], 64).alias("_s"))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("project_id", "_s").orderBy(*order)))
             .where(F.col("_r") <= n))
    w = Window.partitionBy("project_id").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("project_id", F.col("rank").cast("int"), "latency", "timestamp", "request_id",
                    "operation_name"))


def tenant_row_share(logs: DataFrame) -> DataFrame:
    """Tenants by volume: rows, share of all rows and rank.

    The rank is computed without a global single-task window: tenants with
    the same row count form a group, each group's offset is the number of
    tenants with more rows (a running sum over the distinct counts, of
    which there are few, since they sum to the table size), and ties are
    ranked by id inside their group.
    """
    per = logs.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
    levels = per.groupBy("rows").agg(F.count(F.lit(1)).alias("_tenants"), F.sum("rows").alias("_sum"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing)
    offsets = levels.select("rows", F.coalesce(F.sum("_tenants").over(above), F.lit(0)).alias("_offset"),
                            F.sum("_sum").over(everything).alias("_total"))
    tie = Window.partitionBy("rows").orderBy("project_id")
    return (per.join(offsets, "rows")
            .select("project_id", "rows", (F.col("rows") / F.col("_total")).alias("share"),
                    (F.col("_offset") + F.row_number().over(tie)).cast("int").alias("rank")))


def tenant_bucket_assignment(logs: DataFrame, buckets: int = 16) -> DataFrame:
    """Storage bucket of every tenant and its row count, to check layout balance."""
    return (logs.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
            .select("project_id", C.tenant_bucket("project_id", buckets).alias("tenant_bucket"), "rows"))


def distinct_operations_per_project(logs: DataFrame) -> DataFrame:
    """Per project: distinct operation keys, distinct names, distinct unnamed hashes.

    Deduplicates (project, name, hash) first, so the counting stage sees
    each operation once however often it ran.
    """
    ops = logs.select("project_id", "operation_name", "parameterized_query_hash").distinct()
    return (ops.groupBy("project_id")
            .agg(F.count_distinct(C.operation_key()).alias("operations"),
                 F.count_distinct("operation_name").alias("named"),
                 F.count_distinct(F.when(F.col("operation_name").isNull(),
                                         F.col("parameterized_query_hash"))).alias("unnamed_hashes")))


def approx_distinct_operations(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per project and day, HLL estimate of distinct operation keys.

    An HLL sketch of 2^14 registers has about 0.8% relative standard error
    and counts small sets exactly; its state is a few kilobytes per group
    and mergeable, so very many tenants cost little.
    """
    return (logs.groupBy("project_id", C.day_of().alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(C.operation_key(), lg_config_k))
                 .alias("approx_operations")))


def approx_latency_quantiles(logs: DataFrame, k: int = 800) -> DataFrame:
    """Per project and day: row count and KLL-sketch p50, p90 and p99 latency."""
    sk = F.expr(f"kll_sketch_agg_bigint(latency, {k})")
    q = "kll_sketch_get_quantile_bigint(_s, CAST({p} AS DOUBLE))"
    return (logs.groupBy("project_id", C.day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), sk.alias("_s"))
            .select("project_id", "day", "n",
                    *[F.expr(q.format(p=p)).alias(name) for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))]))


def operation_catalog_stats(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog entry: calls, distinct tenants, failures and exact p99 latency.

    Log rows are reduced to (hash, latency) histograms and tenant sets
    before they meet the catalog, so the join sees one row per hash.
    """
    matched = logs.select(F.col("parameterized_query_hash").alias("query_hash"),
                          "project_id", "latency", "error")
    stats = value_histogram_stats(matched, ["query_hash"], "latency", [0.99])
    tenants = (matched.select("query_hash", "project_id").distinct()
               .groupBy("query_hash").agg(F.count(F.lit(1)).alias("projects")))
    per_hash = stats.join(tenants, "query_hash")
    return (catalog.select("query_hash", "operation_name")
            .join(per_hash, "query_hash", "left")
            .select("query_hash", "operation_name",
                    F.coalesce(F.col("count"), F.lit(0)).alias("calls"),
                    F.coalesce(F.col("projects"), F.lit(0)).alias("projects"),
                    F.coalesce(F.col("err_count"), F.lit(0)).alias("err_count"),
                    F.col("q0").alias("latency_p99")))


def error_incidents(logs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Runs of neighbouring hours in which more than ``threshold`` of a project's operations failed.

    Operations are counted per project, hour and key before hours are put in
    order, so the window holds one row per failing hour, never single requests.
    """
    per_key = (logs.groupBy("project_id", C.bucket_1h().alias("hour"), C.operation_key().alias("operation"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(C.is_error()).alias("failed")))
    hours = (per_key.groupBy("project_id", "hour").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
             .where(F.col("failed") > F.lit(threshold) * F.col("n")))
    order = Window.partitionBy("project_id").orderBy("hour")
    # Within a run, the hour moves on as fast as the row number; their difference names the run.
    run = F.col("hour") - F.make_dt_interval(hours=F.row_number().over(order))
    runs = hours.withColumn("run", run)
    incidents = runs.groupBy("project_id", "run").agg(
        F.min("hour").alias("started"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ended"),
        F.count(F.lit(1)).alias("hours"), F.sum("n").alias("count"), F.sum("failed").alias("err_count"))
    operations = (per_key.where(F.col("failed") > 0).join(runs.select("project_id", "hour", "run"), ["project_id", "hour"])
                  .groupBy("project_id", "run").agg(F.count_distinct("operation").alias("operations")))
    return incidents.join(operations, ["project_id", "run"]).drop("run")


def concurrent_websockets(logs: DataFrame) -> DataFrame:
    """Per project and day, the most websocket connections open in one second, and how many opened and closed.

    A connection is open from its first to its last row. Openings and closings
    are summed per second first, so a day of a project has at most 86,400 rows
    to put in order, however many connections it has. Days are linked by the
    number of connections that are open at midnight.
    """
    sockets = (logs.where((F.col("transport") == "ws") & F.col("websocket_id").isNotNull())
               .groupBy("project_id", "websocket_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    second = F.expr("INTERVAL 1 SECOND")
    changes = sockets.select("project_id", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct((F.col("last") + second).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    seconds = changes.groupBy("project_id", C.day_of("at").alias("day"), "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "opened", "closed")])
    before = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = seconds.groupBy("project_id", "day").agg(*[F.sum(c).alias(c) for c in ("change", "opened", "closed")])
    # Days without a change lie between two that have one; the connections open then stay open.
    following = F.lead("day").over(Window.partitionBy("project_id").orderBy("day"))
    days = (known.withColumn("base", F.coalesce(F.sum("change").over(before), F.lit(0))).withColumn("until", F.coalesce(following, F.date_add("day", 1)))
            .select("project_id", F.col("day").alias("known"), F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "base", "change", "opened", "closed"))
    quiet = F.col("day") > F.col("known")
    days = days.select("project_id", "day", (F.col("base") + F.when(quiet, F.col("change")).otherwise(0)).alias("base"),
                       *[F.when(quiet, 0).otherwise(F.col(c)).alias(c) for c in ("opened", "closed")])
    midnight = days.select("project_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("base").alias("change"))
    steps = seconds.select("project_id", "day", "at", "change").unionByName(midnight).groupBy("project_id", "day", "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("project_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (steps.withColumn("open", F.sum("change").over(within)).groupBy("project_id", "day")
             .agg(F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at")))
    return (peaks.join(days, ["project_id", "day"]).where("peak > 0")
            .select("project_id", "day", "peak", "peak_at", F.col("opened").cast("long").alias("opened"), F.col("closed").cast("long").alias("closed")))
