"""Synthetic operation logs, generated on executors at any size.

Every random choice is a hash of (seed, column tag, row id), so the output
depends on the seed and the row ids only: the same call gives the same
rows on any cluster, with any number of partitions, and a retried task
recomputes exactly what it wrote before.

Column rules of a generated log row:

* ``project_id``: uniform over a pool of ``projects`` tenant UUIDs
* ``timestamp``: ``start`` plus ``floor(id / rows_per_second)`` seconds, ids from 1
* ``operation_type``, ``operation_name``, ``operation_id``: one catalog entry, drawn uniformly
* ``transport``: 'http' or 'ws', evenly; ``websocket_id`` a fresh UUID for 'ws' only
* ``instance_uid``: a fresh UUID; ``client_name``: 8 letters, NULL one time in ten
* ``role``: 'user', 'admin' or 'worker', evenly
* ``request_size``, ``response_size``: uniform in 1 .. 1000
* ``latency``, ``request_read_time``: two draws in 1000 .. 9999; latency takes the smaller
* ``error``: 8 letters on one row in ten, else NULL; ``error_code``: '400' .. '404', only with an error
* ``parameterized_query_hash``: 40 fresh letters; ``session_vars``: '{}'
* ``request_id``: 10 letters; ``server_client_id``: 8 letters, NULL one time in ten
* ``query``, ``http_info``, ``kind``, ``ws_operation_id``, ``generated_sql``: NULL
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oplens.schema import LOG_COLUMNS, LOG_TYPES

CATALOG_COLUMNS = ["query_hash", "operation_type", "operation_name", "operation_id", "query_text"]
ROLES = ["user", "admin", "worker"]
OPERATION_TYPES = ["query", "mutation"]


def draw(seed: int, tag: str, n: int, row_id: str | Column = "id") -> Column:
    """A uniform integer in ``0 .. n-1`` from (seed, tag, row id)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), rid), F.lit(n))


def letters(seed: int, tag: str, n: int, row_id: str | Column = "id") -> Column:
    """``n`` upper-case letters A to Z, one independent draw per position."""
    return F.concat(*[F.char(F.lit(65) + draw(seed, f"{tag}.{i}", 26, row_id)) for i in range(n)])


def uuid_text(seed: int, tag: str, key: Column) -> Column:
    """A lower-case 8-4-4-4-12 UUID string derived from (seed, tag, key)."""
    h = F.md5(F.concat_ws("/", F.lit(str(seed)), F.lit(tag), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def nullable(value: Column, seed: int, tag: str, p_null: float = 0.1) -> Column:
    """``value``, or NULL with probability ``p_null`` (in thousandths)."""
    return F.when(draw(seed, f"{tag}.null", 1000) >= F.lit(int(round(1000 * p_null))), value)


def _pick(options: list[str], seed: int, tag: str) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (draw(seed, tag, len(options)) + 1).cast("int"))


def generate_query_catalog(spark: SparkSession, queries: int = 100, seed: int = 0) -> DataFrame:
    """A pool of ``queries`` operations: hash, type, and optional name, id and text."""
    ids = spark.range(queries)
    return ids.select(
        letters(seed, "catalog.hash", 8).alias("query_hash"),
        _pick(OPERATION_TYPES, seed, "catalog.type").alias("operation_type"),
        nullable(letters(seed, "catalog.name", 8), seed, "catalog.name").alias("operation_name"),
        nullable(letters(seed, "catalog.id", 8), seed, "catalog.id").alias("operation_id"),
        nullable(letters(seed, "catalog.text", 50), seed, "catalog.text").alias("query_text"),
    )


def index_rows(df: DataFrame) -> DataFrame:
    """``df`` with ``_idx``: a dense index 0 .. n-1, assigned without a single-task pass.

    Rows are numbered inside their partition; partition offsets come from a
    running sum over one count row per partition. ``df`` must give the same
    rows in the same partitions each time it is evaluated (a file scan or a
    checkpoint), since the counts and the numbering read it separately.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("_idx")))


def indexed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog entries sorted by hash, snapshotted to the shared checkpoint folder, with ``_idx``.

    The snapshot fixes row order and partitions, so every evaluation of
    the index agrees. A catalog has one row per distinct operation.
    """
    from oplens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(catalog.sparkSession)
    snap = (catalog.select(*CATALOG_COLUMNS)
            .orderBy("query_hash", "operation_name", "operation_id")
            .checkpoint(eager=True))
    return index_rows(snap)


def generate_logs(spark: SparkSession, catalog: DataFrame, rows: int = 1000, projects: int = 2,
                  rows_per_second: int = 2, start: str = "2040-01-01 09:51:49", seed: int = 0,
                  partitions: int | None = None, with_draws: bool = False) -> DataFrame:
    """``rows`` synthetic log rows in the 25-column schema, operations drawn from ``catalog``.

    ``with_draws`` adds ``project`` and ``operation``, the places from 1 of the
    drawn project and catalog entry in their pools.

    Rows are spread over ``partitions`` tasks (by default one per two
    million rows, at least the cluster's default parallelism); the catalog
    joins by a drawn index and is broadcast only if AQE measures it small.
    """
    cat = indexed_catalog(catalog)
    n_ops = cat.count()
    if n_ops == 0:
        raise ValueError("the operation catalog is empty")
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, rows // 2_000_000 + 1)
    ids = spark.range(1, rows + 1, numPartitions=partitions)
    a = draw(seed, "latency.a", 9000) + 1000
    b = draw(seed, "latency.b", 9000) + 1000
    is_ws = draw(seed, "transport", 2) == 1
    failed = draw(seed, "error.null", 1000) < 100
    start_ts = F.lit(start).cast("timestamp_ntz")
    values: dict[str, Column] = {
        "project_id": uuid_text(seed, "project", draw(seed, "project", projects)),
        "timestamp": F.timestamp_add("SECOND", F.floor(F.col("id") / F.lit(rows_per_second)), start_ts),
        "request_id": letters(seed, "request_id", 10),
        "server_client_id": nullable(letters(seed, "server_client_id", 8), seed, "server_client_id"),
        "instance_uid": uuid_text(seed, "instance_uid", F.col("id")),
        "client_name": nullable(letters(seed, "client_name", 8), seed, "client_name"),
        "operation_type": F.col("operation_type"),
        "operation_name": F.col("operation_name"),
        "operation_id": F.col("operation_id"),
        "transport": F.when(is_ws, F.lit("ws")).otherwise(F.lit("http")),
        "role": _pick(ROLES, seed, "role"),
        "query": F.lit(None),
        "parameterized_query_hash": letters(seed, "query_hash", 40),
        "session_vars": F.lit("{}"),
        "request_size": draw(seed, "request_size", 1000) + 1,
        "response_size": draw(seed, "response_size", 1000) + 1,
        "latency": F.least(a, b),
        "request_read_time": F.greatest(a, b),
        "error": F.when(failed, letters(seed, "error", 8)),
        "error_code": F.when(failed, (draw(seed, "error_code", 5) + 400).cast("string")),
        "http_info": F.lit(None),
        "websocket_id": F.when(is_ws, uuid_text(seed, "websocket_id", F.col("id"))),
        "ws_operation_id": F.lit(None),
        "kind": F.lit(None),
        "generated_sql": F.lit(None),
    }
    drawn = ids.select("id", draw(seed, "operation", n_ops).alias("_idx"))
    joined = drawn.join(cat.select("_idx", "operation_type", "operation_name", "operation_id"), "_idx")
    places = [(draw(seed, "project", projects) + 1).alias("project"), (F.col("_idx") + 1).alias("operation")] if with_draws else []
    return joined.select(*[values[c].cast(LOG_TYPES[c]).alias(c) for c in LOG_COLUMNS], *places)


def generation_checks(catalog: DataFrame, rows: DataFrame, projects: int, operations: int) -> DataFrame:
    """Compare a generated catalog and log table (``with_draws``) with the rules they are drawn by.

    One row per rule and item: ``n`` rows looked at, the ``share`` that
    satisfies it, the ``expected`` one, and ``ok`` if both are within six
    standard errors. Items never drawn are listed too.
    """
    def null(c: str) -> Column:
        return F.col(c).isNull()

    pools = {"role": (F.lit(len(ROLES)), F.array(*map(F.lit, ROLES))),
             **{c: (F.lit(n), F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: i.cast("string"))) for c, n in
                (("project", projects), ("operation", operations))}}
    parts = []
    for table, rules in (
            (catalog, {"null_operation_name": (null("operation_name"), 0.1), "null_operation_id": (null("operation_id"), 0.1),
                       "null_query": (null("query_text"), 0.1), "mutation": (F.col("operation_type") == "mutation", 0.5)}),
            (rows, {"null_client_name": (null("client_name"), 0.1), "ws": (F.col("transport") == "ws", 0.5), "error": (~null("error"), 0.1),
                    "latency_order": (F.col("latency") <= F.col("request_read_time"), 1.0)})):
        counted = table.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(rule).alias(name) for name, (rule, _) in rules.items()])
        parts.append(counted.select("n", F.inline(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.lit("all").alias("item"), F.lit(share).alias("expected"), F.col(name).alias("found"))
            for name, (_, share) in rules.items()]))))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    for rule, (size, items) in pools.items():
        drawn = rows.groupBy(F.col(rule).cast("string").alias("item")).agg(F.count(F.lit(1)).alias("found"))
        pool = total.select("n", F.lit(rule).alias("rule"), F.explode(items).alias("item"), (1 / size).alias("expected"))
        parts.append(pool.join(drawn, "item", "left").select("n", "rule", "item", "expected", F.coalesce("found", F.lit(0)).alias("found")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.try_divide("found", "n")
    error = F.sqrt(F.try_divide(F.col("expected") * (1 - F.col("expected")), F.col("n")))
    return out.select("rule", "item", "n", share.alias("share"), "expected",
                      F.coalesce(F.abs(share - F.col("expected")) <= 6 * error, F.lit(True)).alias("ok"))
