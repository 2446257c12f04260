"""Point lookups and newest-first reads over raw logs.

Filters are plain column predicates, so Catalyst pushes them into the
Parquet scan; over a store written by :mod:`oplens.sources.store` the
tenant-bucket and period predicates added by ``project_range`` prune whole
directories. Newest-first reads use ``orderBy(...).limit(n)``, which Spark
plans as a distributed top-k (each task keeps n rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.schema import LOG_COLUMNS, LOGICAL_COLUMNS


def logical_view(logs: DataFrame) -> DataFrame:
    """The twelve columns of the logical model, in order."""
    return logs.select(*LOGICAL_COLUMNS)


def project_range(logs: DataFrame, project_id: str, start: str, end: str,
                  buckets: int | None = None) -> DataFrame:
    """One tenant's rows with ``start <= timestamp < end``.

    When ``logs`` is a store scan partitioned by ``tenant_bucket`` and
    ``period`` (pass the store's ``buckets``), predicates on both partition
    columns are added so only matching directories are listed and read.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    cond = (F.col("project_id") == F.lit(project_id)) & (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    if buckets is not None and "tenant_bucket" in logs.columns:
        cond = cond & (F.col("tenant_bucket") == C.tenant_bucket(F.lit(project_id), buckets))
    if "period" in logs.columns:
        cond = cond & (F.col("period") >= C.month_of(lo)) & (F.col("period") <= C.month_of(hi))
    return logs.where(cond)


def find_request(logs: DataFrame, project_id: str, request_id: str, buckets: int | None = None) -> DataFrame:
    """Every row of one request of one tenant.

    Over a store scan (pass the store's ``buckets``), only the tenant's folders are read, and of their files only the
    row groups whose bloom filter may hold the request id.
    """
    found = logs.where((F.col("project_id") == F.lit(project_id)) & (F.col("request_id") == F.lit(request_id)))
    return found if buckets is None else found.where(F.col("tenant_bucket") == C.tenant_bucket(F.lit(project_id), buckets))


def websocket_operations(logs: DataFrame, project_id: str, websocket_id: str,
                         ws_operation_id: str | None = None) -> DataFrame:
    """Rows of one websocket connection, optionally of one socket operation; ws transport only."""
    cond = ((F.col("transport") == "ws") & (F.col("project_id") == F.lit(project_id))
            & (F.col("websocket_id") == F.lit(websocket_id)))
    if ws_operation_id is not None:
        cond = cond & (F.col("ws_operation_id") == F.lit(ws_operation_id))
    return logs.where(cond)


def operation_history(logs: DataFrame, project_id: str, operation_name: str,
                      operation_id: str | None = None, n: int = 100) -> DataFrame:
    """The latest ``n`` runs of one named operation of a tenant, newest first."""
    cond = (F.col("project_id") == F.lit(project_id)) & (F.col("operation_name") == F.lit(operation_name))
    if operation_id is not None:
        cond = cond & (F.col("operation_id") == F.lit(operation_id))
    rest = [F.col(c).asc_nulls_first() for c in LOG_COLUMNS if c not in ("timestamp", "request_id")]
    top = (logs.where(cond)
           .orderBy(F.col("timestamp").desc(), F.col("request_id").asc(), *rest)
           .limit(n))
    return _ranked(top, [F.col("timestamp").desc(), F.col("request_id").asc(), *rest],
                   ["project_id", "operation_name", "timestamp", "request_id", "latency", "error"])


def latest_logs(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest rows across tenants, by timestamp then request id."""
    order = [F.col("timestamp").desc(), F.col("request_id").asc()]
    top = logs.select("timestamp", "request_id", "project_id", "latency").orderBy(*order).limit(n)
    return _ranked(top, order, ["timestamp", "request_id", "project_id", "latency"])


def _ranked(top: DataFrame, order: list, cols: list[str]) -> DataFrame:
    """Number the rows of an already limited result (at most n rows) in ``order``."""
    from pyspark.sql import Window
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
