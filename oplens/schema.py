"""Table schemas and rollup specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The raw log table, in table order. Loaders are positional, so the order
# is part of the contract with every CSV producer.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("project_id", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("request_id", T.StringType()),
    ("server_client_id", T.StringType()),
    ("instance_uid", T.StringType()),
    ("client_name", T.StringType()),
    ("operation_type", T.StringType()),
    ("operation_name", T.StringType()),
    ("operation_id", T.StringType()),
    ("transport", T.StringType()),
    ("role", T.StringType()),
    ("query", T.StringType()),
    ("parameterized_query_hash", T.StringType()),
    ("session_vars", T.StringType()),
    ("request_size", T.LongType()),
    ("response_size", T.LongType()),
    ("latency", T.LongType()),
    ("request_read_time", T.LongType()),
    ("error", T.StringType()),
    ("error_code", T.StringType()),
    ("http_info", T.StringType()),
    ("websocket_id", T.StringType()),
    ("ws_operation_id", T.StringType()),
    ("kind", T.StringType()),
    ("generated_sql", T.StringType()),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
LOG_TYPES: dict[str, T.DataType] = dict(LOG_FIELDS)
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# Columns the table declares NOT NULL.
NOT_NULL_COLUMNS: frozenset[str] = frozenset({
    "project_id", "timestamp", "request_id", "instance_uid", "transport",
    "role", "parameterized_query_hash", "session_vars", "latency",
    "request_read_time",
})

# Columns holding a UUID (lower-case 8-4-4-4-12 hex).
UUID_COLUMNS: tuple[str, ...] = ("project_id", "instance_uid", "websocket_id")

# Unsigned 32-bit integer columns.
UINT32_COLUMNS: tuple[str, ...] = ("request_size", "response_size", "latency", "request_read_time")
UINT32_MAX = 4294967295

# The query hash is a fixed 40-byte string; longer values are rejected.
HASH_MAX_BYTES = 40

# Defaults applied to missing values before validation.
COLUMN_DEFAULTS: dict[str, object] = {"session_vars": "{}", "latency": 0, "request_read_time": 0}

# The twelve columns of the new logical model, in order.
LOGICAL_COLUMNS: list[str] = [
    "project_id", "timestamp", "request_id", "operation_type", "operation_name",
    "role", "query", "session_vars", "request_size", "response_size", "latency", "error",
]

# Header of the synthetic-log CSV export format: 23 names, in file order.
GENERATOR_HEADER: list[str] = [
    "project_id", "timestamp", "transport", "group_id", "instance_uid", "client_name",
    "operation_type", "operation_name", "operation_id", "role", "request_size",
    "response_size", "latency", "request_read_time", "error", "error_code", "kind",
    "request_mode", "query", "parameterized_query_hash", "session_vars", "http_info",
    "websocket_id",
]

# The only table a CSV batch file may target.
LOG_TABLE = "operation_logs"


@dataclass(frozen=True)
class RollupSpec:
    """One rollup: its grain, keys, measures and retention."""

    name: str            # short name: 5m, 1h, 5m_per_op, 1h_per_op
    table: str           # client view / state table name
    grain_seconds: int   # bucket width
    per_operation: bool  # keyed by operation too
    ttl: str             # retention interval, counted from bucket start
    column: str | None = None  # another raw column that it is keyed by

    @property
    def keys(self) -> list[str]:
        return ["project_id", "time_bucket", *["operation_name"] * self.per_operation, *[self.column] * (self.column is not None)]

    @property
    def period_unit(self) -> str:
        """Storage period: a day for five-minute tables, a month otherwise."""
        return "day" if self.grain_seconds < 3600 else "month"


ROLLUP_5M = RollupSpec("5m", "operation_logs_5m_agg", 300, False, "1 DAY")
ROLLUP_1H = RollupSpec("1h", "operation_logs_1h_agg", 3600, False, "1 MONTH")
ROLLUP_5M_PER_OP = RollupSpec("5m_per_op", "operation_logs_5m_agg_per_op", 300, True, "1 DAY")
ROLLUP_1H_PER_OP = RollupSpec("1h_per_op", "operation_logs_1h_agg_per_op", 3600, True, "1 MONTH")

ROLLUPS: tuple[RollupSpec, ...] = (ROLLUP_5M, ROLLUP_1H, ROLLUP_5M_PER_OP, ROLLUP_1H_PER_OP)
ROLLUPS_BY_NAME: dict[str, RollupSpec] = {r.name: r for r in ROLLUPS}

# Raw rows are kept one calendar month after their timestamp.
RAW_TTL = "1 MONTH"
