"""Scalar column expressions shared by every job.

All are native Spark expressions, so they stay inside whole-stage codegen.
Time values are wall-clock ``timestamp_ntz``; bucket arithmetic counts
seconds from the NTZ epoch, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a wall-clock timestamp.

    ``timestampdiff`` keeps the NTZ semantics: no time zone conversion.
    """
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), _col(ts))


def bucket_start(ts: str | Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned half-open window of ``seconds`` holding ``ts``.

    Works before 1970 too: ``pmod`` rounds towards minus infinity.
    """
    secs = epoch_seconds(ts)
    width = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", secs - F.pmod(secs, width), F.expr(EPOCH_NTZ))


def bucket_5m(ts: str | Column = "timestamp") -> Column:
    """Start of the five-minute window holding ``ts``."""
    return bucket_start(ts, 300)


def bucket_1h(ts: str | Column = "timestamp") -> Column:
    """Start of the hour holding ``ts``."""
    return bucket_start(ts, 3600)


def day_of(ts: str | Column = "timestamp") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def month_of(ts: str | Column = "timestamp") -> Column:
    """First day of the month holding ``ts``: the storage period of monthly tables."""
    return F.trunc(F.to_date(_col(ts)), "month")


def period_of(ts: str | Column, unit: str) -> Column:
    """Storage period of a row: its day or the first day of its month."""
    return day_of(ts) if unit == "day" else month_of(ts)


def operation_key() -> Column:
    """The operation a row belongs to: its name, or the query hash when unnamed.

    An empty name stays empty and is an operation of its own.
    """
    return F.coalesce(F.col("operation_name"), F.col("parameterized_query_hash"))


def is_error() -> Column:
    """An operation failed exactly when ``error`` is set; '' counts as set."""
    return F.col("error").isNotNull()


def derive_transport() -> Column:
    """Transport implied by the socket id: 'ws' when present, else 'http'."""
    return F.when(F.col("websocket_id").isNotNull(), F.lit("ws")).otherwise(F.lit("http"))


def tenant_bucket(project_id: str | Column = "project_id", buckets: int = 16) -> Column:
    """A stable storage bucket in ``0 .. buckets-1`` that depends on the tenant id alone."""
    return F.pmod(F.xxhash64(_col(project_id)), F.lit(buckets)).cast("int")


def spread_key(columns: list[str], ways: int) -> Column:
    """Deterministic salt in ``0 .. ways-1`` from a row's values.

    Used to split one large tenant over several write tasks. A hash of the
    row (not ``rand()``) keeps the assignment stable when a task is retried.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(ways)).cast("int")


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values; each comes with its length, so that NULL, '' and shifted texts all differ."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def expires_at(ts: str | Column, ttl: str) -> Column:
    """Instant a row expires: ``ts + ttl`` in calendar arithmetic.

    ``ttl`` is an interval literal body such as '1 MONTH' or '1 DAY'. Month
    arithmetic keeps the time of day and clamps the day to the month's end.
    """
    return _col(ts) + F.expr(f"INTERVAL {ttl}")


def is_kept(ts: str | Column, ttl: str, as_of: str) -> Column:
    """True while a row is within retention at ``as_of`` (a wall-clock literal)."""
    return expires_at(ts, ttl) > F.lit(as_of).cast("timestamp_ntz")
