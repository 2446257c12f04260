"""Small hand-built log rows for tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from oplens.schema import LOG_COLUMNS, LOG_SCHEMA

A = "00000000-0000-4000-8000-00000000000a"
B = "00000000-0000-4000-8000-00000000000b"
H1 = "a" * 40
H2 = "b" * 40


def log_row(project_id, ts, name=None, hash_=H1, request_size=None, response_size=None, latency=0,
            error=None, **extra):
    d = dict.fromkeys(LOG_COLUMNS)
    d.update(project_id=project_id, timestamp=dt.datetime.fromisoformat(ts), request_id="r-1", instance_uid=A,
             transport="http", role="user", operation_name=name, parameterized_query_hash=hash_, session_vars="{}",
             request_size=request_size, response_size=response_size, latency=latency, request_read_time=0,
             error=error)
    d.update(extra)
    return tuple(d[c] for c in LOG_COLUMNS)


def golden_batches():
    """Three batches of the rollup golden case: bucket edges, nulls, a late row, a duplicate."""
    day = "2024-01-31 "
    b1 = [log_row(A, day + "10:00:00", "getUser", H1, 100, 200, 1000, None),
          log_row(A, day + "10:04:59", "getUser", H1, None, 400, 3000, "boom"),
          log_row(A, day + "10:05:00", None, H2, 300, None, 2000, "")]
    b2 = [log_row(A, day + "11:00:00", "getUser", H1, 50, 60, 0, None),
          log_row(B, day + "10:02:00", None, H2, None, None, 4294967295, None)]
    b3 = [log_row(A, day + "10:01:00", "getUser", H1, 400, 900, 8000, None),
          log_row(A, day + "10:00:00", "getUser", H1, 100, 200, 1000, None)]
    return [b1, b2, b3]


def frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)
