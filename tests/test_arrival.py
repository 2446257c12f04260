"""Late rows against a brute-force high-water mark over a table of several files.

All rows are made up for the test.
"""

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from oplens.plans import jobs
from tests.rows import A, B, frame, log_row


def _bucket(ts):
    return ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)


def test_late_rows_follow_arrival_across_files(spark, work_dir):
    files = [
        [log_row(A, "2040-03-01 10:00:00"), log_row(A, "2040-03-01 10:12:00"), log_row(B, "2040-03-01 10:03:00")],
        [log_row(A, "2040-03-01 10:06:00"), log_row(B, "2040-03-01 10:20:00"), log_row(A, "2040-03-01 10:14:59")],
        [log_row(B, "2040-03-01 09:59:59"), log_row(A, "2040-03-01 10:25:00"), log_row(A, "2040-03-01 10:25:01")],
    ]
    folder = f"{work_dir}/tables"
    os.makedirs(f"{folder}/operation_logs.parquet")
    for k, rows in enumerate(files):
        # One part file per arrival file, copied under a name that fixes the file order.
        frame(spark, rows).coalesce(1).write.parquet(f"{work_dir}/file-{k}")
        part = next(n for n in os.listdir(f"{work_dir}/file-{k}") if n.endswith(".parquet"))
        shutil.copy(f"{work_dir}/file-{k}/{part}", f"{folder}/operation_logs.parquet/part-{k}.parquet")
    # Arrival order as the job defines it: files by name, rows by position.
    seen = (spark.read.parquet(f"{folder}/operation_logs.parquet")
            .select("project_id", "timestamp", F.col("_metadata.file_name").alias("f"),
                    F.col("_metadata.row_index").alias("i"))
            .collect())
    mark = None
    rows, late, delay = Counter(), Counter(), {}
    for r in sorted(seen, key=lambda r: (r.f, r.i)):
        key = (r.project_id, _bucket(r.timestamp))
        rows[key] += 1
        if mark is not None and _bucket(mark) > key[1]:
            late[key] += 1
            delay[key] = max(delay.get(key, 0), int((mark - r.timestamp).total_seconds()))
        mark = r.timestamp if mark is None else max(mark, r.timestamp)
    want = sorted((p, b, rows[(p, b)], late[(p, b)], delay[(p, b)]) for (p, b) in late)
    got = sorted(tuple(r) for r in jobs.late_rows_by_bucket(spark, folder).collect())
    assert got == want
    # A row of the last file is late only because earlier files closed its bucket.
    assert (B, dt.datetime(2040, 3, 1, 9, 55), 1, 1, 1201) in want
