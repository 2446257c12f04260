"""Each job with a reference SQL statement gives the same rows as DuckDB on the same tables."""

import duckdb
import pytest

from oplens.plans import jobs
from oplens.plans.reference_sql import reference_sql
from oplens.testing import multiset_diff

TABLES = ["operation_logs", "log_csv_lines", "generator_csv_lines", "legacy_operation_logs", "metric_points",
          "query_catalog", "hot_tenant_logs"]
# Jobs that write a store or run streams are slower; they run on the smallest scale.
NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, f"{data_root}/sf0.001").collect()]
    want = duck.execute(reference_sql()[name]).fetchall()
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
