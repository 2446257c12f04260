"""Synthetic log tables: column rules, determinism, catalog draws and a CSV round trip."""

from pyspark.sql import functions as F

from oplens.operators import synthetic as G
from oplens.testing import multiset_diff

START = "2040-01-01 09:51:49"


def _generated(spark, rows=4000, partitions=None, seed=3):
    catalog = G.generate_query_catalog(spark, queries=40, seed=seed)
    return G.generate_logs(spark, catalog, rows=rows, projects=5, rows_per_second=2, start=START, seed=seed,
                           partitions=partitions)


def test_index_rows_is_dense_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 3).alias("x"))
    got = sorted(r._idx for r in G.index_rows(df).collect())
    assert got == list(range(1000))


def test_same_rows_for_any_partitioning(spark):
    one = [tuple(r) for r in _generated(spark, rows=1500, partitions=1).collect()]
    many = [tuple(r) for r in _generated(spark, rows=1500, partitions=9).collect()]
    extra, missing = multiset_diff(one, many)
    assert not extra and not missing


def test_operations_come_from_the_catalog(spark):
    catalog = G.generate_query_catalog(spark, queries=40, seed=3)
    ops = {(r.operation_type, r.operation_name, r.operation_id) for r in catalog.collect()}
    used = {tuple(r) for r in _generated(spark).select("operation_type", "operation_name", "operation_id")
            .distinct().collect()}
    assert used <= ops
    assert len(used) >= 30  # 4000 uniform draws over 40 entries reach nearly all of them
