import random

import pytest
from pyspark.sql import functions as F

from oplens.llm.frames import range_buckets


@pytest.mark.parametrize("most_points", [4, 64, 4096])
def test_buckets_follow_the_order_and_stay_small(spark, most_points):
    rng = random.Random(3)
    ids = [rng.randrange(-10**6, 10**6) for _ in range(4000)] + [-2**63, 2**63 - 1, 7, 7, 7]
    df = spark.createDataFrame([(i,) for i in [*ids, None]], "id long")
    rows = df.select("id", range_buckets(df, "id", 20, most_points).alias("b")).collect()
    placed = sorted((r.id, r.b) for r in rows if r.id is not None)
    assert [b for _, b in placed] == sorted(b for _, b in placed)
    assert len(dict(placed)) == len(set(placed))
    assert [r.b for r in rows if r.id is None] == [0]
    if most_points > 4:
        assert df.groupBy(range_buckets(df, "id", 20, most_points)).count().agg(F.max("count")).first()[0] <= 100


def test_equal_and_missing_keys_share_a_bucket(spark):
    df = spark.createDataFrame([(5,)] * 50 + [(None,)] * 3, "id long")
    assert df.select(range_buckets(df, "id", 2, 4)).distinct().count() <= 2
    assert df.limit(0).select(range_buckets(df.limit(0), "id")).count() == 0
