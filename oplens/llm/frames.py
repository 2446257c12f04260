"""Steps shared by the corpus operators: stored work tables, range buckets and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oplens.session import new_work_dir

#: Most split points that are found exactly, and most buckets that an ordered table is split into.
MOST_POINTS, MOST_BUCKETS = 4096, 1 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result has a short plan, is computed once however often it is used,
    and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def range_buckets(df: DataFrame, key: str, rows_per_bucket: int = 2000, most_points: int = MOST_POINTS) -> Column:
    """An expression that puts rows into numbered buckets by ascending ``key``, an integer column.

    Split points are approximate quantiles of the whole column, so buckets
    hold about equally many rows. Where more than ``most_points`` are needed,
    the values between two of them are split evenly, up to MOST_BUCKETS in
    all. Equal keys share a bucket; a null key falls into bucket 0.
    """
    rows, least, greatest = df.agg(F.count(key), F.min(key), F.max(key)).first()
    buckets = max(1, min(MOST_BUCKETS, -(-rows // rows_per_bucket)))
    if buckets == 1:
        return F.lit(0)
    ranges = min(buckets, most_points)
    shares = [i / ranges for i in range(1, ranges)]
    points = sorted(set(df.agg(F.percentile_approx(key, shares, 20 * most_points)).first()[0]))
    runs = [points[i:i + 64] for i in range(0, len(points), 64)]
    # The number of split points up to the key, found in two steps: whole runs first, then within one run.
    full = F.size(F.filter(F.lit([run[-1] for run in runs]), lambda p: p <= F.col(key)))
    rest = F.size(F.filter(F.get(F.array(*[F.lit(run) for run in runs]), full), lambda p: p <= F.col(key)))
    bucket, parts = full * 64 + F.greatest(rest, F.lit(0)), -(-buckets // ranges)
    if parts > 1:
        edges = F.lit([float(p) for p in (least, *points, greatest)])
        low, high = F.get(edges, bucket), F.get(edges, bucket + 1)
        part = F.when(high > low, F.floor((F.col(key).cast("double") - low) / (high - low) * parts)).otherwise(0)
        bucket = bucket * parts + F.least(part, F.lit(parts - 1)).cast("int")
    return F.when(F.col(key).isNull(), 0).otherwise(bucket)


def running_total(df: DataFrame, groups: list[str], bucket: str, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the group.

    ``bucket`` must follow the order of the rows and hold no nulls, nor may
    ``groups``. Only sums per bucket meet in one task, never the rows of a
    group. ``df`` is read twice, so pass a stored table.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
             .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    return (df.join(bases, keys)
            .withColumn(out, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_base"))
