"""Exact quantiles and simple statistics of one column per group of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.functions.quantiles import quantile_of, ranked_values_sql, value_at


def value_histogram_stats(df: DataFrame, keys: Sequence[str], value: str,
                          probs: Sequence[float], *, with_errors: bool = True) -> DataFrame:
    """Per group of ``keys``: exact quantiles and simple statistics of ``value``, a whole number.

    Output columns: ``keys``, ``count`` (rows), ``err_count`` (rows with a
    non-null ``error``, when ``with_errors``), ``n`` (non-null values),
    ``sum`` (``decimal(38,0)``), ``avg``, ``max`` and one ``q{i}`` column per
    level in ``probs`` (NULL when ``n = 0``). The quantiles interpolate
    linearly at position ``p * (n - 1)``. Every aggregation starts before its
    shuffle, and no task holds all values of a group.
    """
    names = ", ".join(f"`{k}`" for k in keys)
    failed = "error IS NOT NULL" if with_errors else "false"
    rows = df.select(*keys, F.col(value).alias("value"), F.expr(failed).alias("failed"))
    counts = rows.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    ends = ", ".join(f"{value_at(p, end)} AS q{i}_{end}" for i, p in enumerate(probs) for end in ("floor", "ceil"))
    quantiles = ", ".join(f"{quantile_of(p, f'q{i}_floor', f'q{i}_ceil', 'n')} AS q{i}" for i, p in enumerate(probs))
    errors = "err_count, " if with_errors else ""
    return df.sparkSession.sql(f"""
        SELECT {names}, `count`, {errors}n, coalesce(`sum`, 0) AS `sum`, CAST(`sum` AS DOUBLE) / nullif(n, 0) AS `avg`, `max`, {quantiles}
        FROM (SELECT {names}, sum(`count`) AS `count`, sum(err_count) AS err_count, sum(n) AS n, max(`sum`) AS `sum`,
                     max(`max`) AS `max`, {ends}
              FROM (SELECT {names}, count(*) AS `count`, count_if(failed) AS err_count, count(value) AS n,
                           CAST(sum(CAST(value AS DECIMAL(20,0))) AS DECIMAL(38,0)) AS `sum`, max(value) AS `max`,
                           NULL AS value, NULL AS total, NULL AS upto
                    FROM {{rows}} GROUP BY {names}
                    UNION ALL
                    SELECT {names}, 0, 0, 0, NULL, NULL, value, total, upto
                    FROM ({ranked_values_sql('{counts}', list(keys), probs)}))
              GROUP BY {names})""", rows=rows, counts=counts)
