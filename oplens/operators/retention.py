"""Retention: expiring raw rows and rollup states, and downsampling metrics by age.

Expiry never reads the clock: every job takes an explicit ``as_of``
instant. A row is kept while ``time + ttl > as_of`` in calendar arithmetic,
so month-end clamping applies (2040-01-30 12:00 + 1 month = 2040-02-29 12:00).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.functions import columns as C


def oldest_kept_period(as_of: str, ttl: str, unit: str) -> Column:
    """Earliest storage period that can still hold a kept row.

    A row in period P is at most ``P + 1 unit`` (exclusive) old, so a whole
    period is expired when even its last instant has expired. Used to
    prune directories before any row is read.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {ttl}")
    # Month subtraction can clamp, so step back one more day to stay safe.
    return C.period_of(cutoff - F.expr("INTERVAL 1 DAY"), unit)


@dataclass(frozen=True)
class DownsampleRule:
    """A metric-name pattern, a reducer and bucket widths by age.

    ``tiers`` lists ``(min_age_seconds, precision_seconds)``; a point takes
    the precision of the largest ``min_age`` not above its age.
    ``contains`` is matched case-sensitively against the metric name, as a
    regular expression if ``pattern`` is true; ``None`` matches every name.
    """

    contains: str | None
    reducer: str  # 'max', 'min' or 'any'
    tiers: tuple[tuple[int, int], ...]
    pattern: bool = False

    def matches(self) -> Column:
        if self.contains is None:
            return F.lit(True)
        return F.col("metric").rlike(self.contains) if self.pattern else F.col("metric").contains(self.contains)


# Downsampling rules, checked in order; the first match applies.
# click_cost: any value, hourly while younger than a day, then per minute.
# default: maximum, per minute for an hour, 5 minutes for a day, then hourly.
DEFAULT_RULES: tuple[DownsampleRule, ...] = (
    DownsampleRule("click_cost", "any", ((0, 3600), (86400, 60))),
    DownsampleRule(None, "max", ((0, 60), (3600, 300), (86400, 3600))),
)


def _precision(rule: DownsampleRule, age: Column) -> Column:
    tiers = sorted(rule.tiers, reverse=True)
    expr = None
    for min_age, precision in tiers:
        cond = age >= F.lit(min_age * 1_000_000)
        expr = F.when(cond, F.lit(precision)) if expr is None else expr.when(cond, F.lit(precision))
    return expr.otherwise(F.lit(tiers[-1][1]))


def downsample_by_age(points: DataFrame, as_of: str,
                      rules: tuple[DownsampleRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Downsample ``(metric, ts, value)`` points: per metric, precision and bucket.

    ``value`` is the rule's reducer over the non-null values of the bucket
    (NULL only when all are NULL); ``points`` counts rows. One aggregation:
    the rule index, precision and bucket are computed per row first.
    """
    age = F.greatest(F.timestamp_diff("MICROSECOND", F.col("ts"), F.lit(as_of).cast("timestamp_ntz")),
                     F.lit(0))
    rule_idx = None
    precision = None
    for i, r in enumerate(rules):
        match = r.matches()
        rule_idx = F.when(match, F.lit(i)) if rule_idx is None else rule_idx.when(match, F.lit(i))
        precision = (F.when(match, _precision(r, age)) if precision is None
                     else precision.when(match, _precision(r, age)))
    tagged = points.select("metric", "ts", "value", rule_idx.alias("_rule"), precision.cast("int").alias("precision_s"))
    tagged = tagged.withColumn("bucket", C.bucket_start("ts", F.col("precision_s")))
    value = None
    for i, r in enumerate(rules):
        if r.reducer in ("max", "min"):
            red = (F.max if r.reducer == "max" else F.min)(F.when(F.col("_rule") == i, F.col("value")))
        elif r.reducer == "any":
            # Deterministic "any": the earliest non-null value of the bucket
            # (the smallest one among points sharing that instant).
            red = F.min_by(F.when(F.col("_rule") == i, F.col("value")),
                           F.when((F.col("_rule") == i) & F.col("value").isNotNull(),
                                  F.struct(F.col("ts"), F.col("value"))))
        else:
            raise ValueError(f"unknown reducer {r.reducer!r}")
        value = red if value is None else F.coalesce(value, red)
    return (tagged.groupBy("metric", "precision_s", "bucket")
            .agg(value.alias("value"), F.count(F.lit(1)).alias("points")))


def applied_rule(rules: tuple[DownsampleRule, ...]) -> Column:
    """Number, from 1, of the first rule that matches a metric; NULL if none does."""
    return F.coalesce(*[F.when(r.matches(), F.lit(i)) for i, r in enumerate(rules, start=1)])
