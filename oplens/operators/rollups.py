"""The four rollups: building, merging, compacting and finalizing states.

A rollup keys rows by project and time bucket (and operation for the
per-operation rollups) and keeps mergeable partial states (see
:mod:`oplens.functions.states`). Building from raw rows never depends on
earlier batches, so late rows simply add another state row to their old
bucket; readers merge before finalizing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.functions import states as S
from oplens.schema import ROLLUPS_BY_NAME, RollupSpec


def keyed_rows(logs: DataFrame, spec: RollupSpec, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Project raw rows onto a rollup's keys and the columns its states read."""
    cols: list[Column] = [*[F.col(c) for c in extra_keys], F.col("project_id"),
                          C.bucket_start("timestamp", spec.grain_seconds).alias("time_bucket")]
    if spec.per_operation:
        # Project the key before grouping: the name is reused for the alias.
        cols.append(C.operation_key().alias("operation_name"))
    if spec.column:
        cols.append(F.col(spec.column))
    cols += [F.col(m.column) for m in S.measures(spec)]
    cols.append(C.is_error().alias("_err"))
    return logs.select(*cols)


def build_states(logs: DataFrame, spec: RollupSpec, mode: str = S.EXACT,
                 k: int = S.DEFAULT_SKETCH_K, extra_keys: Sequence[str] = ()) -> DataFrame:
    """State rows of one batch of raw rows: one per key and, in exact mode, one per distinct value of it.

    ``extra_keys`` are input columns kept as leading keys, for example a
    ``batch`` column to build the states of many batches in one job.
    """
    if mode not in S.QUANTILE_MODES:
        raise ValueError(f"unknown quantile mode {mode!r}")
    rows = keyed_rows(logs, spec, extra_keys)
    keys = [*extra_keys, *spec.keys]
    return _build_sketch(rows, spec, k, keys) if mode == S.SKETCH else _build_exact(rows, spec, keys)


def _build_sketch(rows: DataFrame, spec: RollupSpec, k: int, keys: list[str]) -> DataFrame:
    # One aggregation: sums, counts and maxima are codegen'd; KLL sketches
    # aggregate partially on the map side.
    aggs: list[Column] = []
    for m in S.measures(spec):
        x = F.col(m.column)
        if m.avg:
            aggs += [F.sum(x).alias(f"{m.column}_sum"), F.count(x).alias(f"{m.column}_n")]
        if m.max:
            aggs.append(F.max(x).alias(f"{m.column}_max"))
        if m.quantiles:
            aggs.append(F.expr(f"kll_sketch_agg_bigint(`{m.column}`, {k})").alias(f"{m.column}_q"))
    aggs += [F.count_if(F.col("_err")).alias("err_count"), F.count(F.lit(1)).alias("count")]
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *S.state_columns(spec, S.SKETCH))


def _build_exact(rows: DataFrame, spec: RollupSpec, keys: list[str]) -> DataFrame:
    """Exact states from one scan and one aggregation.

    Each row is exploded into one entry for the scalar states and one per
    column with quantiles. The aggregation groups by key, measure and value,
    which spreads a hot key over tasks and counts repeated values before the
    shuffle.
    """
    ms = S.measures(spec)
    scalars = [m.column for m in ms] + ["_err"]
    entries = [F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("bigint").alias("value"),
                        F.lit(1).alias("_row"), *scalars)]
    for m in ms:
        if m.quantiles:
            entries.append(F.struct(F.lit(m.column).alias("measure"), F.col(m.column).alias("value"),
                                    F.lit(None).cast("int").alias("_row"),
                                    *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in scalars]))
    exploded = rows.select(*keys, F.inline(F.array(*entries))).where("measure IS NULL OR value IS NOT NULL")
    aggs: list[Column] = [F.count("value").alias("n"), F.count_if("_err").alias("err_count"), F.count("_row").alias("count")]
    for m in ms:
        aggs += [F.sum(m.column).alias(f"{m.column}_sum"), F.count(m.column).alias(f"{m.column}_n"),
                 F.max(m.column).alias(f"{m.column}_max")]
    return exploded.groupBy(*keys, "measure", "value").agg(*aggs).select(*keys, *S.state_columns(spec))


def merge_states(states: DataFrame, spec: RollupSpec, mode: str = S.EXACT,
                 keys: Sequence[str] | None = None, k: int = S.DEFAULT_SKETCH_K, wide_sums: bool = False,
                 levels: Mapping[str, Sequence[float]] | None = None) -> DataFrame:
    """Fold all state rows with equal keys into one row per key: scalar states and quantiles.

    Quantiles are those of the rollup, or ``levels`` by measured column. The
    states are read several times, so they should be stored, not computed.
    """
    return states.sparkSession.sql(
        S.merged_sql(spec, mode, "{states}", list(keys or spec.keys), k, wide_sums, levels), states=states)


def finalize_states(merged: DataFrame, spec: RollupSpec, keys: Sequence[str] | None = None) -> DataFrame:
    """Turn merged rows (one per key) into client numbers."""
    return merged.select(*(keys or spec.keys), *[F.expr(e).alias(a) for e, a in S.finalize_exprs(spec)])


def finalize_rollup(states: DataFrame, spec: RollupSpec, mode: str = S.EXACT,
                    k: int = S.DEFAULT_SKETCH_K) -> DataFrame:
    """Merge, then finalize: what a client view of a rollup returns."""
    return finalize_states(merge_states(states, spec, mode, k=k), spec)


def compact_states(states: DataFrame, spec: RollupSpec, mode: str = S.EXACT,
                   k: int = S.DEFAULT_SKETCH_K, places: Sequence[str] = ()) -> DataFrame:
    """One state row per key, equivalent to all its partial rows.

    In exact mode the value rows are folded in the same aggregation, to one
    per key, measure and distinct value.

    ``places`` are input columns that follow from the keys. With them each task
    gets a range of places and keys, so that its rows can be written to a folder
    per place without a second shuffle. A large key still spreads over tasks.
    """
    by = [*places, *spec.keys]
    aggs = [F.expr(e).alias(a) for e, a in S.merge_exprs(spec)]
    if mode == S.SKETCH:
        aggs += [F.expr(f"kll_merge_agg_bigint({m.column}_q, {k})").alias(f"{m.column}_q")
                 for m in S.measures(spec) if m.quantiles]
    else:
        by += ["measure", "value"]
        aggs.append(F.sum("n").alias("n"))
    if places:
        states = states.repartitionByRange(*by)
    return states.groupBy(*by).agg(*aggs).select(*spec.keys, *S.state_columns(spec, mode))


def differing_keys(states: DataFrame, truth: DataFrame, spec: RollupSpec, mode: str = S.EXACT) -> DataFrame:
    """Keys whose states don't add up to those of ``truth``, with both counts (0 where a key is missing).

    All sums, maxima and counts are compared, and in exact mode how often each value occurs. So equal states
    finalize to equal figures.
    """
    values = [] if mode == S.SKETCH else ["measure", "value"]
    columns = S.scalar_columns(spec) + ["n"] * bool(values)
    sides = [df.select(*spec.keys, *values, *columns, F.lit(side).alias("_side")) for side, df in enumerate((states, truth))]
    merged = sides[0].unionByName(sides[1]).groupBy(*spec.keys, *values).agg(*[
        (F.max if c.endswith("_max") else F.sum)(F.when(F.col("_side") == side, F.col(c))).alias(f"{c}_{side}")
        for c in columns for side in (0, 1)])
    unlike = F.lit(False)
    for c in columns:
        unlike = unlike | ~F.col(f"{c}_0").eqNullSafe(F.col(f"{c}_1"))
    return (merged.groupBy(*spec.keys).agg(F.bool_or(unlike).alias("_unlike"), F.coalesce(F.sum("count_0"), F.lit(0)).alias("stored_count"),
                                           F.coalesce(F.sum("count_1"), F.lit(0)).alias("raw_count"))
            .where("_unlike").drop("_unlike"))


def rollup(logs: DataFrame, name: str, mode: str = S.EXACT, k: int = S.DEFAULT_SKETCH_K) -> DataFrame:
    """Finalized rollup ``name`` ('5m', '1h', '5m_per_op', '1h_per_op') of raw rows."""
    spec = ROLLUPS_BY_NAME[name]
    return finalize_rollup(build_states(logs, spec, mode, k), spec, mode, k)


def rebucket(states: DataFrame, spec: RollupSpec, grain: str | int) -> DataFrame:
    """Move state rows to a coarser bucket: 'day' or a width in seconds.

    Only valid when the coarse bucket is a union of the state's buckets.
    """
    if grain == "day":
        bucket = C.day_of("time_bucket").alias("day")
        return states.withColumn("day", bucket)
    return states.withColumn("time_bucket", C.bucket_start("time_bucket", int(grain)))


def in_range(states: DataFrame, spec: RollupSpec, start: str, end: str) -> DataFrame:
    """State rows of ``[start, end)``; bounds within a bucket are refused, as a state cannot be split."""
    width = 3600 if spec.name.startswith("1h") else 300
    for bound in (start, end):
        at = datetime.fromisoformat(bound)
        if (at - datetime.min).total_seconds() % width:
            raise ValueError(f"{bound} is not a bucket bound of {spec.table}")
    return states.where((F.col("time_bucket") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("time_bucket") < F.lit(end).cast("timestamp_ntz")))


def summarize_range(states: DataFrame, spec: RollupSpec, start: str, end: str,
                    mode: str = S.EXACT, grain: str | int | None = None,
                    k: int = S.DEFAULT_SKETCH_K) -> DataFrame:
    """Merge states over the bucket-aligned range ``[start, end)``.

    ``grain`` coarsens the time key ('day' or seconds); ``None`` merges the
    whole range into one row per project (and operation). Sums are widened
    to decimal so that long ranges cannot overflow.
    """
    picked = in_range(states, spec, start, end)
    base = [c for c in spec.keys if c != "time_bucket"]
    if grain is None:
        keys = base
    elif grain == "day":
        picked = rebucket(picked, spec, "day")
        keys = base + ["day"]
    else:
        picked = rebucket(picked, spec, grain)
        keys = base + ["time_bucket"]
    merged = merge_states(picked, spec, mode, keys=keys, k=k, wide_sums=True)
    return finalize_states(merged, spec, keys)


def quantile_profile(states: DataFrame, spec: RollupSpec, keys: Sequence[str], column: str,
                     probs: Sequence[float] = (0.5, 0.9, 0.95, 0.99), mode: str = S.EXACT) -> DataFrame:
    """Several quantile levels of ``column`` per group of ``keys``, merged from states."""
    merged = merge_states(states, spec, mode, keys, levels={column: probs})
    return merged.select(*keys, F.col(f"{column}_n").alias("n"), *[
        F.col(S.quantile_column(column, p)).alias(S.quantile_column("", p).lstrip("_")) for p in probs])
