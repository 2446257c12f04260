"""Mergeable aggregate states and the SQL that merges and finalizes them.

A rollup stores *partial* states: each batch appends its own state rows, and
readers merge the rows of a key before turning them into numbers. The
statements are kept as SQL text so that one definition serves DataFrame
code and the published catalog views.

State columns per measured column ``x``:

* average: ``x_sum`` and ``x_n`` (sum and count of non-null values)
* maximum: ``x_max``
* quantiles, in sketch mode: ``x_q``, a KLL sketch (``binary``)

plus ``err_count`` and ``count``. In exact mode, a key has one such row and
beside it one row per distinct value: ``measure`` names the column, ``value``
is the value and ``n`` how often it occurred. On these value rows the counts
are 0 and the sums NULL, so plain ``sum`` and ``max`` over all rows of a key
are right, and so is ``percentile(value, 0.99, n)`` over those of a measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from oplens.functions.quantiles import quantile_of, ranked_values_sql, value_at
from oplens.schema import RollupSpec

EXACT = "exact"
SKETCH = "sketch"
QUANTILE_MODES = (EXACT, SKETCH)

# KLL accuracy parameter. With k = 800 the normalized rank error of a merged
# sketch stays far below 1%, while a sketch stays a few kilobytes.
DEFAULT_SKETCH_K = 800

VALUE_COLUMNS = ["measure", "value", "n"]


@dataclass(frozen=True)
class Measure:
    """A measured column and which of its states a rollup keeps."""

    column: str
    avg: bool = True
    max: bool = False
    quantiles: tuple[float, ...] = ()


def measures(spec: RollupSpec) -> list[Measure]:
    """The measured columns of a rollup."""
    if spec.per_operation or spec.column:
        return [Measure("latency", avg=True, max=False, quantiles=(0.9, 0.99))]
    return [
        Measure("request_size", avg=True),
        Measure("response_size", avg=True, max=True, quantiles=(0.9, 0.99)),
        Measure("latency", avg=True, max=True, quantiles=(0.9, 0.99)),
    ]


def scalar_columns(spec: RollupSpec) -> list[str]:
    """Names of the sums, counts and maxima of a rollup."""
    cols: list[str] = []
    for m in measures(spec):
        if m.avg:
            cols += [f"{m.column}_sum", f"{m.column}_n"]
        if m.max:
            cols.append(f"{m.column}_max")
    return cols + ["err_count", "count"]


def state_columns(spec: RollupSpec, mode: str = EXACT) -> list[str]:
    """Names of the state columns of a rollup, after its keys."""
    sketches = [f"{m.column}_q" for m in measures(spec) if m.quantiles]
    return scalar_columns(spec) + (sketches if mode == SKETCH else VALUE_COLUMNS)


def quantile_column(column: str, p: float) -> str:
    """Name of a quantile column: latency at 0.9 -> latency_p90, at 0.5 -> latency_p50."""
    return f"{column}_p" + f"{p:.4f}".split(".")[1].rstrip("0").ljust(2, "0")


def _levels(spec: RollupSpec) -> dict[str, tuple[float, ...]]:
    return {m.column: m.quantiles for m in measures(spec) if m.quantiles}


def merge_exprs(spec: RollupSpec, wide_sums: bool = False) -> list[tuple[str, str]]:
    """Aggregate expressions that fold the scalar states of a key, as (sql, alias) pairs.

    ``wide_sums`` widens sums to ``decimal(38,0)`` for merges over long
    ranges, where a ``bigint`` sum of maximal 32-bit values could overflow.
    """
    out = []
    for c in scalar_columns(spec):
        if c.endswith("_max"):
            out.append((f"max({c})", c))
        elif c.endswith("_sum") and wide_sums:
            out.append((f"sum(CAST({c} AS DECIMAL(38,0)))", c))
        else:
            out.append((f"sum(`{c}`)", c))
    return out


def merged_sql(spec: RollupSpec, mode: str, source: str, keys: Sequence[str], k: int = DEFAULT_SKETCH_K,
               wide_sums: bool = False, levels: Mapping[str, Sequence[float]] | None = None) -> str:
    """Query that merges all state rows of ``source`` with equal ``keys`` into one row.

    Its columns are the keys, the scalar states and one ``<column>_p<level>``
    per quantile: those of the rollup, or ``levels`` by measured column.
    """
    levels = _levels(spec) if levels is None else levels
    names = ", ".join(f"`{c}`" for c in keys)
    scalars = ", ".join(f"{e} AS `{a}`" for e, a in merge_exprs(spec, wide_sums))
    kept = ", ".join(f"`{c}`" for c in scalar_columns(spec))
    if mode == SKETCH:
        sketches = ", ".join(f"kll_merge_agg_bigint({c}_q, {k}) AS {c}_q" for c in levels)
        figures = ", ".join(f"{sketch_quantile_sql(f'{c}_q', p)} AS {quantile_column(c, p)}"
                            for c, ps in levels.items() for p in ps)
        return f"SELECT {names}, {kept}, {figures} FROM (SELECT {names}, {scalars}, {sketches} FROM {source} GROUP BY {names})"
    ranked = ranked_values_sql(source, [*keys, "measure"], sorted({p for ps in levels.values() for p in ps}))
    none = ", ".join(f"NULL AS `{c}`" for c in scalar_columns(spec))
    parts, figures = [], []
    for c, ps in levels.items():
        here = f"measure = '{c}'"
        parts.append(f"max(total) FILTER (WHERE {here}) AS {c}_total")
        for p in ps:
            q = quantile_column(c, p)
            parts += [f"{value_at(p, 'floor')} FILTER (WHERE {here}) AS {q}_lo",
                      f"{value_at(p, 'ceil')} FILTER (WHERE {here}) AS {q}_hi"]
            figures.append(f"{quantile_of(p, f'{q}_lo', f'{q}_hi', f'{c}_total')} AS {q}")
    return (f"SELECT {names}, {kept}, {', '.join(figures)} FROM (SELECT {names}, {scalars}, {', '.join(parts)} FROM ("
            f"SELECT {names}, {kept}, NULL AS measure, NULL AS value, NULL AS total, NULL AS upto FROM {source} WHERE measure IS NULL "
            f"UNION ALL SELECT {names}, {none}, measure, value, total, upto FROM ({ranked})) GROUP BY {names})")


def avg_sql(column: str) -> str:
    """Mean from an average state; NULL when no value was seen."""
    return f"CASE WHEN {column}_n > 0 THEN CAST({column}_sum AS DOUBLE) / {column}_n END"


def sketch_quantile_sql(sketch: str, p: float) -> str:
    """Quantile at level ``p`` from a KLL sketch; NULL for an empty sketch.

    An empty sketch throws when queried, hence the guard.
    """
    return (f"CASE WHEN {sketch} IS NOT NULL AND kll_sketch_get_n_bigint({sketch}) > 0 "
            f"THEN CAST(kll_sketch_get_quantile_bigint({sketch}, CAST({p!r} AS DOUBLE)) AS DOUBLE) END")


def finalize_exprs(spec: RollupSpec) -> list[tuple[str, str]]:
    """Scalar expressions turning a merged row into the client columns.

    Output order follows the client table: averages, maximum and quantiles
    per measured column, then ``err_count`` and ``count``.
    """
    out: list[tuple[str, str]] = []
    for m in measures(spec):
        c = m.column
        if m.avg:
            out.append((avg_sql(c), f"{c}_avg"))
        if m.max:
            out.append((f"{c}_max", f"{c}_max"))
        out += [(quantile_column(c, p), quantile_column(c, p)) for p in m.quantiles]
    return out + [("err_count", "err_count"), ("`count`", "count")]


def client_view_sql(spec: RollupSpec, mode: str, source: str, k: int = DEFAULT_SKETCH_K) -> str:
    """SQL of a client view: merge the state rows of each key, then finalize."""
    keys = ", ".join(f"`{c}`" for c in spec.keys)
    final = ", ".join(f"{e} AS `{a}`" for e, a in finalize_exprs(spec))
    return f"SELECT {keys}, {final} FROM ({merged_sql(spec, mode, source, spec.keys, k)})"
