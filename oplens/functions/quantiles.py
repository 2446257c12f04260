"""Exact quantiles of very large groups, as SQL over (keys, value, n) rows.

No task ever holds all values of a group. Counts are first summed per range
of 65,536 neighbouring values. Their running totals tell which range holds
the wanted rank. Only the values of that range are then put in order, and
there are at most 65,536 different ones, however large the group is.

The chosen ranges are at least as many as the groups. So they are never
broadcast, even if compressed files make the table look small. They are joined
on one struct of the keys, in which NULLs are equal, and the values then stay
where that join has put them.

A quantile at level ``p`` of ``total`` sorted values lies at position
``p * (total - 1)``, counted from 0. Between two values it is interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

RANGE_BITS = 16


def _position(p: float, total: str = "total") -> str:
    return f"(CAST({p!r} AS DOUBLE) * ({total} - 1))"


def ranked_values_sql(source: str, keys: Sequence[str], levels: Sequence[float]) -> str:
    """The values around the wanted ranks, with how many values of the group come up to them.

    ``source`` has the columns ``keys``, ``value`` (a whole number) and ``n``;
    values may repeat, and rows without a value are left out. The result has
    ``keys``, ``value``, ``total`` (the group's count) and ``upto``.
    """
    names = ", ".join(f"`{c}`" for c in keys)
    fields = ", ".join(f"'k{i}', `{c}`" for i, c in enumerate(keys))
    picked = ", ".join(f"place.k{i} AS `{c}`" for i, c in enumerate(keys))
    wanted = " OR ".join(f"(before <= ceil({_position(p)}) AND before + n > floor({_position(p)}))" for p in levels)
    ranges = (f"SELECT {names}, shiftright(value, {RANGE_BITS}) AS part, sum(n) AS n FROM {source} "
              f"WHERE value IS NOT NULL GROUP BY {names}, shiftright(value, {RANGE_BITS})")
    placed = (f"SELECT {names}, part, n, sum(n) OVER (PARTITION BY {names}) AS total, "
              f"sum(n) OVER (PARTITION BY {names} ORDER BY part) - n AS before FROM ({ranges})")
    values = (f"SELECT /*+ MERGE(p) */ s.place, p.total, p.before, s.value, sum(s.n) AS n "
              f"FROM (SELECT named_struct({fields}, 'part', shiftright(value, {RANGE_BITS})) AS place, value, n FROM {source} "
              f"WHERE value IS NOT NULL) s "
              f"JOIN (SELECT named_struct({fields}, 'part', part) AS place, total, before FROM ({placed}) WHERE {wanted}) p "
              f"ON s.place = p.place GROUP BY s.place, p.total, p.before, s.value")
    return (f"SELECT {picked}, value, total, before + sum(n) OVER (PARTITION BY place ORDER BY value) AS upto "
            f"FROM ({values})")


def value_at(p: float, end: str) -> str:
    """Aggregate over ranked values: the one at the position's ``floor`` or ``ceil``."""
    return f"min(CASE WHEN upto > {end}({_position(p)}) THEN value END)"


def quantile_of(p: float, low: str, high: str, total: str) -> str:
    """The quantile between the values at both ends of its position; NULL for an empty group.

    The position has no more decimals than ``p``, so neither has the quantile
    of whole numbers: rounding removes only floating-point noise.
    """
    at = _position(p, total)
    decimals = len(repr(float(p)).split(".")[1])
    return (f"CASE WHEN {low} = {high} THEN CAST({low} AS DOUBLE) "
            f"ELSE round((ceil({at}) - {at}) * {low} + ({at} - floor({at})) * {high}, {decimals}) END")
