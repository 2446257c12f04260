"""Helpers to compare a job's DataFrame with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples, floats rounded to ``digits``."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def multiset_diff(got, want, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in ``got``, rows only in ``want``)."""
    g, w = normalize_rows(got, digits), normalize_rows(want, digits)
    return g - w, w - g
