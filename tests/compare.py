"""Row-bag comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def norm_rows(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def diff_rows(got, expected, digits=9, show=5):
    """Return None when the bags are equal, else a short description."""
    g = norm_rows(got, digits)
    e = norm_rows(expected, digits)
    if g == e:
        return None
    gs, es = set(g), set(e)
    return (f"{len(g)} rows vs {len(e)} expected; only in result: {sorted(gs - es, key=repr)[:show]}; "
            f"only expected: {sorted(es - gs, key=repr)[:show]}")
