"""Order-insensitive comparison of result rows from Spark and DuckDB, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

REL, ABS = 1e-9, 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return float(v)
    return v


def _key(row):
    return repr(tuple(round(x, 2) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return []
    unmatched_a = [x for x in a if not any(_close(x, y) for y in b)] if len(a) < 20000 else a[:limit]
    unmatched_b = [y for y in b if not any(_close(x, y) for x in a)] if len(b) < 20000 else b[:limit]
    if not unmatched_a and not unmatched_b and len(a) == len(b):
        return []
    out = [f"rows spark={len(a)} duckdb={len(b)}"]
    out += [f"only spark: {r}" for r in unmatched_a[:limit]]
    out += [f"only duckdb: {r}" for r in unmatched_b[:limit]]
    return out
