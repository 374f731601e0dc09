"""Order-insensitive comparison of result rows from two engines."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) + 0.0)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=2e-6)
    if a[0] in ("l", "m") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(left: list, right: list, limit: int = 5) -> list[str]:
    """Differences between two row lists compared as multisets, with a float tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=repr)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
