"""Comparison of query results as bags of rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            if math.isnan(v):
                out.append((1, "nan"))
            else:
                out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9) -> bool:
    """Equal values; doubles within relative ``rel`` (``rel=0`` compares exactly)."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if rel == 0:
            return a == b
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False, rel: float = 1e-9) -> None:
    """Fail unless both hold the same rows (in the same order when ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: {len(x)} columns, expected {len(y)}"
        assert all(same_value(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
