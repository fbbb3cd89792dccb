"""Order-free comparison of result rows, with floats compared to six significant digits."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v * (1 + 1e-12):.6g}")  # so that values halfway between two roundings go one way
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(got, want) -> None:
    a, b = bag(got), bag(want)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} rows vs {sum(b.values())}; "
                             f"unexpected {extra}; missing {missing}")
