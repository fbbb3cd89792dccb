"""Expressions across the columns of one row: sums, statistics, ratios and order statistics.

All are built-in column expressions (higher-order array functions where a fold is
needed), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns; a single missing cell makes the sum missing."""
    return reduce(lambda a, b: a + b, _cols(cols))


def row_stats(cols: Sequence[str | Column]) -> dict[str, Column]:
    """Count, min, max, mean and sample std across the non-NULL cells of a row."""
    present = F.array_compact(F.array(*_cols(cols)))
    n = F.size(present)
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / n
    squares = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return {"n": n.cast("int"),
            "min": F.array_min(present), "max": F.array_max(present),
            "mean": F.when(n > 0, mean),
            "std": F.when(n > 1, F.sqrt(squares / (n - 1)))}


def row_min_max_ratio(cols: Sequence[str | Column]) -> Column:
    """Row minimum over row maximum (missing cells skipped; NULL when the maximum is 0)."""
    c = _cols(cols)
    return F.try_divide(F.least(*c).cast("double"), F.greatest(*c).cast("double"))


def row_nth_largest(cols: Sequence[str | Column], n: int) -> Column:
    """The ``n``-th largest present value of the row (1-based); NULL when the row has fewer."""
    ordered = F.sort_array(F.array_compact(F.array(*_cols(cols))), asc=False)
    return F.get(ordered, n - 1)
