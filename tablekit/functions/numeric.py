"""Numeric expressions: NaN handling and deterministic per-row random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def keyed_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) computed from a seed and the row's values.

    Unlike ``rand``, the value depends only on the seed and the row, so a sample or
    split is the same however the input is partitioned or retried.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), *[_col(c) for c in cols])
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / float(1 << 53)


def flag(cond: Column, as_int: bool = False) -> Column:
    """A condition as a flag where missing input counts as false (optionally 0/1)."""
    f = F.coalesce(cond, F.lit(False))
    return f.cast("int") if as_int else f


def mask_where(c: str | Column, cond: Column) -> Column:
    """The value, or NULL where ``cond`` holds."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(None)).otherwise(_col(c))
