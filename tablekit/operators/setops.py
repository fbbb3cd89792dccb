"""Bag set operations that keep duplicates where a user of row lists expects them.

``DataFrame.subtract`` removes duplicates and ``exceptAll`` cancels one copy per
match; a list difference instead keeps every copy of an item that the other side
lacks.  That is a null-safe left anti join, which Spark runs as a shuffle (or a
broadcast of a side AQE measures to be small) on all the compared columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_position(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union matched by column position; the names of ``a`` win."""
    return a.union(b)


def union_by_name(a: DataFrame, b: DataFrame, allow_missing: bool = True) -> DataFrame:
    """Bag union matched by column name; a column missing on one side is NULL there."""
    return a.unionByName(b, allowMissingColumns=allow_missing)


def difference(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` whose ``on`` columns (default: all of ``a``) match no row of ``b``.

    NULL matches NULL; every surviving copy of a row is kept.
    """
    cols = list(on) if on is not None else list(a.columns)
    other = b.select(*[F.col(c).alias(f"_b_{c}") for c in cols]).distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(other[f"_b_{c}"]) for c in cols])
    return a.join(other, cond, "left_anti")


def symmetric_difference(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows found on exactly one side (by ``on``), from ``a`` first; aligned by name."""
    return difference(a, b, on).unionByName(difference(b, a, on), allowMissingColumns=True)
