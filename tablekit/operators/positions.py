"""Row-position operators: take, slice, every n-th row, reverse, mask, zip and diagonals.

A Spark table has no row order, so every operator here takes the order explicitly
(``order``: column names or sort expressions forming a total order) and works on
the 0-based position that :func:`tablekit.operators.ordering.row_index` attaches.
``row_index`` range-partitions on the whole order, so no operator here pulls the
table into one task; the only values brought to the driver are the row count and
the caller's own position lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.numeric import mask_where
from tablekit.operators.ordering import OrderSpec, row_index


def _resolve(i: int | None, n: int, default: int) -> int:
    """Python slice semantics for one bound: None gives ``default``, negatives count from the end."""
    if i is None:
        return default
    if i < 0:
        return max(n + i, 0)
    return min(i, n)


def take_positions(df: DataFrame, order: OrderSpec, positions: Sequence[int], pos_col: str = "pos") -> DataFrame:
    """Rows at the given 0-based positions (negative positions count from the end)."""
    indexed = row_index(df, order, pos_col)
    wanted = [int(p) for p in positions]
    if any(p < 0 for p in wanted):
        n = indexed.count()
        wanted = [p + n if p < 0 else p for p in wanted]
    return indexed.where(F.col(pos_col).isin(wanted))


def slice_rows(df: DataFrame, order: OrderSpec, start: int | None = None, stop: int | None = None,
               pos_col: str = "pos") -> DataFrame:
    """Rows in the half-open position range ``[start, stop)``, with Python slice rules."""
    indexed = row_index(df, order, pos_col)
    if (start is not None and start < 0) or (stop is not None and stop < 0):
        n = indexed.count()
        start, stop = _resolve(start, n, 0), _resolve(stop, n, n)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(pos_col) >= start)
    if stop is not None:
        cond = cond & (F.col(pos_col) < stop)
    return indexed.where(cond)


def range_counts(df: DataFrame, column: str, width: int) -> DataFrame:
    """Rows per range of ``width`` of a whole-number column, and rows in all ranges before it.

    Rows without a value come first.  The result (``range``, ``rows``, ``before``) has one row per
    range in use; stored once, it serves any number of :func:`rows_between` calls.
    """
    counts = df.groupBy(F.floor(F.col(column) / width).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def rows_between(df: DataFrame, ranges: DataFrame, order: Sequence[str], width: int, start: int, stop: int,
                 pos_col: str = "pos") -> DataFrame:
    """Rows at the positions ``[start, stop)`` of ``order``, without numbering the whole table.

    ``ranges`` are the :func:`range_counts` of the first column of ``order``.  Only the ranges that
    hold these positions are read, a filter that reaches the file scan, and only they are sorted.
    """
    held = ranges.where((F.col("before") < stop) & (F.col("before") + F.col("rows") > start)).agg(
        F.min("range").alias("first"), F.max("range").alias("last"), F.min("before").alias("before"),
        F.count_if(F.col("range").isNull()).alias("missing")).first()
    value = F.col(order[0])
    inside = (value >= (held["first"] or 0) * width) & (value < ((held["last"] or 0) + 1) * width)
    if held["first"] is None:
        inside = F.lit(False)
    part = df.where(inside | value.isNull() if held["missing"] else inside)
    placed = row_index(part, order, pos_col).withColumn(pos_col, F.col(pos_col) + (held["before"] or 0))
    return placed.where((F.col(pos_col) >= start) & (F.col(pos_col) < stop))


def every_nth_row(df: DataFrame, order: OrderSpec, n: int, pos_col: str = "pos") -> DataFrame:
    """Rows n, 2n, 3n, ... counted from 1 (positions n-1, 2n-1, ...)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return row_index(df, order, pos_col).where((F.col(pos_col) + 1) % n == 0)


def reverse_rows(df: DataFrame, order: OrderSpec, pos_col: str = "pos") -> DataFrame:
    """The rows in reverse order: ``pos`` of the last row becomes 0."""
    indexed = row_index(df, order, "_fwd")
    n = indexed.count()
    return indexed.withColumn(pos_col, F.lit(n - 1) - F.col("_fwd")).drop("_fwd")


def mask_positions(df: DataFrame, order: OrderSpec, columns: Sequence[str] | None = None,
                   positions: Sequence[int] | None = None, start: int | None = None, stop: int | None = None,
                   pos_col: str = "pos") -> DataFrame:
    """Set cells to NULL in ``columns`` (every column when None) for chosen rows.

    Rows are chosen by a list of positions or by the half-open range ``[start, stop)``.
    """
    indexed = row_index(df, order, pos_col)
    if positions is not None:
        chosen = F.col(pos_col).isin([int(p) for p in positions])
    else:
        chosen = F.lit(True)
        if start is not None:
            chosen = chosen & (F.col(pos_col) >= start)
        if stop is not None:
            chosen = chosen & (F.col(pos_col) < stop)
    targets = set(columns) if columns is not None else set(df.columns)
    return indexed.select(*[F.when(chosen, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                            if c in targets else F.col(c) for c in df.columns], pos_col)


def hide_every_nth(df: DataFrame, columns: Sequence[str], n: int, group_cols: Sequence[str],
                   order: OrderSpec, truth_suffix: str = "_hidden") -> DataFrame:
    """Hide every ``n``-th present value of each column within its group, for tests of how well gaps are filled.

    Present values are counted from 1 in ``order``; those at n, 2n, 3n, ... become NULL and stand in
    ``<column><truth_suffix>`` instead.  Every column is counted for itself, all in one window, so
    a group must fit one task.
    """
    so_far = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chosen = df.withColumns({f"_n_{c}": F.count(c).over(so_far) % n == 0 for c in columns})
    hidden = {c: F.col(c).isNotNull() & F.col(f"_n_{c}") for c in columns}
    return chosen.select(*[mask_where(c, hidden[c]).alias(c) if c in hidden else F.col(c) for c in df.columns],
                         *[mask_where(c, ~hidden[c]).alias(f"{c}{truth_suffix}") for c in columns])


def zip_by_position(left: DataFrame, left_order: OrderSpec, right: DataFrame, right_order: OrderSpec,
                    pos_col: str = "pos") -> DataFrame:
    """Put two tables side by side by position; the shorter side is padded with NULLs.

    Column names must not clash apart from ``pos_col``.  Both sides are numbered by
    range-partitioned row indexes and joined on the position, a shuffle join on a
    unique key, so no key is hot.
    """
    clash = (set(left.columns) & set(right.columns)) - {pos_col}
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    return row_index(left, left_order, pos_col).join(row_index(right, right_order, pos_col), pos_col, "full")


def zero_diagonals(df: DataFrame, order: OrderSpec, columns: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Set column ``i`` of ``columns`` to 0 where ``pos == i`` or ``n - 1 - pos == i``.

    The first diagonal runs down from the top-left cell, the second up from the
    bottom-left cell.
    """
    indexed = row_index(df, order, pos_col)
    n = indexed.count()
    index = {c: i for i, c in enumerate(columns)}
    pos = F.col(pos_col)

    def zeroed(c: str):
        i = index[c]
        return F.when((pos == i) | (F.lit(n - 1) - pos == i), F.lit(0).cast(df.schema[c].dataType)) \
            .otherwise(F.col(c)).alias(c)

    return indexed.select(*[zeroed(c) if c in index else F.col(c) for c in df.columns], pos_col)


def stack_columns(df: DataFrame, order: OrderSpec, columns: Sequence[str], value_col: str = "value",
                  source_col: str = "source", pos_col: str = "pos") -> DataFrame:
    """Put ``columns`` end to end in one column; position ``k * n + pos`` for column ``k``.

    The values must share a type.  Each row emits one output row per column, so the
    work is a narrow explode after one row index, with no further shuffle.
    """
    indexed = row_index(df, order, "_row")
    n = indexed.count()
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(c).alias("src"), F.col(c).alias("v"))
                      for k, c in enumerate(columns)])
    return (indexed.select("_row", F.explode(pairs).alias("_p"))
            .select((F.col("_p.k") * F.lit(n) + F.col("_row")).alias(pos_col),
                    F.col("_p.src").alias(source_col), F.col("_p.v").alias(value_col)))
