"""Positional operators that stay distributed: row numbers, ranks, neighbours, top-k.

A window with no ``partitionBy`` moves every row into one task, and a window
partitioned by a hot key (one user holding a third of the rows) does the same for
that key.  The operators here avoid both:

* the input is range-partitioned on the *whole* sort key, so a hot leading key is
  split across many partitions, sorted inside each partition and written once to
  the shared checkpoint folder (so every later pass sees the same partitions);
* ``monotonically_increasing_id`` then numbers rows inside each sorted partition;
* a table with one row per partition (bounded by the partition count) turns local
  numbers into global positions.

Neighbours of a row need no global position: groups go through one window, and only
very long groups are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.skew import frequent_keys, mark_frequent
from tablekit.session import ensure_checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

OrderSpec = Sequence[str | Column]


def _sort_exprs(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def sorted_partitions(df: DataFrame, order: OrderSpec, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order`` and materialise it.

    Adds ``_part`` (partition number, ascending with the order) and ``_local``
    (0-based row number inside the partition).  The result is checkpointed to the
    shared folder so that several passes over it see identical partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    exprs = _sort_exprs(order)
    n = _num_partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *exprs)
              .sortWithinPartitions(*exprs)
              .withColumn("_mid", F.monotonically_increasing_id()))
    stored = ranged.checkpoint(eager=True)
    return (stored
            .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
            .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
            .drop("_mid"))


def _partition_offsets(parts: DataFrame) -> DataFrame:
    """One row per non-empty partition: rows before it and rows in it."""
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))


def row_index(df: DataFrame, order: OrderSpec, pos_col: str = "pos",
              num_partitions: int | None = None) -> DataFrame:
    """Attach a consecutive 0-based position following ``order``.

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.col('n').desc()``; it should be a total order, otherwise tied rows get
    distinct positions in an arbitrary but consistent order.
    """
    parts = sorted_partitions(df, order, num_partitions)
    offsets = F.broadcast(_partition_offsets(parts).select("_part", "_offset"))
    return (parts.join(offsets, "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def group_index(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], pos_col: str = "pos",
                size_col: str = "group_size", num_partitions: int | None = None) -> DataFrame:
    """Attach each row's 0-based position within its group and the number of rows in the group.

    A group of any size spreads over many tasks: rows are range-partitioned on ``group_cols``
    and ``order`` together, and a table of one row per group and partition carries the
    positions from one partition to the next.  NULL keys form a group of their own.
    """
    parts = sorted_partitions(df, [*group_cols, *order], num_partitions)
    pieces = parts.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(F.col("_part").alias("_at"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                           (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(group).alias(size_col))
    same = F.col("_part") == F.col("_at")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (parts.join(shifts, same)
            .withColumn(pos_col, F.col("_local") + F.col("_shift"))
            .select(*df.columns, pos_col, size_col))


def neighbours(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_cols: Sequence[str],
               period: Column, lags: int = 1, leads: int = 1, long_group: int = 1_000_000,
               sized_by: DataFrame | None = None) -> DataFrame:
    """Values of the rows before and after each row within its group.

    For ``k`` in ``1..lags`` the column ``<c>_lag<k>`` holds ``c`` of the row ``k`` places earlier in
    the group by ``order`` (NULL when there is none); ``<c>_lead<k>`` likewise for later rows.

    One window does this for all groups of fewer than ``long_group`` rows.  Longer groups are cut by
    ``period``, a value that never falls along ``order`` (such as the year of the time), and the few
    rows next to a cut get their neighbours from a table of such rows alone.  ``sized_by`` may name a
    table that is cheaper to count and holds no fewer rows per group.
    """
    span = max(lags, leads, 1)
    names = {f"{c}_{way}{k}": (step, c, k) for c in value_cols
             for way, step, n in (("lag", F.lag, lags), ("lead", F.lead, leads)) for k in range(1, n + 1)}

    def near(*keys: str) -> dict[str, Column]:
        rows = Window.partitionBy(*keys).orderBy(*order)
        return {name: step(c, k).over(rows) for name, (step, c, k) in names.items()}

    frequent = frequent_keys(df if sized_by is None else sized_by, group_cols, long_group)
    if frequent is None:
        return df.withColumns(near(*group_cols))
    cut = mark_frequent(df, group_cols, frequent).withColumn("_period", F.when(F.col("_frequent"), period))
    stretch = Window.partitionBy(*group_cols, "_period").orderBy(*order)
    inside = cut.withColumns({**near(*group_cols, "_period"), "_row": F.row_number().over(stretch),
                              **{f"_in_{name}": step(F.lit(1), k).over(stretch).isNotNull()
                                 for name, (step, _, k) in names.items()}})
    edges = (cut.where("_frequent").withColumns({
        "_row": F.row_number().over(stretch), "_first": F.lag(F.lit(1), span).over(stretch),
        "_last": F.lead(F.lit(1), span).over(stretch)})
        .where(F.col("_first").isNull() | F.col("_last").isNull()).withColumns(near(*group_cols))
        .select(*[F.col(c).alias(f"_e{i}") for i, c in enumerate([*group_cols, "_period", "_row"])],
                F.struct(*names).alias("_edge")))
    same = F.lit(True)
    for i, c in enumerate([*group_cols, "_period", "_row"]):
        same = same & F.col(c).eqNullSafe(F.col(f"_e{i}"))
    # Long groups are few, and each has at most 2 * span edge rows per period.
    return inside.join(F.broadcast(edges), same, "left").select(
        *df.columns, *[F.when(F.col(f"_in_{n}") | F.col("_edge").isNull(), F.col(n)).otherwise(F.col(f"_edge.{n}")).alias(n)
                       for n in names])


def rank_descending(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank with gaps by ``value_col`` descending: 1 plus the rows with a larger value.

    NULL values share the rank after every non-NULL row.  Only the histogram of
    distinct values is ordered, so this is meant for counts and small integers: a
    column of counts summing to N has at most sqrt(2N) distinct values.
    """
    hist = df.groupBy(F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col("_value").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("_value", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias(rank_col))
    return (df.join(F.broadcast(ranks), F.col(value_col).eqNullSafe(F.col("_value")), "left")
            .drop("_value"))


def top_rows(df: DataFrame, order: OrderSpec, k: int, offset: int = 0,
             place_col: str = "place", first_place: int = 1) -> DataFrame:
    """The rows at places ``offset+1 .. offset+k`` of ``order``, numbered from ``first_place``.

    Spark plans this as a per-partition top-k followed by a merge of at most
    ``(offset + k)`` rows per partition, so no full sort happens.
    """
    exprs = _sort_exprs(order)
    top = df.orderBy(*exprs).offset(offset).limit(k) if offset else df.orderBy(*exprs).limit(k)
    w = Window.orderBy(*exprs)
    return top.withColumn(place_col, (F.row_number().over(w) + (first_place - 1)).cast("int"))
