"""Column-wise table operators: choose, rename and retype columns, count missing cells,
lump rare categories, pick labels at maxima, and count values across columns.

Each operator is one ``select`` or one aggregate, so Catalyst keeps column pruning
and pushdown through it; the few values that come back to the driver (a top-k
list, a row count) have a size fixed by the caller's arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from tablekit.functions.numeric import nan_to_null
from tablekit.operators.ordering import top_rows
from tablekit.operators.skew import frequent_keys, mark_frequent


def select_positions(df: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Columns by position, half-open ``[start, stop)``, negatives counting from the end."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[start:stop]])


def select_labels(df: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Columns from label ``first`` to label ``last``, both included."""
    names = df.columns
    a = names.index(first) if first is not None else 0
    b = names.index(last) + 1 if last is not None else len(names)
    return df.select(*[F.col(f"`{c}`") for c in names[a:b]])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping in one ``select``, so swapping two names works."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def drop_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop columns by position (negatives count from the end)."""
    n = len(df.columns)
    gone = {p % n for p in positions}
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in gone])


def map_columns_by_type(df: DataFrame, fn: Callable[[Column], Column],
                        kind: type = IntegralType) -> DataFrame:
    """Apply ``fn`` to every column of the given type family (booleans never count as numbers)."""
    def wanted(field) -> bool:
        return isinstance(field.dataType, kind) and not isinstance(field.dataType, BooleanType)
    return df.select(*[fn(F.col(f"`{f.name}`")).alias(f.name) if wanted(f) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]


def group_all_numeric(df: DataFrame, keys: Sequence[str], how: str = "sum") -> DataFrame:
    """Sum (or mean) of every numeric non-key column per group, in one aggregate."""
    agg = {"sum": F.sum, "mean": F.avg}[how]
    cols = [c for c in numeric_columns(df) if c not in set(keys)]
    return df.groupBy(*keys).agg(*[agg(F.col(f"`{c}`")).alias(c) for c in cols])


def totals_by_level(df: DataFrame, levels: dict[str, Sequence[str]], measures: Sequence[str]) -> DataFrame:
    """Row count, sum and mean of every measure at several levels of detail, in one pass.

    ``levels`` maps a level's name to its key columns.  Keys that a level leaves out are NULL there;
    ``level`` tells such rows from those whose key is missing.  NaN counts as missing.
    """
    keys = list(dict.fromkeys(k for level in levels.values() for k in level))
    plain = df.select(*keys, *[nan_to_null(m).alias(m) if t in ("double", "float") else F.col(m)
                               for m, t in df.select(*measures).dtypes])
    aggs = [agg(m).alias(f"{m}_{name}") for m in measures for name, agg in (("sum", F.sum), ("mean", F.avg))]
    grouped = plain.groupingSets([[F.col(k) for k in level] for level in levels.values()], *keys).agg(
        F.grouping_id(*keys).alias("_left_out"), F.count(F.lit(1)).alias("lines"), *aggs)
    level_name = F.lit(None)
    for name, level in levels.items():
        left_out = sum(1 << i for i, k in enumerate(reversed(keys)) if k not in level)
        level_name = F.when(F.col("_left_out") == left_out, name).otherwise(level_name)
    return grouped.select(level_name.alias("level"), *keys, "lines", *[f"{m}_{a}" for m in measures for a in ("sum", "mean")])


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing and present counts, percentage missing and an any-missing flag.

    One pass: a single aggregate of ``count_if`` per column, then unpivoted into one
    row per column.  NaN counts as missing in floating-point columns.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str) -> Column:
        col = F.col(f"`{c}`")
        return col.isNull() | F.isnan(col) if c in floating else col.isNull()

    totals = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"))
                     for i, c in enumerate(cols)])
    out = totals.select("_rows", F.explode(rows).alias("_r")).select("_r.position", "_r.column", "_r.missing", "_rows")
    return out.select("position", "column", "missing", (F.col("_rows") - F.col("missing")).alias("present"),
                      F.try_divide(F.col("missing") * 100.0, F.col("_rows")).alias("missing_percent"),
                      (F.col("missing") > 0).alias("any_missing"))


def lump_rare_values(df: DataFrame, column: str, keep: int, out_col: str | None = None,
                     other: str = "Other") -> DataFrame:
    """Keep the ``keep`` most frequent values of ``column`` (ties by value); all others, and NULL, become ``other``.

    The kept values are at most ``keep`` rows, so they are broadcast.
    """
    out_col = out_col or column
    freq = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    top = top_rows(freq, [F.col("_n").desc(), column], keep).select(F.col(column).alias("_top"))
    lumped = df.join(F.broadcast(top), F.col(column) == F.col("_top"), "left")
    return lumped.withColumn(out_col, F.coalesce(F.col("_top").cast("string"), F.lit(other))).drop("_top")


def label_of_max(df: DataFrame, label: str, columns: Sequence[str], order: Sequence[str],
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """For each column (and group), the label of the first row (by ``order``) holding its maximum.

    One aggregate of ``min_by``, combined map-side; rows where the column is missing
    never win.  Returns ``*group_cols, column, label``.
    """
    tiebreak = [F.col(o) for o in order]
    aggs = [F.min_by(F.col(label), F.when(F.col(c).isNotNull(), F.struct((-F.col(c)).alias("_neg"), *tiebreak)))
            .alias(f"_l{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*group_cols).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_l{i}").alias("label"))
                      for i, c in enumerate(columns)])
    return wide.select(*group_cols, F.explode(pairs).alias("_p")).select(*group_cols, "_p.column", "_p.label")


def value_counts_all_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each value across all ``columns`` (cast to text), in one scan.

    The explode is narrow and the count combines map-side before its shuffle.
    """
    values = F.explode(F.array(*[F.col(f"`{c}`").cast("string") for c in columns])).alias("value")
    return df.select(values).groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def grand_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean of all present cells of ``columns`` (not a mean of column means), in one aggregate."""
    sums = [F.sum(F.col(c).cast("double")) for c in columns]
    counts = [F.count(F.col(c)) for c in columns]
    total = reduce(lambda a, b: a + b, [F.coalesce(s, F.lit(0.0)) for s in sums])
    n = reduce(lambda a, b: a + b, counts)
    return df.agg(F.try_divide(total, n).alias("grand_mean"), n.alias("cells"))


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False,
                       frequent_rows: int | None = None, parts: int = 32) -> DataFrame:
    """Equi-join on ``on``; other column names found on both sides get the suffixes.

    With ``null_safe`` missing keys match each other.  With ``frequent_rows``, keys that have at least
    so many rows on the left are dealt over ``parts`` tasks, and the right rows of these keys alone
    are repeated for each; ``how`` is then ``inner``, ``left`` or ``full``.
    """
    keys = set(on)
    clash = (set(left.columns) & set(right.columns)) - keys
    lft = left.select(*[F.col(f"`{c}`").alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    rgt = right.select(*[F.col(f"`{c}`").alias(c + suffixes[1] if c in clash else c) for c in right.columns])
    frequent = frequent_keys(lft, on, frequent_rows) if frequent_rows else None
    if frequent is None and not null_safe:
        return lft.join(rgt, list(on), how)
    if how not in ("inner", "left", "full"):
        raise ValueError(f"no null-safe or split join of kind {how}")
    columns = [*on, *[c for c in lft.columns if c not in keys], *[c for c in rgt.columns if c not in keys]]

    def match(a: DataFrame, b: DataFrame, kind: str, extra: Sequence[str] = ()) -> DataFrame:
        names = [*on, *extra]
        b = b.withColumnsRenamed({k: f"_r{i}" for i, k in enumerate(names)})
        pairs = [(F.col(k), F.col(f"_r{i}")) for i, k in enumerate(names)]
        same = reduce(lambda x, y: x & y, [x.eqNullSafe(y) if null_safe else x == y for x, y in pairs])
        joined = a.join(b, same, kind)
        return joined if kind == "left_anti" else joined.select(
            *[F.coalesce(x, y).alias(k) for k, (x, y) in zip(on, pairs)], *columns[len(on):])

    if frequent is None:
        return match(lft, rgt, how)
    spread = F.when(F.col("_frequent"), F.pmod(F.xxhash64(*lft.columns), F.lit(parts)).cast("int")).otherwise(0)
    every = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = match(mark_frequent(lft, on, frequent).withColumn("_part", spread).drop("_frequent"),
                  mark_frequent(rgt, on, frequent).withColumn("_part", F.explode(every)).drop("_frequent"),
                  "inner" if how == "inner" else "left", ["_part"])
    if how != "full":
        return dealt
    alone = match(rgt, lft.select(*on).distinct(), "left_anti")
    return dealt.unionByName(alone, allowMissingColumns=True)


def filter_above_scalar(groups: DataFrame, column: str, scalar: DataFrame) -> DataFrame:
    """Rows of ``groups`` whose ``column`` exceeds the single value of the one-row table ``scalar``.

    Written as a scalar subquery, so the value is computed inside the same plan
    rather than collected to the driver first.
    """
    spark = groups.sparkSession
    return spark.sql(f"SELECT * FROM {{groups}} WHERE `{column}` > (SELECT `{scalar.columns[0]}` FROM {{scalar}})",
                     groups=groups, scalar=scalar)
