"""Grouped statistics that stay exact without holding a group's rows in one place.

Exact percentiles normally need every value of a group in memory.  Here the input
is first reduced to distinct ``(group, value, count)`` triples with map-side partial
aggregation, and positions are found with a running sum over those triples, which
Spark computes as a sorted, spillable window.  A group holding a third of all rows
therefore costs memory in proportion to its distinct values, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity ``_n``."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col)
            .agg(F.count(F.lit(1)).alias("_n")))


def _with_ranks(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``_first``/``_last`` (0-based sorted ranks covered by the value) and ``_total``."""
    grp = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    running = grp.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = grp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = F.sum("_n").over(running)
    return (counts.withColumn("_last", cum - 1)
            .withColumn("_first", F.col("_last") - F.col("_n") + 1)
            .withColumn("_total", F.sum("_n").over(whole)))


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated percentiles per group (position ``p * (n - 1)``).

    ``probs`` maps output column names to probabilities.  Returns one row per group
    with a non-NULL value: the group columns, ``n`` and one column per probability.
    """
    ranked = _with_ranks(value_counts(df, group_cols, value_col), group_cols, value_col)
    aggs: list[Column] = [F.max("_total").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_first") <= lo) & (lo <= F.col("_last"))
        covers_hi = (F.col("_first") <= hi) & (hi <= F.col("_last"))
        aggs += [F.max(F.when(covers_lo, F.col(value_col))).alias(f"_lo_{name}"),
                 F.max(F.when(covers_hi, F.col(value_col))).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_frac_{name}")]
    out = ranked.groupBy(*group_cols).agg(*aggs)
    for name in probs:
        lo, hi, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_frac_{name}")
        out = out.withColumn(name, (lo + (hi - lo) * frac).cast("double"))
    return out.drop(*[c for c in out.columns if c.startswith(("_lo_", "_hi_", "_frac_"))])


def describe_numeric(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     percentiles: dict[str, float] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, percentiles and max per group, as doubles."""
    if not group_cols:
        raise ValueError("describe_numeric needs at least one group column")
    percentiles = percentiles or {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    v = F.col(value_col).cast("double")
    moments = df.groupBy(*group_cols).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    pct = exact_percentiles(df.select(*group_cols, v.alias(value_col)), group_cols, value_col, percentiles)
    joined = moments.join(pct.drop("n"), list(group_cols), "left")
    return joined.select(*group_cols, "count", "mean", "std", "min", *percentiles.keys(), "max")


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Box-plot statistics per group.

    Quartiles interpolate linearly; the whiskers are the most extreme values within
    1.5 IQR of the quartiles, and ``outliers`` counts values beyond them.
    """
    counts = value_counts(df, group_cols, value_col)
    quart = exact_percentiles(df, group_cols, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quart = quart.withColumn("_iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - 1.5 * F.col("_iqr")
    high = F.col("q3") + 1.5 * F.col("_iqr")
    v = F.col(value_col)
    whiskers = (counts.join(quart, list(group_cols))
                .groupBy(*group_cols)
                .agg(F.min(F.when(v >= low, v)).alias("whisker_lo"),
                     F.max(F.when(v <= high, v)).alias("whisker_hi"),
                     F.first("n").alias("n"), F.first("q1").alias("q1"),
                     F.first("median").alias("median"), F.first("q3").alias("q3")))
    outliers = (counts.join(whiskers.select(*group_cols, "whisker_lo", "whisker_hi"), list(group_cols))
                .groupBy(*group_cols)
                .agg(F.sum(F.when((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")), F.col("_n"))
                           .otherwise(0)).cast("long").alias("outliers")))
    return (whiskers.join(outliers, list(group_cols))
            .select(*group_cols, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    "whisker_lo", "whisker_hi", "outliers"))


def top_value(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group: non-NULL count, distinct count, the most frequent value (ties to the
    smallest) and its frequency."""
    counts = value_counts(df, group_cols, value_col)
    return counts.groupBy(*group_cols).agg(
        F.sum("_n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.col(value_col), F.struct(-F.col("_n"), F.col(value_col))).alias("top"),
        F.max("_n").alias("freq"))


def share_of_total(df: DataFrame, count_col: str, out_col: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """``100 * count / total``, the total taken over ``within`` groups or over all rows.

    Group totals come from an aggregate joined back on the group keys; the overall
    total is a scalar subquery, so no window spans a whole group.
    """
    if within:
        totals = df.groupBy(*within).agg(F.sum(count_col).alias("_total"))
        return (df.join(totals, list(within))
                .withColumn(out_col, 100.0 * F.col(count_col) / F.col("_total")).drop("_total"))
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(out_col, 100.0 * F.col(count_col) / total)


def weekly_totals(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                  week_year: int | None = None) -> DataFrame:
    """Total of ``value_col`` per key and ISO week, never mixing weeks of different ISO years.

    The week is labelled by its ISO week-based year and week number, so the days
    around New Year fall into the right week.  ``week_year`` keeps one ISO year,
    applied before the aggregate so it is pushed towards the scan.
    """
    d = F.col(date_col)
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    rows = df if week_year is None else df.where(iso_year == week_year)
    return (rows.groupBy(*keys, iso_year.alias("week_year"), F.weekofyear(d).alias("week"))
            .agg(F.sum(value_col).alias("total")))
