"""Very frequent keys: find them and deal their rows out over several tasks.

Only keys with a stated number of rows count, and at most ``MOST`` of them, the largest: any
further key holds less than one in ``MOST`` rows.  So the list fits the driver and a broadcast
whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1000


def frequent_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame | None:
    """Keys (NULL included) with at least ``min_rows`` rows, as a small table; None if there are none."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows)
    rows = counts.orderBy(F.desc("_rows")).limit(MOST).drop("_rows").collect()
    return df.sparkSession.createDataFrame(rows, df.select(*keys).schema) if rows else None


def mark_frequent(df: DataFrame, keys: Sequence[str], frequent: DataFrame, mark: str = "_frequent") -> DataFrame:
    """Add a flag that is true for rows of the ``frequent`` keys."""
    listed = frequent.select(*[F.col(c).alias(f"_f{i}") for i, c in enumerate(frequent.columns)], F.lit(True).alias("_f"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_f{i}"))
    return df.join(F.broadcast(listed), same, "left").select(*df.columns, F.col("_f").isNotNull().alias(mark))
