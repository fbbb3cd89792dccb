"""Tables built by Spark itself: small lookup tables, date spines and random columns.

Date spines and random tables come from ``spark.range``, which is split across
tasks, so a long spine or a large generated table is never built on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small table from Python rows and a DDL schema (a lookup table, a list of codes)."""
    return spark.createDataFrame(list(rows), schema)


def date_spine(spark: SparkSession, first: dt.date, last: dt.date, step_days: int = 1,
               weekday: int | None = None, col: str = "date") -> DataFrame:
    """Every ``step_days``-th date from ``first`` to ``last`` inclusive.

    ``weekday`` (1 = Sunday ... 7 = Saturday, as ``dayofweek``) keeps one weekday only.
    """
    days = (last - first).days
    if days < 0:
        return spark.createDataFrame([], f"`{col}` date")
    spine = spark.range(0, days + 1, step_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(col))
    if weekday is not None:
        spine = spine.where(F.dayofweek(col) == weekday)
    return spine


def random_columns(spark: SparkSession, n: int, uniform: dict[str, tuple[float, float]] | None = None,
                   integers: dict[str, tuple[int, int]] | None = None, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """``n`` rows with an ``id`` and seeded random columns.

    ``uniform`` maps a name to ``(lo, hi)`` for doubles in ``[lo, hi)``; ``integers``
    maps a name to ``(lo, hi)`` for integers in ``[lo, hi)``.  Each column has its own
    seed derived from ``seed``, so the values do not depend on the column order.
    """
    df = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    cols = [F.col("id")]
    for i, (name, (lo, hi)) in enumerate(sorted((uniform or {}).items())):
        cols.append((F.lit(lo) + F.rand(seed + 2 * i) * (hi - lo)).alias(name))
    for i, (name, (lo, hi)) in enumerate(sorted((integers or {}).items())):
        cols.append((F.floor(F.rand(seed + 2 * i + 1) * (hi - lo)) + lo).cast("long").alias(name))
    return df.select(*cols)
