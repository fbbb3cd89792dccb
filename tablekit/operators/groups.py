"""Hand the rows of each group to user code (pandas), one group at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULTS = 4096  # groups whose results are handed on together


def for_each_group(df: DataFrame, keys: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """``fn(pandas.DataFrame) -> pandas.DataFrame`` once per group (a group must fit a worker)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def for_each_group_in_batches(df: DataFrame, keys: Sequence[str],
                              fn: Callable[[Iterator[pd.DataFrame]], pd.DataFrame | list[tuple]], schema: str) -> DataFrame:
    """Call ``fn`` once per group with all of its rows, as an iterator of pandas frames.

    Every group comes whole in one call whatever its size, while a worker holds one batch of
    it at a time.  ``fn`` returns a frame or, much faster for millions of small groups, a list of
    rows as tuples.

    A window numbers the rows of each group, which also puts them next to each other, and a
    batch with many groups is turned into pandas once.
    """
    types = df.sparkSession.createDataFrame([], schema).toArrow().schema
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1))) == 1

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pd.DataFrame]]:
        """Runs of rows of one group, and whether a group begins with them."""
        for batch in batches:
            starts = np.flatnonzero(batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False))
            rows = pa.RecordBatch.from_arrays([
                pc.local_timestamp(c) if pa.types.is_timestamp(c.type) and c.type.tz else c for c in batch.columns[:-1]],
                batch.schema.names[:-1])
            # Whole numbers become floats in a frame with gaps, so such groups are converted one by one.
            whole = None if any(c.null_count for c in rows.columns) else rows.to_pandas()
            edges = np.unique(np.concatenate([[0], starts, [batch.num_rows]])).tolist()
            begins = set(starts.tolist())
            for a, b in zip(edges, edges[1:]):
                yield a in begins, rows.slice(a, b - a).to_pandas() if whole is None else whole.iloc[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, results = pieces(batches), []
        ahead = next(runs, None)

        def group() -> Iterator[pd.DataFrame]:
            nonlocal ahead
            begins = True
            while ahead is not None and (begins or not ahead[0]):
                piece, begins = ahead[1], False
                ahead = next(runs, None)
                piece.index = pd.RangeIndex(len(piece))
                yield piece

        while ahead is not None:
            rows = group()
            results.append(fn(rows))
            for _ in rows:  # what the code left unread
                pass
            if len(results) == RESULTS or ahead is None:
                yield from _as_batches(results, types)
                results = []

    return df.withColumn("_first", first).mapInArrow(run, schema)


def _as_batches(results: list[pd.DataFrame | list[tuple]], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    frames = [r for r in results if isinstance(r, pd.DataFrame)]
    rows = [row for r in results if not isinstance(r, pd.DataFrame) for row in r]
    for frame in frames:
        yield from pa.Table.from_pandas(frame, types, preserve_index=False).to_batches()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
