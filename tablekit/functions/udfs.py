"""Python functions as column expressions, batched through Arrow.

Built-in functions stay the fast path; these helpers are for logic that has no
built-in form.  Both wrap the user's function so that a NULL input gives a NULL
output without calling it, and both use Arrow batches rather than one pickled row
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def scalar_udf(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Turn ``fn(value) -> value`` into a column function that skips NULL inputs."""
    def safe(v):
        return None if v is None else fn(v)
    return F.udf(safe, return_type, useArrow=True)


def row_udf(fn: Callable, return_type: DataType | str) -> Callable[[Sequence[str | Column]], Column]:
    """Turn ``fn(list_of_cells) -> value`` into a function of several columns.

    The columns are packed into one array per row (they must share a type), so the
    user function sees the row as a Python list, missing cells as ``None``.
    """
    packed = F.udf(lambda cells: None if cells is None else fn(list(cells)), return_type, useArrow=True)

    def apply(cols: Sequence[str | Column]) -> Column:
        return packed(F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    return apply


def column_udf(fn: Callable[..., pa.Array], return_type: DataType | str) -> Callable[..., Column]:
    """Turn ``fn(arrow_array, ...) -> arrow_array`` into a function of columns.

    The function gets a whole batch of each column at once, missing values included, so Arrow's
    compute functions do the work and no value becomes a Python object.
    """
    return F.arrow_udf(fn, return_type)
