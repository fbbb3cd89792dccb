"""CSV lines whose columns aren't known beforehand: split them, find types, name what doesn't fit.

Everything here is a column expression over single lines, so files of any size are split
over many tasks and no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Types in the order in which they are tried, with the pattern that a value's text must match.
PATTERNS = {
    "bigint": r"^-?[0-9]{1,18}\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "boolean": r"(?i)^(true|false)\z",
}

# A field after its comma: wholly in double quotes (inner ones doubled), or without any.
_FIELD = r',("([^"]++|"")*+"|[^",]*+)(?=,|\z)'


def split_fields(line: Column) -> Column:
    """The fields of a comma-separated line without their quotes; NULL if a double quote is out of place."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(F.array_join(fields, ",") == line, F.transform(fields, plain))


def fits(value: Column, kind: str) -> Column:
    """Whether text reads as a value of ``kind``; every text is a string."""
    if kind == "string":
        return F.lit(True)
    right = value.rlike(PATTERNS[kind])
    return right & F.try_to_date(F.when(right, value), "yyyy-MM-dd").isNotNull() if kind == "date" else right


def common_type(present: Column, fitting: dict[str, Column], least_percent: int = 95) -> Column:
    """The first type that ``least_percent`` of the present values fit, else string."""
    found = F.lit("string")
    for kind in reversed(PATTERNS):
        found = F.when((present > 0) & (fitting[kind] * 100 >= present * least_percent), kind).otherwise(found)
    return found


def column_names(header: list[str]) -> list[str]:
    """Names a table can have: blank ones become ``column_<n>``, and one used before gets its number."""
    names: list[str] = []
    for i, name in enumerate(header, 1):
        name = name if name.strip() else f"column_{i}"
        while name.lower() in {n.lower() for n in names}:
            name = f"{name}_{i}"
        names.append(name)
    return names
