"""Calendar expressions: epoch parts, period labels and two-digit years.

Date parts of epoch seconds are taken from the UTC calendar day
(``date_from_unix_date``), so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(c))


def epoch_to_utc_date(c: str | Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).cast("int"))


def epoch_parts(c: str | Column, prefix: str = "") -> dict[str, Column]:
    """UTC year, month and day of month of epoch seconds, as integer columns."""
    d = epoch_to_utc_date(c)
    return {f"{prefix}year": F.year(d), f"{prefix}month": F.month(d), f"{prefix}day": F.dayofmonth(d)}


def two_digit_year(yy: str | Column, latest: int = 1989) -> Column:
    """Read ``yy`` as 20yy and move any year after ``latest`` back one century."""
    y = F.lit(2000) + _col(yy)
    return F.when(y > latest, y - 100).otherwise(y)


def last_weekday_of_month(d: str | Column) -> Column:
    """The last Monday-to-Friday day of the month of ``d``."""
    end = F.last_day(_col(d))
    dow = F.dayofweek(end)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(end, 1)).when(dow == 1, F.date_sub(end, 2)).otherwise(end)


def business_month_label(d: str | Column) -> Column:
    """First month-end weekday on or after ``d``: weekend days after the last weekday
    of a month belong to the next month's label."""
    d = _col(d)
    this_month = last_weekday_of_month(d)
    next_month = last_weekday_of_month(F.add_months(F.trunc(d, "month"), 1))
    return F.when(d <= this_month, this_month).otherwise(next_month)


def week_ending_sunday(d: str | Column) -> Column:
    """The first Sunday on or after ``d``."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def week_starting_monday(d: str | Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(F.next_day(_col(d), "Mon"), 7)


def month_span(first: str | Column, last: str | Column) -> Column:
    """Number of calendar months from the month of ``first`` to that of ``last``, inclusive."""
    first, last = _col(first), _col(last)
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1


def parse_date(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "dd MMM yyyy", "yyyy")) -> Column:
    """The first of ``formats`` that reads the text as a date; NULL when none does."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])


def month_to_day(c: str | Column, day: int = 1) -> Column:
    """Text such as ``Jan 1990`` to the given day of that month."""
    return F.date_add(F.try_to_date(_col(c), "MMM yyyy"), day - 1)


def fix_century(d: str | Column, cutoff: int) -> Column:
    """Move dates whose year is after ``cutoff`` back by 100 years."""
    d = _col(d)
    return F.when(F.year(d) > cutoff, F.add_months(d, -1200)).otherwise(d)
