"""Text expressions: white space, case, currency and pattern checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word for word counts: a run of Unicode letters or ASCII digits.
WORD_PATTERN = r"[\p{L}0-9]+"

# Anchored e-mail address: local part, '@', a domain label, '.', the rest of the domain.
EMAIL_PATTERN = r"^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squeeze_space(c: str | Column) -> Column:
    """Strip the ends and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_space(c), r"\s+", " ")


def normalized_label(c: str | Column) -> Column:
    """Lower-cased, white-space-squeezed text; NULL when nothing is left."""
    return F.nullif(F.lower(squeeze_space(c)), F.lit(""))


def normalized_email(c: str | Column) -> Column:
    """Address key: surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def first_cap(c: str | Column) -> Column:
    """Upper-case only the first character of the text and lower-case the rest."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def currency_to_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse money text such as ``'$8.75 '`` or ``'$ 8.75'``; unreadable text gives NULL."""
    cleaned = F.regexp_replace(_col(c), r"[$\s]", "")
    return cleaned.try_cast(f"decimal({precision},{scale})")


def matches_whole(c: str | Column, pattern: str) -> Column:
    """True when the pattern matches the whole text; NULL text gives false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def recode(c: str | Column, mapping: dict) -> Column:
    """Map values through ``mapping``; values it does not hold become NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def char_count(c: str | Column, chars: str) -> Column:
    """How many characters of the text belong to ``chars`` (for example the vowels)."""
    c = _col(c)
    return F.length(c) - F.length(F.translate(c, chars, ""))


def format_fixed(c: str | Column, decimals: int) -> Column:
    """Number as text with a fixed count of decimals and no exponent or grouping."""
    v = _col(c).cast("double")
    return F.when(v.isNotNull(), F.format_string(f"%.{decimals}f", v))


def format_percent(c: str | Column, decimals: int = 2) -> Column:
    """A fraction as percentage text such as ``12.50%`` (decimal rounding, half up)."""
    return F.concat((_col(c) * 100).cast(f"decimal(38,{decimals})").cast("string"), F.lit("%"))


def fill_spaces_rarest_char(c: str | Column) -> Column:
    """Replace every space with the row's rarest non-space character.

    Ties go to the character seen first.  Text made only of spaces (or empty) is
    returned unchanged rather than emptied.
    """
    c = _col(c)
    chars = F.filter(F.split(c, ""), lambda ch: ch != " ")
    distinct = F.array_distinct(chars)
    scored = F.transform(distinct, lambda ch, i: F.struct(
        F.size(F.filter(chars, lambda x: x == ch)).alias("n"), i.alias("first"), ch.alias("ch")))
    rarest = F.array_min(scored).getField("ch")
    return F.when(F.size(distinct) > 0, F.replace(c, F.lit(" "), rarest)).otherwise(c)
