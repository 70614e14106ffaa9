"""Parsing the order feed's mixed date layouts.

The first shape that matches the whole trimmed text decides, and a matched
shape whose day does not exist gives null rather than trying the next shape.
Numeric layouts are month first. Two-digit years 70 to 99 are 19xx, 00 to 69
are 20xx.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import trim_text

# English month names in calendar order; the three-letter form is the first
# three letters of each.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# The accepted shapes, in the order they are tried. Each pattern must match the
# whole text; \z anchors the end so a trailing line break cannot match.
SHORT_MONTH = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})\z"      # 5-Jan-24
SLASH_SHORT_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"     # 1/5/24
LONG_MONTH = r"^([A-Za-z]+) (\d{1,2}), (\d{4})\z"        # January 5, 2024
DASH_LONG_YEAR = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"       # 01-05-2024
SLASH_LONG_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"      # 01/05/2024
ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"                  # 2024-01-05


def _month_number(name: Column, short: bool) -> Column:
    """Month number of an English month name, any case; null if not a month."""
    lowered = F.lower(name)
    expr = None
    for number, month in enumerate(MONTH_NAMES, start=1):
        key = month[:3].lower() if short else month.lower()
        cond = lowered == F.lit(key)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def _two_digit_year(yy: Column) -> Column:
    y = yy.cast("int")
    return F.when(y >= 70, y + 1900).otherwise(y + 2000)


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when that day does not exist."""
    text = F.format_string(
        "%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def normalize_date(raw: Column | str) -> Column:
    """DateType value of a raw order date text, or null."""
    t = trim_text(raw)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx)

    return (
        F.when(t.rlike(SHORT_MONTH),
               _make_date(_two_digit_year(part(SHORT_MONTH, 3)),
                          _month_number(part(SHORT_MONTH, 2), short=True),
                          part(SHORT_MONTH, 1)))
        .when(t.rlike(SLASH_SHORT_YEAR),
              _make_date(_two_digit_year(part(SLASH_SHORT_YEAR, 3)),
                         part(SLASH_SHORT_YEAR, 1), part(SLASH_SHORT_YEAR, 2)))
        .when(t.rlike(LONG_MONTH),
              _make_date(part(LONG_MONTH, 3),
                         _month_number(part(LONG_MONTH, 1), short=False),
                         part(LONG_MONTH, 2)))
        .when(t.rlike(DASH_LONG_YEAR),
              _make_date(part(DASH_LONG_YEAR, 3), part(DASH_LONG_YEAR, 1), part(DASH_LONG_YEAR, 2)))
        .when(t.rlike(SLASH_LONG_YEAR),
              _make_date(part(SLASH_LONG_YEAR, 3), part(SLASH_LONG_YEAR, 1), part(SLASH_LONG_YEAR, 2)))
        .when(t.rlike(ISO),
              _make_date(part(ISO, 1), part(ISO, 2), part(ISO, 3)))
    )


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyyMMdd").cast("int")


def midnight_utc(d: Column | str) -> Column:
    """A date as a timestamp at midnight UTC (the session time zone is UTC)."""
    col = F.col(d) if isinstance(d, str) else d
    return col.cast("timestamp")
