"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of every text field: space, tab, carriage
# return and line feed. Plain trim() would leave carriage returns behind.
BLANKS = " \t\r\n"


def trim_text(c: Column | str) -> Column:
    """The text without surrounding blanks; case, inner blanks and Unicode stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(BLANKS))


def blank_to_null(c: Column) -> Column:
    """Null for null or empty text, otherwise the text unchanged."""
    return F.when(c != F.lit(""), c)


def email_or_placeholder(c: Column | str, placeholder: str = "unknown@example.com") -> Column:
    """The trimmed email, or the placeholder when it is null or empty."""
    return F.coalesce(blank_to_null(trim_text(c)), F.lit(placeholder))
