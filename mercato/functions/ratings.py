"""Rating expressions: raw text checks, exact rounded means and search intent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import trim_text


def sanitize_rating(raw: Column | str) -> Column:
    """A single digit 1 to 5 after trimming becomes that integer; anything else null."""
    t = trim_text(raw)
    return F.when(t.rlike(r"^[1-5]\z"), t.cast("int"))


def rounded_ratio(total: Column, count: Column, places: int, precision: int) -> Column:
    """total / count rounded half away from zero to ``places``, computed exactly.

    For non-negative totals, round(t / c) at p places equals
    floor((2 * 10^p * t + c) / (2c)) / 10^p. The floor is taken with integer
    modulo, so no step rounds; dividing first and rounding again could be off
    by one unit for large counts. Null when count <= 0, and null when the mean
    does not fit the result type (possible only for inconsistent inputs).
    """
    scale = 10 ** places
    c = count.cast("long")
    units = total.cast("long") * F.lit(2 * scale) + c
    divisor = c * F.lit(2)
    whole = (units - F.pmod(units, divisor)).cast("decimal(38,0)") / divisor.cast("decimal(38,0)")
    value = whole.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(c > 0, value.try_cast(f"decimal({precision},{places})"))


def exact_mean(values: Column, places: int, precision: int) -> Column:
    """Aggregate: mean of integer values rounded half away from zero, exactly."""
    return rounded_ratio(F.sum(values.cast("long")), F.count(values), places, precision)


def mean_from_sum_count(total: Column, count: Column, places: int = 2, precision: int = 3) -> Column:
    """sum / count rounded half away from zero; null when count <= 0."""
    return rounded_ratio(total, count, places, precision)


# Search words and the ratings they imply, tried in this order; the first rule
# whose word occurs anywhere in the lower-cased phrase wins.
INTENT_RULES = [
    (["good", "average", "decent"], [3]),
    (["great", "excellent", "awesome", "best"], [4, 5]),
    (["poor", "bad", "terrible", "worst"], [1, 2]),
]


def rating_intent(phrase: Column | str) -> Column:
    """array<int> of ratings a search phrase asks for, or null for no filter."""
    col = F.col(phrase) if isinstance(phrase, str) else phrase
    lowered = F.lower(col)
    expr = None
    for words, ratings in INTENT_RULES:
        cond = None
        for word in words:
            hit = F.contains(lowered, F.lit(word))
            cond = hit if cond is None else (cond | hit)
        value = F.array(*[F.lit(r) for r in ratings])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("array<int>"))
