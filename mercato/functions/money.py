"""Exact money arithmetic: decimals all the way, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity x unit price as an exact decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(10,0)") * p


def exact_sum(c: Column) -> Column:
    """Sum of decimals, widened to decimal(38,2)."""
    return F.sum(c).cast(TOTAL)
