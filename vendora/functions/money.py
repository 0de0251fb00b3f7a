"""Money arithmetic kept in decimals.

Sums stay exact decimals; a mean is returned as a double computed from the
exact sum and the count of non-NULL values, which is what the reports show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as decimal(21,2), exact."""
    return F.col(quantity) * F.col(unit_price)


def mean_of(column: str) -> Column:
    """Aggregate: exact decimal sum / count of non-NULL values, as a double; NULL if none."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def percent_of(part: Column, whole: Column, places: int = 1) -> Column:
    """part * 100 / whole rounded half-up; NULL when whole is 0 or NULL."""
    return F.round(part * 100 / F.nullif(whole, F.lit(0)), places)


def discounted(value: Column, pct: Column, scale: str = "decimal(10,2)") -> Column:
    """value - value * pct / 100 rounded half-up, or value when pct is outside 0..100."""
    valid = pct.isNotNull() & pct.between(0, 100)
    reduced = F.round(value - value * pct / 100, 2).cast(scale)
    return F.when(valid, reduced).otherwise(value.cast(scale))
