"""Label builders: searched CASE bands and simple CASE mappings.

A band list is ``[(upper_bound, label), ...]`` tested in order with ``<``;
the first match wins and anything left over, NULL included, takes the
fallback label, exactly as a searched CASE with an ELSE does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands of the product catalogue (bounds are exclusive upper limits).
PRICE_BANDS = [(100, "basic"), (500, "intermediate"), (2000, "premium")]
PRICE_FALLBACK = "ultra premium"

# Ticket-size bands of orders.
TICKET_BANDS = [(100, "low"), (500, "medium"), (2000, "high")]
TICKET_FALLBACK = "premium"

# Stock levels by units on hand.
STOCK_LEVELS = [(5, "critical"), (20, "low")]
STOCK_FALLBACK = "normal"

# Order status to revenue class and to shipping priority.
REVENUE_CLASS = {"delivered": "confirmed", "cancelled": "lost"}
REVENUE_CLASS_DEFAULT = "in progress"
SHIPPING_PRIORITY = {"shipped": "urgent", "approved": "process", "pending": "wait"}
SHIPPING_PRIORITY_DEFAULT = "closed"


def band(value: Column, bands: Sequence[tuple[float, str]], fallback: str) -> Column:
    """First label whose bound is greater than the value; fallback otherwise."""
    expr = None
    for bound, label in bands:
        test = value < F.lit(bound)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.lit(fallback) if expr is None else expr.otherwise(fallback)


def mapped(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Simple CASE: exact match of value against the mapping keys."""
    expr = None
    for key, label in mapping.items():
        test = value == F.lit(key)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
