"""Calendar parts, labels, integer date keys and day offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_key(day: Column) -> Column:
    """yyyyMMdd as an integer: year*10000 + month*100 + day."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_key(day: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(day, "yyyy-MM")


def month_name(day: Column) -> Column:
    """Full English month name ('March')."""
    return F.date_format(day, "MMMM")


def weekday_name(day: Column) -> Column:
    """Full English weekday name ('Tuesday')."""
    return F.date_format(day, "EEEE")


def date_parts(day: Column, as_of, due_days: int = 30) -> dict[str, Column]:
    """Calendar parts, labels, key, age in days up to as_of and a due date."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "month_key": month_key(day),
        "month_name": month_name(day),
        "weekday_name": weekday_name(day),
        "date_sk": date_key(day),
        "age_days": F.datediff(F.lit(as_date(as_of)), day),
        "due_date": F.date_add(day, due_days),
    }
