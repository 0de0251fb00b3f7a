"""One row per key: deduplication and latest-change reduction of feeds.

Both are aggregations, so they combine map-side: a key that owns a large
share of the feed never gathers its rows into one task the way a
``row_number()`` window partitioned by that key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for feeds whose rows with equal keys are identical copies."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   count_distinct: str | None = None, count_as: str = "changes") -> DataFrame:
    """The row with the greatest ``order`` values per key, all columns kept.

    With ``count_distinct`` the number of distinct values of that column per
    key is added as ``count_as``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), F.struct(*order)).alias("_row")]
    if count_distinct:
        aggs.append(F.countDistinct(count_distinct).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_distinct else []
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others], *extra)
