"""Set-based changes to immutable tables.

``UPDATE ... SET ... WHERE`` and ``DELETE ... WHERE`` become functions from
a table snapshot to the next snapshot.  All assignments of an update are
computed from the old row in one projection, and a condition that evaluates
to NULL leaves the row alone, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """TRUE only where the condition is TRUE (NULL counts as not holding)."""
    return F.coalesce(condition, F.lit(False))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column],
                 flag: str | None = None) -> DataFrame:
    """Apply ``assignments`` on rows where ``condition`` holds; optionally flag them."""
    hit = holds(condition)
    changed = {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()}
    if flag:
        changed[flag] = hit
    return df.withColumns(changed)


def with_defaults(rows: DataFrame, columns: Sequence[tuple[str, str]],
                  defaults: Mapping[str, object]) -> DataFrame:
    """Give rows every declared column: omitted ones take their default or NULL."""
    present = set(rows.columns)
    out = []
    for name, kind in columns:
        if name in present:
            out.append(F.col(name).cast(kind).alias(name))
        else:
            out.append(F.lit(defaults.get(name)).cast(kind).alias(name))
    return rows.select(*out)


def referencing(candidates: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]]
                ) -> DataFrame:
    """Candidates with ``blocked`` = some child row refers to them."""
    result = candidates.select(key)
    refs = None
    for child, column in children:
        ids = child.select(F.col(column).alias(key))
        refs = ids if refs is None else refs.unionByName(ids)
    hits = refs.join(result, key, "left_semi").distinct().withColumn("_ref", F.lit(True))
    return result.join(hits, key, "left").select(
        key, F.coalesce("_ref", F.lit(False)).alias("blocked")
    )
