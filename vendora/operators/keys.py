"""Stable surrogate keys.

New members are numbered m + 1, m + 2, ... in natural-key order, m being the
largest key already given out.  The numbering is a global running count,
computed with the two-level ordering operator, so it neither gathers the rows
into one task nor depends on how the input is partitioned; existing keys are
never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import sequence_numbers


def next_keys(new_rows: DataFrame, order: list[str], key_col: str,
              existing: DataFrame | None = None, blocks: int | None = None) -> DataFrame:
    """Number ``new_rows`` after the largest ``key_col`` of ``existing`` (0 if none)."""
    numbered = sequence_numbers(new_rows, order, "new_member_seq", blocks=blocks)
    if existing is None:
        base = F.lit(0).cast("long")
    else:
        top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("m"))
        base = top.scalar()
    return numbered.withColumn(key_col, (base + F.col("new_member_seq")).cast("long")).drop(
        "new_member_seq")


#: Rows of the largest table of a join that one task gets on average.
ROWS_A_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks to deal ``rows`` out to, so that a task's share doesn't grow with the table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_A_TASK))
