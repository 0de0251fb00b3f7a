"""Integrity rules as distributed audits.

Parquet tables enforce no keys or constraints, so each rule here returns the
rows that break it.  Rules follow SQL semantics: a CHECK fails only when its
predicate is FALSE (NULL passes), a foreign key ignores NULL references, and a
UNIQUE column admits a single NULL (a second NULL is a violation).

Group-level rules (keys, uniqueness) aggregate per value first and join the
small set of offending values back, so no value's rows ever gather in one
task, however many rows share it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import tasks_for


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows: (key_value, row_count)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.col(key).alias("key_value"), "row_count"
    )


def shared_values(df: DataFrame, row_key: str, column: str) -> DataFrame:
    """Rows whose value of ``column`` (NULL counted as one value) two or more rows hold."""
    holders = df.groupBy(column).agg(F.count(F.lit(1)).alias("holders")).where(
        F.col("holders") > 1
    )
    return df.select(row_key, column).join(
        holders.withColumnRenamed(column, "_value"),
        F.col(column).eqNullSafe(F.col("_value")),
    ).select(row_key, column, "holders")


def orphans(child: DataFrame, child_key: str, reference: str, parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: (child_key, missing_id).

    Parents are looked up once per reference, however many rows share it; the rows
    come in for the references that found none.
    """
    tasks = tasks_for(child)
    keys = parent.select(F.col(parent_key).alias(reference)).repartition(tasks, reference)
    references = child.select(reference).where(F.col(reference).isNotNull()).repartition(tasks, reference).distinct()
    missing = references.join(keys, reference, "left_anti")
    return child.join(missing, reference, "left_semi").select(
        F.col(child_key).alias("child_key"), F.col(reference).alias("missing_id")
    )


def null_cells(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, row_key) for every NULL among ``columns``, in one scan of the table."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(F.col(row_key).alias("row_key"), F.explode(names).alias("column_name"))


def failing_rows(df: DataFrame, row_key: str, predicate: Column) -> DataFrame:
    """Rows for which the predicate is FALSE; NULL results pass."""
    return df.where(~predicate).select(F.col(row_key).alias("row_key"))


def too_long(df: DataFrame, row_key: str, lengths: Mapping[str, int]) -> DataFrame:
    """(column_name, row_key, length) of non-NULL text longer than its declared length."""
    cells = F.array_compact(F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                         F.length(c).alias("length")))
        for c, n in lengths.items()
    ]))
    return df.select(F.col(row_key).alias("row_key"), F.explode(cells).alias("cell")).select(
        "cell.column_name", "row_key", "cell.length"
    )


def reasons_column(flags: Mapping[str, Column]) -> Column:
    """Sorted array of the names whose flag is TRUE (empty when none is)."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in flags.items()
    ])))


def first_reason(ordered: Sequence[tuple[str, Column]]) -> Column:
    """The first name, in the given order, whose flag is TRUE; NULL when none is."""
    expr = None
    for name, flag in ordered:
        test = F.coalesce(flag, F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr
