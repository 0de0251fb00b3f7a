"""Which column sets identify a row, and which columns follow from others.

Column sets are searched level by level, smallest first.  A set determines a column if
adding the column gives no more different combinations, and it is a key if it has as
many as the table.  Most sets are ruled out by a small part of the rows: those with
some values of one column, where every combination that holds such a value is whole.  What
no part rules out is counted over all rows.  Sets that hold a key are never counted.  The
number of sets grows with the columns of a table, not with its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import STORE_SCHEMAS
from ..sources.store import Store

ROW = "*"
RESULT = "table_name string, columns array<string>, determines string"
#: One in so many values of a column belongs to its part.
PARTS = 64


def _mark(columns: Iterable[str]) -> list[Column]:
    """128 bits that stand for the values of some columns; NULL differs from any value."""
    values = [v for c in columns for v in (F.isnull(c), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (0, 1)]


def _count_marks(rows: DataFrame, marks: list[Column]) -> list[int]:
    """Number of different values of each mark that isn't NULL, in one pass."""
    found = rows.select(F.explode(F.array(*marks)).alias("m")).where("m IS NOT NULL").select("m.*").distinct() \
        .groupBy("nth").count().collect()
    counts = {r["nth"]: r["count"] for r in found}
    return [counts.get(i, 0) for i in range(len(marks))]


def count_combinations(rows: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], int]:
    """Number of different value combinations of each column set, in one pass."""
    if not sets:
        return {}
    return dict(zip(sets, _count_marks(rows, [
        F.struct(F.lit(i).alias("nth"), *_mark(sorted(s))) for i, s in enumerate(sets)])))


def count_in_parts(rows: DataFrame, sets: list[frozenset[str]]) -> dict[tuple[frozenset[str], str], int]:
    """The same for each set and column of it, over the rows in that column's part."""
    if not sets:
        return {}
    pairs = [(s, c) for s in sets for c in sorted(s)]
    return dict(zip(pairs, _count_marks(rows, [
        F.when(F.pmod(F.xxhash64(F.col(c)), F.lit(PARTS)) == 0, F.struct(F.lit(i).alias("nth"), *_mark(sorted(s))))
        for i, (s, c) in enumerate(pairs)])))


def minimal_dependencies(columns: list[str], count: Callable[[list[frozenset[str]]], dict[frozenset[str], int]],
                         in_parts: Callable[[list[frozenset[str]]], dict[tuple[frozenset[str], str], int]] = lambda sets: {}
                         ) -> list[tuple[frozenset[str], str]]:
    """``(set, column or '*')`` of every smallest set that determines a column, or the row.

    ``in_parts`` saves counting: a set with fewer combinations than a larger one in any
    part of the rows has fewer in all rows.
    """
    row = frozenset(columns)
    counts, parts = count([row]), in_parts([row])
    counts[frozenset()] = min(counts[row], 1)
    keys, found, level = [], [], [frozenset()]

    def likely(s: frozenset[str], t: frozenset[str]) -> bool:
        """Whether no part shows that ``s`` has fewer combinations than the larger set ``t``."""
        return all(parts.get((t, c), 0) <= parts.get((s, c), 1) for c in s or t)

    def equal(pairs: list[tuple[frozenset[str], frozenset[str]]]) -> set[tuple[frozenset[str], frozenset[str]]]:
        """Those pairs of a set and a larger one that have equally many combinations."""
        counts.update(count(list({s for pair in pairs for s in pair} - counts.keys())))
        return {(s, t) for s, t in pairs if counts[s] == counts[t]}

    while level:
        new_keys = [s for s, _ in equal([(s, row) for s in level if likely(s, row)])]
        keys += new_keys
        found += [(s, ROW) for s in new_keys]
        further = [t for t in {s | {c} for s in level for c in columns if c not in s} if not any(k <= t for k in keys)]
        parts |= in_parts([t for t in further if t != row])
        open_sets = set(further)
        # A set that holds a key has as many combinations as the table.
        pairs = {(s, c): (s, s | {c} if s | {c} in open_sets else row) for s in level for c in row - s
                 if not any(known == c and smaller < s for smaller, known in found)}
        pairs = {pair: sets for pair, sets in pairs.items() if likely(*sets)}
        # Columns that all follow from a set are counted together with it, once.
        joint = {s: s.union(*(t for u, t in pairs.values() if u == s)) for s, _ in pairs}
        all_follow = {s for s, _ in equal(list(joint.items()))}
        same = equal([sets for (s, _), sets in pairs.items() if s not in all_follow])
        found += [pair for pair, sets in pairs.items() if pair[0] in all_follow or sets in same]
        level = further
    return found


def discover_keys_and_dependencies(spark: SparkSession, store_dir: str) -> DataFrame:
    """All minimal keys and dependencies of each store table and feed, as its rows have them."""
    store, out = Store(spark, store_dir), []
    for name in STORE_SCHEMAS:
        rows = store.table(name)
        for columns, determines in minimal_dependencies(rows.columns, lambda sets: count_combinations(rows, sets),
                                                        lambda sets: count_in_parts(rows, sets)):
            out.append((name, sorted(columns), determines))
    return spark.createDataFrame(out, RESULT)
