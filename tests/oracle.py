"""Compare a Spark result with the same question asked of DuckDB.

The store tables of a folder are registered in DuckDB as views under their
own names, the SQL runs there, and both results are normalised (decimals and
doubles rounded, dates as text, arrays as tuples) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

STORE_TABLES = [
    "categories", "customers", "products", "store_orders", "order_items",
    "customer_updates", "product_updates", "sale_requests",
]


def duckdb_rows(store_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in STORE_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{store_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same(spark_df, store_dir: str, sql: str, places: int = 6) -> int:
    """Assert the Spark DataFrame and DuckDB SQL give the same multiset of rows."""
    names, expected = duckdb_rows(store_dir, sql)
    assert [c.lower() for c in names] == [c.lower() for c in spark_df.columns], (
        names, spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    left, right = normalise(actual, places), normalise(expected, places)
    if left != right:
        missing = list((right - left).elements())[:5]
        extra = list((left - right).elements())[:5]
        raise AssertionError(
            f"{len(actual)} spark rows vs {len(expected)} duckdb rows; "
            f"only in duckdb: {missing}; only in spark: {extra}"
        )
    return len(actual)
