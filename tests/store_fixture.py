"""Build a small store folder from Python rows, for tests with hand-made cases.

Every table of the store is written (empty unless rows are given) with its
declared schema, so any job can run on the folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from vendora.sources.schemas import STORE_SCHEMAS, struct_of

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_store(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="vendora-store-")
    for name, ddl in STORE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, struct_of(ddl)).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


CATEGORIES = [(1, "electronics"), (2, "clothing"), (3, "groceries")]
