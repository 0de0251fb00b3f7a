"""Declared schemas of the store tables, the change feeds and the warehouse.

Every table is described by a DDL string so that it can be used both to
cast a scanned DataFrame (``spark.read`` keeps whatever types the files
hold) and to check that a file still has the declared layout.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Operational store tables and the three feeds, in declared column order.
STORE_SCHEMAS: dict[str, str] = {
    "categories": "category_id bigint, name string",
    "customers": (
        "customer_id bigint, name string, email string, city string, "
        "state string, signup_date date"
    ),
    "products": (
        "product_id bigint, name string, category_id bigint, "
        "price decimal(10,2), stock int"
    ),
    "store_orders": (
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total decimal(10,2), created_at timestamp_ntz"
    ),
    "order_items": (
        "item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2)"
    ),
    "customer_updates": (
        "change_id bigint, customer_id bigint, name string, city string, "
        "state string, changed_at timestamp_ntz"
    ),
    "product_updates": (
        "change_id bigint, product_id bigint, name string, category string, "
        "price decimal(10,2), changed_at timestamp_ntz"
    ),
    "sale_requests": (
        "request_id bigint, order_id bigint, customer_id bigint, product_id bigint, "
        "quantity int, price decimal(10,2), requested_at timestamp_ntz"
    ),
}

# Warehouse tables written by the loading jobs.
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "stg_sales": (
        "item_id bigint, order_id bigint, customer_id bigint, customer_name string, city string, "
        "state string, product_id bigint, product_name string, category string, "
        "list_price decimal(10,2), order_date date, quantity int, "
        "amount decimal(10,2), loaded_at timestamp_ntz"
    ),
    "stg_orders": (
        "order_id bigint, customer_id bigint, customer_name string, order_date date, "
        "status string, total decimal(10,2), loaded_day date"
    ),
    "dim_customer": (
        "customer_sk bigint, customer_id bigint, name string, city string, "
        "state string, valid_from date, valid_to date, is_current boolean"
    ),
    "dim_product": (
        "product_sk bigint, product_id bigint, name string, category string, "
        "price decimal(10,2), valid_from date, valid_to date, is_current boolean"
    ),
    "dim_date": (
        "date_sk int, date date, year int, month int, day int, quarter int, "
        "month_name string, weekday_name string"
    ),
    "fact_sales": (
        "sale_sk bigint, customer_sk bigint, product_sk bigint, date_sk int, "
        "item_id bigint, order_id bigint, quantity int, amount decimal(10,2), loaded_on date, sale_month int"
    ),
}

# Declared text lengths (characters) of the operational schema.
COLUMN_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"name": 100, "email": 100, "city": 50, "state": 2},
    "categories": {"name": 50},
    "products": {"name": 100},
    "store_orders": {"status": 20},
}

# Columns that the operational schema declares NOT NULL (beyond the key).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["name", "signup_date"],
    "products": ["name", "category_id", "price", "stock"],
    "store_orders": ["customer_id", "order_date", "status"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
}

# Own key column of each table.
KEY_COLUMNS: dict[str, str] = {
    "categories": "category_id",
    "customers": "customer_id",
    "products": "product_id",
    "store_orders": "order_id",
    "order_items": "item_id",
    "customer_updates": "change_id",
    "product_updates": "change_id",
    "sale_requests": "request_id",
}

# The five order statuses the store knows.
ORDER_STATUSES = ["pending", "approved", "shipped", "delivered", "cancelled"]

# The 27 two-letter Brazilian state codes accepted in customers.state.
STATE_CODES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "binary": T.BinaryType(),
}


def _split_columns(ddl: str) -> list[tuple[str, str]]:
    """Split ``a bigint, b decimal(10,2)`` into (name, type) pairs."""
    parts, depth, current = [], 0, ""
    for ch in ddl:
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += ch
    parts.append(current)
    pairs = []
    for part in parts:
        name, kind = part.strip().split(" ", 1)
        pairs.append((name, kind.strip()))
    return pairs


def _type_of(kind: str) -> T.DataType:
    if kind in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[kind]
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    array = re.fullmatch(r"array<(.+)>", kind)
    if array:
        return T.ArrayType(_type_of(array.group(1)))
    raise ValueError(f"unsupported column type {kind!r}")


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """(name, type text) pairs of a DDL string, in declared order."""
    return _split_columns(ddl)


def struct_of(ddl: str) -> T.StructType:
    """A StructType for a ``name type, ...`` DDL string."""
    return T.StructType([T.StructField(n, _type_of(k), True) for n, k in _split_columns(ddl)])


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in _split_columns(ddl)]
