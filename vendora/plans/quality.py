"""Data-quality jobs over the store tables: checks, audits, profiles, quarantine.

Each check returns the offending rows; the audit counts them per named rule
in as few passes as possible (all row-level rules of a table are counted in a
single aggregate); quarantine jobs split a table into accepted and rejected
rows, write both, and account for every input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as C
from ..sources.schemas import (COLUMN_LENGTHS, KEY_COLUMNS, ORDER_STATUSES, REQUIRED_COLUMNS,
                               STATE_CODES, STORE_SCHEMAS, column_names, struct_of)
from ..sources.store import Store, conform, scan_table, table_path
from ..sources.tables import read_table, write_table
from ..sources.workspace import new_run_folder


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_rules(store: Store) -> dict[str, tuple[str, DataFrame, str, object]]:
    """The CHECK rules: name -> (table, frame, row key, predicate)."""
    return {
        "price_positive": ("products", store.products, "product_id", F.col("price") > 0),
        "stock_nonnegative": ("products", store.products, "product_id", F.col("stock") >= 0),
        "quantity_positive": ("order_items", store.items, "item_id", F.col("quantity") > 0),
        "status_known": ("store_orders", store.orders, "order_id",
                         F.col("status").isin(*ORDER_STATUSES)),
        "total_nonnegative": ("store_orders", store.orders, "order_id", F.col("total") >= 0),
        "state_known": ("customers", store.customers, "customer_id",
                        F.col("state").isin(*STATE_CODES)),
    }


def foreign_keys(store: Store) -> dict[str, tuple[DataFrame, str, str, DataFrame, str]]:
    """Declared relations: name -> (child, child key, reference, parent, parent key)."""
    return {
        "products.category_id": (store.products, "product_id", "category_id",
                                 store.categories, "category_id"),
        "store_orders.customer_id": (store.orders, "order_id", "customer_id",
                                     store.customers, "customer_id"),
        "order_items.order_id": (store.items, "item_id", "order_id", store.orders, "order_id"),
        "order_items.product_id": (store.items, "item_id", "product_id",
                                   store.products, "product_id"),
    }


def check_primary_key(spark: SparkSession, store_dir: str) -> DataFrame:
    """Key values that are NULL or shared, for each store table and feed key."""
    s = Store(spark, store_dir)
    keys = [("customers", "customer_id"), ("products", "product_id"),
            ("store_orders", "order_id"), ("order_items", "item_id"),
            ("customer_updates", "change_id"), ("sale_requests", "order_id")]
    frames = [
        C.duplicate_keys(s.table(t), k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "key_value", "row_count")
        for t, k in keys
    ]
    return conform(_union(frames), "table_name string, key_column string, key_value bigint, "
                                   "row_count bigint")


CHECK_PRIMARY_KEY_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS key_column, customer_id AS key_value,
       COUNT(*) AS row_count FROM customers GROUP BY customer_id
       HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'products', 'product_id', product_id, COUNT(*) FROM products
       GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'store_orders', 'order_id', order_id, COUNT(*) FROM store_orders
       GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'order_items', 'item_id', item_id, COUNT(*) FROM order_items
       GROUP BY item_id HAVING COUNT(*) > 1 OR item_id IS NULL
UNION ALL SELECT 'customer_updates', 'change_id', change_id, COUNT(*) FROM customer_updates
       GROUP BY change_id HAVING COUNT(*) > 1 OR change_id IS NULL
UNION ALL SELECT 'sale_requests', 'order_id', order_id, COUNT(*) FROM sale_requests
       GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
"""


def check_unique_email(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers whose exact e-mail value, or NULL, two or more customers hold."""
    c = Store(spark, store_dir).customers
    return conform(C.shared_values(c, "customer_id", "email"),
                   "customer_id bigint, email string, holders bigint")


CHECK_UNIQUE_EMAIL_SQL = """
WITH g AS (SELECT email, COUNT(*) AS holders FROM customers GROUP BY email HAVING COUNT(*) > 1)
SELECT c.customer_id, c.email, g.holders
FROM customers c JOIN g ON c.email IS NOT DISTINCT FROM g.email
"""


def check_foreign_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, per declared relation."""
    s = Store(spark, store_dir)
    frames = [
        C.orphans(child, ck, ref, parent, pk).select(F.lit(name).alias("relation"), "child_key",
                                                     "missing_id")
        for name, (child, ck, ref, parent, pk) in foreign_keys(s).items()
    ]
    return conform(_union(frames), "relation string, child_key bigint, missing_id bigint")


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'products.category_id' AS relation, product_id AS child_key, category_id AS missing_id
FROM products p WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
UNION ALL
SELECT 'store_orders.customer_id', order_id, customer_id FROM store_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items.order_id', item_id, order_id FROM order_items i
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_id', item_id, product_id FROM order_items i
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def check_not_null(spark: SparkSession, store_dir: str) -> DataFrame:
    """NULLs in the required columns, one row per (table, column, row key)."""
    s = Store(spark, store_dir)
    frames = [
        C.null_cells(s.table(t), KEY_COLUMNS[t], cols).select(
            F.lit(t).alias("table_name"), "column_name", "row_key")
        for t, cols in REQUIRED_COLUMNS.items()
    ]
    return conform(_union(frames), "table_name string, column_name string, row_key bigint")


def _not_null_sql() -> str:
    parts = []
    for t, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"{KEY_COLUMNS[t]} AS row_key FROM {t} WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def check_conditions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows whose CHECK predicate is FALSE, one row per (rule, row key)."""
    s = Store(spark, store_dir)
    frames = [
        C.failing_rows(df, key, pred).select(F.lit(rule).alias("rule"), "row_key")
        for rule, (_, df, key, pred) in row_rules(s).items()
    ]
    return conform(_union(frames), "rule string, row_key bigint")


_STATUS_LIST = ", ".join(f"'{v}'" for v in ORDER_STATUSES)
_STATE_LIST = ", ".join(f"'{v}'" for v in STATE_CODES)

CHECK_CONDITIONS_SQL = f"""
SELECT 'price_positive' AS rule, product_id AS row_key FROM products WHERE NOT (price > 0)
UNION ALL SELECT 'stock_nonnegative', product_id FROM products WHERE NOT (stock >= 0)
UNION ALL SELECT 'quantity_positive', item_id FROM order_items WHERE NOT (quantity > 0)
UNION ALL SELECT 'status_known', order_id FROM store_orders WHERE NOT (status IN ({_STATUS_LIST}))
UNION ALL SELECT 'total_nonnegative', order_id FROM store_orders WHERE NOT (total >= 0)
UNION ALL SELECT 'state_known', customer_id FROM customers WHERE NOT (state IN ({_STATE_LIST}))
"""


def check_types(spark: SparkSession, store_dir: str) -> DataFrame:
    """Text longer than its declared length, with the length in characters."""
    s = Store(spark, store_dir)
    frames = [
        C.too_long(s.table(t), KEY_COLUMNS[t], lengths).select(
            F.lit(t).alias("table_name"), "column_name", "row_key", "length")
        for t, lengths in COLUMN_LENGTHS.items()
    ]
    return conform(_union(frames), "table_name string, column_name string, row_key bigint, "
                                   "length int")


def _types_sql() -> str:
    parts = []
    for t, lengths in COLUMN_LENGTHS.items():
        for c, n in lengths.items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"{KEY_COLUMNS[t]} AS row_key, CAST(length({c}) AS INTEGER) AS length "
                         f"FROM {t} WHERE length({c}) > {n}")
    return "\nUNION ALL\n".join(parts)


CHECK_TYPES_SQL = _types_sql()


def _stack(frame: DataFrame, names: list[str], value: str) -> DataFrame:
    """Turn a one-row frame of columns v0..vN into (rule, value) rows."""
    pairs = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return frame.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, {value})")


def audit_store_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Violations per named integrity rule, zero included.

    Row-level rules (NOT NULL and CHECK) of one table are all counted in one
    aggregate over that table; key, uniqueness and reference rules each need
    one grouping or anti-join.
    """
    s = Store(spark, store_dir)
    frames = []
    for t in ["customers", "products", "store_orders", "order_items"]:
        frames.append(
            C.duplicate_keys(s.table(t), KEY_COLUMNS[t])
            .agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("v0"))
            .transform(lambda f, t=t: _stack(f, [f"pk:{t}"], "violations"))
        )
    frames.append(
        C.shared_values(s.customers, "customer_id", "email").agg(F.count(F.lit(1)).alias("v0"))
        .transform(lambda f: _stack(f, ["unique:customers.email"], "violations"))
    )
    for name, (child, ck, ref, parent, pk) in foreign_keys(s).items():
        frames.append(
            C.orphans(child, ck, ref, parent, pk).agg(F.count(F.lit(1)).alias("v0"))
            .transform(lambda f, name=name: _stack(f, [f"fk:{name}"], "violations"))
        )
    rules = row_rules(s)
    for t in ["customers", "products", "store_orders", "order_items"]:
        names, counts = [], []
        for c in REQUIRED_COLUMNS.get(t, []):
            names.append(f"not_null:{t}.{c}")
            counts.append(F.count_if(F.col(c).isNull()))
        for rule, (table, _, _, pred) in rules.items():
            if table == t:
                names.append(rule)
                counts.append(F.count_if(~pred))
        agg = s.table(t).agg(*[c.alias(f"v{i}") for i, c in enumerate(counts)])
        frames.append(_stack(agg, names, "violations"))
    return conform(_union(frames), "rule string, violations bigint")


def _audit_sql() -> str:
    parts = []
    for t in ["customers", "products", "store_orders", "order_items"]:
        k = KEY_COLUMNS[t]
        parts.append(f"SELECT 'pk:{t}' AS rule, COALESCE(SUM(n), 0) AS violations FROM "
                     f"(SELECT COUNT(*) AS n FROM {t} GROUP BY {k} "
                     f"HAVING COUNT(*) > 1 OR {k} IS NULL)")
    parts.append("SELECT 'unique:customers.email', COALESCE(SUM(n), 0) FROM "
                 "(SELECT COUNT(*) AS n FROM customers GROUP BY email HAVING COUNT(*) > 1)")
    fks = [("products", "category_id", "categories", "category_id"),
           ("store_orders", "customer_id", "customers", "customer_id"),
           ("order_items", "order_id", "store_orders", "order_id"),
           ("order_items", "product_id", "products", "product_id")]
    for child, ref, parent, pk in fks:
        parts.append(f"SELECT 'fk:{child}.{ref}', COUNT(*) FROM {child} x WHERE {ref} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = x.{ref})")
    for t, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT 'not_null:{t}.{c}', COUNT(*) FROM {t} WHERE {c} IS NULL")
    checks = [("price_positive", "products", "price > 0"),
              ("stock_nonnegative", "products", "stock >= 0"),
              ("quantity_positive", "order_items", "quantity > 0"),
              ("status_known", "store_orders", f"status IN ({_STATUS_LIST})"),
              ("total_nonnegative", "store_orders", "total >= 0"),
              ("state_known", "customers", f"state IN ({_STATE_LIST})")]
    for rule, t, pred in checks:
        parts.append(f"SELECT '{rule}', COUNT(*) FROM {t} WHERE NOT ({pred})")
    return "SELECT rule, CAST(violations AS BIGINT) AS violations FROM (\n" + \
        "\nUNION ALL\n".join(parts) + "\n)"


AUDIT_STORE_TABLES_SQL = _audit_sql()


def _profile(store: Store, tables: list[str], approx: bool) -> DataFrame:
    """Per column: NULLs, longest text and distinct values, in one scan per table.

    Each row is unfolded into (column, value-as-text) cells and the cells are
    aggregated grouped by column name, so there is one distinct-count
    expression however many columns the table has (each HyperLogLog++ sketch
    is a wide aggregation buffer) and the partial aggregates combine
    map-side.  Values compare exactly: two values are equal as text exactly
    when they are equal in their own type.
    """
    frames = []
    for t in tables:
        df = store.table(t)
        fields = df.schema.fields
        strings = [f.name for f in fields if f.dataType.simpleString() == "string"]
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
            for f in fields
        ]))
        distinct = (F.approx_count_distinct("cell.v", 0.01).cast("double") if approx
                    else F.countDistinct("cell.v"))
        per_column = df.select(cells.alias("cell")).groupBy("cell.column_name").agg(
            F.count_if(F.col("cell.v").isNull()).alias("nulls"),
            F.max(F.length("cell.v")).alias("_longest"),
            distinct.alias("distinct"),
        )
        frames.append(per_column.select(
            F.lit(t).alias("table_name"), "column_name", "nulls",
            F.when(F.col("column_name").isin(*strings), F.col("_longest")).cast("int")
            .alias("max_length"),
            "distinct",
        ))
    return _union(frames)


def profile_columns(spark: SparkSession, store_dir: str) -> DataFrame:
    """NULLs, longest text and exact distinct count of every column of two tables."""
    result = _profile(Store(spark, store_dir), ["customers", "store_orders"], approx=False)
    return conform(result.withColumnRenamed("distinct", "distinct_values"),
                   "table_name string, column_name string, nulls bigint, max_length int, "
                   "distinct_values bigint")


def _profile_sql() -> str:
    parts = []
    for t in ["customers", "store_orders"]:
        for field in struct_of(STORE_SCHEMAS[t]).fields:
            name, kind = field.name, field.dataType.simpleString()
            max_len = (f"CAST(MAX(length({name})) AS INTEGER)" if kind == "string"
                       else "CAST(NULL AS INTEGER)")
            parts.append(f"SELECT '{t}' AS table_name, '{name}' AS column_name, "
                         f"COUNT(*) FILTER (WHERE {name} IS NULL) AS nulls, {max_len} AS max_length, "
                         f"COUNT(DISTINCT {name}) AS distinct_values FROM {t}")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def profile_columns_approx(spark: SparkSession, store_dir: str) -> DataFrame:
    """As the profile, with a HyperLogLog++ distinct estimate (1% standard error)."""
    result = _profile(Store(spark, store_dir), ["store_orders", "order_items"], approx=True)
    return conform(result.withColumnRenamed("distinct", "distinct_estimate"),
                   "table_name string, column_name string, nulls bigint, max_length int, "
                   "distinct_estimate double")


def scan_store_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Row count and declared columns of every store table, read strictly typed.

    Raises ``SchemaMismatch`` when a file lacks a declared column or stores it
    with another type.
    """
    frames = []
    for name, ddl in STORE_SCHEMAS.items():
        df = scan_table(spark, table_path(store_dir, name), ddl, strict=True, name=name)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(",".join(column_names(ddl))).alias("columns"),
        ))
    return conform(_union(frames), "table_name string, row_count bigint, columns string")


SCAN_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    f"'{','.join(column_names(ddl))}' AS columns FROM {name}"
    for name, ddl in STORE_SCHEMAS.items()
)


# ---------------------------------------------------------------------------
# Quarantine
# ---------------------------------------------------------------------------

def _exists_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str,
                 flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(column)).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def split_and_write(flagged: DataFrame, key: str, columns: list[str], out_dir: str,
                    spark: SparkSession) -> DataFrame:
    """Write accepted and quarantined rows; return (key, accepted, reasons) for every row."""
    accepted_path, rejected_path = f"{out_dir}/accepted", f"{out_dir}/quarantined"
    write_table(flagged.where(F.size("reasons") == 0).select(*columns), accepted_path)
    write_table(flagged.where(F.size("reasons") > 0).select(*columns, "reasons"), rejected_path)
    accepted = read_table(spark, accepted_path).select(
        key, F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons"))
    rejected = read_table(spark, rejected_path).select(key, F.lit(False).alias("accepted"),
                                                       "reasons")
    return accepted.unionByName(rejected)


def quarantine_orders(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the orders into valid and quarantined rows with sorted reasons."""
    s = Store(spark, store_dir)
    out = out_dir or new_run_folder(spark, "quarantine_orders")
    flagged = _exists_flag(s.orders, "customer_id", s.customers, "customer_id", "_known")
    flagged = flagged.withColumn("reasons", C.reasons_column({
        "status_unknown": ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)),
        "customer_missing": ~F.col("_known"),
        "total_negative": F.col("total") < 0,
    }))
    result = split_and_write(flagged, "order_id", column_names(STORE_SCHEMAS["store_orders"]),
                             out, spark)
    return conform(result, "order_id bigint, accepted boolean, reasons array<string>")


QUARANTINE_ORDERS_SQL = f"""
WITH f AS (
  SELECT o.order_id,
         list_filter([
           CASE WHEN o.customer_id IS NULL OR c.customer_id IS NULL THEN 'customer_missing' END,
           CASE WHEN o.status IS NULL OR o.status NOT IN ({_STATUS_LIST})
                THEN 'status_unknown' END,
           CASE WHEN o.total < 0 THEN 'total_negative' END], lambda x: x IS NOT NULL) AS reasons
  FROM store_orders o
  LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON c.customer_id = o.customer_id
)
SELECT order_id, len(reasons) = 0 AS accepted, list_sort(reasons) AS reasons FROM f
"""


def quarantine_order_items(spark: SparkSession, store_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Split the order lines into valid and quarantined rows with sorted reasons."""
    s = Store(spark, store_dir)
    out = out_dir or new_run_folder(spark, "quarantine_order_items")
    flagged = _exists_flag(s.items, "order_id", s.orders, "order_id", "_has_order")
    flagged = _exists_flag(flagged, "product_id", s.products, "product_id", "_has_product")
    flagged = flagged.withColumn("reasons", C.reasons_column({
        "order_missing": ~F.col("_has_order"),
        "product_missing": ~F.col("_has_product"),
        "quantity_not_positive": F.col("quantity") <= 0,
    }))
    result = split_and_write(flagged, "item_id", column_names(STORE_SCHEMAS["order_items"]),
                             out, spark)
    return conform(result, "item_id bigint, accepted boolean, reasons array<string>")


QUARANTINE_ORDER_ITEMS_SQL = """
WITH f AS (
  SELECT i.item_id,
         list_filter([
           CASE WHEN o.order_id IS NULL THEN 'order_missing' END,
           CASE WHEN p.product_id IS NULL THEN 'product_missing' END,
           CASE WHEN i.quantity <= 0 THEN 'quantity_not_positive' END], lambda x: x IS NOT NULL)
           AS reasons
  FROM order_items i
  LEFT JOIN (SELECT DISTINCT order_id FROM store_orders) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id
)
SELECT item_id, len(reasons) = 0 AS accepted, list_sort(reasons) AS reasons FROM f
"""
