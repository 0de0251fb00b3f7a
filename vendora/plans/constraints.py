"""Loading the raw extracts into a store whose declared constraints all hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.journal import report
from ..sources.schemas import COLUMN_LENGTHS, KEY_COLUMNS, ORDER_STATUSES, STORE_SCHEMAS, column_names
from ..sources.store import Store, conform
from ..sources.tables import read_table, write_table
from ..sources.workspace import new_run_folder

#: Columns that may be NULL; every other column must have a value.
OPTIONAL = {"customers": {"email", "city", "state"}, "store_orders": {"total"}}
CHECKS = {
    "products": "price > 0",
    "store_orders": f"status IN ({', '.join(repr(s) for s in ORDER_STATUSES)})",
    "order_items": "quantity > 0",
}
#: Tables in loading order, parents first, with the parent table of each reference.
REFERENCES = {
    "categories": {},
    "customers": {},
    "products": {"category_id": "categories"},
    "store_orders": {"customer_id": "customers"},
    "order_items": {"order_id": "store_orders", "product_id": "products"},
}
LOADED = "loaded"
OUTCOME = "outcome"


def _any(tests: list[Column]) -> Column:
    return reduce(Column.__or__, tests, F.lit(False))


def row_fault(table: str) -> Column:
    """The first rule that a row breaks by itself: not_null, length or check; else NULL."""
    required = [c for c in column_names(STORE_SCHEMAS[table]) if c not in OPTIONAL.get(table, ())]
    too_long = [F.coalesce(F.char_length(c) > n, F.lit(False))
                for c, n in COLUMN_LENGTHS.get(table, {}).items()]
    return (F.when(_any([F.col(c).isNull() for c in required]), "not_null")
            .when(_any(too_long), "length")
            .when(~F.expr(CHECKS.get(table, "true")), "check"))


def _loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    rows = read_table(spark, f"{root}/{table}", f"{STORE_SCHEMAS[table]}, {OUTCOME} string")
    return rows.where(F.col(OUTCOME) == LOADED)


def judged_rows(spark: SparkSession, rows: DataFrame, table: str, root: str) -> DataFrame:
    """Rows of one table with ``outcome``: loaded, or the first rule they break."""
    judged = rows.withColumn("fault", row_fault(table))
    orphan = []
    for column, parent in REFERENCES[table].items():
        known = _loaded(spark, root, parent).select(F.col(KEY_COLUMNS[parent]).alias(column),
                                                    F.lit(True).alias(f"has_{column}"))
        judged = judged.join(known, column, "left")
        orphan.append(F.col(f"has_{column}").isNull())
    fault = F.coalesce("fault", F.when(_any(orphan), "foreign_key"))
    if table == "customers":
        # The first holder of every e-mail, found before the join, so that the many
        # customers without one don't meet in a task.
        holders = judged.where("fault IS NULL").groupBy("email").agg(
            F.min("customer_id").alias("customer_id")).select("customer_id", F.lit(True).alias("first"))
        judged = judged.join(holders, "customer_id", "left")
        fault = F.coalesce(fault, F.when(F.col("first").isNull(), "unique"))
    return judged.select(*rows.columns, F.coalesce(fault, F.lit(LOADED)).alias(OUTCOME))


def load_store_with_constraints(spark: SparkSession, store_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Load the five store tables, parents first; return the rejected rows with the reason.

    A row that refers to a rejected row is rejected too.  Each table is written once, with
    a folder per outcome: ``<table>/outcome=loaded`` holds the rows that passed, the
    other folders those that broke the rule they are named for.
    """
    store = Store(spark, store_dir)
    root = out_dir or new_run_folder(spark, "load_store")
    rejected = []
    for table in REFERENCES:
        write_table(judged_rows(spark, store.table(table), table, root), f"{root}/{table}",
                    partition_by=[OUTCOME])
        written = read_table(spark, f"{root}/{table}", f"{STORE_SCHEMAS[table]}, {OUTCOME} string")
        rejected.append(written.where(F.col(OUTCOME) != LOADED).select(
            F.lit(table).alias("table_name"), F.col(KEY_COLUMNS[table]).alias("row_id"),
            F.col(OUTCOME).alias("reason")))
    report(spark, f"{root}/order_items", "load_store_with_constraints", store=root)
    return conform(reduce(DataFrame.unionByName, rejected),
                   "table_name string, row_id bigint, reason string")


LOAD_STORE_WITH_CONSTRAINTS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN category_id IS NULL OR name IS NULL THEN 'not_null'
                 WHEN length(name) > 50 THEN 'length' END AS reason
  FROM categories),
c0 AS (
  SELECT *, CASE WHEN customer_id IS NULL OR name IS NULL OR signup_date IS NULL THEN 'not_null'
                 WHEN length(name) > 100 OR length(email) > 100 OR length(city) > 50
                      OR length(state) > 2 THEN 'length' END AS fault
  FROM customers),
c AS (
  SELECT *, COALESCE(fault, CASE WHEN customer_id > MIN(customer_id) OVER (
              PARTITION BY fault IS NULL, email) THEN 'unique' END) AS reason
  FROM c0),
p AS (
  SELECT *, CASE WHEN product_id IS NULL OR name IS NULL OR category_id IS NULL OR price IS NULL
                      OR stock IS NULL THEN 'not_null'
                 WHEN length(name) > 100 THEN 'length'
                 WHEN price <= 0 THEN 'check'
                 WHEN category_id NOT IN (SELECT category_id FROM g WHERE reason IS NULL)
                 THEN 'foreign_key' END AS reason
  FROM products),
o AS (
  SELECT *, CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
                      OR status IS NULL OR created_at IS NULL THEN 'not_null'
                 WHEN length(status) > 20 THEN 'length'
                 WHEN status NOT IN ('pending', 'approved', 'shipped', 'delivered', 'cancelled')
                 THEN 'check'
                 WHEN customer_id NOT IN (SELECT customer_id FROM c WHERE reason IS NULL)
                 THEN 'foreign_key' END AS reason
  FROM store_orders),
i AS (
  SELECT *, CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL
                      OR quantity IS NULL OR unit_price IS NULL THEN 'not_null'
                 WHEN quantity <= 0 THEN 'check'
                 WHEN order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL)
                      OR product_id NOT IN (SELECT product_id FROM p WHERE reason IS NULL)
                 THEN 'foreign_key' END AS reason
  FROM order_items)
SELECT 'categories' AS table_name, category_id AS row_id, reason FROM g WHERE reason IS NOT NULL
UNION ALL SELECT 'customers', customer_id, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'products', product_id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'store_orders', order_id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', item_id, reason FROM i WHERE reason IS NOT NULL
"""
