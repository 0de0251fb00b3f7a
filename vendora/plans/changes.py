"""Bulk table changes: update, guarded delete, recomputed totals, cancellations, appends.

Each job reads a table snapshot, computes the next snapshot as a DataFrame,
writes it to a new folder under the session's shared folder and returns the
rows the caller asked about.  Counts are gathered with ``observe`` during the
write itself, so reporting them costs no extra pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import line_value
from ..operators.changes import holds, referencing, update_where as apply_update, with_defaults
from ..sources.journal import report
from ..sources.schemas import STORE_SCHEMAS, columns_of, column_names
from ..sources.store import Store, conform
from ..sources.tables import append_table, read_table, write_observed, write_table
from ..sources.workspace import materialize, new_run_folder

ORDER_DEFAULTS = {"status": "pending", "total": None}


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def update_where(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise cheap category-1 prices by 1.00 and add 5 to their stock, as one update."""
    p = Store(spark, store_dir).products
    condition = (F.col("category_id") == 1) & (F.col("price") < F.lit("50.00").cast("decimal(10,2)"))
    updated = apply_update(
        p, condition,
        {"price": (F.col("price") + F.lit("1.00").cast("decimal(10,2)")).cast("decimal(10,2)"),
         "stock": F.col("stock") + 5},
        flag="updated",
    )
    path = f"{out_dir or new_run_folder(spark, 'update_where')}/products"
    metrics = write_observed(updated, path, {"updated": F.count_if("updated")},
                             column_names(STORE_SCHEMAS["products"]))
    report(spark, path, "update_where", snapshot=path, **metrics)
    return conform(updated, "product_id bigint, price decimal(10,2), stock int, updated boolean")


UPDATE_WHERE_SQL = """
SELECT product_id,
       CASE WHEN category_id = 1 AND price < 50.00 THEN CAST(price + 1.00 AS DECIMAL(10,2))
            ELSE price END AS price,
       CASE WHEN category_id = 1 AND price < 50.00 THEN stock + 5 ELSE stock END AS stock,
       COALESCE(category_id = 1 AND price < 50.00, false) AS updated
FROM products
"""


def delete_customers_guarded(spark: SparkSession, store_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Delete customers with no state, unless any of them still has orders.

    Blocking is decided for the whole delete: one referenced candidate stops
    it, and then no snapshot is written.
    """
    s = Store(spark, store_dir)
    condition = F.col("state").isNull()
    candidates = s.customers.where(holds(condition)).select("customer_id")
    flagged = referencing(candidates, "customer_id", [(s.orders, "customer_id")])
    blocked = flagged.where("blocked").count()
    deleted = blocked == 0
    path = f"{out_dir or new_run_folder(spark, 'delete_customers')}/customers"
    if deleted:
        write_table(s.customers.where(~holds(condition)), path)
    report(spark, path, "delete_customers_guarded", deleted=deleted, blocked=blocked)
    return conform(flagged.withColumn("deleted", F.lit(deleted)),
                   "customer_id bigint, blocked boolean, deleted boolean")


DELETE_CUSTOMERS_GUARDED_SQL = """
WITH c AS (
  SELECT customer_id,
         EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = customers.customer_id)
           AS blocked
  FROM customers WHERE state IS NULL
)
SELECT customer_id, blocked, NOT (SELECT bool_or(blocked) FROM c) AS deleted FROM c
"""


def recompute_order_totals(spark: SparkSession, store_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Set each order total to the sum of its lines (NULL without lines); write the snapshot."""
    s = Store(spark, store_dir)
    sums = s.items.groupBy("order_id").agg(F.sum(line_value()).alias("_lines"))
    recomputed = materialize(s.orders.join(sums, "order_id", "left").withColumns({
        "old_total": F.col("total"),
        "total": F.col("_lines").cast("decimal(10,2)"),
    }))
    path = f"{out_dir or new_run_folder(spark, 'recompute_totals')}/store_orders"
    metrics = write_observed(recomputed, path,
                             {"orders": F.count(F.lit(1)),
                              "without_lines": F.count_if(F.col("_lines").isNull())},
                             column_names(STORE_SCHEMAS["store_orders"]))
    report(spark, path, "recompute_order_totals", snapshot=path, **metrics)
    return conform(recomputed, "order_id bigint, old_total decimal(10,2), total decimal(10,2)")


RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.total AS old_total, CAST(l.v AS DECIMAL(10,2)) AS total
FROM store_orders o
LEFT JOIN (SELECT order_id, SUM(quantity * unit_price) AS v FROM order_items GROUP BY order_id) l
  ON l.order_id = o.order_id
"""


def cancel_stale(orders: DataFrame, as_of, days: int = 30,
                 target: str = "cancelled") -> tuple[DataFrame, dt.date]:
    """Orders with pending rows older than ``days`` before as_of set to ``target``."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    stale = (F.col("status") == "pending") & (F.col("order_date") < F.lit(cutoff))
    return apply_update(orders, stale, {"status": F.lit(target)}, flag="changed"), cutoff


def cancel_stale_orders(spark: SparkSession, store_dir: str, as_of="2026-01-01", days: int = 30,
                        target: str = "cancelled", out_dir: str | None = None) -> DataFrame:
    """Cancel pending orders placed more than ``days`` days before as_of."""
    started = dt.datetime.now()
    updated, cutoff = cancel_stale(Store(spark, store_dir).orders, as_of, days, target)
    path = f"{out_dir or new_run_folder(spark, 'cancel_stale')}/store_orders"
    metrics = write_observed(updated, path, {"changed": F.count_if("changed")},
                             column_names(STORE_SCHEMAS["store_orders"]))
    report(spark, path, "cancel_stale_orders", snapshot=path, cutoff=cutoff.isoformat(),
           run_seconds=(dt.datetime.now() - started).total_seconds(), **metrics)
    return conform(updated, "order_id bigint, status string, changed boolean")


CANCEL_STALE_ORDERS_SQL = """
SELECT order_id,
       CASE WHEN status = 'pending' AND order_date < DATE '2025-12-02' THEN 'cancelled'
            ELSE status END AS status,
       COALESCE(status = 'pending' AND order_date < DATE '2025-12-02', false) AS changed
FROM store_orders
"""


def append_orders_with_defaults(spark: SparkSession, store_dir: str,
                                run_at="2026-01-01 00:00:00", out_dir: str | None = None,
                                orders_path: str | None = None) -> DataFrame:
    """Append an order per new order_id of the sale requests, omitted columns defaulted.

    Only the new rows are written: appended to ``orders_path`` when the orders
    table lives in a writable folder, otherwise to an extension folder of the
    run beside the read-only store extract.  The returned rows are the whole
    table after the append (the appended table read back, or the extract plus
    its extension), so no existing row is ever copied.  Orders that the table
    already has are left out, so a repeated append adds nothing.
    """
    s = Store(spark, store_dir)
    ddl = STORE_SCHEMAS["store_orders"]
    path = orders_path or f"{out_dir or new_run_folder(spark, 'append_orders')}/store_orders"
    present = s.orders.select("order_id").unionByName(read_table(spark, path, ddl).select("order_id"))
    fresh = (
        s.sale_requests.join(present, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.min_by(F.struct("customer_id", "requested_at"), F.col("request_id")).alias("r"))
        .select("order_id", "r.customer_id", F.to_date("r.requested_at").alias("order_date"))
    )
    rows = with_defaults(fresh, columns_of(ddl), {**ORDER_DEFAULTS, "created_at": _ts(run_at)})
    append_table(rows, path)
    report(spark, path, "append_orders_with_defaults", table=path)
    if orders_path:
        return conform(read_table(spark, path, ddl), ddl)
    return conform(s.orders.unionByName(read_table(spark, path, ddl)), ddl)


APPEND_ORDERS_WITH_DEFAULTS_SQL = """
SELECT order_id, customer_id, order_date, status, total, created_at FROM store_orders
UNION ALL
SELECT order_id, arg_min(customer_id, request_id), CAST(arg_min(requested_at, request_id) AS DATE),
       'pending', CAST(NULL AS DECIMAL(10,2)), TIMESTAMP '2026-01-01 00:00:00'
FROM sale_requests r
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = r.order_id)
GROUP BY order_id
"""
