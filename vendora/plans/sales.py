"""Sale registration and sale-batch validation.

A sale request asks for a new approved order with a single line.  Requests
are meant to be taken one at a time in (requested_at, request_id) order, and a
request fails on the first broken rule.  The only rule that depends on earlier
requests is "the order id was already registered": a request with an order id
is accepted only if it is the earliest request of that id that passes every
other rule.  That earliest request is found with one aggregation per order
id, so the batch is decided in a single set-based pass rather than a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.checks import first_reason, reasons_column
from ..operators.latest import distinct_by
from ..sources.commits import CommittedTables
from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.tables import read_table, write_table
from ..sources.workspace import materialize, new_run_folder

OUTCOME_COLUMNS = ("request_id bigint, order_id bigint, accepted boolean, reason string, "
                   "total decimal(10,2), item_id bigint")
ORDER_COLUMNS = ("order_id bigint, customer_id bigint, order_date date, status string, "
                 "total decimal(10,2), created_at timestamp_ntz")
LINE_COLUMNS = ("item_id bigint, order_id bigint, product_id bigint, quantity int, "
                "unit_price decimal(10,2)")


DECIDED_COLUMNS = (f"{OUTCOME_COLUMNS}, customer_id bigint, product_id bigint, quantity int, "
                   "price decimal(10,2), requested_at timestamp_ntz")


class BatchRejected(ValueError):
    """A batch validated in reject mode had at least one failing row."""


def _flag_in(df: DataFrame, expr, keys: DataFrame, flag: str, batch: DataFrame) -> DataFrame:
    """Add a boolean column: the value of ``expr`` is among the ``keys`` (one column).

    ``batch`` holds the requests themselves.  The keys, which may be those of a
    whole table, are first reduced to the values the batch asks for: a batch small
    enough to be broadcast then leaves the table unshuffled.
    """
    asked = batch.select(expr.alias("_k")).distinct()
    k = keys.select(F.col(keys.columns[0]).alias("_k")).join(asked, "_k", "left_semi") \
        .distinct().withColumn(flag, F.lit(True))
    return df.join(k, expr == F.col("_k"), "left").drop("_k").withColumn(
        flag, F.coalesce(flag, F.lit(False))
    )


def sale_outcomes(requests: DataFrame, orders: DataFrame, items: DataFrame,
                  customers: DataFrame, products: DataFrame) -> DataFrame:
    """Decide every distinct request: accepted, or the first failing reason."""
    r = distinct_by(requests, "request_id")
    r = _flag_in(r, F.col("order_id"), orders.select("order_id"), "_in_orders", requests)
    r = _flag_in(r, F.col("customer_id"), customers.select("customer_id"), "_customer", requests)
    r = _flag_in(r, F.col("product_id"), products.select("product_id"), "_product", requests)
    r = _flag_in(r, F.col("order_id") * 10, items.select("item_id"), "_item", requests)
    bad_quantity = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    bad_price = F.col("price").isNull()
    independent_ok = (~F.col("_in_orders") & F.col("_customer") & F.col("_product")
                      & ~bad_quantity & ~bad_price & ~F.col("_item"))
    place = F.struct("requested_at", "request_id")
    r = r.withColumns({"_ok": independent_ok, "_place": place})
    first_ok = r.where("_ok").groupBy("order_id").agg(F.min("_place").alias("_first_ok"))
    r = r.join(first_ok, "order_id", "left")
    taken_earlier = F.col("_first_ok").isNotNull() & (F.col("_place") > F.col("_first_ok"))
    reason = first_reason([
        ("order_exists", F.col("_in_orders") | taken_earlier),
        ("unknown_customer", ~F.col("_customer")),
        ("unknown_product", ~F.col("_product")),
        ("bad_quantity", bad_quantity),
        ("bad_price", bad_price),
        ("item_exists", F.col("_item")),
    ])
    accepted = F.col("_ok") & (F.col("_place") == F.col("_first_ok"))
    return r.select(
        "request_id", "order_id", "customer_id", "product_id", "quantity", "price", "requested_at",
        accepted.alias("accepted"),
        F.when(~accepted, reason).alias("reason"),
        F.when(accepted, (F.col("quantity") * F.col("price")).cast("decimal(10,2)")).alias("total"),
        F.when(accepted, F.col("order_id") * 10).alias("item_id"),
    )


def registration_tables(spark: SparkSession, folder: str) -> CommittedTables:
    """Orders, lines and decided requests that registrations keep in a folder."""
    return CommittedTables(spark, folder, {"store_orders": ORDER_COLUMNS, "order_items": LINE_COLUMNS,
                                           "decided_requests": DECIDED_COLUMNS})


def registered(spark: SparkSession, folder: str, table: str, columns: str) -> DataFrame:
    """The ``columns`` of one table's committed rows."""
    return conform(registration_tables(spark, folder).read(table), columns)


def registration_rows(decided: DataFrame, day: dt.date) -> dict[str, DataFrame]:
    """What a batch of decided requests adds: an order and its line for each accepted one.

    ``decided_requests`` keeps every request, rejected ones with their reason.
    """
    accepted = decided.where("accepted")
    orders = accepted.select(
        "order_id", "customer_id", F.lit(day).alias("order_date"), F.lit("approved").alias("status"),
        "total", F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz").alias("created_at"))
    lines = accepted.select("item_id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"))
    return {"store_orders": conform(orders, ORDER_COLUMNS), "order_items": conform(lines, LINE_COLUMNS),
            "decided_requests": conform(decided, DECIDED_COLUMNS)}


def register_sales(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                   out_dir: str | None = None) -> DataFrame:
    """Register a feed of one-line sales: add orders and their lines, keep rejections.

    Every call is a batch of its own and only adds to ``out_dir``: a request that an
    earlier call decided keeps its outcome, and an order registered before counts as
    existing.  A batch's orders, lines and decisions become visible together, so an
    order is never seen without its line, wherever a run stops; running it again
    registers what is missing.  Returns the outcome of each request in the feed.
    """
    s, day = Store(spark, store_dir), as_date(as_of)
    out = out_dir or new_run_folder(spark, "register_sales")
    tables = registration_tables(spark, out)
    orders = s.orders.select("order_id").unionByName(tables.read("store_orders").select("order_id"))
    items = s.items.select("item_id").unionByName(tables.read("order_items").select("item_id"))
    known = tables.read("decided_requests").select("request_id")
    fresh = s.sale_requests.join(known, "request_id", "left_anti")
    decided = materialize(sale_outcomes(fresh, orders, items, s.customers, s.products))
    if not decided.isEmpty():
        batch = tables.commit(registration_rows(decided, day))
        report(spark, f"{out}/store_orders", "register_sales", folder=out, batch_id=batch)
    asked = s.sale_requests.select("request_id")
    return conform(tables.read("decided_requests").join(asked, "request_id", "left_semi"), OUTCOME_COLUMNS)


REGISTER_SALES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sale_requests),
f AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = r.order_id) AS in_orders,
         EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) AS known_customer,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) AS known_product,
         (r.quantity IS NULL OR r.quantity <= 0) AS bad_quantity,
         (r.price IS NULL) AS bad_price,
         EXISTS (SELECT 1 FROM order_items i WHERE i.item_id = r.order_id * 10) AS item_exists
  FROM r
), g AS (
  SELECT *, (NOT in_orders AND known_customer AND known_product AND NOT bad_quantity
             AND NOT bad_price AND NOT item_exists) AS ok FROM f
), firsts AS (
  SELECT order_id, MIN((requested_at, request_id)) AS first_ok FROM g WHERE ok GROUP BY order_id
), d AS (
  SELECT g.*, firsts.first_ok,
         g.ok AND (g.requested_at, g.request_id) = firsts.first_ok AS accepted
  FROM g LEFT JOIN firsts ON firsts.order_id = g.order_id
)
SELECT request_id, order_id, accepted,
       CASE WHEN accepted THEN NULL
            WHEN in_orders OR (first_ok IS NOT NULL AND (requested_at, request_id) > first_ok)
                 THEN 'order_exists'
            WHEN NOT known_customer THEN 'unknown_customer'
            WHEN NOT known_product THEN 'unknown_product'
            WHEN bad_quantity THEN 'bad_quantity'
            WHEN bad_price THEN 'bad_price'
            WHEN item_exists THEN 'item_exists' END AS reason,
       CASE WHEN accepted THEN CAST(quantity * price AS DECIMAL(10,2)) END AS total,
       CASE WHEN accepted THEN order_id * 10 END AS item_id
FROM d
"""


def validation_reasons(requests: DataFrame, orders: DataFrame, customers: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Every distinct request with the sorted names of the rules it breaks."""
    r = distinct_by(requests, "request_id")
    sharing = r.groupBy("order_id").agg(F.count(F.lit(1)).alias("_sharing"))
    r = r.join(sharing, "order_id", "left")
    r = _flag_in(r, F.col("order_id"), orders.select("order_id"), "_in_orders", requests)
    r = _flag_in(r, F.col("customer_id"), customers.select("customer_id"), "_customer", requests)
    r = _flag_in(r, F.col("product_id"), products.select("product_id"), "_product", requests)
    reasons = reasons_column({
        "duplicate_order_id": F.col("_sharing") > 1,
        "order_exists": F.col("_in_orders"),
        "unknown_customer": ~F.col("_customer"),
        "unknown_product": ~F.col("_product"),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
    })
    return r.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def validate_sale_batch(spark: SparkSession, store_dir: str, mode: str = "quarantine",
                        out_dir: str | None = None) -> DataFrame:
    """Split the distinct sale requests into accepted and quarantined rows with reasons.

    In ``reject`` mode the whole batch fails (``BatchRejected``) when any row
    is quarantined, and nothing is written.
    """
    s = Store(spark, store_dir)
    checked = materialize(
        validation_reasons(s.sale_requests, s.orders, s.customers, s.products))
    columns = [c for c in s.sale_requests.columns]
    if mode == "reject":
        failing = checked.where(~F.col("accepted")).count()
        if failing:
            raise BatchRejected(f"{failing} sale requests break a rule; batch rejected")
    out = out_dir or new_run_folder(spark, "validate_sales")
    write_table(checked.where("accepted").select(*columns), f"{out}/accepted")
    write_table(checked.where(~F.col("accepted")).select(*columns, "reasons"), f"{out}/quarantined")
    accepted = read_table(spark, f"{out}/accepted").select(
        "request_id", F.lit(True).alias("accepted"),
        F.array().cast("array<string>").alias("reasons"))
    rejected = read_table(spark, f"{out}/quarantined").select(
        "request_id", F.lit(False).alias("accepted"), "reasons")
    return conform(accepted.unionByName(rejected),
                   "request_id bigint, accepted boolean, reasons array<string>")


VALIDATE_SALE_BATCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM sale_requests),
s AS (SELECT order_id, COUNT(*) AS n FROM r GROUP BY order_id),
f AS (
  SELECT r.request_id, list_filter([
    CASE WHEN s.n > 1 THEN 'duplicate_order_id' END,
    CASE WHEN EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = r.order_id)
         THEN 'order_exists' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
         THEN 'unknown_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
         THEN 'unknown_product' END,
    CASE WHEN r.quantity IS NULL OR r.quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN r.price IS NULL OR r.price <= 0 THEN 'bad_price' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM r JOIN s ON s.order_id = r.order_id
)
SELECT request_id, len(reasons) = 0 AS accepted, list_sort(reasons) AS reasons FROM f
"""
