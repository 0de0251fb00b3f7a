"""Reusable views and parameterised reports.

A view is a named, lazy DataFrame registered with ``createOrReplaceTempView``;
queries on it are inlined by the analyzer, so filters on the view still reach
the Parquet scans underneath.  Parameterised reports bind their arguments as
named SQL parameters rather than pasting text into the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import line_value, mean_of
from ..sources.store import Store, conform

CUSTOMER_ORDERS_VIEW = "customer_orders"
CUSTOMER_KPIS_VIEW = "customer_kpis"
ITEM_DETAILS_VIEW = "item_details"


def register_customer_orders(store: Store, name: str = CUSTOMER_ORDERS_VIEW) -> DataFrame:
    """View: one row per order of an existing customer, with the customer's location."""
    view = store.orders.select("order_id", "order_date", "status", "total", "customer_id").join(
        store.customers.select("customer_id", "name", "city", "state"), "customer_id"
    ).select("order_id", "order_date", "status", "total", "customer_id", "name", "city", "state")
    view.createOrReplaceTempView(name)
    return view


def customer_orders_view(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders and totals per (state, status), read from the registered order view."""
    register_customer_orders(Store(spark, store_dir))
    result = spark.sql(
        f"SELECT state, status, COUNT(*) AS orders, SUM(total) AS total "
        f"FROM {CUSTOMER_ORDERS_VIEW} GROUP BY state, status"
    )
    return conform(result, "state string, status string, orders bigint, total decimal(38,2)")


CUSTOMER_ORDERS_VIEW_SQL = """
SELECT c.state, o.status, COUNT(*) AS orders, CAST(SUM(o.total) AS DECIMAL(38,2)) AS total
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.state, o.status
"""


def register_customer_kpis(store: Store, name: str = CUSTOMER_KPIS_VIEW) -> DataFrame:
    """View: order count, totals, delivered and cancelled revenue per customer.

    Orders are aggregated per customer_id first, then left-joined to every
    customer, so customers without orders appear with zero counts.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    per_customer = store.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("total"),
        mean_of("total").alias("avg_total"),
        F.sum(F.when(F.col("status") == "delivered", F.col("total"))).alias("delivered_revenue"),
        F.sum(F.when(F.col("status") == "cancelled", F.col("total"))).alias("cancelled_revenue"),
        F.max("order_date").alias("last_order_date"),
    )
    view = store.customers.select("customer_id", "name", "state").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id", "name", "state",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "total", "avg_total",
        F.coalesce("delivered_revenue", zero).alias("delivered_revenue"),
        F.coalesce("cancelled_revenue", zero).alias("cancelled_revenue"),
        "last_order_date",
    )
    view.createOrReplaceTempView(name)
    return view


def customer_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer KPIs, read from the registered KPI view."""
    register_customer_kpis(Store(spark, store_dir))
    return conform(
        spark.table(CUSTOMER_KPIS_VIEW),
        "customer_id bigint, name string, orders bigint, total decimal(38,2), "
        "avg_total double, delivered_revenue decimal(38,2), cancelled_revenue decimal(38,2), "
        "last_order_date date",
    )


CUSTOMER_KPIS_SQL = """
SELECT c.customer_id, c.name, COUNT(o.order_id) AS orders,
       CAST(SUM(o.total) AS DECIMAL(38,2)) AS total,
       CAST(SUM(o.total) AS DOUBLE) / NULLIF(COUNT(o.total), 0) AS avg_total,
       CAST(COALESCE(SUM(CASE WHEN o.status = 'delivered' THEN o.total END), 0) AS DECIMAL(38,2))
           AS delivered_revenue,
       CAST(COALESCE(SUM(CASE WHEN o.status = 'cancelled' THEN o.total END), 0) AS DECIMAL(38,2))
           AS cancelled_revenue,
       MAX(o.order_date) AS last_order_date
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
"""


def revenue_by_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """Delivered revenue and customers per state, aggregated again from the KPI view."""
    register_customer_kpis(Store(spark, store_dir))
    result = spark.table(CUSTOMER_KPIS_VIEW).groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("delivered_revenue").alias("delivered_revenue")
    )
    return conform(result, "state string, customers bigint, delivered_revenue decimal(38,2)")


REVENUE_BY_STATE_SQL = """
WITH k AS (
  SELECT c.customer_id, c.state,
         COALESCE(SUM(CASE WHEN o.status = 'delivered' THEN o.total END), 0) AS d
  FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.state
)
SELECT state, COUNT(*) AS customers, CAST(SUM(d) AS DECIMAL(38,2)) AS delivered_revenue
FROM k GROUP BY state
"""


def register_item_details(store: Store, name: str = ITEM_DETAILS_VIEW) -> DataFrame:
    """View: order lines with order date, status, product, category and subtotal."""
    view = (
        store.items.join(store.orders.select("order_id", "order_date", "status"), "order_id")
        .join(store.products.select("product_id", F.col("name").alias("product_name"),
                                    "category_id"), "product_id")
        .join(store.categories.select("category_id", F.col("name").alias("category")),
              "category_id")
        .withColumn("subtotal", line_value())
        .select("item_id", "order_id", "order_date", "status", "product_id", "product_name",
                "category", "quantity", "unit_price", "subtotal")
    )
    view.createOrReplaceTempView(name)
    return view


def item_details(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines with order, product and category attributes, read from the view."""
    register_item_details(Store(spark, store_dir))
    return conform(
        spark.table(ITEM_DETAILS_VIEW),
        "item_id bigint, order_id bigint, order_date date, status string, product_id bigint, "
        "product_name string, category string, quantity int, unit_price decimal(10,2), "
        "subtotal decimal(21,2)",
    )


ITEM_DETAILS_SQL = """
SELECT i.item_id, i.order_id, o.order_date, o.status, i.product_id, p.name AS product_name,
       g.name AS category, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS subtotal
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN categories g ON g.category_id = p.category_id
"""


def customer_tiers(spark: SparkSession, store_dir: str, vip_above: int = 3) -> DataFrame:
    """Tier every customer by order count: VIP above 3, regular from 1, else new."""
    s = Store(spark, store_dir)
    counts = s.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    result = s.customers.select("customer_id").join(counts, "customer_id", "left") \
        .withColumn("orders", F.coalesce("orders", F.lit(0))) \
        .withColumn("tier", F.when(F.col("orders") > vip_above, "VIP")
                    .when(F.col("orders") >= 1, "regular").otherwise("new"))
    return conform(result, "customer_id bigint, orders bigint, tier string")


CUSTOMER_TIERS_SQL = """
SELECT c.customer_id, COUNT(o.order_id) AS orders,
       CASE WHEN COUNT(o.order_id) > 3 THEN 'VIP' WHEN COUNT(o.order_id) >= 1 THEN 'regular'
            ELSE 'new' END AS tier
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def orders_in_period(spark: SparkSession, store_dir: str, start="2025-06-01",
                     end="2025-06-15") -> DataFrame:
    """Orders placed in [start, end] with their customer, as a parameterised SQL report."""
    s = Store(spark, store_dir)
    result = spark.sql(
        "SELECT o.order_id, o.order_date, o.status, o.total, o.customer_id, c.name "
        "FROM {orders} o JOIN {customers} c ON c.customer_id = o.customer_id "
        "WHERE o.order_date BETWEEN :start AND :end",
        args={"start": as_date(start), "end": as_date(end)},
        orders=s.orders, customers=s.customers,
    )
    return conform(result, "order_id bigint, order_date date, status string, "
                           "total decimal(10,2), customer_id bigint, name string")


ORDERS_IN_PERIOD_SQL = """
SELECT o.order_id, o.order_date, o.status, o.total, o.customer_id, c.name
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
"""


def order_lines_in_period(spark: SparkSession, store_dir: str, start="2025-06-01",
                          end="2025-06-15") -> DataFrame:
    """Lines of orders placed in [start, end], each with its order's returned line count."""
    s = Store(spark, store_dir)
    orders = s.orders.where(
        F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    ).select("order_id", "order_date")
    lines = s.items.join(orders, "order_id").join(
        s.products.select("product_id", F.col("name").alias("product_name")), "product_id"
    )
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"))
    return conform(
        lines.join(counts, "order_id"),
        "order_id bigint, order_date date, item_id bigint, product_name string, quantity int, "
        "unit_price decimal(10,2), lines_in_order bigint",
    )


ORDER_LINES_IN_PERIOD_SQL = """
SELECT o.order_id, o.order_date, i.item_id, p.name AS product_name, i.quantity, i.unit_price,
       COUNT(*) OVER (PARTITION BY o.order_id) AS lines_in_order
FROM store_orders o JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.order_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
"""
