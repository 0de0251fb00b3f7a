"""Join reports: inner, outer, anti and semi joins, derived tables and lateral lines.

Joins are left to Spark's planner: adaptive execution turns a join into a
broadcast when one side turns out small at run time and splits skewed
partitions of sort-merge joins.  Only the fixed twelve-row category table is
broadcast by hint.  Per-order line tables are computed by aggregating lines per
order and joining back, which keeps a hot order from holding up a window task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import line_value
from ..sources.store import Store, conform


def _month(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    return start, dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)


def orders_with_customer(spark: SparkSession, store_dir: str, status: str = "shipped") -> DataFrame:
    """Orders of one status with the name and location of their (existing) customer."""
    s = Store(spark, store_dir)
    result = s.orders.where(F.col("status") == status).join(
        s.customers.select("customer_id", "name", "city", "state"), "customer_id"
    )
    return conform(
        result,
        "order_id bigint, order_date date, total decimal(10,2), customer_id bigint, "
        "name string, city string, state string",
    )


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, o.order_date, o.total, o.customer_id, c.name, c.city, c.state
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.status = 'shipped'
"""


def product_categories(store: Store) -> DataFrame:
    """Products whose category exists, with the category name."""
    return store.products.select(
        "product_id", F.col("name").alias("product_name"), "category_id", "price"
    ).join(
        store.categories.select("category_id", F.col("name").alias("category")),
        "category_id",
    )


def sales_lines(spark: SparkSession, store_dir: str, status: str = "delivered") -> DataFrame:
    """Lines of orders of one status joined through customers, products and categories."""
    s = Store(spark, store_dir)
    orders = s.orders.where(F.col("status") == status).select(
        "order_id", "order_date", "customer_id"
    ).join(s.customers.select("customer_id", F.col("name").alias("customer_name")),
           "customer_id")
    lines = s.items.join(orders, "order_id").join(product_categories(s), "product_id")
    return conform(
        lines.withColumn("subtotal", line_value()),
        "item_id bigint, order_id bigint, order_date date, customer_id bigint, "
        "customer_name string, product_id bigint, product_name string, category string, "
        "quantity int, unit_price decimal(10,2), subtotal decimal(21,2)",
    )


SALES_LINES_SQL = """
SELECT i.item_id, i.order_id, o.order_date, o.customer_id, c.name AS customer_name,
       i.product_id, p.name AS product_name, g.name AS category, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS subtotal
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = i.product_id
JOIN categories g ON g.category_id = p.category_id
WHERE o.status = 'delivered'
"""


def customers_without_orders(spark: SparkSession, store_dir: str, start="2025-01-01",
                             end="2025-12-31") -> DataFrame:
    """Customers with no order in [start, end], with their latest order before start."""
    s = Store(spark, store_dir)
    lo, hi = as_date(start), as_date(end)
    in_period = s.orders.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))
    before = (
        s.orders.where(F.col("order_date") < F.lit(lo))
        .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    )
    result = (
        s.customers.join(in_period.select("customer_id"), "customer_id", "left_anti")
        .join(before, "customer_id", "left")
    )
    return conform(result, "customer_id bigint, name string, signup_date date, "
                           "last_order_date date")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.name, c.signup_date,
       (SELECT MAX(o.order_date) FROM store_orders o
        WHERE o.customer_id = c.customer_id AND o.order_date < DATE '2025-01-01') AS last_order_date
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = c.customer_id
                  AND o.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
"""


def products_never_sold(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products on no order line at all.

    Each product sold is looked up once, so a product on many lines brings no task more rows.
    """
    s = Store(spark, store_dir)
    result = s.products.join(s.items.select("product_id").distinct(), "product_id", "left_anti")
    return conform(result, "product_id bigint, name string, category_id bigint, stock int")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, name, category_id, stock FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def line_totals(items: DataFrame) -> DataFrame:
    """Per order: units, line value and distinct products of its lines."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("lines_value"),
        F.countDistinct("product_id").alias("products"),
    )


def order_item_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per order with lines: units, computed line value, header total and the difference."""
    s = Store(spark, store_dir)
    result = s.orders.select("order_id", "total").join(line_totals(s.items), "order_id") \
        .withColumn("difference", F.col("total") - F.col("lines_value"))
    return conform(result, "order_id bigint, total decimal(10,2), units bigint, "
                           "lines_value decimal(38,2), difference decimal(38,2)")


ORDER_ITEM_TOTALS_SQL = """
WITH l AS (SELECT order_id, SUM(quantity) AS units, SUM(quantity * unit_price) AS v
           FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total, CAST(l.units AS BIGINT) AS units,
       CAST(l.v AS DECIMAL(38,2)) AS lines_value, CAST(o.total - l.v AS DECIMAL(38,2)) AS difference
FROM store_orders o JOIN l ON l.order_id = o.order_id
"""


def customer_order_breakdown(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each order with lines beside its customer's totals and its own line figures."""
    s = Store(spark, store_dir)
    per_customer = s.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_orders"), F.sum("total").alias("customer_total")
    )
    result = (
        s.orders.select("order_id", "customer_id")
        .join(line_totals(s.items).withColumnRenamed("lines_value", "value"), "order_id")
        .join(s.customers.select("customer_id", "name"), "customer_id")
        .join(per_customer, "customer_id")
    )
    return conform(
        result,
        "order_id bigint, customer_id bigint, name string, customer_orders bigint, "
        "customer_total decimal(38,2), products bigint, units bigint, value decimal(38,2)",
    )


CUSTOMER_ORDER_BREAKDOWN_SQL = """
WITH cust AS (SELECT customer_id, COUNT(*) AS n, SUM(total) AS t FROM store_orders
              GROUP BY customer_id),
l AS (SELECT order_id, COUNT(DISTINCT product_id) AS products, SUM(quantity) AS units,
             SUM(quantity * unit_price) AS v FROM order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, c.name, cust.n AS customer_orders,
       CAST(cust.t AS DECIMAL(38,2)) AS customer_total, l.products,
       CAST(l.units AS BIGINT) AS units, CAST(l.v AS DECIMAL(38,2)) AS value
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN cust ON cust.customer_id = o.customer_id JOIN l ON l.order_id = o.order_id
"""


def _period_lines(s: Store, year: int, month: int) -> tuple[DataFrame, DataFrame]:
    lo, hi = _month(year, month)
    orders = s.orders.where(F.col("order_date").between(F.lit(lo), F.lit(hi))).select("order_id")
    lines = s.items.join(orders, "order_id", "left_semi").join(
        s.products.select("product_id", F.col("name").alias("product_name"), "category_id"),
        "product_id",
    ).withColumn("subtotal", line_value())
    return orders, lines


def order_lines_apply(spark: SparkSession, store_dir: str, year: int = 2025,
                      month: int = 12) -> DataFrame:
    """The line table of each order of a month, with each line's share of the order."""
    s = Store(spark, store_dir)
    _, lines = _period_lines(s, year, month)
    lines = lines.join(
        s.categories.select("category_id", F.col("name").alias("category")),
        "category_id", "left",
    )
    order_value = F.sum("subtotal").over(W.partitionBy("order_id"))
    result = lines.withColumn("order_value", order_value).withColumn(
        "share_pct",
        F.round(F.col("subtotal") * 100 / F.nullif(F.col("order_value"), F.lit(0)), 1),
    )
    return conform(
        result,
        "order_id bigint, item_id bigint, product_name string, category string, quantity int, "
        "unit_price decimal(10,2), subtotal decimal(21,2), share_pct decimal(38,1)",
    )


ORDER_LINES_APPLY_SQL = """
WITH l AS (
  SELECT i.order_id, i.item_id, p.name AS product_name, g.name AS category, i.quantity,
         i.unit_price, i.quantity * i.unit_price AS subtotal
  FROM store_orders o
  JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN categories g ON g.category_id = p.category_id
  WHERE o.order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
)
SELECT order_id, item_id, product_name, category, quantity, unit_price,
       CAST(subtotal AS DECIMAL(21,2)) AS subtotal,
       CAST(ROUND(CAST(subtotal AS DECIMAL(38,6)) * 100
                  / NULLIF(SUM(subtotal) OVER (PARTITION BY order_id), 0), 1) AS DECIMAL(38,1))
           AS share_pct
FROM l
"""


def order_lines_outer_apply(spark: SparkSession, store_dir: str, year: int = 2025,
                            month: int = 12) -> DataFrame:
    """As the per-order line table, keeping orders without lines with empty columns."""
    s = Store(spark, store_dir)
    orders, lines = _period_lines(s, year, month)
    result = orders.join(lines.drop("category_id"), "order_id", "left")
    return conform(result, "order_id bigint, item_id bigint, product_name string, "
                           "quantity int, subtotal decimal(21,2)")


ORDER_LINES_OUTER_APPLY_SQL = """
SELECT o.order_id, l.item_id, l.product_name, l.quantity, l.subtotal
FROM store_orders o
LEFT JOIN (SELECT i.order_id, i.item_id, p.name AS product_name, i.quantity,
                  CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS subtotal
           FROM order_items i JOIN products p ON p.product_id = i.product_id) l
  ON l.order_id = o.order_id
WHERE o.order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""


def price_change_candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products with a feed row of the same key and a different (non-NULL) price."""
    s = Store(spark, store_dir)
    feed = s.product_updates.select("product_id", "change_id", F.col("price").alias("new_price"))
    joined = s.products.select("product_id", "name", "price").join(feed, "product_id") \
        .where(F.col("new_price") != F.col("price"))
    result = joined.groupBy("product_id", "name", "price").agg(
        F.countDistinct("change_id").alias("changes")
    )
    return conform(result, "product_id bigint, name string, price decimal(10,2), changes bigint")


PRICE_CHANGE_CANDIDATES_SQL = """
SELECT p.product_id, p.name, p.price, COUNT(DISTINCT u.change_id) AS changes
FROM products p JOIN product_updates u ON u.product_id = p.product_id AND u.price <> p.price
GROUP BY p.product_id, p.name, p.price
"""


def customer_order_full_match(spark: SparkSession, store_dir: str) -> DataFrame:
    """Full outer match of customers and orders on customer_id."""
    s = Store(spark, store_dir)
    c = s.customers.select("customer_id", "name")
    o = s.orders.select("order_id", F.col("customer_id").alias("order_customer_id"))
    result = c.join(o, c["customer_id"] == o["order_customer_id"], "full")
    return conform(result, "customer_id bigint, name string, order_id bigint, "
                           "order_customer_id bigint")


CUSTOMER_ORDER_FULL_MATCH_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.customer_id AS order_customer_id
FROM customers c FULL OUTER JOIN store_orders o ON o.customer_id = c.customer_id
"""
