"""Projections, filters, labels and top-k lists.

These are single-pass reports: filters are written so that Catalyst pushes
them into the Parquet scan (plain comparisons on stored columns), and labels
are CASE expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..functions import labels as L
from ..functions.dates import as_date, date_parts
from ..functions.money import discounted, line_value
from ..sources.store import Store, conform


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def stock_valuation(spark: SparkSession, store_dir: str,
                    as_of="2026-01-01 00:00:00") -> DataFrame:
    """Value of stock on hand per product with a stock level and the query time."""
    p = Store(spark, store_dir).products
    result = p.select(
        "product_id", "name", "price", "stock",
        (F.col("price") * F.col("stock")).alias("stock_value"),
        L.band(F.col("stock"), L.STOCK_LEVELS, L.STOCK_FALLBACK).alias("stock_level"),
        F.lit(_ts(as_of)).cast("timestamp_ntz").alias("as_of"),
    )
    return conform(
        result,
        "product_id bigint, name string, price decimal(10,2), stock int, "
        "stock_value decimal(21,2), stock_level string, as_of timestamp_ntz",
    )


STOCK_VALUATION_SQL = """
SELECT product_id, name, price, stock, CAST(price * stock AS DECIMAL(21,2)) AS stock_value,
       CASE WHEN stock < 5 THEN 'critical' WHEN stock < 20 THEN 'low' ELSE 'normal' END
           AS stock_level,
       TIMESTAMP '2026-01-01 00:00:00' AS as_of
FROM products
"""


def price_bands(spark: SparkSession, store_dir: str, bands=None) -> DataFrame:
    """Price band per product; the first bound the price is below wins."""
    p = Store(spark, store_dir).products
    result = p.select(
        "product_id", "price",
        L.band(F.col("price"), bands or L.PRICE_BANDS, L.PRICE_FALLBACK).alias("band"),
    )
    return conform(result, "product_id bigint, price decimal(10,2), band string")


PRICE_BANDS_SQL = """
SELECT product_id, price,
       CASE WHEN price < 100.00 THEN 'basic' WHEN price < 500.00 THEN 'intermediate'
            WHEN price < 2000.00 THEN 'premium' ELSE 'ultra premium' END AS band
FROM products
"""


def classify_orders(spark: SparkSession, store_dir: str,
                    high_value: str = "1000.00") -> DataFrame:
    """Revenue class, shipping priority and high-value flag per order."""
    o = Store(spark, store_dir).orders
    status = F.col("status")
    result = o.select(
        "order_id", "status",
        L.mapped(status, L.REVENUE_CLASS, L.REVENUE_CLASS_DEFAULT).alias("revenue_class"),
        L.mapped(status, L.SHIPPING_PRIORITY, L.SHIPPING_PRIORITY_DEFAULT).alias("priority"),
        F.coalesce(F.col("total") >= F.lit(high_value).cast("decimal(10,2)"), F.lit(False))
        .alias("high_value"),
    )
    return conform(
        result,
        "order_id bigint, status string, revenue_class string, priority string, "
        "high_value boolean",
    )


CLASSIFY_ORDERS_SQL = """
SELECT order_id, status,
       CASE status WHEN 'delivered' THEN 'confirmed' WHEN 'cancelled' THEN 'lost'
            ELSE 'in progress' END AS revenue_class,
       CASE status WHEN 'shipped' THEN 'urgent' WHEN 'approved' THEN 'process'
            WHEN 'pending' THEN 'wait' ELSE 'closed' END AS priority,
       COALESCE(total >= 1000.00, false) AS high_value
FROM store_orders
"""


def customers_by_name_pattern(spark: SparkSession, store_dir: str,
                              pattern: str = "Ka%a%") -> DataFrame:
    """Customers whose stored name matches a LIKE pattern (case-sensitive)."""
    c = Store(spark, store_dir).customers
    return conform(c.where(F.col("name").like(pattern)), "customer_id bigint, name string")


CUSTOMERS_BY_NAME_PATTERN_SQL = """
SELECT customer_id, name FROM customers WHERE name LIKE 'Ka%a%'
"""


def customers_by_state_and_signup(spark: SparkSession, store_dir: str,
                                  states=("SP", "MG"), start="2023-01-01",
                                  end="2023-12-31") -> DataFrame:
    """Customers of the listed states who signed up within [start, end]."""
    c = Store(spark, store_dir).customers
    chosen = c.where(
        F.col("state").isin(*states)
        & F.col("signup_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    return conform(
        chosen,
        "customer_id bigint, name string, city string, state string, signup_date date",
    )


CUSTOMERS_BY_STATE_AND_SIGNUP_SQL = """
SELECT customer_id, name, city, state, signup_date FROM customers
WHERE state IN ('SP', 'MG') AND signup_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""


def orders_excluding_statuses(spark: SparkSession, store_dir: str,
                              excluded=("cancelled", "pending"), minimum: str = "500.00",
                              since="2025-12-01") -> DataFrame:
    """Orders whose status is not listed and whose total or date passes a test."""
    o = Store(spark, store_dir).orders
    kept = o.where(
        ~F.col("status").isin(*excluded)
        & ((F.col("total") > F.lit(minimum).cast("decimal(10,2)"))
           | (F.col("order_date") >= F.lit(as_date(since))))
    )
    return conform(kept, "order_id bigint, status string, total decimal(10,2), order_date date")


ORDERS_EXCLUDING_STATUSES_SQL = """
SELECT order_id, status, total, order_date FROM store_orders
WHERE status NOT IN ('cancelled', 'pending')
  AND (total > 500.00 OR order_date >= DATE '2025-12-01')
"""


def customers_without_email(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers whose e-mail IS NULL (blank strings are addresses)."""
    c = Store(spark, store_dir).customers
    return conform(c.where(F.col("email").isNull()), "customer_id bigint, name string")


CUSTOMERS_WITHOUT_EMAIL_SQL = """
SELECT customer_id, name FROM customers WHERE email IS NULL
"""


def distinct_customer_locations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct (city, state) pairs of customers, NULL as a value, with their counts."""
    c = Store(spark, store_dir).customers
    result = c.groupBy("city", "state").agg(F.count(F.lit(1)).alias("customers"))
    return conform(result, "city string, state string, customers bigint")


DISTINCT_CUSTOMER_LOCATIONS_SQL = """
SELECT city, state, COUNT(*) AS customers FROM customers GROUP BY city, state
"""


def order_date_parts(spark: SparkSession, store_dir: str, as_of="2026-01-01") -> DataFrame:
    """Calendar parts, labels, date key, age and due date of every order."""
    o = Store(spark, store_dir).orders
    parts = date_parts(F.col("order_date"), as_of)
    result = o.select("order_id", *[c.alias(n) for n, c in parts.items()])
    return conform(
        result,
        "order_id bigint, year int, quarter int, month int, day int, month_key string, "
        "month_name string, weekday_name string, date_sk int, age_days int, due_date date",
    )


ORDER_DATE_PARTS_SQL = """
SELECT order_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       strftime(order_date, '%Y-%m') AS month_key, strftime(order_date, '%B') AS month_name,
       strftime(order_date, '%A') AS weekday_name,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)
           AS date_sk,
       CAST(DATE '2026-01-01' - order_date AS INTEGER) AS age_days,
       CAST(order_date + INTERVAL 30 DAY AS DATE) AS due_date
FROM store_orders
"""


def ticket_bands(spark: SparkSession, store_dir: str, discount_pct: int = 5) -> DataFrame:
    """Ticket-size band of each order and its total after a 5% discount."""
    o = Store(spark, store_dir).orders
    result = o.select(
        "order_id", "total",
        L.band(F.col("total"), L.TICKET_BANDS, L.TICKET_FALLBACK).alias("band"),
        F.round(F.col("total") - F.col("total") * discount_pct / 100, 2).alias("discounted"),
    )
    return conform(result, "order_id bigint, total decimal(10,2), band string, "
                           "discounted decimal(10,2)")


TICKET_BANDS_SQL = """
SELECT order_id, total,
       CASE WHEN total < 100.00 THEN 'low' WHEN total < 500.00 THEN 'medium'
            WHEN total < 2000.00 THEN 'high' ELSE 'premium' END AS band,
       CAST(ROUND(total - total * 5 * 0.01, 2) AS DECIMAL(10,2)) AS discounted
FROM store_orders
"""

# Discount percent per category id; other categories get none.
CATEGORY_DISCOUNTS = {1: 10, 2: 15, 3: 0, 4: 100, 5: 101, 6: -1, 7: None}


def discounted_prices(spark: SparkSession, store_dir: str, discounts=None) -> DataFrame:
    """Reprice products by a per-category percentage; invalid percentages leave the price."""
    p = Store(spark, store_dir).products
    table = discounts if discounts is not None else CATEGORY_DISCOUNTS
    pct = spark.createDataFrame(
        [(k, v) for k, v in table.items()], "category_id bigint, pct int"
    )
    result = p.join(pct, "category_id", "left").select(
        "product_id", "price", "pct", discounted(F.col("price"), F.col("pct")).alias("discounted")
    )
    return conform(result, "product_id bigint, price decimal(10,2), pct int, "
                           "discounted decimal(10,2)")


DISCOUNTED_PRICES_SQL = """
WITH pct(category_id, pct) AS (
  VALUES (1, 10), (2, 15), (3, 0), (4, 100), (5, 101), (6, -1), (7, NULL)
)
SELECT p.product_id, p.price, CAST(d.pct AS INTEGER) AS pct,
       CASE WHEN d.pct BETWEEN 0 AND 100
            THEN CAST(ROUND(p.price - p.price * d.pct * 0.01, 2) AS DECIMAL(10,2))
            ELSE p.price END AS discounted
FROM products p LEFT JOIN pct d ON d.category_id = p.category_id
"""


def top_products_by_units(spark: SparkSession, store_dir: str, n: int = 3) -> DataFrame:
    """The n products with most units sold (any status); ties cut by product id."""
    s = Store(spark, store_dir)
    units = s.items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    top = (
        units.join(s.products.select("product_id", "name"), "product_id")
        .orderBy(F.desc("units"), F.asc("product_id"))
        .limit(n)
    )
    # The window runs over the n rows left after the top-n cut.
    ranked = top.withColumn(
        "position", F.row_number().over(W.orderBy(F.desc("units"), F.asc("product_id")))
    )
    return conform(ranked, "position int, product_id bigint, name string, units bigint")


TOP_PRODUCTS_BY_UNITS_SQL = """
WITH u AS (
  SELECT i.product_id, p.name, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  GROUP BY i.product_id, p.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS position,
       product_id, name, units
FROM u ORDER BY units DESC, product_id LIMIT 3
"""


def top_product_of_month(spark: SparkSession, store_dir: str, year: int = 2025,
                         month: int = 3) -> DataFrame:
    """The product with the highest non-cancelled revenue in one month."""
    s = Store(spark, store_dir)
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)
    chosen = s.orders.where(
        F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("status") != "cancelled")
    ).select("order_id")
    revenue = (
        s.items.join(chosen, "order_id", "left_semi")
        .groupBy("product_id").agg(F.sum(line_value()).alias("revenue"))
        .join(s.products.select("product_id", "name"), "product_id")
        .orderBy(F.desc("revenue"), F.asc("product_id"))
        .limit(1)
    )
    return conform(revenue, "product_id bigint, name string, revenue decimal(38,2)")


TOP_PRODUCT_OF_MONTH_SQL = """
SELECT i.product_id, p.name, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.order_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND o.status <> 'cancelled'
GROUP BY i.product_id, p.name
ORDER BY revenue DESC, i.product_id LIMIT 1
"""


def above_average_price(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products priced above the exact catalogue mean, with the gap rounded half-up.

    With prices in cents, ``price > sum / n`` is tested as ``price * n > sum``
    and the gap ``(price * n - sum) / n`` is rounded half-up in integer
    arithmetic, so the mean's infinite decimals never round a row.
    """
    p = Store(spark, store_dir).products
    cents = (F.col("price") * 100).cast("bigint")
    stats = p.agg(F.sum(cents).alias("sum_c"), F.count(F.lit(1)).alias("n"))
    # Uncorrelated scalar subqueries: each runs once and feeds a literal.
    result = (
        p.withColumns({"sum_c": stats.select("sum_c").scalar(),
                       "n": stats.select("n").scalar()})
        .where(cents * F.col("n") > F.col("sum_c"))
        .withColumn("excess", cents * F.col("n") - F.col("sum_c"))
        .select(
            "product_id", "name", "price",
            ((F.col("sum_c") / 100).cast("double") / F.col("n")).alias("mean_price"),
            (F.expr("(2 * excess + n) div (2 * n)").cast("decimal(20,0)") / 100).alias("gap"),
        )
    )
    return conform(result, "product_id bigint, name string, price decimal(10,2), "
                           "mean_price double, gap decimal(16,2)")


ABOVE_AVERAGE_PRICE_SQL = """
WITH m AS (SELECT SUM(price) AS s, COUNT(*) AS n FROM products)
SELECT p.product_id, p.name, p.price, CAST(m.s AS DOUBLE) / m.n AS mean_price,
       CAST(ROUND((p.price * m.n - m.s) / m.n, 2) AS DECIMAL(16,2)) AS gap
FROM products p, m WHERE p.price * m.n > m.s
"""
