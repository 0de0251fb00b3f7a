"""Aggregate reports over the store tables.

Every report aggregates as early as it can: order lines are first summed per
order or per product (a map-side combined hash aggregate), and only the small
aggregate meets the dimension tables.  That keeps the hot product, which sits
on about a tenth of all lines, from turning a join into one huge task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..functions.money import line_value, mean_of
from ..operators.keys import tasks_for
from ..sources.store import Store, conform

DELIVERED = "delivered"
CANCELLED = "cancelled"
#: Tasks that share the orders of one product.
PRODUCT_SHARES = 8


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, nxt - dt.timedelta(days=1)


# ---------------------------------------------------------------------------
# Category revenue (the flagship report)
# ---------------------------------------------------------------------------

CATEGORY_REVENUE_COLUMNS = "category_id bigint, category string, revenue decimal(38,2)"


def revenue_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                        categories: DataFrame, start, end,
                        status: str = DELIVERED) -> DataFrame:
    """Line revenue per category for orders of one status placed in [start, end]."""
    chosen = orders.where(
        (F.col("status") == status)
        & F.col("order_date").between(F.lit(_date(start)), F.lit(_date(end)))
    ).select("order_id")
    per_product = (
        items.join(chosen, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(line_value()).alias("revenue"))
    )
    return conform(
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .join(categories.select("category_id", F.col("name").alias("category")),
              "category_id")
        .groupBy("category_id", "category")
        .agg(F.sum("revenue").alias("revenue")),
        CATEGORY_REVENUE_COLUMNS,
    )


def category_revenue(spark: SparkSession, store_dir: str, start="2024-01-01",
                     end="2024-01-31") -> DataFrame:
    """Delivered line revenue per category for a date range, both ends included."""
    s = Store(spark, store_dir)
    return revenue_by_category(s.orders, s.items, s.products, s.categories, start, end)


CATEGORY_REVENUE_SQL = """
SELECT c.category_id, c.name AS category,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE o.status = 'delivered' AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY c.category_id, c.name
"""


# ---------------------------------------------------------------------------
# Customer spend
# ---------------------------------------------------------------------------

def customer_spend(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer over delivered orders: count, total, mean, largest, first and last date."""
    s = Store(spark, store_dir)
    per_customer = (
        s.orders.where(F.col("status") == DELIVERED)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("total_spent"),
            mean_of("total").alias("avg_total"),
            F.max("total").alias("max_total"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    return conform(
        per_customer.join(s.customers.select("customer_id", "name"), "customer_id"),
        "customer_id bigint, name string, orders bigint, total_spent decimal(38,2), "
        "avg_total double, max_total decimal(10,2), first_date date, last_date date",
    )


CUSTOMER_SPEND_SQL = """
SELECT o.customer_id, c.name, COUNT(*) AS orders,
       CAST(SUM(o.total) AS DECIMAL(38,2)) AS total_spent,
       CAST(SUM(o.total) AS DOUBLE) / NULLIF(COUNT(o.total), 0) AS avg_total,
       MAX(o.total) AS max_total, MIN(o.order_date) AS first_date, MAX(o.order_date) AS last_date
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.status = 'delivered'
GROUP BY o.customer_id, c.name
"""


# ---------------------------------------------------------------------------
# Orders per customer
# ---------------------------------------------------------------------------

def order_counts(orders: DataFrame) -> DataFrame:
    """Number of orders and sum of their totals per customer_id."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total_sum")
    )


def orders_per_customer(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every customer with the number and sum of their orders, zero when none."""
    s = Store(spark, store_dir)
    # Aggregated orders on the left, every customer kept from the right.
    joined = order_counts(s.orders).join(
        s.customers.select("customer_id", "name"), "customer_id", "right"
    )
    return conform(
        joined.withColumn("orders", F.coalesce("orders", F.lit(0))),
        "customer_id bigint, name string, orders bigint, total_sum decimal(38,2)",
    )


ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.name, COUNT(o.order_id) AS orders,
       CAST(SUM(o.total) AS DECIMAL(38,2)) AS total_sum
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
"""


# ---------------------------------------------------------------------------
# Category sales
# ---------------------------------------------------------------------------

def category_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per category over non-cancelled orders: distinct orders, units, revenue, mean price.

    Amounts are summed per product, orders counted per category: no task has to keep the
    amounts of every order and category.  A product's orders are dealt out to several
    tasks when they look up its category.
    """
    s = Store(spark, store_dir)
    tasks = tasks_for(s.items)
    open_orders = s.orders.where(F.col("status") != CANCELLED).select("order_id").repartition(tasks, "order_id")
    lines = s.items.select("order_id", "product_id", "quantity", "unit_price").repartition(tasks, "order_id") \
        .join(open_orders, "order_id", "left_semi")
    per_product = (
        lines.groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("revenue"),
            F.sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("price_n"),
        )
    )
    categorised = s.products.select("product_id", "category_id").join(
        s.categories.select("category_id", F.col("name").alias("category")), "category_id")
    amounts = per_product.join(categorised, "product_id").groupBy("category_id", "category").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("price_n")).alias("avg_unit_price"),
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SHARES - 1))).alias("share")
    share = F.pmod(F.xxhash64("order_id"), F.lit(PRODUCT_SHARES)).cast("int").alias("share")
    orders = (
        lines.select("order_id", "product_id", share).repartition(tasks, "product_id", "share")
        .join(categorised.select("*", shares).repartition(tasks, "product_id", "share"), ["product_id", "share"])
        .groupBy("category_id", "category").agg(F.countDistinct("order_id").alias("orders"))
    )
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("category_id", "category")]
    result = amounts.alias("a").join(orders.alias("o"), same).select("a.*", "o.orders")
    return conform(
        result,
        "category_id bigint, category string, orders bigint, units bigint, "
        "revenue decimal(38,2), avg_unit_price double",
    )


CATEGORY_SALES_SQL = """
SELECT c.category_id, c.name AS category, COUNT(DISTINCT i.order_id) AS orders,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(i.unit_price) AS DOUBLE) / COUNT(i.unit_price) AS avg_unit_price
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE o.status <> 'cancelled'
GROUP BY c.category_id, c.name
"""


# ---------------------------------------------------------------------------
# Monthly revenue and the status pivot
# ---------------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Delivered order count and revenue per calendar month."""
    s = Store(spark, store_dir)
    result = (
        s.orders.where(F.col("status") == DELIVERED)
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    )
    return conform(result, "year int, month int, orders bigint, revenue decimal(38,2)")


MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM store_orders WHERE status = 'delivered'
GROUP BY 1, 2
"""


def monthly_status_pivot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per month: delivered revenue, cancelled revenue and pending orders side by side."""
    s = Store(spark, store_dir)
    status = F.col("status")
    zero = F.lit(0).cast("decimal(10,2)")
    result = s.orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.coalesce(F.sum(F.when(status == DELIVERED, F.col("total"))), zero)
        .alias("delivered_revenue"),
        F.coalesce(F.sum(F.when(status == CANCELLED, F.col("total"))), zero)
        .alias("cancelled_revenue"),
        F.count_if(status == "pending").alias("pending_orders"),
    )
    return conform(
        result,
        "year int, month int, delivered_revenue decimal(38,2), "
        "cancelled_revenue decimal(38,2), pending_orders bigint",
    )


MONTHLY_STATUS_PIVOT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(COALESCE(SUM(CASE WHEN status = 'delivered' THEN total END), 0) AS DECIMAL(38,2))
           AS delivered_revenue,
       CAST(COALESCE(SUM(CASE WHEN status = 'cancelled' THEN total END), 0) AS DECIMAL(38,2))
           AS cancelled_revenue,
       COUNT(CASE WHEN status = 'pending' THEN 1 END) AS pending_orders
FROM store_orders GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Thresholds
# ---------------------------------------------------------------------------

def revenue_over_threshold(spark: SparkSession, store_dir: str,
                           customer_minimum: str = "1000.00",
                           category_minimum: str = "500.00") -> DataFrame:
    """Customers above 1000 and categories above 500 of delivered revenue (strict)."""
    s = Store(spark, store_dir)
    delivered = s.orders.where(F.col("status") == DELIVERED)
    customers = (
        delivered.groupBy("customer_id").agg(F.sum("total").alias("revenue"))
        .where(F.col("revenue") > F.lit(customer_minimum).cast("decimal(10,2)"))
        .select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"), "revenue")
    )
    per_product = (
        s.items.join(delivered.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id").agg(F.sum(line_value()).alias("revenue"))
    )
    categories = (
        per_product.join(s.products.select("product_id", "category_id"), "product_id")
        .join(s.categories.select("category_id"), "category_id")
        .groupBy("category_id").agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue") > F.lit(category_minimum).cast("decimal(10,2)"))
        .select(F.lit("category").alias("kind"), F.col("category_id").alias("id"), "revenue")
    )
    ddl = "kind string, id bigint, revenue decimal(38,2)"
    return conform(customers, ddl).unionByName(conform(categories, ddl))


REVENUE_OVER_THRESHOLD_SQL = """
SELECT 'customer' AS kind, customer_id AS id, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM store_orders WHERE status = 'delivered'
GROUP BY customer_id HAVING SUM(total) > 1000.00
UNION ALL
SELECT 'category', c.category_id, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2))
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE o.status = 'delivered'
GROUP BY c.category_id HAVING SUM(i.quantity * i.unit_price) > 500.00
"""


def above_average_ticket(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers whose mean delivered order beats the mean of all delivered orders.

    The comparison ``sum_c / n_c > S / N`` is made exactly as
    ``sum_c * N > S * n_c`` in decimals, so no rounding decides a row.
    """
    s = Store(spark, store_dir)
    counted = s.orders.where((F.col("status") == DELIVERED) & F.col("total").isNotNull())
    overall = counted.agg(F.sum("total").alias("all_sum"), F.count(F.lit(1)).alias("all_n"))
    per_customer = counted.groupBy("customer_id").agg(
        F.sum("total").alias("c_sum"), F.count(F.lit(1)).alias("orders")
    )
    # Uncorrelated scalar subqueries: each runs once and feeds a literal.
    above = per_customer.withColumns({
        "all_sum": overall.select("all_sum").scalar(),
        "all_n": overall.select("all_n").scalar(),
    }).where(
        F.col("c_sum") * F.col("all_n").cast("decimal(20,0)")
        > F.col("all_sum") * F.col("orders").cast("decimal(20,0)")
    )
    result = above.join(s.customers.select("customer_id", "name"), "customer_id").withColumn(
        "avg_total", F.col("c_sum").cast("double") / F.col("orders")
    )
    return conform(result, "customer_id bigint, name string, orders bigint, avg_total double")


ABOVE_AVERAGE_TICKET_SQL = """
WITH counted AS (
  SELECT * FROM store_orders WHERE status = 'delivered' AND total IS NOT NULL
), overall AS (SELECT SUM(total) AS s, COUNT(*) AS n FROM counted)
SELECT o.customer_id, c.name, COUNT(*) AS orders,
       CAST(SUM(o.total) AS DOUBLE) / COUNT(*) AS avg_total
FROM counted o JOIN customers c ON c.customer_id = o.customer_id, overall
GROUP BY o.customer_id, c.name, overall.s, overall.n
HAVING SUM(o.total) * overall.n > overall.s * COUNT(*)
"""


def revenue_at_risk(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer: delivered against other open revenue, and the delivered percent.

    Negative totals can bring the sum of both close to 0.  A percent beyond what its
    column holds (9999.9 either way) is NULL then; both revenues stay exact.
    """
    s = Store(spark, store_dir)
    zero = F.lit(0).cast("decimal(10,2)")
    per_customer = (
        s.orders.where(F.col("status") != CANCELLED)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("status") == DELIVERED, F.col("total"))), zero)
            .alias("delivered"),
            F.coalesce(F.sum(F.when(F.col("status") != DELIVERED, F.col("total"))), zero)
            .alias("other"),
        )
    )
    denominator = F.nullif(F.col("delivered") + F.col("other"), F.lit(0))
    result = per_customer.join(s.customers.select("customer_id", "name"), "customer_id") \
        .withColumn("pct_delivered",
                    F.round(F.col("delivered") * 100 / denominator, 1).try_cast("decimal(5,1)"))
    return conform(
        result,
        "customer_id bigint, name string, delivered decimal(38,2), other decimal(38,2), "
        "pct_delivered decimal(5,1)",
    )


REVENUE_AT_RISK_SQL = """
WITH per AS (
  SELECT o.customer_id, c.name,
         COALESCE(SUM(CASE WHEN o.status = 'delivered' THEN o.total END), 0) AS delivered,
         COALESCE(SUM(CASE WHEN o.status <> 'delivered' THEN o.total END), 0) AS other
  FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.status <> 'cancelled'
  GROUP BY o.customer_id, c.name
)
SELECT customer_id, name, CAST(delivered AS DECIMAL(38,2)) AS delivered,
       CAST(other AS DECIMAL(38,2)) AS other,
       TRY_CAST(ROUND(CAST(delivered AS DECIMAL(38,4)) * 100 / NULLIF(delivered + other, 0), 1)
                AS DECIMAL(5,1)) AS pct_delivered
FROM per
"""


# ---------------------------------------------------------------------------
# Cohorts
# ---------------------------------------------------------------------------

def cohort_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers and revenue per cohort (month of first counted order) and activity month.

    Orders are first reduced to one row per (customer, month), at most one per
    calendar month per customer, so the per-customer window that finds the
    cohort never holds more than the number of months, however skewed the
    order counts are.
    """
    s = Store(spark, store_dir)
    per_customer_month = (
        s.orders.where(F.col("status") != CANCELLED)
        .groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    with_cohort = per_customer_month.withColumn(
        "cohort", F.min("month").over(W.partitionBy("customer_id"))
    )
    result = with_cohort.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    return conform(result, "cohort string, month string, customers bigint, revenue decimal(38,2)")


COHORT_ACTIVITY_SQL = """
WITH counted AS (SELECT * FROM store_orders WHERE status <> 'cancelled'),
first AS (SELECT customer_id, MIN(order_date) AS first_date FROM counted GROUP BY customer_id)
SELECT strftime(f.first_date, '%Y-%m') AS cohort, strftime(o.order_date, '%Y-%m') AS month,
       COUNT(DISTINCT o.customer_id) AS customers, CAST(SUM(o.total) AS DECIMAL(38,2)) AS revenue
FROM counted o JOIN first f ON f.customer_id = o.customer_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Order product list, approximate monthly actives
# ---------------------------------------------------------------------------

def order_product_list(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each order's product names joined by ', ' in increasing item_id order."""
    s = Store(spark, store_dir)
    named = s.items.select("order_id", "item_id", "product_id").join(
        s.products.where(F.col("name").isNotNull()).select("product_id", "name"), "product_id"
    )
    result = named.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "name"))).alias("lines_sorted"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        "order_id",
        F.array_join(F.transform("lines_sorted", lambda x: x["name"]), ", ").alias("products"),
        "lines",
    )
    return conform(result, "order_id bigint, products string, lines bigint")


ORDER_PRODUCT_LIST_SQL = """
SELECT i.order_id, string_agg(p.name, ', ' ORDER BY i.item_id) AS products, COUNT(*) AS lines
FROM order_items i JOIN products p ON p.product_id = i.product_id
WHERE p.name IS NOT NULL
GROUP BY i.order_id
"""


def approx_monthly_active_customers(spark: SparkSession, store_dir: str,
                                    relative_error: float = 0.01) -> DataFrame:
    """Exact order count and HyperLogLog++ distinct customers per month."""
    s = Store(spark, store_dir)
    result = (
        s.orders.where(F.col("status") != CANCELLED)
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", relative_error).alias("active_customers"),
        )
    )
    return conform(result, "month string, orders bigint, active_customers double")
