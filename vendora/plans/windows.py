"""Window reports: sequences, latest and first rows, ranks, running totals, neighbours.

Two rules keep these parallel at any size:

* "one row per key" questions (latest order, first order) are aggregates
  with ``max_by`` / ``min_by``, which combine map-side, instead of
  ``row_number`` windows that gather each key into one task;
* ordered questions over the whole table, or per customer where a customer may
  own a large share of the orders, go through the two-level operators of
  ``vendora.operators.ordering``.

Per-group totals shown on each row (line counts, shares, customer means) are
aggregated per group and joined back; adaptive execution splits a skewed join
partition, which a window cannot do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..functions.money import line_value
from ..operators.ordering import neighbours, prefix_sums, sequence_numbers
from ..sources.store import Store, conform

DELIVERED = "delivered"
CANCELLED = "cancelled"


def order_sequence(spark: SparkSession, store_dir: str, blocks: int | None = None,
                   descending: bool = False) -> DataFrame:
    """Number each customer's orders 1..n by order_date, then order_id; newest first if asked."""
    o = Store(spark, store_dir).orders.select("order_id", "customer_id", "order_date")
    order = [F.col(c).desc() if descending else F.col(c) for c in ("order_date", "order_id")]
    result = sequence_numbers(o, order, "seq", ["customer_id"], blocks)
    return conform(result, "order_id bigint, customer_id bigint, order_date date, seq int")


ORDER_SEQUENCE_SQL = """
SELECT order_id, customer_id, order_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS INTEGER)
           AS seq
FROM store_orders
"""


def latest_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest order of each customer (greatest date, then id), any status."""
    o = Store(spark, store_dir).orders
    picked = o.groupBy("customer_id").agg(
        F.max_by(F.struct("order_id", "order_date", "status", "total"),
                 F.struct("order_date", "order_id")).alias("o")
    ).select("customer_id", "o.*")
    return conform(picked, "customer_id bigint, order_id bigint, order_date date, "
                           "status string, total decimal(10,2)")


LATEST_ORDER_SQL = """
SELECT customer_id, order_id, order_date, status, total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY order_date DESC, order_id DESC) AS rn
  FROM store_orders) WHERE rn = 1
"""


def first_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """First non-cancelled order of each existing customer (smallest date, then id)."""
    s = Store(spark, store_dir)
    picked = s.orders.where(F.col("status") != CANCELLED).groupBy("customer_id").agg(
        F.min_by(F.struct("order_id", "order_date", "total"),
                 F.struct("order_date", "order_id")).alias("o")
    ).select("customer_id", "o.*")
    result = picked.join(s.customers.select("customer_id", "name"), "customer_id")
    return conform(result, "customer_id bigint, name string, order_id bigint, "
                           "order_date date, total decimal(10,2)")


FIRST_ORDER_SQL = """
SELECT customer_id, name, order_id, order_date, total FROM (
  SELECT o.*, c.name, ROW_NUMBER() OVER (PARTITION BY o.customer_id
                                         ORDER BY o.order_date, o.order_id) AS rn
  FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.status <> 'cancelled') WHERE rn = 1
"""


def _product_revenue(s: Store) -> DataFrame:
    """Revenue per product over all lines whose product and category exist."""
    revenue = s.items.groupBy("product_id").agg(F.sum(line_value()).alias("revenue"))
    return revenue.join(s.products.select("product_id", "category_id"), "product_id").join(
        s.categories.select("category_id"), "category_id"
    )


def product_rank_in_category(spark: SparkSession, store_dir: str,
                             blocks: int | None = None) -> DataFrame:
    """RANK of product revenue within its category (ties share a rank, gaps follow).

    rank = 1 + products of the category with strictly greater revenue: count
    products per (category, revenue), take running counts in descending
    revenue order per category, and join the rank back by (category, revenue).
    """
    per_product = _product_revenue(Store(spark, store_dir))
    ties = per_product.groupBy("category_id", "revenue").agg(F.count(F.lit(1)).alias("n"))
    running = prefix_sums(ties, [F.desc("revenue")], {"upto": F.col("n")}, ["category_id"],
                          blocks)
    ranks = running.select("category_id", "revenue",
                           (F.col("upto") - F.col("n") + 1).alias("rank"))
    result = per_product.join(ranks, ["category_id", "revenue"])
    return conform(result, "category_id bigint, product_id bigint, revenue decimal(38,2), "
                           "rank int")


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH r AS (
  SELECT p.category_id, i.product_id, SUM(i.quantity * i.unit_price) AS revenue
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY p.category_id, i.product_id
)
SELECT category_id, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(RANK() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS rank
FROM r
"""


def price_rank(spark: SparkSession, store_dir: str, blocks: int | None = None) -> DataFrame:
    """Gapped and dense rank of every product by descending list price, catalogue-wide."""
    p = Store(spark, store_dir).products.select("product_id", "price")
    ties = p.groupBy("price").agg(F.count(F.lit(1)).alias("n"))
    running = prefix_sums(ties, [F.desc("price")], {"upto": F.col("n"), "dense": F.lit(1)},
                          blocks=blocks)
    ranks = running.select("price", (F.col("upto") - F.col("n") + 1).alias("price_rank"),
                           F.col("dense").alias("dense_rank"))
    return conform(p.join(ranks, "price"),
                   "product_id bigint, price decimal(10,2), price_rank int, dense_rank int")


PRICE_RANK_SQL = """
SELECT product_id, price,
       CAST(RANK() OVER (ORDER BY price DESC) AS INTEGER) AS price_rank,
       CAST(DENSE_RANK() OVER (ORDER BY price DESC) AS INTEGER) AS dense_rank
FROM products
"""


def best_and_worst_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per category the products with the highest ('best') and lowest ('worst') revenue."""
    per_product = _product_revenue(Store(spark, store_dir))
    # One row per category: bounded by the category table, safe to broadcast.
    extremes = per_product.groupBy("category_id").agg(
        F.max("revenue").alias("hi"), F.min("revenue").alias("lo")
    )
    labelled = per_product.join(extremes, "category_id").withColumn(
        "label",
        F.when(F.col("revenue") == F.col("hi"), "best").when(F.col("revenue") == F.col("lo"),
                                                             "worst"),
    ).where(F.col("label").isNotNull())
    return conform(labelled, "category_id bigint, product_id bigint, revenue decimal(38,2), "
                             "label string")


BEST_AND_WORST_PRODUCTS_SQL = """
WITH r AS (
  SELECT p.category_id, i.product_id, SUM(i.quantity * i.unit_price) AS revenue
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY p.category_id, i.product_id
), x AS (SELECT *, MAX(revenue) OVER (PARTITION BY category_id) AS hi,
                   MIN(revenue) OVER (PARTITION BY category_id) AS lo FROM r)
SELECT category_id, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN revenue = hi THEN 'best' ELSE 'worst' END AS label
FROM x WHERE revenue = hi OR revenue = lo
"""


def order_ntile(spark: SparkSession, store_dir: str, n: int = 3,
                blocks: int | None = None) -> DataFrame:
    """Split each customer's date-ordered orders into n near-equal consecutive groups.

    With m orders, q = m div n and r = m mod n: the first r groups hold q + 1
    orders and the rest q, which is what NTILE does.
    """
    o = Store(spark, store_dir).orders.select("order_id", "customer_id", "order_date")
    seq = sequence_numbers(o, ["order_date", "order_id"], "position", ["customer_id"], blocks)
    counts = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m"))
    q = F.floor(F.col("_m") / n)
    r = F.col("_m") % n
    big = r * (q + 1)
    i = F.col("position")
    bucket = F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((i - big - 1) / q) + 1
    )
    result = seq.join(counts, "customer_id").withColumn("bucket", bucket)
    return conform(result, "order_id bigint, customer_id bigint, bucket int")


ORDER_NTILE_SQL = """
SELECT order_id, customer_id,
       CAST(NTILE(3) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS INTEGER)
           AS bucket
FROM store_orders
"""


def _delivered_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    return Store(spark, store_dir).orders.where(F.col("status") == DELIVERED).select(
        "order_id", "order_date", "total"
    )


def running_revenue(spark: SparkSession, store_dir: str, blocks: int | None = None) -> DataFrame:
    """Running total of delivered revenue by (order_date, order_id) across the whole table."""
    delivered = _delivered_orders(spark, store_dir)
    result = prefix_sums(delivered, ["order_date", "order_id"],
                         {"running_total": F.col("total")}, blocks=blocks)
    return conform(result, "order_id bigint, order_date date, total decimal(10,2), "
                           "running_total decimal(38,2)")


RUNNING_REVENUE_SQL = """
SELECT order_id, order_date, total,
       CAST(SUM(total) OVER (ORDER BY order_date, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM store_orders WHERE status = 'delivered'
"""


def cumulative_monthly_revenue(spark: SparkSession, store_dir: str,
                               year: int = 2024) -> DataFrame:
    """Delivered revenue per month of one year and its running total."""
    o = Store(spark, store_dir).orders
    monthly = (
        o.where((F.col("status") == DELIVERED)
                & F.col("order_date").between(F.lit(dt.date(year, 1, 1)),
                                              F.lit(dt.date(year, 12, 31))))
        .groupBy(F.month("order_date").alias("month"))
        .agg(F.coalesce(F.sum("total"), F.lit(0).cast("decimal(10,2)")).alias("revenue"))
    )
    # At most twelve rows remain, so a global window here is cheap.
    result = monthly.withColumn(
        "cumulative",
        F.sum("revenue").over(W.orderBy("month").rowsBetween(W.unboundedPreceding, 0)),
    )
    return conform(result, "month int, revenue decimal(38,2), cumulative decimal(38,2)")


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH m AS (
  SELECT CAST(month(order_date) AS INTEGER) AS month, COALESCE(SUM(total), 0) AS revenue
  FROM store_orders
  WHERE status = 'delivered' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS cumulative
FROM m
"""


def moving_average(spark: SparkSession, store_dir: str, rows: int = 3,
                   blocks: int | None = None) -> DataFrame:
    """Mean of the non-NULL totals of each delivered order and the rows-1 before it."""
    delivered = _delivered_orders(spark, store_dir)
    lags = list(range(1, rows))
    with_prev = neighbours(delivered, ["order_date", "order_id"], "total", lags=lags,
                           blocks=blocks)
    window = [F.col("total")] + [F.col(f"lag_{k}") for k in lags]
    total = sum((F.coalesce(v, F.lit(0)) for v in window[1:]), F.coalesce(window[0], F.lit(0)))
    count = sum((v.isNotNull().cast("int") for v in window[1:]), window[0].isNotNull().cast("int"))
    result = with_prev.withColumn(
        "moving_avg", F.when(count > 0, total.cast("double") / count)
    )
    return conform(result, "order_id bigint, order_date date, total decimal(10,2), "
                           "moving_avg double")


MOVING_AVERAGE_SQL = """
SELECT order_id, order_date, total,
       CAST(AVG(total) OVER (ORDER BY order_date, order_id
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg
FROM store_orders WHERE status = 'delivered'
"""


def order_deltas(spark: SparkSession, store_dir: str, blocks: int | None = None) -> DataFrame:
    """Previous and next delivered totals in global order, and the change from the previous."""
    delivered = _delivered_orders(spark, store_dir)
    result = neighbours(delivered, ["order_date", "order_id"], "total", lags=[1], leads=[1],
                        blocks=blocks)
    result = result.select(
        "order_id", "total", F.col("lag_1").alias("prev_total"),
        F.col("lead_1").alias("next_total"),
        (F.col("total") - F.col("lag_1")).alias("change"),
    )
    return conform(result, "order_id bigint, total decimal(10,2), prev_total decimal(10,2), "
                           "next_total decimal(10,2), change decimal(11,2)")


ORDER_DELTAS_SQL = """
SELECT order_id, total,
       LAG(total) OVER (ORDER BY order_date, order_id) AS prev_total,
       LEAD(total) OVER (ORDER BY order_date, order_id) AS next_total,
       CAST(total - LAG(total) OVER (ORDER BY order_date, order_id) AS DECIMAL(11,2)) AS change
FROM store_orders WHERE status = 'delivered'
"""


def items_per_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every order line with the number of lines carrying its order_id."""
    items = Store(spark, store_dir).items.select("item_id", "order_id", "product_id")
    # An order has a handful of lines, so a window per order is one shuffle and no join.
    counted = items.withColumn("lines_in_order", F.count(F.lit(1)).over(W.partitionBy("order_id")))
    return conform(counted,
                   "item_id bigint, order_id bigint, product_id bigint, lines_in_order bigint")


ITEMS_PER_ORDER_SQL = """
SELECT item_id, order_id, product_id, COUNT(*) OVER (PARTITION BY order_id) AS lines_in_order
FROM order_items
"""


def share_of_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each line's value as a percent of its order's line total, one decimal."""
    items = Store(spark, store_dir).items.select(
        "item_id", "order_id", line_value().alias("value")
    )
    order_value = F.sum("value").over(W.partitionBy("order_id"))
    result = items.withColumn("_order_value", order_value).withColumn(
        "share_pct",
        F.round(F.col("value") * 100 / F.nullif(F.col("_order_value"), F.lit(0)), 1),
    )
    return conform(result, "item_id bigint, order_id bigint, value decimal(21,2), "
                           "share_pct decimal(38,1)")


SHARE_OF_ORDER_SQL = """
SELECT item_id, order_id, CAST(quantity * unit_price AS DECIMAL(21,2)) AS value,
       CAST(ROUND(CAST(quantity * unit_price AS DECIMAL(38,6)) * 100
                  / NULLIF(SUM(quantity * unit_price) OVER (PARTITION BY order_id), 0), 1)
            AS DECIMAL(38,1)) AS share_pct
FROM order_items
"""


def order_anomalies(spark: SparkSession, store_dir: str, k: float = 2.0,
                    min_orders: int = 2) -> DataFrame:
    """Flag orders more than k sample deviations from their customer's mean total."""
    counted = Store(spark, store_dir).orders.where(
        (F.col("status") != CANCELLED) & F.col("total").isNotNull()
    ).select("order_id", "customer_id", "total")
    stats = counted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp("total").alias("sd"),
    ).where(F.col("_n") >= min_orders)
    result = counted.join(stats, "customer_id").withColumn(
        "flagged",
        (F.col("sd") > 0) & (F.abs(F.col("total").cast("double") - F.col("mean"))
                             > F.lit(k) * F.col("sd")),
    )
    return conform(result, "order_id bigint, customer_id bigint, total decimal(10,2), "
                           "mean double, sd double, flagged boolean")


ORDER_ANOMALIES_SQL = """
WITH c AS (SELECT * FROM store_orders WHERE status <> 'cancelled' AND total IS NOT NULL),
s AS (SELECT customer_id, COUNT(*) AS n, CAST(SUM(total) AS DOUBLE) / COUNT(*) AS mean,
             STDDEV_SAMP(total) AS sd FROM c GROUP BY customer_id HAVING COUNT(*) >= 2)
SELECT c.order_id, c.customer_id, c.total, s.mean, s.sd,
       (s.sd > 0 AND ABS(CAST(c.total AS DOUBLE) - s.mean) > 2 * s.sd) AS flagged
FROM c JOIN s ON s.customer_id = c.customer_id
"""
