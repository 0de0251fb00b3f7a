"""Operational insights: late-arriving orders, cohort retention, stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..sources.store import Store, conform


def late_arrivals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per order month and status: orders, those reaching the extract a day or more late,
    and the largest delay in days (how much lateness a streaming job must allow)."""
    o = Store(spark, store_dir).orders
    delay = F.datediff(F.to_date("created_at"), F.col("order_date"))
    result = o.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delay >= 1).alias("late_orders"),
        F.max(delay).alias("max_delay_days"),
    )
    return conform(result, "month string, status string, orders bigint, late_orders bigint, "
                           "max_delay_days int")


LATE_ARRIVALS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, status, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE CAST(created_at AS DATE) - order_date >= 1) AS late_orders,
       CAST(MAX(CAST(created_at AS DATE) - order_date) AS INTEGER) AS max_delay_days
FROM store_orders GROUP BY 1, 2
"""


def cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of each first-order cohort ordering again k months after its first month.

    Orders count unless cancelled; a customer's cohort is the month of its
    first counted order.  Orders are first reduced to one row per customer and
    month, so the per-customer window holds at most one row per month.
    """
    o = Store(spark, store_dir).orders.where(F.col("status") != "cancelled")
    active = o.select("customer_id", F.trunc("order_date", "MM").alias("month")).distinct()
    with_cohort = active.withColumn("cohort", F.min("month").over(W.partitionBy("customer_id")))
    offsets = with_cohort.withColumn(
        "months_after", F.months_between("month", "cohort").cast("int"))
    counts = offsets.groupBy("cohort", "months_after").agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_after") == 0).select(
        "cohort", F.col("customers").alias("cohort_size"))
    result = counts.join(sizes, "cohort").withColumns({
        "retention": F.col("customers") / F.col("cohort_size"),
        "cohort": F.date_format("cohort", "yyyy-MM"),
    })
    return conform(result, "cohort string, months_after int, customers bigint, "
                           "cohort_size bigint, retention double")


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
           FROM store_orders WHERE status <> 'cancelled'),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY customer_id),
k AS (SELECT c.cohort,
             CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort)
                  AS INTEGER) AS months_after,
             COUNT(*) AS customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, customers AS cohort_size FROM k WHERE months_after = 0)
SELECT strftime(k.cohort, '%Y-%m') AS cohort, k.months_after, k.customers, s.cohort_size,
       k.customers / s.cohort_size AS retention
FROM k JOIN s USING (cohort)
"""


def stock_cover(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                window_days: int = 90) -> DataFrame:
    """Days of stock on hand per product at its mean daily units of the last window_days.

    Units count over lines of non-cancelled orders dated in [as_of - window_days,
    as_of); cover is NULL for products that sold nothing (or a net zero) then.
    """
    s = Store(spark, store_dir)
    end = as_date(as_of)
    start = end - dt.timedelta(days=window_days)
    recent = s.orders.where(
        (F.col("status") != "cancelled") & (F.col("order_date") >= F.lit(start))
        & (F.col("order_date") < F.lit(end))
    ).select("order_id")
    units = s.items.join(recent, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"))
    daily = F.col("units_sold") / F.lit(float(window_days))
    result = s.products.select("product_id", "name", "stock").join(units, "product_id", "left") \
        .withColumns({
            "units_sold": F.coalesce("units_sold", F.lit(0)),
            "avg_daily_units": F.coalesce(daily, F.lit(0.0)),
            "cover_days": F.col("stock") / F.nullif(daily, F.lit(0.0)),
        })
    return conform(result, "product_id bigint, name string, stock int, units_sold bigint, "
                           "avg_daily_units double, cover_days double")


STOCK_COVER_SQL = """
WITH u AS (
  SELECT i.product_id, SUM(i.quantity) AS units
  FROM order_items i JOIN store_orders o ON o.order_id = i.order_id
  WHERE o.status <> 'cancelled' AND o.order_date >= DATE '2025-10-03'
    AND o.order_date < DATE '2026-01-01'
  GROUP BY i.product_id
)
SELECT p.product_id, p.name, p.stock, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold,
       COALESCE(u.units / 90.0, 0.0) AS avg_daily_units,
       p.stock / NULLIF(u.units / 90.0, 0.0) AS cover_days
FROM products p LEFT JOIN u ON u.product_id = p.product_id
"""
