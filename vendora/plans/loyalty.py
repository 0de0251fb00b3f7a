"""How customers come back: time to the second order, and recency, frequency and spend scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.ordering import prefix_sums
from ..sources.store import Store, conform
from ..sources.workspace import materialize


def time_to_second_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of each month's new customers still waiting for a second order, by days.

    A survival curve: customers who have not ordered again count as waiting for as long
    as the data reaches, so recent cohorts are not taken for less loyal ones.  Orders are
    first reduced to one row per customer and day, so a customer's list is as long as the
    calendar at most.
    """
    orders = Store(spark, store_dir).orders
    end = orders.agg(F.max("order_date").alias("end"))
    days = (orders.where("status <> 'cancelled'").groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n")))
    dates = F.array_sort(F.collect_list(F.struct("order_date", "n")))
    first = F.col("dates")[0]
    second = F.when(first.n > 1, first.order_date).otherwise(F.get("dates", F.lit(1)).order_date)
    timed = (days.groupBy("customer_id").agg(dates.alias("dates")).join(F.broadcast(end)).select(
        F.date_format(first.order_date, "yyyy-MM").alias("cohort"), second.isNotNull().alias("again"),
        F.datediff(F.coalesce(second, "end"), first.order_date).alias("days")))
    counts = timed.groupBy("cohort", "days").agg(F.count(F.lit(1)).alias("all"), F.count_if("again").alias("repeated"))
    later = W.partitionBy("cohort").orderBy(F.desc("days"))
    left = F.col("repeated") / F.col("waiting")
    share = F.product(1 - left).over(W.partitionBy("cohort").orderBy("days"))
    curve = counts.withColumn("waiting", F.sum("all").over(later)).where("repeated > 0")
    return conform(curve.withColumn("share_waiting", share),
                   "cohort string, days int, waiting bigint, repeated bigint, share_waiting double")


TIME_TO_SECOND_ORDER_SQL = """
WITH o AS (
  SELECT customer_id, order_date,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS nth
  FROM store_orders WHERE status <> 'cancelled'
), t AS (
  SELECT strftime(a.order_date, '%Y-%m') AS cohort, b.order_date IS NOT NULL AS again,
         COALESCE(b.order_date, (SELECT MAX(order_date) FROM store_orders)) - a.order_date AS days
  FROM (SELECT * FROM o WHERE nth = 1) a LEFT JOIN (SELECT * FROM o WHERE nth = 2) b USING (customer_id)
), r AS (
  SELECT cohort, days, COUNT(*) AS repeated FROM t WHERE again GROUP BY cohort, days
), w AS (
  SELECT r.cohort, r.days, r.repeated, COUNT(*) AS waiting
  FROM r JOIN t ON t.cohort = r.cohort AND t.days >= r.days GROUP BY ALL
)
SELECT cohort, CAST(days AS INTEGER) AS days, waiting, repeated,
       product(1 - repeated / waiting) OVER (PARTITION BY cohort ORDER BY days) AS share_waiting
FROM w
"""


def score_by_rank(df: DataFrame, value: str, scores: int) -> Column:
    """1 to ``scores`` by the share of rows with a lower ``value``; equal values score alike.

    Ranks are taken over the different values.  Of each score only its least value is
    brought to the driver, which is all that a row is compared with.
    """
    counts = materialize(df.groupBy(value).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return F.lit(None).cast("int")
    ranked = prefix_sums(counts, [value], {"upto": F.col("n")})
    steps = ranked.groupBy(F.expr(f"1 + {scores} * (upto - n) div {total}").cast("int").alias("score")).agg(
        F.min(value).alias("least")).collect()
    return F.array_max(F.array(*[F.when(F.col(value) >= F.lit(s["least"]), s["score"]) for s in steps]))


def score_customers(spark: SparkSession, store_dir: str, scores: int = 5) -> DataFrame:
    """Customers with delivered orders, scored on how recently, how often and for how much they bought."""
    delivered = Store(spark, store_dir).orders.where("status = 'delivered'")
    bought = materialize(delivered.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("spent")))
    scored = bought.withColumns({name: score_by_rank(bought, value, scores) for name, value in (
        ("recency_score", "last_order_date"), ("frequency_score", "orders"), ("spend_score", "spent"))})
    return conform(scored, "customer_id bigint, last_order_date date, orders bigint, spent decimal(38,2), "
                           "recency_score int, frequency_score int, spend_score int")


SCORE_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(*) AS orders,
         CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS spent
  FROM store_orders WHERE status = 'delivered' GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
