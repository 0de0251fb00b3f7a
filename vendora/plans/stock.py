"""Stock and product jobs: reserving stock for orders, list prices in force, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.latest import distinct_by
from ..operators.ordering import last_known, prefix_sums
from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.tables import write_table
from ..sources.workspace import materialize, new_run_folder


def allocate_stock(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve stock on hand for the lines of approved orders, oldest order first.

    A line gets what earlier lines of its product left, up to its quantity, so its share
    follows from the units asked for before it: a running sum per product, cut
    into blocks because one product may hold a large part of all lines.  The stock
    left per product is written to ``stock_left``.
    """
    s = Store(spark, store_dir)
    approved = s.orders.where(F.col("status") == "approved").select("order_id", "order_date")
    lines = s.items.where("quantity > 0").select("item_id", "order_id", "product_id", "quantity") \
        .join(approved, "order_id")
    asked = prefix_sums(lines, ["order_date", "order_id", "item_id"],
                        {"asked": F.col("quantity").cast("long")}, ["product_id"])
    on_hand = s.products.select("product_id", F.greatest("stock", F.lit(0)).alias("on_hand"))
    available = F.coalesce("on_hand", F.lit(0)) - (F.col("asked") - F.col("quantity"))
    served = materialize(asked.join(on_hand, "product_id", "left").withColumn(
        "reserved", F.greatest(F.least("quantity", available), F.lit(0))))

    root = out_dir or new_run_folder(spark, "allocate_stock")
    taken = served.groupBy("product_id").agg(F.sum("reserved").alias("reserved"))
    left = on_hand.join(taken, "product_id", "left").select(
        "product_id", (F.col("on_hand") - F.coalesce("reserved", F.lit(0))).alias("stock_left"))
    write_table(conform(left, "product_id bigint, stock_left int"), f"{root}/stock_left")
    report(spark, f"{root}/stock_left", "allocate_stock", lines=served.count())

    # An order holds a few lines, so a window per order is small.
    ready = F.min(F.col("reserved") == F.col("quantity")).over(W.partitionBy("order_id"))
    return conform(served.withColumn("order_ready", ready),
                   "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                   "reserved int, order_ready boolean")


ALLOCATE_STOCK_SQL = """
WITH l AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity,
         GREATEST(COALESCE(p.stock, 0), 0) AS stock,
         SUM(i.quantity) OVER (PARTITION BY i.product_id
                               ORDER BY o.order_date, o.order_id, i.item_id
                               ROWS UNBOUNDED PRECEDING) - i.quantity AS before
  FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id AND o.status = 'approved'
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE i.quantity > 0
),
r AS (SELECT *, CAST(GREATEST(LEAST(quantity, stock - before), 0) AS INTEGER) AS reserved FROM l)
SELECT item_id, order_id, product_id, quantity, reserved,
       BOOL_AND(reserved = quantity) OVER (PARTITION BY order_id) AS order_ready
FROM r
"""


def audit_request_prices(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each sale request beside the list price that was in force when it was made.

    Requests and price changes are put in one order per product and time, and each
    request takes the latest change before it; so a later change never alters it.
    Without an earlier change the catalogue price counts.
    """
    s = Store(spark, store_dir)
    requests = distinct_by(s.sale_requests, "request_id").select(
        "product_id", F.col("requested_at").alias("at"), F.lit(1).alias("kind"),
        F.col("request_id").alias("id"), "price")
    changes = distinct_by(s.product_updates, "change_id").select(
        "product_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"),
        F.col("change_id").alias("id"), "price")
    # The struct tells a change to NULL from no change at all.
    change = F.when(F.col("kind") == 0, F.struct("price"))
    timeline = last_known(requests.unionByName(changes), ["at", "kind", "id"], change, "in_force",
                          ["product_id"])
    catalogue = s.products.select("product_id", F.col("price").alias("catalogue_price"))
    list_price = F.when(F.col("in_force").isNotNull(), F.col("in_force.price")) \
        .otherwise(F.col("catalogue_price"))
    result = timeline.where("kind = 1").join(catalogue, "product_id", "left").select(
        F.col("id").alias("request_id"), "product_id", F.col("at").alias("requested_at"), "price",
        list_price.alias("list_price"), (F.col("price") - list_price).alias("difference"))
    return conform(result, "request_id bigint, product_id bigint, requested_at timestamp_ntz, "
                           "price decimal(10,2), list_price decimal(10,2), "
                           "difference decimal(11,2)")


AUDIT_REQUEST_PRICES_SQL = """
WITH r AS (SELECT DISTINCT request_id, product_id, requested_at, price FROM sale_requests),
u AS (
  SELECT r.request_id, c.price,
         ROW_NUMBER() OVER (PARTITION BY r.request_id
                            ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
  FROM r JOIN product_updates c ON c.product_id = r.product_id AND c.changed_at <= r.requested_at
),
l AS (
  SELECT r.*, CASE WHEN u.request_id IS NULL THEN p.price ELSE u.price END AS list_price
  FROM r LEFT JOIN u ON u.request_id = r.request_id AND u.rn = 1
  LEFT JOIN products p ON p.product_id = r.product_id
)
SELECT request_id, product_id, requested_at, price, list_price, price - list_price AS difference
FROM l
"""


def products_bought_together(spark: SparkSession, store_dir: str) -> DataFrame:
    """Product pairs that share an order, and how much more often than chance (lift).

    Baskets are the distinct products of each order that isn't cancelled.  An order holds
    a few lines, so joining baskets with themselves on the order stays near the size
    of the lines; pairs are counted before they are shuffled.
    """
    s = Store(spark, store_dir)
    counted = s.orders.where("status != 'cancelled'").select("order_id")
    baskets = materialize(s.items.select("order_id", "product_id").distinct()
                          .join(counted, "order_id", "left_semi"))
    total = baskets.agg(F.countDistinct("order_id").alias("n")).scalar()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    result = pairs \
        .join(alone.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a") \
        .join(alone.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b") \
        .withColumn("lift", F.col("orders").cast("double") * total
                    / (F.col("n_a").cast("double") * F.col("n_b")))
    return conform(result, "product_a bigint, product_b bigint, orders bigint, lift double")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id
           FROM order_items i JOIN store_orders o ON o.order_id = i.order_id
           WHERE o.status <> 'cancelled'),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) * n.n / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b, n
"""
