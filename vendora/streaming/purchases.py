"""Sales facts from two streams, orders and order lines, that arrive in any order.

Spark joins the two streams and keeps the side that is still alone as state, for as
long as it takes.  Only what a fact can use is kept: delivered orders, and of each row
the columns of the fact.  The state lies in a RocksDB store on the executors' disks, so
it isn't bounded by memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import line_value
from ..sources.commits import CommittedTables
from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.workspace import materialize, new_run_folder
from .common import run_until_caught_up, stream_table

FACTS = ("item_id bigint, order_id bigint, customer_id bigint, product_id bigint, order_date date, "
         "city string, state string, quantity int, amount decimal(21,2)")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries with a disk-backed state store, then restore the setting."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def homes_when_buying(purchases: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """``(customer_id, order_date, city, state)``: where known customers lived on each purchase day.

    That is the latest change up to the end of the day, or the customer's own row if
    there is none.  Changes are looked up once per customer and day, not per purchase.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    change = F.struct("changed_at", "change_id", "city", "state")
    changed = (updates.join(days, "customer_id").where(F.to_date("changed_at") <= F.col("order_date"))
               .groupBy("customer_id", "order_date").agg(F.max(change).alias("change")))
    own = days.join(customers.select("customer_id", F.struct("city", "state").alias("own")), "customer_id")
    home = F.when(F.col("change").isNotNull(), F.struct("change.city", "change.state")).otherwise(F.col("own"))
    return (own.join(changed, ["customer_id", "order_date"], "left").withColumn("home", home)
            .select("customer_id", "order_date", "home.city", "home.state"))


def stream_sales_facts(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append a fact as soon as both a line and its delivered order have arrived.

    A fact needs a known customer, product and category, and shows where the customer
    lived when buying.  Each micro-batch is committed once; Spark repeats a batch that a
    stop cut short, with the same rows.
    """
    store, root = Store(spark, store_dir), out_dir or new_run_folder(spark, "stream_sales_facts")
    tables = CommittedTables(spark, root, {"facts": FACTS})
    sellable = store.products.join(store.categories, "category_id", "left_semi").select("product_id")

    def append(lines: DataFrame, batch_id: int) -> None:
        if batch_id in tables.batches():
            return
        sold = materialize(lines.join(sellable, "product_id", "left_semi"))
        homes = homes_when_buying(sold, store.customers, store.customer_updates)
        tables.commit({"facts": conform(sold.join(homes, ["customer_id", "order_date"]), FACTS)}, batch_id)

    orders = stream_table(spark, store_dir, "store_orders", max_files_per_trigger).where(
        "status = 'delivered'").select("order_id", "customer_id", "order_date")
    lines = stream_table(spark, store_dir, "order_items", max_files_per_trigger).select(
        "item_id", "order_id", "product_id", "quantity", line_value().cast("decimal(21,2)").alias("amount"))
    with state_on_disk(spark):
        run_until_caught_up(lines.join(orders, "order_id"), append, f"{root}/_checkpoint", "sales_facts")
    report(spark, f"{root}/facts", "stream_sales_facts", folder=root)
    return conform(tables.read("facts"), FACTS)


STREAM_SALES_FACTS_SQL = """
WITH f AS (
  SELECT i.item_id, i.order_id, o.customer_id, i.product_id, o.order_date, i.quantity,
         CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS amount, c.city AS own_city, c.state AS own_state
  FROM order_items i JOIN store_orders o USING (order_id) JOIN customers c USING (customer_id)
  JOIN products p USING (product_id) JOIN categories USING (category_id)
  WHERE o.status = 'delivered'
), u AS (
  SELECT f.item_id, arg_max({'city': u.city, 'state': u.state}, (u.changed_at, u.change_id)) AS home
  FROM f JOIN customer_updates u ON u.customer_id = f.customer_id AND CAST(u.changed_at AS DATE) <= f.order_date
  GROUP BY f.item_id
)
SELECT item_id, order_id, customer_id, product_id, order_date,
       CASE WHEN home IS NULL THEN own_city ELSE home.city END AS city,
       CASE WHEN home IS NULL THEN own_state ELSE home.state END AS state, quantity, amount
FROM f LEFT JOIN u USING (item_id)
"""
