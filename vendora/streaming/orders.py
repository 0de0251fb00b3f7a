"""Streaming order staging and streaming daily delivered revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.tables import BATCH, SnapshotTable, read_table, write_batch
from ..sources.workspace import new_run_folder
from .common import run_until_caught_up, stream_table

STAGED = ("order_id bigint, customer_id bigint, customer_name string, order_date date, "
          "status string, total decimal(10,2)")


def stream_stage_orders(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage orders of existing customers as the order extract grows, each order once.

    Each micro-batch is joined with the static customer table first, so an order
    that arrives before its customer is not counted as staged and gets in when
    it is sent again.  Repeated order ids are then dropped by the stream's own
    deduplication state (``dropDuplicates`` on order_id), which is partitioned
    across executors and saved with the checkpoint, so no batch re-reads the
    staged table.  Late rows (created long after their order date) are staged
    like any other.  The batch lands
    in its own partition, so a replayed batch replaces its earlier attempt.
    For very large histories give the session the RocksDB state store.
    """
    store = Store(spark, store_dir)
    root = out_dir or new_run_folder(spark, "stream_stage_orders")
    path = f"{root}/stg_orders"
    customers = store.customers.select("customer_id", F.col("name").alias("customer_name"))

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(conform(batch, STAGED), path, batch_id)

    orders = stream_table(spark, store_dir, "store_orders", max_files_per_trigger) \
        .join(customers, "customer_id").dropDuplicates(["order_id"])
    run_until_caught_up(orders, stage_batch, f"{root}/_checkpoint", "stage_orders")
    report(spark, path, "stream_stage_orders", table=path)
    return conform(read_table(spark, path, f"{STAGED}, {BATCH} bigint"), STAGED)


STREAM_STAGE_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.name AS customer_name, o.order_date, o.status, o.total
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
"""

DAILY = "order_date date, orders bigint, revenue decimal(38,2)"


def stream_daily_revenue(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered orders and revenue per order date, kept current as orders arrive.

    Every row counts, however late it arrives: the state holds one row per order
    date, which stays small, so no day is ever closed.
    Each micro-batch's updated days are merged into the result table as a new
    snapshot; the values are running totals from the state store, so a
    replayed batch writes the same values again instead of adding twice.
    """
    root = out_dir or new_run_folder(spark, "stream_daily_revenue")
    results = SnapshotTable(spark, f"{root}/daily_revenue", DAILY)
    delivered = stream_table(spark, store_dir, "store_orders", max_files_per_trigger) \
        .where(F.col("status") == "delivered")
    totals = delivered.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"),
                                                 F.sum("total").alias("revenue"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        updated = conform(batch, DAILY)
        kept = results.latest().join(updated.select("order_date"), "order_date", "left_anti")
        results.write_next(kept.unionByName(updated))

    query = (totals.writeStream.queryName("daily_revenue").outputMode("update")
             .foreachBatch(merge_batch).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    report(spark, results.root, "stream_daily_revenue", table=results.root)
    return conform(results.latest(), DAILY)


STREAM_DAILY_REVENUE_SQL = """
SELECT order_date, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM store_orders WHERE status = 'delivered' GROUP BY order_date
"""
