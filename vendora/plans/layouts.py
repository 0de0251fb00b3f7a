"""Order copies laid out for lookups, and the lookups they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..sources.layouts import (key_filter, partition_filter, write_clustered, write_covering,
                               write_partitioned)
from ..sources.schemas import STORE_SCHEMAS, struct_of
from ..sources.store import Store, conform
from ..sources.workspace import new_run_folder

ORDER_COLUMNS = STORE_SCHEMAS["store_orders"]


def write_orders_clustered(spark: SparkSession, store_dir: str, start="2024-03-01",
                           end="2024-03-07", out_dir: str | None = None) -> DataFrame:
    """Copy the orders clustered by (order_date, order_id); answer a one-week lookup from it."""
    path = f"{out_dir or new_run_folder(spark, 'orders_clustered')}/store_orders"
    write_clustered(Store(spark, store_dir).orders, path, ["order_date", "order_id"])
    copy = spark.read.schema(struct_of(ORDER_COLUMNS)).parquet(path)
    return conform(copy.where(F.col("order_date").between(F.lit(as_date(start)),
                                                           F.lit(as_date(end)))), ORDER_COLUMNS)


WRITE_ORDERS_CLUSTERED_SQL = """
SELECT * FROM store_orders WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
"""


def write_orders_partitioned(spark: SparkSession, store_dir: str, status: str = "pending",
                             start="2025-11-01", end="2025-11-30",
                             out_dir: str | None = None) -> DataFrame:
    """Copy the orders partitioned by status and sorted by date; answer a status+date lookup."""
    path = f"{out_dir or new_run_folder(spark, 'orders_partitioned')}/store_orders"
    write_partitioned(Store(spark, store_dir).orders, path, "status", ["order_date", "order_id"])
    copy = spark.read.parquet(path)
    lookup = copy.where(partition_filter("status", status)
                        & F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return conform(lookup, ORDER_COLUMNS)


WRITE_ORDERS_PARTITIONED_SQL = """
SELECT * FROM store_orders
WHERE status = 'pending' AND order_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
"""


def write_orders_covering(spark: SparkSession, store_dir: str, customer_id: int = 1000000,
                          buckets: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Keep a narrow copy of orders bucketed by customer; answer one customer's lookup.

    The bucket count defaults to the session's shuffle partitions, so it grows
    with the cluster the copy is written for.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    path = f"{out_dir or new_run_folder(spark, 'orders_covering')}/orders_by_customer"
    write_covering(Store(spark, store_dir).orders, path, "customer_id",
                   ["order_id", "order_date", "status", "total"], buckets)
    lookup = spark.read.parquet(path).where(
        key_filter("customer_id", F.lit(customer_id).cast("bigint"), buckets))
    return conform(lookup, "customer_id bigint, order_id bigint, order_date date, status string, "
                           "total decimal(10,2)")


WRITE_ORDERS_COVERING_SQL = """
SELECT customer_id, order_id, order_date, status, total FROM store_orders
WHERE customer_id = 1000000
"""
