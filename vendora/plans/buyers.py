"""Distinct buyers of any period, from stored monthly sketches.

A sketch estimates how many different customers it has seen and can be merged with
others, so a customer who buys in several months counts once.  One sketch per
category and month is written; every span of months is answered from these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..sources.store import Store, conform
from ..sources.tables import read_table, write_table
from ..sources.workspace import new_run_folder

#: 2 ** 14 registers: a standard error of 0.8%, far from the 5% that reports allow.
SKETCH_BITS = 14
SKETCHES = "category_id bigint, month date, buyers binary"


def monthly_buyer_sketches(store: Store) -> DataFrame:
    """One sketch of the buying customers per category and month; cancelled orders don't count."""
    orders = store.orders.where("status <> 'cancelled'").select(
        "order_id", "customer_id", F.trunc("order_date", "MM").alias("month"))
    products = store.products.join(store.categories, "category_id", "left_semi").select("product_id", "category_id")
    return (store.items.select("order_id", "product_id").join(products, "product_id").join(orders, "order_id")
            .groupBy("category_id", "month").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")))


def buyers_of_periods(sketches: DataFrame, first, last) -> DataFrame:
    """``(category_id, first_month, last_month, buyers)`` of every span of months.

    From each first month on, a running merge answers all last months in one pass.
    A group holds one category's months, so it is as long as the calendar.
    """
    months = sketches.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(as_date(first)), F.lit(as_date(last)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    spans = months.withColumnRenamed("month", "first_month").join(
        F.broadcast(months.withColumnRenamed("month", "last_month")), F.expr("first_month <= last_month"))
    grid = sketches.select("category_id").distinct().join(F.broadcast(spans))
    filled = grid.join(sketches.withColumnRenamed("month", "last_month"), ["category_id", "last_month"], "left")
    so_far = W.partitionBy("category_id", "first_month").orderBy("last_month").rowsBetween(W.unboundedPreceding, 0)
    merged = filled.withColumn("merged", F.hll_union_agg("buyers").over(so_far)).withColumn(
        "seen", F.count("buyers").over(so_far))
    return merged.where("seen > 0").select(
        "category_id", "first_month", "last_month", F.hll_sketch_estimate("merged").alias("buyers"))


def category_buyers_any_period(spark: SparkSession, store_dir: str, first="2023-01-01", last="2025-12-01",
                               out_dir: str | None = None) -> DataFrame:
    """Estimated distinct buyers of each category for all spans of months from ``first`` to ``last``."""
    path = f"{out_dir or new_run_folder(spark, 'category_buyers')}/buyer_sketches"
    write_table(conform(monthly_buyer_sketches(Store(spark, store_dir)), SKETCHES), path)
    found = buyers_of_periods(read_table(spark, path, SKETCHES), first, last)
    months = {c: F.date_format(c, "yyyy-MM") for c in ("first_month", "last_month")}
    return conform(found.withColumns(months),
                   "category_id bigint, first_month string, last_month string, buyers double")
