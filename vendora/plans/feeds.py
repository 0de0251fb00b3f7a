"""Change-feed preparation: drop resent rows, keep the latest change per key, number members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import next_keys
from ..operators.latest import distinct_by, latest_per_key
from ..sources.schemas import STORE_SCHEMAS
from ..sources.store import Store, conform


def dedupe_change_feed(spark: SparkSession, store_dir: str) -> DataFrame:
    """The customer change feed with rows the source sent twice dropped."""
    feed = Store(spark, store_dir).customer_updates
    return conform(distinct_by(feed, "change_id"), STORE_SCHEMAS["customer_updates"])


DEDUPE_CHANGE_FEED_SQL = """
SELECT DISTINCT change_id, customer_id, name, city, state, changed_at FROM customer_updates
"""


def latest_changes(feed: DataFrame, key: str) -> DataFrame:
    """Latest row per key by (changed_at, change_id), with the count of distinct changes."""
    return latest_per_key(feed, key, ["changed_at", "change_id"], count_distinct="change_id")


def latest_product_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest change of each product in the feed and how many changes it had."""
    feed = Store(spark, store_dir).product_updates
    return conform(latest_changes(feed, "product_id"),
                   "product_id bigint, change_id bigint, name string, category string, "
                   "price decimal(10,2), changed_at timestamp_ntz, changes bigint")


LATEST_PRODUCT_CHANGES_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC)
              AS rn,
         COUNT(DISTINCT change_id) OVER (PARTITION BY product_id) AS changes
  FROM product_updates
)
SELECT product_id, change_id, name, category, price, changed_at, changes FROM r WHERE rn = 1
"""


def assign_surrogate_keys(spark: SparkSession, store_dir: str,
                          blocks: int | None = None) -> DataFrame:
    """Keys for the customer dimension: existing members 1..n, then new feed members."""
    s = Store(spark, store_dir)
    existing = next_keys(s.customers.select("customer_id"), ["customer_id"], "customer_sk",
                         blocks=blocks)
    newcomers = (
        s.customer_updates.select("customer_id").distinct()
        .join(s.customers.select("customer_id"), "customer_id", "left_anti")
    )
    added = next_keys(newcomers, ["customer_id"], "customer_sk", existing=existing, blocks=blocks)
    result = existing.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True))
    )
    return conform(result, "customer_id bigint, customer_sk bigint, is_new boolean")


ASSIGN_SURROGATE_KEYS_SQL = """
WITH e AS (SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_sk
           FROM customers),
m AS (SELECT COALESCE(MAX(customer_sk), 0) AS m FROM e),
n AS (SELECT DISTINCT customer_id FROM customer_updates u
      WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id))
SELECT customer_id, customer_sk, false AS is_new FROM e
UNION ALL
SELECT customer_id, m.m + ROW_NUMBER() OVER (ORDER BY customer_id), true FROM n, m
"""
