"""Customer identity: members known only from the feed, and customers entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import CUSTOMER_DIM, initial_versions, insert_new_members
from ..sources.journal import report
from ..sources.schemas import STORE_SCHEMAS
from ..sources.store import Store, conform
from ..sources.tables import write_table
from ..sources.workspace import materialize, new_run_folder
from .dimension_changes import INITIAL_FROM, customer_members


def load_members_without_conflicts(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                                   out_dir: str | None = None) -> DataFrame:
    """Add customers known only from the change feed, refusing any whose rows disagree.

    Accepted members join the customer dimension with one current version each;
    all feed rows of rejected members go to ``rejected_members``.  Equal rows are
    merged before the shuffle, so a customer sent many times costs one row a task.
    """
    s = Store(spark, store_dir)
    attributes = list(CUSTOMER_DIM.attributes)
    newcomers = s.customer_updates.join(s.customers.select("customer_id"), "customer_id", "left_anti")
    variants = newcomers.select("customer_id", *attributes).distinct()
    judged = variants.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"), F.min(F.struct(*attributes)).alias("sent"))
    accepted = F.col("variants") == 1
    judged = materialize(judged.select(
        "customer_id", accepted.alias("accepted"), "variants",
        *[F.when(accepted, F.col(f"sent.{a}")).alias(a) for a in attributes]))

    root = out_dir or new_run_folder(spark, "load_members")
    dim = initial_versions(customer_members(s), CUSTOMER_DIM, INITIAL_FROM)
    after, _ = insert_new_members(dim, judged.where("accepted"), CUSTOMER_DIM, as_of)
    write_table(after, f"{root}/{CUSTOMER_DIM.table}")
    refused = judged.where("NOT accepted").select("customer_id")
    write_table(newcomers.join(refused, "customer_id", "left_semi"), f"{root}/rejected_members")
    report(spark, f"{root}/{CUSTOMER_DIM.table}", "load_members_without_conflicts",
           rejected=refused.count())
    return conform(judged, "customer_id bigint, accepted boolean, variants bigint, name string, "
                           "city string, state string")


LOAD_MEMBERS_WITHOUT_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, name, city, state FROM customer_updates u
           WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)),
n AS (SELECT *, COUNT(*) OVER (PARTITION BY customer_id) AS variants FROM v)
SELECT DISTINCT customer_id, variants = 1 AS accepted, variants,
       CASE WHEN variants = 1 THEN name END AS name,
       CASE WHEN variants = 1 THEN city END AS city,
       CASE WHEN variants = 1 THEN state END AS state
FROM n
"""


def merge_duplicate_customers(spark: SparkSession, store_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Merge customers that share an e-mail address; the lowest id stays and gets the orders.

    E-mails are equal without outer spaces and whatever their case; customers without an
    address match nobody.  Orders are summed per customer before they meet the merged
    ids.  The customers that stay and all orders under their new customer are written.
    """
    s = Store(spark, store_dir)
    email = F.lower(F.trim("email"))
    addressed = s.customers.where(email != "").select("customer_id", email.alias("address"))
    first = addressed.groupBy("address").agg(F.min("customer_id").alias("stays_as"))
    moved = materialize(addressed.join(first, "address").where("customer_id != stays_as")
                        .select("customer_id", "stays_as"))
    stays_as = F.coalesce("stays_as", "customer_id")

    root = out_dir or new_run_folder(spark, "merge_customers")
    staying = s.customers.join(moved, "customer_id", "left_anti")
    write_table(conform(staying, STORE_SCHEMAS["customers"]), f"{root}/customers")
    orders = s.orders.join(moved, "customer_id", "left").withColumn("customer_id", stays_as)
    write_table(conform(orders, STORE_SCHEMAS["store_orders"]), f"{root}/store_orders")
    report(spark, f"{root}/customers", "merge_duplicate_customers", merged=moved.count())

    per_customer = s.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date"))
    merged = (
        s.customers.select("customer_id").join(moved, "customer_id", "left")
        .join(per_customer, "customer_id", "left")
        .groupBy(stays_as.alias("stays"))
        .agg(F.sort_array(F.collect_list(F.when(F.col("stays_as").isNotNull(), F.col("customer_id"))))
             .alias("merged_ids"),
             F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
             F.max("last_order_date").alias("last_order_date"))
    )
    return conform(merged.withColumnRenamed("stays", "customer_id"),
                   "customer_id bigint, merged_ids array<bigint>, orders bigint, "
                   "last_order_date date")


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, NULLIF(lower(trim(email)), '') AS address FROM customers),
m AS (SELECT customer_id,
             CASE WHEN address IS NULL THEN customer_id
                  ELSE MIN(customer_id) OVER (PARTITION BY address) END AS stays
      FROM c),
o AS (SELECT customer_id, COUNT(*) AS orders, MAX(order_date) AS last_order_date
      FROM store_orders GROUP BY customer_id)
SELECT m.stays AS customer_id,
       COALESCE(LIST(m.customer_id ORDER BY m.customer_id) FILTER (WHERE m.customer_id <> m.stays),
                []) AS merged_ids,
       CAST(COALESCE(SUM(o.orders), 0) AS BIGINT) AS orders,
       MAX(o.last_order_date) AS last_order_date
FROM m LEFT JOIN o USING (customer_id) GROUP BY m.stays
"""
