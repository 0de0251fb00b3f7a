"""Monthly warehouse loads from what had arrived by then, with history kept.

Every table is a folder with a partition per run, ``batch_id=<yyyyMMdd>``::

    <root>/staging            delivered lines that no earlier run has loaded
    <root>/customer_versions  customers that are new or moved since the last run
    <root>/product_versions   products that are new or changed price
    <root>/calendar           days that became needed
    <root>/fact               loaded lines, bound to the versions current at the run
    <root>/progress           completed runs

A run reads the partitions of earlier runs only and replaces its own, so one that
stopped half-way can simply run again.  A version is named by its member and
the run that opened it, and lasts until the member's next version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import line_value
from ..operators.dimensions import differs
from ..operators.latest import latest_per_key
from ..sources.journal import report
from ..sources.schemas import WAREHOUSE_SCHEMAS
from ..sources.store import Store, conform
from ..sources.tables import BATCH, append_table, read_table, table_exists, write_batch, write_table
from ..sources.workspace import new_run_folder
from .warehouse import beside_lines, date_dimension, monthly_runs

STAGING = ("item_id bigint, order_id bigint, customer_id bigint, product_id bigint, "
           "order_date date, quantity int, amount decimal(10,2)")
FACT = f"{STAGING}, loaded_on date, customer_since date, product_since date"
VERSIONS = {
    "customer": "customer_id bigint, city string, state string, customer_since date",
    "product": "product_id bigint, list_price decimal(10,2), product_since date",
}


def _earlier(spark: SparkSession, path: str, ddl: str, batch: int) -> DataFrame:
    """Rows that runs before ``batch`` wrote."""
    return read_table(spark, path, f"{ddl}, {BATCH} int").where(F.col(BATCH) < batch).drop(BATCH)


def _as_known(members: DataFrame, changes: DataFrame, key: str, values: dict[str, str],
              as_of: dt.date) -> DataFrame:
    """Members with the values of their latest change before ``as_of``, else their own.

    ``values`` maps result columns to the columns of the feed.
    """
    seen = changes.where(F.col("changed_at") < F.lit(as_of).cast("timestamp_ntz"))
    latest = latest_per_key(seen.select(key, "changed_at", "change_id", *values.values()), key,
                            ["changed_at", "change_id"])
    change = latest.select(key, F.struct(*[F.col(c).alias(v) for v, c in values.items()]).alias("change"))
    return members.join(change, key, "left").select(key, *[
        F.when(F.col("change").isNotNull(), F.col("change")[v]).otherwise(F.col(v)).alias(v)
        for v in values])


def _current(versions: DataFrame, key: str, since: str) -> DataFrame:
    return latest_per_key(versions, key, [since])


def open_versions(spark: SparkSession, root: str, member: str, known: DataFrame,
                  as_of: dt.date, batch: int) -> DataFrame:
    """Write a version for each member that is new or differs; return the current versions."""
    path, ddl = f"{root}/{member}_versions", VERSIONS[member]
    key, since = f"{member}_id", f"{member}_since"
    values = [c for c in known.columns if c != key]
    current = _current(_earlier(spark, path, ddl, batch), key, since).select(
        key, F.lit(True).alias("open"), *[F.col(v).alias(f"old_{v}") for v in values])
    changed = F.col("open").isNull() | differs([F.col(v) for v in values],
                                               [F.col(f"old_{v}") for v in values])
    opened = known.join(current, key, "left").where(changed).withColumn(since, F.lit(as_of))
    write_batch(conform(opened, ddl), path, batch)
    return _current(_earlier(spark, path, ddl, batch + 1), key, since)


def lines_by_run(store: Store, root: str, runs: list[dt.date]) -> DataFrame:
    """Delivered lines that no completed run has loaded, in a folder for the first of ``runs`` to see them.

    The lines meet their orders once for all runs, instead of once for each.
    """
    spark, numbers = store.spark, [int(f"{run:%Y%m%d}") for run in runs]
    first = F.coalesce(*[F.when(F.col("created_at") < F.lit(run).cast("timestamp_ntz"), number)
                         for run, number in zip(runs, numbers)])
    orders = store.orders.where("status = 'delivered'").withColumn(BATCH, first).where(F.col(BATCH).isNotNull()) \
        .select("order_id", "customer_id", "order_date", BATCH) \
        .join(store.customers.select("customer_id"), "customer_id", "left_semi")
    products = store.products.join(store.categories.select("category_id"), "category_id", "left_semi")
    lines = store.items.join(orders, "order_id") \
        .join(beside_lines(products.select("product_id")), "product_id", "left_semi") \
        .withColumn("amount", line_value())
    if table_exists(spark, f"{root}/fact"):
        loaded = read_table(spark, f"{root}/fact", f"{FACT}, {BATCH} int").where(~F.col(BATCH).isin(numbers)) \
            .select("item_id", F.col(BATCH).alias("loaded_by"))
        lines = lines.join(loaded, (lines.item_id == loaded.item_id) & (F.col("loaded_by") < F.col(BATCH)), "left_anti")
    path, ddl = new_run_folder(spark, "lines_by_run"), f"{STAGING}, {BATCH} int"
    write_table(conform(lines, ddl), path, partition_by=[BATCH])
    return read_table(spark, path, ddl)


def load_arrived(spark: SparkSession, store: Store, root: str, as_of: dt.date,
                 arrived: DataFrame | None = None) -> None:
    """One run: stage what arrived and isn't loaded, open versions, extend the calendar, append facts.

    Several runs in a row can share ``arrived``, the result of ``lines_by_run`` for all of them.
    """
    batch = int(f"{as_of:%Y%m%d}")
    if arrived is None:
        arrived = lines_by_run(store, root, [as_of])
    lines = arrived.where(F.col(BATCH) == batch)
    write_batch(conform(lines, STAGING), f"{root}/staging", batch)
    staged = read_table(spark, f"{root}/staging/{BATCH}={batch}", STAGING)

    customers = open_versions(spark, root, "customer", _as_known(
        store.customers, store.customer_updates, "customer_id", {"city": "city", "state": "state"},
        as_of), as_of, batch)
    catalogue = store.products.withColumnRenamed("price", "list_price")
    prices = open_versions(spark, root, "product", _as_known(
        catalogue, store.product_updates, "product_id", {"list_price": "price"}, as_of), as_of, batch)

    span = staged.agg(F.min("order_date"), F.max("order_date")).first()
    if span[0] is not None:
        known = _earlier(spark, f"{root}/calendar", WAREHOUSE_SCHEMAS["dim_date"], batch)
        days = date_dimension(spark, *span).join(known.select("date_sk"), "date_sk", "left_anti")
        write_batch(days.coalesce(1), f"{root}/calendar", batch)

    facts = staged.join(customers.select("customer_id", "customer_since"), "customer_id") \
        .join(beside_lines(prices.select("product_id", "product_since")), "product_id") \
        .withColumn("loaded_on", F.lit(as_of))
    write_batch(conform(facts, FACT), f"{root}/fact", batch)


def load_warehouse_as_arrived(spark: SparkSession, store_dir: str, first="2025-07-01",
                              last="2026-04-01", out_dir: str | None = None) -> DataFrame:
    """Run the monthly loads from ``first`` to ``last`` and return every loaded line.

    A run sees the orders and changes that had arrived before it.  Late orders load with the
    next run, whatever their date; each line keeps the location and list price that
    were current when it was loaded.  Completed runs are skipped.
    """
    store = Store(spark, store_dir)
    root = (out_dir or new_run_folder(spark, "load_as_arrived")).rstrip("/")
    done = {r.as_of for r in read_table(spark, f"{root}/progress", "as_of date").collect()}
    pending = [run for run in monthly_runs(first, last) if run not in done]
    arrived = lines_by_run(store, root, pending) if pending else None
    for as_of in pending:
        load_arrived(spark, store, root, as_of, arrived)
        append_table(spark.range(0, 1, 1, 1).select(F.lit(as_of).alias("as_of")), f"{root}/progress")
    report(spark, f"{root}/fact", "load_warehouse_as_arrived", warehouse=root)
    fact = read_table(spark, f"{root}/fact", FACT)
    customers = read_table(spark, f"{root}/customer_versions", VERSIONS["customer"])
    prices = read_table(spark, f"{root}/product_versions", VERSIONS["product"])
    result = fact.join(customers, ["customer_id", "customer_since"]) \
        .join(beside_lines(prices), ["product_id", "product_since"])
    return conform(result, "order_id bigint, customer_id bigint, product_id bigint, "
                           "order_date date, loaded_on date, city string, state string, "
                           "list_price decimal(10,2), quantity int, amount decimal(10,2)")


LOAD_WAREHOUSE_AS_ARRIVED_SQL = """
WITH s AS (
  SELECT i.item_id, i.order_id, o.customer_id, i.product_id, o.order_date,
         GREATEST(DATE '2025-07-01',
                  CAST(date_trunc('month', o.created_at) + INTERVAL 1 MONTH AS DATE)) AS loaded_on,
         c.city, c.state, p.price, i.quantity,
         CAST(i.quantity * i.unit_price AS DECIMAL(10,2)) AS amount
  FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id AND o.status = 'delivered'
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = i.product_id
  JOIN categories g ON g.category_id = p.category_id
  WHERE o.created_at < DATE '2026-04-01'
),
r AS (SELECT DISTINCT loaded_on FROM s),
cu AS (
  SELECT r.loaded_on, u.customer_id, u.city, u.state,
         ROW_NUMBER() OVER (PARTITION BY r.loaded_on, u.customer_id
                            ORDER BY u.changed_at DESC, u.change_id DESC) AS rn
  FROM r JOIN customer_updates u ON u.changed_at < r.loaded_on
),
pu AS (
  SELECT r.loaded_on, u.product_id, u.price,
         ROW_NUMBER() OVER (PARTITION BY r.loaded_on, u.product_id
                            ORDER BY u.changed_at DESC, u.change_id DESC) AS rn
  FROM r JOIN product_updates u ON u.changed_at < r.loaded_on
)
SELECT s.order_id, s.customer_id, s.product_id, s.order_date, s.loaded_on,
       CASE WHEN cu.rn = 1 THEN cu.city ELSE s.city END AS city,
       CASE WHEN cu.rn = 1 THEN cu.state ELSE s.state END AS state,
       CASE WHEN pu.rn = 1 THEN pu.price ELSE s.price END AS list_price, s.quantity, s.amount
FROM s
LEFT JOIN cu ON cu.loaded_on = s.loaded_on AND cu.customer_id = s.customer_id AND cu.rn = 1
LEFT JOIN pu ON pu.loaded_on = s.loaded_on AND pu.product_id = s.product_id AND pu.rn = 1
"""
