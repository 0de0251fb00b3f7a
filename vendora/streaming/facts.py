"""Streaming fact append: order lines resolved against current dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import CUSTOMER_DIM, PRODUCT_DIM
from ..plans.warehouse import (Warehouse, beside_lines, ensure_calendar, keyed_lines, load_members,
                               stage, staged_lines)
from ..sources.journal import report
from ..sources.schemas import WAREHOUSE_SCHEMAS
from ..sources.store import Store, conform
from ..sources.tables import BATCH, read_table, write_batch
from ..sources.workspace import new_run_folder
from .common import run_until_caught_up, stream_table

FACT = WAREHOUSE_SCHEMAS["fact_sales"]


def stream_fact_append(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                       out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append fact rows as order lines arrive; lines without dimension rows go aside.

    The dimensions and calendar are loaded first; each micro-batch of lines
    is joined with the static delivered orders, customers, products and
    categories, resolved to current keys and written to its own fact
    partition (a replay replaces it).  Keys continue after the largest key given
    out so far, which is recorded before a batch's rows are written.  Delivered lines whose customer, product or category
    does not exist go to ``lines_without_dimensions``, lines dated outside the
    calendar to ``lines_outside_calendar``.
    """
    store = Store(spark, store_dir)
    wh = Warehouse(spark, out_dir or new_run_folder(spark, "stream_fact_append"))
    staged = stage(store, wh, as_of)
    ensure_calendar(wh)
    load_members(wh, staged, CUSTOMER_DIM, as_of)
    load_members(wh, staged, PRODUCT_DIM, as_of)
    customers = wh.dimension(CUSTOMER_DIM).latest()
    products = wh.dimension(PRODUCT_DIM).latest()
    calendar = wh.read("dim_date")
    fact_path, side_path = wh.path("fact_sales"), wh.path("lines_without_dimensions")
    delivered = store.orders.where(F.col("status") == "delivered").select("order_id", "customer_id")
    sellable = store.products.join(store.categories, "category_id", "left_semi")
    fact_ddl = f"{FACT}, {BATCH} bigint"

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        attributed = staged_lines(store.with_items(lines), as_of)
        base = wh.max_key("fact_sales", "sale_sk", read_table(spark, fact_path, fact_ddl))
        keyed, missing = keyed_lines(attributed, customers, products, calendar, wh.key_frame("sale_sk", base))
        keyed = keyed.withColumns({
            "loaded_on": F.lit(None).cast("date"),
            "sale_month": F.floor(F.col("date_sk") / 100).cast("int")})
        wh.record_max_key("fact_sales", base + keyed.count())
        write_batch(conform(keyed, FACT), fact_path, batch_id)
        sold = lines.join(delivered, "order_id")
        complete = sold.join(store.customers, "customer_id", "left_semi") \
            .join(sellable, "product_id", "left_semi").select("item_id")
        write_batch(sold.join(complete, "item_id", "left_anti"), side_path, batch_id)
        write_batch(missing, wh.path("lines_outside_calendar"), batch_id)

    run_until_caught_up(stream_table(spark, store_dir, "order_items", max_files_per_trigger),
                        append_batch, wh.path("_checkpoint"), "fact_append")
    report(spark, fact_path, "stream_fact_append", fact=fact_path)
    fact = read_table(spark, fact_path, fact_ddl)
    c = customers.select("customer_sk", "customer_id")
    p = beside_lines(products.select("product_sk", "product_id"))
    return conform(fact.join(c, "customer_sk").join(p, "product_sk"),
                   "order_id bigint, customer_id bigint, product_id bigint, date_sk int, "
                   "quantity int, amount decimal(10,2)")


STREAM_FACT_APPEND_SQL = """
SELECT i.order_id, o.customer_id, i.product_id,
       CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER)
           AS date_sk, i.quantity, CAST(i.quantity * i.unit_price AS DECIMAL(10,2)) AS amount
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = i.product_id
JOIN categories g ON g.category_id = p.category_id
WHERE o.status = 'delivered'
"""
