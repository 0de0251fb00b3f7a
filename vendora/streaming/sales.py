"""Streaming sale registration with the same outcome as the batch registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..plans.sales import (OUTCOME_COLUMNS, registration_rows, registration_tables, sale_outcomes)
from ..sources.journal import report
from ..sources.store import Store, conform
from ..sources.workspace import materialize, new_run_folder
from .common import run_until_caught_up, stream_table


def registered_now(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The registered orders, lines or decisions as the latest batches leave them."""
    return registration_tables(spark, folder).newest(table, "order_id")


def stream_sale_registration(spark: SparkSession, store_dir: str, as_of="2026-01-01",
                             out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Register sale requests as they arrive, in whatever order.

    Requests compete only for an order id, and the earliest valid one gets it.  A
    micro-batch therefore decides its requests together with all earlier ones for the
    same order ids, and its rows replace theirs: when an earlier request turns up late,
    the order changes hands (``registered_now`` reads the state after the latest
    batches).  Retries count once.  A batch's orders, lines and decisions become visible
    together, and a batch committed before a stop is passed over when Spark repeats it.
    """
    store, day = Store(spark, store_dir), as_date(as_of)
    root = out_dir or new_run_folder(spark, "stream_sales")
    tables = registration_tables(spark, root)

    def register_batch(requests: DataFrame, batch_id: int) -> None:
        if batch_id in tables.batches():
            return
        ids = requests.agg(F.min("order_id"), F.max("order_id")).first()
        rivals = tables.newest("decided_requests", "order_id").where(
            F.col("order_id").between(*ids)).join(requests.select("order_id"), "order_id", "left_semi")
        competing = materialize(requests.unionByName(rivals.select(*requests.columns)))
        decided = materialize(sale_outcomes(competing, store.orders, store.items, store.customers, store.products))
        tables.commit(registration_rows(decided, day), batch_id)

    run_until_caught_up(stream_table(spark, store_dir, "sale_requests", max_files_per_trigger),
                        register_batch, f"{root}/_checkpoint", "sale_registration")
    report(spark, f"{root}/store_orders", "stream_sale_registration", folder=root)
    return conform(registered_now(spark, root, "decided_requests"), OUTCOME_COLUMNS)
