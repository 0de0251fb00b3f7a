"""Cancelling pending orders on the day they fall due, while orders stream in.

The clock is the stream's own: the latest day on which an order arrived.  Waiting
orders lie in folders by the month in which they fall due, so moving the clock
forward reads only the months it passes, however many orders wait and however old
the stream is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.commits import CommittedTables
from ..sources.journal import report
from ..sources.store import conform
from ..sources.workspace import materialize, new_run_folder
from .common import run_until_caught_up, stream_table

MAX_PENDING_DAYS = 30
_START = dt.date(1900, 1, 1)  # the clock before anything has arrived
_TABLES = {"waiting": "order_id bigint, order_date date, due_on date, due_month int",
           "cancelled": "order_id bigint, order_date date, cancelled_on date",
           "clock": "day date"}


def cancellation_tables(spark: SparkSession, folder: str) -> CommittedTables:
    """Pending orders with their due days, cancellations, and the clock after each batch."""
    return CommittedTables(spark, folder, _TABLES, folders={"waiting": "due_month"})


def _falling_due(rows: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    month = F.col("due_month").between(after.year * 100 + after.month, until.year * 100 + until.month)
    return rows.where(month & (F.col("due_on") > F.lit(after)) & (F.col("due_on") <= F.lit(until)))


def stream_cancel_stale_orders(spark: SparkSession, store_dir: str, max_days: int = MAX_PENDING_DAYS,
                               out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Cancel orders pending for more than ``max_days`` days, each on the day it falls due.

    An order falls due on the first day on which it is too old and has arrived.  A
    micro-batch moves the clock to its latest arrival, then writes the cancellations of
    all waiting orders that this day passes, in one commit with its own pending orders:
    a restart neither loses nor repeats a cancellation.  The outcome doesn't depend on
    how orders are dealt to batches, and an order sent again changes nothing.  Returns
    every pending order with its status when the stream had been read.
    """
    root = out_dir or new_run_folder(spark, "stream_stale_orders")
    tables = cancellation_tables(spark, root)

    def take(orders: DataFrame, batch_id: int) -> None:
        if batch_id in tables.batches():
            return
        arrived = F.to_date("created_at")
        before = tables.read("clock").agg(F.max("day")).first()[0] or _START
        now = max(before, orders.agg(F.max(arrived)).first()[0] or _START)
        due = F.greatest(F.date_add("order_date", max_days + 1), arrived)
        pending = (orders.where("status = 'pending'").select("order_id", "order_date", due.alias("due_on"))
                   .dropDuplicates(["order_id"])
                   .withColumn("due_month", F.year("due_on") * 100 + F.month("due_on")))
        span = pending.agg(F.min("due_month"), F.max("due_month")).first()
        waiting = tables.read("waiting")
        known = waiting.where(F.col("due_month").between(*span)).select("order_id")
        fresh = materialize(pending.join(known, "order_id", "left_anti"))
        late = _falling_due(waiting.drop("batch_id"), before, now).unionByName(fresh.where(F.col("due_on") <= F.lit(now)))
        tables.commit({"waiting": conform(fresh, _TABLES["waiting"]),
                       "cancelled": late.select("order_id", "order_date", F.col("due_on").alias("cancelled_on")),
                       "clock": spark.createDataFrame([(now,)], _TABLES["clock"])}, batch_id)

    run_until_caught_up(stream_table(spark, store_dir, "store_orders", max_files_per_trigger),
                        take, f"{root}/_checkpoint", "cancel_stale_orders")
    report(spark, f"{root}/cancelled", "stream_cancel_stale_orders", folder=root)
    cancelled = tables.read("cancelled").select("order_id", "cancelled_on")
    status = F.when(F.col("cancelled_on").isNull(), "pending").otherwise("cancelled")
    return conform(tables.read("waiting").join(cancelled, "order_id", "left").withColumn("status", status),
                   "order_id bigint, order_date date, status string, cancelled_on date")


STREAM_CANCEL_STALE_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, order_date, GREATEST(order_date + 31, CAST(created_at AS DATE)) AS due_on
  FROM store_orders WHERE status = 'pending'
), clock AS (SELECT CAST(MAX(created_at) AS DATE) AS last_day FROM store_orders)
SELECT order_id, order_date, CASE WHEN due_on <= last_day THEN 'cancelled' ELSE 'pending' END AS status,
       CASE WHEN due_on <= last_day THEN due_on END AS cancelled_on
FROM o, clock
"""
