"""Data that arrives late, out of order or twice, and jobs that are run again."""

from __future__ import annotations

import datetime as dt
import os
import time

from store_fixture import CATEGORIES, D, day, ts, write_store
from vendora.plans import arrivals, changes, dimension_changes
from vendora.sources.tables import read_table, write_batch
from vendora.streaming import customers, facts, orders

CUSTOMER = (1, "Ana", "a@example.com", "Lima", "SP", day("2023-01-01"))
PRODUCT = (5, "cup", 1, D("2.00"), 9)


def order(number, date, status="delivered", customer=1, total="10.00"):
    return (number, customer, day(date), status, D(total), ts(f"{date} 10:00:00"))


def in_files(spark, folder, name, parts):
    """Write a table as one file per list of rows, the first list being the oldest file."""
    from vendora.sources.schemas import STORE_SCHEMAS, struct_of

    path = f"{folder}/{name}.parquet"
    for i, rows in enumerate(parts):
        before = set(os.listdir(path))
        spark.createDataFrame(rows, struct_of(STORE_SCHEMAS[name])).coalesce(1).write.mode("append").parquet(path)
        for file in set(os.listdir(path)) - before:
            os.utime(f"{path}/{file}", (time.time() + i, time.time() + i))


def test_daily_revenue_counts_files_in_any_order(spark, tmp_path):
    folder = write_store(spark, {})
    dates = ["2025-12-01", "2025-06-01", "2023-01-01", "2024-03-03", "2023-01-01"]
    in_files(spark, folder, "store_orders", [[order(i, d)] for i, d in enumerate(dates)])
    rows = orders.stream_daily_revenue(spark, folder, out_dir=str(tmp_path), max_files_per_trigger=1).collect()
    assert {str(r.order_date): r.orders for r in rows} == {d: dates.count(d) for d in dates}


def test_an_order_sent_again_after_its_customer_is_staged(spark, tmp_path):
    without = write_store(spark, {"store_orders": [order(1, "2025-01-01")]})
    assert orders.stream_stage_orders(spark, without, out_dir=str(tmp_path)).count() == 0
    in_files(spark, without, "store_orders", [[order(1, "2025-01-01")], [order(1, "2025-01-01")]])
    in_files(spark, without, "customers", [[CUSTOMER]])
    staged = orders.stream_stage_orders(spark, without, out_dir=str(tmp_path), max_files_per_trigger=1)
    assert [r.order_id for r in staged.collect()] == [1]


def test_lines_without_a_product_go_to_the_side_table(spark, tmp_path):
    folder = write_store(spark, {
        "categories": CATEGORIES, "customers": [CUSTOMER], "products": [PRODUCT], "store_orders": [order(1, "2025-01-01")],
        "order_items": [(1, 1, 5, 1, D("2.00")), (2, 1, 77, 1, D("2.00")), (3, 99, 5, 1, D("2.00"))]})
    assert facts.stream_fact_append(spark, folder, out_dir=str(tmp_path)).count() == 1
    aside = spark.read.parquet(f"{tmp_path}/lines_without_dimensions")
    assert [r.item_id for r in aside.collect()] == [2]


def test_a_repeated_batch_without_rows_replaces_the_earlier_attempt(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "a int")
    for batch, frame in ((0, rows), (1, rows), (1, rows.limit(0))):
        write_batch(frame, f"{tmp_path}/t", batch)
    assert [tuple(r) for r in read_table(spark, f"{tmp_path}/t", "a int, batch_id bigint").collect()] == [(1, 0)]


def test_a_second_append_adds_nothing(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/orders"
    first = changes.append_orders_with_defaults(spark, tiny_dir, orders_path=path).count()
    assert changes.append_orders_with_defaults(spark, tiny_dir, orders_path=path).count() == first > 0


def test_replay_run_again_keeps_the_versions(spark, tiny_dir, tmp_path):
    first = dimension_changes.scd2_replay_changes(spark, tiny_dir, str(tmp_path)).collect()
    again = dimension_changes.scd2_replay_changes(spark, tiny_dir, str(tmp_path)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_streamed_changes_fall_into_place_in_any_order(spark, tmp_path):
    folder = write_store(spark, {"customers": [CUSTOMER]})
    moves = [(1, 1, "Ana", "Rio", "RJ", ts("2025-08-01 10:00:00")),
             (2, 1, "Ana", "Bahia", "BA", ts("2025-09-01 10:00:00")),
             (3, 2, "Rui", "Natal", "RN", ts("2025-09-02 10:00:00")),
             (4, 1, "Ana", "Rio", "RJ", ts("2025-10-01 10:00:00"))]
    in_files(spark, folder, "customer_updates", [[moves[i]] for i in (3, 1, 2, 0)])
    streamed = customers.stream_customer_scd2(spark, folder, str(tmp_path / "s"), max_files_per_trigger=1)
    keys = [r.customer_sk for r in streamed.collect()]
    assert len(set(keys)) == len(keys) == 5
    replayed = dimension_changes.scd2_replay_changes(spark, folder, str(tmp_path / "r"))
    assert sorted(map(str, streamed.drop("customer_sk").collect())) == sorted(map(str, replayed.collect()))


def test_a_load_that_stopped_half_way_runs_again_without_duplicates(spark, tmp_path):
    late = (2, 1, day("2025-05-05"), "delivered", D("1.00"), ts("2025-07-03 00:00:00"))
    folder = write_store(spark, {
        "categories": CATEGORIES, "customers": [CUSTOMER], "products": [PRODUCT],
        "store_orders": [order(1, "2025-06-01"), late],
        "order_items": [(1, 1, 5, 1, D("2.00")), (2, 1, 5, 1, D("2.00")), (3, 2, 5, 1, D("2.00"))],
        "customer_updates": [(1, 1, "Ana", None, "RJ", ts("2025-07-01 00:00:00"))]})
    root = str(tmp_path)
    arrivals.load_warehouse_as_arrived(spark, folder, last="2025-07-01", out_dir=root)
    # The second run writes everything but its completion.
    arrivals.load_arrived(spark, arrivals.Store(spark, folder), root, dt.date(2025, 8, 1))
    for _ in range(2):
        rows = arrivals.load_warehouse_as_arrived(spark, folder, last="2025-09-01", out_dir=root).collect()
        assert sorted((r.order_id, str(r.loaded_on), r.city, r.state) for r in rows) == [
            (1, "2025-07-01", "Lima", "SP"), (1, "2025-07-01", "Lima", "SP"), (2, "2025-08-01", None, "RJ")]
    days = read_table(spark, f"{root}/calendar", "date date").collect()
    assert len(set(days)) == len(days) and {day("2025-06-01"), day("2025-05-05")} <= {r.date for r in days}


def test_order_lines_are_read_once_for_all_runs(spark, tmp_path, monkeypatch):
    folder = write_store(spark, {
        "categories": CATEGORIES, "customers": [CUSTOMER], "products": [PRODUCT],
        "store_orders": [(n, 1, day("2025-05-05"), "delivered", D("1.00"), ts(f"2025-0{n}-03 00:00:00")) for n in (6, 7, 8)],
        "order_items": [(n, n, 5, 1, D("2.00")) for n in (6, 7, 8)]})
    reads = []

    class Watched(arrivals.Store):
        @property
        def items(self):
            reads.append(1)
            return super().items

    monkeypatch.setattr(arrivals, "Store", Watched)
    rows = arrivals.load_warehouse_as_arrived(spark, folder, last="2025-09-01", out_dir=str(tmp_path)).collect()
    assert sorted((r.order_id, str(r.loaded_on)) for r in rows) == [
        (6, "2025-07-01"), (7, "2025-08-01"), (8, "2025-09-01")]
    assert len(reads) == 1
