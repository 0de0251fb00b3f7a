"""Stale-order cancellation and purchase facts over streams cut into files in any order."""

from __future__ import annotations

import random

import pytest

from oracle import assert_same
from store_fixture import CATEGORIES, D, day, ts, write_store
from test_late_and_repeated import in_files
from vendora.streaming import purchases, stale

CUSTOMERS = [(c, f"Customer {c}", None, f"city {c}", "SP", day("2023-01-01")) for c in (1, 2, 3)]


@pytest.mark.parametrize("job,sql", [
    (stale.stream_cancel_stale_orders, stale.STREAM_CANCEL_STALE_ORDERS_SQL),
    (purchases.stream_sales_facts, purchases.STREAM_SALES_FACTS_SQL)])
def test_matches_sql_and_a_restart_adds_nothing(spark, tiny_dir, tmp_path, job, sql):
    for _ in range(2):
        assert assert_same(job(spark, tiny_dir, out_dir=str(tmp_path)), tiny_dir, sql) > 0


def shuffled(rows, parts, seed):
    rng, dealt = random.Random(seed), [[] for _ in range(parts)]
    for row in rows:
        rng.choice(dealt).append(row)
    return [part for part in dealt if part]


def test_cancellations_are_the_same_for_any_files(spark, tmp_path):
    rng, rows = random.Random(4), []
    for number in range(120):
        placed, late = day("2025-01-01").toordinal() + rng.randrange(90), rng.choice([0, 0, 0, 5, 40])
        date = day("2025-01-01").fromordinal(placed)
        arrived = ts(f"{day('2025-01-01').fromordinal(placed + late)} 09:00:00")
        rows.append((number, 1, date, rng.choice(["pending", "pending", "Pending", "shipped"]), None, arrived))
    whole = write_store(spark, {"store_orders": rows})
    folder = write_store(spark, {})
    parts = shuffled(rows, 4, seed=1)
    in_files(spark, folder, "store_orders", parts[:2])
    out = str(tmp_path)
    stale.stream_cancel_stale_orders(spark, folder, out_dir=out, max_files_per_trigger=1)
    early = {r.order_id: r.cancelled_on for r in stale.cancellation_tables(spark, out).read("cancelled").collect()}
    in_files(spark, folder, "store_orders", [*parts[2:], parts[0]])  # the last file is sent again
    found = stale.stream_cancel_stale_orders(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert_same(found, whole, stale.STREAM_CANCEL_STALE_ORDERS_SQL)
    written = stale.cancellation_tables(spark, out).read("cancelled").collect()
    assert len({r.order_id for r in written}) == len(written) > len(early) > 0
    assert early.items() <= {r.order_id: r.cancelled_on for r in written}.items()


def test_facts_load_whichever_side_comes_first(spark, tmp_path):
    rng = random.Random(7)
    orders = [(o, rng.choice([1, 2, 3, 9]), day(f"2025-0{rng.randint(1, 9)}-15"),
               rng.choice(["delivered", "delivered", "shipped"]), None, ts("2025-12-01 00:00:00")) for o in range(40)]
    lines = [(i, rng.randrange(45), rng.choice([10, 10, 11, 77]), rng.randint(1, 3), D("2.50")) for i in range(90)]
    moves = [(i, rng.choice([1, 2]), "x", rng.choice([None, "Rio", "Natal"]), rng.choice([None, "RJ"]),
              ts(f"2025-0{rng.randint(1, 9)}-{rng.choice([14, 15, 16])} 23:30:00")) for i in range(12)]
    tables = {"categories": CATEGORIES, "customers": CUSTOMERS, "customer_updates": moves,
              "products": [(10, "cup", 1, D("2.00"), 5), (11, "pen", 99, D("1.00"), 5)]}
    whole = write_store(spark, tables | {"store_orders": orders, "order_items": lines})
    folder = write_store(spark, tables)
    out = str(tmp_path)
    in_files(spark, folder, "order_items", shuffled(lines[:70], 2, seed=2))
    in_files(spark, folder, "store_orders", [orders[20:]])
    purchases.stream_sales_facts(spark, folder, out_dir=out, max_files_per_trigger=1)
    in_files(spark, folder, "store_orders", [orders[:20]])
    in_files(spark, folder, "order_items", [lines[70:]])
    found = purchases.stream_sales_facts(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert assert_same(found, whole, purchases.STREAM_SALES_FACTS_SQL) > 0
