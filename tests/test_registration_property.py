"""Sale registration equals taking the requests one at a time, on random batches.

The batches are generated for the test: few order ids so they are reused,
repeated rows as retries, unknown customers and products, bad quantities and
prices, and order ids that clash with existing orders or lines.
"""

from __future__ import annotations

import random

import pytest

from store_fixture import CATEGORIES, D, day, ts, write_store
from test_store_cases import brute_force_registration
from vendora.plans import sales
from vendora.sources.store import Store

CUSTOMERS = [(c, f"Customer {c}", None, None, None, day("2023-01-01")) for c in (1, 2, 3)]
PRODUCTS = [(p, f"product {p}", 1, D("10.00"), 5) for p in (10, 11)]
ORDERS = [(700, 1, day("2025-01-01"), "delivered", D("1.00"), ts("2025-01-01 00:00:00"))]
ITEMS = [(7010, 1, 10, 1, D("1.00"))]  # the line id of order 701 is taken already


def random_requests(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for request_id in range(1, rng.randint(5, 25)):
        row = (request_id, rng.choice([700, 701, 702, 703, 704]), rng.choice([1, 2, 3, 9]),
               rng.choice([10, 11, 99]), rng.choice([1, 2, 0, -1, None]),
               rng.choice([D("5.00"), D("0.00"), None]),
               ts(f"2025-12-01 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"))
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


@pytest.mark.parametrize("seed", range(8))
def test_random_batches_match_one_at_a_time(spark, seed):
    requests = random_requests(seed)
    store = write_store(spark, {"categories": CATEGORIES, "customers": CUSTOMERS,
                                "products": PRODUCTS, "store_orders": ORDERS,
                                "order_items": ITEMS, "sale_requests": requests})
    s = Store(spark, store)
    expected = brute_force_registration(
        [tuple(r) for r in s.sale_requests.collect()], {700}, {7010}, {1, 2, 3}, {10, 11})
    got = {r.request_id: r.reason for r in sales.register_sales(spark, store).collect()}
    assert got == expected
