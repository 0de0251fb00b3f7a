"""Sale registration over several feeds, stops between writes, and requests in any order."""

from __future__ import annotations

import itertools

import pytest

from store_fixture import CATEGORIES, D, day, ts, write_store
from test_late_and_repeated import in_files
from vendora.plans import sales
from vendora.streaming import sales as streamed

BASE = {"categories": CATEGORIES, "customers": [(1, "Ana", None, None, None, day("2023-01-01"))],
        "products": [(10, "cup", 1, D("2.00"), 5)]}


def request(number, order, minute=0, quantity=1):
    return (number, order, 1, 10, quantity, D("2.00"), ts(f"2025-12-01 10:{minute:02d}:00"))


def orders_and_lines(spark, folder):
    tables = sales.registration_tables(spark, folder)
    return [sorted(r.order_id for r in tables.read(t).collect()) for t in ("store_orders", "order_items")]


def test_a_later_feed_of_the_same_day_only_adds(spark, tmp_path):
    out = str(tmp_path)
    first = write_store(spark, BASE | {"sale_requests": [request(1, 901)]})
    second = write_store(spark, BASE | {"sale_requests": [request(2, 902), request(3, 901)]})
    assert [r.accepted for r in sales.register_sales(spark, first, out_dir=out).collect()] == [True]
    for _ in range(2):
        rows = {r.request_id: r.reason for r in sales.register_sales(spark, second, out_dir=out).collect()}
        assert rows == {2: None, 3: "order_exists"}
        assert orders_and_lines(spark, out) == [[901, 902], [901, 902]]


def test_streamed_requests_in_any_order_end_as_in_one_batch(spark, tmp_path):
    rows = [request(1, 901, 5), request(2, 901, 1, quantity=0), request(3, 901, 3), request(4, 902, 2),
            request(5, 902, 2), request(6, 903, 1)]
    folder = write_store(spark, BASE)
    in_files(spark, folder, "sale_requests", [[rows[0], rows[4]], [rows[1], rows[5]], [rows[2], rows[3]], [rows[0]]])
    out = str(tmp_path)
    found = streamed.stream_sale_registration(spark, folder, out_dir=out, max_files_per_trigger=1)
    expected = sales.register_sales(spark, write_store(spark, BASE | {"sale_requests": rows}))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    for table in ("store_orders", "order_items"):
        assert sorted(r.order_id for r in streamed.registered_now(spark, out, table).collect()) == [901, 902, 903]
