"""Hand-made store cases: boundaries, NULL rules, sequential sale registration.

All names, e-mails and rows below are made up for the tests.
"""

from __future__ import annotations

import pytest

from store_fixture import CATEGORIES, D, day, ts, write_store
from vendora.plans import changes, quality, sales, selections, windows


@pytest.fixture(scope="module")
def store(spark):
    customers = [
        (1, "Ana Lima", "ana@example.com", "Campinas", "SP", day("2023-01-10")),
        (2, "Bruno Reis", None, "Recife", "PE", day("2023-02-10")),
        (3, "Ana Lima", None, None, None, day("2023-03-10")),          # namesake, NULL state
        (4, "Caio Souza", "ana@example.com", "Natal", "ZZ", day("2023-04-10")),
        (5, "Duda Alves", "ANA@EXAMPLE.COM", "Belem", "sp", day("2023-05-10")),
        (6, "Enzo Prado", "enzo@example.com", "Manaus", "AM", day("2023-06-10")),
    ]
    products = [
        (10, "lamp", 1, D("49.99"), 3), (11, "shirt", 2, D("100.00"), 0),
        (12, "rice", 3, D("500.00"), 25), (13, "ghost", 99, D("-50.00"), -1),
        (14, None, 1, D("2000.00"), 19),
    ]
    orders = [
        # customer 1: five orders of 100 and one of 1000
        *[(100 + i, 1, day(f"2025-0{i + 1}-05"), "delivered", D("100.00"),
           ts(f"2025-0{i + 1}-05 10:00:00")) for i in range(5)],
        (106, 1, day("2025-07-05"), "delivered", D("1000.00"), ts("2025-07-05 10:00:00")),
        # pending orders 30 and 31 days before 2026-01-01
        (200, 2, day("2025-12-02"), "pending", D("50.00"), ts("2025-12-02 09:00:00")),
        (201, 2, day("2025-12-01"), "pending", None, ts("2025-12-01 09:00:00")),
        (202, 2, day("2025-12-01"), "Delivered", D("20.00"), ts("2025-12-01 09:00:00")),
        (203, 999, day("2025-11-01"), "shipped", D("-1.00"), ts("2025-11-01 09:00:00")),
        (204, 4, day("2025-11-01"), "cancelled", D("99.99"), ts("2025-11-02 09:00:00")),
    ]
    items = [
        (1000, 100, 10, 2, D("49.99")), (1001, 100, 10, 1, D("45.00")),  # one product twice
        (1002, 106, 12, 2, D("500.00")), (1003, 200, 11, 0, D("100.00")),
        (1004, 777, 10, 1, D("49.99")), (1005, 201, 55, 1, D("10.00")),
    ]
    requests = [
        # made-up sale requests; the second row is a retry of request 1
        (1, 5000, 1, 10, 2, D("49.99"), ts("2025-12-01 08:00:00")),
        (1, 5000, 1, 10, 2, D("49.99"), ts("2025-12-01 08:00:00")),
        (2, 5000, 2, 10, 1, D("49.99"), ts("2025-12-01 09:00:00")),   # order already taken
        (3, 5001, 888, 10, 1, D("49.99"), ts("2025-12-01 07:00:00")),  # unknown customer
        (4, 5001, 2, 11, 1, D("100.00"), ts("2025-12-01 10:00:00")),   # earlier one failed
        (5, 100, 2, 11, 1, D("100.00"), ts("2025-12-01 11:00:00")),    # order exists
        (6, 5002, 2, 11, 0, D("100.00"), ts("2025-12-01 12:00:00")),   # bad quantity
        (7, 5003, 2, 11, 1, None, ts("2025-12-01 13:00:00")),          # bad price
        (8, 100, 2, 11, 1, D("0.00"), ts("2025-12-01 14:00:00")),      # order exists
        (10, 5004, 2, 11, 1, D("0.00"), ts("2025-12-01 15:00:00")),    # zero price accepted
    ]
    return write_store(spark, {"categories": CATEGORIES, "customers": customers,
                               "products": products, "store_orders": orders,
                               "order_items": items, "sale_requests": requests})


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_anomaly_flagged_at_two_deviations(spark, store):
    got = rows_by(windows.order_anomalies(spark, store), "order_id")
    assert got[106]["flagged"] is True
    assert abs((1000 - got[106]["mean"]) / got[106]["sd"] - 2.04) < 0.01
    assert not any(got[i]["flagged"] for i in range(100, 105))


def test_cancel_only_strictly_older_than_thirty_days(spark, store):
    got = rows_by(changes.cancel_stale_orders(spark, store), "order_id")
    assert got[200]["status"] == "pending" and got[200]["changed"] is False
    assert got[201]["status"] == "cancelled" and got[201]["changed"] is True
    assert got[202]["status"] == "Delivered"


def test_cancel_twice_changes_nothing_more(spark, store, tmp_path):
    changes.cancel_stale_orders(spark, store, out_dir=str(tmp_path))
    snapshot = spark.read.parquet(str(tmp_path / "store_orders"))
    assert snapshot.count() == 11
    again, _ = changes.cancel_stale(snapshot, "2026-01-01")
    assert again.where("changed").count() == 0


def test_discount_edges(spark, store):
    got = rows_by(selections.discounted_prices(
        spark, store, discounts={1: -1, 2: 0, 3: 100, 99: 101}), "product_id")
    assert got[10]["discounted"] == D("49.99")       # -1 is invalid
    assert got[11]["discounted"] == D("100.00")      # 0 keeps the price
    assert got[12]["discounted"] == D("0.00")        # 100 gives zero
    assert got[13]["discounted"] == D("-50.00")      # 101 is invalid
    assert got[14]["discounted"] == D("2000.00")     # no percent at all


def test_band_boundaries_fall_upwards(spark, store):
    got = rows_by(selections.price_bands(spark, store), "product_id")
    assert got[11]["band"] == "intermediate" and got[12]["band"] == "premium"
    assert got[14]["band"] == "ultra premium" and got[13]["band"] == "basic"


def test_two_null_emails_violate_uniqueness(spark, store):
    got = rows_by(quality.check_unique_email(spark, store), "customer_id")
    assert set(got) == {1, 2, 3, 4}
    assert got[2]["holders"] == 2 and got[1]["holders"] == 2


def test_null_state_passes_the_state_check(spark, store):
    failing = {(r.rule, r.row_key) for r in quality.check_conditions(spark, store).collect()}
    assert ("state_known", 4) in failing and ("state_known", 5) in failing
    assert ("state_known", 3) not in failing
    assert ("total_nonnegative", 201) not in failing and ("total_nonnegative", 203) in failing


def test_quarantine_accounts_for_every_row(spark, store):
    got = quality.quarantine_orders(spark, store)
    assert got.count() == 11
    reasons = rows_by(got, "order_id")
    assert reasons[203]["reasons"] == ["customer_missing", "total_negative"]
    assert reasons[202]["reasons"] == ["status_unknown"]
    assert reasons[100]["accepted"] is True


def brute_force_registration(requests, order_ids, item_ids, customers, products):
    """Take requests one at a time, exactly as the rules read."""
    taken, outcome = set(order_ids), {}
    for r in sorted({r[0]: r for r in requests}.values(), key=lambda r: (r[6], r[0])):
        request_id, order_id, customer, product, qty, price, _ = r
        if order_id in taken:
            reason = "order_exists"
        elif customer not in customers:
            reason = "unknown_customer"
        elif product not in products:
            reason = "unknown_product"
        elif qty is None or qty <= 0:
            reason = "bad_quantity"
        elif price is None:
            reason = "bad_price"
        elif order_id * 10 in item_ids:
            reason = "item_exists"
        else:
            reason = None
            taken.add(order_id)
        outcome[request_id] = reason
    return outcome


def test_registration_matches_one_at_a_time(spark, store):
    from vendora.sources.store import Store

    s = Store(spark, store)
    requests = [tuple(r) for r in s.sale_requests.collect()]
    expected = brute_force_registration(
        requests, {r.order_id for r in s.orders.collect()}, {r.item_id for r in s.items.collect()},
        {r.customer_id for r in s.customers.collect()}, {r.product_id for r in s.products.collect()})
    got = {r.request_id: r for r in sales.register_sales(spark, store).collect()}
    assert {k: v.reason for k, v in got.items()} == expected
    assert got[1].accepted and got[1].item_id == 50000 and got[1].total == D("99.98")
    assert got[4].accepted and got[10].accepted and got[10].total == D("0.00")


def test_validation_reject_mode_refuses_the_batch(spark, store):
    with pytest.raises(sales.BatchRejected):
        sales.validate_sale_batch(spark, store, mode="reject")


def test_rerun_of_a_batch_registers_each_sale_once(spark, store, tmp_path):
    out = str(tmp_path / "sales")
    first = {r.request_id: r.reason for r in sales.register_sales(spark, store, out_dir=out).collect()}
    again = {r.request_id: r.reason for r in sales.register_sales(spark, store, out_dir=out).collect()}
    assert first == again
    orders = sales.registered(spark, out, "store_orders", sales.ORDER_COLUMNS)
    lines = sales.registered(spark, out, "order_items", sales.LINE_COLUMNS)
    assert orders.count() == orders.select("order_id").distinct().count() == 3
    assert orders.select("order_id").exceptAll(lines.select("order_id")).count() == 0


def test_uncommitted_batch_is_not_seen(spark, store, tmp_path):
    from vendora.sources.tables import write_batch

    out = str(tmp_path / "sales")
    half = spark.createDataFrame([(9999, 1, None, "approved", None, None)], sales.ORDER_COLUMNS)
    write_batch(half, f"{out}/store_orders", 7)
    assert sales.registered(spark, out, "store_orders", sales.ORDER_COLUMNS).count() == 0


def test_append_into_a_writable_orders_table(spark, store, tmp_path):
    from vendora.sources.store import Store

    target = str(tmp_path / "orders")
    Store(spark, store).orders.write.parquet(target)
    got = rows_by(changes.append_orders_with_defaults(spark, store, orders_path=target),
                  "order_id")
    assert len(got) == 11 + 5
    assert got[5000]["customer_id"] == 1 and got[5001]["customer_id"] == 888
    assert all(got[i]["status"] == "pending" and got[i]["total"] is None
               for i in (5000, 5001, 5002, 5003, 5004))
    assert got[100]["status"] == "delivered"
