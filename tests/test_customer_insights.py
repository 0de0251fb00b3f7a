"""Misspelt names against a comparison of all pairs, and buyer estimates against exact counts."""

from __future__ import annotations

import random
import re

from oracle import duckdb_rows
from store_fixture import D, day, ts, write_store
from vendora.plans import buyers, misspelt, quality, reports


def one_error(a, b):
    """Whether one typing error turns ``a`` into ``b``, by trying all of them."""
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                                   and (a[wrong[0]], a[wrong[1]]) == (b[wrong[1]], b[wrong[0]]))
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_every_misspelt_pair_is_found(spark):
    """Names are made up: short ones over few letters meet often, long ones get single errors."""
    rng = random.Random(3)
    names = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    for _ in range(60):
        name = list("Joana  Conceição de Souza")
        at = rng.randrange(len(name) - 1)
        rng.choice([lambda: name.pop(at), lambda: name.insert(at, "x"), lambda: name.__setitem__(at, "y"),
                    lambda: name.__setitem__(slice(at, at + 2), name[at:at + 2][::-1])])()
        names.append("".join(name).upper() if rng.random() < .3 else "".join(name))
    rows = [(i, n, None, None, rng.choice(["SP", " sp", "RJ", None, " "]), day("2024-01-01"))
            for i, n in enumerate([*names, None, "  "])]
    plain = lambda text: re.sub(" +", " ", text or "").strip(" ").lower()
    clean = [(r[0], plain(r[1]), plain(r[4])) for r in rows if plain(r[1]) and plain(r[4])]
    expected = {(a, b, int(x != y)) for a, x, s in clean for b, y, t in clean
                if a < b and s == t and (x == y or one_error(x, y))}
    found = misspelt.find_misspelt_customers(spark, write_store(spark, {"customers": rows})).collect()
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_buyers_of_every_period_are_close(spark, tiny_dir):
    exact = {row[:3]: row[3] for row in duckdb_rows(tiny_dir, """
        WITH b AS (SELECT DISTINCT p.category_id, strftime(o.order_date, '%Y-%m') AS m, o.customer_id
                   FROM order_items i JOIN store_orders o USING (order_id) JOIN products p USING (product_id)
                   JOIN categories USING (category_id) WHERE o.status <> 'cancelled'),
        m AS (SELECT strftime(d, '%Y-%m') AS m FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d))
        SELECT category_id, f.m, l.m, COUNT(DISTINCT customer_id)
        FROM m f JOIN m l ON f.m <= l.m JOIN b ON b.m BETWEEN f.m AND l.m GROUP BY ALL""")[1]}
    found = buyers.category_buyers_any_period(spark, tiny_dir).collect()
    assert {tuple(r)[:3] for r in found} == exact.keys() and len(found) == len(exact)
    assert all(abs(r.buyers - exact[tuple(r)[:3]]) <= 0.05 * exact[tuple(r)[:3]] for r in found)


def near(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_approximate_reports_are_within_five_percent(spark, tiny_dir):
    exact = dict(duckdb_rows(tiny_dir, """
        SELECT strftime(order_date, '%Y-%m'), COUNT(DISTINCT customer_id) FROM store_orders
        WHERE status <> 'cancelled' GROUP BY 1""")[1])
    months = reports.approx_monthly_active_customers(spark, tiny_dir).collect()
    assert len(months) == len(exact) and all(near(r.active_customers, exact[r.month]) for r in months)
    columns = quality.profile_columns_approx(spark, tiny_dir).collect()
    assert len(columns) == 11
    for row in columns:
        sql = f"SELECT COUNT(DISTINCT {row.column_name}) FROM {row.table_name}"
        assert near(row.distinct_estimate, duckdb_rows(tiny_dir, sql)[1][0][0]), row


def test_delivered_percent_beyond_its_column_is_null(spark):
    """Made-up refunds nearly cancel what was delivered, so the percent has no bound."""
    customers = [(i, f"c{i}", None, None, None, day("2024-01-01")) for i in (1, 2, 3)]
    totals = [(1, "delivered", "500.00"), (1, "pending", "-499.99"), (2, "delivered", "99.99"), (2, "pending", "-98.99"),
              (3, "delivered", "5.00"), (3, "pending", "-5.00")]
    orders = [(i, customer, day("2024-02-01"), status, D(total), ts("2024-02-01 10:00:00"))
              for i, (customer, status, total) in enumerate(totals)]
    store = write_store(spark, {"customers": customers, "store_orders": orders})
    found = {r.customer_id: (r.delivered, r.other, r.pct_delivered)
             for r in reports.revenue_at_risk(spark, store).collect()}
    assert found == {1: (D("500.00"), D("-499.99"), None), 2: (D("99.99"), D("-98.99"), D("9999.0")),
                     3: (D("5.00"), D("-5.00"), None)}
