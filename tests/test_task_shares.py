"""What a task gets must not grow with a table, nor with the rows of one product."""

from __future__ import annotations

import pytest

from store_fixture import CATEGORIES, D, day, ts, write_store
from vendora.operators import keys
from vendora.plans import demand, joins, misspelt, quality, reports


@pytest.fixture(scope="module")
def store(spark):
    """Made-up orders that nearly all hold product 1; two lines lack their order or product."""
    orders = [(i, 1, day("2024-02-01"), "cancelled" if i % 10 == 0 else "delivered", D("4.00"), ts("2024-02-01 10:00:00"))
              for i in range(1, 201)]
    items = [(i, i, 1, 1, D("2.00")) for i in range(1, 201)] + [(300 + i, i, 2, 2, D("1.00")) for i in range(1, 201, 4)]
    items += [(900, 999, 1, 1, D("2.00")), (901, 1, 77, 1, D("2.00"))]
    return write_store(spark, {
        "categories": CATEGORIES, "customers": [(1, "Ana", None, None, "SP", day("2023-01-01"))], "store_orders": orders,
        "products": [(1, "cup", 1, D("2.00"), 9), (2, "mug", 1, D("1.00"), 9), (3, "jar", 2, D("1.00"), 9)],
        "order_items": items})


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [reports.category_sales, quality.check_foreign_keys, demand.forecast_product_demand])
def test_more_rows_are_dealt_to_more_tasks(spark, store, monkeypatch, capsys, query):
    monkeypatch.setattr(keys, "ROWS_A_TASK", 10)
    assert ", 26), REPARTITION_BY_NUM" in plan(query(spark, store), capsys)


def test_sales_of_a_category_count_each_order_once(spark, store):
    rows = [tuple(r) for r in reports.category_sales(spark, store).collect()]
    units = 180 + 2 * 50
    assert rows == [(1, "electronics", 180, units, D(180 * 2 + 100), (360 + 50) / 230)]


def test_names_do_not_travel_with_their_forms(spark, capsys):
    names = spark.createDataFrame([("sp", "ana"), ("sp", "anna"), ("rj", "ana"), ("sp", "naa")], "state string, name string")
    pairs = misspelt.similar_names(names)
    assert {tuple(r) for r in pairs.collect()} == {("sp", "ana", "anna"), ("sp", "ana", "naa")}
    assert "hashpartitioning(form" in plan(pairs, capsys)


def test_missing_parents_are_found_for_every_row(spark, store):
    found = {tuple(r) for r in quality.check_foreign_keys(spark, store).collect()}
    assert found == {("order_items.order_id", 900, 999), ("order_items.product_id", 901, 77)}


def test_a_product_on_many_lines_is_looked_up_once(spark, store, capsys):
    unsold = joins.products_never_sold(spark, store)
    assert "HashAggregate" in plan(unsold, capsys) and [r.product_id for r in unsold.collect()] == [3]
