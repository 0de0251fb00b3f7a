"""Plan checks: filters reach the scan, no Python runs per row, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from vendora.plans import layouts, reports, windows, joins


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_range_reaches_the_parquet_scan(spark, tiny_dir):
    text = formatted(reports.category_revenue(spark, tiny_dir))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text
    assert "LessThanOrEqual(order_date,2024-01-31)" in text
    assert "EqualTo(status,delivered)" in text


def test_projection_is_pruned(spark, tiny_dir):
    text = formatted(reports.monthly_revenue(spark, tiny_dir))
    assert "ReadSchema: struct<order_date:date,status:string,total:decimal(10,2)>" in text


@pytest.mark.parametrize("query", [reports.category_revenue, reports.cohort_activity,
                                   joins.sales_lines, windows.running_revenue,
                                   windows.order_sequence, windows.price_rank])
def test_no_python_rows_and_no_cartesian_product(spark, tiny_dir, query):
    text = formatted(query(spark, tiny_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_global_running_total_is_windowed_per_block(spark, tiny_dir):
    text = formatted(windows.running_revenue(spark, tiny_dir))
    assert "windowspecdefinition(_blk" in text


def test_partitioned_copy_prunes_folders(spark, tiny_dir):
    text = formatted(layouts.write_orders_partitioned(spark, tiny_dir))
    assert "PartitionFilters: [isnotnull(status_part" in text
    assert "GreaterThanOrEqual(order_date,2025-11-01)" in text


def test_covering_copy_reads_one_bucket(spark, tiny_dir):
    text = formatted(layouts.write_orders_covering(spark, tiny_dir))
    assert re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d+\)\]", text)
    assert "EqualTo(customer_id,1000000)" in text


def test_clustered_copy_pushes_the_range(spark, tiny_dir):
    text = formatted(layouts.write_orders_clustered(spark, tiny_dir))
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in text


def test_members_are_reduced_by_hash_before_the_shuffle(spark, tiny_dir):
    from vendora.operators.dimensions import CUSTOMER_DIM, one_per_key
    from vendora.sources.store import Store

    members = Store(spark, tiny_dir).customers.select("customer_id", "name", "city", "state")
    plan = one_per_key(members, CUSTOMER_DIM)._jdf.queryExecution().sparkPlan().toString()
    scan_first = [line for line in plan.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in scan_first and "SortAggregate" not in scan_first


def test_small_batches_leave_the_orders_unshuffled(spark, tiny_dir):
    from vendora.plans.sales import sale_outcomes
    from vendora.sources.store import Store

    s = Store(spark, tiny_dir)
    decided = sale_outcomes(s.sale_requests, s.orders, s.items, s.customers, s.products)
    plan = decided._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("LeftSemi, BuildRight") >= 4


def test_newest_first_numbering(spark, tiny_dir):
    rows = windows.order_sequence(spark, tiny_dir, descending=True).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.customer_id, []).append((r.order_date, r.order_id, r.seq))
    for orders in groups.values():
        assert [o[2] for o in sorted(orders, reverse=True)] == list(range(1, len(orders) + 1))
