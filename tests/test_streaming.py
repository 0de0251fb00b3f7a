"""Streaming jobs: a restart on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import pytest

from vendora.streaming import facts, orders, sales


@pytest.mark.parametrize("job,key", [
    (orders.stream_stage_orders, "order_id"),
    (sales.stream_sale_registration, "request_id"),
])
def test_restart_adds_nothing(spark, tiny_dir, tmp_path, job, key):
    first = job(spark, tiny_dir, out_dir=str(tmp_path)).collect()
    again = job(spark, tiny_dir, out_dir=str(tmp_path))
    assert again.count() == len(first) == again.select(key).distinct().count()
    assert set(map(tuple, again.collect())) == set(map(tuple, first))


def test_restarted_fact_append_keeps_every_line_once(spark, tiny_dir, tmp_path):
    first = facts.stream_fact_append(spark, tiny_dir, out_dir=str(tmp_path)).count()
    again = facts.stream_fact_append(spark, tiny_dir, out_dir=str(tmp_path))
    assert again.count() == first > 0


def test_daily_revenue_restart_does_not_double_count(spark, tiny_dir, tmp_path):
    first = {r.order_date: r for r in orders.stream_daily_revenue(
        spark, tiny_dir, out_dir=str(tmp_path)).collect()}
    again = {r.order_date: r for r in orders.stream_daily_revenue(
        spark, tiny_dir, out_dir=str(tmp_path)).collect()}
    assert first == again
