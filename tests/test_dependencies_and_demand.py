"""Dependencies against a test of every column set, and forecasts against a plain loop."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from oracle import duckdb_rows
from vendora.plans import demand, dependencies


def all_dependencies(columns, rows):
    """Every smallest determining set, by trying all sets on all rows."""
    rows, found = set(rows), []
    for size in range(len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            groups = defaultdict(list)
            for row in rows:
                groups[tuple(row[i] for i in chosen)].append(row)
            targets = [(c, all(len({r[i] for r in g}) == 1 for g in groups.values()))
                       for i, c in enumerate(columns) if i not in chosen]
            for target, holds in [*targets, ("*", all(len(g) == 1 for g in groups.values()))]:
                part = {columns[i] for i in chosen}
                if holds and not any(t == target and p < part for p, t in found):
                    found.append((frozenset(part), target))
    return set(found)


@pytest.mark.parametrize("seed", range(4))
def test_every_minimal_set_is_found(spark, seed):
    rng, columns = random.Random(seed), ["a", "b", "c", "d"]
    rows = [tuple(rng.choice([None, "x", "y", "Y "][:rng.randint(2, 4)]) for _ in columns) for _ in range((0, 1, 8, 30)[seed])]
    frame = spark.createDataFrame(rows + rows[:2], "a string, b string, c string, d string")
    found = dependencies.minimal_dependencies(columns, lambda sets: dependencies.count_combinations(frame, sets))
    assert set(found) == all_dependencies(columns, rows) and len(found) == len(set(found))


def test_parts_of_the_rows_rule_out_most_sets(spark):
    rng, columns = random.Random(3), ["id", "a", "b", "c"]
    rows = [(n, a, rng.randrange(400), 3 * a) for n in range(20_000) for a in [rng.randrange(400)]]
    frame = spark.createDataFrame(rows, "id long, a long, b long, c long")
    counted = []

    def count(sets):
        counted.extend(sets)
        return dependencies.count_combinations(frame, sets)

    found = dependencies.minimal_dependencies(columns, count, lambda sets: dependencies.count_in_parts(frame, sets))
    assert set(found) == all_dependencies(columns, rows) and len(found) == len(set(found))
    assert len(counted) == 5 and set(counted) == {frozenset(s) for s in (columns, ["id"], "a", "c", "ac")}


def test_forecasts_equal_a_plain_loop(spark, tiny_dir):
    units = defaultdict(lambda: [0] * 36)
    for product, t, quantity in duckdb_rows(tiny_dir, """
            SELECT product_id, (year(order_date) - 2023) * 12 + month(order_date), quantity
            FROM order_items JOIN store_orders USING (order_id) WHERE status <> 'cancelled'""")[1]:
        units[product][t - 1] += quantity
    expected = {}
    for product, u in units.items():
        level = sum(u[:12]) / 12
        season = [x - level for x in u[:12]]
        for t in range(12, 37):
            guess = level + season[t % 12]
            expected[product, f"{2023 + t // 12}-{t % 12 + 1:02d}"] = (u[t] if t < 36 else None, guess)
            if t < 36:
                error = u[t] - guess
                level, season[t % 12] = level + 0.2 * error, season[t % 12] + 0.1 * error
    found = demand.forecast_product_demand(spark, tiny_dir).collect()
    assert len(found) == len(expected) > 0
    for row in found:
        sold, guess = expected[row.product_id, row.month]
        assert row.units == sold and row.forecast == pytest.approx(guess, abs=1e-8)
