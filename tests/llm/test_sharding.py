"""The shuffle is a permutation, and shards fill without gaps."""

from __future__ import annotations

import numpy as np
import pytest

from vendora.llm import sharding


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 65, 1000])
def test_permutation_and_inverse(size):
    numbers = np.arange(size)
    places = sharding.permuted(numbers, size, seed=5)
    assert sorted(places) == list(numbers)
    assert (sharding.permuted(places, size, seed=5, inverse=True) == numbers).all()


def test_seeds_give_other_orders():
    numbers = np.arange(1000)
    one, two = (sharding.permuted(numbers, 1000, seed=s) for s in (1, 2))
    assert (one != two).mean() > 0.9 and (one != numbers).mean() > 0.9


def test_shards_are_even_gapless_and_independent_of_storage(spark):
    rows = [(i % 90 if i % 7 else None, i) for i in range(203)]
    table = spark.createDataFrame(rows, "doc_id long, shard_key int")

    def layout(df):
        return sorted(((r["doc_id"] or -1, r["shard_key"]), r["shard"], r["slot"])
                      for r in sharding.shard_rows(df, ["doc_id", "shard_key"], 8).collect())

    placed = layout(table)
    assert placed == layout(table.repartition(5))
    slots = {s: sorted(x[2] for x in placed if x[1] == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {25, 26}


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long")
    assert sharding.shard_rows(table, ["doc_id"], 8).count() == 0
