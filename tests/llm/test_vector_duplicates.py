"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vendora.llm import vector_duplicates as vd


def made_up_vectors(count, seed, width=24):
    """Tight groups of invented vectors of several sizes, with exact copies, among spread ones."""
    rng = np.random.default_rng(seed)
    rows = list(rng.normal(size=(count // 2, width)))
    while len(rows) < count:
        centre = rng.normal(size=width)
        for _ in range(int(rng.choice([2, 3, 40, 150]))):
            near = centre + rng.normal(size=width) * rng.choice([0.05, 0.14, 0.2])
            rows += [near * rng.choice([1, 3])] * int(rng.choice([1, 1, 1, 4]))
    return np.array(rows[:count], dtype="f4")


def plain_components(vectors, labels):
    unit = vectors.astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (low == root).all():
            return linked.sum(axis=1), root
        root = low


@pytest.mark.parametrize("seed,block_rows", [(1, 4096), (2, 60)])
def test_links_and_groups_equal_those_of_all_pairs(spark, seed, block_rows):
    vectors = made_up_vectors(1500, seed)
    labels = np.random.default_rng(seed).integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(c), "x") for i, (v, c) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, entry string")
    found = {r["vec_id"]: r for r in vd.near_duplicate_vectors(table, block_rows=block_rows).collect()}
    links, roots = plain_components(vectors, labels)
    assert [found[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == roots.tolist()
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_unusable_rows_link_with_nothing(spark):
    good, other = [1.0, 2.0, 3.0], [1.0, 2.0]
    rows = [(1, good, 5), (2, good, 5), (2, good, 5), (3, good, None), (4, good, None), (5, None, 5), (6, None, 5),
            (7, [0.0, 0.0, 0.0], 5), (8, [0.0, 0.0, 0.0], 5), (9, [1.0, float("nan"), 3.0], 5), (10, [], 5),
            (11, [1.0, None, 3.0], 5), (12, [1.0, float("inf"), 3.0], 5), (13, other, 5), (None, good, 5),
            (14, [1e-30, 2e-30, 3e-30], 5), (15, [1e30, 2e30, 3e30], 5)]
    found = vd.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = sorted(((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in found.collect()))
    linked = [(0, 5, 1, False), (1, 5, 1, True), (2, 5, 1, False), (2, 5, 1, False), (14, 5, 1, False), (15, 5, 1, False)]
    assert got == sorted(linked + [(i, 0, i, True) for i in range(3, 14)])


def test_tables_follow_the_number_of_vectors():
    for rows in (0, 1, 10_000, 10_000_000):
        tables, planes = vd.table_shape(rows)
        met = (1 - np.arccos(0.98) / np.pi) ** planes
        assert (1 - met) ** tables <= vd.MISSED and rows / 2 ** planes <= vd.BUCKET_ROWS


def test_empty_table(spark):
    assert vd.near_duplicate_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
