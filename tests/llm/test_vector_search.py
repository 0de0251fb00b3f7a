"""Neighbours against an exact search."""

from __future__ import annotations

import numpy as np
import pytest

from vendora.llm import vector_search as vs


@pytest.mark.parametrize("part_rows", [10 ** 6, 100])
def test_recall_and_exact_scores(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vs, "PART_ROWS", part_rows)
    monkeypatch.setattr(vs, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    table = (centres[rng.integers(0, 8, 900)] + 0.4 * rng.normal(size=(900, 16))).astype("f4")
    table[300:420] = table[299]  # a crowd of equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(table)]
    rows += [(1000, None, 0), (1020, [0.0] * 16, 0), (1040, [float("nan")] * 16, 0), (1060, [None] * 16, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int")
    found: dict[int, list] = {}
    for r in sorted(vs.nearest(df, df.vec_id % 20 == 0, k=20).collect(), key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    exact, hits = table.astype("f8"), 0
    assert sorted(found) == list(range(0, 900, 20))
    for q, pairs in found.items():
        scores = exact @ exact[q]
        assert [s for _, s in pairs] == pytest.approx([scores[i] for i, _ in pairs])
        order = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:20]
        hits += len(set(order) & {i for i, _ in pairs})
    assert hits / (20 * len(found)) >= (0.999 if part_rows > 900 else 0.9)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    found = vs.nearest(df, df.vec_id == 0, k=20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0.5), (2, 0.5)]
