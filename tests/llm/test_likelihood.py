"""Forward likelihoods and counts against sums over all state paths and words."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from vendora.llm import likelihood as lm


def small_model(states=2):
    rng = np.random.default_rng(2)
    emit = np.zeros((lm.CLASSES, states))
    emit[:4] = rng.random((4, states)) * 100
    return lm.StateModel.from_counts(rng.random(states), rng.random((states, states)), emit,
                                     np.full(lm.CLASSES, 1 / lm.CLASSES))


def test_forward_recursion_equals_the_sum_over_paths():
    model, sequences = small_model(), [np.array(s) for s in ([0], [1, 2], [3, 3, 0, 1, 2, 0])]
    for sequence, found in zip(sequences, model.log10_likelihoods(sequences)):
        total = 0.0
        for path in product(range(2), repeat=len(sequence)):
            p = model.start[path[0]]
            for t, state in enumerate(path):
                p *= model.emit[sequence[t], state] * (model.move[path[t - 1], state] if t else 1)
            total += p
        assert found == pytest.approx(math.log10(total))


def test_expected_counts_cover_every_step_and_training_raises_the_likelihood():
    rng = random.Random(5)
    sequences = [np.array([rng.choice([0, 1] if i % 2 else [2, 3]) for _ in range(rng.randrange(1, 60))])
                 for i in range(50)]
    model, share = small_model(), np.full(lm.CLASSES, 1 / lm.CLASSES)
    before = model.log10_likelihoods(sequences).sum()
    for _ in range(15):
        start, move, emit = model.expected_counts(sequences)
        assert start.sum() == pytest.approx(50)
        assert emit.sum() == pytest.approx(sum(map(len, sequences)))
        assert move.sum() == pytest.approx(sum(len(s) - 1 for s in sequences))
        model = lm.StateModel.from_counts(start, move, emit, share)
    assert model.log10_likelihoods(sequences).sum() > before


def test_word_counts_score_as_defined(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 5)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("a B c d é F g h i j k".split()) + "x" * rng.randrange(4)
                         for _ in range(rng.randrange(40)))) for i in range(60)] + [(7, None), (None, "a\x85b A")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score_texts(docs, lm.F.col("doc_id") % 4 == 1).collect()
    words = [(i, [w.lower() if w.isascii() else w for w in (t or "").split(" ") if w] + [None]) for i, t in rows]
    counts = Counter(w for i, ws in words if i is None or i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(ws), sum(w in counts for w in ws),
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 6)) for i, ws in words)
    assert sorted((r["id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in found)
