"""Severity of held-out texts with made-up insults."""

from __future__ import annotations

import random

import numpy as np

from vendora.llm import toxicity


def texts(count, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeioukrst", k=6)) for _ in range(400)]
    rows = []
    for i in range(count):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Zorgle", "ZORGLED", "blimfy!", "zorgling"]))
        rows.append((i, " ".join(words), int(i % 3 > 0), int(toxic)))
    return rows


def test_toxic_texts_are_found_and_others_left_alone(spark):
    schema = "doc_id long, text string, quality int, toxic int"
    table = spark.createDataFrame(texts(400, 1) + [(900, None, 1, 0), (901, "x", None, None)], schema)
    model = toxicity.fit(table.drop("quality", "toxic"), table.drop("text"))
    test = texts(200, 1)[100:] + texts(100, 2) + [(0, None, 1, 0), (1, "", 1, 0)]
    found = spark.createDataFrame(test, schema).select(
        "toxic", toxicity.severity(toxicity.F.col("text"), model).alias("s")).collect()
    flagged = [r["toxic"] for r in found if r["s"]["toxic_score"] >= 0.5]
    assert all(flagged) and len(flagged) >= 0.9 * sum(r["toxic"] for r in found)
    assert all(0 <= r["s"]["severity"] <= 2 for r in found)


def test_short_insults_count_as_whole_words():
    rows = [(text.replace("zorgling", "zog").replace("ZORGLED", "Zog").replace("Zorgle", "zog").replace("blimfy", "zog"),
             toxic) for _, text, _, toxic in texts(300, 5)]
    model = toxicity.train([r[0] for r in rows], [r[1] for r in rows])
    score = lambda text: model.above(model.features(text)[None])[0, 0]
    assert model.stems == ["zog"]
    assert score("you zog, ZOG! zog") >= 0.5 > score("zogar zogar zogar")


def test_thresholds_rise_and_one_kind_of_label_finds_nothing():
    rows = texts(200, 3)
    model = toxicity.train([r[1] for r in rows], [2 * r[3] if r[2] else r[3] for r in rows])
    assert list(model.thresholds) == sorted(model.thresholds)
    clean = toxicity.train(["a b", None], [0, 0])
    assert clean.above(clean.features("a b")[None])[0, 0] < 1e-6


def test_counting_on_executors_learns_what_counting_in_memory_does(spark):
    rows = texts(300, 7) + [(900, None, 1, 0), (901, "", 0, 1), (902, "zorgle " * 50_000, 1, 1)]
    rows += [(1000 + i, text, quality, toxic) for i, text, quality, toxic in rows[:40]]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(5)
    found = toxicity.fit(table.drop("quality", "toxic"), table.drop("text"))
    plain = toxicity.train([r[1] for r in rows], [(1 if r[2] else 2) * r[3] for r in rows])
    assert found.stems == plain.stems != []
    assert np.allclose(found.weights, plain.weights) and np.allclose(found.thresholds, plain.thresholds)


def test_repeated_ids_teach_the_same_however_rows_are_stored(spark):
    rows = texts(200, 9)
    rows += [(i, "other words " + text[::-1], quality, toxic) for i, text, quality, toxic in rows[:60]]
    schema = "doc_id long, text string, quality int, toxic int"
    models = [toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic"))
              for table in (spark.createDataFrame(rows, schema), spark.createDataFrame(rows[::-1], schema).repartition(3))]
    assert models[0].stems == models[1].stems and np.allclose(models[0].weights, models[1].weights)


def test_empty_tables_teach_nothing(spark):
    table = spark.createDataFrame([], "doc_id long, text string, quality int, toxic int")
    assert toxicity.fit(table.select("doc_id", "text"), table.drop("text")).stems == []


def test_expected_severity_follows_plain_gradients():
    """The shared-weight gradient equals small steps on the plain log-likelihood."""
    rng = np.random.default_rng(3)
    x, grade = rng.random((40, 3)), rng.integers(0, 3, 40)
    model = toxicity._weighted(toxicity.SeverityModel(["a"] * 3, np.zeros(0), np.zeros(0)), x, grade, shrink=0.0)

    def loss(weights, thresholds):
        p = toxicity.SeverityModel([], weights, thresholds).above(x)
        above = grade[:, None] > np.arange(2)
        return -np.where(above, np.log(p), np.log(1 - p)).sum(axis=1).mean()

    best = loss(model.weights, model.thresholds)
    for i in range(3):
        for step in (-0.05, 0.05):
            moved = model.weights + step * (np.arange(3) == i)
            if (moved >= 0).all():
                assert loss(moved, model.thresholds) >= best - 1e-6
    for step in (-0.05, 0.05):
        assert loss(model.weights, model.thresholds + step) >= best - 1e-6
