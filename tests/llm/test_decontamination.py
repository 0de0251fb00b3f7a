"""Benchmark hits against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from vendora.llm import decontamination as dc


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        target = words_of(passage)
        width = min(13, len(target))
        windows = {tuple(target[i:i + width]) for i in range(len(target) - width + 1)} if width else ()
        for at in range(len(words) - width + 1):
            if width and tuple(words[at:at + width]) in windows:
                hit |= set(range(at, at + width))
                found.add(item)
    return len(words), len(hit), found


def corpus(seed=4):
    """Made-up documents that quote made-up test items whole, in part and changed."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(["un", "Deux", "trois", "QUATRE", "ça", "6"]) + str(rng.randrange(50))
                             for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([40, 13, 14, 5, 1, 60])] + [(6, None), (7, "..."), (8, "")]
    items += [(9, items[0][1]), (10, items[0][1])]
    texts = [None, "", "...", items[0][1], items[0][1].upper(), items[3][1]]
    for _ in range(60):
        quote = rng.choice(items[:6])[1].split()
        cut = quote[rng.randrange(3):len(quote) - rng.randrange(3)]
        texts.append(f"{say(rng.randrange(80))}, {'; '.join(cut)} -- {say(rng.randrange(300))}")
    return texts + texts[6:9], items


@pytest.mark.parametrize("most", [dc.BROADCAST_WINDOWS, 0])
def test_hits_equal_a_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(dc, "BROADCAST_WINDOWS", most)
    texts, items = corpus()
    docs = spark.createDataFrame([(i % 40, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = dc.benchmark_hits(docs, tests).select(
        "id", "n_words", dc.hit_words(dc.F.col("spans")).alias("hit"), "items").collect()
    got = sorted((r["id"], r["n_words"], r["hit"], sorted(r["items"])) for r in rows)
    want = []
    for i, t in enumerate(texts):
        n, hit, found = plain_hits(t, items)
        want.append((i % 40, n, hit, sorted(found)))
    assert got == sorted(want)


def test_shuffled_windows_leave_the_text_behind(spark, monkeypatch):
    monkeypatch.setattr(dc, "BROADCAST_WINDOWS", 0)
    long = " ".join(f"w{i}" for i in range(4000))
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(50, 70)))], "item_id long, text string")
    hits = dc.benchmark_hits(docs, tests)
    node = hits._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    moved = node.children().head().output().mkString(" ")
    assert "own#" in moved and "words#" not in moved.replace("n_words#", "")
    assert hits.first()["n_words"] == 4000


def test_contaminated_documents_go_and_all_others_stay(spark):
    texts, items = corpus(9)
    docs = spark.createDataFrame([(None if i == 8 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = dc.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    clean = []
    for i, t in enumerate(texts):
        n, hit, _ = plain_hits(t, items)
        if not (hit and 20 * hit >= n):
            clean.append((str(None if i == 8 else i), str(t)))
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept.collect()) == sorted(clean)


def test_spans_can_be_cut_out(spark):
    row = spark.createDataFrame([("One, two THREE; four five.",)], "text string")
    spans = dc.F.expr("array(named_struct('start', 2, 'end', 4))")
    assert row.select(dc.without_spans(dc.F.col("text"), spans)).first()[0] == "One; four five."


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert dc.drop_contaminated(docs, tests).count() == 1
