"""Phrase mining against counts of every phrase taken directly."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vendora.llm import collocations as co


def plain_collocations(rows, longest=3, min_count=10, top=2000):
    """The report by definition, from counts of all phrases."""
    counts, out = {}, []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        ranked, total = [], sum(n for p, n in found.items() if len(p) == 1)
        frequent = {p: n for p, n in found.items() if n >= min_count and len(p) > 1}
        for p, a in frequent.items():
            if any(100 * n >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, n in frequent.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


def made_up_rows(seed, count=400):
    """Texts of a small invented vocabulary with fixed phrases, in several languages."""
    rng = random.Random(seed)
    phrases = ["New York", "in spite of", "ad hoc", "ÉTÉ été", "a a a", "x\x1cy z", "漢 字"]
    rows = [("en", None), (None, ""), (None, " . , \n"), ("en", "a " * 3000), ("xx", "once only here")]
    for _ in range(count):
        words = [rng.choice(phrases) if rng.random() < .3 else f"w{int(rng.expovariate(.15))}"
                 for _ in range(rng.randrange(25))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "?!"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("seed,longest,shards,cells", [(1, 3, 4, 1 << 22), (2, 3, 3, 32), (3, 4, 2, 1 << 15), (4, 2, 1, 64)])
def test_report_equals_direct_counts(spark, seed, longest, shards, cells):
    """Also with tables so small that many phrases share a cell, and so start early."""
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    found = co.collocations(docs.repartition(5), longest=longest, shards=shards, cells=cells)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest)


def test_top_phrases_break_ties_by_count_then_bytes(spark):
    rows = [("en", "b b2. a a2. é é2. z z2. z z2")] * 10
    found = co.collocations(spark.createDataFrame(rows, "lang string, text string"), top=3)
    assert [r["phrase"] for r in found.orderBy("rank").collect()] == ["z z2", "a a2", "b b2"]


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
