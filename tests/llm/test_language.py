"""The byte network learns languages, judges whole texts and takes odd rows."""

from __future__ import annotations

import random

from vendora.llm import language


def made_up(lang, words, rng):
    """Made-up text: each language has its own syllables."""
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "er", "ung", "ein"], "cc": ["ño", "ción", "es", "qu"]}
    return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(made_up(lang, rng.randrange(5, 120), rng), lang) for lang in ("aa", "bb", "cc") for _ in range(60)]
    rng.shuffle(rows)
    odd = [(None, "aa"), ("", "aa"), ("12 .. ½ ²", "bb"), ("text", None)]
    network = language.fit(spark.createDataFrame(rows[:120] + odd, "text string, lang string"))
    test = rows[120:] + [(made_up("cc", 20000, rng), "cc")] + odd
    found = spark.createDataFrame(test, "text string, lang string").select(
        "lang", "text", language.identify(language.F.col("text"), network).alias("f")).collect()
    right = [r["f"]["lang"] == r["lang"] for r in found[:61]]
    assert sum(right) >= 58 and right[-1]
    assert [r["f"]["lang"] for r in found[61:64]] == ["und"] * 3
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_without_labels_the_language_is_unknown(spark):
    docs = spark.createDataFrame([("some text", None), ("42", None)], "text string, lang string")
    found = docs.select("text", language.identify(docs.text, language.fit(docs)).alias("f")).collect()
    assert {r["text"]: r["f"]["lang"] for r in found} == {"some text": None, "42": "und"}
