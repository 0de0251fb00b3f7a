"""All stages on a few made-up documents, and on an empty table."""

from __future__ import annotations

import corpus_pipeline


def folder(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    quiz = " ".join(f"quiz{i}" for i in range(20))
    spark.createDataFrame([(1, quiz)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    secret = words("safe", 40) + " token = 0123456789abcdef"  # made up
    texts = [words("one", 50), words("one", 50), words("quiz", 20), secret, None, "42", words("long", 3000)]
    path = folder(spark, tmp_path, [(i, t, "en", "s", 0) for i, t in enumerate(texts)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 6], [0, 2, 3, 6], [0, 3, 6], [0, 3, 6]]
    row = docs.where("doc_id = 3").first()
    assert row["text"].endswith("token = [secret]") and row["n_chars"] == len(row["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, path).collect()} == {0, 3, 6}


def test_unlabelled_documents_stay(spark):
    """Without a language to learn, only texts without letters go; an input may have any other columns."""
    rows = [(1, "some words", None, "a"), (2, "42", None, "b"), (3, None, "en", "c"), (4, "more", "und", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [rows[0], rows[3]]


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
