"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept and returns the columns
of ``documents``; the last returns where every piece of text is packed.  The
rows between stages are written as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import decontamination, language, near_duplicates, packing, secrets
from vendora.llm.corpus import corpus_table, staged


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (no letter, or NULL); fill in languages that are missing."""
    found = docs.select(F.struct("*").alias("doc"),
                        language.identify(F.col("text"), language.fit(docs)).alias("found"))
    columns = [F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return found.where(~F.col("found.lang").eqNullSafe(language.UNDETERMINED)).select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 3-word shingles, 3 differing bits."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in the text; every document stays."""
    clean = docs.withColumn("text", secrets.without_secrets(F.col("text"), secrets.corpus_words(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all text in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret removal", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
