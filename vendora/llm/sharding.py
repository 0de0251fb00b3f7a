"""Reproducible shuffle of a corpus into shards by a Feistel permutation.

Rows are numbered in the order of their id, size and checksum.  A keyed Feistel
network permutes the numbers: it is a bijection on a power-of-four range, and
walking its cycle until the value falls below the row count makes it one on the
row numbers themselves.  A row's place ``p`` gives its shard (``p % shards``)
and slot (``p // shards``) without any further exchange, and the inverse finds
the row in a given slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import sequence_numbers
from .corpus import corpus_table

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Well-spread 64-bit hash of ``x`` under a round key."""
    x = x + np.uint64(key & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Image of each number below ``size`` under the seed's permutation (or its inverse)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = [(seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 for r in range(ROUNDS)]

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mix(right, key) & mask)
        return (left << shift) | right

    out = network(np.asarray(numbers).astype(np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(size))):
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def shuffled_place(number: Column, size: int, seed: int = 1) -> Column:
    """Place of each row number (from 0, below ``size``) in the shuffled corpus."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), size, seed))

    return place(number)


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most.

    ``order`` fixes the numbering, so equal tables give equal shards however
    they are stored.  Rows equal in all of ``order`` are interchangeable.
    """
    numbered = sequence_numbers(rows, order, out="_number")
    size = numbered.count()
    place = F.col("_place")
    return (numbered.withColumn("_place", shuffled_place(F.col("_number") - 1, size, seed))
            .withColumns({"shard": (place % shards).cast("int"),
                          "slot": F.floor(place / shards).cast("long")})
            .drop("_number", "_place"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard (0 to 7) and its slot there, with size and checksum.

    A NULL text has no bytes.  Row counts of shards are at most one apart; the
    number of shards takes part in the layout, so there is no grown shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(rows, ["doc_id", "size", "text_crc32"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
