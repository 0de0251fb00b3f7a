"""Phrases whose words belong together, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, round after round.
Counting starts with single words.  As soon as both parts of a longer phrase (all
but its last word, all but its first) have been seen often enough, the phrase is
counted too, from the next shard on, while shorter ones are still running.  Each
phrase is counted for exactly one full cycle of shards, so its count is exact
wherever it started.

Tasks learn what to count from a table of fixed size: for each cell, the scan at
which a phrase hashed there reached the threshold.  When two phrases share a cell,
a longer phrase starts earlier or needlessly; its count is exact all the same.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .corpus import corpus_table, staged

SHARDS = 2
MIN_COUNT = 10
LONGEST = 3
#: Cells of the table for each phrase length; the tables travel to every task.
CELLS = 1 << 24
#: Words that a task holds before it passes on their counts.
_HELD_WORDS = 1 << 20
#: Different words that a task remembers between two such hand-overs.
_KNOWN_WORDS = 1 << 21
_NEVER = 255
_KEY_BYTES = 8  # of each word in a phrase's key
_STOPS = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_BREAK = b"."  # can't be a word, so it marks where a piece ends
_COUNTS = pa.schema([("phrase", pa.binary()), ("lang", pa.string()), ("word", pa.string()),
                     ("start", pa.int32()), ("n", pa.int64())])


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and a mark wherever a piece ends."""
    if not text:
        return []
    return _STOPS.sub(b" . ", text.encode("utf-8", "surrogatepass")).lower().split()


def _extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with a further word."""
    mixed = (phrases * np.uint64(0x9E3779B97F4A7C15) + words) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


class _Numbers(dict):
    """Numbers the words of one language as they appear."""

    def __init__(self, lang: str, known: list[tuple[str, bytes]], keys: list[int]):
        super().__init__({_BREAK: -1})
        self._lang, self._known, self._keys = lang, known, keys
        self._seed = xxhash.xxh64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self._known)
        self._known.append((self._lang, word))
        self._keys.append(xxhash.xxh64_intdigest(word, self._seed))
        return number


class WordBuffer:
    """Words of several texts, and the phrases in them that one scan has to count.

    ``reached[n]`` holds, for phrases of ``n`` words, the scan at which each cell
    reached the threshold.
    """

    def __init__(self, scan: int, shards: int, longest: int, reached: dict[int, np.ndarray]):
        self._scan, self._shards, self._longest, self._reached = scan, shards, longest, reached
        self._forget()
        self._texts: list[np.ndarray] = []
        self.held = 0

    def _forget(self) -> None:
        self._numbers: dict[str, _Numbers] = {}
        self._known: list[tuple[str, bytes]] = []
        self._keys: list[int] = []

    def add(self, lang: str, words: list[bytes]) -> None:
        if lang not in self._numbers:
            self._numbers[lang] = _Numbers(lang, self._known, self._keys)
        self._texts.append(np.array([*map(self._numbers[lang].__getitem__, words), -1], dtype=np.int64))
        self.held += len(words)

    def _ready(self, length: int, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scan at which phrases reached the threshold: not before their own count starts."""
        table = self._reached[length]
        return np.maximum(table[hashes & np.uint64(len(table) - 1)].astype(np.int16), starts)

    def counts(self) -> Iterator[pa.RecordBatch]:
        """Hand over what is held: rows to add up by phrase, from words to the longest phrases."""
        text = np.concatenate([*self._texts, np.full(1, -1)])
        keys = np.array([*self._keys, 0], dtype=np.uint64)
        if self._scan <= self._shards:
            times = np.bincount(text[text >= 0], minlength=len(self._known))
            seen = np.flatnonzero(times)
            yield self._batch(keys[seen, None], 1, times[seen],
                              pa.array([self._known[i][0] for i in seen], pa.string()),
                              pa.array([self._known[i][1].decode("utf-8", "replace") for i in seen], pa.string()))
        ready = self._ready(1, keys, np.ones(len(keys), dtype=np.int16))
        ready[-1] = _NEVER  # the end of a piece
        word, ready = keys[text], ready[text]
        phrase = word
        for length in range(2, self._longest + 1):
            starts = np.maximum(ready[:-1], ready[1:]) + 1
            phrase = _extended(phrase[:-1], word[length - 1:])
            due = np.flatnonzero((starts <= self._scan) & (starts > self._scan - self._shards))
            _, first, times = np.unique(phrase[due], return_index=True, return_counts=True)
            due = due[first]
            yield self._batch(np.stack([word[due + i] for i in range(length)], axis=1), starts[due], times)
            if length < self._longest:
                ready = self._ready(length, phrase, starts)
        self._texts, self.held = [], 0
        if len(self._known) > _KNOWN_WORDS:
            self._forget()

    @staticmethod
    def _batch(keys: np.ndarray, starts, times: np.ndarray, lang=None, word=None) -> pa.RecordBatch:
        ends = np.arange(len(keys) + 1, dtype="<i4") * (keys.shape[1] * _KEY_BYTES)
        phrase = pa.Array.from_buffers(pa.binary(), len(keys), [
            None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys, dtype="<u8"))])
        none = pa.nulls(len(keys), pa.string())
        return pa.RecordBatch.from_arrays(
            [phrase, none if lang is None else lang, none if word is None else word,
             pa.array(np.broadcast_to(starts, len(keys)).astype("i4")), pa.array(times)], schema=_COUNTS)


def _scan_counts(shard: DataFrame, scan: int, shards: int, longest: int, reached) -> DataFrame:
    """Rows that one scan adds; ``reached`` is a broadcast variable."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: np.frombuffer(zlib.decompress(table), dtype=np.uint8) for n, table in reached.value.items()}
        buffer = WordBuffer(scan, shards, longest, tables)
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                buffer.add(lang.as_py(), words_of(text.as_py()))
                if buffer.held >= _HELD_WORDS:
                    yield from buffer.counts()
        yield from buffer.counts()

    return shard.select("lang", "text").mapInArrow(
        count, "phrase binary, lang string, word string, start int, n long")


def _newly_reached(counts: DataFrame, min_count: int, longest: int, cells: int) -> dict[int, np.ndarray]:
    """Cells of phrases at or above the threshold, as one bit each: a fixed number of bytes."""

    @F.pandas_udf("long")
    def cell(phrases: pd.Series, lengths: pd.Series) -> pd.Series:
        out = pd.Series(0, index=phrases.index, dtype="int64")
        for length in lengths.unique():
            rows = lengths == length
            words = np.frombuffer(b"".join(phrases[rows]), dtype="<u8").reshape(-1, length)
            hashes = reduce(_extended, words.T)
            out[rows] = (hashes & np.uint64(cells - 1)).astype("i8") + 1  # bits count from 1
        return out

    bits = (counts.where((F.col("n") >= min_count) & (_length() < longest))
            .select(_length().alias("length"), cell("phrase", _length()).alias("cell"))
            .groupBy("length", F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect())
    found = {n: np.zeros(cells + (1 << 15), dtype=bool) for n in range(1, longest)}
    for row in bits:
        start = (row["bucket"] - 1) << 15
        held = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
        found[row["length"]][start:start + len(held)] = held
    return {n: held[:cells] for n, held in found.items()}


def _length():
    """Words of the phrase that a key stands for."""
    return (F.octet_length("phrase") / _KEY_BYTES).cast("int")


def _named(counts: DataFrame) -> DataFrame:
    """``(lang, length, phrase, n)`` with the words that the keys stand for."""
    words = counts.where(_length() == 1).select(F.col("phrase").alias("key"), "lang", "word")
    keys = F.transform(F.sequence(F.lit(1), _length()),
                       lambda i: F.substring(F.col("phrase"), (i - 1) * _KEY_BYTES + 1, F.lit(_KEY_BYTES)))
    spelled = F.array_sort(F.collect_list(F.struct("at", "word")))
    return (counts.select("phrase", "n", F.posexplode(keys).alias("at", "key")).join(words, "key")
            .groupBy("phrase", "n", "lang").agg(spelled.alias("words"))
            .select("lang", F.size("words").alias("length"),
                    F.array_join("words.word", " ").alias("phrase"), "n"))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  longest: int = LONGEST, min_count: int = MIN_COUNT, shards: int = SHARDS,
                  cells: int = CELLS) -> tuple[DataFrame, DataFrame]:
    """``(lang, length, phrase, n)`` of all phrases of up to ``longest`` words that occur
    ``min_count`` times or more, and ``(lang, n)`` with the number of words in each language.

    A NULL language is ``und``; a NULL text is empty.
    """
    spark = docs.sparkSession
    dealt = staged(docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
                               (F.monotonically_increasing_id() % shards).alias("shard")), "phrase-shards",
                   folders="shard")
    reached = {n: np.full(cells, _NEVER, dtype=np.uint8) for n in range(1, longest)}
    running, done, scan, last = None, [], 0, 0
    while scan < last + shards:
        scan += 1
        # Executors keep what is broadcast to Python on disk, so the mostly empty tables go compressed.
        sent = spark.sparkContext.broadcast({n: zlib.compress(table.tobytes(), 1) for n, table in reached.items()})
        found = _scan_counts(dealt.where(F.col("shard") == (scan - 1) % shards), scan, shards, longest, sent)
        if running is not None:
            found = running.unionByName(found)
        full_cycle = F.col("start") <= scan - shards + 1
        counts = staged(found.groupBy("phrase", "lang", "word", "start").agg(F.sum("n").alias("n"))
                        .where(~full_cycle | (F.col("n") >= min_count) | F.col("word").isNotNull()),
                        "phrase-counts")
        sent.unpersist()
        for length, held in _newly_reached(counts, min_count, longest, cells).items():
            new = held & (reached[length] == _NEVER)
            if new.any():
                reached[length] = np.where(new, np.uint8(scan), reached[length])
                last = scan
        done.append(counts.where(full_cycle))
        running = counts.where(~full_cycle)
    counts = reduce(DataFrame.unionByName, done)
    corpus = counts.where(F.col("word").isNotNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    return _named(counts.where(F.col("n") >= min_count)), corpus


def _lowest_cut(frequent: DataFrame) -> DataFrame:
    """Score each phrase by the cut into two parts that speaks least for it."""
    words = F.split("phrase", " ")
    cuts = (frequent.where("length > 1")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "length", "phrase", F.col("n").alias("a"), "k",
                    F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("right")))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000000 * ({whole('a')} * {whole('a')})) div ({whole('l')} * {whole('r')})")
    return (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "length", "phrase", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "length", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _covered(frequent: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase."""
    words, longer = F.split("phrase", " "), F.col("length")
    inner = (frequent.where("length > 2")
             .withColumn("size", F.explode(F.sequence(F.lit(2), longer - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), longer - F.col("size") + 1)))
             .select("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase"),
                     F.col("n").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return inner.join(frequent, ["lang", "phrase"]).where(
        100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                 min_count: int = MIN_COUNT, top: int = 2000, covered_percent: int = 50,
                 shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """The best ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language; ``score`` is ``1000000 * a * a / (l * r)``, rounded down.  A
    phrase is left out if a longer one accounts for ``covered_percent`` of it.  Ties in
    the score go to the more frequent phrase, then to the first in byte order.
    """
    counts, corpus = phrase_counts(docs, text_col, lang_col, longest, min_count, shards, cells)
    frequent = staged(counts, "frequent-phrases")
    kept = _lowest_cut(frequent).join(_covered(frequent, covered_percent), ["lang", "phrase"], "left_anti")
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(corpus, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                         "a", "l", "r", "n", "score"))


def mine_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(corpus_table(spark, sf_dir, "documents"))
