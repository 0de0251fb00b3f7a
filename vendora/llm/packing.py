"""Packing tokenised documents into fixed-length training sequences.

The plan is made on the histogram of piece lengths, not on the documents: best
fit decreasing places whole groups of equal pieces into whole groups of equal
sequences, so planning takes the same time for a thousand documents or a
trillion.  Each document piece then takes the slot that the plan has for its
rank among the pieces of its length.

Ranks need no sort and no large group.  Tasks number the pieces of each length
as they write them, and one running sum over the tasks' counts makes the
numbers global.

The plan is small enough to ship to every task at any corpus size: placing a
length leaves less than half of a group's room, so a group is touched at most
``log2(capacity)`` times and the plan has a few tens of thousands of rows.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from .corpus import corpus_table, staged

CAPACITY = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
_PIECES = ("id {id}, piece int, start long, length long, ids_crc32 long, task int, rank long")
#: How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + n): b for n, b in enumerate(rest)}}


class Encoder:
    """Token ids of a text, as the ``tokenizers`` library gives them for a vocabulary file.

    For a plain byte-level vocabulary, whose ids rise in the order of its merges,
    ``tiktoken`` gives the same ids several times faster and is used instead.  Its
    pattern search gives up on hundreds of thousands of blanks in a row; such a
    text goes to ``tokenizers``.  Without ``special``, the names of special tokens
    are plain text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
        plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel"
                 and not before.get("add_prefix_space") and before.get("use_regex", True)
                 and not spec["normalizer"]
                 and all(model["vocab"].get(a + b) == 256 + n for n, (a, b) in enumerate(merged)))
        self._path, self._special, self._fast = path, special, None
        if plain:
            letters = byte_letters()
            names = {t["content"]: t["id"] for t in spec["added_tokens"]}
            ranks = {bytes(letters[c] for c in token): n for token, n in model["vocab"].items()
                     if token not in names}
            coder = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
                                      special_tokens=names if special else {})
            self._fast = lambda text: coder.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _whole(self) -> Tokenizer:
        whole = Tokenizer.from_file(self._path)
        whole.encode_special_tokens = not self._special
        return whole

    def __call__(self, text: str) -> np.ndarray:
        if self._fast:
            try:
                return np.asarray(self._fast(text), dtype="<u4")
            except ValueError:  # the pattern search ran out of room
                pass
        return np.asarray(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4")


def tokenizer_path(path: str | None, name: str = TOKENIZER) -> str:
    """The given file, else the named vocabulary in this process's ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, ranked by length within their task.

    Every document ends with one end token; NULL is an empty text.  A longer
    document is cut so that only its first piece may be short.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = Encoder(tokenizer_path(tokenizer)), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.append(encode(text or ""), np.uint32(END_ID))
                total = len(ids)
                stop = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    length = stop - start
                    rows.append((key, piece, start, length, zlib.crc32(ids[start:stop]),
                                 task, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32",
                                              "task", "rank"]).astype({"id": batch["id"].dtype})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, _PIECES.format(id=kind))


def plan_best_fit(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best fit decreasing over a histogram; rows of (length, rank, sequence, each, offset).

    Pieces of ``length`` from ``rank`` on fill the sequences from ``sequence``
    on, ``each`` to a sequence, from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: groups (first sequence, how many)
    free: list[int] = []
    plan, opened = [], 0

    def leave(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first = capacity, opened
                n = -(-rest // (capacity // length))
                opened += n
            each = left // length
            full, over = divmod(min(rest, n * each), each)
            plan.append((length, rank, first, each, capacity - left))
            leave(left - each * length, first, full)
            if over:
                leave(left - over * length, first + full, 1)
            leave(left, first + full + bool(over), n - full - bool(over))
            rank += full * each + over
            rest -= full * each + over
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged ``token_pieces``."""
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    before = tasks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per length: at most ``capacity`` rows reach the planner.
    histogram = pieces.groupBy("length").count().collect()
    plan = plan_best_fit({r["length"]: r["count"] for r in histogram}, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    order = np.argsort(keys)
    plan, keys = plan[order], keys[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(), rank.to_numpy()
        row = plan[np.searchsorted(keys, (size << 48) + nth, side="right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3],
                             "offset": row[:, 4] + nth % row[:, 3] * size})

    return (pieces.join(before, ["length", "task"])
            .withColumn("at", place("length", F.col("rank") + F.col("before")))
            .select("*", "at.*").drop("at", "before", "rank", "task"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, in sequences of 2048 tokens."""
    placed = pack(staged(token_pieces(docs, tokenizer=tokenizer), "token-pieces"))
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32",
                         "sequence_id", "offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 2048 tokens as best fit finds."""
    return packed_documents(corpus_table(spark, sf_dir, "documents"))
