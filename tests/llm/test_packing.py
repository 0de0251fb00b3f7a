"""Packing: whole documents come back, sequences are full and gapless."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vendora.llm import packing

TEXTS = [None, "", " ", "Don't stop", "two  spaces\n\n and\ttabs \n", "é ü ñ – 漢字 🙂", "a\x1c b\x85c\xa0d",
         "<|endoftext|> inside", "word " * 3000, "x" * 5000, " " * 1_000_000, "Don't stop"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.tokenizer_path(None))


def test_encoder_equals_the_tokenizer(tokenizer):
    encode, rng = packing.Encoder(packing.tokenizer_path(None)), random.Random(3)
    alphabet = "ab'sé .,!\n\t 12  漢\x1f"
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text).tolist() == ids, repr(text)


def test_endless_blanks_are_encoded(tokenizer):
    text = "before" + " " * 1_500_000 + "after"
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.Encoder(packing.tokenizer_path(None))(text).tolist() == ids


def test_special_names_can_be_plain_text():
    encode = packing.Encoder(packing.tokenizer_path(None), special=False)
    assert 50256 not in encode("<|endoftext|> inside").tolist()


def test_every_document_is_packed_whole(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length string").repartition(3)
    rows = packing.packed_documents(docs).collect()
    pieces, room = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        room[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, at) and (n == 0 or length == 2048)
            assert crc == zlib.crc32(ids[start:start + length].tobytes())
            at += length
        assert at == len(ids)
    for spans in room.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048


def plain_best_fit(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(free) if left >= length]
        at = min(fits, key=free.__getitem__) if fits else len(free)
        if not fits:
            free.append(capacity)
        free[at] -= length
    return sorted(free)


@pytest.mark.parametrize("seed", range(8))
def test_plan_over_counts_equals_best_fit_over_pieces(seed):
    rng, capacity = random.Random(seed), 60
    lengths = [min(capacity, 1 + int(rng.expovariate(1 / 14))) for _ in range(rng.randrange(400))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = defaultdict(int)
    plan = packing.plan_best_fit(counts, capacity).tolist()
    for i, (length, rank, first, each, offset) in enumerate(plan):
        stop = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for n in range(stop - rank):
            assert used[first + n // each] == offset + n % each * length
            used[first + n // each] += length
    assert sorted(capacity - n for n in used.values()) == plain_best_fit(lengths, capacity)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(docs).count() == 0
