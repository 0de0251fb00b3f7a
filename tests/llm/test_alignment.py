"""Token alignment against a comparison of all token ranges of each text."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vendora.llm import alignment
from vendora.llm.packing import byte_letters, tokenizer_path

ODD = [None, "", " ", "  two  spaces ", "a▁b", "x\n\n y\tz", "é ü – 漢字 🙂", "<|endoftext|> and <s>", "<0x41> A",
       "word " * 700, "\x00\x07", "Don't stop"]


@pytest.fixture(scope="module")
def cut():
    """Id and byte range of every token, for both vocabularies; None if a text doesn't come back."""
    whole = Tokenizer.from_file(tokenizer_path(None))
    whole.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(None, alignment.PIECES))
    letters = byte_letters()

    def ranges(tokens, text):
        at, out = 0, []
        for number, data in tokens:
            out.append((number, at, at + len(data)))
            at += len(data)
        return out if b"".join(d for _, d in tokens) == (" " + text).encode() else None

    def both(text):
        found = whole.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i in model.encode(text) for p in [model.id_to_piece(i)]]
        return ranges(a, text), ranges(b, text)

    return both


def plain_alignment(texts, cut):
    """Everything by definition: all pairs of ranges, groups cut at common ends."""
    links, rows = [], []
    for text in texts:
        a, b = cut(text) if text else (None, None)
        if a is None or b is None:
            links.append([])
            rows.append([0, 0, 0, ""])
            continue
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end)
                                   for side in (a, b)))
            start = end
        rows.append([len(a), len(b), len(ends), hashlib.sha256(";".join(groups).encode()).hexdigest()])
    held = Counter(pair for found in links for pair in set(found))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    return [(*row[:3], len(found), sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found), row[3])
            for row, found in zip(rows, links)]


def aligned(spark, rows, parts=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, a int").repartition(parts)
    return alignment.aligned_documents(docs).collect()


def test_alignment_equals_the_definition(spark, cut):
    texts = ODD + [f"common words stay common {i % 7} again and again" for i in range(60)] + ["Don't stop"]
    found = {r["doc_id"]: tuple(r)[1:] for r in aligned(spark, [(i, t, "x", 1) for i, t in enumerate(texts)])}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts, cut)


def test_repeated_and_missing_ids_stay_separate(spark):
    rows = aligned(spark, [(1, "same text", None, None)] * 3 + [(None, "same text", None, None)])
    assert len(rows) == 4 and len({tuple(r)[1:] for r in rows}) == 1


def test_empty_table(spark):
    assert aligned(spark, []) == []


def test_bitmaps_give_back_every_link():
    """Common pairs become bit maps, rare ones lists; repeated links survive in the planes."""
    rng = np.random.default_rng(5)
    pairs = np.r_[np.repeat(7, 6000), rng.integers(0, 50, 4000), np.repeat(99, 1000)]
    slots = np.r_[rng.integers(0, alignment.BLOCK_DOCS, 10000), np.repeat(17, 1000)]
    back = Counter()
    for found, plane, offsets, data in alignment.pair_bitmaps((pairs << 13) + slots):
        for pair, start, end in zip(found.tolist(), offsets, offsets[1:]):
            raw = data[start:end]
            held = (np.flatnonzero(np.unpackbits(raw, bitorder="little")) if len(raw) == alignment.BITMAP_BYTES
                    else raw.view("<u2"))
            for slot in held.tolist():
                back[pair, slot] += 1 << max(plane - 1, 0)
    assert back == Counter(zip(pairs.tolist(), slots.tolist()))
