"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from vendora.llm import near_duplicates as nd
from vendora.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Least position reachable from each fingerprint over all close pairs."""
    x = np.array(prints, dtype=np.uint64)
    root = list(range(len(x)))
    near = np.argwhere(np.bitwise_count(x[:, None] ^ x[None, :]) <= max_bits)
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "Two Words", "A b C d", "É é Ü\x85x y\x0bz w", "a a a a a a", "x " * 5000])
def test_fingerprint_follows_its_definition(text):
    assert nd.fingerprint_of(text, 3) % (1 << 64) == plain_fingerprint(text)


def random_prints(count, seed):
    """Made-up fingerprints: dense balls of close values among spread ones."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    out = set()
    while len(out) < count:
        x = rng.choice(centres) if rng.random() < 0.7 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randrange(7)):
            x ^= 1 << bit
        out.add(x)
    return sorted(out)


@pytest.mark.parametrize("max_bits,crowd", [(1, 1 << 14), (2, 1 << 14), (3, 1 << 14), (4, 1 << 14), (3, 3)])
def test_groups_equal_those_of_all_pairs(spark, max_bits, crowd):
    prints = random_prints(700, seed=max_bits)
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fp long"),
                                     "doc_id", max_bits, crowd)
    got = {r["fp"]: r["component_id"] for r in found.collect()}
    assert [got[fp] for _, fp in rows] == plain_groups(prints, max_bits)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"), (9, text + " tail", None),
            (7, "something else entirely here", "d"), (None, None, None), (11, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["fp"]) for r in kept.collect()) == [(3, "b"), (7, "d"), (11, "e")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.drop_near_duplicates(docs).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1400)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain + hub, "a long, b long"))
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(1000, 1400)}}
