"""SimHash near-duplicates: fingerprints, candidate search by pigeonring chains, groups.

A text's fingerprint holds 64 majority votes of the hashes of its word
shingles.  Two texts are linked when their fingerprints differ in few bits.

Candidates come from the pigeonring principle.  Cut the 64 bits into a ring of
16 segments.  If two fingerprints differ in at most ``t`` bits, then for some
segment the chain that starts there stays within its proportional budget at
every length: the first ``k`` segments hold at most ``k * t / 16`` differing
bits.  For ``t = 3`` the first 5 segments of that chain are equal and the next
5 hold at most one difference, so one half of those is equal too.  Equal bits
make join keys (30 bits for ``t = 3``); the rest of the chain prunes pairs
before the full bit count.

Copies share one fingerprint and are searched once.  A bucket of fingerprints
yields at most one link per member (a spanning forest), never all its pairs.
Buckets beyond ``CROWD`` members are linked through shared bit flips instead
(``_crowded_links``), which costs the same for each member at any bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import corpus_table, staged

SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
#: Members up to which comparing within a bucket costs less than flipping bits.
CROWD = 1 << 14
HASH_SEED = 42
_SLICE = 1 << 16
_FULL = (1 << 64) - 1


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; no words (or NULL) give zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total, votes = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    while block := [digest(s, HASH_SEED) for s in islice(shingles, _SLICE)]:
        octets = np.array(block, dtype=">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of signed 64-bit SimHash fingerprints of a text column."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in batch], dtype="int64")

    return prints(text)


def _budget(length: int, max_bits: int) -> int:
    return length * max_bits // SEGMENTS


def _longest(max_bits: int, differences: int) -> int:
    """Longest chain whose budget stays at ``differences``."""
    return max([n for n in range(SEGMENTS + 1) if _budget(n, max_bits) <= differences])


def _rotated(x: Column, bits: int) -> Column:
    if bits == 0:
        return x
    return F.shiftleft(x, bits).bitwiseOR(F.shiftrightunsigned(x, 64 - bits))


def _as_long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _chain_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(start, bits, fp)``: the bits of each chain start that candidates must share.

    ``fp`` is turned so that the chain starts at its top bit.
    """
    exact = _longest(max_bits, 0) * SEGMENT_BITS
    near = _longest(max_bits, 1) * SEGMENT_BITS - exact
    top = _FULL ^ (_FULL >> exact)
    halves = [(exact, near // 2), (exact + near // 2, near - near // 2)]
    keys = []
    for start in range(SEGMENTS):
        turned = _rotated(F.col("fp"), start * SEGMENT_BITS)
        for half, (offset, width) in enumerate(halves):
            mask = top | ((_FULL >> offset) ^ (_FULL >> (offset + width)))
            keys.append(F.struct(F.lit(start * 2 + half).cast("byte").alias("start"),
                                 turned.bitwiseAND(_as_long(mask)).alias("bits"),
                                 turned.alias("fp")))
    return prints.select(F.explode(F.array(*keys)).alias("k")).select("k.*")


def settle(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of the linked positions ``a[i]`` and ``b[i]``; roots are least positions."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = up


def _within_budget(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs whose chain keeps every proportional budget and that differ in few enough bits."""
    diff = x ^ y
    keep = np.ones(len(diff), dtype=bool)
    for differences in range(1, max_bits):
        length = _longest(max_bits, differences) * SEGMENT_BITS
        if length < 64:
            keep &= np.bitwise_count(diff >> np.uint64(64 - length)) <= differences
    return keep & (np.bitwise_count(diff) <= max_bits)


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Least linked position of each row; rows with the same key lie side by side."""
    roots, rows, step = np.arange(len(keys)), np.arange(len(keys)), 1
    while True:
        rows = rows[rows < len(keys) - step]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            return roots
        near = rows[_within_budget(prints[rows], prints[rows + step], max_bits)]
        settle(roots, near, near + step)
        step += 1


def _unturned(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
    bits = ((starts.astype(np.uint64) >> np.uint64(1)) * np.uint64(SEGMENT_BITS))
    back = (prints >> bits) | (prints << ((np.uint64(64) - bits) & np.uint64(63)))
    return np.where(bits == 0, prints, back).view(np.int64)


def _search(max_bits: int, crowd: int):
    """Partition function over rows sorted by key: links, and members of crowded buckets."""

    def emit(frame: pd.DataFrame) -> pd.DataFrame:
        start = frame["start"].to_numpy()
        bits = frame["bits"].to_numpy()
        turned = frame["fp"].to_numpy().view(np.uint64)
        edge = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (bits[1:] != bits[:-1])])
        sizes = np.diff(np.r_[edge, len(bits)])
        key = np.repeat(np.arange(len(edge)), sizes)
        crowded = np.repeat(sizes > crowd, sizes)
        fp = _unturned(turned, start)
        few = np.flatnonzero(~crowded & np.repeat(sizes > 1, sizes))
        roots = bucket_links(key[few], turned[few], max_bits)
        tied = np.flatnonzero(roots != np.arange(len(few)))
        many = np.flatnonzero(crowded)
        return pd.DataFrame({
            "a": np.r_[fp[few][tied], fp[many]], "b": np.r_[fp[few][roots[tied]], fp[many]],
            "crowded": np.r_[np.zeros(len(tied), bool), np.ones(len(many), bool)]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size, passing = 0, None  # passing: a crowded bucket whose members go straight on
        for batch in batches:
            if not len(batch):
                continue
            if passing is not None:
                same = ((batch["start"] == passing[0]) & (batch["bits"] == passing[1])).to_numpy()
                rest = int(same.argmin()) if not same.all() else len(batch)
                fp = _unturned(batch["fp"].to_numpy()[:rest].view(np.uint64),
                               batch["start"].to_numpy()[:rest])
                yield pd.DataFrame({"a": fp, "b": fp, "crowded": True})
                batch = batch.iloc[rest:]
                if not len(batch):
                    continue
                passing = None
            last = batch.iloc[-1]
            open_bucket = (last["start"], last["bits"])
            same = ((batch["start"] == open_bucket[0]) & (batch["bits"] == open_bucket[1])).to_numpy()
            cut = len(batch) - int(same.sum())
            if cut:
                yield emit(pd.concat([*held, batch.iloc[:cut]]))
                held, size = [], 0
            held.append(batch.iloc[cut:])
            size += len(batch) - cut
            if size > crowd:
                yield emit(pd.concat(held))
                held, size, passing = [], 0, open_bucket
        if held:
            yield emit(pd.concat(held))

    return search


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, by bit flips they share.

    Fingerprints at most ``t`` bits apart meet in a value that is at most
    ``t // 2`` flips from one and ``t - t // 2`` from the other.  All who reach
    a value from nearby are tied to the least of the nearest ones, so a value
    needs one link per visitor; the number of visitors is bounded by the number
    of flips.  A visitor from farther away is a link only if a near one exists.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = F.expr("""array_distinct(flatten(transform(sequence(-1, 63), i ->
        transform(sequence(i, 63), j ->
            if(i < 0, 0L, shiftleft(1L, i)) | if(j < 0, 0L, shiftleft(1L, j))))))""")
    visits = (crowded.select("fp", F.explode(masks).alias("mask"))
              .select(F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), "fp",
                      F.bit_count("mask").alias("flips")).where(F.col("flips") <= far))
    hub = F.min(F.when(F.col("flips") <= near, F.col("fp")))
    return (visits.groupBy("value").agg(hub.alias("b"), F.collect_set("fp").alias("members"))
            .where(F.col("b").isNotNull() & (F.size("members") > 1))
            .select(F.explode("members").alias("a"), "b").where("a != b").distinct())


def near_links(prints: DataFrame, max_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct values ``fp``.  Each link is a path of close
    pairs, so groups built from them are those of all close pairs.
    """
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be 1 to 4")
    keys = _chain_keys(prints, max_bits)
    found = staged(
        keys.repartition("start", "bits").sortWithinPartitions("start", "bits")
        .mapInPandas(_search(max_bits, crowd), "a long, b long, crowded boolean"), "near-links")
    links = found.where("not crowded").select("a", "b")
    crowded = found.where("crowded").select(F.col("a").alias("fp")).distinct()
    if crowded.isEmpty():
        return links
    return links.unionByName(_crowded_links(crowded, max_bits))


def near_duplicate_groups(prints: DataFrame, id_col: str, max_bits: int = 3,
                          crowd: int = CROWD) -> DataFrame:
    """``(fp, component_id)`` of every fingerprint: the least id its group holds.

    ``prints`` has ``fp`` and the id column, one row per document.  NULL ids are
    passed over; a group with only NULL ids has a NULL component.
    """
    classes = staged(prints.groupBy("fp").agg(F.min(id_col).alias("least")), "fingerprints")
    groups = connected_components(near_links(classes.select("fp"), max_bits, crowd))
    member = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return member.join(least, "root").select("fp", "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the least id.

    Repeated and NULL ids are told apart by a row number given while the
    fingerprints are written.  All columns stay as they are.
    """
    marked = staged(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                                simhash(F.col(text_col), shingle_words).alias("fp"))
                    .withColumn("row", F.monotonically_increasing_id()), "marked-documents")
    slim = marked.select("fp", F.struct(F.col("id").isNull().alias("no_id"), "id", "row").alias("at"))
    classes = staged(slim.groupBy("fp").agg(F.min("at").alias("at")), "fingerprints")
    groups = connected_components(near_links(classes.select("fp"), max_bits))
    kept = (classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
            .groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("at").alias("at"))
            .select("at.row"))
    return marked.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Three-word shingles, at most three differing bits.  Texts without words
    (NULL, empty, blank) share fingerprint zero and are linked like any other.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    prints = staged(docs.select("doc_id", simhash(F.col("text")).alias("fp")), "document-prints")
    groups = near_duplicate_groups(prints, "doc_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
