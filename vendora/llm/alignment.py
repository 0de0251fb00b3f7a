"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  A link is a pair of token occurrences whose
byte ranges overlap, and a pair of ids is worth more the more documents hold it
linked.

The counts come from an inverted index.  Documents are numbered in blocks, and
for every id pair a block stores which of its documents hold the pair, as a
compressed bitmap: two bytes per document while few hold it, one bit for each
document of the block once many do.  Further bitmaps (planes) hold the binary
digits of how often a document repeats the pair.  Blocks share no document, so the
population count of a pair's merged bitmaps is the sum over blocks, and no pair's
bitmaps are ever gathered in one place.  The bitmaps then carry each pair's count
back to the documents they name.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, staged
from .packing import Encoder, byte_letters, tokenizer_path

PIECES = "piece_bpe_32k.model"
#: Documents of a block, and the bytes of a bitmap with one bit for each.
BLOCK_DOCS = 8192
BITMAP_BYTES = BLOCK_DOCS // 8
#: A block also ends with the document that brings it to this many links.
BLOCK_LINKS = 1 << 21
_ID_BITS, _SLOT_BITS = 24, 13
_BLANK = "▁"  # how a piece vocabulary writes a space


class TokenBytes:
    """Ids of a text, and the bytes that each id stands for."""

    def __init__(self, encode, table: list[bytes], lossless: bool = False):
        self.encode, self._table, self._lossless = encode, table, lossless
        self._sizes = np.array([len(t) for t in table], dtype=np.int64)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset behind each token."""
        return np.cumsum(self._sizes[ids])

    def gives_back(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens' bytes are the text; for a lossless tokenizer the length tells."""
        if self._lossless:
            return int(self._sizes[ids].sum()) == len(text)
        return b"".join(map(self._table.__getitem__, ids.tolist())) == text

    def __len__(self) -> int:
        return len(self._table)


def byte_level_tokens(path: str) -> TokenBytes:
    """A byte-level vocabulary, reading a space before the text; special names are plain text."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters, encode = byte_letters(), Encoder(path, special=False)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        table[number] = (bytes(letters[c] for c in token) if all(c in letters for c in token)
                         else token.encode())
    return TokenBytes(lambda text: encode(" " + text), table, lossless=True)


def piece_tokens(path: str) -> TokenBytes:
    """A piece vocabulary with byte fallback, which adds the space itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_BLANK, " ").encode()
             for i, p in enumerate(pieces)]
    return TokenBytes(lambda text: np.array(model.encode(text, num_threads=1), dtype=np.int64), table)


class GroupWriter:
    """Writes token groups as ``a1,a2|b1;a3|b2,b3`` and hashes them."""

    def __init__(self, ids: int):
        self._ids = ids
        self._words = [mark + b"%d" % i for mark in (b",", b"|", b";") for i in range(ids)]

    def digest(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """``group_a`` and ``group_b`` number the group of each token, from 0."""
        sizes_a = np.cumsum(np.bincount(group_a))
        before_b = np.r_[0, np.cumsum(np.bincount(group_b))]
        marked = np.empty(len(a) + len(b), dtype=np.int64)
        opens_a = np.r_[True, group_a[1:] != group_a[:-1]]
        opens_b = np.r_[True, group_b[1:] != group_b[:-1]]
        marked[np.arange(len(a)) + before_b[group_a]] = a + np.where(opens_a, 2 * self._ids, 0)
        marked[np.arange(len(b)) + sizes_a[group_b]] = b + np.where(opens_b, self._ids, 0)
        text = b"".join(map(self._words.__getitem__, marked.tolist()))
        return hashlib.sha256(text[1:]).hexdigest()


def link_text(text: str | None, first: TokenBytes, second: TokenBytes, writer: GroupWriter):
    """``(n_a, n_b, n_groups, groups_sha256)`` of a text, and the two id columns of its links.

    Texts that are NULL or empty, or that a tokenizer does not give back byte for
    byte, have no tokens.
    """
    none = np.zeros(0, dtype=np.int64)
    if not text:
        return (0, 0, 0, ""), none, none
    a, b = first.encode(text).astype(np.int64), second.encode(text)
    plain = (" " + text).encode("utf-8", "surrogatepass")
    if not first.gives_back(a, plain) or not second.gives_back(b, plain):
        return (0, 0, 0, ""), none, none
    ends_a, ends_b = first.ends(a), second.ends(b)
    in_a, in_b = np.zeros((2, len(plain) + 1), dtype=bool)
    in_a[first.ends(a)] = in_b[second.ends(b)] = True
    # Between two neighbouring token ends lies exactly one overlap.
    ends = np.flatnonzero(in_a | in_b)
    in_a, in_b = in_a[ends], in_b[ends]
    both = in_a & in_b
    group = np.cumsum(both) - both  # common ends before each end
    digest = writer.digest(a, b, group[in_a], group[in_b])
    return ((len(a), len(b), int(both.sum()), digest),
            a[np.cumsum(in_a) - in_a], b[np.cumsum(in_b) - in_b])


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of runs of equal values, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, values[1:] != values[:-1]]), len(values)]


def pair_bitmaps(keys: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Bitmaps of one block, from its link keys (pair, document slot).

    Yields ``(pairs, plane, offsets, bytes)``.  Plane 0 names the documents that hold
    the pair; plane ``j`` those whose further links have binary digit ``j - 1`` set.
    """
    held, times = np.unique(keys, return_counts=True)
    further = times - 1
    for plane in range(int(further.max(initial=0)).bit_length() + 1):
        members = held[further >> (plane - 1) & 1 == 1] if plane else held
        if not len(members):
            continue
        pairs, slots = members >> _SLOT_BITS, members & (BLOCK_DOCS - 1)
        edge = _runs(pairs)
        sizes = np.diff(edge)
        many = sizes * 2 >= BITMAP_BYTES
        few = np.repeat(~many, sizes)
        if few.any():
            yield (pairs[edge[:-1]][~many], plane, np.r_[0, np.cumsum(sizes[~many])] * 2,
                   slots[few].astype("<u2").view(np.uint8))
        if many.any():
            bits = np.zeros((int(many.sum()), BLOCK_DOCS), dtype=bool)
            bits[np.repeat(np.arange(len(bits)), sizes[many]), slots[~few]] = True
            yield (pairs[edge[:-1]][many], plane, np.arange(len(bits) + 1) * BITMAP_BYTES,
                   np.packbits(bits, axis=1, bitorder="little").ravel())


def _slots_of(docs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row position and document slot of every document that the bitmaps name."""
    sizes = docs.map(len).to_numpy()
    dense = np.flatnonzero(sizes == BITMAP_BYTES)
    sparse = np.flatnonzero(sizes != BITMAP_BYTES)
    slots = [np.frombuffer(b"".join(docs.iloc[sparse]), dtype="<u2").astype(np.int64)]
    rows = [np.repeat(sparse, sizes[sparse] // 2)]
    for at in range(0, len(dense), 1024):
        part = dense[at:at + 1024]
        raw = np.frombuffer(b"".join(docs.iloc[part]), dtype=np.uint8).reshape(-1, BITMAP_BYTES)
        row, slot = np.nonzero(np.unpackbits(raw, axis=1, bitorder="little"))
        rows.append(part[row])
        slots.append(slot)
    return np.concatenate(rows), np.concatenate(slots)


def _index_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("id", id_type), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups_sha256", pa.string()), ("slot", pa.int32()), ("block", pa.int64()),
                      ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("docs", pa.binary())])


def token_links(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                first: str | None = None, second: str | None = None) -> DataFrame:
    """Document rows (``plane`` NULL) and bitmap rows (``id`` and ``slot`` NULL) of all texts.

    One pass over the texts gives both; write the result before using it twice.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokens = byte_level_tokens(tokenizer_path(first))
        b_tokens = piece_tokens(tokenizer_path(second, PIECES))
        writer = GroupWriter(max(len(a_tokens), len(b_tokens)))
        block = TaskContext.get().partitionId() << 32
        keys: list[np.ndarray] = []
        slot = links = 0

        def batch_of(schema: pa.Schema, count: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns and f.name != "docs"
                 else columns.get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)

        def bitmaps(schema: pa.Schema) -> Iterator[pa.RecordBatch]:
            for pairs, plane, offsets, data in pair_bitmaps(np.concatenate(keys)):
                stored = pa.Array.from_buffers(pa.binary(), len(pairs), [
                    None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(data)])
                yield batch_of(schema, len(pairs), block=np.full(len(pairs), block),
                               a=(pairs >> _ID_BITS).astype("i4"),
                               b=(pairs & ((1 << _ID_BITS) - 1)).astype("i4"),
                               plane=np.full(len(pairs), plane, "i4"), docs=stored)

        schema = None
        for batch in batches:
            schema = _index_schema(batch.schema.field("id").type)
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                counts, a, b = link_text(text, a_tokens, b_tokens, writer)
                rows.append((*counts, slot, block))
                keys.append((((a << _ID_BITS) + b) << _SLOT_BITS) + slot)
                slot, links = slot + 1, links + len(a)
                if slot == BLOCK_DOCS or links >= BLOCK_LINKS:
                    yield from bitmaps(schema)
                    block, keys, slot, links = block + 1, [], 0, 0
            if rows:
                names = ["n_a", "n_b", "n_groups", "groups_sha256", "slot", "block"]
                found = batch_of(schema, len(rows), **dict(zip(names, map(list, zip(*rows)))))
                yield found.set_column(0, schema.field("id"), batch.column("id"))
        if keys:
            yield from bitmaps(schema)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(index, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                    "slot int, block long, a int, b int, plane int, docs binary")


def pair_counts(index: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)``: documents holding each pair linked; whether that is the most for ``a``."""
    size = F.octet_length("docs")
    held = F.when(size == BITMAP_BYTES, F.bitmap_count("docs")).otherwise(size / 2).cast("long")
    counts = index.where("plane = 0").groupBy("a", "b").agg(F.sum(held).alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _block_scores(rows: pd.DataFrame) -> pd.DataFrame:
    """Add each pair's count to the documents that its bitmaps name."""
    row, slot = _slots_of(rows["docs"])
    # Plane 0 stands for one link, plane j for 2 ** (j - 1) further ones.
    links = (1 << np.maximum(rows["plane"].to_numpy() - 1, 0).astype(np.int64))[row]
    total = np.zeros((3, BLOCK_DOCS), dtype=np.int64)
    np.add.at(total[0], slot, links)
    np.add.at(total[1], slot, links * rows["best"].to_numpy()[row])
    np.add.at(total[2], slot, links * rows["n_docs"].to_numpy()[row])
    used = np.flatnonzero(total[0])
    return pd.DataFrame({"block": rows["block"].iloc[0], "slot": used, "n_links": total[0][used],
                         "n_best": total[1][used], "count_sum": total[2][used]})


def aligned_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      first: str | None = None, second: str | None = None) -> DataFrame:
    """Token counts, groups and link scores of every document, under the id column's name.

    ``n_best`` counts links whose pair is in as many documents as any pair of its
    first id; ``count_sum`` adds up the document counts of all links.  Repeated ids
    and repeated texts stay separate documents.
    """
    index = staged(token_links(docs, text_col, id_col, first, second), "token-links")
    scored = index.where("plane is not null").select("a", "b", "block", "plane", "docs").join(
        pair_counts(index), ["a", "b"])
    sums = scored.select("block", "plane", "docs", "n_docs", "best").groupBy("block").applyInPandas(
        _block_scores, "block long, slot int, n_links long, n_best long, count_sum long")
    numbers = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_links", "n_best", "count_sum")]
    return (index.where("plane is null").join(sums, ["block", "slot"], "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *numbers, "groups_sha256"))


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of the two public vocabularies line up in every document."""
    return aligned_documents(corpus_table(spark, sf_dir, "documents"))
