"""Near-duplicate vectors: sign hashing in several tables, exact cosine, groups.

A table cuts the space by a few random hyperplanes; vectors on the same side of
all of them share a bucket.  Two vectors at the least cosine that counts as a link
are parted by one hyperplane with probability ``angle / pi``, which gives the number
of tables after which at most one such pair in ``1 / MISSED`` has never met.  The
number of hyperplanes follows the size of the table, so buckets of unlike vectors
don't grow with it.

Within a bucket the exact cosine decides.  A pair that meets in several tables counts
in the first of them, so links are counted without listing pairs; what leaves a
bucket is one row per vector.  A crowded bucket is cut into blocks that are
compared two by two, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import corpus_table, staged
from .near_duplicates import settle
from .vector_search import usable

LEAST_COSINE = 0.98
#: Share of pairs at the least cosine that may meet in no table.
MISSED = 1e-6
#: Unlike vectors that share a bucket, about, and vectors compared at once.
BUCKET_ROWS = 1024
BLOCK_ROWS = 4096
_TILE = 512


def table_shape(rows: int, least_cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """``(tables, hyperplanes of each)`` for the number of vectors that may share a bucket."""
    planes = max(4, int(np.ceil(np.log2(max(rows, 1) / BUCKET_ROWS))))
    together = (1 - np.arccos(np.clip(least_cosine, -1, 1)) / np.pi) ** planes
    tables = 1 if together >= 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))
    return tables, planes


def sign_codes(vectors: np.ndarray, tables: int, planes: int, seed: int = 11) -> np.ndarray:
    """Bucket number of each vector in each table."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def _coded(vector, tables: int, planes: int):
    @F.pandas_udf("array<long>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            found = sign_codes(np.stack(vectors.iloc[rows].to_numpy()).astype("f8"), tables, planes)
            for row, code in zip(rows, found):
                out.iat[row] = code
        return out

    return codes(vector)


def linked_in_block(block: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links of each vector of a bucket or of two of its blocks, and a spanning forest.

    Returns ``(entry, n, root)``: the linked copies that no earlier table showed, and the
    first vector that the entry is connected to.
    """
    table = int(block["table"].iloc[0])
    own, one, other = (block[c].to_numpy() for c in ("own", "first", "second"))
    codes = np.stack(block["codes"].to_numpy())[:, :table]
    unit = np.stack(block["vector"].to_numpy()).astype("f8")
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
    copies, entries = block["copies"].to_numpy(), block["entry"].to_numpy()
    crossing = one[0] != other[0]
    links, roots = np.zeros(len(block), dtype=np.int64), np.arange(len(block))
    for at in range(0, len(block), _TILE):
        a, b = np.nonzero(unit[at:at + _TILE] @ unit.T >= least_cosine)
        a += at
        new = a != b
        if crossing:
            new &= own[a] != own[b]
        a, b = a[new], b[new]
        for earlier in range(table):
            new = codes[a, earlier] != codes[b, earlier]
            a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        settle(roots, a, b)
    found = np.flatnonzero(links)
    return pd.DataFrame({"entry": entries[found], "n": links[found], "root": entries[roots[found]]})


def _compare(least_cosine: float):
    """Partition function over rows sorted by bucket and block pair."""
    key = ["label", "size", "table", "code", "first", "second"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last bucket may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch])
            edges = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1))
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start > 1:
                    yield linked_in_block(rows.iloc[start:end], least_cosine)
            held = rows.iloc[edges[-1]:]
        if held is not None and len(held) > 1:
            yield linked_in_block(held, least_cosine)

    return compare


def vector_links(entries: DataFrame, least_cosine: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(entry, n, root)`` rows that add up to each entry's links and connect its group.

    ``entries`` has ``entry``, ``label``, ``vector`` and ``copies``; only entries with the
    same label and the same number of components are compared.
    """
    most = entries.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, planes = table_shape(most, least_cosine)
    coded = staged(entries.withColumn("codes", _coded(F.col("vector"), tables, planes))
                   .withColumn("size", F.size("vector")), "vector-codes")
    bucket = ["label", "size", "table", "code"]
    crowded = staged(coded.select("label", "size", F.posexplode("codes").alias("table", "code"))
                     .groupBy(*bucket).count().where(F.col("count") > block_rows)
                     .select(*bucket, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")),
                     "crowded-buckets")
    own = F.pmod(F.xxhash64("entry"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
                        lambda i: F.struct(F.least("own", i).alias("first"), F.greatest("own", i).alias("second")))
    placed = (coded.select("*", F.posexplode("codes").alias("table", "code")).join(crowded, bucket, "left")
              .withColumn("own", own).withColumn("pair", F.explode(pairs)).select(
                  *bucket, "pair.first", "pair.second", "own", "entry", "copies", "codes", "vector"))
    key = [*bucket, "first", "second"]
    return (placed.repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(_compare(least_cosine), "entry long, n long, root long"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = LEAST_COSINE,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row, under the id column's name.

    ``n_links`` counts the other rows with the same label and a cosine of at least
    ``least_cosine``; ``component_id`` is the least id that links lead to.  Vectors that
    are NULL, zero or not finite throughout, and rows without a label, link with
    nothing.  Equal vectors are compared once, however many copies there are.  Repeated
    ids stay separate rows; a group with only NULL ids has a NULL component.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                            F.col(label_col).alias("label"))
    able = usable(F.col("vector")) & F.col("label").isNotNull()
    # Two hashes of 64 bits stand for the vector where only equality matters.
    marks = [F.when(able, F.xxhash64("vector")).alias("h1"),
             F.when(able, F.xxhash64(F.lit(1), "vector")).alias("h2")]
    same = ["label", "h1", "h2"]
    entries = staged(source.where(able).select("id", "vector", "label", *marks).groupBy(*same)
                     .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"),
                          F.first("vector").alias("vector"))
                     .withColumn("entry", F.monotonically_increasing_id()), "distinct-vectors")
    links = staged(vector_links(entries, least_cosine, block_rows), "vector-links")
    groups = connected_components(links, "entry", "root").withColumnRenamed("node", "entry")
    counts = links.groupBy("entry").agg(F.sum("n").alias("n"))
    member = (entries.select(*same, "entry", "least", "copies").join(counts, "entry", "left")
              .join(groups, "entry", "left").withColumn("root", F.coalesce("root", "entry")))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = member.join(least, "root").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = source.select("id", "label", *marks).join(classes, same, "left")
    alone = F.col("n_links").isNull()
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).cast("long").alias("component_id")
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, at a cosine of 0.98 or more."""
    return near_duplicate_vectors(corpus_table(spark, sf_dir, "embeddings"))
