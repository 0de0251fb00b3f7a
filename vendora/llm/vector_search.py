"""Nearest neighbours by learned partitions.

A bounded sample of vectors becomes a graph of nearest neighbours, which is cut
into parts of equal size so that few edges cross.  A small network then learns
which part a vector's neighbours lie in.  It files every vector of the table
under its most probable part and sends a query to the most probable parts, where
the exact inner products decide.

The index covers every vector.  Equal vectors are one entry with their least
ids, since more of them can't reach a result.  Parts are compared in blocks of
bounded size, however many vectors or queries a part attracts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .corpus import corpus_table, hashed_sample, staged

#: Number of vectors, about, that the graph and the network are built on.
SAMPLE = 8192
NEIGHBOURS = 10
#: Vectors a part should hold, as long as the sample can tell parts apart.
PART_ROWS = 2048
MOST_PARTS = 256
#: A query visits parts until they hold this share of its expected neighbours.
EXPECTED_SHARE = 0.98
BLOCK_ROWS = 4096
_HIDDEN = 128


def neighbour_graph(vectors: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """For each vector, the positions of its nearest others by inner product."""
    near, table = [], -vectors.T.astype("f4")
    for at in range(0, len(vectors), 64):
        far = vectors[at:at + 64].astype("f4") @ table
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        near.append(np.argpartition(far, min(count, far.shape[1] - 1), axis=1)[:, :count].copy())
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each vector: equal sizes, and neighbours together as far as that allows.

    Starts from halving along the widest direction again and again; then each
    round moves vectors to the part that most of their neighbours are in, the
    surest first, while there is room.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        halves = []
        for rows in groups:
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ widest, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    part = np.empty(len(vectors), dtype=np.int64)
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(np.ceil(len(vectors) / parts * 1.05))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), dtype=np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if sizes[wish[row]] < room:
                sizes[part[row]] -= 1
                sizes[wish[row]] += 1
                part[row] = wish[row]
    return part


@dataclass
class Router:
    """Network from a vector to the probability of each part holding its neighbours."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(vectors @ self.inner + self.inner_bias, 0)
        scores = hidden @ self.outer + self.outer_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, parts: int, steps: int = 1500, batch: int = 256,
                 rate: float = 0.003, seed: int = 3) -> Router:
    """Partition the sample's neighbour graph and learn where neighbours lie."""
    rng, width = np.random.default_rng(seed), vectors.shape[1]
    scale = float(np.sqrt((vectors ** 2).sum(axis=1).mean())) or 1.0
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors))[:, None], part[graph]), 1 / graph.shape[1])
    weights = [rng.normal(0, np.sqrt(2 / width), (width, _HIDDEN)) * np.sqrt(width) / 4 / scale,
               np.zeros(_HIDDEN), rng.normal(0, 0.05, (_HIDDEN, parts)), np.zeros(parts)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    router = Router(*weights)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), batch)
        x = vectors[rows]
        hidden = np.maximum(x @ router.inner + router.inner_bias, 0)
        miss = (router.chances(x) - target[rows]) / batch
        back = (miss @ router.outer.T) * (hidden > 0)
        for w, m, v, g in zip(weights, first, second,
                              (x.T @ back, back.sum(0), hidden.T @ miss, miss.sum(0))):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    return router


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero; false for NULL."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _route(vector: Column, router: Router | None) -> Column:
    """Own part of a vector, and the parts a search from it visits."""

    @F.pandas_udf("part int, visits array<int>")
    def route(vectors: pd.Series) -> pd.DataFrame:
        if router is None or not len(vectors):
            return pd.DataFrame({"part": np.zeros(len(vectors), "i4"), "visits": [[0]] * len(vectors)})
        chances = router.chances(np.stack(vectors.to_numpy()).astype("f8"))
        order = np.argsort(-chances, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
        visits = 1 + (reached < EXPECTED_SHARE).sum(axis=1)
        return pd.DataFrame({"part": order[:, 0].astype("i4"),
                             "visits": [o[:n] for o, n in zip(order.astype("i4"), visits)]})

    return route(vector)


def _best_of_block(k: int):
    """Compare one block of queries with one block of entries; one row of the ``k`` best for each query."""

    def best(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(entries):
            return pd.DataFrame({"row": [], "far": [], "vec_id": []})
        entries = entries.iloc[np.argsort(entries["ids"].map(lambda i: i[0]).to_numpy(), kind="stable")]
        ids, table = entries["ids"].to_numpy(), np.stack(entries["vector"].to_numpy()).astype("f8")
        out = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at:at + 512]
            scores = np.stack(part["asking"].to_numpy()).astype("f8") @ table.T
            top = min(k, len(table))
            bound = -np.partition(-scores, top - 1, axis=1)[:, top - 1]
            for row, line, least in zip(part["query"], scores, bound):
                places = np.flatnonzero(line >= least)
                places = places[np.argsort(-line[places], kind="stable")][:k]
                pairs = sorted((-line[p], i) for p in places for i in ids[p])[:k]
                out.append((row, [far for far, _ in pairs], [i for _, i in pairs]))
        return pd.DataFrame(out, columns=["row", "far", "vec_id"])

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query row.

    Nearness is the inner product in double precision; ties go to the smaller
    id.  A query never finds itself.  NULL, zero and non-finite vectors and rows
    without an id take no part.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          is_query.alias("asks")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    # k others and the query itself: no further copy of a vector can be in a result.
    nth = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    entries = staged(
        rows.select("vector", "id").distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("row", F.monotonically_increasing_id()), "vector-entries")
    count = entries.count()
    sample = hashed_sample(entries, "vector", SAMPLE).orderBy("vector").select("vector").toPandas()
    parts = 1
    while parts * PART_ROWS < count and parts < MOST_PARTS:
        parts *= 2
    router = train_router(np.stack(sample["vector"].to_numpy()).astype("f8"), parts) if parts > 1 else None

    filed = staged(entries.join(rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True)),
                                "vector", "left")
                   .withColumn("r", _route(F.col("vector"), router))
                   .select("row", "vector", "ids", "asks", "r.*"), "filed-vectors")
    asked = filed.where("asks").select("row", "vector", F.explode("visits").alias("part"))
    # One row per part: how many blocks its entries and its queries fill.
    sizes = (filed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
             .join(asked.groupBy("part").agg(F.count(F.lit(1)).alias("q")), "part")
             .select("part", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("entry_blocks"),
                     F.ceil(F.col("q") / BLOCK_ROWS).cast("int").alias("query_blocks")))
    sizes = F.broadcast(sizes)

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Deal rows to their side's blocks, once for each block of the other side."""
        return (df.join(sizes, "part").withColumn(own[:-1], F.pmod(F.xxhash64("row"), F.col(own)).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    keys = ["part", "entry_block", "query_block"]
    left = blocks(asked, "query_blocks", "entry_blocks").select(
        *keys, F.col("row").alias("query"), F.col("vector").alias("asking"))
    right = blocks(filed, "entry_blocks", "query_blocks").select(*keys, "ids", "vector")
    id_type = rows.schema["id"].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _best_of_block(k + 1), f"row long, far array<double>, vec_id array<{id_type}>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("far", "vec_id")))), 1, k + 1)
    best = found.groupBy("row").agg(best.alias("best")).join(filed.select("row", "vector"), "row")
    answers = rows.where("asks").select("id", "vector").distinct().join(best.select("vector", "best"), "vector")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("id")), 1, k)
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector id, among all vectors."""
    vectors = corpus_table(spark, sf_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)
