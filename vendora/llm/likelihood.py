"""Likelihood of texts under a hidden Markov model of word sequences.

A hidden state (in practice a language or a register) moves from word to word
and emits a word class; the class emits the word.  Word classes are hash
buckets, so what the states need to know has a fixed size and travels to every
task, while the words inside a class are counted exactly over the whole corpus.

Training is Baum-Welch over all training documents: each task adds up its
expected transitions and emissions, one grouped sum joins them, and the next
pass starts from the new parameters.  A text's score is the exact likelihood of
its whole sequence by the scaled forward recursion.

Counts of the ``HEAD`` commonest words are sent to the tasks; all other words
are looked up by a join, so no count is ever left out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, hashed_sample, staged

STATES = 8
CLASSES = 1 << 14
PASSES = 3
HEAD = 50_000
#: Number of documents, about, on which the first parameters are tried out before the full passes.
START_SAMPLE = 400
START_PASSES = 20
_SEGMENT = 256
_BLOCK = 1 << 17
_FLUSH = 400_000
#: Counts as the end of a text; no word is empty.
_END = b""
_CLASS_WEIGHT = 50.0


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, then one end mark."""
    return [*(text.encode("utf-8", "surrogatepass").lower().split() if text else ()), _END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the ``text`` column, added up within tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > _FLUSH:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = HEAD) -> DataFrame:
    """The commonest words: at most ``most``, and all above some count."""
    # One row per step of a fixed logarithmic scale.
    level = F.floor(F.log2("n") * 8)
    sizes = {r["level"]: r["words"] for r in counts.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("words")).collect()}
    least, room = float("inf"), most
    for step in sorted(sizes, reverse=True):
        room -= sizes[step]
        if room < 0:
            break
        least = step
    return counts.where(level >= F.lit(float(least)))


@dataclass
class StateModel:
    """Start, transition and class probabilities of the hidden states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class, state; one further row of ones pads short sequences

    @classmethod
    def from_counts(cls, start, move, emit, class_share) -> StateModel:
        """Parameters from expected counts, drawn a little towards the whole corpus."""
        emit = emit + _CLASS_WEIGHT * class_share[:, None]
        emit = np.vstack([emit / emit.sum(axis=0), np.ones(emit.shape[1])])
        return cls((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(axis=1, keepdims=True),
                   emit)

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes."""
        out = np.zeros(len(sequences))
        for rows, block in _blocks(sequences):
            state = self.start * self.emit[block[0]]
            total = np.zeros(len(rows))
            for t in range(len(block)):
                if t:
                    state = (state @ self.move) * self.emit[block[t]]
                scale = state.sum(axis=1)
                total += np.log10(scale)
                state /= scale[:, None]
            out[rows] = total
        return out

    def expected_counts(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Expected starts, transitions and emissions over the sequences."""
        states, classes = len(self.start), len(self.emit) - 1
        starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((states, classes + 1))
        for rows, block in _blocks(sequences):
            steps, shape = len(block), (len(rows), states)
            seen = self.emit[block]
            ahead, scale = np.empty((steps, *shape)), np.empty((steps, len(rows), 1))
            state = self.start * seen[0]
            for t in range(steps):
                if t:
                    state = (ahead[t - 1] @ self.move) * seen[t]
                scale[t] = state.sum(axis=1, keepdims=True)
                np.divide(state, scale[t], out=ahead[t])
            behind = np.ones(shape)
            for t in range(steps - 1, -1, -1):
                if t < steps - 1:
                    after = seen[t + 1] * behind / scale[t + 1]
                    real = block[t + 1] < classes
                    moves += self.move * (ahead[t][real].T @ after[real])
                    behind = after @ self.move.T
                ahead[t] *= behind
            starts += ahead[0].sum(axis=0)
            flat = block.ravel()
            for k in range(states):
                emits[k] += np.bincount(flat, ahead[:, :, k].ravel(), minlength=classes + 1)
        return starts, moves, emits[:, :classes].T


def _blocks(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and a (step, row) matrix for sequences of like length, short ones padded."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    at = 0
    while at < len(order):
        steps = len(sequences[order[at]])
        rows = order[at:at + max(1, _BLOCK // steps)]
        block = np.full((len(rows), steps), CLASSES, dtype=np.int32)
        for i, row in enumerate(rows):
            block[i, :len(sequences[row])] = sequences[row]
        yield rows, np.ascontiguousarray(block.T)
        at += len(rows)


def _segments(texts: list[bytes]) -> list[np.ndarray]:
    """Class sequences cut for training, so that long texts can be passed side by side."""
    whole = [np.frombuffer(t, dtype="<u2") for t in texts]
    return [s[at:at + _SEGMENT] for s in whole for at in range(0, len(s), _SEGMENT)]


def _start_model(sample: list[bytes], class_share: np.ndarray) -> StateModel:
    rng = np.random.default_rng(11)
    noise = rng.gamma(1.0, size=(CLASSES, STATES)) * class_share[:, None] * 1000
    model = StateModel.from_counts(np.ones(STATES), np.eye(STATES) * 30 + 1, noise, class_share)
    segments = _segments(sample)
    for _ in range(START_PASSES if segments else 0):
        model = StateModel.from_counts(*model.expected_counts(segments), class_share)
    return model


def fit_states(encoded: DataFrame, class_share: np.ndarray, passes: int = PASSES) -> StateModel:
    """Baum-Welch over every row of ``encoded`` (column ``classes``)."""
    sample = hashed_sample(encoded, "row", START_SAMPLE).orderBy("row").select("classes")
    model = _start_model([bytes(r["classes"]) for r in sample.collect()], class_share)
    for _ in range(passes):

        def expect(batches: Iterator[pd.DataFrame], model: StateModel = model) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                found = model.expected_counts(_segments(batch["classes"].tolist()))
                flat = np.concatenate([x.ravel() for x in found])
                total = flat if total is None else total + flat
            if total is not None:
                cells = np.flatnonzero(total)
                yield pd.DataFrame({"cell": cells, "n": total[cells]})

        summed = (encoded.select("classes").mapInPandas(expect, "cell int, n double")
                  .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        flat = np.zeros(STATES + STATES * STATES + CLASSES * STATES)
        flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()
        start, move, emit = np.split(flat, [STATES, STATES + STATES * STATES])
        model = StateModel.from_counts(start, move.reshape(STATES, STATES),
                                       emit.reshape(CLASSES, STATES), class_share)
    return model


def _encode(docs: DataFrame, head: dict[bytes, float]) -> DataFrame:
    """Class sequences, what the common words add up to, and the other words with their counts."""

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                if len(known) > _FLUSH:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = zlib.crc32(word) % CLASSES
                classes = np.array([known[w] for w in words], dtype="<u2").tobytes()
                mass = [head[w] for w in words if w in head]
                rest = Counter(w for w in words if w not in head)
                rows.append((classes, len(words), len(mass), float(np.sum(mass)),
                             list(rest), list(rest.values())))
            yield pd.DataFrame(rows, columns=["classes", "n_tokens", "n_head", "head_mass",
                                              "rest", "rest_n"])

    kind = ("classes binary, n_tokens long, n_head long, head_mass double, "
            "rest array<binary>, rest_n array<int>")
    return docs.select("*", F.pandas_udf(encode, kind)("text").alias("e")).select(
        *[c for c in docs.columns if c != "text"], "e.*",
        F.monotonically_increasing_id().alias("row"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text under a model learned from those that are not held out.

    ``base_score`` is the likelihood under add-one word counts, ``score`` that of
    the hidden Markov model, both log10.  NULL is an empty text: one end mark.
    """
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held)
    counts = staged(word_counts(source.where("not held_out")), "word-counts")
    # One row per word class: the number of classes is fixed.
    groups = counts.groupBy((F.crc32("word") % CLASSES).cast("int").alias("class")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    tokens, distinct = int(groups["n"].sum()), int(groups["v"].sum())
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    in_class[groups["class"]], kinds[groups["class"]] = groups["n"], groups["v"]
    head = {bytes(r["word"]): float(np.log10(r["n"] + 1)) for r in common_words(counts).collect()}

    encoded = staged(_encode(source, head), "encoded-texts")
    share = (in_class + 1) / (in_class + 1).sum()
    model = fit_states(encoded.where("not held_out"), share)
    spread = np.log10(in_class + kinds + 1)

    @F.pandas_udf("double")
    def likelihood(classes: pd.Series) -> pd.Series:
        sequences = [np.frombuffer(c, dtype="<u2") for c in classes]
        within = np.array([spread[s].sum() for s in sequences])
        return pd.Series(model.log10_likelihoods(sequences) - within)

    rest = encoded.select("row", F.explode(F.arrays_zip("rest", "rest_n")).alias("r")).select(
        "row", F.col("r.rest").alias("word"), F.col("r.rest_n").alias("times"))
    rest = rest.join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest_mass"),
        F.sum("times").alias("n_rest"))
    mass = F.col("head_mass") + F.coalesce("rest_mass", F.lit(0.0))
    return (encoded.select("row", "id", "held_out", "n_tokens", "n_head", "head_mass",
                           likelihood("classes").alias("states"))
            .join(rest, "row", "left")
            .select("id", "held_out", "n_tokens",
                    (F.col("n_head") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (mass - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
                    (mass + F.col("states")).alias("score")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(corpus_table(spark, sf_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
