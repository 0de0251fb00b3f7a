"""Toxicity as an ordered severity, by cumulative-link regression on word stems.

Grades are ordered: 0 not toxic, 1 toxic, 2 toxic and of low quality.  One set
of weights serves all thresholds: ``P(grade > k) = sigmoid(w.x - t_k)`` with
rising ``t_k``.  The expected severity is the sum of those probabilities.

Features are stems: the first letters of a word, in any case, which also catch
endings that the training texts do not show.  Words too short for a stem count
only whole.  Each has two values: whether it
occurs, and how often, over the square root of the text's length, so that a long
text may hold some stems by chance.  Only stems that clearly tell toxic from
other texts are used.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, hashed_sample, staged

#: Number of labelled documents, about, that the regression is fitted on.
SAMPLE = 6000
TOP_GRADE = 2
STEM_LETTERS = range(4, 9)
#: Least chi-square of a stem between toxic and other texts, and toxic texts it must be in.
_CHI_SQUARE, _LEAST_TEXTS = 25.0, 4
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words made of letters; none for NULL."""
    return _WORD.findall(text.lower()) if text else []


def _is_short(stem: str) -> bool:
    """Whether this is a whole word, too short to stand for words that begin with it."""
    return len(stem) < STEM_LETTERS[0]


def stems_of(words: list[str]) -> set[tuple[str, int]]:
    """Beginnings of the words, and short words whole: (stem, 1) if one occurs, (stem, 2) also if it does so again."""
    counts = Counter(w[:n] for w in words for n in STEM_LETTERS if n <= len(w))
    counts.update(w for w in words if _is_short(w))
    return {(s, n) for s, times in counts.items() for n in range(1, min(times, 2) + 1)}


@dataclass
class SeverityModel:
    """Weights of stems, shared by all thresholds, and the rising thresholds."""

    stems: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def pattern(self) -> re.Pattern:
        forms = [re.escape(s) + (r"(?![^\W\d_])" if _is_short(s) else "") for s in self.stems]
        return re.compile(rf"(?<![^\W\d_])(?:{'|'.join(forms) or '(?!)'})")

    def features(self, text: str | None) -> np.ndarray:
        """Presence, then frequency of each stem; all zero for a text without words."""
        n = np.zeros(len(self.stems))
        if text:
            for stem, times in Counter(self.pattern.findall(text.lower())).items():
                n[self.stems.index(stem)] = times
        return np.concatenate([n > 0, n / np.sqrt(len(text.split()) or 1) if text else n])

    def above(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of a grade above 0, 1... for rows of features."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -50, 50)))


def _chi_square(a, b, bad: int, good: int):
    """How clearly ``a`` of ``bad`` and ``b`` of ``good`` texts differ; for numbers and columns alike."""
    n = float(bad + good)
    return n * (a * (good - b) - b * (bad - a)) ** 2 / ((a + b) * (n - a - b) * bad * good + 1e-9)


def telling_stems(counts: Iterable[tuple[str, int, int]], bad: int, good: int) -> list[str]:
    """Stems far commoner in toxic texts than in others, one of each family.

    ``counts`` has rows ``(stem, a, b)``: in ``a`` of ``bad`` toxic texts and in ``b`` of ``good`` others.
    """
    scores: dict[str, float] = {}
    for stem, a, b in counts:
        if a >= _LEAST_TEXTS and a * good > b * bad:
            scores[stem] = max(_chi_square(a, b, bad, good), scores.get(stem, 0.0))
    chosen: list[str] = []
    for stem in sorted(scores, key=lambda s: (-scores[s], s)):
        if scores[stem] < _CHI_SQUARE:
            break
        if _is_short(stem) or not any(stem.startswith(c) or c.startswith(stem) for c in chosen if not _is_short(c)):
            chosen.append(stem)
    return sorted(chosen)


def _least_hashes(words: list[str]) -> tuple[int, ...]:
    """The three least hashes of the words, which near copies of a text share."""
    return tuple(sorted(zlib.crc32(w.encode("utf-8", "replace")) for w in set(words))[:3])


def _no_model() -> SeverityModel:
    """What is learned without both kinds of texts: nothing is toxic."""
    return SeverityModel([], np.zeros(0), np.full(TOP_GRADE, 30.0))


def train(texts: Sequence[str | None], grades: Sequence[int]) -> SeverityModel:
    """Learn from texts in memory, one of each group of near copies."""
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        first.setdefault(_least_hashes(words_of(text)), i)
    keep = sorted(first.values())
    grade = np.array([grades[i] for i in keep], dtype=int)
    bad = int((grade > 0).sum())
    if bad in (0, len(keep)):
        return _no_model()
    inside, outside = Counter(), Counter()
    for i, g in zip(keep, grade):
        (inside if g > 0 else outside).update(stems_of(words_of(texts[i])))
    stems = telling_stems(((s[0], a, outside[s]) for s, a in inside.items()), bad, len(keep) - bad)
    model = SeverityModel(stems, np.zeros(0), np.zeros(0))
    return _weighted(model, np.array([model.features(texts[i]) for i in keep]), grade)


def _weighted(model: SeverityModel, x: np.ndarray, grade: np.ndarray, steps: int = 3000,
              rate: float = 0.05, shrink: float = 1e-5) -> SeverityModel:
    """Fit weights and thresholds by Adam to rows of features and their grades."""
    above = grade[:, None] > np.arange(TOP_GRADE)
    # The last entries are the first threshold and the steps up to the next ones.
    params = np.concatenate([np.full(x.shape[1], 2.0), [2.0], np.ones(TOP_GRADE - 1)])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        model.weights, rises = params[:x.shape[1]], params[x.shape[1]:]
        model.thresholds = np.cumsum(rises)
        miss = (model.above(x) - above) / len(x)
        down = -miss.sum(axis=0)
        grad = np.concatenate([x.T @ miss.sum(axis=1) + shrink * model.weights,
                               down[::-1].cumsum()[::-1]])
        m += 0.1 * (grad - m)
        v += 0.001 * (grad * grad - v)
        params = params - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
        params[:x.shape[1]] = np.maximum(params[:x.shape[1]], 0)
        params[x.shape[1] + 1:] = np.maximum(params[x.shape[1] + 1:], 0)
    return model


def _summary(texts: pd.Series) -> pd.DataFrame:
    """Least word hashes of each text, and its stems with how often they occur (``stem 1``, ``stem 2``)."""
    words = [words_of(t) for t in texts]
    return pd.DataFrame({"hashes": [list(_least_hashes(w)) for w in words],
                         "stems": [[f"{stem} {times}" for stem, times in stems_of(w)] for w in words]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
        text_col: str = "text", sample: int = SAMPLE) -> SeverityModel:
    """Train on about ``sample`` labelled documents, picked by the hash of their id.

    Texts stay on the executors: the driver gets counts of telling stems, then one row
    of features for each text.  Of several texts with one id the first in order counts,
    of several labels the gravest.  Rows without an id or a label teach nothing.
    """
    summary = F.pandas_udf(_summary, "hashes array<long>, stems array<string>")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1)
    known = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(grade).alias("grade")))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(hashed_sample(known, "id", sample)), "id")
             .groupBy("id", "grade").agg(F.min("text").alias("text")))
    read = staged(texts.select("id", "grade", "text", summary("text").alias("found"))
                  .select("id", "grade", "text", "found.*"), "toxicity-sample")
    different = read.join(read.groupBy("hashes").agg(F.min("id").alias("id")).select("id"), "id", "left_semi")

    is_toxic = (F.col("grade") > 0).cast("long")
    bad, total = different.agg(F.coalesce(F.sum(is_toxic), F.lit(0)), F.count("*")).first()
    if bad in (0, total):
        return _no_model()
    good = total - bad
    counts = (different.select(F.explode("stems").alias("stem"), is_toxic.alias("toxic"))
              .groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
              .where((F.col("a") >= _LEAST_TEXTS)
                     & (_chi_square(F.col("a").cast("double"), F.col("b").cast("double"), bad, good) >= _CHI_SQUARE)))
    stems = telling_stems(((r["stem"].split(" ")[0], r["a"], r["b"]) for r in counts.collect()), bad, good)
    model = SeverityModel(stems, np.zeros(0), np.zeros(0))

    @F.pandas_udf("array<double>")
    def features(batch: pd.Series) -> pd.Series:
        return pd.Series([model.features(t) for t in batch])

    rows = different.select("id", "grade", features("text").alias("x")).toPandas().sort_values("id")
    return _weighted(model, np.array(rows["x"].tolist()).reshape(len(rows), -1), rows["grade"].to_numpy())


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct column: ``severity`` (0 to 2), chance of being toxic at all, most likely ``grade``."""

    @F.pandas_udf("severity double, toxic_score double, grade int")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            x = np.array([model.features(t) for t in batch]).reshape(len(batch), -1)
            above = model.above(x)
            edges = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
            yield pd.DataFrame({"severity": above.sum(axis=1), "toxic_score": above[:, 0],
                                "grade": (edges[:, :-1] - edges[:, 1:]).argmax(axis=1)})

    return judge(text)


def grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic at all."""
    docs = corpus_table(spark, sf_dir, "documents")
    model = fit(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("s")).select(
        "doc_id", (F.col("s.toxic_score") >= 0.5).alias("toxic"), "s.severity", "s.toxic_score",
        "s.grade")
