"""Language identification by a small convolutional network over bytes.

The network embeds each byte, slides filters of several widths over windows of
fixed length, keeps each filter's largest answer in a window and turns those
into language scores.  It is trained here, in numpy, on a bounded sample of
labelled documents.  A text is judged whole: all its windows are scored in
batches and their log probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .corpus import corpus_table

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
EMBEDDING = 8
#: Labelled documents per language the network is fitted on, and windows of each.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_WINDOWS = 4
UNDETERMINED = "und"
_BATCH = 256


def windows_of(text: str) -> np.ndarray:
    """Bytes of the lower-cased text in rows of ``WINDOW``, the last filled with spaces."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    full = np.full(-(-max(len(raw), 1) // WINDOW) * WINDOW, 32, dtype=np.uint8)
    full[:len(raw)] = raw
    return full.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Embedding, filters (narrow ones are zero at their far end) and output layer."""

    languages: list[str]
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng, count = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        shape = (max(WIDTHS) * EMBEDDING, count)
        net = cls(languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype("f4"),
                  rng.normal(0, 0.3, shape).astype("f4") * cls.mask(), np.zeros(count, "f4"),
                  rng.normal(0, 0.1, (count, len(languages))).astype("f4"),
                  np.zeros(len(languages), "f4"))
        return net

    @staticmethod
    def mask() -> np.ndarray:
        reach = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None]
        return (reach < np.repeat(WIDTHS, FILTERS)[None, :]).astype("f4")

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters, span = self.embed[windows], WINDOW - max(WIDTHS) + 1
        patches = np.concatenate([letters[:, k:k + span] for k in range(max(WIDTHS))], axis=2)
        return patches, patches @ self.filters

    def log_probs(self, windows: np.ndarray) -> np.ndarray:
        scores = []
        for at in range(0, len(windows), _BATCH):
            answers = self._pooled(windows[at:at + _BATCH])[1].max(axis=1)
            scores.append(np.maximum(answers + self.bias, 0) @ self.out + self.out_bias)
        logits = np.concatenate(scores)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        patches, answers = self._pooled(windows)
        rows, cols = np.arange(len(windows))[:, None], np.arange(self.filters.shape[1])[None, :]
        best = answers.argmax(axis=1)
        hidden = np.maximum(answers[rows, best, cols] + self.bias, 0)
        logits = hidden @ self.out + self.out_bias
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        probs[np.arange(len(target)), target] -= 1
        probs /= len(target)
        back = (probs @ self.out.T) * (hidden > 0)
        chosen = patches[rows, best]  # window, filter, patch
        d_filters = np.einsum("nfp,nf->pf", chosen, back) * self.mask()
        d_patches = back[:, :, None] * self.filters.T[None]
        reach = np.arange(max(WIDTHS))
        places = windows[rows[:, :, None], best[:, :, None] + reach]
        d_embed = np.zeros_like(self.embed)
        np.add.at(d_embed, places, d_patches.reshape(*best.shape, len(reach), EMBEDDING))
        return [d_embed, d_filters, back.sum(0), hidden.T @ probs, probs.sum(0)]


def spread_windows(text: str) -> bytes:
    """``SAMPLE_WINDOWS`` windows spread evenly over the whole text (fewer if it is short)."""
    windows = windows_of(text)
    return windows[np.unique(np.linspace(0, len(windows) - 1, SAMPLE_WINDOWS).astype(int))].tobytes()


def train(samples: list[bytes], labels: list[str], steps: int = 400, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork | None:
    """Fit a network by Adam on the sampled windows of each text; None without examples."""
    languages = sorted(set(labels))
    if not languages:
        return None
    rows = [np.frombuffer(s, dtype=np.uint8).reshape(-1, WINDOW) for s in samples]
    windows = np.concatenate(rows)
    target = np.repeat([languages.index(label) for label in labels], [len(r) for r in rows])
    net, rng = ByteNetwork.fresh(languages, seed), np.random.default_rng(seed)
    weights = [net.embed, net.filters, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Each language is drawn equally often, however many examples it has.
    share = 1 / np.bincount(target, minlength=len(languages))[target]
    for step in range(1, steps + 1):
        chosen = rng.choice(len(target), size=batch, p=share / share.sum())
        for w, m, v, g in zip(weights, first, second, net.gradients(windows[chosen], target[chosen])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``SAMPLE_PER_LANGUAGE`` different texts of each language, picked by hash."""

    @F.pandas_udf("binary")
    def spread(texts: pd.Series) -> pd.Series:
        return pd.Series([spread_windows(t) for t in texts], dtype=object)

    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                             F.xxhash64(text_col).alias("pick")).where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    # One row per language, as many as the network has outputs.  The least hashes of a
    # language are surely below twice their expected bound, so few rows are ranked.
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("pick").alias("texts"))
    place = F.col("pick") / float(1 << 64) + 0.5
    low = (usable.select("lang", "pick").join(F.broadcast(sizes), "lang")
           .where(place * F.col("texts") < 2 * SAMPLE_PER_LANGUAGE))
    nth = F.row_number().over(W.partitionBy("lang").orderBy("pick"))
    picked = (low.select("lang", "pick").distinct().withColumn("nth", nth)
              .where(F.col("nth") <= SAMPLE_PER_LANGUAGE).drop("nth"))
    sample = (usable.join(F.broadcast(picked), ["lang", "pick"])
              .select("lang", "pick", spread("text").alias("windows"))
              .dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").toPandas())
    return train(sample["windows"].tolist(), sample["lang"].tolist())


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """Struct column (``lang``, ``score``) of a text column.

    A text without letters (or NULL) is undetermined with score 0.  If no network
    could be trained, other texts have a NULL language.  The column is marked as
    nondeterministic, though it isn't, so that Spark never judges a text twice
    when both a filter and a result use it.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                if not text or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0))
                    continue
                if network is None:
                    rows.append((None, 0.0))
                    continue
                mean = network.log_probs(windows_of(text)).mean(axis=0, dtype=np.float64)
                probs = np.exp(mean - mean.max())
                best = int(probs.argmax())
                rows.append((network.languages[best], float(probs[best] / probs.sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return predict.asNondeterministic()(text)


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = corpus_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       identify(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
