"""Toxicity of documents from a linear classifier over character n-grams.

A text's features are the n-grams of 3 to 7 characters that occur in its lower-cased form, hashed
into a fixed table. Each is scaled by its naive Bayes log-count ratio: the logarithm of how much
more often it occurs in toxic than in other labelled documents. A logistic regression on the
scaled features gives the weights, so n-grams that are as common in both kinds weigh little from
the start. N-grams whose presence hardly depends on the label are left out before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fulltime.llm.batches import labelled_sample, utf8

TABLE_BITS = 20
ORDERS = (3, 4, 5, 6, 7)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """For each order, the table slots of all n-grams of a text in reading order."""
    codes = np.frombuffer(f" {text.lower()} ".replace("\n", " ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    rolling = codes
    for order in range(2, ORDERS[-1] + 1):
        if len(codes) < order:
            return
        rolling = (rolling[:-1] * MULTIPLIER) ^ codes[order - 1:]
        if order >= ORDERS[0]:
            yield ((rolling * MULTIPLIER) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def features(text: str) -> np.ndarray:
    """The distinct slots that a text's n-grams take."""
    slots = list(ngram_slots(text))
    return np.unique(np.concatenate(slots)) if slots else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per slot, the scale times the learned weight
    intercept: float

    def score(self, text: str) -> float:
        found = [slots[self.weights[slots] != 0] for slots in ngram_slots(text)]
        odds = self.intercept
        if found:
            odds += float(self.weights[np.unique(np.concatenate(found))].sum())
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def dependence(toxic: np.ndarray, other: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    """Twice the log-likelihood ratio between label-dependent and label-independent presence."""
    def fitted(k: np.ndarray, n: float, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-9, 1 - 1e-9)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    both = (toxic + other) / (n_toxic + n_other)
    return 2 * (fitted(toxic, n_toxic, toxic / max(n_toxic, 1)) + fitted(other, n_other, other / max(n_other, 1))
                - fitted(toxic, n_toxic, both) - fitted(other, n_other, both))


def fit(texts: list[str], labels: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-3,
        least: float = 8.0) -> ToxicityModel:
    """Learn from labelled texts; n-grams with a ``dependence`` on the label below ``least`` are left out.

    Without texts to learn from, every text is as likely toxic as not.
    """
    size = 1 << TABLE_BITS
    if not texts:
        return ToxicityModel(np.zeros(size, np.float32), 0.0)
    sets = [features(t) for t in texts]
    toxic, other = np.zeros(size), np.zeros(size)
    for own, label in zip(sets, labels):
        (toxic if label else other)[own] += 1
    n_toxic, n_other = float(labels.sum()), float((1 - labels).sum())
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))
    used = dependence(toxic, other, n_toxic, n_other) >= least
    sets = [own[used[own]] for own in sets]
    slot = np.concatenate(sets)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    names, column = np.unique(slot, return_inverse=True)
    scale = ratio[names]
    value = scale[column]
    weights, intercept = np.zeros(len(names)), float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        odds = intercept + np.bincount(doc, value * weights[column], len(sets))
        error = labels - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = np.append(np.bincount(column, value * error[doc], len(names)) / len(sets) - penalty * weights,
                          error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
        weights, intercept = weights + move[:-1], intercept + move[-1]
    table = np.zeros(size, np.float32)
    table[names] = scale * weights
    return ToxicityModel(table, float(intercept))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn from at most ``max_documents`` labelled documents of up to ``max_chars`` characters."""
    rows = labelled_sample(docs, labels, "toxic", max_documents, max_chars).collect()
    rows.sort(key=lambda r: (r.label, r.text))
    return fit([r.text for r in rows], np.array([r.label for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the chance that the document is toxic, from its whole text.

    A null or empty text gets the chance that the model gives without any evidence. A column of
    ``docs`` that is already called ``column`` is replaced. One pass, without a shuffle.
    """
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.decode("utf-8", "replace")) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, column])

    return kept.mapInArrow(score, schema)
