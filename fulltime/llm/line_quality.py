"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own shape (shares of letter, digit and sign classes, word lengths,
repetition) and that of the lines beside it give the evidence; a transition weight for each pair
of neighbouring states links the lines of a document. Forward and backward messages give each
line's chance of being good, and the mean of these, weighted by line length, is the document's
quality, mapped to a probability by a logistic curve.

Labels exist for documents only, so in training every line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fulltime.llm.batches import blocks, labelled_sample, utf8

BLOCK_BYTES = 1_000_000
CLASSES = 8
N_SHAPES = CLASSES + 4


def byte_classes() -> np.ndarray:
    table = np.full(256, 6, np.uint8)  # other signs
    for k, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b" \t\r\x0b\x0c", b".,;:'\"()-", b"!?")):
        table[list(members)] = k
    table[128:] = 7
    return table


BYTE_CLASSES = byte_classes()


def line_shapes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes and byte lengths of the non-blank lines of some texts, and the line count of each text."""
    lines, per_text = [], []
    for text in texts:
        own = [line for line in text.split(b"\n") if line and not line.isspace()]
        lines += own
        per_text.append(len(own))
    counts = np.array(per_text, np.int64)
    if not lines:
        return np.zeros((0, N_SHAPES), np.float32), np.zeros(0), counts
    length = np.array(list(map(len, lines)), np.int64)
    of_line = np.repeat(np.arange(len(lines)) * CLASSES, length)
    kinds = BYTE_CLASSES[np.frombuffer(b"".join(lines), np.uint8)]
    shares = np.bincount(of_line + kinds, minlength=len(lines) * CLASSES).reshape(-1, CLASSES) / length[:, None]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    rest = np.stack([np.log1p(length) / 8, np.minimum(length / n_words, 40) / 10, distinct / n_words,
                     (distinct / n_words) * np.log1p(n_words) / 5], 1)
    return np.hstack([shares, rest]).astype(np.float32), length.astype(float), counts


def with_neighbours(shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's shape beside those of the lines before and after it in its document, and a constant."""
    n = len(shapes)
    doc = np.repeat(np.arange(len(counts)), counts)
    before, after = np.maximum(np.arange(n) - 1, 0), np.minimum(np.arange(n) + 1, max(n - 1, 0))
    # a line at an end of its document stands in for the missing neighbour
    before = np.where(doc[before] == doc, before, np.arange(n))
    after = np.where(doc[after] == doc, after, np.arange(n))
    return np.hstack([shapes, shapes[before], shapes[after], np.ones((n, 1), np.float32)])


def chain(evidence: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being good, and the expected number of each transition.

    All messages are log-odds of good against bad. Documents advance together, one line a step.
    """
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    first, length = first[order], counts[order]
    longest = int(length[0]) if len(length) else 0
    active = [int(np.searchsorted(-length, -t, "left")) for t in range(longest + 1)]  # documents longer than t
    forward, backward = evidence.astype(float).copy(), np.zeros(len(evidence))

    def passed(odds: np.ndarray, m: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + m[1, 1], m[0, 1]) - np.logaddexp(odds + m[1, 0], m[0, 0])

    for t in range(1, longest):
        at = first[:active[t]] + t
        forward[at] += passed(forward[at - 1], links)
    for t in range(longest - 2, -1, -1):
        at = first[:active[t + 1]] + t
        backward[at] = passed(evidence[at + 1] + backward[at + 1], links.T)
    linked = np.ones(len(evidence), bool)
    linked[first[length > 0]] = False
    at = np.flatnonzero(linked)
    here, there = forward[at - 1], evidence[at] + backward[at]
    joint = np.stack([np.full(len(at), links[0, 0]), links[0, 1] + there, here + links[1, 0],
                      here + links[1, 1] + there], 1)
    joint = np.exp(joint - joint.max(1, keepdims=True)) if len(at) else joint
    expected = (joint / joint.sum(1, keepdims=True)).sum(0).reshape(2, 2) if len(at) else np.zeros((2, 2))
    return 1 / (1 + np.exp(-np.clip(forward + backward, -40, 40))), expected


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    curve: tuple[float, float]

    def mean_goodness(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean chance of the lines being good; NaN without lines."""
        shapes, length, counts = line_shapes(texts)
        good, _ = chain(with_neighbours((shapes - self.mean) / self.scale, counts) @ self.weights, counts, self.links)
        doc = np.repeat(np.arange(len(counts)), counts)
        with np.errstate(invalid="ignore"):
            return np.bincount(doc, good * length, len(counts)) / np.bincount(doc, length, len(counts))

    def score(self, texts: list[bytes]) -> np.ndarray:
        quality = self.mean_goodness(texts)
        scores = 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * log_odds(quality))))
        return np.where(np.isnan(quality), 0.0, scores)


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 200, rate: float = 0.05,
        penalty: float = 1e-3) -> QualityModel:
    """Maximise the conditional likelihood of the lines' labels by gradient ascent with adaptive steps.

    Without any line to learn from, every line is as likely good as bad.
    """
    shapes, _, counts = line_shapes(texts)
    if not len(shapes):
        size = 3 * N_SHAPES + 1
        return QualityModel(np.zeros(N_SHAPES), np.ones(N_SHAPES), np.zeros(size), np.zeros((2, 2)), (0.0, 1.0))
    mean, scale = shapes.mean(0), shapes.std(0) + 1e-3
    x = with_neighbours((shapes - mean) / scale, counts)
    y = np.repeat(labels, counts).astype(float)
    linked = np.maximum(counts - 1, 0)
    seen = np.diag([float(linked[labels == 0].sum()), float(linked[labels == 1].sum())])
    theta = np.zeros(x.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, expected = chain(x @ theta[:-4], counts, theta[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - good), (seen - expected).ravel()]) / len(x) - penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(mean, scale, theta[:-4], theta[-4:].reshape(2, 2), (0.0, 1.0))
    model.curve = logistic_curve(log_odds(model.mean_goodness(texts)[counts > 0]), labels[counts > 0])
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope that map ``x`` to the chance of label 1 (Newton's method, lightly penalised)."""
    a, design = np.array([0.0, 1.0]), np.stack([np.ones(len(x)), x], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        a = a + np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * (a - [0.0, 1.0]))
    return float(a[0]), float(a[1])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 20_000) -> QualityModel:
    """Learn from at most ``max_documents`` labelled documents of up to ``max_chars`` characters."""
    rows = labelled_sample(docs, labels, "quality", max_documents, max_chars).collect()
    rows.sort(key=lambda r: (r.label, r.text))
    return fit([r.text.encode() for r in rows], np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the chance that the document is good, from its whole text.

    A null, empty or blank text scores 0. A column of ``docs`` that is already called ``column``
    is replaced. One pass, without a shuffle.
    """
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            scores = [model.score(texts[a:b]) for a, b in blocks([len(t) for t in texts], BLOCK_BYTES)]
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             [*batch.schema.names, column])

    return kept.mapInArrow(score, schema)
