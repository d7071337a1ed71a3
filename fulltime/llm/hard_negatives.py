"""Hard negatives for contrastive training, from exact scores by table lookup (Four Russians).

An anchor's components are taken in groups of eight, and the sums of all 256 subsets of a group are
worked out once. A candidate's components are cut into bit planes, eight components to a byte. Each
byte is the number of a subset, so a plane's part of the score is one lookup a group; planes are
joined by doubling. No product of two components is ever formed, and scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.llm.vector_blocks import NONE_YET, Best, answer_chunks, extent, matrix, meet, one_per_id, ranked
from fulltime.operators.materialize import materialize

ANCHORS_AT_ONCE = 64
CANDIDATES_AT_ONCE = 1 << 11


def bit_planes(rows: np.ndarray, low: int, bits: int) -> np.ndarray:
    """[plane, group, row]: bytes of bit ``plane`` of eight components each, counted from ``low``, highest first."""
    above = (rows.astype(np.int64) - low).astype(np.uint64)
    return np.stack([np.packbits((above >> np.uint64(p)).astype(np.uint8) & 1, axis=1, bitorder="little").T
                     for p in range(bits - 1, -1, -1)])


def subset_sums(anchors: np.ndarray, number: type) -> np.ndarray:
    """[group, subset, anchor]: sums over all subsets of each eight components."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), number)
    parts[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), number)
    for b in range(8):
        sums[:, 1 << b:2 << b] = sums[:, :1 << b] + parts[b::8, None]
    return sums


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[row, anchor]: inner products of the anchors with the rows counted from their low."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for plane in planes:
        total += total
        for group, subsets in zip(sums, plane):
            np.take(group, subsets, axis=0, out=looked_up, mode="clip")
            total += looked_up
    return total


class Candidates:
    """A chunk of rows as bit planes, ordered by label."""

    def __init__(self, chunk: pa.Table, width: int, most: int):
        labels = chunk.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.low = chunk.column("id").to_numpy()[order], labels[order], -most
        self.planes = bit_planes(matrix(chunk.column("vector"), width)[order], self.low, max(1, (2 * most).bit_length()))
        self.number = np.int32 if width * most * (4 * most + 2) < 1 << 31 else np.int64

    def scores(self, anchors: np.ndarray, start: int, stop: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Scores of some rows with the anchors, a part of the rows at a time."""
        sums = subset_sums(anchors, self.number)
        shift = (self.low * anchors.astype(np.int64).sum(1)).astype(self.number)
        for at in range(start, stop, CANDIDATES_AT_ONCE):
            part = slice(at, min(at + CANDIDATES_AT_ONCE, stop))
            yield part, score(sums, self.planes[:, :, part]) + shift


def nearest_of_label(rows: Candidates, ids: np.ndarray, anchors: np.ndarray, label: int, k: int) -> Best:
    """The ``k`` best other rows of the anchors' label."""
    best = Best(len(anchors), k)
    for part, scores in rows.scores(anchors, *np.searchsorted(rows.labels, [label, label + 1])):
        r, a = np.nonzero(scores >= best.worst())
        others = rows.ids[part][r] != ids[a]
        best.offer(a[others], scores[r, a][others].astype(np.int64), rows.ids[part][r[others]])
    return best


def below_positives(rows: Candidates, anchors: np.ndarray, labels: np.ndarray, positives: np.ndarray, k: int,
                    percent: int) -> Best:
    """The ``k`` best rows of other labels for each anchor and positive, within ``percent`` of its score."""
    n = positives.shape[1]
    best = Best(positives.size, k)
    # a share of a score under zero lies above it, so such a positive has no negatives
    lowest = np.where(positives >= 0, positives * percent, -NONE_YET)
    for part, scores in rows.scores(anchors, 0, len(rows.ids)):
        scaled = scores.astype(np.int64) * 100
        r, a = np.nonzero((scaled >= lowest.min(1)) & (rows.labels[part, None] != labels))
        for nth in range(n):
            own, found = positives[a, nth], scaled[r, a]
            fits = (found >= lowest[a, nth]) & (found <= own * 100) & (found // 100 >= best.worst()[a * n + nth])
            best.offer(a[fits] * n + nth, found[fits] // 100, rows.ids[part][r[fits]])
    return best


def mine_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables have an ``id``, an integer ``label`` and a ``vector`` of whole numbers; other columns are ignored.
    Scores are inner products with the anchor, equal ones by smaller id. An anchor's positives are the first
    ``positives`` other rows of its label; their negatives the first ``negatives`` rows of other labels that
    score no higher than the positive and at least ``percent`` of it. Where there are fewer, all are returned.
    Rows that lack an id, a label or a vector take no part, and of rows that share an id the smallest counts.
    A shorter vector counts as one with zeros at its end. Components of more than 23 bits, and
    scores that could exceed 53, raise an error.
    """
    known = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    rows, anchors = (t.where(known).select("id", "label", "vector") for t in (rows, anchors))
    (count, width, most), (_, anchor_width, anchor_most) = extent(rows), extent(anchors)
    width, most, anchors = max(width, anchor_width), max(most, anchor_most), one_per_id(anchors)

    def index(chunk: pa.Table) -> Candidates:
        return Candidates(chunk, width, most)

    def find_positives(chunk: Candidates, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        vectors = matrix(batch.column("vector"), width)
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            for start in range(0, len(own), ANCHORS_AT_ONCE):
                some = own[start:start + ANCHORS_AT_ONCE]
                which, found, scores = nearest_of_label(chunk, ids[some], vectors[some], label, positives).found()
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[some][which], found, scores)],
                                                 ["anchor_id", "id", "score"])

    def find_negatives(chunk: Candidates, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        vectors, wanted = matrix(batch.column("vector"), width), batch.column("positive_scores").to_pylist()
        # fewer positives than asked for: a score under zero has no negatives
        own = np.array([w + [-1] * (positives - len(w)) for w in wanted], np.int64)
        for start in range(0, len(ids), ANCHORS_AT_ONCE):
            some = slice(start, start + ANCHORS_AT_ONCE)
            which, found, scores = below_positives(
                chunk, vectors[some], labels[some], own[some], negatives, percent).found()
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (ids[some][which // positives], (which % positives).astype(np.int32), found, scores)],
                ["anchor_id", "nth", "id", "score"])

    near = ranked(meet(rows, anchors, count * width).mapInArrow(
        answer_chunks(index, find_positives), "anchor_id long, id long, score long"), ["anchor_id"], positives)
    # at most ``positives`` entries for each anchor
    chosen = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")), "id")
    chosen = materialize(chosen, "positives")
    asked = chosen.select("id", "label", "vector", F.col("positives.score").alias("positive_scores"))
    hard = ranked(meet(rows, asked, count * width).mapInArrow(
        answer_chunks(index, find_negatives), "anchor_id long, nth int, id long, score long"), ["anchor_id", "nth"], negatives)
    named = chosen.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("nth", "positive"))
    return hard.join(named, ["anchor_id", "nth"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
