"""Exact top-k search by inner product with two cover trees.

In a chunk of rows and in a block of queries, a node's children lie more than half its radius apart and
cover all its points within that distance. Both trees are walked together: a pair of nodes is left out
when even their best aligned points, by the radii, score below the worst kth score that the node's
queries have so far. Points that have no inner structure stay together and are compared by one matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.llm.vector_blocks import Best, answer_chunks, extent, matrix, meet, one_per_id, ranked

LEAF_ROWS = 64
MOST_CHILDREN = 1024
TRIED_CHILDREN = 64  # from here on children must hold LEAST_ROWS on average, or the node is not divided
LEAST_ROWS = 16
COMPARED_AT_ONCE = 1 << 13


class Node:
    """Some points within ``radius`` of ``centre``; the children's centres and radii lie side by side."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.members, self.centre = members, points[members[0]].astype(np.float64)
        self.length = np.linalg.norm(self.centre)
        self.radius = distances(points, members).max()
        self.children = [Node(points, own) for own in divide(points, members, self.radius / 2)]
        self.centres = np.array([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])
        self.lengths = np.array([c.length for c in self.children])

    def bounds(self, other: Node) -> np.ndarray:
        """The highest score that a point of each child can have with one of ``other``."""
        return (self.centres @ other.centre + self.radii * other.length + other.radius * self.lengths
                + self.radii * other.radius)


def distances(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Distance of every member from the first one."""
    gaps = points[members] - points[members[0]]
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps, dtype=np.float64))


def divide(points: np.ndarray, members: np.ndarray, reach: float) -> list[np.ndarray]:
    """Members by the first centre within ``reach``; none if they are few, equal or without structure."""
    if len(members) <= LEAF_ROWS or reach == 0:
        return []
    groups, rest, held = [], members, 0
    while len(rest):
        if len(groups) == MOST_CHILDREN or len(groups) >= TRIED_CHILDREN and held < LEAST_ROWS * len(groups):
            return []
        near = distances(points, rest) <= reach
        groups.append(rest[near])
        held, rest = held + len(groups[-1]), rest[~near]
    return groups


def search(asked: np.ndarray, asked_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, tree: Node, k: int) -> Best:
    """The ``k`` points with the highest score for each query, its own id left out."""
    best = Best(len(asked), k)
    pairs = [(np.inf, Node(asked, np.arange(len(asked))), tree)]
    while pairs:
        bound, queries, rows = pairs.pop()
        if bound < best.worst()[queries.members].min() - 0.5:  # scores are whole numbers
            continue
        if queries.children and (queries.radius >= rows.radius or not rows.children):
            found = [(b, q, rows) for b, q in zip(queries.bounds(rows), queries.children)]
        elif rows.children:
            found = [(b, queries, r) for b, r in zip(rows.bounds(queries), rows.children)]
        else:
            compare(best, asked, asked_ids, queries.members, points, ids, rows.members)
            continue
        pairs += sorted(found, key=lambda pair: pair[0])  # the most promising pair comes next
    return best


def compare(best: Best, asked: np.ndarray, asked_ids: np.ndarray, queries: np.ndarray, points: np.ndarray,
            ids: np.ndarray, rows: np.ndarray) -> None:
    k = best.scores.shape[1]
    for start in range(0, len(rows), COMPARED_AT_ONCE):
        part = rows[start:start + COMPARED_AT_ONCE]
        scores = asked[queries] @ points[part].T
        least = best.worst()[queries]
        if len(part) > k:  # one of the k + 1 highest can be the query itself
            least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
        q, r = np.nonzero(scores >= least[:, None])
        others = asked_ids[queries[q]] != ids[part[r]]
        q, r = q[others], r[others]
        best.offer(queries[q], scores[q, r].astype(np.int64), ids[part[r]])


def top_matches(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product with each query.

    Both tables have an ``id`` and a ``vector`` of whole numbers; other columns are ignored. Equal scores are
    ranked by smaller id. The row with the query's own id is left out. Rows without an id or a vector take
    no part, and of rows that share an id the smallest vector counts. A shorter vector counts as one with
    zeros at its end. A query with fewer than ``k`` other rows gets them all. Components of more than
    23 bits, and scores that could exceed 53, raise an error.
    """
    known = F.col("id").isNotNull() & F.col("vector").isNotNull()
    rows, queries = (t.where(known).select("id", "vector") for t in (rows, queries))
    (count, width, most), (_, asked_width, asked_most) = extent(rows), extent(queries)
    width, most = max(width, asked_width), max(most, asked_most)
    number = np.float32 if width * most**2 < 1 << 24 else np.float64  # exact for all sums on the way

    def index(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, Node]:
        points = matrix(chunk.column("vector"), width).astype(number)
        return chunk.column("id").to_numpy(), points, Node(points, np.arange(len(points)))

    def answer(indexed: tuple, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, points, tree = indexed
        asked_ids = batch.column("id").to_numpy()
        asked = matrix(batch.column("vector"), width).astype(number)
        which, found, scores = search(asked, asked_ids, points, ids, tree, k).found()
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (asked_ids[which], found, scores)],
                                         ["query_id", "id", "score"])

    found = meet(rows, one_per_id(queries), count * width).mapInArrow(
        answer_chunks(index, answer), "query_id long, id long, score long")
    return ranked(found, ["query_id"], k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
