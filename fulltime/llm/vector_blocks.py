"""Exact scores of whole-number vectors: a stated set of queries meets all rows, chunk by chunk.

Rows are dealt over chunks by a hash of their id, so no vector, label or cluster can fill one. A chunk is
one task: it holds its rows, of bounded size, and every query streams past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.operators.dedup import rank_within

CHUNK_VALUES = 1 << 26
QUERIES_AT_ONCE = 1024
NONE_YET = -(1 << 62)


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda v: F.abs(v) < float("inf")), F.lit(False))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, worked out in double precision."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """List values as rows of ``width`` numbers; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def extent(rows: DataFrame) -> tuple[int, int, int]:
    """Number of rows, longest vector and largest component; fails where scores could not be exact."""
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    count, width, most = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(largest.cast("long"))).first()
    if (most or 0) >= 1 << 23 or (width or 0) * (most or 0) ** 2 >= 1 << 53:
        raise OverflowError(f"products of {width} components up to {most} cannot be added exactly")
    return count, width or 0, most or 0


def one_per_id(rows: DataFrame) -> DataFrame:
    """The smallest row of each id."""
    others = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")


def meet(rows: DataFrame, queries: DataFrame, values: int) -> DataFrame:
    """The rows in chunks of about ``CHUNK_VALUES`` of the ``values`` numbers, each followed by all queries.

    Both have an ``id`` and a ``vector``; columns that only one of them has are null in the other.
    """
    chunks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-values // CHUNK_VALUES))
    dealt = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(False).alias("asks"))
    asked = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(True).alias("asks"))
    order = ["asks", "id", *(c for c in rows.columns if c != "id")]
    return dealt.unionByName(asked, allowMissingColumns=True).repartitionById(
        chunks, F.col("chunk")).sortWithinPartitions(*order)


def answer_chunks(index: Callable, answer: Callable) -> Callable:
    """A function for ``mapInArrow`` over what ``meet`` returns.

    ``index`` takes a chunk's rows, one per id, as a table; ``answer`` takes its result and some queries
    and yields batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, indexed = [], None
        for batch in batches:
            first = batch.num_rows - int(np.count_nonzero(batch.column("asks").to_numpy(zero_copy_only=False)))
            if first:
                held.append(batch.slice(0, first))
            if first < batch.num_rows and held:
                table = pa.Table.from_batches(held)
                ids = table.column("id").to_numpy()
                indexed, held = index(table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))), []
            if indexed is not None:
                for start in range(first, batch.num_rows, QUERIES_AT_ONCE):
                    yield from answer(indexed, batch.slice(start, QUERIES_AT_ONCE))

    return run


class Best:
    """The ``k`` highest scores of each of ``n`` searches so far, equal scores by smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE_YET), np.zeros((n, k), np.int64)

    def worst(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        own, k = np.unique(which), self.scores.shape[1]
        which = np.concatenate([which, np.repeat(own, k)])
        scores = np.concatenate([scores, self.scores[own].ravel()])
        ids = np.concatenate([ids, self.ids[own].ravel()])
        order = np.lexsort((ids, -scores, which))
        starts = np.searchsorted(which[order], own)
        kept = order[starts[:, None] + np.arange(k)]
        self.scores[own], self.ids[own] = scores[kept], ids[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, id, score) of everything kept."""
        which, rank = np.nonzero(self.scores > NONE_YET)
        return which, self.ids[which, rank], self.scores[which, rank]


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key over all chunks, with their ``rank``."""
    return rank_within(found, keys, [F.desc("score"), F.asc("id")], "rank").where(F.col("rank") <= k)
