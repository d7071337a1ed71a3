"""Whitening of vectors: their main components at unit variance, from exact sums over bit planes.

The vectors are whole numbers. In a block of rows every component is counted from the block's least one
and cut into bit planes, and each plane is packed across the rows, 64 rows to a word. The sum of the
products of two components is then the weighted count of the bits that their planes share. Such sums
are exact, whatever the number of rows and the order in which they are added. They are centred as
integers, and only the finished covariance becomes floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.llm.vector_blocks import extent, matrix

NO_VARIANCE = 1e-12  # share of all variance below which a direction counts as constant


@dataclass
class Whitening:
    """What scales vectors: ``axes`` turn centred ones into components of variance one.

    ``shares`` are the components' parts of all variance. A component that is constant has neither.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    shares: np.ndarray
    identity_error: float | None


def block_sums(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of every component and of the products of every pair (the upper triangle)."""
    n, width, low = *rows.shape, int(rows.min())
    above = (rows.astype(np.int64) - low).T
    bits = max(1, int(above.max()).bit_length())
    planes = np.zeros((width, bits, -(-n // 64) * 64), np.uint8)
    planes[:, :, :n] = (above[:, None] >> np.arange(bits)[:, None]) & 1
    words = np.packbits(planes, axis=2).view(np.uint64)
    weights = 1 << np.arange(bits, dtype=np.int64)
    sums = np.bitwise_count(words).sum(2, dtype=np.int64) @ weights
    products = np.zeros((width, width), np.int64)
    for i in range(width):
        for weight, plane in zip(weights, words[i]):
            products[i, i:] += weight * (np.bitwise_count(plane & words[i:]).sum(2, dtype=np.int64) @ weights)
    return sums + n * low, np.triu(products + low * (sums[:, None] + sums) + n * low * low)


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sums, products = block_sums(matrix(batch.column("vector"), len(batch.column("vector")[0])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.list_(pa.int64())) for v in ([batch.num_rows, *sums], products[np.triu_indices(len(sums))])],
                ["sums", "products"])


def added(blocks: DataFrame, column: str) -> list[int]:
    """Sums over all blocks, position by position; as many as a covariance has, whatever the rows."""
    found = blocks.select(F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    return [int(r["total"]) for r in found.orderBy("pos").collect()]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Learn from the ``vector`` column of rows of one length; None if there are no rows or no components."""
    blocks = distinct.select("vector").mapInArrow(add_blocks, "sums array<bigint>, products array<bigint>")
    count, *sums = added(blocks, "sums") or [0]
    if not sums:
        return None
    width = len(sums)
    centred = np.zeros((width, width), object)
    for i, j, product in zip(*np.triu_indices(width), added(blocks, "products")):
        centred[i, j] = centred[j, i] = count * product - sums[i] * sums[j]
    covariance = (centred / count**2).astype(np.float64)  # quotients of integers, each rounded once
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1][:components], axes[:, ::-1][:, :components]
    total = np.trace(covariance)
    varies = spread > NO_VARIANCE * total
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = np.where(varies, axes / np.sqrt(np.where(varies, spread, 1)), np.nan)
        shares = np.where(varies, spread / total, np.nan)
    kept = axes[:, varies]
    error = np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max() if varies.any() else None
    return Whitening(count, sums, axes, shares, error)


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every row and component.

    ``rows`` has an ``id`` and a ``vector`` of whole numbers; other columns are ignored. The whitening is learned
    from each distinct vector once: ``n`` of them. ``component`` counts from 1, by falling variance; vectors
    shorter than ``components`` have fewer. ``whitened`` is the row's value on it, with mean 0 and variance 1
    over the distinct vectors, and ``explained`` its part of all variance; both are null for a component
    without variance. ``deviation`` is n² times the squared distance from the mean, exact. ``identity_error``
    is how far the covariance of ``whitened`` is from the identity at most.

    Rows without a vector are left out; repeated rows and rows without an id are returned like others. A
    shorter vector counts as one with zeros at its end. Components of more than 23 bits raise an error.
    """
    rows = rows.where(F.col("vector").isNotNull()).select("id", "vector")
    _, width, most = extent(rows)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    rows = rows.select("id", F.when(F.size("vector") == width, F.col("vector")).otherwise(filled).alias("vector"))
    schema = ("id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(rows.select("vector").distinct(), components) if width else None
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    fits = width * (2 * model.count * most) ** 2 < 1 << 63
    number = np.int64 if fits else object

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, parts = np.array(model.sums, number), model.axes.shape[1]
        mean = np.array([s / model.count for s in model.sums])
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            deviation = ((vectors.astype(number) * model.count - sums) ** 2).sum(1)
            deviation = pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0))
            values = (vectors - mean) @ model.axes
            row, part = np.divmod(np.arange(len(vectors) * parts), parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array((part + 1).astype(np.int32)),
                 pa.array(np.full(len(row), model.count)), deviation.take(pa.array(row)),
                 pa.array(values.ravel(), from_pandas=True), pa.array(model.shares[part], from_pandas=True),
                 pa.array([model.identity_error] * len(row), pa.float64())],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)
