"""Near-duplicate vectors through learned binary codes, with the original vectors deciding.

Iterative quantisation learns a rotation of the principal components whose signs split the vectors
evenly and lose little of them. The signs depend on directions from the origin, as the cosine does, so
near vectors get near codes however alike all vectors are. The bits are cut into chunks, one hash table
each: two vectors whose codes differ in fewer bits than there are tables agree in at least one chunk
(multi-index hashing). Chunks grow with the number of vectors, so that chance seldom puts two of them
into one entry, and rotations are added until a pair at the threshold is missed once in a million times.
Vectors that share a chunk and a label are compared by cosine in double precision.

Equal vectors are one class with a weight. A full table entry is divided into blocks and each pair
of blocks is compared by itself. Links are counted where they are found and not listed: a pair counts
in the first table in which it agrees, and a block pair returns one connecting edge per vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.operators.graph import connected_components
from fulltime.operators.materialize import materialize

MISSED = 1e-6
BLOCK_ROWS = 256
WIDTHS_AT_ONCE = 50


def learn_codes(sample: np.ndarray, seed: int, steps: int = 40) -> np.ndarray:
    """Projection of iterative quantisation: alternate between codes and the best rotation."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    reduced = sample @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
        rotation = (left @ right).T
    return axes @ rotation


def plan_tables(count: int, width: int, least: float) -> tuple[int, int]:
    """Bits of a chunk for ``count`` vectors, and the rotations that find nearly all pairs at the threshold."""
    bits = min(width, max(8, count.bit_length()), 30)
    agree = (1 - np.arccos(min(least, 1)) / np.pi) ** bits
    tables = 1 if agree == 1 else np.log(MISSED) / np.log(1 - agree)
    return bits, int(np.ceil(tables / (width // bits)))


def chunks(vectors: np.ndarray, codes: list[np.ndarray], bits: int) -> np.ndarray:
    """Each vector's entry in every table."""
    tables = []
    for projection in codes:
        signs = vectors @ projection > 0
        for start in range(0, signs.shape[1] - bits + 1, bits):
            tables.append(signs[:, start:start + bits] @ (1 << np.arange(bits)))
    return np.stack(tables, 1).astype(np.int32)


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def can_link() -> Column:
    """Whether a row has an id, a label and a usable vector; false or null if not."""
    usable = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    ) & F.exists("embedding", lambda v: v != 0)
    return usable & F.col("vec_id").isNotNull()


def classes_of(vectors: DataFrame) -> DataFrame:
    """Rows with usable vectors and labels, each with the key of its class of equal ones."""
    return vectors.where(can_link()).select(
        "vec_id", "label", "embedding", F.xxhash64(F.lit(1), "embedding").alias("h1"),
        F.xxhash64(F.lit(2), "embedding").alias("h2"))


def compare(ids: np.ndarray, weights: np.ndarray, rows: np.ndarray, entries: np.ndarray, table: int,
            block: np.ndarray, low: int, high: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Link weights of some vectors in one table entry, and the smallest id each is connected to."""
    first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
    a, b = np.nonzero(rows[first] @ rows[second].T >= least)
    a, b = first[a], second[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    earlier = (entries[a, :table] == entries[b, :table]).any(1)
    a, b = a[~earlier], b[~earlier]
    n = len(ids)
    linked = np.bincount(a, weights[b], n) + np.bincount(b, weights[a], n)
    root = ids.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    return linked.astype(np.int64), root


def link_vectors(vectors: DataFrame, least: float = 0.98, sample_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when their labels are equal and not null and their cosine is at least ``least``. A
    vector that is null, zero or has null or non-finite components links with nothing and is its own
    component, as is a row without an id (null throughout). Repeated rows link with one another.
    Vectors of different lengths never link. Codes are learned from at most ``sample_rows`` vectors;
    every row is indexed.
    """
    usable = materialize(classes_of(vectors), "vectors")
    classes = materialize(usable.groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min("embedding").alias("embedding")
    ).withColumn("width", F.size("embedding")), "classes")
    # lengths that only one vector of a label has cannot link
    shared = classes.groupBy("width", "label").count().where("count > 1").select("width").distinct().orderBy("width")
    found = vectors.sparkSession.createDataFrame([], "id long, n long, root long")
    for nth, (width,) in enumerate(shared.collect(), 1):
        found = found.unionByName(links_of_width(classes.where(F.col("width") == width), least, sample_rows))
        if nth % WIDTHS_AT_ONCE == 0:
            found = materialize(found, "links")
    found = materialize(found, "links")
    totals = found.groupBy("id").agg(F.sum("n").alias("others"))
    parts = connected_components(found.where("id != root"), "id", "root")
    named = classes.join(totals, "id", "left").join(parts.withColumnRenamed("vertex", "id"), "id", "left").select(
        "label", "h1", "h2", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(named, ["label", "h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(can_link(), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def links_of_width(classes: DataFrame, least: float, sample_rows: int) -> DataFrame:
    """(id, n, root) from every compared block pair: link weight, and an id of the same component."""
    rows = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("embedding").collect()
    sample = np.array([r[0] for r in rows], np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    bits, rotations = plan_tables(classes.count(), sample.shape[1], least)
    codes = [learn_codes(sample, seed) for seed in range(rotations)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = chunks(unit_rows(batch.column("embedding")), codes, bits)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(entries.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "entries"])

    coded = materialize(classes.select("id", "label", "weight", "embedding").mapInArrow(
        encode, "id long, label int, weight long, embedding array<float>, entries array<int>"), "codes")
    entry = ["label", "table", "entry"]
    placed = coded.select("id", "label", F.posexplode("entries").alias("table", "entry"))
    sizes = placed.groupBy(*entry).count().where("count > 1")
    # a full entry is divided: each vector goes to every pair of blocks that holds its own
    n_blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    paired = placed.join(sizes, entry).withColumn("blocks", n_blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", *entry, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    group = [*entry, "low", "high"]
    gathered = paired.join(coded.drop("label"), "id").repartition(*group).sortWithinPartitions(*group)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches_and_end(batches):
            table = batch if held is None else held if batch is None else pa.concat_tables([held, batch])
            if table is None or not table.num_rows:
                continue
            keys = np.stack([table.column(c).to_numpy() for c in group], 1)
            bounds = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
            # the last group may go on in the next batch
            held = None if batch is None else table.slice(bounds[-2])
            done = bounds if batch is None else bounds[:-1]
            if len(done) < 2:
                continue
            ids, weights = table.column("id").to_numpy(), table.column("weight").to_numpy()
            vectors = unit_rows(table.column("embedding").slice(0, done[-1]))
            entries = np.array(table.column("entries").slice(0, done[-1]).to_pylist(), np.int32)
            block, out = table.column("block").to_numpy(), []
            for start, stop in zip(done[:-1], done[1:]):
                if stop - start > 1:
                    s = slice(start, stop)
                    n, root = compare(ids[s], weights[s], vectors[s], entries[s], int(keys[start, 1]), block[s],
                                      int(keys[start, 3]), int(keys[start, 4]), least)
                    out.append(np.stack([ids[s], n, root], 1)[n > 0])
            if out:
                found = np.concatenate(out)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(3)], ["id", "n", "root"])

    return gathered.mapInArrow(link, "id long, n long, root long")


def batches_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | None]:
    for batch in batches:
        yield pa.Table.from_batches([batch])
    yield None
