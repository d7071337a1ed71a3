"""Token sequences in training order: a keyed permutation gives every sequence a global slot.

Documents are dealt to reading groups by a hash of id and text, and read in the order of that hash, so
the same documents give the same sequences however their table is partitioned. Texts become token
ids, each document closed by an end token, and are cut into sequences of equal length. A Feistel network over the next power of four above the number of sequences permutes their
indexes; a value outside the range is put through again until it falls inside (cycle-walking), so
slots are exactly 0 to n - 1. One key fixes the order of the sequences, without sorting or a stored
permutation. Sequences go straight to the partition of their slot range, where each shard is a run
of records of one stride: record k of a shard starts at byte k times the stride.
"""

from __future__ import annotations

import base64
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fulltime.llm.batches import utf8
from fulltime.operators.materialize import materialize

# how this family of byte-pair vocabularies splits text before merging
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6
RECORD_END = b"\n"
PASSES = 4
GROUP_ROOT = 500  # 45 reading groups for half a gigabyte, 20,000 for a hundred terabytes
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of some indexes below ``count``: a bijection on 0 to ``count`` - 1."""
    half = max(1, -(-(int(count - 1).bit_length()) // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    slots, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = slots[walking] >> shift, slots[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        slots[walking] = (left << shift) | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


@contextmanager
def dropping_shuffles(spark: SparkSession):
    """Have Spark remove the shuffled records of each query after it, so that disks hold one query's at a time."""
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def reading_order(docs: DataFrame) -> DataFrame:
    """The texts in an order that ids and texts alone decide, with a partition for each reading group.

    The number of groups grows with the square root of all bytes, and so does the size of a group. Rows
    that repeat both id and text are read by one task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.isqrt(size) // GROUP_ROOT + 1
    keyed = docs.select("text", "doc_id", F.xxhash64("doc_id", "text").alias("place"))
    return keyed.repartitionById(groups, F.pmod("place", F.lit(groups)).cast("int")).sortWithinPartitions(
        "place", "doc_id", "text").select("text")


def token_sequences(docs: DataFrame, rank_file: str, length: int) -> DataFrame:
    """(part, nth, n_tokens, tokens): sequences of ``length`` 16-bit ids, little-endian, in reading order.

    ``part`` is the reading group. Documents follow one another in it, each closed by the first id after
    the vocabulary; only a group's last sequence is filled up, with that id too. A null text is an
    empty one. Written once, since the numbering needs all counts before the first slot is known.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # one file, of fixed size

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        end, context = len(table), TaskContext.get()
        part, nth, rest = context.partitionId() if context else 0, 0, np.zeros(0, np.uint16)

        def rows(tokens: np.ndarray, filled: int) -> pa.RecordBatch:
            count = len(tokens) // length
            sizes = [length] * (count - 1) + [filled] if count else []
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(nth, nth + count), pa.int64()),
                 pa.array(sizes, pa.int32()),
                 pa.array([tokens[i * length:(i + 1) * length].tobytes() for i in range(count)], pa.binary())],
                ["part", "nth", "n_tokens", "tokens"])

        for batch in batches:
            pieces = [rest]
            for text in utf8(batch.column("text")):
                pieces.append(np.array([*coder.encode_ordinary(text.decode("utf-8", "replace")), end], np.uint16))
            tokens = np.concatenate(pieces)
            whole = len(tokens) // length * length
            yield rows(tokens[:whole], length)
            nth, rest = nth + whole // length, tokens[whole:]
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end, np.uint16)), len(rest))

    with dropping_shuffles(docs.sparkSession):
        return materialize(reading_order(docs).mapInArrow(
            tokenize, "part int, nth long, n_tokens int, tokens binary"), "sequences")


def assign_slots(sequences: DataFrame, key: int, shard_records: int) -> tuple[DataFrame, int]:
    """Sequences with their slots, where they lie, and the number of shards.

    Adds ``slot``, ``shard`` and ``byte_offset`` in the shard's file to ``part`` and ``nth`` (where the
    sequence came from), ``n_tokens`` and ``tokens``.
    """
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # a row per input partition
    parts = sequences.groupBy("part").count().withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = materialize(parts, "starts")
    count = starts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch.column("index").to_numpy(), count, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:]], ["slot", *batch.schema.names[1:]])

    indexed = sequences.join(starts, "part").select(
        (F.col("base") + F.col("nth")).alias("index"), "part", "nth", "n_tokens", "tokens")
    placed = indexed.mapInArrow(place, "slot long, part int, nth long, n_tokens int, tokens binary")
    shard = F.floor(F.col("slot") / shard_records).cast("int")
    stride = F.octet_length("tokens") + len(RECORD_END)
    shards = max(1, -(-count // shard_records))
    return placed.select(
        "slot", shard.alias("shard"), ((F.col("slot") % shard_records) * stride).cast("long").alias("byte_offset"),
        "part", "nth", "n_tokens", "tokens"), shards


def bring_to_shards(placed: DataFrame, shards: int) -> DataFrame:
    """The rows of ``shards`` consecutive shards in order, a partition for each shard."""
    return placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")


def training_order(sequences: DataFrame, key: int, shard_records: int) -> DataFrame:
    """The columns of ``assign_slots``, with each sequence brought to its shard, in order."""
    return bring_to_shards(*assign_slots(sequences, key, shard_records))


def finished_pass(spark: SparkSession, path: str, n: int) -> str | None:
    """The folder in which an earlier call has completed a pass."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/pass-{n}-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def write_training_order(sequences: DataFrame, path: str, key: int, shard_records: int) -> DataFrame:
    """Write all sequences as shards below the folder ``path``, and return where each one is.

    Returns the columns of ``assign_slots`` and ``folder``, which holds the shard's file. The shards
    are written in a few passes, each to a folder of its own, and Spark drops the shuffled records of a
    pass after it, so disks hold a part of them at a time. The shards are complete when this function
    returns. If it was stopped, call it again with the same documents, key and sizes: completed passes
    are kept, and what the stopped pass left behind is not read.
    """
    placed, shards = assign_slots(sequences, key, shard_records)
    spark, passes = sequences.sparkSession, min(PASSES, shards)
    starts = [shards * n // passes for n in range(passes + 1)]
    folder = F.lit(None)
    with dropping_shuffles(spark):
        for n, (low, high) in enumerate(zip(starts, starts[1:])):
            written = finished_pass(spark, path, n)
            if written is None:
                written = f"{path}/pass-{n}-{uuid.uuid4().hex}"
                own = placed.where(F.col("shard").between(low, high - 1))
                write_shards(bring_to_shards(own, high - low), written)
            folder = F.when(F.col("shard") >= low, F.lit(written)).otherwise(folder)
    return placed.withColumn("folder", F.concat(folder, F.lit("/shard="), F.col("shard").cast("string")))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write ``path``/shard=N/, one file per shard: records of equal length, each closed by one byte.

    Spark's text writer puts the bytes out as they are and commits whole files, so a lost executor
    leaves no partial shard. A reader resumes at any slot by seeking to its ``byte_offset``.
    """
    # rows are sorted by shard and slot already, so the writer does not sort them again
    ordered.select("shard", F.col("tokens").cast("string").alias("record")).write.partitionBy(
        "shard").option("lineSep", RECORD_END.decode()).text(path)
