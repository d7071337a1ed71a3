"""Packing documents into shards of near-equal size by best-fit-decreasing bin packing.

Documents with equal texts form a group that is never divided. Groups, largest first, go into the
shard with the least room that still holds them, found in a balanced tree of the shards' remaining
room. The capacity is the smallest at which the groups fit the wanted number of shards. A group that
exceeds an even part has a shard of its own, and the others are packed evenly into the rest.

The driver packs a bounded number of items however many documents there are: a group that holds a
noticeable part of a shard is an item of its own, and the small ones are summed into bundles by a
hash of their text.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize

ITEMS_PER_SHARD = 1024
SLOT_BLOCK_ROWS = 20_000


class RoomTree:
    """Shards ordered by remaining room, in a tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: list | None = None  # [key, priority, left, right]
        self.priorities = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """Nodes with smaller keys, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._join(left[3], right)
            return left
        right[2] = self._join(left, right[2])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        self.root = self._join(self._join(left, [(room, shard), self.priorities.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``size``."""
        node, best = self.root, None
        while node is not None:
            if node[0] >= (size, -1):
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best is not None:
            left, right = self._split(self.root, best)
            _, right = self._split(right, (best[0], best[1] + 1))
            self.root = self._join(left, right)
        return best


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item; an item larger than the capacity gets a shard of its own."""
    tree, shards, placed = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, shards = (max(capacity, sizes[i]), shards), shards + 1
        tree.add(found[0] - sizes[i], found[1])
        placed[i] = found[1]
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, with items that exceed an even part of what is left in shards of their own.

    No shard stays empty while another holds several items: if packing leaves one empty, the largest
    item gets its own shard too, and the others are packed again.
    """
    order, total, alone = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)), sum(sizes), 0
    while True:
        while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > total:
            total -= sizes[order[alone]]
            alone += 1
        rest = order[alone:]
        packed = pack_tightly([sizes[i] for i in rest], shards - alone)
        if not rest or max(packed) + 1 >= min(shards - alone, len(rest)):
            break
        total -= sizes[order[alone]]
        alone += 1
    placed = [0] * len(sizes)
    for shard, i in enumerate(order[:alone]):
        placed[i] = shard
    for i, shard in zip(rest, packed):
        placed[i] = alone + shard
    return placed


def pack_tightly(sizes: list[int], shards: int) -> list[int]:
    """Pack with the smallest capacity, to a ten-thousandth, that needs no more than ``shards`` shards."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), max(sizes))
    high, step = low, max(1, low // 10_000)
    while max(best := pack(sizes, high)) >= shards:
        low, high = high, high + max(step, (high - low) * 2)
    while high - low > step:
        middle = (low + high) // 2
        if max(tried := pack(sizes, middle)) < shards:
            best, high = tried, middle
        else:
            low = middle
    return best


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """All rows and columns of ``docs`` with ``size`` in bytes and ``shard`` from 0 to ``shards`` - 1.

    Equal texts share a shard; a null text counts as an empty one. Sizes of shards differ by little,
    except that a group larger than an even part fills a shard of its own. Columns named ``size`` or ``shard`` are replaced.
    Texts are not shuffled.
    """
    spark = docs.sparkSession
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    docs = docs.drop("size", "shard")
    groups = materialize(docs.select(key.alias("key"), byte_size(F.col("text")).alias("size")).groupBy("key").agg(
        F.sum("size").alias("size")), "groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    items = shards * ITEMS_PER_SHARD
    # at most `items` groups are that large, and there are `items` bundles: a fixed bound on what is collected
    large = groups.where(F.col("size") * items > total).orderBy("key").collect()
    bundle = F.pmod(F.xxhash64("key"), F.lit(items))
    bundles = groups.where(F.col("size") * items <= total).groupBy(bundle.alias("bundle")).agg(
        F.sum("size").alias("size")).orderBy("bundle").collect()
    placed = pack_evenly([r["size"] for r in large] + [r["size"] for r in bundles], shards)
    own = spark.createDataFrame([(r["key"], s) for r, s in zip(large, placed)], "large_key string, large_shard int")
    rest = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundles, placed[len(large):])],
                                 "bundle long, bundle_shard int")
    columns = [F.col(c) for c in docs.columns]
    marked = docs.select(F.struct(*columns).alias("row"), key.alias("key"), byte_size(F.col("text")).alias("size"))
    return marked.join(F.broadcast(own), F.col("key") == F.col("large_key"), "left").join(
        F.broadcast(rest), bundle == F.col("bundle"), "left").select(
        "row.*", "size", F.coalesce("large_shard", "bundle_shard").alias("shard"))


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: positions from 0 without gaps within each shard.

    A shard's rows are numbered in blocks of bounded size, after the rows of the blocks before.
    """
    rows = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    blocked = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(rows // SLOT_BLOCK_ROWS + 1)))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = blocked.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = W.partitionBy("shard", "block").orderBy("doc_id", "size")
    return blocked.withColumn("inside", F.row_number().over(inside)).join(starts, ["shard", "block"]).withColumn(
        "slot", F.col("start") + F.col("inside") - 1).drop("block", "start", "inside")
