"""Near-duplicate documents by an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct n-grams is at least a
threshold. Documents with equal sets are one class and join as one. The join then runs in steps:

1. Sharing filter. A linked set may miss only a fixed share of its n-grams in its partner, so of any
   part of it a known number must occur elsewhere. The n-grams with the lowest hashes are counted
   over the corpus, and sets with too few shared ones among them are done.
2. Rare-first order. For the sets left, n-grams are counted exactly and each set is ordered from its
   rarest n-gram on. Linked sets share one of a short prefix of that order.
3. Hubs. Of the sets that share a prefix n-gram, the one with the fewest n-grams of its own is their
   hub. Each set is verified against one hub, which already connects most large groups of copies.
4. Prefix join. Sets of different components that share a prefix n-gram are candidates if their
   lengths, the positions of the shared n-gram, and the parity bitmaps of their n-grams (which bound
   how much the rest can differ) allow the threshold. Every candidate pair is verified once.

Comparing components instead of all sets leaves out only pairs that are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.llm.batches import LOWER_ASCII, utf8
from fulltime.llm.benchmark_index import TermHash
from fulltime.operators.graph import connected_components
from fulltime.operators.materialize import materialize

PACKED_NGRAMS = 1_500_000
BUCKET_NGRAMS = 2_000_000
BITMAP_WORDS = 4
BROADCAST_SETS = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "bucket int, ngrams binary, keys binary, counts binary"


def ngram_set(text: bytes, size: int, hashed: TermHash) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams; all its words as one if they are fewer than ``size``."""
    words = text.translate(LOWER_ASCII).split()
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashed.__getitem__, words), np.uint64, n)
    width = min(size, n)
    joined = codes[:n - width + 1].copy()
    for i in range(1, width):
        joined = (joined ^ (joined >> np.uint64(29))) * MIX + codes[i:n - width + 1 + i]
    joined = (joined ^ (joined >> np.uint64(32))) * MIX
    return np.unique(joined ^ np.uint64(width < size and width))


def set_key(ngrams: np.ndarray) -> int | None:
    """A signed 64-bit name for a set, equal for equal sets; null for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(ngrams.tobytes())).astype(np.int64)) if len(ngrams) else None


def profile(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, n, key) for every row: set size, and the name of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = TermHash()
        for batch in batches:
            sets = [ngram_set(t, size, hashed) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(set_key, sets), pa.int64())], ["doc_id", "text_key", "n", "key"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n long, key long")


def slack(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many n-grams of a set of ``n`` a linked set may lack."""
    return n - (percent * n + 99) // 100


def least_shared(n: np.ndarray | int) -> np.ndarray | int:
    """How many shared n-grams the sharing filter asks for: a tenth of the set."""
    return n // 10 + 1


def pack(ngrams: list[np.ndarray], keys: list[int], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of some sets by bucket, with the sets' keys and how many n-grams of each follow."""
    every = np.concatenate(ngrams)
    owner = np.repeat(np.arange(len(keys)), [len(g) for g in ngrams])
    bucket = ((every * MIX) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    every, owner, bucket = every[order], owner[order], bucket[order]
    bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))), len(bucket))
    names = np.array(keys, np.int64)
    for a, b in zip(bounds[:-1], bounds[1:]):
        own, counts = np.unique(owner[a:b], return_counts=True)
        yield int(bucket[a]), every[a:b], names[own], counts.astype(np.uint32)


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()),
         *[pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in (1, 2, 3)]],
        ["bucket", "ngrams", "keys", "counts"])


def shared_parts(ngrams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks entries whose n-gram belongs to at least two different sets; equal entries count once."""
    order = np.lexsort((keys, ngrams))
    g, k = ngrams[order], keys[order]
    same = np.append(False, g[1:] == g[:-1])
    other_key = np.append(False, k[1:] != k[:-1]) & same
    group = np.cumsum(~same) - 1
    marked = np.bincount(group, other_key)[group] > 0
    repeated = np.append(False, same[1:] & (k[1:] == k[:-1]))
    out = np.zeros(len(ngrams), bool)
    out[order] = marked & ~repeated
    return out


def sharing_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``sets`` that pass the sharing filter.

    Only 32 bits of each n-gram are sent beside its bucket, and buckets grow with the corpus, so
    chance agreements stay equally rare; they can only let a set pass. N-grams that are shared
    within one packed lot are counted there and sent on once, under the key 0: a very common n-gram
    costs one entry per lot.
    """
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = int(total * 0.35 // BUCKET_NGRAMS) + 16

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = TermHash()
        held: dict[int, np.ndarray] = {}
        n = 0

        def lot() -> pa.RecordBatch:
            keys, parts = list(held), list(held.values())
            every = np.concatenate(parts)
            owner = np.repeat(np.arange(len(keys)), [len(p) for p in parts])
            order = np.argsort(every, kind="stable")
            same = np.append(False, every[order][1:] == every[order][:-1])
            inside = np.zeros(len(every), bool)
            inside[order] = same | np.append(same[1:], False)
            credit = np.bincount(owner[inside], minlength=len(keys)).astype(np.uint32)
            rows = list(pack([np.unique(every[inside]), *[p for p in np.split(
                every[~inside], np.cumsum(np.bincount(owner[~inside], minlength=len(keys)))[:-1])]], [0, *keys], buckets))
            rows = [(b, (g & np.uint64(0xFFFFFFFF)).astype(np.uint32), k, c) for b, g, k, c in rows]
            got = np.flatnonzero(credit)
            rows.append((keys[0] % buckets, np.zeros(0, np.uint32), np.array(keys, np.int64)[got], credit[got]))
            return packed_batch(rows)

        for batch in batches:
            for text in utf8(batch.column("text")):
                ngrams = ngram_set(text, size, hashed)
                key = set_key(ngrams)
                if key is not None and key not in held:
                    held[key] = ngrams[:slack(len(ngrams), percent) + least_shared(len(ngrams))]
                    n += len(held[key])
                    if n >= PACKED_NGRAMS:
                        yield lot()
                        held, n = {}, 0
        if held:
            yield lot()

    def count(table: pa.Table) -> pa.Table:
        ngrams, keys, credits = [], [], []
        for g, k, c in zip(*(table.column(i).to_pylist() for i in ("ngrams", "keys", "counts"))):
            k, c = np.frombuffer(k, np.int64), np.frombuffer(c, np.uint32)
            if g:
                ngrams.append(np.frombuffer(g, np.uint32))
                keys.append(np.repeat(k, c))
            else:
                credits.append((k, c))
        names, numbers = [k for k, _ in credits], [c for _, c in credits]
        if ngrams:
            g, k = np.concatenate(ngrams), np.concatenate(keys)
            # an n-gram that was shared within a lot is shared for every set, so key 0 differs from all
            found = k[shared_parts(g, k)]
            lots = np.unique(found[found != 0], return_counts=True)
            names.append(lots[0])
            numbers.append(lots[1])
        names = np.concatenate([*names, np.zeros(0, np.int64)]).astype(np.int64)
        return pa.table({"key": names, "shared": np.concatenate([*numbers, np.zeros(0)]).astype(np.int64)})

    credits = docs.select("text").mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(
        count, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))
    return sets.join(credits, "key").where(F.col("shared") >= F.floor(F.col("n") / 10) + 1).drop("shared")


def ordered_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, n, ngrams, bits): the n-grams that a set shares with others, rarest first, and its bitmaps.

    Sets that share fewer than a link needs are left out.
    """
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = int(total // BUCKET_NGRAMS) + 16

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = TermHash()
        held: dict[int, np.ndarray] = {}
        n = 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), utf8(batch.column("text"))):
                ngrams = ngram_set(text, size, hashed)
                if key not in held and set_key(ngrams) == key:  # ids may repeat with other texts
                    held[key] = ngrams
                    n += len(ngrams)
                    if n >= PACKED_NGRAMS:
                        yield packed_batch(list(pack(list(held.values()), list(held), buckets)))
                        held, n = {}, 0
        if held:
            yield packed_batch(list(pack(list(held.values()), list(held), buckets)))

    def count(table: pa.Table) -> pa.Table:
        columns = [table.column(i).to_pylist() for i in ("ngrams", "keys", "counts")]
        ngrams = np.concatenate([np.frombuffer(g, np.uint64) for g in columns[0]])
        keys = np.concatenate([np.repeat(np.frombuffer(k, np.int64), np.frombuffer(c, np.uint32))
                               for k, c in zip(*columns[1:])])
        order = np.lexsort((ngrams, keys))
        ngrams, keys = ngrams[order], keys[order]
        new = np.append(True, (ngrams[1:] != ngrams[:-1]) | (keys[1:] != keys[:-1]))  # copies of a set may come twice
        ngrams, keys = ngrams[new], keys[new]
        _, which, often = np.unique(ngrams, return_inverse=True, return_counts=True)
        often = often[which]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        # parity of the n-grams that fall on each bit: unequal bits of two sets are n-grams they do not share
        bit = (ngrams * MIX) >> np.uint64(64 - 8)
        parity = np.stack([np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == w, np.uint64(1) << (
            bit & np.uint64(63)), np.uint64(0)), first) for w in range(BITMAP_WORDS)], 1).view(np.int64)
        kept = often > 1
        sizes = np.add.reduceat(kept.astype(np.int32), first)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.table({
            "key": keys[first], **{f"bits{w}": np.ascontiguousarray(parity[:, w]) for w in range(BITMAP_WORDS)},
            "ngrams": pa.ListArray.from_arrays(offsets, pa.array(ngrams[kept].view(np.int64))),
            "often": pa.ListArray.from_arrays(offsets, pa.array(often[kept].astype(np.int32)))})

    wanted = sets.select("key", "doc_id")
    if sets.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)  # two numbers a row; beyond that size, texts are shuffled to their ids
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("key", "text")
    bits = [f"bits{w}" for w in range(BITMAP_WORDS)]
    parts = texts.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(
        count, f"key long, {', '.join(f'{b} long' for b in bits)}, ngrams array<long>, often array<int>")
    whole = parts.groupBy("key").agg(
        *[F.bit_xor(b).alias(b) for b in bits],
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip("often", "ngrams")))).alias("ordered"))
    return materialize(whole.join(sets.select("key", "n"), "key").where(
        100 * F.size("ordered") >= percent * F.col("n")).select(
        "key", "n", *bits, F.col("ordered.ngrams").alias("ngrams")), "sets")


def needed(a: Column, b: Column, percent: int) -> Column:
    """The smallest intersection of two linked sets of the given sizes."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent) - 1e-9)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    left = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("ngrams").alias("ngrams_a"))
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("ngrams").alias("ngrams_b"))
    both = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(vertex, component) for the keys of all sets that have links."""
    bits = [f"bits{w}" for w in range(BITMAP_WORDS)]
    own = F.col("n") - F.size("ngrams")  # n-grams that no other set has: they come first in the order
    prefix = F.slice("ngrams", F.lit(1), (F.col("n") - F.ceil(percent * F.col("n") / 100) - own + 1).cast("int"))
    postings = materialize(sets.withColumn("own", own).select(
        "key", "n", "own", *bits, F.posexplode(prefix).alias("at", "ngram")), "postings")
    hubs = postings.groupBy("ngram").agg(F.min(F.struct("own", "key")).alias("hub"))
    to_hub = postings.select("key", "ngram").join(hubs, "ngram").groupBy("key").agg(F.min("hub").alias("hub")).select(
        F.col("key").alias("a"), F.col("hub.key").alias("b")).where("a != b")
    links = materialize(verified(to_hub, sets, percent), "hub_links")
    parts = connected_components(links, "a", "b")
    placed = postings.join(parts.withColumnRenamed("vertex", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")).withColumn("left_over", F.col("n") - F.col("own") - F.col("at"))
    a, b = placed.alias("a"), placed.alias("b")
    least = needed(F.col("a.n"), F.col("b.n"), percent)
    differing = sum((F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in bits), F.lit(0))
    candidates = a.join(b, (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.key") < F.col("b.key"))
                        & (F.col("a.component") != F.col("b.component"))
                        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                        & (F.least("a.left_over", "b.left_over") >= least)
                        & (differing <= F.col("a.n") + F.col("b.n") - 2 * least)).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()
    more = materialize(verified(candidates, sets, percent), "links")
    if more.isEmpty():
        return parts
    return connected_components(links.unionByName(more), "a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, group_key) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach; ``group_key`` names the component
    and is null for rows without words, which link with nothing. Words are blank-separated and A-Z
    is lower-cased; a text of fewer than ``size`` words is a set of one. Rows with equal ids are
    judged by their own texts. Only ``doc_id`` and ``text`` are read.
    """
    rows = materialize(profile(docs, size), "profile")
    classes = materialize(rows.where("key is not null").groupBy("key", "n").agg(F.min("doc_id").alias("doc_id")), "classes")
    sharing = materialize(sharing_sets(docs, classes, size, percent), "sharing")
    parts = linked_sets(ordered_sets(docs, sharing, size, percent), percent)
    named = classes.join(parts.withColumnRenamed("vertex", "key"), "key", "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("group_key"))
    smallest = named.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    members = named.select("key", "group_key").join(smallest, "group_key")
    return rows.join(members, "key", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"), "group_key")
