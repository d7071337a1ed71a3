"""Finding benchmark passages in a corpus through a positional inverted index.

The corpus is stored as index segments: each holds the postings of a run of documents, that is,
for every term the sorted positions at which it stands. A passage is looked up in a segment from
its rarest term on: the term's positions, moved back by its offset in the passage, are the starts
where the passage may stand, and each further term's moved list is intersected with them. What all
terms keep is an exact phrase match; what the two rarest terms and most others keep is a near one.

Test items are looked up in blocks of bounded size, each sent to all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.llm.batches import utf8
from fulltime.operators.materialize import materialize

SEGMENT_WORDS = 400_000
BLOCK_WORDS = 200_000
CACHED_TERMS = 500_000
SEGMENT_SCHEMA = ("segment string, keys array<long>, starts binary, terms binary, lists binary, positions binary")
MATCH_SCHEMA = "segment string, doc int, doc_key long, n_words long, hits array<int>, items array<int>, near array<int>"

# letters and digits of ASCII, lower-cased, and all bytes of other characters make words
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


class TermHash(dict):
    """Terms as 64-bit numbers; remembers a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_TERMS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def build_segment(name: str, keys: list[int | None], docs: list[np.ndarray]) -> dict:
    """The postings of some documents: positions count on from one document to the next."""
    starts = np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int32)
    words = np.concatenate(docs) if docs else np.zeros(0, np.uint64)
    order = np.argsort(words, kind="stable").astype(np.int32)
    terms, first = np.unique(words[order], return_index=True)
    lists = np.append(first, len(words)).astype(np.int32)
    return {"segment": name, "keys": keys, "starts": starts.tobytes(), "terms": terms.tobytes(),
            "lists": lists.tobytes(), "positions": order.tobytes()}


def index_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Write the index of all rows of ``docs`` and return it; ``key`` (a long) names a row in matches."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context, hashed = TaskContext.get(), TermHash()
        keys, held, words, n = [], [], 0, 0
        part = f"{context.partitionId() if context else 0:07d}"

        def flush() -> pa.RecordBatch:
            row = build_segment(f"{part}-{n:05d}", keys, held)
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("segment", pa.string()), ("keys", pa.list_(pa.int64())), *[(c, pa.binary()) for c in (
                    "starts", "terms", "lists", "positions")]]))

        for batch in batches:
            for own, text in zip(batch.column("doc_key").to_pylist(), utf8(batch.column("text"))):
                found = split_words(text)
                keys.append(own)
                held.append(np.fromiter(map(hashed.__getitem__, found), np.uint64, len(found)))
                words += len(found)
                if words >= SEGMENT_WORDS:
                    yield flush()
                    keys, held, words, n = [], [], 0, n + 1
        if keys:
            yield flush()

    return materialize(docs.select(key.alias("doc_key"), "text").mapInArrow(build, SEGMENT_SCHEMA), "segments")


def windows(items: list[bytes], length: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Distinct terms of some items, and each item's windows as rows of term numbers."""
    hashed = TermHash()
    words = [np.array([hashed[w] for w in split_words(text)], np.uint64) for text in items]
    terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    rows = []
    for i, own in enumerate(words):
        if len(own):
            numbers = np.searchsorted(terms, own).astype(np.int32)
            rows.append((i, np.lib.stride_tricks.sliding_window_view(numbers, min(length, len(own)))))
    return terms, rows


def common(starts: np.ndarray, postings: np.ndarray, offset: int) -> np.ndarray:
    """Which starts have the term of a sorted postings list at an offset."""
    at = np.searchsorted(postings, starts + offset)
    return postings[np.minimum(at, len(postings) - 1)] == starts + offset


def search_segment(row: dict, terms: np.ndarray, rows: list[tuple[int, np.ndarray]], near: float) -> list[dict]:
    """One match row for each document of a segment."""
    starts = np.frombuffer(row["starts"], np.int32)
    own, lists = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["lists"], np.int32)
    positions = np.frombuffer(row["positions"], np.int32)
    n_docs = len(starts) - 1
    hit = np.zeros(starts[-1] + 1, np.int8)
    exact_items: list[set[int]] = [set() for _ in range(n_docs)]
    near_items: list[set[int]] = [set() for _ in range(n_docs)]
    if len(own):
        at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
        present = own[at] == terms
        frequency = np.where(present, lists[at + 1] - lists[at], 0)
        for item, numbers in rows:
            length = numbers.shape[1]
            counts = frequency[numbers]
            order = np.argsort(counts, axis=1, kind="stable")
            least = -(-near * length // 1)
            # windows whose terms occur here at all, as far as a near match needs them
            for w in np.flatnonzero((counts > 0).sum(1) >= least):
                offsets = [o for o in order[w] if counts[w, o]]
                lookup = [positions[lists[at[t]]:lists[at[t] + 1]] for t in numbers[w][offsets]]
                found = lookup[0] - offsets[0]
                if len(offsets) > 1:
                    found = found[common(found, lookup[1], offsets[1])]
                if not len(found):
                    continue
                kept = np.full(len(found), min(2, len(offsets)))
                for postings, offset in zip(lookup[2:], offsets[2:]):
                    kept += common(found, postings, offset)
                doc = np.searchsorted(starts, found, "right") - 1
                inside = (found >= 0) & (found + length <= starts[np.clip(doc + 1, 0, n_docs)]) & (kept >= least)
                for start, d, k in zip(found[inside], doc[inside], kept[inside]):
                    if k == length:
                        hit[start:start + length] = 1
                        exact_items[d].add(item)
                    else:
                        near_items[d].add(item)
    return [{"segment": row["segment"], "doc": d, "doc_key": row["keys"][d], "n_words": int(starts[d + 1] - starts[d]),
             "hits": np.flatnonzero(hit[starts[d]:starts[d + 1]]).tolist(), "items": sorted(exact_items[d]),
             "near": sorted(near_items[d] - exact_items[d])} for d in range(n_docs)]


def find_passages(segments: DataFrame, items: DataFrame, window: int = 10, near: float = 0.8) -> DataFrame:
    """Look up every run of ``window`` words of every item; a shorter item is one run.

    One row per indexed document, repeated rows included: ``doc_key``, ``n_words``, ``hits`` (word
    positions inside exact matches), ``items`` and ``near`` (ids, as sorted strings, of items with
    exact matches and of those with only near ones: the two rarest terms and at least the share
    ``near`` of all in place). Items without words or without an id match nothing.
    """
    spark = segments.sparkSession
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = chars // (4 * BLOCK_WORDS) + 1
    found = None
    for block in range(n_blocks):
        # a block of items, bounded by the number of blocks, not by the size of the table
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy(
            "item_id", "text").collect()
        ids = [r["item_id"] for r in own]
        query = spark.sparkContext.broadcast(windows([r["text"].encode() for r in own], window))

        def search(batches: Iterator[pa.RecordBatch], query=query) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("segment", pa.string()), ("doc", pa.int32()), ("doc_key", pa.int64()),
                                ("n_words", pa.int64()), *[(c, pa.list_(pa.int32())) for c in ("hits", "items", "near")]])
            terms, rows = query.value
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    yield pa.RecordBatch.from_pylist(search_segment(segment, terms, rows, near), schema)

        names = F.lit(ids) if ids else F.array().cast("array<string>")
        matches = segments.mapInArrow(search, MATCH_SCHEMA).withColumns(
            {c: F.transform(c, lambda i: F.get(names, i)) for c in ("items", "near")})
        found = matches if found is None else found.unionByName(matches)
    if n_blocks > 1:
        found = found.groupBy("segment", "doc").agg(
            F.first("doc_key").alias("doc_key"), F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near")])
    exact = F.array_sort(F.array_distinct("items"))
    return found.select("doc_key", "n_words", F.array_distinct("hits").alias("hits"), exact.alias("items"),
                        F.array_sort(F.array_except("near", "items")).alias("near"))
