"""Helpers shared by the operators: reading text out of Arrow batches, folds, training samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# bytes.split() separates at exactly 0x20 and 0x09-0x0D, so lower-casing A-Z is all that is
# left to do for blank-separated words.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8, null as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def blocks(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``limit``, at least one item each."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, max_chars: int) -> DataFrame:
    """(label, text) of at most ``limit`` labelled documents of up to ``max_chars`` characters.

    Both label values get half of the limit each where there are enough rows. Ids are drawn in
    the order of a hash, so the same rows are drawn in every run; repeated ids count once.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).alias("label"))
    drawn = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2)
             for v in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    # the sample has at most `limit` ids, which bounds the broadcast
    found = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    return found.groupBy("doc_id").agg(F.min(F.struct("label", "text")).alias("d")).select("d.label", "d.text")
