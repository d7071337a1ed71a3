"""Counting the tokens of texts by byte-pair merging, without producing the tokens.

A vocabulary file gives merge ranks. Within a word, the adjacent pair of lowest rank merges
first (leftmost among equals) until no pair has a rank; the count is the number of initial
symbols less the merges done. Pairs wait in a heap and symbols form a linked list, so a word of
n symbols takes O(n log n) steps however long it is.

The file has to describe lower-cased, NFC-normalised text split into contractions, letter runs,
single digits and runs of other signs, with a suffix that marks word ends. Special strings in a
text count as one token each.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fulltime.llm.batches import utf8

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 48


def byte_symbols() -> list[str]:
    """One printable character per byte: its own where it is printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts for one vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        merges = spec["model"]["merges"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.symbols = byte_symbols()
        self.chunks: dict[str, int] = {}

    def word(self, text: str) -> int:
        """Tokens of one word: its symbols less the merges that apply."""
        symbols: list[str | None] = [self.symbols[b] for b in text.encode()]
        symbols[-1] += self.word_end
        left, count = len(symbols), len(symbols)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j >= left or symbols[j] != pair[1]:
                continue  # an earlier merge took one of the two
            symbols[i], symbols[j] = pair[0] + pair[1], None
            count -= 1
            after[i] = k = after[j]
            if k < left:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        return count

    def chunk(self, text: str) -> int:
        """Tokens of a stretch of text that a blank or line end closes on either side."""
        normal = unicodedata.normalize("NFC", text)
        # letter by letter: a capital sigma at a word's end has no special form here
        lowered = "".join(c.lower() for c in normal) if "Σ" in normal else normal.lower()
        return sum(map(self.word, WORDS.findall(lowered)))

    def plain(self, text: str) -> int:
        chunks, total = self.chunks, 0
        for piece in text.replace("\n", " ").split(" "):
            if (count := chunks.get(piece)) is None:
                count = self.chunk(piece)
                if len(piece) <= CACHED_LENGTH:
                    if len(chunks) >= CACHED_CHUNKS:
                        chunks.clear()
                    chunks[piece] = count
            total += count
        return total

    def text(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        return sum(map(self.plain, self.special.split(text))) + len(self.special.findall(text))


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens; repeated rows each get a row; columns other
    than ``doc_id`` and ``text`` are not read. ``over_limit`` tells whether a text has more than
    ``max_tokens`` tokens. One pass over the texts, without a shuffle.
    """
    with open(os.path.expandvars(tokenizer_file), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one file, of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(vocabulary.value)
        for batch in batches:
            texts = utf8(batch.column("text"))
            tokens = [counter.text(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array((n > max_tokens for n in tokens), pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
