"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, tables_dir)``; the folder holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.llm import (
    benchmark_index, cover_search, html_text, line_quality, shard_packing, shingle_join, source_mix, token_counts, toxicity,
    training_order, vector_dedup, whitening,
)
from fulltime.llm.batches import fold
from fulltime.llm.vector_blocks import is_complete, whole_numbers
from fulltime.operators.materialize import materialize
from fulltime.session import work_dir

LIKELY = 0.3
CONTEXT_TOKENS = 2048
SHARDS = 16
SEQUENCE_TOKENS = 1024
SHARD_RECORDS = 8192
QUALITY_COLUMN = "quality score"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scored(scores: DataFrame, held_out: F.Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, learned from four of five folds of the labelled ones."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = line_quality.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return scored(line_quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from three of four folds of the labelled ones."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                     CONTEXT_TOKENS)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mix_plan(table(spark, tables_dir, "documents")).drop("source")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, for 16 shards of near-equal bytes."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = materialize(shard_packing.assign_shards(docs, SHARDS).drop("text"), "placed")
    return shard_packing.number_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of each document lie in passages of ten words that a benchmark item also has."""
    segments = benchmark_index.index_documents(table(spark, tables_dir, "documents"), F.col("doc_id"))
    found = benchmark_index.find_passages(segments, table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("doc_key").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near_items"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in a shuffled training order, written as shards to the work folder.

    Returns a row for each sequence with the folder of its shard and its place in the file.
    """
    sequences = training_order.token_sequences(table(spark, tables_dir, "documents"),
                                               tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)
    return training_order.write_training_order(sequences, f"{work_dir(spark)}/training-shards/{uuid.uuid4().hex}", key=1,
                                               shard_records=SHARD_RECORDS)


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings within a label: links, components, and the one to keep of each."""
    return vector_dedup.link_vectors(table(spark, tables_dir, "embeddings"))


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, label, vector) of the complete embeddings, in steps of 1/256."""
    return embeddings.where(is_complete(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding")).alias("vector"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most like each fiftieth one, by exact inner product."""
    vectors = scaled_vectors(table(spark, tables_dir, "embeddings"))
    return cover_search.top_matches(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of each embedding, scaled to unit variance."""
    found = whitening.whiten(scaled_vectors(table(spark, tables_dir, "embeddings")), 4)
    # a count of vectors squared can outgrow a long; the whole figure stays beside it
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                        "whitened", "explained", "identity_error", F.col("deviation").alias("whole_deviation"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or through others."""
    return shingle_join.near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"), html_text.train())


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, with a longer ending where the documents have such a column."""
    ending = "_" * max(map(len, docs.columns))
    return [name + ending for name in names]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likely good; empty ones are not."""
    model = line_quality.train(docs, table(spark, tables_dir, "labels"))
    return line_quality.score_quality(docs, model, QUALITY_COLUMN).where(F.col(QUALITY_COLUMN) >= LIKELY).select(
        docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words all stay.

    Rows that repeat both id and text are one document. Other columns may have any name.
    """
    kept_id, kept_key, repeated_id = free_names(docs, "kept_id", "kept_key", "repeated_id")
    found = shingle_join.near_duplicates(docs)
    first = found.where("group_key is not null").groupBy("group_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("rows"))
    alone = found.where("group_key is null").select("doc_id", "text_key").distinct()
    kept = materialize(first.select("first.*").unionByName(alone), "kept")
    text_key = F.xxhash64("text")
    chosen = docs.join(kept.select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key)),
                       F.col("doc_id").eqNullSafe(F.col(kept_id)) & (text_key == F.col(kept_key)), "left_semi")
    # ids are distinct in most corpora
    repeated = found.groupBy("doc_id", "text_key").count().where("count > 1").select(
        F.col("doc_id").alias(repeated_id)).distinct()
    repeated = materialize(repeated, "repeated")
    if repeated.isEmpty():
        return chosen
    same = F.col("doc_id").eqNullSafe(F.col(repeated_id))
    return chosen.join(repeated, same, "left_anti").unionByName(
        chosen.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item; other columns may have any name."""
    (hit_key,) = free_names(docs, "hit_key")
    key = F.xxhash64("doc_id", "text")
    found = benchmark_index.find_passages(benchmark_index.index_documents(docs, key),
                                          table(spark, tables_dir, "benchmark"))
    hit = materialize(found.where(F.size("hits") > 0).select(F.col("doc_key").alias(hit_key)).distinct(), "contaminated")
    return docs.join(hit, key == F.col(hit_key), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return source_mix.mix_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard."""
    return shard_packing.assign_shards(docs, SHARDS)
