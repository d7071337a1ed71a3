"""The stages of the corpus pipeline on documents with all kinds of extra columns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fulltime.llm import corpus_jobs
from tests.llm.test_text_operators import prose

EXTRA = ["doc_key", "kept_id", "kept_key", "repeated_id", "hit_key", "text_key", "group_key", "first", "size", "shard", "slot",
         "score", "label", "quality score", "taken", "copies", "target", "weight", "id", "n", "items", "hits"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, labels and benchmark items; the first 20 documents are bad, every fifth is a copy."""
    g, root = random.Random(11), tmp_path_factory.mktemp("corpus")
    texts = [" ".join("!?#" for _ in range(30)) if i < 20 else "\n".join(prose(g, 20) for _ in range(6)) for i in range(200)]
    texts = [texts[i - 1] + " end" if i % 5 == 0 and i > 20 else t for i, t in enumerate(texts)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 20), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([("q", " ".join(texts[33].split()[5:25]))], "item_id string, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return str(root)


@pytest.mark.parametrize("stage", ["keep_good", "keep_one_of_each_group", "keep_uncontaminated", "mix_sources", "place_in_shards"])
def test_stage_decides_alike_with_extra_columns(spark, folder, stage):
    docs, run = corpus_jobs.table(spark, folder, "documents"), getattr(corpus_jobs, stage)
    wide = docs.select("*", *[F.lit("own").alias(c) for c in EXTRA])
    plain, found = run(spark, docs, folder), run(spark, wide, folder)
    assert Counter(r[0] for r in found.select("doc_id").collect()) == Counter(r[0] for r in plain.select("doc_id").collect())
    if stage != "place_in_shards":
        assert found.columns == wide.columns and found.where("kept_id != 'own' or score != 'own'").isEmpty()
    assert run(spark, wide.limit(0), folder).isEmpty()
