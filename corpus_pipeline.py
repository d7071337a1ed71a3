"""The corpus pipeline: from raw documents to shards of a clean, mixed training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on; ``run`` writes
every stage's result to the session's shared work folder and reads it back for the next one, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulltime.llm.corpus_jobs import (
    keep_good, keep_one_of_each_group, keep_uncontaminated, mix_sources, place_in_shards, table,
)
from fulltime.operators.materialize import materialize

STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
