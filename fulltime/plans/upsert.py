"""Merging newly landed rows into the stored staged matches by match_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.sources import match_store


def upsert_staged_matches(spark: SparkSession, raw: DataFrame, split_at, work: str,
                          buckets: int = match_store.DEFAULT_BUCKETS) -> DataFrame:
    """Store staging over rows loaded before ``split_at``, then merge the rest in.

    The merge replaces a stored match only when a merged row wins under the
    staging order, inserts new matches, and rewrites only the key buckets
    the batch touches. Merging the same batch again changes nothing. Returns
    the staged matches of the store afterwards.
    """
    t = F.lit(split_at).cast("timestamp_ntz")
    store_dir = f"{work}/store"
    match_store.create_store(raw.where(F.col("loaded_at") < t), store_dir, buckets)
    match_store.merge_rows(spark, raw.where(F.col("loaded_at") >= t), store_dir, f"{work}/merge-1", buckets)
    return match_store.staged_from_store(match_store.read_store(spark, store_dir))
