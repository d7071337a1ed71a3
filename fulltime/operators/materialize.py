"""Cutting lineage with a written table in the shared work folder.

``Dataset.checkpoint()`` runs its plan twice (once for the action, once to
write the uncached result); writing Parquet to the shared folder and reading
it back runs it once, keeps column statistics for later filters, and
survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fulltime.session import work_dir


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
