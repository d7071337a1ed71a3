"""Writing and publishing tables.

Tables are written to versioned folders (``{warehouse}/{name}/run={id}``) and
only then published: the published catalog (``{warehouse}/_catalog``) and
the session's views switch to the new versions after every table of a build
has been written, so readers never see a half-built set of marts. A failed
build leaves the previous publication in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators.dedup import latest_per_key

CATALOG_SCHEMA = "model string, kind string, path string, rows long, run_id string"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, warehouse: str, name: str, run_id: str) -> str:
    path = f"{warehouse}/{name}/run={run_id}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def by_size(df: DataFrame, *partition_by: str) -> DataFrame:
    """Cluster rows for a partitioned write: small partitions get one file, large ones are split over tasks."""
    return df.hint("rebalance", *map(F.col, partition_by))


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a step's table unless it is complete: a replayed step goes on with what it decided first."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Append to a table folder; existing files are never touched or merged."""
    df.write.mode("append").parquet(table_dir)


def publish(spark: SparkSession, warehouse: str, entries: list[tuple[str, str, str, int]], run_id: str) -> DataFrame:
    """Record a completed build in the catalog and point the session's views at it."""
    cat = spark.createDataFrame([(m, k, p, r, run_id) for m, k, p, r in entries], CATALOG_SCHEMA)
    cat.coalesce(1).write.mode("errorifexists").json(f"{warehouse}/_catalog/run={run_id}")
    for model, kind, path, _ in entries:
        if kind == "table":
            spark.read.parquet(path).createOrReplaceTempView(model)
    return cat


def publish_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Write one model's table anew, publish it, and return it as written."""
    spark, run_id = df.sparkSession, new_run_id()
    path = write_table(df, warehouse, name, run_id)
    written = spark.read.schema(df.schema).parquet(path)
    publish(spark, warehouse, [(name, "table", path, written.count())], run_id)
    return written


def latest_publication(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each model's catalog row from the most recent build that published it."""
    cat = spark.read.schema(CATALOG_SCHEMA).json(f"{warehouse}/_catalog")
    return latest_per_key(cat, ["model"], [F.col("run_id").desc()])
