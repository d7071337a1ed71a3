"""Readers for the tables of a data folder.

A data folder holds one Parquet table per name (``{root}/{name}.parquet``):
the landing table ``raw_matches_flat``, the file listing ``match_files`` and
the league list ``league_codes``. Every reader applies the declared schema
with one ``select`` of casts, so column pruning and filter push-down still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulltime.sources.schemas import LANDING_SCHEMA, LEAGUE_CODES_SCHEMA, MATCH_FILES_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting, with absent ones as NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, name)), schema)


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing table, one row per CSV line per load."""
    return read_table(spark, root, "raw_matches_flat", LANDING_SCHEMA)


def read_league_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "league_codes", LEAGUE_CODES_SCHEMA)


def read_match_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of downloaded CSV files, one row per file with its bytes."""
    return read_table(spark, root, "match_files", MATCH_FILES_SCHEMA)


def read_league_csv(spark: SparkSession, path: str) -> DataFrame:
    """The league list from its CSV seed (header line, declared types)."""
    return spark.read.schema(LEAGUE_CODES_SCHEMA).option("header", True).csv(path)


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as (path, modification_time, length, content).

    The same shape as the ``match_files`` listing, so the CSV ingestion reads
    a folder in storage exactly as it reads a listing table. Paths are
    returned relative to ``folder``. Spark's file scan skips zero-length
    files, so they are absent here (they would give no rows either way).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = files.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    prefix = qualified.rstrip("/") + "/"
    return files.select(
        F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length").cast("long").alias("length"),
        "content",
    )
