"""Landing a drop of compressed files while some of them break or vanish.

Spark's own readers skip what cannot be read: a file that is gone, and one whose compressed bytes end
early. Each file is read as one value, so a broken file gives nothing rather than its first half. What was
listed but gave nothing is looked up again to tell the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize
from fulltime.sources import csv_ingest
from fulltime.sources.sinks import append_rows

COMPRESSED = ".gz"


@dataclass
class Drop:
    """A drop folder as it was listed: its files' paths, and their texts, which are read later."""

    folder: str
    listed: DataFrame
    texts: DataFrame


def qualified(spark: SparkSession, folder: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def below(folder: str, path: Column) -> Column:
    """The path inside the drop, without the ending of compressed files."""
    return F.regexp_replace(F.substring(path, len(folder) + 2, 1 << 30), f"{COMPRESSED}$", "")


def paths_in(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of a folder's files; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
    # the scan gives the path in the file system's own form
    return files.load(folder).select(below(folder, F.col("path")).alias("path"))


def list_drop(spark: SparkSession, folder: str) -> Drop:
    """List a drop folder. Later changes to its files do not change the list."""
    folder = qualified(spark, folder).rstrip("/")
    reader = spark.read.format("text").options(
        wholetext="true", recursiveFileLookup="true", ignoreMissingFiles="true", ignoreCorruptFiles="true")
    # this address comes with escapes, in which a plus sign stands for itself
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    texts = reader.load(folder).select(
        below(folder, file).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"), F.col("value").cast("binary").alias("content"))
    return Drop(folder, materialize(paths_in(spark, folder), "listed"), texts)


def land_drop(drop: Drop, landing_dir: str, run_at) -> DataFrame:
    """Append the rows of every readable match file to the landing table; (path, status, data_rows) of every file.

    ``status`` is ``not_csv`` for files that are no match files, ``vanished`` or ``broken`` for those that could
    not be read to their end, ``empty`` for those without rows, else ``loaded``. Only loaded files have
    rows in the landing table.
    """
    # each file is read once, so that its rows and its status cannot disagree
    read = materialize(drop.texts, "read")
    landed = materialize(csv_ingest.ingest_match_files(read, run_at), "landed")
    append_rows(landed, landing_dir)
    rows = landed.groupBy(F.col("source_url").alias("path")).agg(F.count(F.lit(1)).alias("data_rows"))
    left = paths_in(drop.listed.sparkSession, drop.folder).withColumn("left", F.lit(True))
    known = csv_ingest.classify_files(drop.listed).select("path", "file_kind").join(
        read.select("path", F.lit(True).alias("read")), "path", "left").join(rows, "path", "left").join(left, "path", "left")
    status = (F.when(F.col("file_kind").isNull(), "not_csv").when(F.col("read").isNull() & F.col("left").isNull(), "vanished")
              .when(F.col("read").isNull(), "broken").when(F.col("data_rows").isNull(), "empty").otherwise("loaded"))
    return known.select("path", status.alias("status"), F.coalesce("data_rows", F.lit(0)).alias("data_rows"))
