"""Session helpers: the settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. Timestamps in the data carry no zone, and
# session-zone arithmetic must not shift them.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for large clusters. Shuffles start wide and adaptive execution
# coalesces them to ~128 MB partitions at run time, so the same jobs fit
# executor memory from one league to the whole history; hot keys in joins
# are split by the skew-join handling. Scans read 256 MB splits.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_cluster_settings(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` and ``CLUSTER_SETTINGS`` for a run on a large cluster."""
    apply_job_settings(spark)
    for k, v in CLUSTER_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def apply_job_settings(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for published tables, progress logs and lineage cuts.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``) when one
    is set, so the files survive the loss of any executor. Without one it is
    a ``_fulltime_work`` folder in the session's warehouse location, which a
    cluster also keeps on shared storage.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fulltime_work"
    return d.rstrip("/")
