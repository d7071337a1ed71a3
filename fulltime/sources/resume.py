"""Ingestion runs that can stop at any point and be restarted.

A run begins by writing its plan: every match file of the listing and the step that ingests it. A
step's rows fill one partition of the landing table, named after run and step, with dynamic
partition overwrite; once they are committed, the step's files and their row counts are recorded.
A restart skips the recorded steps and writes every other one again: whatever a stopped attempt
left in a step's partition (nothing, part of the rows, or all of them without a record) is
replaced, never added to. Partitions of other runs are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulltime.sources import csv_ingest
from fulltime.sources.schemas import LANDING_SCHEMA
from fulltime.sources.sinks import path_exists, write_once

PLAN_SCHEMA = "path string, step long"
LOADED_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("load_id", T.StringType())])


def load_id(run_at: str | dt.datetime, step: int | None = None) -> str:
    """The partition of a run's step, or what the partitions of the run start with."""
    run = f"run-{dt.datetime.fromisoformat(str(run_at)):%Y%m%dT%H%M%S.%f}-"
    return run if step is None else f"{run}{step:06d}"


def run_plan(spark: SparkSession, files: DataFrame, progress_dir: str, run_at, files_per_step: int) -> DataFrame:
    """(path, step) of the files of a run, as decided when it first began."""
    plan_dir = f"{progress_dir}/{load_id(run_at)}plan"
    if not path_exists(spark, f"{plan_dir}/_SUCCESS"):
        listed = csv_ingest.classify_files(files.select("path")).where("file_kind is not null").select("path").distinct()
        steps = listed.count() // files_per_step + 1
        write_once(listed.withColumn("step", F.pmod(F.xxhash64("path"), F.lit(steps))), plan_dir)
    return spark.read.schema(PLAN_SCHEMA).parquet(plan_dir)


def step_rows(files: DataFrame, plan: DataFrame, step: int, run_at) -> DataFrame:
    """Landing rows of a step's files."""
    chosen = files.join(plan.where(F.col("step") == step), "path", "left_semi")
    return csv_ingest.ingest_match_files(chosen, run_at)


def write_step(rows: DataFrame, landing_dir: str, run_at, step: int) -> None:
    (rows.withColumn("load_id", F.lit(load_id(run_at, step))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(landing_dir))


def record_dir(progress_dir: str, run_at, step: int) -> str:
    return f"{progress_dir}/{load_id(run_at, step)}"


def ingest_run(spark: SparkSession, files: DataFrame, landing_dir: str, progress_dir: str, run_at,
               files_per_step: int = 10_000, stop_after_steps: int | None = None) -> None:
    """Ingest the CSV files that were listed when the run began, going on where it stopped.

    A step takes about ``files_per_step`` files, which all executors parse together.
    ``stop_after_steps`` ends the run early, as an interruption would.
    """
    plan = run_plan(spark, files, progress_dir, run_at, files_per_step)
    last, done = plan.agg(F.max("step")).first()[0], 0
    for step in range(0 if last is None else last + 1):
        record = record_dir(progress_dir, run_at, step)
        if path_exists(spark, f"{record}/_SUCCESS"):
            continue
        if done == stop_after_steps:
            return
        write_step(step_rows(files, plan, step, run_at), landing_dir, run_at, step)
        written = read_landed(spark, landing_dir).where(F.col("load_id") == load_id(run_at, step)).groupBy(
            F.col("source_url").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        write_once(plan.where(F.col("step") == step).join(written, "path", "left").select(
            "path", F.coalesce("rows", F.lit(0)).alias("rows")), record)
        done += 1


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LOADED_SCHEMA).parquet(landing_dir)


def run_rows(spark: SparkSession, landing_dir: str, run_at) -> DataFrame:
    """The landing rows of one run, from its own partitions."""
    return read_landed(spark, landing_dir).where(F.col("load_id").startswith(load_id(run_at))).select(
        LANDING_SCHEMA.names)
