"""Rebuilding and publishing every model, and landing a new drop first.

Models are built in dependency order. The staging model is published as a
view over the landing table; the other five are written as tables, and the
marts read the written team rows, which also cuts the lineage there. All
five tables are published together once the last one is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize
from fulltime.plans import marts, quality, results, staging
from fulltime.sources import csv_ingest, sinks
from fulltime.sources.schemas import LANDING_SCHEMA

LANDING = "raw_matches_flat"

MODEL_ORDER = [
    ("stg_matches", "view"),
    ("int_match_results", "table"),
    ("mart_team_seasons", "table"),
    ("mart_league_seasons", "table"),
    ("mart_head_to_head", "table"),
    ("mart_referee_stats", "table"),
]


def write_models(staged: Callable[[str], DataFrame], warehouse: str, run_id: str,
                 watch: Callable[[DataFrame, str], DataFrame] = lambda df, model: df):
    """Write the five models that are tables; returns their paths and their rows as written.

    ``staged`` gives the staged matches for a model that reads no column after the one named, see
    ``staging.newest_load_order``. ``watch`` sees every model's rows on their way.
    """
    written: dict[str, str] = {}
    frames: dict[str, DataFrame] = {}

    def write(name: str, model: DataFrame) -> None:
        model = watch(model, name)
        written[name] = sinks.write_table(model, warehouse, name, run_id)
        frames[name] = model.sparkSession.read.schema(model.schema).parquet(written[name])

    write("int_match_results", results.team_match_rows(watch(staged(staging.STAGED), "stg_matches")))
    write("mart_team_seasons", marts.team_seasons(frames["int_match_results"]))
    write("mart_league_seasons", marts.league_tables(frames["mart_team_seasons"]))
    write("mart_head_to_head", marts.head_to_head(staged(staging.RESULTS)))
    write("mart_referee_stats", marts.referee_stats(staged("away_reds")))
    return written, frames


def build_models(spark: SparkSession, raw: DataFrame, warehouse: str, run_id: str | None = None):
    """Build all models from landing rows; returns (per-model rows, published frames)."""
    run_id = run_id or sinks.new_run_id()
    view = staging.stage_matches(raw)
    # three models and the checks read the staged matches: stage once, on shared storage
    staged = materialize(view, "stg_matches")
    written, frames = write_models(lambda last: staged, warehouse, run_id)
    frames = {"stg_matches": staged, **frames}
    entries = [(name, kind, written.get(name, "view"), frames[name].count()) for name, kind in MODEL_ORDER]
    view.createOrReplaceTempView("stg_matches")
    sinks.publish(spark, warehouse, entries, run_id)
    return entries, frames


def read_stored_landing(spark: SparkSession, warehouse: str) -> DataFrame:
    """The landing table that runs have added to in this warehouse."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{warehouse}/{LANDING}").select(LANDING_SCHEMA.names)


def open_models(spark: SparkSession, warehouse: str) -> list[str]:
    """Make a warehouse's landing table and newest models readable by name in this session."""
    landing = read_stored_landing(spark, warehouse)
    landing.createOrReplaceTempView(LANDING)
    staging.stage_matches(landing).createOrReplaceTempView("stg_matches")
    published = sinks.latest_publication(spark, warehouse).where("kind = 'table'").collect()  # a row per model
    for model in published:
        spark.read.parquet(model["path"]).createOrReplaceTempView(model["model"])
    return [LANDING, "stg_matches", *(m["model"] for m in published)]


def build_all_marts(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild every model from the landing rows; one row per published model."""
    entries, _ = build_models(spark, raw, warehouse)
    return spark.createDataFrame([(m, k, r) for m, k, _, r in entries], "model string, kind string, rows long")


def next_run_at(files: DataFrame, landing: DataFrame):
    """A load time later than every existing one: the latest file write, or one second past the last load."""
    newest_file = files.agg(F.max("modification_time")).first()[0]
    last_load = landing.agg(F.max("loaded_at")).first()[0]
    import datetime as dt

    candidates = [t for t in (newest_file, last_load and last_load + dt.timedelta(seconds=1)) if t is not None]
    return max(candidates) if candidates else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_to_marts(spark: SparkSession, files: DataFrame, landing: DataFrame, landing_dir: str,
                    warehouse: str, run_at=None) -> DataFrame:
    """Append a drop of CSV files to the landing table, rebuild, check, publish.

    Returns the published league tables over the combined landing rows.
    """
    if sinks.path_exists(spark, landing_dir):
        run_at = run_at or next_run_at(files, landing.unionByName(spark.read.parquet(landing_dir)))
    run_at = run_at or next_run_at(files, landing)
    sinks.append_rows(csv_ingest.ingest_match_files(files, run_at), landing_dir)
    combined = landing.unionByName(spark.read.parquet(landing_dir).select(landing.columns))
    run_id = sinks.new_run_id()
    _, frames = build_models(spark, combined, warehouse, run_id)
    checks = quality.quality_report(spark, frames)
    sinks.write_table(checks, warehouse, "quality_report", run_id)
    return frames["mart_league_seasons"]
