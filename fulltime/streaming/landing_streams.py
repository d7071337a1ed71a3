"""Structured Streaming jobs over arriving landing rows and arriving CSV files.

Each job reads a stream (Parquet landing files, or raw files with the
``binaryFile`` source) and applies every micro-batch with ``foreachBatch`` to
state tables kept under a state folder:

* the match store (``fulltime.sources.match_store``): best row per match load,
  bucketed by match_id and merged idempotently;
* per-job tables written with dynamic partition overwrite, keyed by the
  batch id or by league, so a batch replayed after a restart
  replaces its own output instead of adding to it.

The stream's checkpoint records which input files each batch holds; together
with idempotent batch writes this gives exactly-once results across stops
and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulltime.operators.dedup import latest_per_key
from fulltime.plans import marts, results
from fulltime.plans.staging import RESULTS, STAGED, clean_columns, keyed_played_rows, newest_load_order
from fulltime.sources import csv_ingest, match_store
from fulltime.sources.schemas import LANDING_SCHEMA
from fulltime.sources.sinks import by_size, path_exists, remove_path, write_once


def landing_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def scratch_dir(state_dir: str, batch_id: int) -> str:
    """Where a batch keeps what it has decided until it is complete."""
    return f"{state_dir}/scratch/batch={batch_id}"


def _run(stream: DataFrame, handler, state_dir: str) -> None:
    """Process everything available now, batch by batch, then stop.

    A batch's scratch folder is needed until the batch is committed, which it is once the next one
    begins or the run ends. Folders that a stopped run left behind are kept.
    """
    spark, made = stream.sparkSession, []

    def clear() -> None:
        while made:
            remove_path(spark, made.pop())

    def apply(batch: DataFrame, batch_id: int) -> None:
        clear()
        scratch = scratch_dir(state_dir, batch_id)
        replayed = path_exists(spark, scratch)
        handler(batch, batch_id)
        if not replayed:
            made.append(scratch)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    clear()


def _ensure_store(spark: SparkSession, store_dir: str) -> None:
    if not path_exists(spark, store_dir):
        match_store.create_empty_store(spark, store_dir)


# --- staged matches -----------------------------------------------------------------

def stream_staged_matches(spark: SparkSession, source_dir: str, state_dir: str,
                          files_per_batch: int | None = None, buckets: int = match_store.DEFAULT_BUCKETS) -> DataFrame:
    """Keep the staged matches current as landing rows arrive, in any order."""
    store = f"{state_dir}/store"
    _ensure_store(spark, store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        match_store.merge_rows(spark, batch, store, scratch_dir(state_dir, batch_id), buckets)

    _run(landing_stream(spark, source_dir, files_per_batch), apply, state_dir)
    return match_store.staged_from_store(match_store.read_store(spark, store))


# --- league tables ------------------------------------------------------------------

def _tables_for(kept: DataFrame) -> DataFrame:
    return marts.league_tables(marts.team_seasons(results.team_match_rows(clean_columns(kept))))


def stream_league_table(spark: SparkSession, source_dir: str, state_dir: str,
                        files_per_batch: int | None = None, buckets: int = match_store.DEFAULT_BUCKETS) -> DataFrame:
    """Keep every league table current while landing rows arrive.

    ``kept`` holds the kept row of every match, partitioned by league. The league is part of a match's key,
    so a batch can change the matches of its own leagues only: their rows are compared with the new ones,
    and their partitions of ``kept`` and of the published tables are replaced. A newer load's effect thus
    replaces the older one's, including a move to another season. A league's matches are dealt over
    ``buckets`` tasks.
    """
    kept_dir, tables_dir = f"{state_dir}/kept", f"{state_dir}/tables"
    row, columns = match_store.MATCH_ROW, match_store.MATCH_ROW.names

    def swap(scratch: str, schema: T.StructType, table_dir: str) -> DataFrame:
        """Replace the partitions of a table that a step has written to its scratch folder."""
        new = spark.read.schema(schema).parquet(scratch).select(schema.names)
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("league_code")
         .parquet(table_dir))
        return new

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        scratch = scratch_dir(state_dir, batch_id)
        write_once(keyed_played_rows(batch).select(columns), f"{scratch}/new")
        rows = spark.read.schema(row).parquet(f"{scratch}/new")
        write_once(rows.select("league_code").distinct(), f"{scratch}/leagues")
        if path_exists(spark, kept_dir):
            leagues = spark.read.schema("league_code string").parquet(f"{scratch}/leagues")
            rows = rows.unionByName(spark.read.schema(row).parquet(kept_dir).join(leagues, "league_code", "left_semi"))
        # one exchange serves both the choice and the partitioned write
        dealt = rows.withColumn("piece", match_store.bucket_of(F.col("match_id"), buckets)).repartition("league_code", "piece")
        newest = latest_per_key(dealt, ["league_code", "piece", "match_id"], newest_load_order(STAGED))
        write_once(newest.select(columns), f"{scratch}/kept", "league_code")
        tables = _tables_for(swap(f"{scratch}/kept", row, kept_dir))
        write_once(by_size(tables, "league_code"), f"{scratch}/tables", "league_code")
        swap(f"{scratch}/tables", tables.schema, tables_dir)

    _run(landing_stream(spark, source_dir, files_per_batch), apply, state_dir)
    cols = marts_columns()
    return spark.read.parquet(tables_dir).select(cols)


def marts_columns() -> list[str]:
    return [
        "team", "league_code", "season_code", "played", "wins", "draws", "losses", "total_points",
        "goals_for", "goals_against", "goal_difference", "avg_goals_scored", "avg_goals_conceded",
        "home_wins", "away_wins", "home_goals_for", "away_goals_for", "avg_shots", "avg_shots_on_target",
        "avg_corners", "avg_fouls", "total_yellows", "total_reds", "clean_sheets", "times_favoured_and_won",
        "times_favoured", "season_start_date", "season_end_date", "points_per_game", "win_pct",
        "favourite_conversion_pct", "position", "teams_in_league", "zone",
    ]


# --- score alerts -------------------------------------------------------------------

def _triple_changed(a: str, b: str):
    return ~F.col(f"{a}_home_goals").eqNullSafe(F.col(f"{b}_home_goals")) | \
        ~F.col(f"{a}_away_goals").eqNullSafe(F.col(f"{b}_away_goals")) | \
        ~F.col(f"{a}_result").eqNullSafe(F.col(f"{b}_result"))


def score_alerts(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Alerts for ``rows`` against the load winners of the same matches.

    ``loads`` holds the best row of every load of the matches concerned; the
    row staging would keep among the loads before a row's load is the best
    row of the latest earlier load, found with ``lag`` over each match's loads.
    """
    w = Window.partitionBy("match_id").orderBy("loaded_at")
    prev = loads.select(
        "match_id", "loaded_at",
        F.lag("fthg").over(w).alias("old_home_goals"),
        F.lag("ftag").over(w).alias("old_away_goals"),
        F.lag("ftr").over(w).alias("old_result"),
        F.lag("loaded_at").over(w).alias("_prev_load"),
    )
    probes = rows.select(
        "match_id", "loaded_at",
        F.col("fthg").alias("new_home_goals"), F.col("ftag").alias("new_away_goals"), F.col("ftr").alias("new_result"),
    )
    j = probes.join(prev, ["match_id", "loaded_at"]).where(F.col("_prev_load").isNotNull())
    return j.where(_triple_changed("old", "new")).select(
        "match_id", "loaded_at", "old_home_goals", "old_away_goals", "old_result",
        "new_home_goals", "new_away_goals", "new_result",
    ).distinct()


def stream_score_alerts(spark: SparkSession, source_dir: str, state_dir: str,
                        files_per_batch: int | None = None, buckets: int = match_store.DEFAULT_BUCKETS) -> DataFrame:
    """Alert whenever a newly landed load changes a match's score or result."""
    store, alerts_dir = f"{state_dir}/store", f"{state_dir}/alerts"
    _ensure_store(spark, store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = match_store.merge_rows(spark, batch, store, scratch_dir(state_dir, batch_id), buckets)
        stored = match_store.read_store(spark, store).join(
            new.select("key_bucket").distinct(), "key_bucket", "left_semi").join(new, "match_id", "left_semi")
        # alerts read no column after the results, so no other is compared or moved
        loads = latest_per_key(stored, ["match_id", "loaded_at"], newest_load_order(RESULTS))
        (score_alerts(keyed_played_rows(batch), loads).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts_dir))

    _run(landing_stream(spark, source_dir, files_per_batch), apply, state_dir)
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA + ", batch_id long").parquet(alerts_dir).drop("batch_id").distinct()


ALERT_SCHEMA = (
    "match_id string, loaded_at timestamp_ntz, old_home_goals int, old_away_goals int, old_result string, "
    "new_home_goals int, new_away_goals int, new_result string"
)


# --- load monitor -------------------------------------------------------------------

CLOSING_DELAY = dt.timedelta(hours=6)  # a load run takes less than this, from its first file to its last
MONITOR_KEYS = ["window_start", "window_end", "league_code"]
MONITOR_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, league_code string, rows long, files long"
SHARES_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, league_code string, source_url string, rows long, "
                 "newest timestamp_ntz, batch_id long")


def stream_load_monitor(spark: SparkSession, source_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Rows and files landed per league in hourly windows of load time.

    Each batch writes its own counts per window, league and file to ``counts``, and then the complete counts
    over all rows so far to ``published``, which holds one table a batch. A window is added to ``closed``
    once, by the first batch after which the newest load time seen lies ``CLOSING_DELAY`` past its end; rows that
    come later still enter the published counts. All three are keyed by batch, so a batch replayed after
    a stop replaces what it wrote. Returns the newest published table.
    """
    shares_dir, published_dir, closed_dir = (f"{state_dir}/{d}" for d in ("counts", "published", "closed"))

    def write(df: DataFrame, batch_id: int, path: str) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        start = F.date_trunc("hour", "loaded_at").cast("timestamp_ntz")
        write(batch.groupBy(start.alias("window_start"), (start + F.lit(dt.timedelta(hours=1))).alias("window_end"),
                            "league_code", "source_url").agg(
            F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("newest")), batch_id, shares_dir)
        shares = spark.read.schema(SHARES_SCHEMA).parquet(shares_dir).where(F.col("batch_id") <= batch_id)
        write(shares.groupBy(*MONITOR_KEYS).agg(
            F.sum("rows").alias("rows"), F.count_distinct("source_url").alias("files")), batch_id, published_dir)
        counts = spark.read.schema(MONITOR_SCHEMA + ", batch_id long").parquet(published_dir).where(
            F.col("batch_id") == batch_id).drop("batch_id")
        horizon = shares.agg(F.max("newest")).first()[0] - CLOSING_DELAY
        done = counts.where(F.col("window_end") <= F.lit(horizon).cast("timestamp_ntz"))
        if path_exists(spark, closed_dir):
            reported = spark.read.schema(MONITOR_SCHEMA + ", batch_id long").parquet(closed_dir).where(
                F.col("batch_id") < batch_id)
            done = done.join(reported, MONITOR_KEYS, "left_anti")
        write(done, batch_id, closed_dir)

    _run(landing_stream(spark, source_dir, files_per_batch), apply, state_dir)
    if not path_exists(spark, published_dir):
        return spark.createDataFrame([], MONITOR_SCHEMA)
    published = spark.read.schema(MONITOR_SCHEMA + ", batch_id long").parquet(published_dir)
    return published.where(F.col("batch_id") == published.agg(F.max("batch_id")).first()[0]).drop("batch_id")


# --- file ingestion -----------------------------------------------------------------

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LISTED_FILE_SCHEMA = "path string, modification_time timestamp_ntz, length long, content binary"


def dropped_files(spark: SparkSession, drop_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The files arriving in a folder, as a stream in order of modification time."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(drop_dir).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content")


def listed_files(spark: SparkSession, listing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of an arriving listing (Parquet, one row per file with its bytes), as a stream."""
    reader = spark.readStream.schema(LISTED_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(listing_dir)


def stream_ingest_files(files: DataFrame, landing_dir: str, state_dir: str, base_url: str | None = None) -> DataFrame:
    """Turn each CSV file of a stream of files into landing rows exactly once.

    Every batch's rows carry the time the batch was processed as their load time and are written
    under the batch id, so a batch replayed after a stop replaces its own rows. Returns the landing
    rows written by this job.
    """
    spark = files.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        processed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        rows = csv_ingest.ingest_match_files(batch, processed_at, base_url)
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(landing_dir))

    _run(files, apply, state_dir)
    if not path_exists(spark, landing_dir):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_dir).select(LANDING_SCHEMA.names)


# DuckDB statement of the load monitor's counts once every landing row has arrived.
LOAD_MONITOR_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS window_end,
  league_code, count(*) AS rows, count(DISTINCT source_url) AS files
FROM raw_matches_flat GROUP BY 1, 2, 3"""


def _score_alerts_sql() -> str:
    from fulltime.plans.landing_reports import _KEY, _ORDER, _PLAYED

    return f"""
WITH k AS (SELECT *, {_KEY} AS match_id FROM raw_matches_flat WHERE {_PLAYED}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, loaded_at ORDER BY {_ORDER}) AS rn FROM k) x
      WHERE rn = 1),
p AS (SELECT match_id, loaded_at, lag(fthg) OVER o AS old_home_goals, lag(ftag) OVER o AS old_away_goals,
        lag(ftr) OVER o AS old_result, lag(loaded_at) OVER o AS prev_load
      FROM w WINDOW o AS (PARTITION BY match_id ORDER BY loaded_at))
SELECT DISTINCT k.match_id, k.loaded_at, p.old_home_goals, p.old_away_goals, p.old_result,
  k.fthg AS new_home_goals, k.ftag AS new_away_goals, k.ftr AS new_result
FROM k JOIN p ON p.match_id = k.match_id AND p.loaded_at = k.loaded_at
WHERE p.prev_load IS NOT NULL AND (p.old_home_goals IS DISTINCT FROM k.fthg OR p.old_away_goals IS DISTINCT FROM k.ftag
  OR p.old_result IS DISTINCT FROM k.ftr)"""


# DuckDB statement of every score alert once the whole landing table has arrived.
SCORE_ALERTS_SQL = _score_alerts_sql()
