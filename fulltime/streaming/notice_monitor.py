"""Hourly load counts from load notices, with closed windows and late notices kept apart.

A window closes when the newest load time announced so far is an hour past its end. Whether a notice
is late depends only on the notices that arrived before it, never on how the stream was cut into
batches, so every notice's watermark is worked out from its own arrival time.

State folder: ``counts`` (what each batch counted), ``closed`` (each window's final in-time counts,
written once by the batch that closed it), ``progress`` (how far each batch got). All are keyed by
batch, so a batch that runs again after a stop replaces its own share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.sources.sinks import path_exists

NOTICE_SCHEMA = ("notice_id long, arrived_at timestamp_ntz, loaded_at timestamp_ntz, league_code string, "
                 "source_url string, rows long")
COUNTS_SCHEMA = ("window_start timestamp_ntz, league_code string, source_url string, late boolean, rows long, "
                 "batch_id long")
PROGRESS_SCHEMA = ("last_arrival timestamp_ntz, newest_before timestamp_ntz, newest timestamp_ntz, "
                   "horizon timestamp_ntz, batch_id long")
HOUR = dt.timedelta(hours=1)
WINDOW_KEYS = ["window_start", "league_code"]


def newest_before_arrival(notices: DataFrame) -> DataFrame:
    """Add ``newest_before``: the latest load time among the notices that arrived earlier.

    A running maximum over all notices would need them in one task. Instead the minutes' maxima run
    over the minutes (one small row each), and each minute's own notices only over that minute.
    """
    marked = notices.withColumn("_minute", F.date_trunc("minute", "arrived_at"))
    over_minutes = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = marked.groupBy("_minute").agg(F.max("loaded_at").alias("_newest")).select(
        "_minute", F.max("_newest").over(over_minutes).alias("_earlier_minutes"))
    arrival = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    in_minute = Window.partitionBy("_minute").orderBy(arrival).rangeBetween(Window.unboundedPreceding, -1)
    return marked.join(minutes, "_minute").withColumn(
        "newest_before", F.greatest("_earlier_minutes", F.max("loaded_at").over(in_minute))
    ).drop("_minute", "_earlier_minutes")


def _write_share(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _count_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    counts_dir, progress_dir = f"{state_dir}/counts", f"{state_dir}/progress"
    before = None
    if path_exists(spark, progress_dir):
        # one row per batch
        before = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_dir).where(
            F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
    last, newest_before, newest, horizon = before[:4] if before else (None,) * 4

    def at(value):
        return F.lit(value).cast("timestamp_ntz")

    # notices that share their arrival time with the end of the last batch do not count as later than it
    from_earlier = F.when(F.col("arrived_at") > at(last), at(newest)).otherwise(at(newest_before))
    seen = newest_before_arrival(batch).withColumn("newest_before", F.greatest("newest_before", from_earlier))
    start = F.date_trunc("hour", "loaded_at").cast("timestamp_ntz")
    late = F.coalesce(start + F.lit(HOUR) <= F.col("newest_before") - F.lit(HOUR), F.lit(False))
    _write_share(
        seen.groupBy(start.alias("window_start"), "league_code", "source_url", late.alias("late")).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")), batch_id, counts_dir)

    end = seen.agg(F.max("arrived_at").alias("last_arrival"),
                   F.max_by("newest_before", "arrived_at").alias("newest_before"),
                   F.greatest(F.max("loaded_at"), at(newest)).alias("newest"))
    end = end.withColumn("horizon", F.col("newest_before") - F.lit(HOUR)).first()
    if end["horizon"] is not None:
        closes = F.col("window_start") + F.lit(HOUR)
        now_closed = (closes <= at(end["horizon"])) & (F.lit(horizon is None) | (closes > at(horizon)))
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir).where(F.col("batch_id") <= batch_id)
        _write_share(_windows(counts.where(now_closed & ~F.col("late"))).drop("late_rows", "late_files"),
                     batch_id, f"{state_dir}/closed")
    progress = spark.createDataFrame([(*end, batch_id)], PROGRESS_SCHEMA).drop("batch_id")
    _write_share(progress, batch_id, progress_dir)


def _windows(counts: DataFrame) -> DataFrame:
    late = F.col("late")
    return counts.groupBy(*WINDOW_KEYS).agg(
        F.coalesce(F.sum(F.when(~late, F.col("rows"))), F.lit(0)).alias("rows"),
        F.count_distinct(F.when(~late, F.col("source_url"))).alias("files"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("source_url"))).alias("late_files"),
    ).select("window_start", (F.col("window_start") + F.lit(HOUR)).alias("window_end"), "league_code",
             "rows", "files", "late_rows", "late_files")


def monitor_load_notices(spark: SparkSession, source_dir: str, state_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Count the notices that have arrived; every window as if it closed now, late notices apart.

    Files must arrive in order of ``arrived_at``. The windows that are closed for good are in
    ``{state_dir}/closed``.
    """
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _count_batch(batch, batch_id, state_dir)

    (reader.parquet(source_dir).writeStream.foreachBatch(apply).trigger(availableNow=True)
     .option("checkpointLocation", f"{state_dir}/checkpoint").start().awaitTermination())
    if not path_exists(spark, f"{state_dir}/counts"):
        return _windows(spark.createDataFrame([], COUNTS_SCHEMA))
    return _windows(spark.read.schema(COUNTS_SCHEMA).parquet(f"{state_dir}/counts"))


# DuckDB statement of the counts once every notice has arrived.
NOTICE_COUNTS_SQL = """
WITH seen AS (
  SELECT *, date_trunc('hour', loaded_at) AS window_start,
    (SELECT max(loaded_at) FROM load_notices b WHERE b.arrived_at < a.arrived_at) AS newest_before
  FROM load_notices a),
marked AS (
  SELECT *, coalesce(window_start + INTERVAL 1 HOUR <= newest_before - INTERVAL 1 HOUR, false) AS late FROM seen)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, league_code,
  CAST(coalesce(sum(rows) FILTER (WHERE NOT late), 0) AS BIGINT) AS rows,
  count(DISTINCT source_url) FILTER (WHERE NOT late) AS files,
  CAST(coalesce(sum(rows) FILTER (WHERE late), 0) AS BIGINT) AS late_rows,
  count(DISTINCT source_url) FILTER (WHERE late) AS late_files
FROM marked GROUP BY window_start, league_code"""
