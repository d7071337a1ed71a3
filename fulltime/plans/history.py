"""Every version of each staged match, with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulltime.operators.dedup import latest_per_key
from fulltime.plans.staging import STAGED_COLUMNS, clean_columns, keyed_played_rows, newest_load_order, staged_sql

VERSION_COLUMNS = [c for c in STAGED_COLUMNS if c != "loaded_at"]


def match_history(raw: DataFrame) -> DataFrame:
    """(staged columns, version, valid_from, valid_to): one row for each change of a staged match.

    The row that staging keeps at any time is the best one of the newest load until then, so a match
    has at most one version a load. Loads that change nothing start none; a return to earlier values is
    a new version. The matches as they stood at a time ``t`` are the rows with ``valid_from <= t`` and a
    ``valid_to`` that is later or NULL.
    """
    # one exchange serves the best row of each load and the comparison of loads
    rows = keyed_played_rows(raw).repartition("match_id")
    loads = clean_columns(latest_per_key(rows, ["match_id", "loaded_at"], newest_load_order()))
    in_time = Window.partitionBy("match_id").orderBy("loaded_at")
    values = F.struct(*VERSION_COLUMNS)
    changed = loads.withColumn("before", F.lag(values).over(in_time)).where(~F.col("before").eqNullSafe(values))
    return changed.select(
        *VERSION_COLUMNS, F.row_number().over(in_time).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"))


def matches_at(history: DataFrame, time) -> DataFrame:
    """The staged matches as they stood at a time."""
    t = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        VERSION_COLUMNS)


# DuckDB statement of the history over the landing table.
MATCH_HISTORY_SQL = f"""
WITH loads AS ({staged_sql("match_id, loaded_at")}),
packed AS (SELECT *, row({", ".join(VERSION_COLUMNS)}) AS v FROM loads),
changed AS (
  SELECT * FROM (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS nth FROM packed
                 WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at))
  WHERE nth = 1 OR v IS DISTINCT FROM before)
SELECT {", ".join(VERSION_COLUMNS)}, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at)"""
