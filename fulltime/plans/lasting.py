"""Lasting models: a landing table and six models under lasting names, kept current run by run.

``raw.raw_matches_flat`` is partitioned by load date and league, and keeps the overflow values parsed beside
their text. ``staging.staged_versions`` holds the
best row of every match and load date in the staged layout, in buckets of ``match_id``; the view
``staging.stg_matches`` picks each match's newest one, which needs no exchange. The five tables in
``analytics`` are partitioned so that a run replaces only the league seasons it changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fulltime.functions.columns import season_start_year
from fulltime.operators.dedup import latest_per_key
from fulltime.operators.materialize import materialize
from fulltime.plans import marts, results
from fulltime.plans.quality import MODEL_CHECKS
from fulltime.plans.recovered import with_parsed_overflow
from fulltime.plans.staging import STAGED, STAGED_COLUMNS, TIE_COLUMNS, clean_columns, keyed_played_rows, newest_load_order
from fulltime.sources.catalogue import Warehouse
from fulltime.sources.match_store import MATCH_ROW
from fulltime.sources.sinks import by_size

SEASON = ["league_code", "season_code"]
LANDING, VERSIONS = "raw_matches_flat", "staged_versions"
# model -> key, partition columns
MODELS = {
    "stg_matches": (["match_id"], []),
    "int_match_results": (["match_id", "venue"], SEASON),
    "mart_team_seasons": (["team", *SEASON], SEASON),
    "mart_league_seasons": (["team", *SEASON], SEASON),
    "mart_head_to_head": (["team_1", "team_2", "league_code"], ["league_code"]),
    "mart_referee_stats": (["referee"], []),
}
SUMMARIES = {"mart_team_seasons", "mart_league_seasons", "mart_head_to_head"}  # a row for each team or pair
CHANGES = "model string, rows_added long, rows_removed long, rows_changed long, rows_unchanged long"


def run_date_of(loaded_at: str = "loaded_at") -> Column:
    return F.to_date(loaded_at).cast("string")


def loaded_on(date: dt.date | str) -> Column:
    """Landing rows of one load date, as bounds that reach the scan."""
    start = dt.datetime.fromisoformat(str(date))
    bounds = [F.lit(t).cast("timestamp_ntz") for t in (start, start + dt.timedelta(days=1))]
    return (F.col("loaded_at") >= bounds[0]) & (F.col("loaded_at") < bounds[1])


# --- staged matches -----------------------------------------------------------------

def versions_of(raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """The best row of each match and load date, with the season start that decides between ties.

    With ``buckets``, one exchange serves both the choice and the buckets they are stored in.
    """
    rows = keyed_played_rows(raw).withColumn("run_date", run_date_of())
    if buckets:
        rows = rows.select(*MATCH_ROW.names, "run_date").repartition(buckets, "match_id")
    best = latest_per_key(rows, ["match_id", "run_date"], newest_load_order(STAGED))
    return clean_columns(best).withColumns({"season_start": season_start_year("season_code"), "run_date": run_date_of()})


def newest(versions: DataFrame) -> DataFrame:
    """The staged matches: each match's best version, in the order of staging."""
    order = [F.col("loaded_at").desc_nulls_first(), F.col("season_start").desc_nulls_last(),
             *(F.col(c).desc_nulls_last() for c in TIE_COLUMNS)]
    return latest_per_key(versions, ["match_id"], order).select(STAGED_COLUMNS)


def add_versions(warehouse: Warehouse, dated: DataFrame) -> None:
    """Store versions, dealt by bucket, by load date and match; those of the same load dates are replaced."""
    if warehouse.has(VERSIONS):
        dated.select(warehouse.read(VERSIONS).columns).write.option("partitionOverwriteMode", "dynamic").insertInto(
            warehouse.name(VERSIONS), overwrite=True)
        return
    (dated.write.format("parquet").partitionBy("run_date").bucketBy(warehouse.buckets, "match_id").sortBy("match_id")
     .option("compression", "zstd").option("path", f"{warehouse.folder}/{VERSIONS}").saveAsTable(warehouse.name(VERSIONS)))
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["season_start", *TIE_COLUMNS])
    warehouse.spark.sql(f"""
        CREATE VIEW {warehouse.name("stg_matches")} AS SELECT {", ".join(STAGED_COLUMNS)} FROM (
          SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC NULLS FIRST, {order}) AS nth
          FROM {warehouse.name(VERSIONS)}) WHERE nth = 1""")


# --- the landing table --------------------------------------------------------------

def land(warehouse: Warehouse, raw: DataFrame) -> None:
    """Store landing rows by load date and league; a load date that is stored already is replaced."""
    by = ["run_date", "league_code"]
    # the parsed values are wide, so the rows move before they are parsed
    dated = with_parsed_overflow(by_size(raw.withColumn("run_date", run_date_of()), *by))
    dated = dated.select(*[c for c in dated.columns if c != "run_date"], "run_date")
    path = warehouse.write(dated, LANDING, *by, dealt=True)
    if not warehouse.has(LANDING):
        warehouse.publish(dated, LANDING, path, *by)
        return
    come = warehouse.partitions(path, *by)
    gone = on_dates(warehouse, {values["run_date"] for values, _ in come})
    warehouse.switch(LANDING, [values for values, _ in gone], come)


def on_dates(warehouse: Warehouse, run_dates: set[str]) -> list[tuple[dict, str]]:
    """The landing partitions of some load dates, with their folders: at most one a date and league."""
    rows = warehouse.read(LANDING).where(F.col("run_date").isin(sorted(run_dates)))
    return warehouse.folders(rows, "run_date", "league_code")


def league_rows(warehouse: Warehouse, league_code: str) -> DataFrame:
    """A league's landing rows, from its own partitions."""
    return warehouse.read(LANDING).where(F.col("league_code") == league_code)


# --- checks counted during the write ------------------------------------------------

def observed(df: DataFrame, model: str) -> tuple[DataFrame, Observation]:
    """``df`` with the declared checks of a model, counted when it is written."""
    counts = []
    for i, check in enumerate(MODEL_CHECKS):
        if check.model != model or check.check_name == "unique":
            continue
        if check.check_name == "not_null":
            failures = F.count_if(F.col(check.column_name).isNull())
        elif check.check_name == "expression":
            failures = F.count_if(~F.expr(check.column_name))
        else:
            wrong = F.when(~F.col(check.column_name).isin(list(check.accepted)), F.col(check.column_name))
            failures = F.size(F.collect_set(wrong)).cast("long")  # values outside a short list
        counts.append(failures.alias(f"check_{i}"))
    observation = Observation(model)
    return df.observe(observation, *counts), observation


def counted_checks(spark: SparkSession, seen: Iterable[Observation], repeated: int) -> DataFrame:
    """The report of all declared checks, from those counted during the writes and the number of repeated match keys."""
    found = {name: value for o in seen for name, value in o.get.items()}
    report = [(c.model, c.check_name, c.column_name, found.get(f"check_{i}", repeated)) for i, c in enumerate(MODEL_CHECKS)]
    checks = spark.createDataFrame(report, "model string, check_name string, column_name string, failures long")
    return checks.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# --- publishing ---------------------------------------------------------------------

def publish_all(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Build the five tables from staged matches and publish them together; returns the checks.

    All checks but one are counted while the tables are written. The keys of staged matches are
    checked where they lie in their buckets.
    """
    watched, seen = {}, {}
    checked, seen["stg_matches"] = observed(staged, "stg_matches")

    def write(model: str, df: DataFrame, dealt: bool = False) -> DataFrame:
        if any(c.model == model for c in MODEL_CHECKS):
            df, seen[model] = observed(df, model)
        watched[model] = df, warehouse.write(df, model, *MODELS[model][1], summary=model in SUMMARIES, dealt=dealt)
        return warehouse.written(*watched[model])

    # a match moves to its season once, before it becomes two rows
    rows = write("int_match_results", results.team_match_rows(by_size(checked, *SEASON)), dealt=True)
    seasons = write("mart_team_seasons", marts.team_seasons(rows))
    write("mart_league_seasons", marts.league_tables(seasons))
    write("mart_head_to_head", marts.head_to_head(staged))
    write("mart_referee_stats", marts.referee_stats(staged))
    for model, (df, path) in watched.items():
        warehouse.publish(df, model, path, *MODELS[model][1])
    repeated = staged.groupBy("match_id").count().where("count > 1").count()
    checks = counted_checks(warehouse.spark, seen.values(), repeated)
    warehouse.publish(checks, "quality_report", warehouse.write(checks, "quality_report"))
    return checks


def create_models(warehouse: Warehouse, raw: DataFrame) -> None:
    """Land rows in a new warehouse and publish all models over them."""
    warehouse.open()
    land(warehouse, raw)
    add_versions(warehouse, versions_of(raw, warehouse.buckets))
    publish_all(warehouse, warehouse.read("stg_matches"))


# --- one more run -------------------------------------------------------------------

def compared(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows of two versions of a table side by side, NULL where one lacks the key."""
    values = F.struct(*sorted(set(before.columns) - set(key)), F.lit(1).alias("present"))
    sides = before.select(*key, values.alias("old")).unionByName(
        after.select(*key, values.alias("new")), allowMissingColumns=True)
    return sides.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))


def count_changes(pairs: DataFrame) -> tuple[int, int, int]:
    """Rows added, removed and changed."""
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return tuple(pairs.agg(F.count_if(~old), F.count_if(~new),
                           F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new")))).first())


def within(df: DataFrame, groups: list[dict]) -> DataFrame:
    """The rows of some leagues or league seasons, by conditions that reach the partitions."""
    if not groups:
        return df.where(F.lit(False))
    columns = list(groups[0])
    for c in columns:
        df = df.where(F.col(c).isin(sorted({g[c] for g in groups})))
    wanted = ["\t".join(g[c] for c in columns) for g in groups]
    return df.where(F.concat_ws("\t", *columns).isin(wanted))


def apply_run(warehouse: Warehouse, run: DataFrame) -> DataFrame:
    """Land the rows of a new load run and bring all models up to date; returns the changes of each model.

    Only matches that the run changes count. Their league seasons, before and after, are built again, as
    are the head-to-head records of their leagues and the records of their referees; no other
    partition is written. The stored versions come last: a run that stopped is simply applied again.
    """
    spark = warehouse.spark
    versions = materialize(versions_of(run), "run_versions")
    stored, ids = warehouse.read(VERSIONS), versions.select("match_id").distinct()
    before = newest(stored.join(ids, "match_id", "left_semi"))
    dates = [r[0] for r in versions.select("run_date").distinct().collect()]  # as many as the run has days
    together = stored.where(~F.col("run_date").isin(dates)).unionByName(versions)
    after = newest(together.join(ids, "match_id", "left_semi"))
    pairs = materialize(compared(before, after, ["match_id"]), "matches")
    # a later load of the same values changes no model but the view
    changed = pairs.where(~F.col("old").dropFields("loaded_at").eqNullSafe(F.col("new").dropFields("loaded_at")))
    sides = changed.select(F.explode(F.array("old", "new")).alias("m")).where("m is not null").select(
        "m.league_code", "m.season_code", "m.referee")
    # a row for each league season at most
    seasons = [r.asDict() for r in sides.select(*SEASON).distinct().collect()]
    leagues = [{"league_code": c} for c in sorted({s["league_code"] for s in seasons})]
    referees = materialize(sides.select("referee").distinct().where("referee is not null"), "referees")

    staged = newest(together)
    report = [("stg_matches", *count_changes(pairs), warehouse.read("stg_matches").count())]
    switches = []

    def renew(model: str, df: DataFrame, groups: list[dict]) -> DataFrame:
        key, by = MODELS[model]
        df = df.select(warehouse.read(model).columns)
        path = warehouse.write(df, model, *by, summary=model in SUMMARIES)
        new = warehouse.written(df, path)
        old = within(warehouse.read(model), groups) if by else warehouse.read(model)
        report.append((model, *count_changes(compared(old, new, key)), warehouse.read(model).count()))
        switches.append((model, df, path, groups))
        return new

    if seasons:
        # a league is part of the match key, so matches of other leagues can be left out first
        in_leagues = newest(within(together, leagues))
        rows = renew("int_match_results", results.team_match_rows(within(in_leagues, seasons)), seasons)
        table = renew("mart_team_seasons", marts.team_seasons(rows), seasons)
        renew("mart_league_seasons", marts.league_tables(table), seasons)
        renew("mart_head_to_head", marts.head_to_head(in_leagues), leagues)
        others = warehouse.read("mart_referee_stats").join(referees, "referee", "left_anti")
        renew("mart_referee_stats", others.unionByName(
            marts.referee_stats(staged.join(referees, "referee", "left_semi"))), [])
    else:
        report += [(model, 0, 0, 0, warehouse.read(model).count()) for model in list(MODELS)[1:]]

    land(warehouse, run)
    for model, df, path, groups in switches:
        by = MODELS[model][1]
        if by:
            warehouse.switch(model, groups, warehouse.partitions(path, *by))
        else:
            warehouse.publish(df, model, path)
    add_versions(warehouse, versions.repartition(warehouse.buckets, "match_id"))
    return spark.createDataFrame([(m, a, r, c, n - r - c) for m, a, r, c, n in report], CHANGES)


# --- taking a run back --------------------------------------------------------------

WITHDRAWN = ("match_id string, league_code string, outcome string, withdrawn_loaded_at timestamp_ntz, "
             "withdrawn_home_goals int, withdrawn_away_goals int, restored_loaded_at timestamp_ntz, "
             "restored_home_goals int, restored_away_goals int")


def withdraw_run(warehouse: Warehouse, run_date: dt.date | str) -> DataFrame:
    """Take a load date out of the landing table, rebuild all models without it, and list the matches it held.

    The run's files are not touched: their partitions move to ``raw.withdrawn_rows``, where the rows can be
    examined or landed again. Returns one row for each match whose current version came from the run.
    """
    day = str(run_date)
    versions = warehouse.read(VERSIONS)
    remaining = versions.where(F.col("run_date") != day)
    lost = warehouse.read("stg_matches").where(F.to_date("loaded_at") == F.lit(day).cast("date"))
    left = newest(remaining).select(
        "match_id", *[F.col(c).alias(f"restored_{n}") for c, n in
                      (("loaded_at", "loaded_at"), ("home_goals_ft", "home_goals"), ("away_goals_ft", "away_goals"))])
    listed = materialize(lost.join(left, "match_id", "left").select(
        "match_id", "league_code", F.when(F.col("restored_loaded_at").isNull(), "removed").otherwise("restored").alias("outcome"),
        F.col("loaded_at").alias("withdrawn_loaded_at"), F.col("home_goals_ft").alias("withdrawn_home_goals"),
        F.col("away_goals_ft").alias("withdrawn_away_goals"), "restored_loaded_at", "restored_home_goals",
        "restored_away_goals"), "withdrawn")

    by = ["run_date", "league_code"]
    moved = on_dates(warehouse, {day})
    if not moved:
        return listed
    if not warehouse.has("withdrawn_rows"):
        none = warehouse.read(LANDING).limit(0)
        warehouse.publish(none, "withdrawn_rows", warehouse.write(none, "withdrawn_rows", *by), *by)
    publish_all(warehouse, newest(remaining))
    warehouse.switch("withdrawn_rows", [], moved)
    warehouse.switch(VERSIONS, [{"run_date": day}], [])
    warehouse.switch(LANDING, [values for values, _ in moved], [])
    return listed
