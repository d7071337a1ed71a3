"""One function per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a data folder holding ``raw_matches_flat.parquet``,
``match_files.parquet`` and ``league_codes.parquet``. Each function returns
the job's result as a DataFrame; jobs that publish tables also write them
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulltime.plans import marts, results, staging
from fulltime.sources.tables import read_landing


CARDS = "away_reds"  # the last of the columns on what happened in a match


def _staged(spark: SparkSession, root: str, last: str | None = staging.RESULTS) -> DataFrame:
    """Staged matches for a report that reads no column after ``last``, so that the scan reads none either."""
    return staging.stage_matches(read_landing(spark, root), last)


def _whole_staged(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_matches(read_landing(spark, root))


def _team_rows(spark: SparkSession, root: str, last: str | None = staging.RESULTS) -> DataFrame:
    return results.team_match_rows(_staged(spark, root, last))


def _team_seasons(spark: SparkSession, root: str, last: str | None = staging.RESULTS) -> DataFrame:
    return marts.team_seasons(_team_rows(spark, root, last))


def _published(model: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    from fulltime.session import work_dir
    from fulltime.sources.sinks import publish_table

    return publish_table(model, warehouse or f"{work_dir(model.sparkSession)}/warehouse", name)


def stage_matches(spark: SparkSession, root: str) -> DataFrame:
    """Staged matches, one row per match with the newest load winning; published as the view ``stg_matches``."""
    staged = _whole_staged(spark, root)
    staged.createOrReplaceTempView("stg_matches")
    return staged


def team_match_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Two team rows per staged match, written as the table ``int_match_results``."""
    return _published(results.team_match_rows(_whole_staged(spark, root)), "int_match_results", warehouse)


def team_seasons(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Season summary per team, league and season, written as the table ``mart_team_seasons``."""
    return _published(_team_seasons(spark, root, None), "mart_team_seasons", warehouse)


def league_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Final league table of every league season, written as the table ``mart_league_seasons``."""
    return _published(_tables(spark, root, None), "mart_league_seasons", warehouse)


def head_to_head(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """All-time record per pair of teams within a league (two meetings or more), as ``mart_head_to_head``."""
    return _published(marts.head_to_head(_staged(spark, root)), "mart_head_to_head", warehouse)


def referee_stats(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Career statistics of referees with ten matches or more, written as the table ``mart_referee_stats``."""
    return _published(marts.referee_stats(_staged(spark, root, CARDS)), "mart_referee_stats", warehouse)


# --- helpers shared by the reports -------------------------------------------------

def _kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.kept_landing_rows(read_landing(spark, root))


def _tables(spark: SparkSession, root: str, last: str | None = staging.RESULTS) -> DataFrame:
    return marts.league_tables(_team_seasons(spark, root, last))


def _league_codes(spark: SparkSession, root: str) -> DataFrame:
    from fulltime.sources.tables import read_league_codes

    return read_league_codes(spark, root)


# --- reports over staged matches ---------------------------------------------------

def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Home, draw and away shares and mean goals per league season."""
    from fulltime.plans import match_reports

    return match_reports.home_advantage(_staged(spark, root))


def scoreline_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of each final score per league."""
    from fulltime.plans import match_reports

    return match_reports.scoreline_frequencies(_staged(spark, root))


def ht_ft_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Half-time to full-time result transitions per league."""
    from fulltime.plans import match_reports

    return match_reports.ht_ft_transitions(_staged(spark, root))


def biggest_wins(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest winning margins of each league."""
    from fulltime.plans import match_reports

    return match_reports.biggest_wins(_staged(spark, root))


def goals_over_2_5_rate(spark: SparkSession, root: str) -> DataFrame:
    """Shares of matches with three or more goals and with both sides scoring."""
    from fulltime.plans import match_reports

    return match_reports.goals_over_2_5_rate(_staged(spark, root))


def data_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of optional data per league season."""
    from fulltime.plans import match_reports

    return match_reports.data_completeness(_whole_staged(spark, root))


def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Matches, teams, dates, results and goals per league season."""
    from fulltime.plans import match_reports

    return match_reports.league_season_summary(_staged(spark, root))


def referee_league_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per referee, league and season: matches, card rates and home-win share."""
    from fulltime.plans import match_reports

    return match_reports.referee_league_breakdown(_staged(spark, root, CARDS))


def referee_home_bias(spark: SparkSession, root: str) -> DataFrame:
    """Career referees' home wins against their league seasons' home-win rates."""
    from fulltime.plans import match_reports

    return match_reports.referee_home_bias(_staged(spark, root, CARDS))


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Team names differing only in case or white space."""
    from fulltime.plans import match_reports

    return match_reports.team_name_variants(_staged(spark, root))


def unparseable_dates(spark: SparkSession, root: str) -> DataFrame:
    """Kept matches with unreadable date text, per league season."""
    from fulltime.plans import match_reports

    return match_reports.unparseable_dates(_kept_rows(spark, root))


def rolling_goal_rate(spark: SparkSession, root: str) -> DataFrame:
    """Goals per match per league over a trailing 30-day window."""
    from fulltime.plans import team_reports

    return team_reports.rolling_goal_rate(_staged(spark, root))


# --- market reports ----------------------------------------------------------------

def bookmaker_margins(spark: SparkSession, root: str) -> DataFrame:
    """Mean bookmaker overround per league season and price set."""
    from fulltime.plans import market

    return market.bookmaker_margins(_whole_staged(spark, root))


def implied_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Margin-free implied probabilities of every match with average odds."""
    from fulltime.plans import market

    return market.implied_probabilities(_whole_staged(spark, root))


def market_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the market favourite won, per league season."""
    from fulltime.plans import market

    return market.market_accuracy(_whole_staged(spark, root))


def backtest_flat_stakes(spark: SparkSession, root: str) -> DataFrame:
    """Profit of one-unit betting rules at one bookmaker's prices."""
    from fulltime.plans import market

    return market.backtest_flat_stakes(_whole_staged(spark, root))


def long_shot_results(spark: SparkSession, root: str) -> DataFrame:
    """Matches won by a clear outsider."""
    from fulltime.plans import market

    return market.long_shot_results(_whole_staged(spark, root))


def favourite_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Win rate by band of implied win probability."""
    from fulltime.plans import market

    return market.favourite_calibration(_team_rows(spark, root, None))


def bookmaker_best_price_share(spark: SparkSession, root: str) -> DataFrame:
    """How often each bookmaker offered the best price, per league."""
    from fulltime.plans import market

    return market.bookmaker_best_price_share(_kept_rows(spark, root))


def odds_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bookmaker prices far from the market average."""
    from fulltime.plans import market

    return market.odds_outliers(_kept_rows(spark, root))


# --- landing reports ---------------------------------------------------------------

def duplicate_matches_report(spark: SparkSession, root: str) -> DataFrame:
    """Matches loaded more than once."""
    from fulltime.plans import landing_reports

    return landing_reports.duplicate_matches_report(read_landing(spark, root))


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose score changed between loads."""
    from fulltime.plans import landing_reports

    return landing_reports.score_corrections(read_landing(spark, root))


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows that staging drops, with the reason."""
    from fulltime.plans import landing_reports

    return landing_reports.staging_rejects(read_landing(spark, root))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows per file load, per league group and in total."""
    from fulltime.plans import landing_reports

    return landing_reports.load_counts(read_landing(spark, root))


def overflow_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Unknown source columns found in the overflow object, per league."""
    from fulltime.plans import landing_reports

    return landing_reports.overflow_key_inventory(read_landing(spark, root))


def league_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The league list, labelled main or extra."""
    from fulltime.plans import landing_reports

    return landing_reports.league_dimension(_league_codes(spark, root))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file a full download run requests."""
    from fulltime.plans import landing_reports

    return landing_reports.source_manifest(_league_codes(spark, root))


# --- team reports ------------------------------------------------------------------

def discipline_table(spark: SparkSession, root: str) -> DataFrame:
    """Cards, fouls and fair-play points per team season."""
    from fulltime.plans import team_reports

    return team_reports.discipline_table(_team_rows(spark, root, CARDS))


def points_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running points and goal difference through each team season."""
    from fulltime.plans import team_reports

    return team_reports.points_progression(_team_rows(spark, root))


def team_form_last5(spark: SparkSession, root: str) -> DataFrame:
    """Form over the previous five matches, for every team match."""
    from fulltime.plans import team_reports

    return team_reports.team_form_last5(_team_rows(spark, root))


def unbeaten_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest unbeaten and winning runs per team season."""
    from fulltime.plans import team_reports

    return team_reports.unbeaten_streaks(_team_rows(spark, root))


def team_rest_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of rest before every match of a team."""
    from fulltime.plans import team_reports

    return team_reports.team_rest_days(_team_rows(spark, root))


TABLE_DATE = "2015-01-01"


def table_on_date(spark: SparkSession, root: str, as_of: str = TABLE_DATE) -> DataFrame:
    """League tables as they stood on a date."""
    from fulltime.plans import team_reports

    return team_reports.table_on_date(_team_rows(spark, root), as_of)


def top_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-scoring teams of every league season."""
    from fulltime.plans import team_reports

    return team_reports.top_scoring_teams(_team_seasons(spark, root))


def season_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Best attack, best defence and most wins per league season."""
    from fulltime.plans import team_reports

    return team_reports.season_extremes(_team_seasons(spark, root))


def champions(spark: SparkSession, root: str) -> DataFrame:
    """Title winner of every league season."""
    from fulltime.plans import team_reports

    return team_reports.champions(_tables(spark, root))


def team_history(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals per team."""
    from fulltime.plans import team_reports

    return team_reports.team_history(_tables(spark, root))


def season_over_season(spark: SparkSession, root: str) -> DataFrame:
    """Each team season against the previous one in the same league."""
    from fulltime.plans import team_reports

    return team_reports.season_over_season(_tables(spark, root))


def promotions_relegations(spark: SparkSession, root: str) -> DataFrame:
    """Teams that changed tier between consecutive seasons of one country."""
    from fulltime.plans import team_reports

    return team_reports.promotions_relegations(_team_seasons(spark, root), _league_codes(spark, root))


def league_tables_named(spark: SparkSession, root: str) -> DataFrame:
    """League tables with league name, country and tier."""
    from fulltime.plans import team_reports

    return team_reports.league_tables_named(_tables(spark, root), _league_codes(spark, root))


# --- checks, builds and ingestion --------------------------------------------------

def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four checked models; staging and team seasons each feed several of them.

    They are written to the session's shared work folder, so the landing
    table is deduplicated once, not once per model, and a lost executor
    recomputes from the written tables rather than from the landing table.
    """
    from fulltime.operators.materialize import materialize

    staged = materialize(_whole_staged(spark, root), "stg_matches")
    rows = results.team_match_rows(staged)
    seasons = materialize(marts.team_seasons(rows), "mart_team_seasons")
    return {
        "stg_matches": staged,
        "int_match_results": rows,
        "mart_team_seasons": seasons,
        "mart_league_seasons": marts.league_tables(seasons),
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen declared checks with failures and status."""
    from fulltime.plans import quality

    return quality.quality_report(spark, _models(spark, root))


def quality_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every row that breaks one of the fifteen checks."""
    from fulltime.plans import quality

    return quality.quality_violations(_models(spark, root))


def build_all_marts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish every model from the landing table."""
    from fulltime.plans import build
    from fulltime.session import work_dir

    warehouse = warehouse or f"{work_dir(spark)}/warehouse"
    return build.build_all_marts(spark, read_landing(spark, root), warehouse)


def _files(spark: SparkSession, root: str) -> DataFrame:
    from fulltime.sources.tables import read_match_files

    return read_match_files(spark, root)


def default_run_at(files: DataFrame):
    """Load time of a run: when the newest listed file was written."""
    return files.agg({"modification_time": "max"}).first()[0]


def _parsed_files(spark: SparkSession, root: str, run_at=None, base_url: str | None = None) -> DataFrame:
    from fulltime.sources import csv_ingest

    files = _files(spark, root)
    return csv_ingest.ingest_match_files(files, run_at or default_run_at(files), base_url)


def ingest_match_files(spark: SparkSession, root: str, run_at=None, base_url: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Typed landing rows parsed from every downloaded match CSV, added to the landing table of a warehouse.

    Every run adds a folder of its own to ``raw_matches_flat`` and never touches others, so running twice
    adds the rows twice. Rows per file, league group and run go to ``load_counts``. Returns the rows added.
    """
    from fulltime.plans import build, landing_reports
    from fulltime.session import work_dir
    from fulltime.sources.schemas import LANDING_SCHEMA
    from fulltime.sources.sinks import new_run_id, write_table

    warehouse, run_id = warehouse or f"{work_dir(spark)}/ingested", new_run_id()
    path = write_table(_parsed_files(spark, root, run_at, base_url), warehouse, build.LANDING, run_id)
    added = spark.read.schema(LANDING_SCHEMA).parquet(path)
    write_table(landing_reports.load_counts(added), warehouse, "load_counts", run_id)
    return added


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines and files that ingestion skipped, with the reason."""
    from fulltime.sources import csv_ingest

    return csv_ingest.ingest_rejects(_files(spark, root))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CSV headers across the downloaded files."""
    from fulltime.sources import csv_ingest

    return csv_ingest.header_variants(_files(spark, root))


def match_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Loaded, empty or missing, per drop folder and expected file."""
    from fulltime.plans import landing_reports
    from fulltime.sources import csv_ingest

    manifest = landing_reports.source_manifest(_league_codes(spark, root))
    return csv_ingest.match_file_status(_files(spark, root), manifest)


def ingest_to_marts(spark: SparkSession, root: str, run_at=None, warehouse: str | None = None) -> DataFrame:
    """Land the drop of CSV files, rebuild every model over the whole landing table, check and publish.

    Runs that name the same ``warehouse`` folder add to one landing table; by default a run has its own.
    """
    from fulltime.plans import build
    from fulltime.session import work_dir
    from fulltime.sources.sinks import new_run_id

    base = warehouse or f"{work_dir(spark)}/ingest_to_marts/{new_run_id()}"
    return build.ingest_to_marts(
        spark, _files(spark, root), read_landing(spark, root),
        f"{base}/raw_matches_flat_appended", f"{base}/warehouse", run_at,
    )


# --- approximate summaries, ratings and learned models -----------------------------

def approx_distinct_teams(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct teams per league season."""
    from fulltime.plans import approximate

    return approximate.approx_distinct_teams(_staged(spark, root))


def approx_goal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of total goals per match, per league."""
    from fulltime.plans import approximate

    return approximate.approx_goal_quantiles(_staged(spark, root))


def approx_top_scorelines(spark: SparkSession, root: str) -> DataFrame:
    """Frequent final scores of each league."""
    from fulltime.plans import approximate

    return approximate.approx_top_scorelines(_staged(spark, root))


def team_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected sets of teams linked by matches."""
    from fulltime.plans import ratings

    return ratings.team_graph_components(_staged(spark, root))


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo rating of every team through history."""
    from fulltime.plans import ratings

    return ratings.elo_ratings(_staged(spark, root))


def massey_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares strengths per league season."""
    from fulltime.plans import ratings

    return ratings.massey_ratings(_staged(spark, root))


def goals_poisson_model(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence strengths per team and league season."""
    from fulltime.plans import ratings

    return ratings.goals_poisson_model(_staged(spark, root))


def team_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Team seasons grouped by playing style."""
    from fulltime.plans import learning

    return learning.team_style_clusters(_team_rows(spark, root, CARDS))


def outcome_model_from_odds(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities learned from odds on older seasons, for newer matches."""
    from fulltime.plans import learning

    return learning.outcome_model_from_odds(_whole_staged(spark, root))


# --- incremental merges ------------------------------------------------------------

UPSERT_SPLIT = "2025-07-01 00:00:00"


def upsert_staged_matches(spark: SparkSession, root: str, split_at: str = UPSERT_SPLIT) -> DataFrame:
    """Stored staging over earlier loads, merged with the later loads by match_id."""
    from fulltime.plans import upsert
    from fulltime.session import work_dir
    from fulltime.sources.sinks import new_run_id

    work = f"{work_dir(spark)}/upsert_staged_matches/{new_run_id()}"
    return upsert.upsert_staged_matches(spark, read_landing(spark, root), split_at, work)


def venue_tables(spark: SparkSession, root: str) -> DataFrame:
    """Home-only and away-only league tables."""
    from fulltime.plans import team_reports

    return team_reports.venue_tables(_team_rows(spark, root))


def competitive_balance(spark: SparkSession, root: str) -> DataFrame:
    """Spread of strength within each league season (Noll-Scully ratio)."""
    from fulltime.plans import team_reports

    return team_reports.competitive_balance(_team_seasons(spark, root))


def team_elo_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Elo ratings per league season, restarted with carry-over."""
    from fulltime.plans import ratings

    return ratings.team_elo_by_league(_staged(spark, root))


# --- recovered matches and forecasts -------------------------------------------------

def recovered_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every real match, however written; rows that give none are written to ``left_out_rows`` with the reason."""
    from fulltime.plans import recovered
    from fulltime.session import work_dir
    from fulltime.sources.sinks import new_run_id, write_table

    raw = read_landing(spark, root)
    write_table(recovered.left_out_rows(raw), f"{work_dir(spark)}/recovered_matches", "left_out_rows", new_run_id())
    return recovered.recovered_matches(raw)


def drop_preview(spark: SparkSession, root: str) -> DataFrame:
    """What the listed files would add, change or lose per league season, before they are loaded."""
    from fulltime.operators.materialize import materialize
    from fulltime.plans import recovered

    # written once: the parsed values are read by many expressions of the comparison
    drop = materialize(_parsed_files(spark, root), "drop")
    return recovered.drop_preview(drop, read_landing(spark, root))


def match_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Win, draw and loss forecasts of recent matches from earlier results."""
    from fulltime.plans import forecasts, recovered

    return forecasts.match_forecasts(recovered.recovered_matches(read_landing(spark, root)))


def season_outlook(spark: SparkSession, root: str, season: str = "2526") -> DataFrame:
    """Expected points and chances of title and relegation in a running season."""
    from fulltime.plans import forecasts, recovered

    return forecasts.season_outlook(recovered.recovered_matches(read_landing(spark, root)), season)


def replay_load_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every run in turn into a lasting landing table, rebuilding all models after each."""
    from fulltime.plans import replay
    from fulltime.session import work_dir
    from fulltime.sources.sinks import new_run_id

    return replay.replay_load_runs(
        spark, read_landing(spark, root), warehouse or f"{work_dir(spark)}/replay_load_runs/{new_run_id()}")


# --- lasting models, kept current run by run -----------------------------------------

def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each staged match, with the time it was current."""
    from fulltime.plans import history

    return history.match_history(read_landing(spark, root))


def _warehouse(spark: SparkSession, folder: str | None, prefix: str | None):
    """A lasting warehouse; without a folder, one of its own for this run."""
    from fulltime.session import work_dir
    from fulltime.sources.catalogue import Warehouse
    from fulltime.sources.sinks import new_run_id

    own = new_run_id()
    return Warehouse(spark, folder or f"{work_dir(spark)}/lasting/{own}",
                     prefix if prefix is not None else "" if folder else f"run_{own.lower().replace('-', '_')}_")


def _last_run(raw: DataFrame):
    return raw.agg({"loaded_at": "max"}).first()[0].date()


def refresh_models(spark: SparkSession, root: str, run_date=None, folder: str | None = None,
                   prefix: str | None = None) -> DataFrame:
    """Apply the load run of a date (by default the latest) to the lasting models; the changes of each model.

    A warehouse without models is first given those over the rows of all earlier dates.
    """
    from pyspark.sql import functions as F

    from fulltime.plans import lasting

    raw, warehouse = read_landing(spark, root), _warehouse(spark, folder, prefix)
    run_date = run_date or _last_run(raw)
    warehouse.open()
    if not warehouse.has("mart_referee_stats"):
        lasting.create_models(warehouse, raw.where(F.col("loaded_at") < F.lit(str(run_date)).cast("timestamp_ntz")))
    return lasting.apply_run(warehouse, raw.where(lasting.loaded_on(run_date)))


def withdraw_load(spark: SparkSession, root: str, run_date=None, folder: str | None = None,
                  prefix: str | None = None) -> DataFrame:
    """Take the load run of a date (by default the latest) back out of the lasting tables; the matches it held.

    A warehouse without models is first given those over the whole landing table.
    """
    from fulltime.plans import lasting

    raw, warehouse = read_landing(spark, root), _warehouse(spark, folder, prefix)
    warehouse.open()
    if not warehouse.has("mart_referee_stats"):
        lasting.create_models(warehouse, raw)
    return lasting.withdraw_run(warehouse, run_date or _last_run(raw))


# --- names, features and bets ----------------------------------------------------------

def repair_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Intact forms of team names that lost letters to a wrong text encoding."""
    from fulltime.plans import name_repair

    return name_repair.repair_team_names(read_landing(spark, root), _league_codes(spark, root))


def _recovered(spark: SparkSession, root: str) -> DataFrame:
    """Recovered matches, written once: the jobs on them read them several times."""
    from fulltime.operators.materialize import materialize
    from fulltime.plans import recovered

    return materialize(recovered.recovered_matches(read_landing(spark, root)), "recovered")


def match_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about both teams before each match."""
    from fulltime.plans import features

    return features.match_features(_recovered(spark, root))


def value_bets(spark: SparkSession, root: str, edge: float = 0.05) -> DataFrame:
    """Bets that the forecasts find worth their price, and what they returned."""
    from fulltime.plans import forecasts

    matches = _recovered(spark, root)
    return forecasts.value_bets(forecasts.match_forecasts(matches), matches, edge)
