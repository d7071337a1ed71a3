"""The fifteen declared checks of the staged, team-row and mart outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.operators.checks import Check, report, violations
from fulltime.plans.marts import ZONE_LABELS

MODEL_CHECKS = [
    Check("stg_matches", "unique", "match_id"),
    Check("stg_matches", "not_null", "match_id"),
    Check("stg_matches", "not_null", "match_date"),
    Check("stg_matches", "not_null", "home_team"),
    Check("stg_matches", "not_null", "away_team"),
    Check("stg_matches", "not_null", "result_ft"),
    Check("stg_matches", "accepted_values", "result_ft", ("H", "D", "A")),
    Check("int_match_results", "accepted_values", "result", ("W", "D", "L")),
    Check("int_match_results", "accepted_values", "points", (0, 1, 3)),
    Check("int_match_results", "accepted_values", "venue", ("home", "away")),
    Check("mart_team_seasons", "expression", "wins + draws + losses = played"),
    Check("mart_team_seasons", "expression", "goals_for - goals_against = goal_difference"),
    Check("mart_team_seasons", "expression", "total_points = 3 * wins + draws"),
    Check("mart_league_seasons", "not_null", "position"),
    Check("mart_league_seasons", "accepted_values", "zone", ZONE_LABELS),
]


def row_keys() -> dict[str, Column]:
    season_key = F.concat_ws("|", "team", "league_code", "season_code")
    return {
        "stg_matches": F.col("match_id"),
        "int_match_results": F.concat_ws("/", "match_id", "venue"),
        "mart_team_seasons": season_key,
        "mart_league_seasons": season_key,
    }


def quality_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Every row breaking one of the checks."""
    return violations(models, MODEL_CHECKS, row_keys())


def quality_report(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Failures and pass/fail status of each check."""
    return report(spark, quality_violations(models), MODEL_CHECKS)
