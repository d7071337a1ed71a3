"""Column expressions shared by the models and reports."""

from fulltime.functions.columns import (
    exact_round_ratio,
    exact_round_mean,
    parse_match_date,
    season_code_for_year,
    season_start_year,
    surrogate_key,
    league_group,
    MAIN_LEAGUES,
)

__all__ = [
    "exact_round_ratio",
    "exact_round_mean",
    "parse_match_date",
    "season_code_for_year",
    "season_start_year",
    "surrogate_key",
    "league_group",
    "MAIN_LEAGUES",
]
