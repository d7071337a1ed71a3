"""DuckDB statements of the models, as common table expressions for the reports."""

from __future__ import annotations

from fulltime.plans.results import TEAM_ROWS_SQL
from fulltime.plans.staging import STAGED_MATCHES_SQL


def over_staged(body: str) -> str:
    return f"WITH stg_matches AS ({STAGED_MATCHES_SQL})\n{body}"


def over_team_rows(body: str) -> str:
    return f"WITH int_match_results AS ({TEAM_ROWS_SQL})\n{body}"
