"""Cheap league summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.operators.approx import approx_distinct, approx_quantiles, frequent_items

LS = ["league_code", "season_code"]


def approx_distinct_teams(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct team names per league season (about 1% standard error)."""
    names = staged.select(*LS, F.explode(F.array("home_team", "away_team")).alias("teams"))
    return approx_distinct(names, LS, "teams", rsd)


def approx_goal_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total goals per match, per league."""
    t = staged.where(F.col("home_goals_ft").isNotNull() & F.col("away_goals_ft").isNotNull()).select(
        "league_code", (F.col("home_goals_ft") + F.col("away_goals_ft")).alias("t")
    )
    q = approx_quantiles(t, ["league_code"], "t", [0.5, 0.9, 0.99])
    return q.select(
        "league_code",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


def approx_top_scorelines(staged: DataFrame, support: float = 0.05) -> DataFrame:
    """Final scores making up at least ``support`` of a league's matches."""
    s = staged.where(F.col("home_goals_ft").isNotNull() & F.col("away_goals_ft").isNotNull()).select(
        "league_code", F.col("home_goals_ft").alias("home_goals"), F.col("away_goals_ft").alias("away_goals")
    )
    f = frequent_items(s, ["league_code"], ["home_goals", "away_goals"], support)
    return f.select("league_code", "home_goals", "away_goals", F.col("count").cast("double").alias("approx_matches"))
