"""Team rows: every staged match restated from both teams' points of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.operators.unpivot import explode_structs

TEAM_ROW_COLUMNS = [
    "match_id", "match_date", "league_code", "season_code", "team", "opponent", "venue",
    "goals_scored", "goals_conceded", "goal_difference", "result", "points",
    "shots", "shots_against", "shots_on_target", "shots_on_target_against",
    "fouls", "fouls_against", "corners", "corners_against",
    "yellows", "yellows_against", "reds", "reds_against",
    "odds_win_b365", "odds_draw_b365", "odds_lose_b365",
    "odds_win_pinnacle", "odds_draw_pinnacle", "odds_lose_pinnacle",
    "odds_win_avg", "odds_draw_avg", "odds_lose_avg",
    "referee",
]

# own/against statistic pairs: (team-row name, staged measure)
STAT_PAIRS = [
    ("shots", "shots"),
    ("shots_on_target", "shots_on_target"),
    ("fouls", "fouls"),
    ("corners", "corners"),
    ("yellows", "yellows"),
    ("reds", "reds"),
]
PRICE_SETS = ["b365", "pinnacle", "avg"]

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def result_letter(result_ft: Column, own: str, other: str) -> Column:
    """'W', 'D' or 'L' from the full-time result letter; anything else is NULL."""
    return (
        F.when(result_ft == own, F.lit("W"))
        .when(result_ft == "D", F.lit("D"))
        .when(result_ft == other, F.lit("L"))
    )


def points_for(result_ft: Column, own: str, other: str,
               win: int = POINTS_FOR_WIN, draw: int = POINTS_FOR_DRAW) -> Column:
    return (
        F.when(result_ft == own, F.lit(win))
        .when(result_ft == "D", F.lit(draw))
        .otherwise(F.lit(0))
    )


def side_view(venue: str) -> Column:
    """The struct of one side's team row."""
    own, other = ("home", "away") if venue == "home" else ("away", "home")
    own_letter, other_letter = ("H", "A") if venue == "home" else ("A", "H")
    rf = F.col("result_ft")
    scored = F.col(f"{own}_goals_ft")
    conceded = F.col(f"{other}_goals_ft")
    fields = [
        F.col("match_id").alias("match_id"),
        F.col("match_date").alias("match_date"),
        F.col("league_code").alias("league_code"),
        F.col("season_code").alias("season_code"),
        F.col(f"{own}_team").alias("team"),
        F.col(f"{other}_team").alias("opponent"),
        F.lit(venue).alias("venue"),
        scored.alias("goals_scored"),
        conceded.alias("goals_conceded"),
        (scored - conceded).alias("goal_difference"),
        result_letter(rf, own_letter, other_letter).alias("result"),
        points_for(rf, own_letter, other_letter).alias("points"),
    ]
    for name, measure in STAT_PAIRS:
        fields.append(F.col(f"{own}_{measure}").alias(name))
        fields.append(F.col(f"{other}_{measure}").alias(f"{name}_against"))
    for ps in PRICE_SETS:
        fields.append(F.col(f"odds_{own}_{ps}").alias(f"odds_win_{ps}"))
        fields.append(F.col(f"odds_draw_{ps}").alias(f"odds_draw_{ps}"))
        fields.append(F.col(f"odds_{other}_{ps}").alias(f"odds_lose_{ps}"))
    fields.append(F.col("referee").alias("referee"))
    return F.struct(*fields)


def team_match_rows(staged: DataFrame) -> DataFrame:
    """Exactly two rows per staged match: venue 'home' and venue 'away'."""
    return explode_structs(staged, [side_view("home"), side_view("away")]).select(TEAM_ROW_COLUMNS)


def _team_rows_sql() -> str:
    from fulltime.plans.staging import STAGED_MATCHES_SQL

    def side(own, other, ol, xl):
        stats = ", ".join(
            f"{own}_{m} AS {n}, {other}_{m} AS {n}_against" for n, m in STAT_PAIRS
        )
        odds = ", ".join(
            f"odds_{own}_{p} AS odds_win_{p}, odds_draw_{p} AS odds_draw_{p}, odds_{other}_{p} AS odds_lose_{p}"
            for p in PRICE_SETS
        )
        return f"""
SELECT match_id, match_date, league_code, season_code, {own}_team AS team, {other}_team AS opponent,
       '{own}' AS venue, {own}_goals_ft AS goals_scored, {other}_goals_ft AS goals_conceded,
       {own}_goals_ft - {other}_goals_ft AS goal_difference,
       CASE WHEN result_ft = '{ol}' THEN 'W' WHEN result_ft = 'D' THEN 'D' WHEN result_ft = '{xl}' THEN 'L' END AS result,
       CASE WHEN result_ft = '{ol}' THEN 3 WHEN result_ft = 'D' THEN 1 ELSE 0 END AS points,
       {stats}, {odds}, referee
FROM stg_matches"""

    return (
        f"WITH stg_matches AS ({STAGED_MATCHES_SQL})\n"
        + side("home", "away", "H", "A") + "\nUNION ALL\n" + side("away", "home", "A", "H")
    )


# DuckDB statement of the team rows over the landing table.
TEAM_ROWS_SQL = _team_rows_sql()
