"""A training table for match prediction: what was known about both teams before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulltime.operators.unpivot import explode_structs
from fulltime.plans.recovered import MATCH_KEY

SEASON = ["league_code", "season"]


def side_rows(matches: DataFrame) -> DataFrame:
    """Each match from both teams' points of view, with points and goals."""
    goals = F.col("home_goals"), F.col("away_goals")

    def side(venue: str, scored, conceded, win: str):
        points = F.when(F.col("result") == win, 3).when(F.col("result") == "D", 1).otherwise(0)
        return F.struct(*MATCH_KEY, "season", F.lit(venue).alias("venue"), F.col(f"{venue}_team").alias("team"),
                        points.alias("points"), (scored - conceded).alias("margin"), scored.alias("scored"))

    return explode_structs(matches, [side("home", *goals, "H"), side("away", *goals[::-1], "A")])


def standings_before(sides: DataFrame) -> DataFrame:
    """(league_code, season, match_date, team, played, points, position) before each date on which the team plays.

    A team's record stands until its next match. It is repeated for the league season's dates in between,
    so the rows are bounded by the days of a season, and ranks compare the teams of one date only. Once
    ranked, only the teams that play on the date are kept.
    """
    team = [*SEASON, "team"]
    days = sides.groupBy(*team, "match_date").agg(
        F.count(F.lit(1)).alias("played"), *[F.sum(c).alias(c) for c in ("points", "margin", "scored")])
    so_far = Window.partitionBy(*team).orderBy("match_date")
    records = days.select(*team, "match_date", F.lead("match_date").over(so_far).alias("until"), *[
        F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
        for c in ("played", "points", "margin", "scored")])
    dates = days.groupBy(*SEASON).agg(F.collect_set("match_date").alias("dates"))  # at most the days of a season
    standing = F.filter("dates", lambda d: (d > F.col("match_date")) & (F.col("until").isNull() | (d <= F.col("until"))))
    tables = records.join(dates, SEASON).select(
        *team, "until", "played", "points", "margin", "scored", F.explode(standing).alias("match_date"))
    order = [F.desc("points"), F.desc("margin"), F.desc("scored"), F.asc("team")]
    position = F.row_number().over(Window.partitionBy(*SEASON, "match_date").orderBy(*order))
    ranked = tables.select(*team, "match_date", "until", "played", "points", position.cast("long").alias("position"))
    return ranked.where(F.col("match_date") == F.col("until")).drop("until")


def with_meetings(matches: DataFrame) -> DataFrame:
    """Matches with the record of earlier meetings of the two teams in the league, on either ground."""
    first, home_first = F.least("home_team", "away_team"), F.col("home_team") < F.col("away_team")
    earlier = Window.partitionBy("league_code", first, F.greatest("home_team", "away_team")).orderBy(
        F.unix_date("match_date")).rangeBetween(Window.unboundedPreceding, -1)
    first_won = F.col("result") == F.when(home_first, "H").otherwise("A")
    drawn = F.col("result") == "D"
    won = [F.count_if(c).over(earlier) for c in (first_won, ~first_won & ~drawn)]
    return matches.select(
        "*", F.count(F.lit(1)).over(earlier).alias("h2h_matches"),
        F.when(home_first, won[0]).otherwise(won[1]).alias("h2h_home_wins"), F.count_if(drawn).over(earlier).alias("h2h_draws"))


def match_features(matches: DataFrame) -> DataFrame:
    """One row per recovered match with what earlier dates say about both teams.

    For each side: matches, points and position in the season so far (0, 0 and NULL before its first match)
    and the days since its last match in any league; for the pair: earlier meetings in the league. Matches
    of the same day never count, so a forecast made from these columns cannot know its own day's results.
    Teams that meet themselves are left out.

    Both sides of the joins grow with the matches, while their sizes are guessed from the compressed files
    far below; they are merged, so that neither is ever collected to be sent to all executors.
    """
    matches = matches.where(F.col("home_team") != F.col("away_team"))
    sides = side_rows(matches)
    before = Window.partitionBy("team").orderBy(F.unix_date("match_date")).rangeBetween(Window.unboundedPreceding, -1)
    rested = sides.select(*MATCH_KEY, "season", "venue", "team",
                          F.date_diff("match_date", F.max("match_date").over(before)).alias("rest_days"))
    known = rested.join(standings_before(sides).hint("merge"), [*SEASON, "match_date", "team"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("played", "points")})
    facts = F.struct("played", "points", "position", "rest_days")
    both = known.groupBy(*MATCH_KEY).agg(*[
        F.max(F.when(F.col("venue") == v, facts)).alias(v) for v in ("home", "away")])
    return with_meetings(matches).join(both.hint("merge"), MATCH_KEY).select(
        "league_code", "season", *MATCH_KEY[1:],
        *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in ("played", "points", "position", "rest_days") for v in ("home", "away")],
        "h2h_matches", "h2h_home_wins", "h2h_draws", "result")


# DuckDB statement of the features over recovered matches.
MATCH_FEATURES_SQL = """
WITH m AS (SELECT * FROM recovered_matches WHERE home_team <> away_team),
s AS (
  SELECT league_code, season, match_date, home_team AS team, home_goals - away_goals AS margin, home_goals AS scored FROM m
  UNION ALL
  SELECT league_code, season, match_date, away_team, away_goals - home_goals, away_goals FROM m),
t AS (
  SELECT d.*, s.team, count(*) AS played, sum(CASE WHEN margin > 0 THEN 3 WHEN margin = 0 THEN 1 ELSE 0 END) AS points,
    sum(margin) AS margin, sum(scored) AS scored
  FROM (SELECT DISTINCT league_code, season, match_date FROM m) d
  JOIN s ON s.league_code = d.league_code AND s.season = d.season AND s.match_date < d.match_date GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY league_code, season, match_date
                               ORDER BY points DESC, margin DESC, scored DESC, team) AS position FROM t),
rest AS (
  SELECT team, match_date, match_date - lag(match_date) OVER (PARTITION BY team ORDER BY match_date) AS days
  FROM (SELECT DISTINCT team, match_date FROM s)),
h AS (
  SELECT a.league_code, a.match_date, a.home_team, a.away_team, count(*) AS n,
    count(*) FILTER ((b.home_team = a.home_team AND b.result = 'H') OR (b.away_team = a.home_team AND b.result = 'A')) AS won,
    count(*) FILTER (b.result = 'D') AS drawn
  FROM m a JOIN m b ON b.league_code = a.league_code AND b.match_date < a.match_date
    AND least(b.home_team, b.away_team) = least(a.home_team, a.away_team)
    AND greatest(b.home_team, b.away_team) = greatest(a.home_team, a.away_team) GROUP BY ALL)
SELECT m.league_code, m.season, m.match_date, m.home_team, m.away_team,
  coalesce(x.played, 0) AS home_played, coalesce(y.played, 0) AS away_played,
  CAST(coalesce(x.points, 0) AS BIGINT) AS home_points, CAST(coalesce(y.points, 0) AS BIGINT) AS away_points,
  x.position AS home_position, y.position AS away_position, p.days AS home_rest_days, q.days AS away_rest_days,
  coalesce(h.n, 0) AS h2h_matches, coalesce(h.won, 0) AS h2h_home_wins, coalesce(h.drawn, 0) AS h2h_draws, m.result
FROM m LEFT JOIN r x ON (x.league_code, x.season, x.match_date, x.team) = (m.league_code, m.season, m.match_date, m.home_team)
LEFT JOIN r y ON (y.league_code, y.season, y.match_date, y.team) = (m.league_code, m.season, m.match_date, m.away_team)
LEFT JOIN rest p ON (p.team, p.match_date) = (m.home_team, m.match_date)
LEFT JOIN rest q ON (q.team, q.match_date) = (m.away_team, m.match_date)
LEFT JOIN h ON (h.league_code, h.match_date, h.home_team, h.away_team)
  = (m.league_code, m.match_date, m.home_team, m.away_team)"""
