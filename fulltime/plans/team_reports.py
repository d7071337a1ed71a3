"""Reports over team rows, team seasons and league tables.

Running figures (progression, form, streaks, rest days) are windows
partitioned by team and season, or by team: one partition holds one team's
matches, bounded by a fixture list, never a whole league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulltime.functions.columns import exact_round_ratio, season_start_year
from fulltime.functions.sqltext import exact_round_sql as rr_sql
from fulltime.functions.sqltext import season_start_sql
from fulltime.operators.dedup import rank_within
from fulltime.plans.marts import SEASON_KEYS, table_order
from fulltime.plans.sqlbase import over_team_rows

LS = ["league_code", "season_code"]


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def season_order() -> list[Column]:
    """Order of a team's matches within its season: date, match id, away before home."""
    return [F.col("match_date").asc(), F.col("match_id").asc(), F.col("venue").asc()]


def dated(team_rows: DataFrame) -> DataFrame:
    return team_rows.where(F.col("match_date").isNotNull())


def discipline_table(team_rows: DataFrame) -> DataFrame:
    """Fair-play table: cards and fouls per team season."""
    y, r = F.col("yellows"), F.col("reds")
    both = y.isNotNull() & r.isNotNull()
    g = team_rows.groupBy(*SEASON_KEYS).agg(
        F.coalesce(F.sum(y), F.lit(0)).cast("long").alias("yellows"),
        F.coalesce(F.sum(r), F.lit(0)).cast("long").alias("reds"),
        F.coalesce(F.sum("fouls"), F.lit(0)).cast("long").alias("fouls"),
        count_if(both).alias("matches_with_cards"),
        F.sum(F.when(both, y + r)).alias("_cards"),
    )
    return g.select(
        *SEASON_KEYS, "yellows", "reds", "fouls", "matches_with_cards",
        (F.col("yellows") + 3 * F.col("reds")).alias("fair_play_points"),
        exact_round_ratio("_cards", "matches_with_cards", 2).alias("cards_per_match"),
    )


DISCIPLINE_TABLE_SQL = over_team_rows(f"""
SELECT team, league_code, season_code, yellows, reds, fouls, matches_with_cards,
  yellows + 3 * reds AS fair_play_points, {rr_sql("cards", "matches_with_cards", 2)} AS cards_per_match
FROM (SELECT team, league_code, season_code,
        CAST(coalesce(sum(yellows), 0) AS BIGINT) AS yellows, CAST(coalesce(sum(reds), 0) AS BIGINT) AS reds,
        CAST(coalesce(sum(fouls), 0) AS BIGINT) AS fouls,
        count(*) FILTER (WHERE yellows IS NOT NULL AND reds IS NOT NULL) AS matches_with_cards,
        sum(CASE WHEN yellows IS NOT NULL AND reds IS NOT NULL THEN yellows + reds END) AS cards
      FROM int_match_results GROUP BY 1, 2, 3) g""")


def points_progression(team_rows: DataFrame) -> DataFrame:
    """Running points and goal difference of each team through its season."""
    w = Window.partitionBy(*SEASON_KEYS).orderBy(*season_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dated(team_rows).select(
        "match_id", "venue", "team", *LS, "match_date",
        F.row_number().over(w).alias("match_number"),
        "points",
        F.sum("points").over(running).cast("long").alias("cumulative_points"),
        F.sum(F.coalesce("goal_difference", F.lit(0))).over(running).cast("long").alias("cumulative_goal_difference"),
    )


POINTS_PROGRESSION_SQL = over_team_rows("""
SELECT match_id, venue, team, league_code, season_code, match_date,
  CAST(row_number() OVER w AS INTEGER) AS match_number, points,
  CAST(sum(points) OVER w AS BIGINT) AS cumulative_points,
  CAST(sum(coalesce(goal_difference, 0)) OVER w AS BIGINT) AS cumulative_goal_difference
FROM int_match_results WHERE match_date IS NOT NULL
WINDOW w AS (PARTITION BY team, league_code, season_code ORDER BY match_date, match_id, venue
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


def team_form_last5(team_rows: DataFrame, matches: int = 5) -> DataFrame:
    """Each team's form going into a match: its previous five results in the season."""
    w = Window.partitionBy(*SEASON_KEYS).orderBy(*season_order())
    prev = w.rowsBetween(-matches, -1)
    letter = F.coalesce(F.col("result"), F.lit("-"))
    return dated(team_rows).select(
        "match_id", "venue", "team", *LS, "match_date",
        F.count(F.lit(1)).over(prev).cast("int").alias("previous_matches"),
        F.coalesce(F.sum("points").over(prev), F.lit(0)).cast("int").alias("form_points"),
        F.array_join(F.collect_list(letter).over(prev), "").alias("form"),
    )


TEAM_FORM_LAST5_SQL = over_team_rows("""
SELECT match_id, venue, team, league_code, season_code, match_date,
  CAST(count(*) OVER w AS INTEGER) AS previous_matches,
  CAST(coalesce(sum(points) OVER w, 0) AS INTEGER) AS form_points,
  coalesce(string_agg(coalesce(result, '-'), '') OVER w, '') AS form
FROM int_match_results WHERE match_date IS NOT NULL
WINDOW w AS (PARTITION BY team, league_code, season_code ORDER BY match_date, match_id, venue
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)""")


def unbeaten_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest unbeaten and winning runs of each team season.

    At every match, a run is as long as the matches since the last one that broke it, so both runs
    come from one pass over the season.
    """
    w = Window.partitionBy(*SEASON_KEYS).orderBy(*season_order())
    unbeaten = F.coalesce(F.col("result").isin("W", "D"), F.lit(False))
    winning = F.col("result").eqNullSafe("W")

    def length(going: Column) -> Column:
        return F.col("n") - F.max(F.when(going, 0).otherwise(F.col("n"))).over(w)

    runs = dated(team_rows).withColumn("n", F.row_number().over(w)).withColumns({
        "unbeaten": length(unbeaten), "winning": length(winning)
    }).withColumn("start", F.last(F.when(F.col("unbeaten") == 1, F.col("match_date")), ignorenulls=True).over(w))
    # the longest run, the earliest of equal ones
    best = F.max(F.struct("unbeaten", -F.col("n"), F.when(F.col("unbeaten") > 0, F.col("start")).alias("start")))
    return runs.groupBy(*SEASON_KEYS).agg(best.alias("best"), F.max("winning").alias("longest_winning")).select(
        *SEASON_KEYS, F.col("best.unbeaten").alias("longest_unbeaten"), "longest_winning",
        F.col("best.start").alias("unbeaten_start"))


UNBEATEN_STREAKS_SQL = over_team_rows("""
, seq AS (SELECT team, league_code, season_code, match_date, result,
    row_number() OVER w AS n,
    sum(CASE WHEN result IN ('W','D') THEN 0 ELSE 1 END) OVER w AS ug,
    sum(CASE WHEN result = 'W' THEN 0 ELSE 1 END) OVER w AS wg
  FROM int_match_results WHERE match_date IS NOT NULL
  WINDOW w AS (PARTITION BY team, league_code, season_code ORDER BY match_date, match_id, venue
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
u AS (SELECT team, league_code, season_code, count(*) AS len, min(n) AS sn FROM seq
      WHERE result IN ('W','D') GROUP BY team, league_code, season_code, ug),
ub AS (SELECT team, league_code, season_code, len, sn,
         row_number() OVER (PARTITION BY team, league_code, season_code ORDER BY len DESC, sn ASC) AS k FROM u),
wr AS (SELECT team, league_code, season_code, max(len) AS len FROM (
         SELECT team, league_code, season_code, count(*) AS len FROM seq WHERE result = 'W'
         GROUP BY team, league_code, season_code, wg) x GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT team, league_code, season_code FROM seq)
SELECT t.team, t.league_code, t.season_code, CAST(coalesce(ub.len, 0) AS INTEGER) AS longest_unbeaten,
  CAST(coalesce(wr.len, 0) AS INTEGER) AS longest_winning, s.match_date AS unbeaten_start
FROM t LEFT JOIN ub ON ub.k = 1 AND ub.team = t.team AND ub.league_code = t.league_code
                    AND ub.season_code = t.season_code
LEFT JOIN wr ON wr.team = t.team AND wr.league_code = t.league_code AND wr.season_code = t.season_code
LEFT JOIN seq s ON s.team = t.team AND s.league_code = t.league_code AND s.season_code = t.season_code
                AND s.n = ub.sn""")


def team_rest_days(team_rows: DataFrame) -> DataFrame:
    """Days of rest before every match of a team, across all its leagues."""
    w = Window.partitionBy("team").orderBy(*season_order())
    prev = F.lag("match_date").over(w)
    return dated(team_rows).select(
        "match_id", "venue", "team", "league_code", "match_date",
        prev.alias("previous_date"),
        F.datediff(F.col("match_date"), prev).cast("int").alias("rest_days"),
    )


TEAM_REST_DAYS_SQL = over_team_rows("""
SELECT match_id, venue, team, league_code, match_date, previous_date,
  CAST(match_date - previous_date AS INTEGER) AS rest_days
FROM (SELECT *, lag(match_date) OVER (PARTITION BY team ORDER BY match_date, match_id, venue) AS previous_date
      FROM int_match_results WHERE match_date IS NOT NULL) r""")


def table_on_date(team_rows: DataFrame, as_of) -> DataFrame:
    """League table of every league season as it stood on ``as_of``."""
    rows = team_rows.where(F.col("match_date") <= F.lit(as_of).cast("date"))
    g = rows.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("points").cast("long").alias("total_points"),
        F.sum("goal_difference").cast("long").alias("goal_difference"),
        F.sum("goals_scored").cast("long").alias("goals_for"),
    )
    ranked = rank_within(g, LS, table_order(), "position")
    return ranked.select(
        *LS, "team", "played", "total_points", "goal_difference", "goals_for",
        F.col("position").cast("long").alias("position"),
    )


def table_on_date_sql(as_of: str) -> str:
    return over_team_rows(f"""
SELECT league_code, season_code, team, played, total_points, goal_difference, goals_for,
  row_number() OVER (PARTITION BY league_code, season_code ORDER BY total_points DESC NULLS FIRST,
    goal_difference DESC NULLS FIRST, goals_for DESC NULLS FIRST, team COLLATE "C") AS position
FROM (SELECT team, league_code, season_code, count(*) AS played, CAST(sum(points) AS BIGINT) AS total_points,
        CAST(sum(goal_difference) AS BIGINT) AS goal_difference, CAST(sum(goals_scored) AS BIGINT) AS goals_for
      FROM int_match_results WHERE match_date <= DATE '{as_of}' GROUP BY 1, 2, 3) g""")


def rolling_goal_rate(staged: DataFrame, days: int = 30) -> DataFrame:
    """Goals per match in each league over a trailing window of ``days`` days.

    Matches are first reduced to one row per league and date, so the range
    window runs over dates, not over matches.
    """
    m = staged.where(
        F.col("match_date").isNotNull() & F.col("home_goals_ft").isNotNull() & F.col("away_goals_ft").isNotNull()
    )
    daily = m.groupBy("league_code", "match_date").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals_ft") + F.col("away_goals_ft")).cast("long").alias("goals"),
    )
    day_no = F.datediff(F.col("match_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("league_code").orderBy(day_no).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "league_code", "match_date", "matches", "goals",
        F.sum("matches").over(w).cast("long").alias("window_matches"),
        F.sum("goals").over(w).cast("long").alias("window_goals"),
    )
    return out.withColumn("goals_per_match_30d", exact_round_ratio("window_goals", "window_matches", 2))


def _rolling_sql() -> str:
    from fulltime.plans.sqlbase import over_staged

    return over_staged(f"""
, daily AS (SELECT league_code, match_date, count(*) AS matches,
    CAST(sum(home_goals_ft + away_goals_ft) AS BIGINT) AS goals FROM stg_matches
  WHERE match_date IS NOT NULL AND home_goals_ft IS NOT NULL AND away_goals_ft IS NOT NULL GROUP BY 1, 2),
win AS (SELECT d.league_code, d.match_date, d.matches, d.goals,
    CAST(sum(e.matches) AS BIGINT) AS window_matches, CAST(sum(e.goals) AS BIGINT) AS window_goals
  FROM daily d JOIN daily e ON e.league_code = d.league_code
    AND e.match_date BETWEEN d.match_date - INTERVAL 29 DAY AND d.match_date
  GROUP BY 1, 2, 3, 4)
SELECT *, {rr_sql("window_goals", "window_matches", 2)} AS goals_per_match_30d FROM win""")


ROLLING_GOAL_RATE_SQL = _rolling_sql()


def top_scoring_teams(seasons: DataFrame, top: int = 3) -> DataFrame:
    """The highest-scoring teams of every league season (a top-k report)."""
    w = Window.partitionBy(*LS).orderBy(F.col("goals_for").desc_nulls_last(), F.col("team").asc())
    r = seasons.select(*LS, "team", "goals_for", "played", F.row_number().over(w).alias("rank"))
    return r.where(F.col("rank") <= top).select(*LS, "rank", "team", "goals_for", "played")


TOP_SCORING_TEAMS_SQL = """
SELECT league_code, season_code, CAST(rank AS INTEGER) AS rank, team, goals_for, played FROM (
  SELECT *, row_number() OVER (PARTITION BY league_code, season_code
      ORDER BY goals_for DESC NULLS LAST, team COLLATE "C") AS rank FROM mart_team_seasons) r
WHERE rank <= 3"""


def season_extremes(seasons: DataFrame) -> DataFrame:
    """Per league season, the best attack, the best defence and the most wins."""

    # smallest (-value, team): the largest value, ties to the smallest name
    g = seasons.groupBy(*LS).agg(
        F.min(F.when(F.col("goals_for").isNotNull(), F.struct((-F.col("goals_for")).alias("k"), F.col("team"))))
        .alias("att"),
        F.min(F.when(F.col("goals_against").isNotNull(), F.struct(F.col("goals_against").alias("k"), F.col("team"))))
        .alias("dfn"),
        F.min(F.when(F.col("wins").isNotNull(), F.struct((-F.col("wins")).alias("k"), F.col("team"))))
        .alias("win"),
    )
    return g.select(
        *LS,
        F.col("att.team").alias("best_attack"), (-F.col("att.k")).alias("goals_for"),
        F.col("dfn.team").alias("best_defence"), F.col("dfn.k").alias("goals_against"),
        F.col("win.team").alias("most_wins"), (-F.col("win.k")).alias("wins"),
    )


SEASON_EXTREMES_SQL = """
SELECT l.league_code, l.season_code, a.team AS best_attack, a.goals_for, d.team AS best_defence, d.goals_against,
  w.team AS most_wins, w.wins
FROM (SELECT DISTINCT league_code, season_code FROM mart_team_seasons) l
LEFT JOIN (SELECT league_code, season_code, team, goals_for, row_number() OVER (PARTITION BY league_code,
    season_code ORDER BY goals_for DESC, team COLLATE "C") AS k FROM mart_team_seasons WHERE goals_for IS NOT NULL) a
  ON a.k = 1 AND a.league_code = l.league_code AND a.season_code = l.season_code
LEFT JOIN (SELECT league_code, season_code, team, goals_against, row_number() OVER (PARTITION BY league_code,
    season_code ORDER BY goals_against ASC, team COLLATE "C") AS k FROM mart_team_seasons
    WHERE goals_against IS NOT NULL) d
  ON d.k = 1 AND d.league_code = l.league_code AND d.season_code = l.season_code
LEFT JOIN (SELECT league_code, season_code, team, wins, row_number() OVER (PARTITION BY league_code,
    season_code ORDER BY wins DESC, team COLLATE "C") AS k FROM mart_team_seasons WHERE wins IS NOT NULL) w
  ON w.k = 1 AND w.league_code = l.league_code AND w.season_code = l.season_code"""


def champions(tables: DataFrame) -> DataFrame:
    """Title winner of every league season, with the margin over the runner-up."""
    top2 = tables.where(F.col("position") <= 2)
    g = top2.groupBy(*LS).agg(
        F.first(F.when(F.col("position") == 1, F.struct("team", "total_points", "played")), ignorenulls=True)
        .alias("c"),
        F.first(F.when(F.col("position") == 2, F.struct("team", "total_points")), ignorenulls=True).alias("r"),
    )
    return g.select(
        *LS,
        F.col("c.team").alias("team"), F.col("c.total_points").alias("total_points"),
        F.col("c.played").alias("played"), F.col("r.team").alias("runner_up"),
        (F.col("c.total_points") - F.col("r.total_points")).alias("margin"),
    )


CHAMPIONS_SQL = """
SELECT c.league_code, c.season_code, c.team, c.total_points, c.played, r.team AS runner_up,
  c.total_points - r.total_points AS margin
FROM mart_league_seasons c LEFT JOIN mart_league_seasons r
  ON r.league_code = c.league_code AND r.season_code = c.season_code AND r.position = 2
WHERE c.position = 1"""


def team_history(tables: DataFrame) -> DataFrame:
    """All-time totals per team across every league and season it played."""
    return tables.groupBy("team").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        F.size(F.collect_set("league_code")).cast("long").alias("leagues"),
        F.sum("played").cast("long").alias("played"),
        F.sum("wins").cast("long").alias("wins"),
        F.sum("draws").cast("long").alias("draws"),
        F.sum("losses").cast("long").alias("losses"),
        F.sum("total_points").cast("long").alias("points"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        count_if(F.col("position") == 1).alias("titles"),
        F.min("season_start_date").alias("first_date"),
        F.max("season_end_date").alias("last_date"),
    )


TEAM_HISTORY_SQL = """
SELECT team, count(*) AS team_seasons, count(DISTINCT league_code) AS leagues,
  CAST(sum(played) AS BIGINT) AS played, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(draws) AS BIGINT) AS draws,
  CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(total_points) AS BIGINT) AS points,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  count(*) FILTER (WHERE position = 1) AS titles, min(season_start_date) AS first_date,
  max(season_end_date) AS last_date
FROM mart_league_seasons GROUP BY team"""


def season_over_season(tables: DataFrame) -> DataFrame:
    """Each team's season against its previous season in the same league.

    Self-join on (team, league, start year - 1): an equi-join on the table's
    own key, so both sides shuffle on the same columns.
    """
    t = tables.select(
        "team", *LS, "total_points", "goal_difference", "position",
        season_start_year("season_code").alias("y"),
    ).where(F.col("y").isNotNull())
    prev = t.select(
        "team", "league_code", (F.col("y") + 1).alias("y"),
        F.col("season_code").alias("previous_season"),
        F.col("total_points").alias("previous_points"),
        F.col("goal_difference").alias("previous_gd"),
        F.col("position").alias("previous_position"),
    )
    j = t.join(prev, ["team", "league_code", "y"])
    return j.select(
        "team", *LS, "previous_season", "total_points", "previous_points",
        (F.col("total_points") - F.col("previous_points")).alias("points_change"),
        (F.col("goal_difference") - F.col("previous_gd")).alias("goal_difference_change"),
        "position", "previous_position",
        (F.col("previous_position") - F.col("position")).alias("position_change"),
    )


SEASON_OVER_SEASON_SQL = f"""
WITH t AS (SELECT *, {season_start_sql("season_code")} AS y FROM mart_league_seasons)
SELECT c.team, c.league_code, c.season_code, p.season_code AS previous_season, c.total_points,
  p.total_points AS previous_points, c.total_points - p.total_points AS points_change,
  c.goal_difference - p.goal_difference AS goal_difference_change, c.position,
  p.position AS previous_position, p.position - c.position AS position_change
FROM t c JOIN t p ON p.team = c.team AND p.league_code = c.league_code AND p.y = c.y - 1
WHERE c.y IS NOT NULL"""


def promotions_relegations(seasons: DataFrame, league_codes: DataFrame) -> DataFrame:
    """Teams that moved up or down a tier between consecutive seasons of one country."""
    leagues = league_codes.select("league_code", "country", "tier")
    t = seasons.select("team", *LS).join(leagues, "league_code").select(
        "team", "country", "league_code", "tier", "season_code",
        season_start_year("season_code").alias("y"),
    ).where(F.col("y").isNotNull())
    nxt = t.select(
        "team", "country",
        (F.col("y") - 1).alias("y"),
        F.col("league_code").alias("to_league"), F.col("tier").alias("to_tier"),
        F.col("season_code").alias("to_season"),
    )
    j = t.join(nxt, ["team", "country", "y"]).where(F.col("tier") != F.col("to_tier"))
    return j.select(
        "team", "country",
        F.col("season_code").alias("from_season"), "to_season",
        F.col("league_code").alias("from_league"), "to_league",
        F.col("tier").alias("from_tier"), "to_tier",
        F.when(F.col("to_tier") < F.col("tier"), "promoted").otherwise("relegated").alias("movement"),
    )


PROMOTIONS_RELEGATIONS_SQL = f"""
WITH t AS (SELECT s.team, l.country, s.league_code, CAST(l.tier AS INTEGER) AS tier, s.season_code,
          {season_start_sql("s.season_code")} AS y
        FROM mart_team_seasons s JOIN league_codes l ON l.league_code = s.league_code)
SELECT a.team, a.country, a.season_code AS from_season, b.season_code AS to_season,
  a.league_code AS from_league, b.league_code AS to_league, a.tier AS from_tier, b.tier AS to_tier,
  CASE WHEN b.tier < a.tier THEN 'promoted' ELSE 'relegated' END AS movement
FROM t a JOIN t b ON b.team = a.team AND b.country = a.country AND b.y = a.y + 1
WHERE a.y IS NOT NULL AND a.tier <> b.tier"""


def league_tables_named(tables: DataFrame, league_codes: DataFrame) -> DataFrame:
    """League tables labelled with league name, country and tier."""
    names = league_codes.select("league_code", "league_name", "country", "tier")
    return tables.join(names, "league_code", "left").select(
        *LS, "team", "position", "teams_in_league", "played", "total_points", "goal_difference", "zone",
        "league_name", "country", "tier",
    )


LEAGUE_TABLES_NAMED_SQL = """
SELECT t.league_code, t.season_code, t.team, t.position, t.teams_in_league, t.played, t.total_points,
  t.goal_difference, t.zone, l.league_name, l.country, CAST(l.tier AS INTEGER) AS tier
FROM mart_league_seasons t LEFT JOIN league_codes l ON l.league_code = t.league_code"""


def venue_tables(team_rows: DataFrame) -> DataFrame:
    """Home-only and away-only league tables of every league season.

    Positions rank within league, season and venue with the final-table
    order (points, goal difference, goals for descending with NULL first,
    then name).
    """
    r = F.col("result")
    g = team_rows.groupBy(*LS, "venue", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(r == "W").alias("wins"),
        count_if(r == "D").alias("draws"),
        count_if(r == "L").alias("losses"),
        F.sum("points").cast("long").alias("total_points"),
        F.sum("goals_scored").cast("long").alias("goals_for"),
        F.sum("goals_conceded").cast("long").alias("goals_against"),
        F.sum("goal_difference").cast("long").alias("goal_difference"),
    )
    ranked = rank_within(g, [*LS, "venue"], table_order(), "position")
    return ranked.withColumn("position", F.col("position").cast("long"))


VENUE_TABLES_SQL = over_team_rows("""
SELECT *, row_number() OVER (PARTITION BY league_code, season_code, venue ORDER BY total_points DESC NULLS FIRST,
    goal_difference DESC NULLS FIRST, goals_for DESC NULLS FIRST, team COLLATE "C") AS position
FROM (SELECT league_code, season_code, venue, team, count(*) AS played,
        count(*) FILTER (WHERE result = 'W') AS wins, count(*) FILTER (WHERE result = 'D') AS draws,
        count(*) FILTER (WHERE result = 'L') AS losses, CAST(sum(points) AS BIGINT) AS total_points,
        CAST(sum(goals_scored) AS BIGINT) AS goals_for, CAST(sum(goals_conceded) AS BIGINT) AS goals_against,
        CAST(sum(goal_difference) AS BIGINT) AS goal_difference
      FROM int_match_results GROUP BY 1, 2, 3, 4) g""")


def competitive_balance(seasons: DataFrame) -> DataFrame:
    """How even each league season was.

    Over its teams: the mean and population standard deviation of points per
    game and of win share (a draw is half a win), and the Noll-Scully ratio: the win-share deviation
    divided by the deviation a league of equal teams would show by chance,
    0.5 / sqrt(mean matches per team). 1 means as even as coin flips.
    """
    ppg = F.col("total_points") / F.col("played")
    win = (F.col("wins") + F.col("draws") / 2) / F.col("played")
    g = seasons.groupBy(*LS).agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg(ppg).alias("mean_points_per_game"),
        F.stddev_pop(ppg).alias("sd_points_per_game"),
        F.stddev_pop(win).alias("sd_win_share"),
        F.avg("played").alias("mean_played"),
    )
    ideal = F.lit(0.5) / F.sqrt("mean_played")
    return g.select(
        *LS, "teams", "mean_points_per_game", "sd_points_per_game", "sd_win_share",
        (F.col("sd_win_share") / ideal).alias("noll_scully"),
    )


COMPETITIVE_BALANCE_SQL = """
SELECT league_code, season_code, count(*) AS teams,
  avg(CAST(total_points AS DOUBLE) / played) AS mean_points_per_game,
  stddev_pop(CAST(total_points AS DOUBLE) / played) AS sd_points_per_game,
  stddev_pop((wins + draws / 2.0) / played) AS sd_win_share,
  stddev_pop((wins + draws / 2.0) / played) / (0.5 / sqrt(avg(played))) AS noll_scully
FROM mart_team_seasons GROUP BY 1, 2"""
