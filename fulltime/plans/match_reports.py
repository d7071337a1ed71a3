"""Reports over staged matches: results, goals, scorelines, coverage, referees.

Every report is a grouped aggregation (partial aggregation before the
shuffle) or a top-k window, over the staged matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulltime.functions.columns import exact_round_mean, exact_round_ratio
from fulltime.functions.sqltext import exact_round_mean_sql as rmean_sql
from fulltime.functions.sqltext import exact_round_sql as rr_sql
from fulltime.plans.sqlbase import over_staged

LS = ["league_code", "season_code"]


def _home() -> Column:
    return F.col("home_goals_ft")


def _away() -> Column:
    return F.col("away_goals_ft")


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def pct(cond: Column, total: Column, scale: int = 1) -> Column:
    return exact_round_ratio(count_if(cond) * 100, total, scale)


def with_both_goals(staged: DataFrame) -> DataFrame:
    return staged.where(_home().isNotNull() & _away().isNotNull())


def home_advantage(staged: DataFrame) -> DataFrame:
    """Result shares and mean goals of home and away sides per league season."""
    n = F.count(F.lit(1))
    rf = F.col("result_ft")
    return staged.groupBy(*LS).agg(
        n.alias("matches"),
        pct(rf == "H", n).alias("home_win_pct"),
        pct(rf == "D", n).alias("draw_pct"),
        pct(rf == "A", n).alias("away_win_pct"),
        exact_round_mean(_home(), 2).alias("avg_home_goals"),
        exact_round_mean(_away(), 2).alias("avg_away_goals"),
    )


HOME_ADVANTAGE_SQL = over_staged(f"""
SELECT league_code, season_code, count(*) AS matches,
  {rr_sql("100 * count(*) FILTER (WHERE result_ft = 'H')", "count(*)", 1)} AS home_win_pct,
  {rr_sql("100 * count(*) FILTER (WHERE result_ft = 'D')", "count(*)", 1)} AS draw_pct,
  {rr_sql("100 * count(*) FILTER (WHERE result_ft = 'A')", "count(*)", 1)} AS away_win_pct,
  {rmean_sql("home_goals_ft", 2)} AS avg_home_goals, {rmean_sql("away_goals_ft", 2)} AS avg_away_goals
FROM stg_matches GROUP BY league_code, season_code""")


def scoreline_frequencies(staged: DataFrame) -> DataFrame:
    """Count and share of every final score within its league."""
    counts = with_both_goals(staged).groupBy(
        "league_code", _home().alias("home_goals"), _away().alias("away_goals")
    ).agg(F.count(F.lit(1)).alias("matches"))
    # the window runs over the aggregated scorelines, a few dozen rows per league
    total = F.sum("matches").over(Window.partitionBy("league_code"))
    return counts.withColumn("share_pct", exact_round_ratio(F.col("matches") * 100, total, 2))


SCORELINE_FREQUENCIES_SQL = over_staged(f"""
SELECT league_code, home_goals, away_goals, matches,
  {rr_sql("100 * matches", "sum(matches) OVER (PARTITION BY league_code)", 2)} AS share_pct
FROM (SELECT league_code, home_goals_ft AS home_goals, away_goals_ft AS away_goals, count(*) AS matches
      FROM stg_matches WHERE home_goals_ft IS NOT NULL AND away_goals_ft IS NOT NULL
      GROUP BY 1, 2, 3) s""")


def ht_ft_transitions(staged: DataFrame) -> DataFrame:
    """Half-time to full-time result transitions per league."""
    ok = ["H", "D", "A"]
    return (
        staged.where(F.col("result_ht").isin(ok) & F.col("result_ft").isin(ok))
        .groupBy("league_code", "result_ht", "result_ft")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


HT_FT_TRANSITIONS_SQL = over_staged("""
SELECT league_code, result_ht, result_ft, count(*) AS matches FROM stg_matches
WHERE result_ht IN ('H','D','A') AND result_ft IN ('H','D','A') GROUP BY 1, 2, 3""")


def biggest_wins(staged: DataFrame, top: int = 10) -> DataFrame:
    """The largest winning margins of each league's history (a top-k report)."""
    m = with_both_goals(staged).select(
        "league_code", "match_id", "match_date", "home_team", "away_team",
        _home().alias("home_goals"), _away().alias("away_goals"),
        F.abs(_home() - _away()).alias("margin"), (_home() + _away()).alias("_total"),
    )
    w = Window.partitionBy("league_code").orderBy(
        F.col("margin").desc(), F.col("_total").desc(),
        F.col("match_date").asc_nulls_last(), F.col("match_id").asc(),
    )
    # row_number() <= k is planned as a WindowGroupLimit before the shuffle, so a
    # hot league sends at most k rows per map partition
    ranked = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "league_code", "rank", "match_id", "match_date", "home_team", "away_team",
        "home_goals", "away_goals", "margin",
    )


BIGGEST_WINS_SQL = over_staged("""
SELECT league_code, rank, match_id, match_date, home_team, away_team, home_goals, away_goals, margin
FROM (SELECT league_code, match_id, match_date, home_team, away_team,
        home_goals_ft AS home_goals, away_goals_ft AS away_goals,
        abs(home_goals_ft - away_goals_ft) AS margin,
        row_number() OVER (PARTITION BY league_code ORDER BY abs(home_goals_ft - away_goals_ft) DESC,
           home_goals_ft + away_goals_ft DESC, match_date ASC NULLS LAST, match_id ASC) AS rank
      FROM stg_matches WHERE home_goals_ft IS NOT NULL AND away_goals_ft IS NOT NULL) r
WHERE rank <= 10""")


def goals_over_2_5_rate(staged: DataFrame) -> DataFrame:
    """Share of matches with three or more goals, and with both sides scoring."""
    n = F.count(F.lit(1))
    over = count_if(_home() + _away() >= 3)
    both = count_if((_home() > 0) & (_away() > 0))
    return with_both_goals(staged).groupBy(*LS).agg(
        n.alias("matches"),
        over.alias("over_2_5"),
        both.alias("both_scored"),
        exact_round_ratio(over * 100, n, 1).alias("over_2_5_pct"),
        exact_round_ratio(both * 100, n, 1).alias("both_scored_pct"),
    )


GOALS_OVER_2_5_RATE_SQL = over_staged(f"""
SELECT league_code, season_code, count(*) AS matches,
  count(*) FILTER (WHERE home_goals_ft + away_goals_ft >= 3) AS over_2_5,
  count(*) FILTER (WHERE home_goals_ft > 0 AND away_goals_ft > 0) AS both_scored,
  {rr_sql("100 * count(*) FILTER (WHERE home_goals_ft + away_goals_ft >= 3)", "count(*)", 1)} AS over_2_5_pct,
  {rr_sql("100 * count(*) FILTER (WHERE home_goals_ft > 0 AND away_goals_ft > 0)", "count(*)", 1)} AS both_scored_pct
FROM stg_matches WHERE home_goals_ft IS NOT NULL AND away_goals_ft IS NOT NULL
GROUP BY league_code, season_code""")


def data_completeness(staged: DataFrame) -> DataFrame:
    """Coverage of optional data per league season, in percent of matches."""
    n = F.count(F.lit(1))
    c = F.col
    return staged.groupBy(*LS).agg(
        n.alias("matches"),
        pct(c("match_date").isNotNull(), n).alias("pct_with_date"),
        pct(c("home_goals_ht").isNotNull() & c("away_goals_ht").isNotNull(), n).alias("pct_with_half_time"),
        pct(c("home_shots").isNotNull() & c("away_shots").isNotNull(), n).alias("pct_with_stats"),
        pct(c("referee").isNotNull() & (c("referee") != ""), n).alias("pct_with_referee"),
        pct(c("odds_home_avg").isNotNull() & c("odds_draw_avg").isNotNull() & c("odds_away_avg").isNotNull(),
            n).alias("pct_with_avg_odds"),
    )


def _pct_sql(cond: str) -> str:
    return rr_sql(f"100 * count(*) FILTER (WHERE {cond})", "count(*)", 1)


DATA_COMPLETENESS_SQL = over_staged(f"""
SELECT league_code, season_code, count(*) AS matches,
  {_pct_sql("match_date IS NOT NULL")} AS pct_with_date,
  {_pct_sql("home_goals_ht IS NOT NULL AND away_goals_ht IS NOT NULL")} AS pct_with_half_time,
  {_pct_sql("home_shots IS NOT NULL AND away_shots IS NOT NULL")} AS pct_with_stats,
  {_pct_sql("referee IS NOT NULL AND referee <> ''")} AS pct_with_referee,
  {_pct_sql("odds_home_avg IS NOT NULL AND odds_draw_avg IS NOT NULL AND odds_away_avg IS NOT NULL")} AS pct_with_avg_odds
FROM stg_matches GROUP BY league_code, season_code""")


def league_season_summary(staged: DataFrame) -> DataFrame:
    """Matches, teams, date span, result split and goals per league season."""
    goals = _home() + _away()
    rf = F.col("result_ft")
    out = staged.groupBy(*LS).agg(
        F.count(F.lit(1)).alias("matches"),
        # a league season has a bounded set of team names
        F.size(F.array_union(F.collect_set("home_team"), F.collect_set("away_team"))).cast("long").alias("teams"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        count_if(rf == "H").alias("home_wins"),
        count_if(rf == "D").alias("draws"),
        count_if(rf == "A").alias("away_wins"),
        F.sum(goals).cast("long").alias("goals"),
        exact_round_mean(goals, 2).alias("goals_per_match"),
    )
    return out


LEAGUE_SEASON_SUMMARY_SQL = over_staged(f"""
SELECT s.league_code, s.season_code, matches, teams, first_date, last_date, home_wins, draws, away_wins,
  goals, goals_per_match
FROM (SELECT league_code, season_code, count(*) AS matches, min(match_date) AS first_date,
        max(match_date) AS last_date,
        count(*) FILTER (WHERE result_ft = 'H') AS home_wins,
        count(*) FILTER (WHERE result_ft = 'D') AS draws,
        count(*) FILTER (WHERE result_ft = 'A') AS away_wins,
        CAST(sum(home_goals_ft + away_goals_ft) AS BIGINT) AS goals,
        {rmean_sql("home_goals_ft + away_goals_ft", 2)} AS goals_per_match
      FROM stg_matches GROUP BY 1, 2) s
JOIN (SELECT league_code, season_code, count(DISTINCT t) AS teams FROM (
        SELECT league_code, season_code, home_team AS t FROM stg_matches
        UNION ALL SELECT league_code, season_code, away_team FROM stg_matches) u GROUP BY 1, 2) t
  ON s.league_code = t.league_code AND s.season_code = t.season_code""")


def refereed(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("referee").isNotNull() & (F.col("referee") != ""))


def referee_league_breakdown(staged: DataFrame) -> DataFrame:
    """Per referee, league and season: matches, card rates and home-win share."""
    n = F.count(F.lit(1))
    return refereed(staged).groupBy("referee", *LS).agg(
        n.alias("matches"),
        exact_round_mean(F.col("home_yellows") + F.col("away_yellows"), 2).alias("yellows_per_match"),
        exact_round_mean(F.col("home_reds") + F.col("away_reds"), 2).alias("reds_per_match"),
        pct(F.col("result_ft") == "H", n).alias("home_win_pct"),
    )


REFEREE_LEAGUE_BREAKDOWN_SQL = over_staged(f"""
SELECT referee, league_code, season_code, count(*) AS matches,
  {rmean_sql("home_yellows + away_yellows", 2)} AS yellows_per_match,
  {rmean_sql("home_reds + away_reds", 2)} AS reds_per_match,
  {_pct_sql("result_ft = 'H'")} AS home_win_pct
FROM stg_matches WHERE referee IS NOT NULL AND referee <> '' GROUP BY 1, 2, 3""")


def referee_home_bias(staged: DataFrame, min_matches: int = 10) -> DataFrame:
    """Career referees' home wins against the home-win share of their league seasons.

    One grouping-sets aggregation over the staged matches gives both the
    per-(referee, league season) counts and the per-league-season home-win
    share p. p is constant within a league season, so a referee's expected
    home wins and variance are sums of n * p and n * p * (1 - p) over his
    league seasons: the join is between two small aggregates, never the
    matches themselves.
    """
    g = staged.groupingSets(
        [["referee", *LS], LS], "referee", *LS
    ).agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("result_ft") == "H").alias("h"),
        F.grouping_id().alias("_gid"),
    )
    per_ref = g.where((F.col("_gid") == 0) & F.col("referee").isNotNull() & (F.col("referee") != ""))
    rates = g.where(F.col("_gid") == 4).select(*LS, (F.col("h") / F.col("n")).alias("p"))
    j = per_ref.join(rates, LS)
    p, n = F.col("p"), F.col("n")
    out = j.groupBy("referee").agg(
        F.sum(n).alias("matches"),
        F.sum("h").alias("home_wins"),
        F.sum(n * p).alias("expected_home_wins"),
        F.sum(n * p * (1 - p)).alias("_var"),
    ).where(F.col("matches") >= min_matches)
    excess = F.col("home_wins") - F.col("expected_home_wins")
    return out.select(
        "referee", F.col("matches").cast("long").alias("matches"), F.col("home_wins").cast("long").alias("home_wins"),
        "expected_home_wins", excess.alias("excess"),
        F.when(F.col("_var") > 0, excess / F.sqrt("_var")).alias("z"),
    )


REFEREE_HOME_BIAS_SQL = over_staged("""
, rates AS (SELECT league_code, season_code,
    CAST(count(*) FILTER (WHERE result_ft = 'H') AS DOUBLE) / count(*) AS p
  FROM stg_matches GROUP BY 1, 2),
r AS (SELECT m.referee, m.result_ft, rates.p FROM stg_matches m
      JOIN rates USING (league_code, season_code)
      WHERE m.referee IS NOT NULL AND m.referee <> ''),
g AS (SELECT referee, count(*) AS matches, count(*) FILTER (WHERE result_ft = 'H') AS home_wins,
        sum(p) AS expected_home_wins, sum(p * (1 - p)) AS v FROM r GROUP BY referee HAVING count(*) >= 10)
SELECT referee, matches, home_wins, expected_home_wins, home_wins - expected_home_wins AS excess,
  CASE WHEN v > 0 THEN (home_wins - expected_home_wins) / sqrt(v) END AS z FROM g""")


# White space of any kind (Unicode White_Space, no-break space included).
WHITESPACE_RUN = r"(?U)\s+"


def fold_name(name: Column) -> Column:
    """Lower case, white space trimmed at both ends and inner runs made one space."""
    return F.lower(F.trim(F.regexp_replace(name, WHITESPACE_RUN, " "), F.lit(" ")))


def team_name_variants(staged: DataFrame) -> DataFrame:
    """Team names that differ only in case or white space."""
    names = staged.select(F.explode(F.array("home_team", "away_team")).alias("name"))
    # the set of names sharing one folded form is small; a whole group is never collected
    g = names.groupBy(fold_name(F.col("name")).alias("folded_name")).agg(
        F.array_sort(F.collect_set("name")).alias("variants"),
        F.count(F.lit(1)).alias("team_rows"),
    )
    return g.where(F.size("variants") >= 2)


def unparseable_dates(kept_rows: DataFrame) -> DataFrame:
    """Per league season, kept matches whose date text could not be read."""
    from fulltime.functions.columns import parse_match_date

    bad = parse_match_date("date").isNull()
    out = kept_rows.groupBy(*LS).agg(
        count_if(bad).alias("bad_dates"),
        F.count(F.lit(1)).alias("matches"),
        F.min(F.when(bad, F.col("date"))).alias("example"),
    )
    return out.where(F.col("bad_dates") > 0)


UNPARSEABLE_DATES_SQL = over_staged("""
SELECT league_code, season_code, count(*) FILTER (WHERE match_date IS NULL) AS bad_dates,
  count(*) AS matches, min(CASE WHEN match_date IS NULL THEN date_text END COLLATE "C") AS example
FROM (SELECT s.*, r.date AS date_text FROM stg_matches s JOIN (
        SELECT DISTINCT md5(concat_ws('-', coalesce(league_code, '_dbt_utils_surrogate_key_null_'),
               coalesce(date, '_dbt_utils_surrogate_key_null_'), coalesce(hometeam, '_dbt_utils_surrogate_key_null_'),
               coalesce(awayteam, '_dbt_utils_surrogate_key_null_'))) AS match_id, date
        FROM raw_matches_flat) r USING (match_id)) x
GROUP BY league_code, season_code HAVING count(*) FILTER (WHERE match_date IS NULL) > 0""")


# DuckDB's own \s is ASCII only; this class lists Unicode White_Space.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

TEAM_NAME_VARIANTS_SQL = over_staged(f"""
, n AS (SELECT home_team AS name FROM stg_matches UNION ALL SELECT away_team FROM stg_matches),
f AS (SELECT name, lower(trim(regexp_replace(name, '{_WS}', ' ', 'g'), ' ')) AS folded_name FROM n)
SELECT folded_name, list_sort(list(DISTINCT name)) AS variants, count(*) AS team_rows
FROM f GROUP BY folded_name HAVING count(DISTINCT name) >= 2""")
