"""Betting-market reports: margins, implied probabilities, favourites, backtests.

Price sets are unpivoted with ``inline(array(struct...))`` in one scan, so a
report over several bookmakers is still one pass and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import exact_round_ratio
from fulltime.functions.sqltext import exact_round_sql as rr_sql
from fulltime.plans.sqlbase import over_staged, over_team_rows
from fulltime.sources.schemas import BOOKMAKERS

LS = ["league_code", "season_code"]
STAGED_PRICE_SETS = ("b365", "pinnacle", "avg", "max")
OUTCOMES = ("h", "d", "a")


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _positive(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & (c > 0)
    return cond


def bookmaker_margins(staged: DataFrame) -> DataFrame:
    """Mean overround per league season and price set."""
    sets = [
        F.struct(
            F.lit(ps).alias("price_set"),
            F.col(f"odds_home_{ps}").alias("h"),
            F.col(f"odds_draw_{ps}").alias("d"),
            F.col(f"odds_away_{ps}").alias("a"),
        )
        for ps in STAGED_PRICE_SETS
    ]
    prices = staged.select(*LS, F.inline(F.array(*sets)))
    h, d, a = F.col("h"), F.col("d"), F.col("a")
    valid = prices.where(_positive(h, d, a))
    overround = 100 * (1 / h + 1 / d + 1 / a - 1)
    return valid.groupBy(*LS, "price_set").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(overround).alias("mean_overround_pct")
    )


BOOKMAKER_MARGINS_SQL = over_staged("\n".join(
    ("UNION ALL " if i else "") + f"""
SELECT league_code, season_code, '{ps}' AS price_set, count(*) AS matches,
  avg(100 * (1 / odds_home_{ps} + 1 / odds_draw_{ps} + 1 / odds_away_{ps} - 1)) AS mean_overround_pct
FROM stg_matches WHERE odds_home_{ps} > 0 AND odds_draw_{ps} > 0 AND odds_away_{ps} > 0
GROUP BY league_code, season_code"""
    for i, ps in enumerate(STAGED_PRICE_SETS)
))


def implied_probabilities(staged: DataFrame) -> DataFrame:
    """Margin-free implied probabilities of every match with average odds."""
    h, d, a = F.col("odds_home_avg"), F.col("odds_draw_avg"), F.col("odds_away_avg")
    s = 1 / h + 1 / d + 1 / a
    return staged.where(_positive(h, d, a)).select(
        "match_id", *LS,
        ((1 / h) / s).alias("p_home"),
        ((1 / d) / s).alias("p_draw"),
        ((1 / a) / s).alias("p_away"),
        (s - 1).alias("overround"),
    )


IMPLIED_PROBABILITIES_SQL = over_staged("""
SELECT match_id, league_code, season_code,
  (1 / odds_home_avg) / (1 / odds_home_avg + 1 / odds_draw_avg + 1 / odds_away_avg) AS p_home,
  (1 / odds_draw_avg) / (1 / odds_home_avg + 1 / odds_draw_avg + 1 / odds_away_avg) AS p_draw,
  (1 / odds_away_avg) / (1 / odds_home_avg + 1 / odds_draw_avg + 1 / odds_away_avg) AS p_away,
  1 / odds_home_avg + 1 / odds_draw_avg + 1 / odds_away_avg - 1 AS overround
FROM stg_matches WHERE odds_home_avg > 0 AND odds_draw_avg > 0 AND odds_away_avg > 0""")


def market_accuracy(staged: DataFrame) -> DataFrame:
    """How often the market favourite (lower average price) won, per league season."""
    h, a = F.col("odds_home_avg"), F.col("odds_away_avg")
    fav = F.when(h < a, F.lit("H")).otherwise(F.lit("A"))
    n = F.count(F.lit(1))
    wins = count_if(F.col("result_ft") == fav)
    return (
        staged.where(h.isNotNull() & a.isNotNull() & (h != a))
        .groupBy(*LS)
        .agg(
            n.alias("matches"),
            wins.alias("favourite_wins"),
            count_if(F.col("result_ft") == "D").alias("draws"),
            exact_round_ratio(wins * 100, n, 1).alias("favourite_win_pct"),
        )
    )


MARKET_ACCURACY_SQL = over_staged(f"""
SELECT league_code, season_code, count(*) AS matches,
  count(*) FILTER (WHERE result_ft = fav) AS favourite_wins,
  count(*) FILTER (WHERE result_ft = 'D') AS draws,
  {rr_sql("100 * count(*) FILTER (WHERE result_ft = fav)", "count(*)", 1)} AS favourite_win_pct
FROM (SELECT *, CASE WHEN odds_home_avg < odds_away_avg THEN 'H' ELSE 'A' END AS fav FROM stg_matches
      WHERE odds_home_avg IS NOT NULL AND odds_away_avg IS NOT NULL AND odds_home_avg <> odds_away_avg) s
GROUP BY league_code, season_code""")

STRATEGIES = ("home", "draw", "away", "favourite", "underdog")


def backtest_flat_stakes(staged: DataFrame, price_set: str = "b365") -> DataFrame:
    """Profit of one-unit bets on simple rules at one price set, per league season."""
    h, d, a = (F.col(f"odds_{s}_{price_set}") for s in ("home", "draw", "away"))
    rf = F.col("result_ft")
    fav_letter = F.when(h < a, F.lit("H")).when(a < h, F.lit("A"))
    dog_letter = F.when(h > a, F.lit("H")).when(a > h, F.lit("A"))

    def odds_of(letter: Column) -> Column:
        return F.when(letter == "H", h).when(letter == "A", a)

    bets = [
        F.struct(F.lit("home").alias("strategy"), F.lit("H").alias("pick"), h.alias("odds")),
        F.struct(F.lit("draw").alias("strategy"), F.lit("D").alias("pick"), d.alias("odds")),
        F.struct(F.lit("away").alias("strategy"), F.lit("A").alias("pick"), a.alias("odds")),
        F.struct(F.lit("favourite").alias("strategy"), fav_letter.alias("pick"), odds_of(fav_letter).alias("odds")),
        F.struct(F.lit("underdog").alias("strategy"), dog_letter.alias("pick"), odds_of(dog_letter).alias("odds")),
    ]
    base = staged.where(rf.isin("H", "D", "A") & h.isNotNull() & d.isNotNull() & a.isNotNull())
    placed = base.select(*LS, "result_ft", F.inline(F.array(*bets))).where(F.col("pick").isNotNull())
    ret = F.when(F.col("result_ft") == F.col("pick"), F.col("odds")).otherwise(F.lit(0.0))
    g = placed.groupBy(*LS, "strategy").agg(F.count(F.lit(1)).alias("bets"), F.sum(ret).alias("returns"))
    profit = F.col("returns") - F.col("bets")
    return g.select(*LS, "strategy", "bets", "returns", profit.alias("profit"),
                    (100 * profit / F.col("bets")).alias("roi_pct"))


BACKTEST_FLAT_STAKES_SQL = over_staged("""
, base AS (SELECT league_code, season_code, result_ft, odds_home_b365 AS h, odds_draw_b365 AS d,
      odds_away_b365 AS a FROM stg_matches
    WHERE result_ft IN ('H','D','A') AND odds_home_b365 IS NOT NULL AND odds_draw_b365 IS NOT NULL
      AND odds_away_b365 IS NOT NULL),
bets AS (
  SELECT league_code, season_code, 'home' AS strategy, 'H' AS pick, h AS odds, result_ft FROM base
  UNION ALL SELECT league_code, season_code, 'draw', 'D', d, result_ft FROM base
  UNION ALL SELECT league_code, season_code, 'away', 'A', a, result_ft FROM base
  UNION ALL SELECT league_code, season_code, 'favourite', CASE WHEN h < a THEN 'H' ELSE 'A' END,
    least(h, a), result_ft FROM base WHERE h <> a
  UNION ALL SELECT league_code, season_code, 'underdog', CASE WHEN h > a THEN 'H' ELSE 'A' END,
    greatest(h, a), result_ft FROM base WHERE h <> a)
SELECT league_code, season_code, strategy, count(*) AS bets,
  sum(CASE WHEN result_ft = pick THEN odds ELSE 0 END) AS returns,
  sum(CASE WHEN result_ft = pick THEN odds ELSE 0 END) - count(*) AS profit,
  100 * (sum(CASE WHEN result_ft = pick THEN odds ELSE 0 END) - count(*)) / count(*) AS roi_pct
FROM bets GROUP BY 1, 2, 3""")


def long_shot_results(staged: DataFrame, min_odds: float = 5.0) -> DataFrame:
    """Matches won by a clear outsider by market average odds."""
    rf = F.col("result_ft")
    h, a = F.col("odds_home_avg"), F.col("odds_away_avg")
    home_shock = (rf == "H") & (h >= min_odds)
    away_shock = (rf == "A") & (a >= min_odds)
    return staged.where(home_shock | away_shock).select(
        "match_id", *LS, "match_date",
        F.when(rf == "H", F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(rf == "H", F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.when(rf == "H", h).otherwise(a).alias("winner_odds"),
        F.col("odds_draw_avg").alias("draw_odds"),
    )


LONG_SHOT_RESULTS_SQL = over_staged("""
SELECT match_id, league_code, season_code, match_date,
  CASE WHEN result_ft = 'H' THEN home_team ELSE away_team END AS winner,
  CASE WHEN result_ft = 'H' THEN away_team ELSE home_team END AS loser,
  CASE WHEN result_ft = 'H' THEN odds_home_avg ELSE odds_away_avg END AS winner_odds,
  odds_draw_avg AS draw_odds
FROM stg_matches WHERE (result_ft = 'H' AND odds_home_avg >= 5.0) OR (result_ft = 'A' AND odds_away_avg >= 5.0)""")


def favourite_calibration(team_rows: DataFrame) -> DataFrame:
    """Win rate by band of margin-free implied win probability."""
    w, d, l_ = F.col("odds_win_avg"), F.col("odds_draw_avg"), F.col("odds_lose_avg")
    p = (1 / w) / (1 / w + 1 / d + 1 / l_)
    rows = team_rows.where(_positive(w, d, l_)).select(
        p.alias("p"), F.col("result")
    )
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    n = F.count(F.lit(1))
    return rows.groupBy(band.alias("band")).agg(
        n.alias("rows"),
        F.avg("p").alias("mean_p"),
        (count_if(F.col("result") == "W") * 100.0 / n).alias("win_pct"),
    )


FAVOURITE_CALIBRATION_SQL = over_team_rows("""
SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS band, count(*) AS rows, avg(p) AS mean_p,
  100.0 * count(*) FILTER (WHERE result = 'W') / count(*) AS win_pct
FROM (SELECT (1 / odds_win_avg) / (1 / odds_win_avg + 1 / odds_draw_avg + 1 / odds_lose_avg) AS p, result
      FROM int_match_results WHERE odds_win_avg > 0 AND odds_draw_avg > 0 AND odds_lose_avg > 0) r
GROUP BY 1""")


def _bookmaker_prices(kept_rows: DataFrame) -> DataFrame:
    """One row per kept landing row and bookmaker, with that match's best prices."""
    best = {o: F.greatest(*[F.col(f"{b}{o}") for b in BOOKMAKERS]) for o in OUTCOMES}
    books = [
        F.struct(
            F.lit(b).alias("bookmaker"),
            F.col(f"{b}h").alias("h"), F.col(f"{b}d").alias("d"), F.col(f"{b}a").alias("a"),
        )
        for b in BOOKMAKERS
    ]
    return kept_rows.select(
        "match_id", "league_code",
        best["h"].alias("best_h"), best["d"].alias("best_d"), best["a"].alias("best_a"),
        F.inline(F.array(*books)),
    )


def bookmaker_best_price_share(kept_rows: DataFrame) -> DataFrame:
    """How often each bookmaker offered the best home, draw and away price, per league."""
    p = _bookmaker_prices(kept_rows)
    quoted = count_if(F.col("h").isNotNull() & F.col("d").isNotNull() & F.col("a").isNotNull())
    g = p.groupBy("league_code", "bookmaker").agg(
        quoted.alias("quoted"),
        count_if(F.col("h") == F.col("best_h")).alias("best_home"),
        count_if(F.col("d") == F.col("best_d")).alias("best_draw"),
        count_if(F.col("a") == F.col("best_a")).alias("best_away"),
    )
    return g.where(F.col("quoted") >= 1)


def odds_outliers(kept_rows: DataFrame, factor: float = 1.5) -> DataFrame:
    """Bookmaker prices far from the market average: ratio above factor or below 1/factor."""
    items = [
        F.struct(
            F.lit(b).alias("bookmaker"), F.lit(o).alias("outcome"),
            F.col(f"{b}{o}").alias("price"), F.col(f"avg{o}").alias("avg_price"),
        )
        for b in BOOKMAKERS
        for o in OUTCOMES
    ]
    p = kept_rows.select("match_id", "league_code", F.inline(F.array(*items)))
    p = p.where(_positive(F.col("price"), F.col("avg_price")))
    ratio = F.col("price") / F.col("avg_price")
    return p.withColumn("ratio", ratio).where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
