"""Forecasts from results alone: single matches, and the rest of a running season."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulltime.operators.materialize import materialize
from fulltime.operators.unpivot import explode_structs
from fulltime.plans.recovered import MATCH_KEY

# The simulation runs on executors; ship its code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORM_DAYS = 1000  # how far back a team's form looks
FORM_PRIOR = 5  # level matches added to every team's record, so that new teams start as average
OUTCOMES = ["H", "D", "A"]


def form_before(matches: DataFrame, days: int = FORM_DAYS, prior: int = FORM_PRIOR) -> DataFrame:
    """Each match with both teams' mean goal difference in their league before its date.

    Matches of the same day are left out of the form, whatever their order. The window covers one
    team in one league, never a whole league.
    """
    margin = F.col("home_goals") - F.col("away_goals")
    sides = explode_structs(matches, [
        F.struct(*MATCH_KEY, "result", F.lit(venue == "home").alias("at_home"), F.col(f"{venue}_team").alias("team"),
                 (margin if venue == "home" else -margin).alias("margin")) for venue in ("home", "away")])
    earlier = Window.partitionBy("league_code", "team").orderBy(F.unix_date("match_date")).rangeBetween(-days, -1)
    form = F.coalesce(F.sum("margin").over(earlier), F.lit(0)) / (F.count("margin").over(earlier) + prior)
    return sides.withColumn("form", form).groupBy(*MATCH_KEY, "result").agg(
        F.max(F.when(F.col("at_home"), F.col("form"))).alias("home_form"),
        F.max(F.when(~F.col("at_home"), F.col("form"))).alias("away_form"),
    )


def match_forecasts(matches: DataFrame, first_date: str = "2023-07-01") -> DataFrame:
    """Win, draw and loss probabilities of every recovered match from ``first_date`` on.

    A multinomial regression on both teams' form, learned from the matches before ``first_date``;
    a forecast therefore depends on no result of its own day or later. One level match of each outcome
    is added to what it learns from, so it is defined however short the history is.
    """
    spark = matches.sparkSession
    data = materialize(form_before(matches), "form")
    start = F.lit(first_date).cast("date")
    label = F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("result")).cast("double") - 1
    level = spark.createDataFrame([(o, 0.0, 0.0) for o in OUTCOMES], "result string, home_form double, away_form double")
    past = data.where(F.col("match_date") < start).select(level.columns).unionByName(level).withColumn("label", label)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["home_form", "away_form"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=500, tol=1e-8),
    ]).fit(past)
    p = vector_to_array("probability")
    return model.transform(data.where(F.col("match_date") >= start)).select(
        *MATCH_KEY, *[p[i].alias(name) for i, name in enumerate(["p_home", "p_draw", "p_away"])])


def value_bets(predicted: DataFrame, matches: DataFrame, edge: float = 0.05) -> DataFrame:
    """Every bet of one unit for which the forecast promises more than ``edge`` of profit, and what it returned.

    ``predicted`` are forecasts of ``matches``. Prices are the market's averages; an outcome without a price
    above 1 cannot be bet on. A match gives a row for each outcome that is worth its price.
    """
    priced = matches.select(*MATCH_KEY, "season", "result", "odds_home_avg", "odds_draw_avg", "odds_away_avg")
    offers = F.array(*[F.struct(F.lit(outcome).alias("outcome"), F.col(f"p_{side}").alias("probability"),
                                F.col(f"odds_{side}_avg").alias("odds"))
                       for outcome, side in zip(OUTCOMES, ["home", "draw", "away"])])
    bets = predicted.join(priced, MATCH_KEY).select("league_code", "season", *MATCH_KEY[1:], "result", F.inline(offers))
    return bets.where((F.col("odds") > 1) & (F.col("probability") * F.col("odds") > 1 + edge)).select(
        "league_code", "season", *MATCH_KEY[1:], "outcome", "probability", "odds",
        F.when(F.col("result") == F.col("outcome"), F.col("odds") - 1).otherwise(-1.0).alias("profit"))


SEASON_RUNS = 20_000
RUNS_PER_TASK = 2_500
OUTLOOK_SCHEMA = ("league_code string, team string, played long, points long, remaining long, "
                  "points_sum double, champion long, relegated long")


def linked(played: np.ndarray) -> np.ndarray:
    """Which teams a chain of played matches links, from the matrix of who hosted whom."""
    reach = played | played.T | np.eye(len(played), dtype=bool)
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            return reach
        reach = further


def _play_out(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Play the remaining fixtures of one league ``RUNS_PER_TASK`` times and sum up the final tables."""
    league, block = key
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    n = len(teams)
    place = {t: i for i, t in enumerate(teams)}
    home, away = pdf["home_team"].map(place).to_numpy(), pdf["away_team"].map(place).to_numpy()
    hg, ag, count = (pdf[c].to_numpy(np.int64) for c in ("hg", "ag", "n"))

    def per_team(at_home, at_away):
        return np.bincount(home, at_home, n) + np.bincount(away, at_away, n)

    matches, scored, conceded = per_team(count, count), per_team(hg, ag), per_team(ag, hg)
    draws = pdf["draws"].to_numpy(np.int64)
    points = per_team(3 * pdf["home_wins"].to_numpy(np.int64) + draws, 3 * pdf["away_wins"].to_numpy(np.int64) + draws)
    mean_home, mean_away = hg.sum() / count.sum(), ag.sum() / count.sum()
    level = (mean_home + mean_away) / 2 or 1.0
    attack, defence = scored / matches / level, conceded / matches / level

    hosted = np.zeros((n, n), dtype=bool)
    hosted[home, away] = True
    h, a = np.nonzero(linked(hosted) & ~hosted & ~np.eye(n, dtype=bool))
    mu_home, mu_away = mean_home * attack[h] * defence[a], mean_away * attack[a] * defence[h]
    as_home, as_away = np.eye(n)[h], np.eye(n)[a]

    rng = np.random.default_rng([zlib.crc32(str(league).encode()), int(block)])
    points_sum, champion, relegated = np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    step = max(1, min(RUNS_PER_TASK, 2_000_000 // max(1, len(h))))  # bounds the memory of a step
    for start in range(0, RUNS_PER_TASK, step):
        runs = min(step, RUNS_PER_TASK - start)
        x, y = rng.poisson(mu_home, (runs, len(h))), rng.poisson(mu_away, (runs, len(h)))
        total = points + (3 * (x > y) + (x == y)) @ as_home + (3 * (x < y) + (x == y)) @ as_away
        goals = scored + x @ as_home + y @ as_away
        margin = goals - conceded - y @ as_home - x @ as_away
        names = np.broadcast_to(np.arange(n), total.shape)
        order = np.lexsort((names, -goals, -margin, -total), axis=1)
        points_sum += total.sum(axis=0)
        champion += np.bincount(order[:, 0], minlength=n)
        relegated += np.bincount(order[:, -3:].ravel(), minlength=n)
    return pd.DataFrame({
        "league_code": league, "team": teams, "played": matches.astype(np.int64), "points": points.astype(np.int64),
        "remaining": np.bincount(h, minlength=n) + np.bincount(a, minlength=n),
        "points_sum": points_sum, "champion": champion, "relegated": relegated,
    })


def season_outlook(matches: DataFrame, season: str) -> DataFrame:
    """Expected final points and chances of the title and of relegation, per team of a running season.

    Every team hosts every other team of its league that played matches link it to. Open fixtures
    are played out as independent Poisson scores from the teams' goals so far, ``SEASON_RUNS`` times.
    Spark reduces the matches to one row per pairing and spreads the runs over tasks.
    """
    won = F.col("home_goals") - F.col("away_goals")
    pairings = matches.where(F.col("season") == season).groupBy("league_code", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("home_goals").alias("hg"), F.sum("away_goals").alias("ag"),
        F.count_if(won > 0).alias("home_wins"), F.count_if(won == 0).alias("draws"), F.count_if(won < 0).alias("away_wins"))
    blocks = SEASON_RUNS // RUNS_PER_TASK
    runs = pairings.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks)))).groupBy(
        "league_code", "block").applyInPandas(_play_out, OUTLOOK_SCHEMA)
    return runs.groupBy("league_code", "team").agg(
        F.max("played").alias("played"), F.max("points").alias("points"), F.max("remaining").alias("remaining"),
        (F.sum("points_sum") / SEASON_RUNS).alias("expected_points"),
        (F.sum("champion") / SEASON_RUNS).alias("p_champion"),
        (F.sum("relegated") / SEASON_RUNS).alias("p_relegated"))
