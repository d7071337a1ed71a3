"""Match features, value bets and repaired names against plain versions and DuckDB statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fulltime import jobs
from fulltime.plans import features, forecasts, name_repair
from tests.oracle import assert_same
from tests.test_recovered import landing, match


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_features_and_repairs_match_sql(spark, request, root):
    path = request.getfixturevalue(root)
    assert_same(jobs.match_features(spark, path), path, features.MATCH_FEATURES_SQL)
    assert_same(jobs.repair_team_names(spark, path), path, name_repair.REPAIR_TEAM_NAMES_SQL)


def test_features_do_not_see_their_own_day(spark, sf001):
    matches = jobs._recovered(spark, sf001)
    day = dt.date(2019, 10, 1)
    later = F.col("match_date") >= F.lit(day)
    other = matches.withColumn("home_goals", F.when(later, 9).otherwise(F.col("home_goals"))).withColumn(
        "result", F.when(later, "H").otherwise(F.col("result")))
    until = [features.match_features(m).where(F.col("match_date") <= F.lit(day)).drop("result").collect() for m in (matches, other)]
    assert until[0] and sorted(map(str, until[0])) == sorted(map(str, until[1]))


MATCHES = "league_code string, season string, match_date date, home_team string, away_team string, result string, " \
          "odds_home_avg double, odds_draw_avg double, odds_away_avg double"
FORECASTS = "league_code string, match_date date, home_team string, away_team string, p_home double, p_draw double, p_away double"


def test_bets_are_those_worth_their_price(spark):
    day = dt.date(2025, 2, 1)
    matches = spark.createDataFrame([
        ("E0", "2425", day, "a", "b", "H", 2.5, 3.0, 4.5), ("E0", "2425", day, "c", "d", "A", None, 1.0, 3.0)], MATCHES)
    predicted = spark.createDataFrame([("E0", day, "a", "b", 0.5, 0.25, 0.25), ("E0", day, "c", "d", 0.2, 0.4, 0.4)], FORECASTS)
    found = {(r.home_team, r.outcome, r.probability, r.odds, r.profit) for r in forecasts.value_bets(predicted, matches).collect()}
    assert found == {("a", "H", 0.5, 2.5, 1.5), ("a", "A", 0.25, 4.5, -1.0), ("c", "A", 0.4, 3.0, 2.0)}


def test_lost_letters_are_found_again(spark):
    # names made up for the test, some with letters lost on purpose
    raw = landing(spark, match("1", "Nordøst", "Süd FC", 1, 0), match("2", " nord\ufffdst", "S\ufffdd FC", 1, 0),
                  match("3", "Säd FC", "Nord\ufffdx", 1, 0), match("4", "s\ufffdd fc", "S?d FC", 0, 0),
                  match("5", None, "x", None, None, _extra_columns='{"home": "\ufffd\U0001F600"}'),
                  match("6", "é\U0001F600", "Norde\ufffdt", 1, 0), match("7", "Nordøst", "x", 1, 0, league_code="ZZ"))
    leagues = spark.createDataFrame([("E0", "Land")], "league_code string, country string")
    found = {r.damaged_name: tuple(r)[2:] for r in name_repair.repair_team_names(raw, leagues).collect()}
    assert found == {"nord\ufffdst": ("nordøst", 1, 1), "s\ufffdd fc": (None, 2, 2), "nord\ufffdx": (None, 0, 1),
                     "\ufffd\U0001F600": ("é\U0001F600", 1, 1), "norde\ufffdt": (None, 0, 1)}


def test_no_table_that_grows_with_the_matches_is_broadcast(spark, sf001):
    plan = features.match_features(jobs._recovered(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [") == 2
    assert plan.count("BroadcastHashJoin [") <= 1  # the dates of each league season
