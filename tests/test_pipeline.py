"""Checks, the full build and landing a drop before rebuilding."""

import pytest

from fulltime import jobs
from fulltime.sources.tables import read_landing
from tests.oracle import assert_same, duck


def test_quality_report_shape(spark, odd):
    rep = {(r["model"], r["check_name"], r["column_name"]): r for r in jobs.quality_report(spark, odd).collect()}
    assert len(rep) == 15
    assert all(r["status"] == ("pass" if r["failures"] == 0 else "fail") for r in rep.values())
    # the odd table has unparseable dates, so this check must fail
    assert rep[("stg_matches", "not_null", "match_date")]["failures"] > 0
    assert rep[("stg_matches", "unique", "match_id")]["failures"] == 0


def test_violations_agree_with_report(spark, odd):
    rep = {(r["model"], r["check_name"], r["column_name"]): r["failures"]
           for r in jobs.quality_report(spark, odd).collect()}
    viol = jobs.quality_violations(spark, odd).collect()
    for key, failures in rep.items():
        rows = [v for v in viol if (v["model"], v["check_name"], v["column_name"]) == key]
        if key[1] in ("unique", "accepted_values"):
            assert len({v["value"] for v in rows}) == failures
        else:
            assert len(rows) == failures
    cols, nulls = duck(odd, f"SELECT count(*) FROM ({jobs_staged_sql()}) s WHERE match_date IS NULL")
    assert rep[("stg_matches", "not_null", "match_date")] == nulls[0][0]


def jobs_staged_sql():
    from fulltime.plans.staging import STAGED_MATCHES_SQL

    return STAGED_MATCHES_SQL


def test_planted_faults_are_found(spark):
    from pyspark.sql import functions as F

    from fulltime.plans import quality

    seasons = spark.createDataFrame(
        [("A", "E0", "9394", 3, 1, 1, 0, 4, 5, 2, 3), ("B", "E0", "9394", 3, 1, 1, 1, 5, 1, 2, 3)],
        "team string, league_code string, season_code string, played long, wins long, draws long, losses long,"
        " total_points long, goals_for long, goals_against long, goal_difference long",
    )
    staged = spark.createDataFrame([("m1", None, "x", "y", "Z"), ("m1", "2020-01-01", "x", None, "H")],
                                   "match_id string, match_date string, home_team string, away_team string,"
                                   " result_ft string")
    rows = spark.createDataFrame([("m1", "home", "W", 2)], "match_id string, venue string, result string, points int")
    tables = seasons.withColumn("position", F.lit(None).cast("long")).withColumn("zone", F.lit("Top"))
    rep = {(r["model"], r["check_name"], r["column_name"]): r["failures"] for r in quality.quality_report(
        spark, {"stg_matches": staged, "int_match_results": rows, "mart_team_seasons": seasons,
                "mart_league_seasons": tables}).collect()}
    assert rep[("stg_matches", "unique", "match_id")] == 1
    assert rep[("stg_matches", "not_null", "match_date")] == 1
    assert rep[("stg_matches", "accepted_values", "result_ft")] == 1
    assert rep[("int_match_results", "accepted_values", "points")] == 1
    assert rep[("mart_team_seasons", "expression", "wins + draws + losses = played")] == 1
    assert rep[("mart_team_seasons", "expression", "total_points = 3 * wins + draws")] == 1
    assert rep[("mart_league_seasons", "not_null", "position")] == 2
    assert rep[("mart_league_seasons", "accepted_values", "zone")] == 1


def test_build_all_marts_is_repeatable(spark, sf01, tmp_path):
    wh = str(tmp_path / "wh")
    first = {r["model"]: (r["kind"], r["rows"]) for r in jobs.build_all_marts(spark, sf01, wh).collect()}
    second = {r["model"]: (r["kind"], r["rows"]) for r in jobs.build_all_marts(spark, sf01, wh).collect()}
    assert first == second
    assert first["stg_matches"] == ("view", jobs.stage_matches(spark, sf01).count())
    assert first["mart_league_seasons"][1] == jobs.league_tables(spark, sf01).count()
    assert spark.table("mart_head_to_head").count() == first["mart_head_to_head"][1]


def test_model_jobs_publish_their_tables(spark, odd, tmp_path):
    from fulltime import jobs
    from fulltime.sources.sinks import latest_publication

    warehouse = str(tmp_path / "warehouse")
    pairs = jobs.head_to_head(spark, odd, warehouse).count()
    for _ in range(2):  # built anew each time
        tables = jobs.league_tables(spark, odd, warehouse).count()
    assert {r["model"]: r["rows"] for r in latest_publication(spark, warehouse).collect()} == {
        "mart_head_to_head": pairs, "mart_league_seasons": tables}
    assert spark.table("mart_league_seasons").count() == tables
    assert jobs.stage_matches(spark, odd).count() == spark.table("stg_matches").count()
