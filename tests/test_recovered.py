"""Recovered matches, drop previews, forecasts, the season outlook and per-league Elo on small invented cases."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fulltime import jobs
from fulltime.plans import forecasts, ratings, recovered
from fulltime.sources.schemas import LANDING_SCHEMA

LOADED = dt.datetime(2025, 1, 6)


def landing(spark, *rows):
    """Landing rows from dicts; unnamed columns are NULL."""
    base = {"league_code": "E0", "season_code": "2425", "source_url": "u", "loaded_at": LOADED}
    return spark.createDataFrame([tuple((base | r).get(f) for f in LANDING_SCHEMA.names) for r in rows], LANDING_SCHEMA)


def match(date, home, away, hg, ag, **more):
    return {"date": date, "hometeam": home, "awayteam": away, "fthg": hg, "ftag": ag} | more


def test_ways_of_writing_one_match_are_one(spark):
    later = LOADED + dt.timedelta(days=1)
    raw = landing(
        spark,
        match("01/02/2025", "Alba", "Borea", 1, 0),
        match("1/2/25", " ALBA ", "Borea ", 1, 0, season_code="2526"),
        match("2025-02-01", None, None, None, None, loaded_at=later, avgh=2.5,
              _extra_columns='{"home": "alba", "away": "borea", "hg": 2.0, "ag": "2", "bbavh": 9.0, "bbavd": "3.1"}'),
    )
    rows = recovered.recovered_matches(raw).collect()
    assert [tuple(r) for r in rows] == [
        ("E0", "2425", dt.date(2025, 2, 1), "alba", "borea", 2, 2, "D", 2.5, 3.1, None, 3)]


def test_rows_left_out_have_a_reason(spark):
    raw = landing(
        spark,
        match("31/04/2019", "Alba", "Borea", 1, 0),
        match("01/04/2019", "  ", "Borea", 1, 0),
        match("01/04/2019", "Alba", "Borea", 1, None, _extra_columns='{"ag": "1.5"}'),
        match("01/04/2019", "Alba", "Borea", 1, None, _extra_columns="not json"),
        match("05/06/71", "Alba", "Borea", 1, 1, season_code="all"),
        match("06/06/1999", "Alba", "Borea", 1, 1, season_code="all", _extra_columns='{"season": "1998"}'),
    )
    reasons = sorted(r["reason"] for r in recovered.left_out_rows(raw).collect())
    assert reasons == ["no_date", "no_goals", "no_goals", "no_team"]
    assert {(r["season"], r["match_date"].year) for r in recovered.recovered_matches(raw).collect()} == {
        ("1971", 1971), ("1998", 1999)}


def test_drop_preview_counts(spark):
    stored = [match("01/02/2025", "A", "B", 1, 0), match("02/02/2025", "B", "A", 1, 1), match("03/02/2025", "C", "A", 0, 0)]
    drop = [stored[0] | {"season_code": "2526"}, stored[1] | {"ftag": 3}, match("04/02/2025", "B", "C", 2, 2)]
    got = {tuple(r) for r in recovered.drop_preview(landing(spark, *drop), landing(spark, *stored)).collect()}
    assert got == {("E0", "2425", 2, 1, 1, 0, 1), ("E0", "2526", 1, 0, 0, 1, 0)}
    same = recovered.drop_preview(landing(spark, *stored), landing(spark, *stored)).collect()
    assert [tuple(r) for r in same] == [("E0", "2425", 3, 0, 0, 3, 0)]


@pytest.fixture(scope="module")
def known_matches(spark, sf01):
    return recovered.recovered_matches(jobs.read_landing(spark, sf01)).cache()


def _forecasts(matches):
    return {tuple(r)[:4]: tuple(r)[4:] for r in forecasts.match_forecasts(matches).collect()}


def test_forecasts_beat_constant_shares_and_ignore_later_results(spark, known_matches):
    got = _forecasts(known_matches)
    rows = known_matches.collect()
    start, changed_from = dt.date(2023, 7, 1), dt.date(2024, 9, 1)
    before = [r["result"] for r in rows if r["match_date"] < start]
    tested = [r for r in rows if r["match_date"] >= start]
    assert len(got) == len(tested)
    assert all(abs(sum(p) - 1) < 1e-9 and min(p) >= 0 for p in got.values())
    constant = sum(-math.log(before.count(r["result"]) / len(before)) for r in tested) / len(tested)
    loss = sum(-math.log(got[tuple(r[k] for k in recovered.MATCH_KEY)]["HDA".index(r["result"])]) for r in tested)
    assert loss / len(tested) < constant

    late = F.col("match_date") >= F.lit(changed_from)
    other = known_matches.withColumn("home_goals", F.when(late, 9).otherwise(F.col("home_goals"))).withColumn(
        "result", F.when(late, "H").otherwise(F.col("result")))
    for key, p in _forecasts(other).items():
        if key[1] <= changed_from:
            assert p == pytest.approx(got[key], abs=1e-6)


def test_forecasts_without_history(spark):
    only = recovered.recovered_matches(landing(spark, match("01/02/2025", "A", "B", 1, 0)))
    [p] = _forecasts(only).values()
    assert p == pytest.approx((1 / 3,) * 3, abs=1e-4)
    assert _forecasts(only.limit(0)) == {}


def test_outlook_of_one_open_fixture(spark):
    """B hosts A once more; C and D have not met A or B, so no fixture between the two pairs is open."""
    raw = landing(spark, match("01/09/2025", "A", "B", 2, 1, season_code="2526"),
                  match("01/09/2025", "C", "D", 0, 0, season_code="2526"),
                  match("08/09/2025", "D", "C", 0, 0, season_code="2526"))
    out = {r["team"]: r for r in forecasts.season_outlook(recovered.recovered_matches(raw), "2526").collect()}
    assert {t: (r["played"], r["points"], r["remaining"]) for t, r in out.items()} == {
        "a": (1, 3, 1), "b": (1, 0, 1), "c": (2, 2, 0), "d": (2, 2, 0)}
    # mean home goals 2/3, away 1/3: level 1/2; A scores 2 and concedes 1 per match, B the reverse
    mu_b, mu_a = 2 / 3 * 2 * 2, 1 / 3 * 4 * 4

    def poisson(k, mu):
        return math.exp(-mu) * mu ** k / math.factorial(k)

    grid = [(poisson(i, mu_b) * poisson(j, mu_a), i, j) for i in range(40) for j in range(40)]
    b_wins, a_wins = sum(p for p, i, j in grid if i > j), sum(p for p, i, j in grid if i < j)
    assert out["a"]["expected_points"] == pytest.approx(3 + 3 * a_wins + (1 - a_wins - b_wins), abs=0.05)
    # B is level on points after a win and leads by goal difference if it wins by two or more
    b_first = sum(p for p, i, j in grid if i - j >= 2)
    assert out["b"]["p_champion"] == pytest.approx(b_first, abs=0.02)
    assert sum(r["p_champion"] for r in out.values()) == pytest.approx(1)
    assert sum(r["p_relegated"] for r in out.values()) == pytest.approx(3)


def test_league_elo_matches_replay(spark, sf01):
    staged = jobs.stage_matches(spark, sf01)
    rows = [r for r in staged.collect() if r["match_date"] and r["result_ft"] in ("H", "D", "A")]

    def year(code):
        return -1 if code == "all" else int(code[:2]) + (1900 if code[:2] >= "70" else 2000)

    rows.sort(key=lambda r: (year(r["season_code"]), r["match_date"], r["match_id"]))
    last, start, end, played = {}, {}, {}, defaultdict(int)
    for r in rows:
        season = (r["league_code"], r["season_code"])
        sides = [(*season, r["home_team"]), (*season, r["away_team"])]
        for s in sides:
            if s not in start:
                start[s] = end[s] = 1500 + 0.75 * (last.get((s[0], s[2]), 1500) - 1500)
            played[s] += 1
        h, a = sides
        d = 20 * ({"H": 1, "D": 0.5, "A": 0}[r["result_ft"]] - 1 / (1 + 10 ** ((end[a] - end[h] - 60) / 400)))
        end[h] += d
        end[a] -= d
        for s in sides:
            last[s[0], s[2]] = end[s]
    got = {(r["league_code"], r["season_code"], r["team"]): r for r in ratings.team_elo_by_league(staged).collect()}
    assert set(got) == set(end)
    by_season = defaultdict(list)
    for k, v in end.items():
        by_season[k[:2]].append(v)
    for k, r in got.items():
        assert (r["start_rating"], r["end_rating"]) == pytest.approx((start[k], end[k]), abs=1e-6)
        assert r["matches"] == played[k]
        assert r["strength_rank"] == 1 + sum(v > end[k] + 1e-6 for v in by_season[k[:2]])
