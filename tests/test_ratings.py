"""Ratings, approximate summaries and learned models against brute-force versions."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fulltime import jobs
from fulltime.plans import ratings


def _staged_rows(spark, root):
    return jobs.stage_matches(spark, root).collect()


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_components_match_union_find(spark, request, root):
    path = request.getfixturevalue(root)
    rows = _staged_rows(spark, path)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r["home_team"]), find(r["away_team"])
        if a != b:
            parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = defaultdict(list)
    for t in list(parent):
        groups[find(t)].append(t)
    expected = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for t in members:
            expected[t] = (smallest, len(members))
    got = {r["team"]: (r["component"], r["component_size"]) for r in jobs.team_graph_components(spark, path).collect()}
    assert got == expected


def test_elo_matches_sequential_replay(spark, sf01):
    rows = [r for r in _staged_rows(spark, sf01) if r["match_date"] is not None and r["result_ft"] in ("H", "D", "A")]
    rows.sort(key=lambda r: (r["match_date"], r["match_id"]))
    rating, peak, n, last = {}, {}, defaultdict(int), {}
    for r in rows:
        h, a = r["home_team"], r["away_team"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh - 60) / 400))
        d = 20 * ({"H": 1, "D": 0.5, "A": 0}[r["result_ft"]] - e)
        rating[h], rating[a] = rh + d, ra - d
        for t in (h, a):
            peak[t] = max(peak.get(t, -math.inf), rating[t])
            n[t] += 1
            last[t] = r["match_date"]
    got = {r["team"]: r for r in jobs.elo_ratings(spark, sf01).collect()}
    assert set(got) == set(rating)
    for t, r in got.items():
        assert r["rating"] == pytest.approx(rating[t], abs=1e-9)
        assert r["peak"] == pytest.approx(peak[t], abs=1e-9)
        assert (r["matches"], r["last_match"]) == (n[t], last[t])


def test_massey_minimises_squared_error(spark, sf01):
    rows = [r for r in _staged_rows(spark, sf01) if r["home_goals_ft"] is not None and r["away_goals_ft"] is not None]
    got = jobs.massey_ratings(spark, sf01).collect()
    by_ls = defaultdict(dict)
    home = {}
    for r in got:
        by_ls[(r["league_code"], r["season_code"])][r["team"]] = r["rating"]
        home[(r["league_code"], r["season_code"])] = r["home_advantage"]
    matches = defaultdict(list)
    for r in rows:
        matches[(r["league_code"], r["season_code"])].append(r)
    checked = 0
    for ls, ms in list(matches.items())[:40]:
        ratings = by_ls[ls]
        if any(v is None for v in ratings.values()):
            continue
        teams = sorted(ratings)
        ix = {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(ms) + 1, len(teams) + 1))
        y = np.zeros(len(ms) + 1)
        for k, m in enumerate(ms):
            x[k, ix[m["home_team"]]] += 1
            x[k, ix[m["away_team"]]] -= 1
            x[k, -1] = 1
            y[k] = m["home_goals_ft"] - m["away_goals_ft"]
        x[-1, :-1] = 1000.0  # a heavy row holding the ratings' sum at zero
        best = np.linalg.lstsq(x, y, rcond=None)[0]
        ours = np.array([ratings[t] for t in teams] + [home[ls]])
        def sse(b):
            return float(np.sum((x[:-1] @ b - y[:-1]) ** 2))

        assert sse(ours) <= sse(best) + 1e-6
        assert abs(sum(ratings.values())) < 1e-6
        checked += 1
    assert checked > 10


def test_poisson_model_is_finite_and_complete(spark, sf01):
    out = jobs.goals_poisson_model(spark, sf01).collect()
    teams = {(r["league_code"], r["season_code"], r["team"]) for r in out}
    staged = [r for r in _staged_rows(spark, sf01) if r["home_goals_ft"] is not None and r["away_goals_ft"] is not None]
    expected = {(r["league_code"], r["season_code"], t) for r in staged for t in (r["home_team"], r["away_team"])}
    assert teams == expected
    assert all(math.isfinite(r["attack"]) and math.isfinite(r["defence"]) and r["base_rate"] > 0 for r in out)


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_approximate_summaries_within_bounds(spark, request, root):
    path = request.getfixturevalue(root)
    rows = _staged_rows(spark, path)
    names = defaultdict(set)
    goals = defaultdict(list)
    scores = defaultdict(lambda: defaultdict(int))
    for r in rows:
        names[(r["league_code"], r["season_code"])] |= {r["home_team"], r["away_team"]}
        if r["home_goals_ft"] is not None and r["away_goals_ft"] is not None:
            goals[r["league_code"]].append(r["home_goals_ft"] + r["away_goals_ft"])
            scores[r["league_code"]][(r["home_goals_ft"], r["away_goals_ft"])] += 1
    est = {(r["league_code"], r["season_code"]): r["approx_teams"] for r in jobs.approx_distinct_teams(spark, path).collect()}
    assert set(est) == set(names)
    assert all(abs(est[k] - len(v)) <= 0.05 * len(v) for k, v in names.items())
    for r in jobs.approx_goal_quantiles(spark, path).collect():
        t = sorted(goals[r["league_code"]])
        n = len(t)
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(t) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n
    top = {(r["league_code"], r["home_goals"], r["away_goals"]): r["approx_matches"]
           for r in jobs.approx_top_scorelines(spark, path).collect()}
    for lg, counts in scores.items():
        n = sum(counts.values())
        for (h, a), c in counts.items():
            if c >= 0.05 * n:
                assert abs(top[(lg, h, a)] - c) <= 0.01 * n
            if c < 0.04 * n:
                assert (lg, h, a) not in top


def test_style_clusters_cover_complete_team_seasons(spark, sf01):
    out = jobs.team_style_clusters(spark, sf01).collect()
    keys = [(r["team"], r["league_code"], r["season_code"]) for r in out]
    assert len(keys) == len(set(keys)) > 0
    assert {r["cluster"] for r in out} <= set(range(4))


def test_poisson_fit_takes_memory_by_pairs_of_teams():
    import tracemalloc

    teams = [f"t{i:03}" for i in range(120)]
    pairs = pd.DataFrame([(a, b, 1, (i + j) % 4, i * j % 3) for i, a in enumerate(teams) for j, b in enumerate(teams) if a != b],
                         columns=["home_team", "away_team", "n", "hg", "ag"]).assign(league_code="E0", season_code="2425")
    tracemalloc.start()
    fit = ratings._poisson_group(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1000 * len(pairs)
    # with the strengths found, expected goals add up to the goals scored
    attack, defence = (dict(zip(fit["team"], fit[c])) for c in ("attack", "defence"))
    home = fit["base_rate"][0] * np.exp(fit["home_advantage"][0] + pairs["home_team"].map(attack) - pairs["away_team"].map(defence))
    assert abs(home.sum() / pairs["hg"].sum() - 1) < 1e-3
