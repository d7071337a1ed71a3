"""Team ratings: connected sets of teams, Elo through history, Massey and Poisson fits.

* Components come from iterated label propagation over the match graph.
* Elo is sequential by definition. Teams in different connected sets never
  meet, so matches are partitioned by component and each partition is
  streamed in date order through ``mapInPandas``; only the ratings of the
  partition's teams are held, never its matches.
* Massey and Poisson fits are least-squares / likelihood problems per league
  season. Matches are first reduced in Spark to one row per (home, away)
  pairing with counts and goal sums, which are sufficient statistics for
  both models, so each solver sees at most teams^2 rows however many
  matches were played.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import season_start_year
from fulltime.operators.graph import component_sizes, connected_components

LS = ["league_code", "season_code"]

# The per-group Python functions below run on executors; ship their code with
# the job so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def team_graph_components(staged: DataFrame) -> DataFrame:
    """Each team name with the smallest name of its connected set and the set's size."""
    edges = staged.select(F.col("home_team").alias("src"), F.col("away_team").alias("dst"))
    labels = connected_components(edges)
    # a team that only ever played itself still forms its own set
    single = staged.select(F.explode(F.array("home_team", "away_team")).alias("vertex")).distinct()
    labels = single.join(labels, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )
    sizes = component_sizes(labels)
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("team"), "component", F.col("component_size").cast("long").alias("component_size")
    )


ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME = 60.0
ELO_SCALE = 400.0
ELO_SCHEMA = "team string, rating double, peak double, matches long, last_match date"


def _elo_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rating: dict[str, float] = {}
    peak: dict[str, float] = {}
    played: dict[str, int] = {}
    last: dict[str, object] = {}
    score = {"H": 1.0, "D": 0.5, "A": 0.0}
    for b in batches:
        for home, away, res, day in zip(b["home_team"], b["away_team"], b["result_ft"], b["match_date"]):
            rh = rating.get(home, ELO_START)
            ra = rating.get(away, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - ELO_HOME) / ELO_SCALE))
            delta = ELO_K * (score[res] - expected)
            rating[home] = rh + delta
            rating[away] = ra - delta
            for t in (home, away):
                peak[t] = max(peak.get(t, -np.inf), rating[t])
                played[t] = played.get(t, 0) + 1
                last[t] = day
    if rating:
        teams = list(rating)
        yield pd.DataFrame({
            "team": teams,
            "rating": [rating[t] for t in teams],
            "peak": [peak[t] for t in teams],
            "matches": [played[t] for t in teams],
            "last_match": [last[t] for t in teams],
        })


def elo_ratings(staged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Elo rating of every team after its last match, applied match by match in date order."""
    m = staged.where(F.col("match_date").isNotNull() & F.col("result_ft").isin("H", "D", "A")).select(
        "match_id", "match_date", "home_team", "away_team", "result_ft"
    )
    comps = team_graph_components(m).select(F.col("team").alias("home_team"), "component")
    keyed = m.join(comps, "home_team")
    n = partitions or int(m.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartition(n, "component").sortWithinPartitions("component", "match_date", "match_id")
    return ordered.mapInPandas(_elo_stream, ELO_SCHEMA)


CARRIED_OVER = 0.75  # share of a rating's distance from the start that survives into the next season
SEASON_ELO_SCHEMA = ("league_code string, season_code string, team string, start_rating double, end_rating double, "
                     "matches long, strength_rank long")


def _season_elo_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ratings season by season, from matches sorted by league and season; holds one league's ratings."""
    league = season = None
    last: dict[str, float] = {}  # last rating of every team of the league
    start: dict[str, float] = {}  # the season's teams
    played: dict[str, int] = {}
    score = {"H": 1.0, "D": 0.5, "A": 0.0}

    def finished() -> pd.DataFrame:
        teams = list(start)
        end = np.array([last[t] for t in teams])
        stronger = len(end) - np.searchsorted(np.sort(end), end + 1e-6, side="right")
        return pd.DataFrame({
            "league_code": league, "season_code": season, "team": teams, "start_rating": list(start.values()),
            "end_rating": end, "matches": [played[t] for t in teams], "strength_rank": stronger + 1,
        })

    for b in batches:
        for code, year, home, away, res in zip(b["league_code"], b["season_code"], b["home_team"], b["away_team"],
                                               b["result_ft"]):
            if (code, year) != (league, season):
                if start:
                    yield finished()
                if code != league:
                    last = {}
                league, season, start, played = code, year, {}, {}
            for t in {home, away}:
                if t not in start:
                    start[t] = last[t] = ELO_START + CARRIED_OVER * (last.get(t, ELO_START) - ELO_START)
                played[t] = played.get(t, 0) + 1
            expected = 1.0 / (1.0 + 10.0 ** ((last[away] - last[home] - ELO_HOME) / ELO_SCALE))
            delta = ELO_K * (score[res] - expected)
            last[home] += delta
            last[away] -= delta
    if start:
        yield finished()


def team_elo_by_league(staged: DataFrame) -> DataFrame:
    """Elo ratings of every league season, each league by itself, with carry-over between seasons.

    A league's matches depend on each other in order, so a league is one sorted stream through one
    task, which holds ratings only; leagues run side by side.
    """
    m = staged.where(F.col("match_date").isNotNull() & F.col("result_ft").isin("H", "D", "A")).select(
        "league_code", "season_code", "match_date", "match_id", "home_team", "away_team", "result_ft",
        season_start_year("season_code").alias("start_year"))
    ordered = m.repartition("league_code").sortWithinPartitions(
        "league_code", F.col("start_year").asc_nulls_first(), "season_code", "match_date", "match_id")
    return ordered.mapInPandas(_season_elo_stream, SEASON_ELO_SCHEMA)


def pair_totals(staged: DataFrame) -> DataFrame:
    """Per league season and (home, away) pairing: matches and goal sums."""
    m = staged.where(F.col("home_goals_ft").isNotNull() & F.col("away_goals_ft").isNotNull())
    return m.groupBy(*LS, "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("home_goals_ft").cast("double").alias("hg"),
        F.sum("away_goals_ft").cast("double").alias("ag"),
    )


def _connected(teams: list[str], pairs: pd.DataFrame) -> bool:
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(pairs["home_team"], pairs["away_team"]):
        parent[find(a)] = find(b)
    return len({find(t) for t in teams}) == 1


MASSEY_SCHEMA = "league_code string, season_code string, team string, rating double, home_advantage double"


def _massey_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    idx = {t: i for i, t in enumerate(teams)}
    k = len(teams)
    league, season = pdf["league_code"].iloc[0], pdf["season_code"].iloc[0]
    if not _connected(teams, pdf):
        return pd.DataFrame({"league_code": league, "season_code": season, "team": teams,
                             "rating": [None] * k, "home_advantage": [None] * k})
    # normal equations of margin ~ r_home - r_away + h, weighted by the pairing counts
    a = np.zeros((k + 1, k + 1))
    g = np.zeros(k + 1)
    h = k
    for home, away, n, hg, ag in zip(pdf["home_team"], pdf["away_team"], pdf["n"], pdf["hg"], pdf["ag"]):
        i, j, s = idx[home], idx[away], hg - ag
        for p, sp in ((i, 1.0), (j, -1.0), (h, 1.0)):
            g[p] += sp * s
            for q, sq in ((i, 1.0), (j, -1.0), (h, 1.0)):
                a[p, q] += sp * sq * n
    # ratings sum to zero: solve the bordered (KKT) system
    kkt = np.zeros((k + 2, k + 2))
    kkt[: k + 1, : k + 1] = a
    kkt[:k, k + 1] = 1.0
    kkt[k + 1, :k] = 1.0
    rhs = np.concatenate([g, [0.0]])
    sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
    return pd.DataFrame({"league_code": league, "season_code": season, "team": teams,
                         "rating": sol[:k], "home_advantage": sol[h]})


def massey_ratings(staged: DataFrame) -> DataFrame:
    """Least-squares strengths per league season from goal margins, with a home term."""
    return pair_totals(staged).groupBy(*LS).applyInPandas(_massey_group, MASSEY_SCHEMA)


# Weight of the zero-mean prior on attack, defence and home advantage; keeps teams
# with few matches (or no goals at all) at finite, shrunken strengths.
POISSON_RIDGE = 0.5

POISSON_SCHEMA = (
    "league_code string, season_code string, team string, attack double, defence double, "
    "home_advantage double, base_rate double, matches long"
)


def _poisson_group(pdf: pd.DataFrame) -> pd.DataFrame:
    return _fit_poisson(pdf, ridge=POISSON_RIDGE, iterations=100)


def _fit_poisson(pdf: pd.DataFrame, ridge: float, iterations: int) -> pd.DataFrame:
    """Fit log mu = c + home + att_scorer - def_conceder by Newton steps on pair totals.

    An observation touches four of the parameters only, so gradient and curvature are summed by team and
    by pair of teams: the work grows with the pairs, not with pairs times teams.
    """
    n_pairs = len(pdf)
    names, codes = np.unique(np.concatenate([pdf["home_team"], pdf["away_team"]]).astype(object), return_inverse=True)
    teams, k = list(names), len(names)
    home, away = codes[:n_pairs], codes[n_pairs:]
    # observations: (scorer, conceder, is_home, matches, goals), first of the home sides, then of the away sides
    scorer, conceder = np.concatenate([home, away]), np.concatenate([away, home])
    is_home = np.repeat([1.0, 0.0], n_pairs)
    w = np.concatenate([pdf["n"], pdf["n"]]).astype(float)
    y = np.concatenate([pdf["hg"], pdf["ag"]]).astype(float)
    attack, defence = slice(2, 2 + k), slice(2 + k, 2 + 2 * k)

    def by_parameter(v: np.ndarray) -> np.ndarray:
        """Sums of the observations' values over c, home, att[k] and def[k]."""
        return np.concatenate([[v.sum(), v @ is_home], np.bincount(scorer, v, k), -np.bincount(conceder, v, k)])

    def log_rate(b: np.ndarray) -> np.ndarray:
        return np.clip(b[0] + b[1] * is_home + b[attack][scorer] - b[defence][conceder], -30, 30)

    def curvature(mu: np.ndarray) -> np.ndarray:
        h = np.zeros((2 + 2 * k, 2 + 2 * k))
        h[0] = h[:, 0] = by_parameter(mu)
        h[1] = h[:, 1] = by_parameter(mu * is_home)
        h[attack, attack] = np.diag(np.bincount(scorer, mu, k))
        h[defence, defence] = np.diag(np.bincount(conceder, mu, k))
        h[attack, defence] = -np.bincount(scorer * k + conceder, mu, k * k).reshape(k, k)
        h[defence, attack] = h[attack, defence].T
        return h

    beta = np.zeros(2 + 2 * k)
    total = max(y.sum(), 1e-9)
    beta[0] = np.log(total / max(w.sum(), 1e-9))
    penalty = np.full(len(beta), ridge)
    # the base rate is all but free; a little weight keeps it finite where nobody scored
    penalty[0] = 1e-6 * ridge

    def fit_of(b: np.ndarray) -> float:
        eta = log_rate(b)
        return float(y @ eta - (w * np.exp(eta)).sum() - b @ (penalty * b) / 2)

    for _ in range(iterations):
        mu = w * np.exp(log_rate(beta))
        grad = by_parameter(y - mu) - penalty * beta
        step = np.linalg.solve(curvature(mu) + np.diag(penalty), grad)
        while fit_of(beta + step) < fit_of(beta) - 1e-9 and np.max(np.abs(step)) > 1e-8:
            step = step / 2  # a full step can overshoot
        beta += step
        if np.max(np.abs(step)) < 1e-8:
            break
    else:
        raise RuntimeError(f"no stable strengths for {pdf['league_code'].iloc[0]} {pdf['season_code'].iloc[0]} "
                           f"after {iterations} steps")
    att, dfn = beta[attack], beta[defence]
    # identify the levels: attack and defence each sum to zero, absorbed by the base rate
    base = beta[0] + att.mean() - dfn.mean()
    att, dfn = att - att.mean(), dfn - dfn.mean()
    return pd.DataFrame({
        "league_code": pdf["league_code"].iloc[0], "season_code": pdf["season_code"].iloc[0],
        "team": teams, "attack": att, "defence": dfn, "home_advantage": beta[1],
        "base_rate": np.exp(base), "matches": np.bincount(codes, w, k).astype("int64"),
    })


def goals_poisson_model(staged: DataFrame) -> DataFrame:
    """Attack and defence strengths per team and league season (log-linear Poisson model).

    Expected goals of ``a`` at home to ``b``:
    base_rate * exp(home_advantage + attack[a] - defence[b]); away goals
    drop the home term.
    """
    return pair_totals(staged).groupBy(*LS).applyInPandas(_poisson_group, POISSON_SCHEMA)
