"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from fulltime import jobs

TABLES = ("raw_matches_flat", "match_files", "league_codes", "load_notices")


# reports over these results are compared on what their jobs give
MARTS = {"mart_team_seasons": "team_seasons", "mart_league_seasons": "league_tables",
         "recovered_matches": "recovered_matches"}


def duck(root: str, sql: str, spark=None):
    con = duckdb.connect()
    for view, job in MARTS.items():
        if view in sql:
            con.register(view, getattr(jobs, job)(spark, root).toArrow())
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def assert_same(df, root: str, sql: str, columns=None):
    cols, expected = duck(root, sql, df.sparkSession)
    columns = columns or df.columns
    assert set(columns) <= set(cols), f"oracle lacks {set(columns) - set(cols)}"
    idx = [cols.index(c) for c in columns]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = rows_of(df, columns)
    assert len(got) == len(exp), f"row count {len(got)} != oracle {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
