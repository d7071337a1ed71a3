"""Readers for the league seed and for a folder of CSV files in storage."""

import os

import duckdb
from fulltime.sources.tables import read_league_codes, read_league_csv


def test_league_csv_seed(spark, sf01, tmp_path):
    rows = duckdb.connect().execute(f"SELECT * FROM '{sf01}/league_codes.parquet'").fetchall()
    seed = tmp_path / "league_codes.csv"
    with open(seed, "w") as fh:
        fh.write("league_code,league_name,country,tier\n")
        for r in rows:
            fh.write(",".join(str(x) for x in r) + "\n")
    got = sorted(map(tuple, read_league_csv(spark, str(seed)).collect()))
    assert got == sorted(map(tuple, read_league_codes(spark, sf01).collect()))


def test_reports_scan_only_the_columns_they_need(spark, sf001):
    from fulltime import jobs

    plan = jobs.home_advantage(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0].split(",")
    assert len(read) <= 14 and not any("_extra_columns" in c for c in read)
