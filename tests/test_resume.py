"""Restarted ingestion runs, over small CSV files made up for the test."""

import datetime as dt

from fulltime.sources import resume

RUN_AT = "2026-01-07 00:00:00"
HEADER = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\n"


def _listing(spark, n):
    rows = [(f"drop/mmz4281/9394/L{i}.csv", dt.datetime(2026, 1, 6), 0,
             bytearray((HEADER + "".join(f"L{i},14/08/93,T{k},U{k},{k},0\n" for k in range(i))).encode()))
            for i in range(n)]
    return spark.createDataFrame([*rows, ("drop/NOTES.txt", dt.datetime(2026, 1, 6), 0, bytearray(b"x"))],
                                 "path string, modification_time timestamp_ntz, length long, content binary")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_empty_listing_ends_at_once(spark, tmp_path):
    files = _listing(spark, 0)
    resume.ingest_run(spark, files, str(tmp_path / "landing"), str(tmp_path / "progress"), RUN_AT)
