"""CSV ingestion against a plain-Python statement of its rules."""

import datetime as dt
import json

import duckdb
import pytest
from fulltime.sources.schemas import MATCH_FILES_SCHEMA

RUN_AT = dt.datetime(2026, 2, 1, 12, 0, 0)

# Files made up for the test: awkward headers, quoting, encodings and broken lines.
ODD_FILES = {
    "drop-1/mmz4281/9394/E0.csv": (
        b"\xef\xbb\xbfDiv,Date, HomeTeam ,AwayTeam,FTHG,FTAG,FTR,AS,Match Day,B365>2.5\r\n"
        b'E0,14/08/93,"Alder, FC",Birch,2.0,1,H,5,1,1.9\r\n'
        b"E0,15/08/93,Caf\xe9 United,Birch,NA,#N/A,n/a,null,,\r\n"
        b"E0,16/08/93,Alder,Birch,1,1,D,3,2,1.5,extra\r\n"
        b",,,,,,,,,\r\n"
        b"E0,17/08/93,Short,Row\r\n"
        b'E0,18/08/93,"Quoted ""name""","Line\nBreak",0,0,D,,,\r\n'
        b"E0,18/08/93,Alder,Birch,1,1,D,3,2,1.5\r\n"
        b"E0,18/08/93,Alder,Birch,1,1,D,3,2,1.5\r\n"
    ),
    "drop-1/new/ARG.csv": (
        b"Country,League,Season,Date,Home,Away,HG,AG,Res,PH\n"
        b"Land Ar,ARG Premier,2012,01/02/2012,Aa,Bb,1,0,H,2.5\n"
    ),
    "drop-1/mmz4281/9495/E1.csv": b"",
    "drop-1/mmz4281/9596/E1.csv": b"Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\r\n",
    "drop-1/mmz4281/9697/E1.csv": b"\n\n",
    "drop-1/new/ARG.csv.part": b"Country,League,Season,Date,Home,Away\nLand Ar,ARG",
    "drop-1/NOTES.txt": b"not a csv\n",
}


@pytest.fixture(scope="module")
def odd_files(spark):
    rows = [(p, dt.datetime(2026, 1, 6), len(c), bytearray(c)) for p, c in ODD_FILES.items()]
    return spark.createDataFrame(rows, MATCH_FILES_SCHEMA)


def _canon(row):
    d = dict(row)
    if d.get("_extra_columns") is not None:
        d["_extra_columns"] = json.dumps(json.loads(d["_extra_columns"]), sort_keys=True)
    return tuple(sorted((k, repr(round(v, 9) if isinstance(v, float) else v)) for k, v in d.items()))


def _python_header(content: bytes):
    import csv
    import io
    import re

    text = content.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    first = re.split(r"\r?\n", text, maxsplit=1)[0]
    if not text or first.strip() == "":
        return None
    names = next(csv.reader(io.StringIO(text, newline="")))
    out = []
    for i, n in enumerate(names):
        n = n.strip().lower().replace(" ", "_")
        n = "as_" if n == "as" else (n or f"unnamed:_{i}")
        out.append(n if n not in out else f"{n}.{i}")
    return tuple(out)


def test_ingested_files_are_appended_and_counted(spark, odd, tmp_path):
    from fulltime import jobs
    from fulltime.plans.build import read_stored_landing

    warehouse = str(tmp_path / "warehouse")
    first = jobs.ingest_match_files(spark, odd, warehouse=warehouse)
    assert sorted(map(str, read_stored_landing(spark, warehouse).collect())) == sorted(map(str, first.collect()))
    jobs.ingest_match_files(spark, odd, warehouse=warehouse)  # a second run adds its rows, whatever is there
    assert read_stored_landing(spark, warehouse).count() == 2 * first.count()
    counts = spark.read.parquet(f"{warehouse}/load_counts").where("source_url is not null")
    per_file = {r.source_url: r.n for r in first.groupBy("source_url").agg({"*": "count"}).toDF("source_url", "n").collect()}
    assert counts.count() == 2 * len(per_file)
    assert {r.source_url: r.rows for r in counts.select("source_url", "rows").collect()} == per_file
