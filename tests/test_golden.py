"""A small league worked out by hand, and boundary cases, built from rows made up for the test."""

import datetime as dt

import pytest
from fulltime.sources.schemas import LANDING_SCHEMA

LOAD_1 = dt.datetime(2025, 1, 6, 1, 0, 0)
LOAD_2 = dt.datetime(2025, 2, 6, 1, 0, 0)


def landing(spark, rows):
    """Landing rows from dicts; unlisted columns are NULL."""
    names = [f.name for f in LANDING_SCHEMA.fields]
    base = {"league_code": "E0", "season_code": "9394", "source_url": "mmz4281/9394/E0.csv", "loaded_at": LOAD_1}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], LANDING_SCHEMA)


GOLDEN = [
    dict(loaded_at=LOAD_1, date="14/08/93", hometeam="Alder", awayteam="Birch", fthg=1, ftag=1, ftr="D", avgh=1.8, avga=4.0),
    dict(loaded_at=LOAD_2, date="14/08/93", hometeam="Alder", awayteam="Birch", fthg=2, ftag=1, ftr="H", avgh=1.8, avga=4.0),
    dict(date="21/08/1993", hometeam="Birch", awayteam="Alder", fthg=0, ftag=0, ftr="D", avgh=3.0, avga=2.2),
    dict(date="28/08/93", hometeam=" Cedar ", awayteam="Alder", fthg=3, ftag=0, ftr="H", avgh=2.5, avga=2.5),
    dict(date="1993-09-04", hometeam="Birch", awayteam="Cedar", fthg=1, ftag=2, ftr="A"),
    dict(date="11/09/93", hometeam="Cedar", awayteam="Birch"),
]


@pytest.mark.parametrize("text,expected", [
    ("29/02/00", dt.date(2000, 2, 29)), ("01/01/69", dt.date(2069, 1, 1)), ("01/01/70", dt.date(1970, 1, 1)),
    ("31/02/2020", None), ("1/08/2020", None), ("31/04/2019", None), ("2019-08-10", None), (" 1/08/20", None),
])
def test_dates(spark, text, expected):
    from pyspark.sql import functions as F

    from fulltime.functions.columns import parse_match_date

    got = spark.createDataFrame([(text,)], "d string").select(parse_match_date(F.col("d"))).first()[0]
    assert got == expected


def test_exact_rounding(spark):
    from fulltime.functions.columns import exact_round_ratio

    df = spark.createDataFrame([(41, 40), (1, 8), (-5, 2), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_round_ratio("n", "d", 2)).collect()]
    assert got == [1.03, 0.13, -2.5, None]
