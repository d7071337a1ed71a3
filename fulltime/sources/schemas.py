"""Declared schemas of the landing table, the league list and the file listing."""

from __future__ import annotations

from pyspark.sql import types as T

# The 48 source column names, as normalised from CSV headers, in landing order.
KNOWN_SOURCE_COLUMNS = (
    "div date time hometeam awayteam fthg ftag ftr hthg htag htr "
    "referee hs as_ hst ast hf af hc ac hy ay hr ar "
    "b365h b365d b365a bwh bwd bwa iwh iwd iwa psh psd psa whh whd wha vch vcd vca "
    "maxh maxd maxa avgh avgd avga"
).split()

INT_COLUMNS = set(
    "fthg ftag hthg htag hs as_ hst ast hf af hc ac hy ay hr ar".split()
)
STRING_SOURCE_COLUMNS = set("div date time hometeam awayteam ftr htr referee".split())

# The six bookmakers of the landing table, each with home/draw/away prices.
BOOKMAKERS = ("b365", "bw", "iw", "ps", "wh", "vc")


def _source_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in STRING_SOURCE_COLUMNS:
        return T.StringType()
    return T.DoubleType()


LANDING_SCHEMA = T.StructType(
    [
        T.StructField("league_code", T.StringType()),
        T.StructField("season_code", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + [T.StructField(n, _source_type(n)) for n in KNOWN_SOURCE_COLUMNS]
    + [
        T.StructField("bts_over_2_5", T.DoubleType()),
        T.StructField("bts_under_2_5", T.DoubleType()),
        T.StructField("_extra_columns", T.StringType()),
    ]
)

LEAGUE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("league_code", T.StringType()),
        T.StructField("league_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.IntegerType()),
    ]
)

MATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# the landing table's overflow text as a variant, where a table stores it
PARSED_OVERFLOW = "overflow"
