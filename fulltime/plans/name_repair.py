"""Team names whose letters a wrong text encoding has destroyed, matched with their intact forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.plans.match_reports import _WS, fold_name

LOST = "\ufffd"  # stands for a character that could not be read
NOT_ASCII = r"[^\x00-\x7F]"


def team_names(raw: DataFrame, league_codes: DataFrame) -> DataFrame:
    """(country, name, appearances) of every folded team name; the overflow stands in for missing columns.

    A league without a known country is a country of its own.
    """
    extra = F.from_json("_extra_columns", "home string, away string")
    named = raw.select("league_code", extra.alias("e"), "hometeam", "awayteam").select("league_code", F.explode(F.array(
        F.coalesce("hometeam", "e.home"), F.coalesce("awayteam", "e.away"))).alias("name"))
    counted = named.where("name is not null").groupBy("league_code", fold_name(F.col("name")).alias("name")).agg(
        F.count(F.lit(1)).alias("appearances"))
    countries = league_codes.select("league_code", "country")
    return counted.join(countries, "league_code", "left").groupBy(
        F.coalesce("country", "league_code").alias("country"), "name").agg(F.sum("appearances").alias("appearances"))


def fits(damaged: Column, intact: Column) -> Column:
    """Whether two names of one outline agree wherever the damaged one can be read."""
    def same(i: Column) -> Column:
        return (F.substring(damaged, i, 1) == LOST) | (F.substring(damaged, i, 1) == F.substring(intact, i, 1))

    return F.forall(F.sequence(F.lit(1), F.char_length(damaged)), same)


def repair_team_names(raw: DataFrame, league_codes: DataFrame) -> DataFrame:
    """(country, damaged_name, repaired_name, candidates, appearances) of every name with lost characters.

    Only characters outside ASCII get lost. Names with all of those blotted out are outlines; a damaged name
    is compared with the intact names of its country that have its outline, never with all names.
    ``repaired_name`` is given where exactly one fits.
    """
    names = team_names(raw, league_codes).withColumn("outline", F.regexp_replace("name", NOT_ASCII, LOST))
    is_damaged = F.contains("name", F.lit(LOST))
    damaged = names.where(is_damaged).withColumnRenamed("name", "damaged_name")
    intact = names.where(~is_damaged).select("country", "outline", F.col("name").alias("intact"))
    pairs = damaged.join(intact, ["country", "outline"], "left")
    found = F.when(fits(F.col("damaged_name"), F.col("intact")), F.col("intact"))
    return pairs.groupBy("country", "damaged_name").agg(
        F.min(found).alias("first"), F.count(found).alias("candidates"), F.max("appearances").alias("appearances")
    ).select("country", "damaged_name", F.when(F.col("candidates") == 1, F.col("first")).alias("repaired_name"),
             "candidates", "appearances")


# DuckDB statement of the repairs over the landing table and the league list.
REPAIR_TEAM_NAMES_SQL = f"""
WITH e AS (SELECT league_code, hometeam, awayteam, CASE WHEN json_valid(_extra_columns) THEN _extra_columns END AS x
           FROM raw_matches_flat),
n AS (SELECT league_code, coalesce(hometeam, json_extract_string(x, '$.home')) AS raw_name FROM e
      UNION ALL SELECT league_code, coalesce(awayteam, json_extract_string(x, '$.away')) FROM e),
f AS (SELECT coalesce(l.country, n.league_code) AS country,
        lower(trim(regexp_replace(raw_name, '{_WS}', ' ', 'g'), ' ')) AS name
      FROM n LEFT JOIN league_codes l ON l.league_code = n.league_code WHERE raw_name IS NOT NULL),
c AS (SELECT country, name, count(*) AS appearances FROM f GROUP BY ALL),
j AS (SELECT d.country, d.name AS damaged_name, d.appearances, i.name AS intact
      FROM c d LEFT JOIN c i ON i.country = d.country AND NOT contains(i.name, chr(65533)) AND length(i.name) = length(d.name)
        AND list_bool_and(list_transform(range(1, length(d.name) + 1), lambda k: CASE WHEN d.name[k] = chr(65533)
              THEN unicode(i.name[k]) > 127 ELSE d.name[k] = i.name[k] END))
      WHERE contains(d.name, chr(65533)))
SELECT country, damaged_name, CASE WHEN count(intact) = 1 THEN min(intact) END AS repaired_name,
  count(intact) AS candidates, any_value(appearances) AS appearances
FROM j GROUP BY country, damaged_name"""
