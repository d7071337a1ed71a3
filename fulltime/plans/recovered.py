"""Every real match of the landing table, however its file named, spelt or dated it.

Staging keys a match by its raw text, so a match whose file calls the teams ``Home`` and ``Away`` is
lost, and one whose date or team was written in two ways is kept twice. Here the values are brought to
one form first (overflow values stand in for missing columns, team names are folded, all date layouts
are read) and rows are grouped by what they say: league, date and teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import season_start_year
from fulltime.plans.match_reports import fold_name
from fulltime.sources.csv_ingest import NUMBER
from fulltime.sources.schemas import PARSED_OVERFLOW

MATCH_KEY = ["league_code", "match_date", "home_team", "away_team"]

# landing column <- overflow key that some files use for it
STAND_INS = {"hometeam": "home", "awayteam": "away", "fthg": "hg", "ftag": "ag",
             "avgh": "bbavh", "avgd": "bbavd", "avga": "bbava"}
OVERFLOW_KEYS = [*STAND_INS.values(), "season"]


def read_any_date(text: Column) -> Column:
    """Day/month/year, padded or not, with two or four year digits, or yyyy-mm-dd; else NULL."""
    day_first = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
    day, month, year = (F.regexp_extract(text, day_first, i) for i in (1, 2, 3))
    full_year = F.when(F.length(year) == 4, year).when(year >= "70", F.concat(F.lit("19"), year)).otherwise(
        F.concat(F.lit("20"), year))
    iso = F.when(text.rlike(day_first), F.concat_ws("-", full_year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))).when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)
    return F.try_to_date(iso, "yyyy-MM-dd")


def with_parsed_overflow(raw: DataFrame) -> DataFrame:
    """Landing rows with ``_extra_columns`` parsed once, as the variant ``overflow`` (NULL if it is no JSON)."""
    return raw.withColumn(PARSED_OVERFLOW, F.try_parse_json("_extra_columns"))


def overflow_values(raw: DataFrame) -> Column:
    """The overflow values that can stand in for landing columns, as text; read by key where they are parsed."""
    if PARSED_OVERFLOW in raw.columns:
        return F.struct(*[F.try_variant_get(PARSED_OVERFLOW, f"$.{k}", "string").alias(k) for k in OVERFLOW_KEYS])
    return F.from_json("_extra_columns", ", ".join(f"{k} string" for k in OVERFLOW_KEYS))


def readable_rows(raw: DataFrame) -> DataFrame:
    """Landing rows in one form, each with the reason why it cannot count as a match (NULL if it can)."""
    rows = raw.select("*", overflow_values(raw).alias("_extra"))

    def number(column: str) -> Column:
        text = F.trim(F.col(f"_extra.{STAND_INS[column]}"))
        return F.coalesce(F.col(column).cast("double"), F.when(text.rlike(NUMBER), text.try_cast("double")))

    def goals(column: str) -> Column:
        n = number(column)
        return F.when(n == F.floor(n), n.try_cast("int"))

    def team(column: str) -> Column:
        name = fold_name(F.coalesce(F.col(column), F.col(f"_extra.{STAND_INS[column]}")))
        return F.when(name != "", name)

    formed = rows.select(
        "league_code", "season_code", "source_url", "loaded_at", F.col("_extra.season").alias("own_season"),
        read_any_date(F.col("date")).alias("match_date"),
        team("hometeam").alias("home_team"), team("awayteam").alias("away_team"),
        goals("fthg").alias("home_goals"), goals("ftag").alias("away_goals"),
        number("avgh").alias("odds_home_avg"), number("avgd").alias("odds_draw_avg"),
        number("avga").alias("odds_away_avg"),
    )
    reason = (
        F.when(F.col("home_team").isNull() | F.col("away_team").isNull(), "no_team")
        .when(F.col("home_goals").isNull() | F.col("away_goals").isNull(), "no_goals")
        .when(F.col("match_date").isNull(), "no_date")
    )
    return formed.withColumn("reason", reason)


def left_out_rows(raw: DataFrame) -> DataFrame:
    """The landing rows that no recovered match stands for, with the reason."""
    return readable_rows(raw).where(F.col("reason").isNotNull())


def recovered_matches(raw: DataFrame) -> DataFrame:
    """One row per real match, from its newest landing row.

    A single aggregation: the newest row is the largest struct of load time, season start and the
    values themselves, so repeated rows are combined before the shuffle and ties fall the same way
    in every run.
    """
    values = ["home_goals", "away_goals", "odds_home_avg", "odds_draw_avg", "odds_away_avg", "season_code", "own_season"]
    newest = F.max(F.struct("loaded_at", season_start_year("season_code").alias("start"), *values))
    best = readable_rows(raw).where(F.col("reason").isNull()).groupBy(*MATCH_KEY).agg(
        newest.alias("kept"), F.count(F.lit(1)).alias("landing_rows"))
    code, hg, ag = F.col("kept.season_code"), F.col("kept.home_goals"), F.col("kept.away_goals")
    season = F.when(code == "all", F.coalesce("kept.own_season", F.year("match_date").cast("string"))).otherwise(code)
    return best.select(
        "league_code", season.alias("season"), "match_date", "home_team", "away_team",
        hg.alias("home_goals"), ag.alias("away_goals"),
        F.when(hg > ag, "H").when(hg < ag, "A").otherwise("D").alias("result"),
        "kept.odds_home_avg", "kept.odds_draw_avg", "kept.odds_away_avg", "landing_rows",
    )


def drop_preview(drop: DataFrame, landing: DataFrame) -> DataFrame:
    """What loading ``drop`` (landing rows not loaded yet) would change, per league season.

    A match counts under the drop's season; one that the drop lacks, under its stored season. League
    seasons of which the drop has no match are not reported.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return recovered_matches(rows).select(
            *MATCH_KEY, F.struct("season", "home_goals", "away_goals").alias(name))

    both = side(drop, "new").join(side(landing, "old"), MATCH_KEY, "full")
    arrives, stored = F.col("new").isNotNull(), F.col("old").isNotNull()
    same = (F.col("new.home_goals") == F.col("old.home_goals")) & (F.col("new.away_goals") == F.col("old.away_goals"))
    return both.groupBy("league_code", F.coalesce("new.season", "old.season").alias("season")).agg(
        F.count_if(arrives).alias("drop_matches"),
        F.count_if(arrives & ~stored).alias("new_matches"),
        F.count_if(arrives & stored & ~same).alias("changed_scores"),
        F.count_if(arrives & stored & same).alias("unchanged"),
        F.count_if(~arrives).alias("missing_matches"),
    ).where(F.col("drop_matches") > 0)
