"""The staging model: clean, dated, deduplicated matches.

Landing rows are filtered to played matches (both team names and the home
goals present), keyed by a hash of the raw league, date text and team names,
and reduced to the newest load per key. Filtering happens before the
deduplication, so a newer row with no score never replaces an older scored
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulltime.functions.columns import parse_match_date, season_start_year, surrogate_key
from fulltime.operators.dedup import latest_per_key

STAGED_COLUMNS = [
    "match_id", "league_code", "season_code", "div", "match_date", "kick_off_time",
    "home_team", "away_team", "home_goals_ft", "away_goals_ft", "result_ft",
    "home_goals_ht", "away_goals_ht", "result_ht", "referee",
    "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target",
    "home_fouls", "away_fouls", "home_corners", "away_corners",
    "home_yellows", "away_yellows", "home_reds", "away_reds",
    "odds_home_b365", "odds_draw_b365", "odds_away_b365",
    "odds_home_pinnacle", "odds_draw_pinnacle", "odds_away_pinnacle",
    "odds_home_avg", "odds_draw_avg", "odds_away_avg",
    "odds_home_max", "odds_draw_max", "odds_away_max",
    "loaded_at",
]

# staged name <- landing name, for the renamed copies
RENAMES = [
    ("kick_off_time", "time"),
    ("home_goals_ft", "fthg"), ("away_goals_ft", "ftag"), ("result_ft", "ftr"),
    ("home_goals_ht", "hthg"), ("away_goals_ht", "htag"), ("result_ht", "htr"),
    ("home_shots", "hs"), ("away_shots", "as_"),
    ("home_shots_on_target", "hst"), ("away_shots_on_target", "ast"),
    ("home_fouls", "hf"), ("away_fouls", "af"),
    ("home_corners", "hc"), ("away_corners", "ac"),
    ("home_yellows", "hy"), ("away_yellows", "ay"),
    ("home_reds", "hr"), ("away_reds", "ar"),
    ("odds_home_b365", "b365h"), ("odds_draw_b365", "b365d"), ("odds_away_b365", "b365a"),
    ("odds_home_pinnacle", "psh"), ("odds_draw_pinnacle", "psd"), ("odds_away_pinnacle", "psa"),
    ("odds_home_avg", "avgh"), ("odds_draw_avg", "avgd"), ("odds_away_avg", "avga"),
    ("odds_home_max", "maxh"), ("odds_draw_max", "maxd"), ("odds_away_max", "maxa"),
]


def trim_spaces(c: str | Column) -> Column:
    """Trim ASCII spaces only; tabs and no-break spaces stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(" "))


def match_key(df: DataFrame) -> Column:
    """The staging key: raw league code, date text and untrimmed team names."""
    return surrogate_key("league_code", "date", "hometeam", "awayteam")


def played_filter() -> Column:
    return (
        F.col("hometeam").isNotNull() & F.col("awayteam").isNotNull() & F.col("fthg").isNotNull()
    )


# Staged columns in which rows of one match can differ, in staged order; the others follow from the match key.
TIE_COLUMNS = [c for c in STAGED_COLUMNS
               if c not in ("match_id", "league_code", "match_date", "home_team", "away_team", "loaded_at")]
RESULTS = "result_ht"  # the last of the columns that say when a match was played and how it ended
STAGED = TIE_COLUMNS[-1]  # the last of all: for whatever reads staged columns only


def newest_load_order(last: str | None = None) -> list[Column]:
    """Winner order among rows of one match: newest load, then later season, then the greatest values.

    'all' (no start year) ranks lowest. The values decide between repeated lines of one load. They are
    compared column by column in staged order, NULL lowest, so the same row wins in every run. A report
    that reads no staged column after ``last`` names it: the scan then reads no others for the sake of
    ties, and the report still sees the values that the full order picks.
    """
    landed = dict(RENAMES)
    staged = TIE_COLUMNS if last is None else TIE_COLUMNS[:TIE_COLUMNS.index(last) + 1]
    values = [trim_spaces(c) if c == "referee" else F.col(landed.get(c, c)) for c in staged]
    if last is None:  # a report on whole landing rows sees the others too
        values += [F.col(c) for c in _unstaged_columns()]
    return [F.col("loaded_at").desc_nulls_first(), season_start_year("season_code").desc_nulls_last(),
            *(v.desc_nulls_last() for v in values)]


def _unstaged_columns() -> list[str]:
    """Landing columns without a staged copy that can differ between rows of one match."""
    from fulltime.sources.schemas import KNOWN_SOURCE_COLUMNS

    copied = {old for _, old in RENAMES} | {"div", "date", "hometeam", "awayteam"}
    return [c for c in KNOWN_SOURCE_COLUMNS if c not in copied] + ["source_url", "_extra_columns"]


def newest_load_sql() -> str:
    """DuckDB text of ``newest_load_order``."""
    from fulltime.functions.sqltext import season_start_sql

    landed, text = dict(RENAMES), {"season_code", "div", "time", "ftr", "htr", "referee", "source_url", "_extra_columns"}
    columns = [landed.get(c, c) for c in TIE_COLUMNS] + _unstaged_columns()
    named = [("trim(referee, ' ')" if c == "referee" and i < len(TIE_COLUMNS) else c) + (' COLLATE "C"' if c in text else "")
             for i, c in enumerate(columns)]
    return ", ".join(["loaded_at DESC", f"{season_start_sql('season_code')} DESC NULLS LAST",
                      *(f"{c} DESC NULLS LAST" for c in named)])


def keyed_played_rows(raw: DataFrame) -> DataFrame:
    """Landing rows that pass the played filter, with their ``match_id``."""
    return raw.where(played_filter()).withColumn("match_id", match_key(raw))


def kept_landing_rows(raw: DataFrame, last: str | None = None) -> DataFrame:
    """For each staged match, the whole landing row it was kept from."""
    return latest_per_key(keyed_played_rows(raw), ["match_id"], newest_load_order(last))


def clean_columns(rows: DataFrame) -> DataFrame:
    """Project kept landing rows to the staged layout."""
    renamed = {new: F.col(old) for new, old in RENAMES}
    exprs = {
        "match_id": F.col("match_id"),
        "league_code": F.col("league_code"),
        "season_code": F.col("season_code"),
        "div": F.col("div"),
        "match_date": parse_match_date("date"),
        "home_team": trim_spaces("hometeam"),
        "away_team": trim_spaces("awayteam"),
        "referee": trim_spaces("referee"),
        "loaded_at": F.col("loaded_at"),
        **renamed,
    }
    return rows.select([exprs[c].alias(c) for c in STAGED_COLUMNS])


def stage_matches(raw: DataFrame, last: str | None = None) -> DataFrame:
    """Clean, date and deduplicate landing rows: one row per ``match_id``.

    A report that reads no column after ``last`` names it, see ``newest_load_order``. Landing columns that
    have no staged copy are never read.
    """
    return clean_columns(kept_landing_rows(raw, last or STAGED))


def staged_sql(keys: str = "match_id") -> str:
    """DuckDB text of the best landing row of each of ``keys``, in the staged layout."""
    null = "'_dbt_utils_surrogate_key_null_'"
    key = "md5(concat_ws('-', " + ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), {null})" for c in ["league_code", "date", "hometeam", "awayteam"]
    ) + "))"
    yy = "CAST(substr(date, 7, 2) AS INTEGER)"
    date_expr = (
        "CASE WHEN length(date) = 10 AND regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
        "THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) "
        "WHEN length(date) = 8 AND regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') "
        f"THEN CAST(try_strptime(substr(date, 1, 6) || (CASE WHEN {yy} >= 70 THEN '19' ELSE '20' END) "
        "|| substr(date, 7, 2), '%d/%m/%Y') AS DATE) END"
    )
    return f"""
SELECT match_id, league_code, season_code, div, {date_expr} AS match_date,
       time AS kick_off_time, trim(hometeam, ' ') AS home_team, trim(awayteam, ' ') AS away_team,
       fthg AS home_goals_ft, ftag AS away_goals_ft, ftr AS result_ft,
       hthg AS home_goals_ht, htag AS away_goals_ht, htr AS result_ht,
       trim(referee, ' ') AS referee,
       hs AS home_shots, as_ AS away_shots, hst AS home_shots_on_target, ast AS away_shots_on_target,
       hf AS home_fouls, af AS away_fouls, hc AS home_corners, ac AS away_corners,
       hy AS home_yellows, ay AS away_yellows, hr AS home_reds, ar AS away_reds,
       b365h AS odds_home_b365, b365d AS odds_draw_b365, b365a AS odds_away_b365,
       psh AS odds_home_pinnacle, psd AS odds_draw_pinnacle, psa AS odds_away_pinnacle,
       avgh AS odds_home_avg, avgd AS odds_draw_avg, avga AS odds_away_avg,
       maxh AS odds_home_max, maxd AS odds_draw_max, maxa AS odds_away_max,
       loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {newest_load_sql()}) AS rn
  FROM (SELECT *, {key} AS match_id FROM raw_matches_flat
        WHERE hometeam IS NOT NULL AND awayteam IS NOT NULL AND fthg IS NOT NULL) AS keyed
) AS ranked
WHERE rn = 1
"""


# DuckDB statement of the staging model over the landing table.
STAGED_MATCHES_SQL = staged_sql()
