"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 main league codes (one CSV file per league and season); every other
# code in the league list is an "extra" league with one all-seasons file.
MAIN_LEAGUES = (
    "E0 E1 E2 E3 EC SC0 SC1 SC2 SC3 D1 D2 I1 I2 SP1 SP2 F1 F2 N1 B1 P1 T1 G1"
).split()

# Text that the surrogate-key macro writes for a NULL part.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by '-'.

    A NULL part is written as a fixed marker so that NULLs still change the
    key (``concat_ws`` alone would skip them).
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def season_start_year(code: str | Column) -> Column:
    """Start year of a season code 'yyzz': 19yy when yy >= 70, else 20yy.

    Codes that are not four digits (such as 'all') give NULL.
    """
    c = col_(code)
    yy = F.substring(c, 1, 2).cast("int")
    return F.when(
        c.rlike("^[0-9]{4}$"),
        F.when(yy >= 70, yy + 1900).otherwise(yy + 2000),
    )


def season_code_for_year(year: str | Column) -> Column:
    """Season code for a start year: 1993 -> '9394', 1999 -> '9900'."""
    y = col_(year)
    return F.format_string("%02d%02d", F.pmod(y, F.lit(100)), F.pmod(y + 1, F.lit(100)))


def parse_match_date(text: str | Column) -> Column:
    """Parse the source date text.

    Ten characters are read as dd/mm/yyyy, eight as dd/mm/yy with 70-99 in the
    1900s and 00-69 in the 2000s. Any other length, another layout or an
    impossible calendar date gives NULL. The text is not trimmed.
    """
    t = col_(text)
    four = F.when(t.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), t)
    yy = F.substring(t, 7, 2).cast("int")
    century = F.when(yy >= 70, F.lit("19")).otherwise(F.lit("20"))
    two = F.when(
        t.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
        F.concat(F.substring(t, 1, 6), century, F.substring(t, 7, 2)),
    )
    return (
        F.when(F.length(t) == 10, F.try_to_date(four, "dd/MM/yyyy"))
        .when(F.length(t) == 8, F.try_to_date(two, "dd/MM/yyyy"))
    )


def exact_round_ratio(num: str | Column, den: str | Column, scale: int) -> Column:
    """``round(num / den, scale)`` computed exactly on integers, half away from zero.

    Binary doubles make ``round(41/40, 2)`` engine-dependent; with integer
    arithmetic the result is the correctly rounded decimal. NULL when the
    denominator is 0 or NULL.
    """
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    p = 10 ** scale
    x = F.abs(n) * (2 * p) + d
    y = d * 2
    # integer division: x - (x mod y) is an exact multiple of y
    mag = ((x - F.pmod(x, y)) / y).cast("long")
    q = F.when(d != 0, F.when(n < 0, -mag).otherwise(mag))
    return (q.cast("double") / F.lit(float(p))).cast("double")


def exact_round_mean(values: str | Column, scale: int) -> Column:
    """Rounded mean of an integer column over its non-NULL values (aggregate)."""
    v = col_(values)
    return exact_round_ratio(F.sum(v), F.count(v), scale)


def league_group(code: str | Column, main_leagues=MAIN_LEAGUES) -> Column:
    """'main' for the main league codes, 'extra' for every other code."""
    return F.when(col_(code).isin(list(main_leagues)), F.lit("main")).otherwise(F.lit("extra"))
