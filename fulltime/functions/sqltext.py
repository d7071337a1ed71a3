"""Small text builders for the DuckDB SQL that states what some jobs return.

The SQL constants next to the jobs are independent specifications of their
results, used by the tests to check the Spark plans on real tables.
"""

from __future__ import annotations


def exact_round_sql(num: str, den: str, scale: int) -> str:
    """DuckDB text for round(num/den, scale), exact and half away from zero."""
    p = 10 ** scale
    n = f"CAST(({num}) AS BIGINT)"
    d = f"CAST(({den}) AS BIGINT)"
    mag = f"((abs({n}) * {2 * p} + {d}) // nullif({d} * 2, 0))"
    signed = f"(CASE WHEN {n} < 0 THEN -{mag} ELSE {mag} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DOUBLE) / {p} END)"


def exact_round_mean_sql(values: str, scale: int) -> str:
    return exact_round_sql(f"sum({values})", f"count({values})", scale)


def season_start_sql(code: str) -> str:
    yy = f"CAST(substr({code}, 1, 2) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({code}, '[0-9]{{4}}') THEN "
        f"(CASE WHEN {yy} >= 70 THEN 1900 ELSE 2000 END) + {yy} END)"
    )


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS (\n{q}\n)" for n, q in ctes) + "\n" + body
