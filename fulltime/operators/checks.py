"""Declarative data checks that return the rows breaking them.

A check is a small record (model, kind, column or expression, accepted
values). ``violations`` turns a list of checks into one DataFrame of
offending rows; ``report`` counts them per check, so every check runs as an
ordinary distributed filter or aggregation over its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["model", "check_name", "column_name", "row_key", "value"]


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str  # unique, not_null, accepted_values or expression
    column_name: str  # the column, or the expression text
    accepted: tuple = field(default=())


def _violation(check: Check, row_key: Column) -> Column:
    """A struct describing the row's breach of ``check``, or NULL when it passes."""
    c = check.column_name
    if check.check_name == "unique":
        bad, value = F.col(c).isNotNull() & (F.col(f"_count_{c}") > 1), F.col(c).cast("string")
    elif check.check_name == "not_null":
        bad, value = F.col(c).isNull(), F.lit(None).cast("string")
    elif check.check_name == "accepted_values":
        bad = F.col(c).isNotNull() & ~F.col(c).isin(list(check.accepted))
        value = F.col(c).cast("string")
    elif check.check_name == "expression":
        # a NULL outcome passes, as in SQL data tests
        bad, value = F.coalesce(~F.expr(c), F.lit(False)), F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown check {check.check_name}")
    return F.when(bad, F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(c).alias("column_name"),
        row_key.alias("row_key"),
        value.alias("value"),
    ))


def violations(tables: dict[str, DataFrame], checks: list[Check], row_keys: dict[str, Column]) -> DataFrame:
    """One row per offending row per check, from a single pass over each table.

    All checks of a table are evaluated in one projection that emits the
    row's breaches, so the table is read once however many checks it has.
    Uniqueness needs the count of each value, taken with a window over that
    column.
    """
    parts = []
    for model in dict.fromkeys(ch.model for ch in checks):
        mine = [ch for ch in checks if ch.model == model]
        df = tables[model]
        for ch in mine:
            if ch.check_name == "unique":
                c = ch.column_name
                df = df.withColumn(f"_count_{c}", F.count(F.lit(1)).over(Window.partitionBy(c)))
        found = F.filter(F.array(*[_violation(ch, row_keys[model]) for ch in mine]), lambda v: v.isNotNull())
        parts.append(df.select(F.inline(found)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report(spark: SparkSession, bad: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures and status per check.

    unique and accepted_values count distinct offending values; not_null and
    expression count offending rows. Checks with no offending row report 0.
    """
    counted = bad.groupBy("model", "check_name", "column_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("value").alias("_values")
    )
    listed = spark.createDataFrame(
        [(c.model, c.check_name, c.column_name) for c in checks],
        "model string, check_name string, column_name string",
    )
    j = listed.join(counted, ["model", "check_name", "column_name"], "left")
    failures = F.coalesce(
        F.when(F.col("check_name").isin("unique", "accepted_values"), F.col("_values")).otherwise(F.col("_rows")),
        F.lit(0),
    ).cast("long")
    return j.select(
        "model", "check_name", "column_name", failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
    )
