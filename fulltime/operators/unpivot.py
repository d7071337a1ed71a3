"""Restating one row as several rows in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One output row per struct, all from one pass over ``df``.

    ``inline(array(s1, s2, ...))`` is a narrow Generate: unlike a union of
    projections it scans its input once and adds no shuffle.
    """
    return df.select(F.inline(F.array(*structs)))
