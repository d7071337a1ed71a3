"""A plain-Python statement of the ingestion rules, used to check the Spark parser."""

from __future__ import annotations

import csv
import io
import json
import re

MAIN = re.compile(r"^(.*?)(mmz4281/([^/]+)/([^/]+)\.csv)$")
EXTRA = re.compile(r"^(.*?)(new/([^/]+)\.csv)$")


def _norm(name: str, i: int) -> str:
    n = name.strip().lower().replace(" ", "_")
    if n == "as":
        n = "as_"
    return n or f"unnamed:_{i}"


def _num(v, kind):
    if v is None:
        return None
    try:
        x = float(v.strip())
    except ValueError:
        return None
    if kind == "int":
        if x != x or x in (float("inf"), float("-inf")):
            return None
        return int(x)
    return x
