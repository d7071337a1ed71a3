"""Merging into the stored staged matches equals a full rebuild."""

import pytest

from fulltime.plans import staging
from fulltime.sources.tables import read_landing


def _rows(df):
    return sorted(map(tuple, df.select(staging.STAGED_COLUMNS).collect()), key=str)


def test_upsert_job_matches_staging_sql(spark, sf01):
    from fulltime import jobs
    from tests.oracle import assert_same

    assert_same(jobs.upsert_staged_matches(spark, sf01), sf01, staging.STAGED_MATCHES_SQL)


def _files(folder):
    return {p for p in folder.rglob("*.parquet") if p.is_file()}
