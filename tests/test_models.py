"""The staging model and team rows against DuckDB statements."""

import pytest

from fulltime import jobs
from fulltime.plans import results, staging
from tests.oracle import assert_same

CASES = [
    ("stage_matches", staging.STAGED_MATCHES_SQL),
    ("team_match_rows", results.TEAM_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("root", ["sf001", "sf01", "odd"])
def test_model_matches_sql(spark, request, root, name, sql):
    path = request.getfixturevalue(root)
    assert_same(getattr(jobs, name)(spark, path), path, sql)
