"""Reports against DuckDB statements of their results."""

import pytest
from pyspark.sql import functions as F

from fulltime import jobs


READ_TIED_COLUMNS = [
    "data_completeness", "bookmaker_margins", "backtest_flat_stakes", "discipline_table", "team_seasons", "league_tables",
    "referee_stats", "referee_league_breakdown", "referee_home_bias", "implied_probabilities", "market_accuracy",
    "long_shot_results", "favourite_calibration", "home_advantage", "team_history",
]


@pytest.fixture(scope="module")
def reordered(spark, odd, tmp_path_factory):
    """The odd tables with their landing rows in two opposite orders."""
    roots = []
    for order in ("asc", "desc"):
        root = tmp_path_factory.mktemp(order)
        rows = jobs.read_landing(spark, odd)
        rows.coalesce(1).sortWithinPartitions(getattr(F.xxhash64(*rows.columns), order)()).write.parquet(
            str(root / "raw_matches_flat.parquet"))
        roots.append(str(root))
    return roots


@pytest.mark.parametrize("name", READ_TIED_COLUMNS)
def test_order_of_landing_rows_changes_nothing(spark, reordered, name):
    one, other = (sorted(map(str, getattr(jobs, name)(spark, root).collect())) for root in reordered)
    assert one == other


def test_reports_on_results_scan_no_other_columns(spark, odd):
    plan = jobs.home_advantage(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "fthg" in plan and not any(c in plan for c in ("avgh", "referee", "b365h", "_extra_columns"))
