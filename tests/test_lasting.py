"""Lasting models under catalogue names: built, refreshed by a run, and with a run taken back."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fulltime import jobs
from fulltime.plans import history, lasting, staging
from fulltime.sources.catalogue import Warehouse
from fulltime.sources.tables import read_landing
from tests.oracle import assert_same


def bag(df, columns=None):
    return Counter(map(str, df.select(*sorted(columns or df.columns)).collect()))


def files_of(warehouse, model):
    return {(r.league_code, r.season_code, r.file) for r in warehouse.read(model).select(
        "league_code", "season_code", F.col("_metadata.file_path").alias("file")).distinct().collect()}


@pytest.fixture(scope="module")
def refreshed(spark, odd, tmp_path_factory):
    """A warehouse on some leagues of the odd tables up to the last run but one, then with the last run."""
    raw = read_landing(spark, odd).where(F.col("league_code").isin("E0", "SC0", "D1", "ARG", "USA"))
    folder, last = str(tmp_path_factory.mktemp("lasting")), dt.date(2026, 1, 5)
    warehouse = Warehouse(spark, folder, "t1_", buckets=4)
    lasting.create_models(warehouse, raw.where(F.col("loaded_at") < F.lit(last).cast("timestamp_ntz")))
    before = {m: warehouse.read(m).collect() for m in lasting.MODELS}
    files = files_of(warehouse, "mart_league_seasons")
    report = lasting.apply_run(warehouse, raw.where(lasting.loaded_on(last))).collect()
    return warehouse, raw, before, files, report


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_buckets_and_partitions(refreshed):
    warehouse, *_ = refreshed
    staged = warehouse.read("stg_matches")
    assert "Exchange" not in plan_of(staged.groupBy("match_id").agg(F.max("home_goals_ft")))
    league = plan_of(lasting.league_rows(warehouse, "E0").select("hometeam"))
    assert "PartitionFilters: [isnotnull(league_code" in league


def test_planner_picks_the_join_side_by_stored_sizes(refreshed):
    warehouse, *_ = refreshed
    landed, pairs = warehouse.read("raw_matches_flat"), warehouse.read("mart_head_to_head")
    for left, right, side in ((landed, pairs, "BuildRight"), (pairs, landed, "BuildLeft")):
        plan = left.join(right, "league_code")._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and side in plan


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_history(spark, request, root):
    path = request.getfixturevalue(root)
    found = jobs.match_history(spark, path)
    assert_same(found, path, history.MATCH_HISTORY_SQL)
    raw = read_landing(spark, path)
    for day in ("2025-03-01", "2025-09-15", "2026-02-01"):
        seen = raw.where(F.col("loaded_at") <= F.lit(day).cast("timestamp_ntz"))
        assert bag(history.matches_at(found, day)) == bag(staging.stage_matches(seen).drop("loaded_at"))


def test_staged_models_read_no_landing_column_without_a_staged_copy(spark, sf001):
    for model in (staging.stage_matches, lasting.versions_of):
        scan = model(read_landing(spark, sf001))._jdf.queryExecution().sparkPlan().collectLeaves().head()
        columns = {c.split("#")[0] for c in scan.output().mkString(" ").split()}
        assert "avgh" in columns and not columns & {"_extra_columns", "source_url", "bwh"}


def test_versions_move_once_on_the_way_to_their_buckets(spark, sf001):
    plan = lasting.versions_of(read_landing(spark, sf001), 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
