"""Replayed load runs and the load-notice monitor."""

import datetime as dt

from pyspark.sql import functions as F

from fulltime import jobs
from fulltime.plans import build
from fulltime.streaming.notice_monitor import NOTICE_COUNTS_SQL, NOTICE_SCHEMA, monitor_load_notices
from tests.oracle import assert_same


def test_replay_ends_with_the_whole_landing_table(spark, sf001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    report = jobs.replay_load_runs(spark, sf001, warehouse).orderBy("run_date").collect()
    raw = jobs.read_landing(spark, sf001)
    build.open_models(spark, warehouse)
    stored = spark.table("raw_matches_flat")
    assert stored.exceptAll(raw).isEmpty() and raw.exceptAll(stored).isEmpty()
    assert report[-1]["landing_rows"] == raw.count() == sum(r["rows_added"] for r in report)
    assert report[-1]["matches"] == sum(r["matches_new"] for r in report) == spark.table("stg_matches").count()
    assert spark.table("mart_league_seasons").count() == jobs.league_tables(spark, sf001).count()


# made-up runs: (league, date, home team, away team, home goals, away goals) by load date
RUNS = {
    dt.date(2025, 1, 6): [("E0", "04/01/2025", "A", "B", 1, 0), ("E0", "05/01/2025", "C", "D", 2, 2)],
    dt.date(2025, 3, 3): [("E0", "04/01/2025", "A", "B", 1, 1), ("E0", "05/01/2025", "C", "D", 2, 2), ("D1", None, "E", "F", 0, 3)],
}


# invented notices: (minute of arrival, load time as hour and minute, file, rows)
NOTICES = [
    (0, (1, 0), "a", 5), (1, (1, 10), "a", None), (2, (3, 0), "b", 7),
    (2, (1, 20), "c", 1),  # arrives together with the notice that closes its window: in time
    (3, (1, 30), "c", 2),  # the window of one o'clock has closed: late
    (4, (3, 5), "b", 1),
]


def test_notices_are_late_by_arrival_however_batches_are_cut(spark, tmp_path):
    day = dt.datetime(2025, 1, 6)
    rows = [(i, day + dt.timedelta(hours=9, minutes=m), day + dt.timedelta(hours=h, minutes=mm), "E0", url, n)
            for i, (m, (h, mm), url, n) in enumerate(NOTICES)]
    expected = {(1, 6, 2, 2, 1), (3, 8, 1, 0, 0)}
    for size in (1, 3, len(rows)):
        source, state = str(tmp_path / f"in{size}"), str(tmp_path / f"state{size}")
        for i in range(0, len(rows), size):  # every run is a restart on the same state
            spark.createDataFrame(rows[i:i + size], NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if i == 0 or i + size >= len(rows):
                out = monitor_load_notices(spark, source, state, files_per_batch=1)
        got = {(r["window_start"].hour, r["rows"], r["files"], r["late_rows"], r["late_files"]) for r in out.collect()}
        assert got == expected
        if size < len(rows):
            closed = spark.read.parquet(f"{state}/closed").select(F.hour("window_start"), "rows", "files").collect()
            assert [tuple(r) for r in closed] == [(1, 6, 2)]


def test_notice_counts_match_sql(spark, sf001, tmp_path):
    notices = spark.read.parquet(f"{sf001}/load_notices.parquet")
    notices.orderBy("arrived_at").coalesce(1).write.parquet(str(tmp_path / "notices"))
    assert_same(monitor_load_notices(spark, str(tmp_path / "notices"), str(tmp_path / "state")), sf001, NOTICE_COUNTS_SQL)
