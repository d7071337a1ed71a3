"""Streaming jobs on small arrivals made up for the test."""

import datetime as dt
import os

import pytest
from fulltime.streaming import landing_streams as ls
from tests.test_golden import landing

T1 = dt.datetime(2025, 1, 6, 1, 0, 0)
T2 = dt.datetime(2025, 3, 6, 1, 0, 0)


def _arrive(spark, rows, folder, name, mtime):
    path = os.path.join(folder, name)
    landing(spark, rows).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


def test_staged_matches_keep_the_newest_load(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    os.makedirs(source)
    newer = [dict(date="14/08/1993", hometeam="A", awayteam="B", fthg=3, ftag=0, ftr="H", loaded_at=T2)]
    older = [dict(date="14/08/1993", hometeam="A", awayteam="B", fthg=1, ftag=1, ftr="D", loaded_at=T1)]
    _arrive(spark, newer, source, "a", 1_700_000_000)
    _arrive(spark, older, source, "b", 1_700_000_100)
    out = ls.stream_staged_matches(spark, source, state, 1).collect()
    assert [(r["home_goals_ft"], r["result_ft"]) for r in out] == [(3, "H")]


def test_dropped_files_become_rows_once(spark, tmp_path):
    # two small match files made up for the test
    drop, state = tmp_path / "drop" / "mmz4281" / "9394", str(tmp_path / "state")
    os.makedirs(drop)
    (drop / "E0.csv").write_text("Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\nE0,14/08/93,A,B,1,0\nE0,15/08/93,C,D,2,2\n")

    def run():
        files = ls.dropped_files(spark, str(tmp_path / "drop"), 1)
        out = ls.stream_ingest_files(files, str(tmp_path / "landing"), state)
        return sorted((r["league_code"], r["season_code"], r["hometeam"], r["fthg"]) for r in out.collect())

    first = [("E0", "9394", "A", 1), ("E0", "9394", "C", 2)]
    assert run() == first
    assert run() == first
    (drop / "E1.csv").write_text("Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\nE1,14/08/93,E,F,0,0\n")
    assert run() == [*first, ("E1", "9394", "E", 0)]


def test_scratch_folders_go_when_their_batch_is_committed(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    os.makedirs(source)
    for n, day in enumerate(("14/08/1993", "15/08/1993")):
        _arrive(spark, [dict(date=day, hometeam="A", awayteam="B", fthg=1, ftag=0, ftr="H", season_code="9394",
                             loaded_at=T1)], source, f"f{n}", 1_700_000_000 + n)
    assert ls.stream_staged_matches(spark, source, state, 1).count() == 2
    assert os.listdir(os.path.join(state, "scratch")) == []


def test_load_monitor_closes_each_window_once(spark, tmp_path):
    def load(day, hour, url):
        return {"source_url": url, "loaded_at": dt.datetime(2025, 1, day, hour, 5)}

    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    arrivals = [
        ([load(6, 1, "a"), load(6, 1, "b"), load(6, 3, "a")], set()),
        ([load(6, 9, "a")], {(6, 1, 2)}),  # six hours after two, but not after four
        ([load(6, 1, "c"), load(7, 9, "a")], {(6, 3, 1), (6, 9, 1)}),  # a late row is counted but reopens nothing
        ([load(5, 1, "a")], {(5, 1, 1)}),  # a window that was over before its first row came
    ]
    published = {}
    for rows, closes in arrivals:
        for r in rows:
            key = r["loaded_at"].day, r["loaded_at"].hour
            published[key] = published.get(key, 0) + 1
        landing(spark, rows).coalesce(1).write.mode("append").parquet(source)
        found = ls.stream_load_monitor(spark, source, state)
        assert {(r.window_start.day, r.window_start.hour): r.rows for r in found.collect()} == published
        closed = spark.read.schema(ls.MONITOR_SCHEMA + ", batch_id long").parquet(f"{state}/closed")
        newest = closed.where(closed.batch_id == spark.read.parquet(f"{state}/published").agg({"batch_id": "max"}).first()[0])
        assert {(r.window_start.day, r.window_start.hour, r.rows) for r in newest.collect()} == closes


def _batches(spark, job, tmp_path):
    """The state's files after a batch of one league, and after another batch of another league."""
    source, state, found = tmp_path / "source", tmp_path / "state", []
    os.makedirs(source)
    for n, league in enumerate(("E0", "E1")):
        _arrive(spark, [dict(league_code=league, date="14/08/1993", hometeam="A", awayteam="B", fthg=1, ftag=0, ftr="H",
                             season_code="9394", loaded_at=T1)], str(source), f"f{n}", 1_700_000_000 + n)
        job(spark, str(source), str(state), 1, 1)
        found.append({p for p in state.rglob("*.parquet") if p.is_file()})
    return found


def test_league_tables_rewrite_nothing_of_other_leagues(spark, tmp_path):
    before, after = _batches(spark, ls.stream_league_table, tmp_path)
    assert before and before < after


def test_score_alerts_rewrite_no_earlier_load(spark, tmp_path):
    before, after = _batches(spark, ls.stream_score_alerts, tmp_path)
    assert before and before < after


def test_staged_matches_rewrite_no_earlier_batch(spark, tmp_path):
    before, after = _batches(spark, ls.stream_staged_matches, tmp_path)
    assert before and before < after
