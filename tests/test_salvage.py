"""A drop in which files break and vanish after it was listed; files made up for the test."""

import datetime as dt
import gzip

from fulltime.sources import salvage

GAMES = b"Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\nE0,01/02/2020,A,B,1,0\nE0,02/02/2020,C,D,2,\xff\n"


def test_only_whole_files_land(spark, tmp_path):
    drop, landing = tmp_path / "new drop+1%", str(tmp_path / "landing")
    files = {"mmz4281/1920/E0.csv": GAMES, "mmz4281/1920/E1.csv": GAMES * 500, "mmz4281/1920/E2.csv": GAMES,
             "mmz4281/1920/E3.csv": b"", "new/ARG.csv": b"Country,League\n", "NOTES.txt": b"hello"}
    for name, content in files.items():
        (drop / name).parent.mkdir(parents=True, exist_ok=True)
        (drop / f"{name}.gz").write_bytes(gzip.compress(content))
    listed = salvage.list_drop(spark, str(drop))
    broken = drop / "mmz4281/1920/E1.csv.gz"
    broken.write_bytes(broken.read_bytes()[:-9])  # all but the last bytes can be read
    (drop / "mmz4281/1920/E2.csv.gz").unlink()
    found = {r.path: (r.status, r.data_rows) for r in salvage.land_drop(listed, landing, dt.datetime(2026, 1, 7)).collect()}
    assert found == {"mmz4281/1920/E0.csv": ("loaded", 2), "mmz4281/1920/E1.csv": ("broken", 0),
                     "mmz4281/1920/E2.csv": ("vanished", 0), "mmz4281/1920/E3.csv": ("empty", 0),
                     "new/ARG.csv": ("empty", 0), "NOTES.txt": ("not_csv", 0)}
    assert {r.hometeam for r in spark.read.parquet(landing).collect()} == {"A", "C"}
