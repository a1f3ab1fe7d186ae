"""A folder of CSV files, made up for the test, loaded and priced."""

from __future__ import annotations

import pytest

from ridegrid.plans.csv_market import market_from_csv_folder
from ridegrid.sources.csv_lines import numbered_lines

FILES = {
    "requests-001.csv": "-73.98,40.75\n-73.98,40.75\nlon,lat\n-73.98,40.75\n\n-73.98,95\n",
    "requests-002.csv": " -73.98 , 40.75\r\n-74.10,40.60",
    "drivers-001.csv": "-73.98,40.75\nabc,1\n",
    "rawtrips-001.csv": 'id,note,Dropoff_longitude,Dropoff_latitude\n1,"a, b",-73.98,40.75\n2,x,-73.98,95\n3,y,,\n',
    "rawtrips-002.csv": "1,no header,-73.98,40.75\n1,no header,-73.98,40.75\n",
    "trips-001.csv": "2024-03-04 10:00:00,2024-03-04 10:30:00,-73.98,40.75,-73.98,40.75,10\n" * 2
    + "2024-03-04 10:00:00,2024-03-04 10:30:00,-73.98,40.75,-73.98,40.75,17\n2024-03-04 10:00:00,bad,-73.98,40.75,-73.98,40.75,17\n",
}


@pytest.fixture
def files(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


def test_market_from_csv_folder(spark, tmp_path, files):
    got = {r.cell: tuple(r)[1:] for r in market_from_csv_folder(spark, files, str(tmp_path / "out")).collect()}
    assert len(got) == 2
    (busy,), (quiet,) = ([v for v in got.values() if v[0] == n] for n in (4, 1))
    # Speeds are 20, 20 and 34 km/h; the drivers are one line and one dropoff point.
    assert busy == (4, 2, 2.0, 3, pytest.approx(74 / 3), "MODERATE")
    assert quiet == (1, 0, 10.0, 0, None, None)
    rejects = {(r.file_name, r.line_no, r.reject_reason) for name in ("requests", "drivers", "trips") for r in spark.read.parquet(str(tmp_path / "out" / "quarantine" / name)).collect()}
    assert rejects == {
        ("requests-001.csv", 3, "unparseable number"),
        ("requests-001.csv", 5, "expected 2 fields"),
        ("requests-001.csv", 6, "invalid point"),
        ("drivers-001.csv", 2, "unparseable number"),
        ("rawtrips-001.csv", 3, "invalid point"),
        ("trips-001.csv", 4, "bad timestamp"),
    }


def test_lines_keep_their_numbers_in_split_files(spark, tmp_path):
    lines = [f"{i}," + "x" * (i % 50) for i in range(5000)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.text) for r in got) == [(name, i + 1, t) for name in ("a.csv", "b.csv") for i, t in enumerate(lines)]
