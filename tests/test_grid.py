"""Grid expressions: encoding, decoding, adjacency and region covers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.geohash import cell_key, geohash, with_cell_box
from ridegrid.operators import cells as cells_ops


@pytest.mark.parametrize(
    "lat,lon,precision,cell",
    [
        (42.6, -5.6, 5, "ezs42"),
        (57.64911, 10.40744, 11, "u4pruydqqvj"),
        (40.7, -73.9, 6, "dr5rw3"),
        (0.0, 0.0, 6, "7zzzzz"),
        (90.0, 180.0, 6, "zzzzzz"),
        (-90.0, -180.0, 6, "000000"),
    ],
)
def test_encode_known_points(spark, lat, lon, precision, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(geohash(F.col("lat"), F.col("lon"), precision)).first()[0] == cell


def test_invalid_points_have_no_cell(spark):
    df = spark.createDataFrame(
        [(91.0, 0.0), (float("nan"), 0.0), (None, 1.0), (0.0, 180.5), (float("inf"), 0.0)],
        "lat double, lon double",
    )
    assert [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"), 6)).collect()] == [None] * 5


def test_integer_key(spark):
    df = spark.createDataFrame([(40.7, -73.9)], "lat double, lon double")
    assert df.select(cell_key(F.col("lat"), F.col("lon"), 30)).first()[0] == 426958723


def test_decode_bounds(spark):
    df = with_cell_box(spark.createDataFrame([("dr5rw3",), ("DR5RW3",)], "cell string"))
    for r in df.collect():
        assert (r.south, r.north) == (40.6988525390625, 40.704345703125)
        assert (r.west, r.east) == (-73.905029296875, -73.89404296875)
        assert (r.lat, r.lon) == (40.70159912109375, -73.8995361328125)


def test_neighbours_clockwise(spark):
    cells = spark.createDataFrame([("dr5rw3",)], "cell string")
    got = {(r.dlat, r.dlon): r.neighbour for r in cells_ops.cell_neighbours(cells).collect()}
    clockwise = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
    assert [got[o] for o in clockwise] == "dr5rw6 dr5rwd dr5rw9 dr5rw8 dr5rw2 dr5rw0 dr5rw1 dr5rw4".split()


def test_neighbours_match_geometry_for_mixed_lengths(spark):
    """Every neighbour's box sits exactly one box away from its cell, for cells of any length."""
    names = ["ezs42", "u4pruydqqvj", "dr5rw3", "7zzzzz", "zzzzzz", "000000", "s", "9q8yyk8", "kz"]
    cells = spark.createDataFrame([(c,) for c in names], "cell string")
    rows = cells_ops.cell_neighbours(cells, include_self=True)
    a = with_cell_box(rows, "cell", "a_")
    b = with_cell_box(a, "neighbour", "b_")
    out = b.collect()
    assert out
    for r in out:
        assert len(r.neighbour) == len(r.cell)
        height = r.a_north - r.a_south
        width = r.a_east - r.a_west
        assert r.b_lat == pytest.approx(r.a_lat + r.dlat * height, abs=1e-12)
        assert r.b_lon == pytest.approx(r.a_lon + r.dlon * width, abs=1e-12)
    # Edge cells lose the neighbours that would fall off the grid (no wrap-around).
    per_cell = {}
    for r in out:
        per_cell[r.cell] = per_cell.get(r.cell, 0) + 1
    assert per_cell["zzzzzz"] == 4 and per_cell["000000"] == 4 and per_cell["dr5rw3"] == 9


def test_cover_region(spark):
    boxes = spark.createDataFrame(
        [(1, 40.7, -73.9, 40.7054, -73.889)], "box_id long, south double, west double, north double, east double"
    )
    got = sorted(r.cell for r in cells_ops.cover_regions(boxes).collect())
    assert got == sorted("dr5rw3 dr5rw9 dr5rw6 dr5rwd".split())


def test_key_geometry_round_trip(spark):
    """Each point lies inside the box its integer key decodes to."""
    pts = spark.createDataFrame([(1, 40.7, -73.9), (2, -33.9, 151.2), (3, 0.0, 0.0)], "id long, lat double, lon double")
    keyed = cells_ops.assign_cell_keys(pts, 52).select("id", "cell_key", F.col("lat").alias("plat"), F.col("lon").alias("plon"))
    geo = cells_ops.cell_key_geometry(keyed, 52).join(keyed, "cell_key").collect()
    assert len(geo) == 3
    for r in geo:
        assert r.south <= r.plat <= r.north and r.west <= r.plon <= r.east
