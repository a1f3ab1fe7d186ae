"""Hand-worked market cases: surge with backlog, supply, routes, speeds, bands and weather."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridegrid.operators import congestion as cong
from ridegrid.operators import lookups, routes, supply, surge, weather

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
A = (40.7, -73.9)  # cell dr5rw3
B = (40.71, -73.868)  # cell dr5rx5
REQ = "request_id long, ts timestamp, lon double, lat double"
PING = "ping_id long, ts timestamp, driver_id long, lon double, lat double"
TRIP = (
    "trip_id long, pickup_ts timestamp, dropoff_ts timestamp, pickup_lon double, pickup_lat double, "
    "dropoff_lon double, dropoff_lat double, distance_km double"
)


def tick(k: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=10 * k)


def test_surge_in_one_cell(spark):
    arrivals = [5, 0, 4, 0, 0, 25, 0, 9]
    supplies = [2, 2, 0, 8, 8, 2, 23, 8]
    reqs, pings = [], []
    rid = pid = 0
    for k, (a, s) in enumerate(zip(arrivals, supplies), start=1):
        for _ in range(a):
            rid += 1
            reqs.append((rid, tick(k) - dt.timedelta(minutes=3), A[1], A[0]))
        for d in range(23):
            pid += 1
            lat, lon = A if d < s else B
            pings.append((pid, tick(k) - dt.timedelta(minutes=5), d, lon, lat))
    # A redelivered request and a ping with no position: neither changes the result.
    reqs.append((1, tick(1) - dt.timedelta(minutes=3), A[1], A[0]))
    pings.append((10_000, tick(3) - dt.timedelta(minutes=1), 0, None, None))
    out = surge.surge_history(spark.createDataFrame(reqs, REQ), spark.createDataFrame(pings, PING), until=tick(8))
    got = sorted((r.valid_from, r.demand, r.supply, r.surge) for r in out.where(F.col("cell") == "dr5rw3").collect())
    want = [
        (tick(1), 5, 2, 2.5),
        (tick(2), 3, 2, 1.5),
        (tick(3), 5, 0, 10.0),
        (tick(4), 5, 8, 1.0),
        (tick(6), 25, 2, 10.0),
        (tick(7), 23, 23, 1.0),
        (tick(8), 9, 8, 1.125),
    ]
    assert got == want
    text = lookups.two_decimals(F.lit(1.125))
    assert spark.range(1).select(text).first()[0] == "1.12"


def test_supply_silent_driver_stays(spark):
    pings = spark.createDataFrame(
        [
            (1, T0 + dt.timedelta(minutes=1), 1, A[1], A[0]),
            (2, T0 + dt.timedelta(minutes=4), 1, B[1], B[0]),
            (3, T0 + dt.timedelta(minutes=5), 2, A[1], A[0]),
            (4, T0 + dt.timedelta(minutes=10), 2, B[1], B[0]),
        ],
        PING,
    )
    got = {(r.valid_from, r.cell): r.supply for r in supply.supply_by_tick(pings, until=tick(3)).collect()}
    assert got == {
        (tick(1), "dr5rx5"): 1,
        (tick(1), "dr5rw3"): 1,
        (tick(2), "dr5rx5"): 2,
        (tick(3), "dr5rx5"): 2,
    }


@pytest.mark.parametrize(
    "pickup,dropoff,cells",
    [
        (A, B, "dr5rw3 dr5rwd dr5rwg dr5rx5"),
        (A, A, "dr5rw3"),
        (A, (40.7001, -73.9), "dr5rw3 dr5rw6"),
        ((40.69352, -73.9), (40.73, -73.9), "dr5rw2 dr5rw3"),
    ],
)
def test_step_routes(spark, pickup, dropoff, cells):
    trips = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(minutes=15), pickup[1], pickup[0], dropoff[1], dropoff[0], 5.5)], TRIP
    )
    got = sorted(r.cell for r in routes.route_cells(trips).collect())
    assert got == sorted(cells.split())


def test_grid_route_is_connected(spark):
    trips = spark.createDataFrame([(1, T0, T0 + dt.timedelta(minutes=15), -73.9, 40.7, -73.80, 40.75, 9.0)], TRIP)
    walk = [r.cell for r in routes.route_cells_grid(trips).orderBy("seq").collect()]
    assert walk[0] == "dr5rw3" and len(set(walk)) == len(walk)
    from ridegrid.operators.cells import cell_neighbours

    pairs = spark.createDataFrame(list(zip(walk, walk[1:])), "cell string, nxt string")
    adj = cell_neighbours(pairs.select("cell"))
    linked = pairs.join(adj, (pairs.cell == adj.cell) & (pairs.nxt == adj.neighbour), "left_semi").count()
    assert linked == len(walk) - 1


def test_speed_and_mean(spark):
    trips = spark.createDataFrame(
        [
            (1, T0, T0 + dt.timedelta(minutes=15), A[1], A[0], A[1], A[0], 5.5),
            (2, T0, T0 + dt.timedelta(minutes=6), A[1], A[0], A[1], A[0], 1.0),
            (3, T0, T0 + dt.timedelta(minutes=6), A[1], A[0], A[1], A[0], 3.0),
            (4, T0, T0, A[1], A[0], A[1], A[0], 1.0),
        ],
        TRIP,
    )
    speeds = {r.trip_id: r.speed_kmh for r in routes.trip_speed(trips).collect()}
    assert speeds == {1: pytest.approx(22.0), 2: pytest.approx(10.0), 3: pytest.approx(30.0)}
    cs = cong.cell_speed(trips.where(F.col("trip_id") != 1)).collect()
    means = {(r.valid_from, r.cell): r.avg_speed for r in cs}
    # 10 and 30 km/h through one cell in one tick average 20, whatever the trip lengths.
    assert means == {(tick(1), "dr5rw3"): pytest.approx(20.0)}


def test_bands(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (22.0,), (25.0,), (25.01,), (float("nan"),)], "s double")
    out = df.select(
        cong.congestion_band(F.col("s"), "legend").alias("legend"),
        cong.congestion_band(F.col("s"), "stored").alias("stored"),
    ).collect()
    assert [(r.legend, r.stored) for r in out] == [
        ("HIGH", "HIGH"),
        ("MODERATE", "MODERATE"),
        ("MODERATE", "LOW"),
        ("MODERATE", "LOW"),
        ("LOW", "LOW"),
        (None, None),
    ]


def test_lookup_interval(spark):
    hist = spark.createDataFrame(
        [(tick(1), tick(2), "dr5rw3", 1, 1, 1.0)],
        "valid_from timestamp, valid_to timestamp, cell string, demand long, supply long, surge double",
    )
    second = dt.timedelta(seconds=1)
    assert lookups.surge_at(hist, tick(1)).count() == 1
    assert lookups.surge_at(hist, tick(2) - second).count() == 1
    assert lookups.surge_at(hist, tick(1) - second).count() == 0
    assert lookups.surge_at(hist, tick(2)).count() == 0


def test_weather_impact_inner_join(spark):
    surge_rows = spark.createDataFrame(
        [
            (tick(1), "a", 4, 2),
            (tick(1), "b", 2, 0),
            (tick(2), "a", 9, 1),
            (tick(3), "a", 5, 5),
        ],
        "valid_from timestamp, cell string, demand long, supply long",
    ).withColumn("surge", F.lit(1.0))
    cong_rows = spark.createDataFrame(
        [(tick(1), "a", 10.0), (tick(2), "a", 30.0), (tick(4), "a", 15.0)],
        "valid_from timestamp, cell string, avg_speed double",
    )
    wx = spark.createDataFrame(
        [(tick(1), "SUNNY"), (tick(2), "SUNNY"), (tick(3), "RAINY"), (tick(4), "SNOW")],
        "valid_from timestamp, weather string",
    )
    got = [tuple(r) for r in weather.weather_impact(surge_rows, cong_rows, wx).collect()]
    assert got == [("SUNNY", 1.0, 5.0, 20.0)]
