"""Episodes, travel times and the market report against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import re
from collections import defaultdict

import pytest
from conftest import data_folder
from test_joins import plan_of

from ridegrid.operators import cells, components, episodes, routes, travel_times
from ridegrid.plans import jobs, reports
from ridegrid.sources.tables import SCHEMAS, read_table

TICK = dt.timedelta(minutes=10)
T0 = dt.datetime(2024, 1, 1)
FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


def neighbours(spark, names):
    around = defaultdict(set)
    rows = spark.createDataFrame([(n,) for n in names if n == n.lower()] or [("s",)], "cell string")
    for r in cells.cell_neighbours(rows).collect():
        around[r.cell].add(r.neighbour)
    return around


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(200)]
    zigzag = [(1000 + (i * 37) % 101, 1000 + ((i + 1) * 37) % 101) for i in range(100)]
    star = [(5000, 4000 + i) for i in range(20)]
    links = spark.createDataFrame([*chain, *chain[:5], *zigzag, *star, (9, 9), (7777, 7777)], "a long, b long")
    got = dict(components.connected(links).collect())
    assert got == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(101)}, **{4000 + i: 4000 for i in range(20)}, 5000: 4000}
    assert components.connected(links.where("a < 0")).count() == 0


@FOLDERS
def test_surge_episodes(spark, folder_name):
    folder = data_folder(folder_name)
    log = {(r.valid_from, r.cell): r for r in read_table(spark, folder, "surge_log").collect()}
    base = 3.0
    hot = {k for k, r in log.items() if r.surge is not None and math.isfinite(r.surge) and r.surge > base}
    around = neighbours(spark, {c for _, c in hot})
    want, seen = [], set()
    for start in sorted(hot):
        if start in seen:
            continue
        seen.add(start)
        group, todo = [], [start]
        while todo:
            t, c = todo.pop()
            group.append((t, c))
            for other in [(t - TICK, c), (t + TICK, c), *((t, n) for n in around[c])]:
                if other in hot and other not in seen:
                    seen.add(other)
                    todo.append(other)
        unserved = defaultdict(int)
        for k in group:
            unserved[k[0]] += max(0, log[k].demand - log[k].supply)
        want.append((*start, max(log[k].valid_to for k in group), len({c for _, c in group}), len(unserved), max(log[k].surge for k in group), max(unserved.values())))
    assert want and sorted(map(tuple, reports.surge_episodes(spark, folder, base).collect())) == sorted(want)


def test_cells_outside_the_grid_have_no_neighbours(spark):
    rows = [(T0, T0 + TICK, c, 3, 1, 3.0) for c in ("dr5rw3", "dr5rw6", "DR5RW9", "a!")] + [(T0, T0 + TICK, "dr5rw3", 3, 1, 3.0), (T0, T0 + TICK, "dr5rwd", 3, 1, float("nan"))]
    log = spark.createDataFrame(rows, "valid_from timestamp, valid_to timestamp, cell string, demand long, supply long, surge double")
    got = {r.first_cell: (r.cells, r.peak_unserved) for r in episodes.surge_episodes(log).collect()}
    assert got == {"dr5rw3": (2, 4), "DR5RW9": (1, 2), "a!": (1, 2)}
    assert episodes.surge_episodes(log.limit(0)).count() == 0


@FOLDERS
def test_trip_times_use_only_earlier_traffic(spark, folder_name):
    folder = data_folder(folder_name)
    speeds = defaultdict(dict)
    for r in jobs.congestion_history(spark, folder).collect():
        speeds[r.cell][r.valid_from] = r.avg_speed
    route = defaultdict(set)
    for r in jobs.route_cells(spark, folder).collect():
        route[r.trip_id].add(r.cell)
    trips = {r.trip_id: r for r in routes.accepted_trips(read_table(spark, folder, "trips")).collect()}
    got = reports.estimate_trip_times(spark, folder).collect()
    assert sorted(r.trip_id for r in got) == sorted(route)
    some = 0
    for r in got:
        trip, known = trips[r.trip_id], []
        for c in route[r.trip_id]:
            last = max((t for t in speeds[c] if t <= trip.pickup_ts), default=None)
            if last is not None and speeds[c][last]:
                known.append(speeds[c][last])
        assert (r.pickup_ts, r.route_cells, r.known_cells, r.actual_hours) == (trip.pickup_ts, len(route[r.trip_id]), len(known), trip.hours)
        if known:
            some += 1
            assert math.isclose(r.expected_hours, trip.distance_km / len(known) * sum(1 / v for v in known), rel_tol=1e-9)
        else:
            assert r.expected_hours is None
    assert some


def test_trips_join_their_routes_once_summed_up(spark, tmp_path):
    """The only joins are that of cells with speeds and that of one row per trip with the trips."""
    trip = lambda i, start, km: (i, T0 + start * TICK, T0 + (start + 1) * TICK, 10.0, 50.0, 10.02, 50.01, km)
    rows = [trip(1, 0, 4.0), trip(1, 0, 4.0), trip(2, 3, 6.0), trip(3, 3, None)]
    spark.createDataFrame(rows, SCHEMAS["trips"]).write.parquet(str(tmp_path / "trips.parquet"))
    times = reports.estimate_trip_times(spark, str(tmp_path))
    assert len(re.findall(r"\w+Join\b", plan_of(times))) == 2
    got = {r.trip_id: r for r in times.collect()}
    assert got.keys() == {1, 2}
    assert (got[1].known_cells, got[1].expected_hours) == (0, None)
    assert got[2].known_cells == got[2].route_cells == got[1].route_cells
    assert math.isclose(got[2].expected_hours, 6.0 / 24)  # trip 1 drove there at 24 km/h


def test_reachable_cells(spark, odd):
    log = read_table(spark, odd, "congestion_log")
    speed = {r.cell: r.speed for r in travel_times.latest_speeds(log).collect()}
    spot = {r.cell: (math.radians(r.lat), math.radians(r.lon)) for r in cells.cell_geometry(log).collect() if r.lat is not None}
    around = neighbours(spark, speed)

    def minutes(a, b):
        (y1, x1), (y2, x2) = spot[a], spot[b]
        km = 6371.0088 * math.acos(min(1, math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x2 - x1)))
        return 30 * km * (1 / speed[a] + 1 / speed[b])

    want = {}
    for start in speed:
        todo, done = [(0.0, start)], {}
        while todo:
            t, c = heapq.heappop(todo)
            if c in done or t > 6:
                continue
            done[c] = t
            for n in around[c] & speed.keys():
                heapq.heappush(todo, (t + minutes(c, n), n))
        want |= {(start, c): t for c, t in done.items()}
    got = {(r.from_cell, r.to_cell): r.minutes for r in travel_times.reachable_cells(log, 6).collect()}
    assert len(want) > len(speed) and got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-6, abs_tol=1e-6) for k in want)


@FOLDERS
def test_market_report(spark, folder_name):
    folder = data_folder(folder_name)
    requests, drivers, prices, driven = (defaultdict(set) for _ in range(4))

    def add(found, time, cell, item):
        day, area = time.strftime("%Y-%m-%d"), cell[:4]
        for key in ((day, area), (day, "all"), ("all", area), ("all", "all")):
            found[key].add(item)

    for r in cells.assign_cells(read_table(spark, folder, "ride_requests")).collect():
        if r.cell and r.ts:
            add(requests, r.ts, r.cell, r.request_id)
    for r in cells.assign_cells(read_table(spark, folder, "driver_pings")).collect():
        if r.cell and r.ts and r.driver_id is not None:
            add(drivers, r.ts, r.cell, r.driver_id)
    for r in jobs.surge_history(spark, folder).collect():
        add(prices, r.valid_from, r.cell, (r.valid_from, r.cell, r.surge))
    for r in cells.assign_cells(routes.accepted_trips(read_table(spark, folder, "trips")), lat="pickup_lat", lon="pickup_lon").collect():
        add(driven, r.pickup_ts, r.cell, (r.trip_id, r.distance_km, r.speed_kmh))
    got = {(r.day, r.area): r for r in reports.market_report(spark, folder).collect()}
    assert got.keys() == requests.keys() | drivers.keys() | prices.keys() | driven.keys()

    def mean(values):
        return sum(values) / len(values) if values else None

    for key, r in got.items():
        assert (r.requests, r.drivers, r.trips) == (len(requests[key]), len(drivers[key]), len(driven[key]))
        want = (mean([p[2] for p in prices[key]]), sum(t[1] for t in driven[key]), mean([t[2] for t in driven[key]]))
        assert (r.avg_surge, r.trip_km, r.avg_speed) == pytest.approx(want)
