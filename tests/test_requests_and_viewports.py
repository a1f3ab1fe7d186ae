"""Priced requests, viewport states and demand forecasts against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ridegrid.operators import demand, surge
from ridegrid.operators.lookups import price_requests, viewport_states
from ridegrid.plans import jobs
from ridegrid.sources.tables import read_table

TICK = dt.timedelta(minutes=10)


def test_requests_take_the_price_before_them(spark):
    t0 = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, t0, -73.9, 40.7), (1, t0, -73.9, 40.7), (2, t0 + TICK, -73.9, 40.7), (3, t0 + TICK * 2.5, -73.9, 40.7), (4, None, -73.9, 40.7), (5, t0, None, 40.7)],
        "request_id long, ts timestamp, lon double, lat double",
    )
    pings = spark.createDataFrame([], "ping_id long, ts timestamp, driver_id long, lon double, lat double")
    history = surge.surge_history(requests, pings, until=t0 + 3 * TICK)
    got = {r.request_id: (r.cell, r.valid_from, r.demand, r.supply, r.surge) for r in price_requests(requests, history).collect()}
    assert got == {
        1: ("dr5rw3", None, None, None, None),
        2: ("dr5rw3", t0 + TICK, 1, 0, 10.0),
        3: ("dr5rw3", t0 + 2 * TICK, 2, 0, 10.0),
    }


def test_viewport_states(spark, odd):
    surge_log, congestion_log = read_table(spark, odd, "surge_log"), read_table(spark, odd, "congestion_log")
    boxes = read_table(spark, odd, "map_boxes")
    cells, times = jobs.cover_regions(spark, odd).collect(), {r.box_id: r.ts for r in boxes.collect()}
    prices, speeds = {}, {}
    for r in surge_log.collect():
        prices.setdefault(r.cell, {})[r.valid_from] = r.surge
    for r in congestion_log.collect():
        speeds.setdefault(r.valid_from, {})[r.cell] = r.avg_speed
    want = {}
    latest = {t: max((v for v in speeds if v <= t), default=None) for t in set(times.values())}
    for r in cells:
        t = times[r.box_id]
        at = max((v for v in prices.get(r.cell, {}) if v <= t), default=None)
        speed = speeds.get(latest[t], {}).get(r.cell)
        speed = speed if speed is not None and math.isfinite(speed) else None
        if at or speed is not None:
            band = None if speed is None else "HIGH" if speed < 20 else "MODERATE" if speed <= 25 else "LOW"
            want[r.box_id, r.cell] = (at, prices[r.cell][at] if at else None, speed, band)
    got = viewport_states(boxes, surge_log, congestion_log).collect()
    assert want and len(got) == len(want)
    assert {(r.box_id, r.cell): (r.surge_from, r.surge, r.avg_speed, r.congestion) for r in got} == want


def test_forecast_beats_the_previous_tick(spark, small):
    counts = jobs.request_counts(spark, small).cache()
    rows = demand.forecast_demand(counts).collect()
    actual = {(r.valid_from, r.cell): r.arrivals for r in counts.collect()}
    last = max(t for t, _ in actual)
    until = last - dt.timedelta(days=1)
    assert {(r.valid_from, r.cell) for r in rows} == {(until + TICK * k, c) for k in range(1, 145) for c in {c for t, c in actual if t <= until}}
    assert all(r.arrivals == actual.get((r.valid_from, r.cell), 0) and r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    ours = sum((r.forecast - r.arrivals) ** 2 for r in rows)
    repeated = sum((actual.get((r.valid_from - TICK, r.cell), 0) - r.arrivals) ** 2 for r in rows)
    assert ours <= 0.75 * repeated
    later = counts.withColumn("arrivals", F.when(F.col("valid_from") > F.lit(until), F.col("arrivals") * 9).otherwise(F.col("arrivals")))
    assert math.isclose(sum(r.forecast for r in demand.forecast_demand(later).collect()), sum(r.forecast for r in rows))


def test_forecast_of_nothing(spark):
    counts = spark.createDataFrame([], "valid_from timestamp, cell string, arrivals long")
    assert demand.forecast_demand(counts).count() == 0
