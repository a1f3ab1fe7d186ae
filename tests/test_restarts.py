"""Stream jobs run after each half of their tables give the batch result, and edge cases of trips."""

from __future__ import annotations

from datetime import datetime

import pytest

from conftest import data_folder
from ridegrid.operators.routes import trip_speed
from ridegrid.plans import jobs
from ridegrid.reference_sql import all_sql
from ridegrid.sources.tables import read_table
TIMES = {"trips": "dropoff_ts", "feed_records": "arrival_ts"}


def test_speed_of_a_very_short_trip(spark):
    start, end = datetime(2024, 3, 4, 12), datetime(2024, 3, 4, 12, 0, 0, 400)
    trips = spark.createDataFrame(
        [(1, start, end, 10.0, 10.0, 10.0, 10.0, 0.001)],
        "trip_id long, pickup_ts timestamp, dropoff_ts timestamp, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double, distance_km double",
    )
    assert trip_speed(trips).first().speed_kmh == pytest.approx(9000)


def test_route_next_to_the_antimeridian(spark, tmp_path):
    start, end = datetime(2024, 3, 4, 12), datetime(2024, 3, 4, 12, 30)
    spark.createDataFrame(
        [(1, start, end, 89.95, 179.95, 89.9999, 179.9999, 5.0)],
        "trip_id long, pickup_ts timestamp, dropoff_ts timestamp, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double, distance_km double",
    ).write.parquet(str(tmp_path / "trips.parquet"))
    cells = [r.cell for r in jobs.route_cells(spark, str(tmp_path)).collect()]
    assert cells and len(cells) == len(set(cells)) and all(c.startswith("zz") for c in cells)


def test_surge_history_holds_only_what_was_asked_for(spark):
    folder = data_folder("sf0.001")
    everything = jobs.surge_history(spark, folder)
    early = jobs.surge_history(spark, folder, until="2024-03-05 00:00:00")
    assert 0 < early.count() == everything.where("valid_from <= '2024-03-05 00:00:00'").count()


def test_histories_of_empty_tables(spark, tmp_path):
    read_table(spark, data_folder("sf0.001"), "trips").limit(0).write.parquet(str(tmp_path / "trips.parquet"))
    assert jobs.congestion_history(spark, str(tmp_path)).count() == 0
