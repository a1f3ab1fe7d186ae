"""Histories that go on from a state, feeds that only grow, and tables written a range of ticks at a time."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from ridegrid.plans import jobs
from ridegrid.sources.history import SURGE_KEY, read_history, upsert_history
from ridegrid.sources.tables import SCHEMAS, read_table
from ridegrid.sources.tick_table import TickTable, live_ranges

T0 = datetime(2024, 3, 4)


def tick(n: int) -> datetime:
    return T0 + timedelta(minutes=10 * n)


def us(n: int) -> int:
    return int((tick(n) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def same(a, b) -> None:
    a, b = sorted(map(str, a.collect())), sorted(map(str, b.collect()))
    assert a == b


def rows_of(table, **bounds):
    return sorted((int((r.valid_from - T0).total_seconds()) // 600, r.cell) for r in table.read(**bounds).collect())


def test_tick_table(spark, tmp_path):
    table = TickTable(spark, str(tmp_path / "t"), "valid_from timestamp, cell string")
    rows = lambda *pairs: spark.createDataFrame([(tick(n), c) for n, c in pairs], "valid_from timestamp, cell string")
    assert rows_of(table) == []
    table.write(rows(), None, us(0))  # nothing yet, then rows
    first = table.write(rows((1, "a"), (2, "a"), (2, "b")), us(0), us(2))
    table.write(rows((3, "a"), (150, "a")), us(2))
    assert rows_of(table) == [(1, "a"), (2, "a"), (2, "b"), (3, "a"), (150, "a")]
    table.write(rows((2, "c")), us(1), us(2))  # priced again: both older rows of the tick go
    table.write(rows((3, "d")), us(2))  # and so do all later ones
    want = [(1, "a"), (2, "c"), (3, "d")]
    assert rows_of(table) == want
    assert rows_of(table, after_us=us(1)) == want[1:] and rows_of(table, after_us=us(1), until_us=us(2)) == want[1:2]
    assert rows_of(table, version=first) == [(1, "a"), (2, "a"), (2, "b")]
    table.compact()
    assert rows_of(table) == want


def test_live_ranges_give_each_tick_its_latest_write():
    assert live_ranges([(1, 0, 10), (2, 3, 5), (3, 9, 12)]) == [(3, 9, 12), (2, 3, 5), (1, 0, 3), (1, 5, 9)]
    assert live_ranges([(1, 2, 4), (2, 0, 9)]) == [(2, 0, 9)]


def test_history_after_an_empty_write(spark, tmp_path):
    target = str(tmp_path / "surge")
    rows = read_table(spark, data_folder("sf0.001"), "surge_log").dropDuplicates(list(SURGE_KEY)).limit(50)
    upsert_history(spark, rows.limit(0), target, SURGE_KEY)
    assert read_history(spark, target, schema=SCHEMAS["surge_log"]).count() == 0
    upsert_history(spark, rows, target, SURGE_KEY)
    assert read_history(spark, target, schema=SCHEMAS["surge_log"]).count() == rows.count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pricing_goes_on_from_any_tick(spark, name):
    folder = data_folder(name)
    whole = jobs.surge_history_incremental(spark, folder)
    stop = "2024-03-06 07:50:00"
    first = jobs.surge_history_incremental(spark, folder, until=stop)
    at = spark.range(1).select(F.unix_micros(F.lit(stop).cast("timestamp"))).first()[0]
    rest = jobs.surge_history_incremental(spark, folder, opening=stop, state=jobs.closing_state(spark, folder, at))
    assert first.count() and rest.count()
    same(first.unionByName(rest), whole)


def test_pricing_from_an_empty_state(spark, tmp_path):
    folder = data_folder("sf0.001")
    for name in ("opening_drivers", "opening_backlog"):
        read_table(spark, folder, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("ride_requests", "driver_pings"):
        read_table(spark, folder, name).where("ts >= '2024-03-05'").write.parquet(str(tmp_path / f"{name}.parquet"))
    same(jobs.surge_history_incremental(spark, str(tmp_path), opening="2024-03-05", state=str(tmp_path)), jobs.surge_history(spark, str(tmp_path)))


def published_rows(spark, folder):
    """What the feeds must hold, from the batch jobs."""
    from ridegrid.operators import routes
    from ridegrid.operators.demand import located_requests
    from ridegrid.operators.supply import located_pings

    none = lambda kind: F.lit(None).cast(kind)
    requests = located_requests(read_table(spark, folder, "ride_requests")).dropDuplicates(["request_id"])
    pings = located_pings(read_table(spark, folder, "driver_pings")).dropDuplicates(["ping_id"])
    trips = read_table(spark, folder, "trips")
    speeds = routes.trip_speed(trips).select("trip_id", "speed_kmh")
    times = trips.select("trip_id", "dropoff_ts").distinct()
    counts = routes.route_cell_counts(trips).join(speeds, "trip_id").join(times, "trip_id")
    return (
        requests.select(F.lit("requests").alias("feed"), F.col("request_id").alias("source_id"), "ts", F.array("cell").alias("cells"), none("long").alias("driver_id"), none("double").alias("speed_kmh"))
        .unionByName(pings.select(F.lit("pings").alias("feed"), F.col("ping_id").alias("source_id"), "ts", F.array("cell").alias("cells"), "driver_id", none("double").alias("speed_kmh")))
        .unionByName(counts.select(F.lit("trips").alias("feed"), F.col("trip_id").alias("source_id"), F.col("dropoff_ts").alias("ts"), "cells", none("long").alias("driver_id"), "speed_kmh"))
    )


def test_a_replayed_batch_adds_no_message(spark, tmp_path):
    from ridegrid.streaming.publish import FeedPublisher

    publisher = FeedPublisher(spark, str(tmp_path))
    row = lambda i, lat: (i, tick(i), 10.0, lat)
    schema = "request_id long, ts timestamp, lon double, lat double"
    for batch in (0, 0, 1, 1):
        publisher.publish_requests(spark.createDataFrame([row(batch, 1.0), row(0, 1.0), row(7, None)], schema), batch)
    assert sorted(r.source_id for r in publisher.published().collect()) == [0, 1]
    rejects = spark.read.parquet(os.path.join(str(tmp_path), "quarantine", "requests"))
    assert {(r.request_id, r.reject_reason) for r in rejects.collect()} == {(7, "point: missing coordinate")}


def test_encoding_again_appends_only_new_messages(spark, tmp_path):
    rows = read_table(spark, data_folder("sf0.001"), "ride_requests").where("ts is not null").orderBy("request_id").limit(200)
    rows.limit(100).write.parquet(str(tmp_path / "ride_requests.parquet"))
    first = {r.request_id for r in jobs.encode_request_feed(spark, str(tmp_path)).collect()}
    rows.write.mode("append").parquet(str(tmp_path / "ride_requests.parquet"))
    both = [r.request_id for r in jobs.encode_request_feed(spark, str(tmp_path)).collect()]
    assert first < set(both) and len(both) == len(set(both))
