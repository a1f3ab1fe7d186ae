"""Feed messages: encoding tables into messages and decoding them back gives the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from test_joins import plan_of
from ridegrid.operators import routes
from ridegrid.operators.demand import located_requests
from ridegrid.operators.supply import located_pings
from ridegrid.sources.feeds import decode_pings, decode_requests, encode_requests, encode_trips, ping_messages
from ridegrid.sources.tables import SCHEMAS, read_table
from ridegrid.streaming.publish import FeedPublisher


def rows(df):
    """The rows of a small DataFrame as a multiset."""
    return Counter(tuple(r) for r in df.collect())


def as_records(messages, feed):
    """Messages as feed records, one record per message."""
    return messages.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.lit("shard-0").alias("shard_id"),
        F.col("ts").alias("arrival_ts"),
        F.lit(feed).alias("feed"),
        "payload",
    )


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_ping_messages_round_trip(spark, folder_name):
    pings = read_table(spark, data_folder(folder_name), "driver_pings")
    # Small messages and small buckets, so ticks split into several of each.
    messages = ping_messages(pings, max_entries=7, rows_per_group=40)
    sizes = messages.select(F.size(F.split(F.col("payload").cast("string"), ",")).alias("n"))
    assert sizes.where((F.col("n") < 1) | (F.col("n") > 7)).count() == 0
    decoded = decode_pings(as_records(messages, "pings"))
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0
    want = located_pings(pings).dropDuplicates(["ping_id"]).select("cell", "driver_id")
    assert rows(decoded.select("cell", "driver_id")) == rows(want)


def test_ping_message_order_and_time(spark):
    t = dt.datetime(2024, 3, 4, 8, 1, 0)
    data = [
        (3, t + dt.timedelta(seconds=5), 7, -73.99, 40.75),
        (1, t + dt.timedelta(seconds=5), 8, -73.98, 40.76),
        (2, t, 9, -73.97, 40.77),
        (2, t, 9, -73.97, 40.77),                               # redelivered copy
        (4, t + dt.timedelta(seconds=9), 7, float("nan"), 40.7),  # unusable point
        (5, t + dt.timedelta(minutes=10), 7, -73.99, 40.75),      # next tick
    ]
    pings = spark.createDataFrame(data, SCHEMAS["driver_pings"])
    out = {r["ts"]: r["payload"].decode() for r in ping_messages(pings).collect()}
    cells = {r["ping_id"]: r["cell"] for r in located_pings(pings).collect()}
    assert out == {
        t + dt.timedelta(seconds=5): f"{cells[2]};;;;9,{cells[1]};;;;8,{cells[3]};;;;7",
        t + dt.timedelta(minutes=10): f"{cells[5]};;;;7",
    }


def test_request_messages_round_trip(spark):
    requests = read_table(spark, data_folder("odd"), "ride_requests")
    decoded = decode_requests(as_records(encode_requests(requests), "requests"))
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0
    want = located_requests(requests).dropDuplicates(["request_id"]).select("ts", "cell")
    assert rows(decoded.select("ts", "cell")) == rows(want)


def test_trip_messages_are_made_where_the_routes_lie(spark):
    t = dt.datetime(2024, 3, 4, 8, 1, 0)
    trip = lambda i, km: (i, t, t + dt.timedelta(minutes=30), -73.99, 40.75, -73.95, 40.76, km)
    trips = spark.createDataFrame([trip(1, 5.0), trip(1, 5.0), trip(2, 8.0), trip(3, None)], SCHEMAS["trips"])
    walked = routes.walked_rows(routes.walked_routes(routes.route_steps(trips)))
    messages = encode_trips(walked)
    assert plan_of(messages).count("Exchange") == plan_of(walked).count("Exchange")
    cells = {r["trip_id"]: ",".join(r["cells"]) for r in routes.route_cell_counts(trips).collect()}
    assert {r["trip_id"]: r["payload"].decode() for r in messages.collect()} == {1: f"10.0;;;;{cells[1]}", 2: f"16.0;;;;{cells[2]}"}


def test_the_first_batch_is_shuffled_by_id_once(spark, tmp_path, monkeypatch):
    """Nothing was published before it, so only the encoder looks for copies, and without a sort."""
    t = dt.datetime(2024, 3, 4, 8, 1, 0)
    requests = spark.createDataFrame([(1, t, 1.0, 2.0), (1, t, 1.0, 2.0), (2, t, 1.0, None), (3, None, 1.0, 2.0)], SCHEMAS["ride_requests"])
    publisher, plans, append = FeedPublisher(spark, str(tmp_path)), [], FeedPublisher._append
    monkeypatch.setattr(FeedPublisher, "_append", lambda self, feed, messages, *rest: (plans.append(plan_of(messages)), append(self, feed, messages, *rest)))
    publisher.publish_requests(requests, 0)
    assert plans[0].count("Exchange") == 1
    assert plans[0].count("HashAggregate") == 2 and "SortAggregate" not in plans[0]
    assert [r["source_id"] for r in publisher.published().collect()] == [1]
