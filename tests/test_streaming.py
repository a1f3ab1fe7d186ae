"""Streams equal batch: many micro-batches, out-of-order rows, partial closes and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_folder
from ridegrid.operators import congestion as cong
from ridegrid.operators import surge as srg
from ridegrid.operators import weather as wx
from ridegrid.operators.demand import request_counts
from ridegrid.operators.supply import driver_moves
from ridegrid.sources.tables import SCHEMAS, read_table
from ridegrid.streaming.feed_intake import FeedIntake, decoded
from ridegrid.streaming.market import MarketStream
from ridegrid.streaming.sources import file_stream


def assert_same(got, want):
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def split_in_time(df, ts, root, name):
    """Write three files per table: early rows, a middle slice that also holds some
    early rows delivered late (still inside the lateness), and the rest."""
    lo, hi = df.agg(F.min(ts), F.max(ts)).first()
    b1 = lo + (hi - lo) / 3
    b2 = lo + 2 * (hi - lo) / 3
    early = F.col(ts) < F.lit(b1)
    held_back = early & (F.col(ts) >= F.lit(b1) - F.expr("INTERVAL 30 MINUTES")) & (F.hash(*df.columns) % 2 == 0)
    first = df.where(early & ~held_back)
    second = df.where((early & held_back) | ((F.col(ts) >= F.lit(b1)) & (F.col(ts) < F.lit(b2))))
    third = df.where(F.col(ts).isNull() | (F.col(ts) >= F.lit(b2)))
    folder = os.path.join(root, name)
    for i, part in enumerate([first, second, third]):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def part_stream(spark, folder, name, upto):
    """Stream over the first ``upto`` parts (later parts are added before a restart)."""
    return file_stream(spark, folder + "/part[0-" + str(upto - 1) + "]", SCHEMAS[name], 1)


def test_market_stream_equals_batch_across_restart(spark):
    src = data_folder("sf0.001")
    root = tempfile.mkdtemp(prefix="ridegrid-stream-")
    tables = {n: read_table(spark, src, n) for n in ("ride_requests", "driver_pings", "trips", "weather_obs")}
    ts = {"ride_requests": "ts", "driver_pings": "ts", "trips": "dropoff_ts", "weather_obs": "ts"}
    folders = {n: split_in_time(df, ts[n], root, n) for n, df in tables.items()}
    store = os.path.join(root, "store")

    def market():
        return MarketStream(spark, store, lateness="1 hour")

    first = market()
    closed = first.run_available({n: part_stream(spark, f, n, 2) for n, f in folders.items()}, flush=False)
    assert closed is not None
    # A new object over the same store resumes from the checkpoints and state tables.
    second = market()
    second.run_available({n: part_stream(spark, f, n, 3) for n, f in folders.items()}, flush=True)

    req, pings, trips = tables["ride_requests"], tables["driver_pings"], tables["trips"]
    assert_same(second.table("request_counts").read(), request_counts(req))
    assert_same(second.table("driver_moves").read(), driver_moves(pings))
    assert_same(second.table("surge").read(), srg.surge_history(req, pings))
    got = second.table("congestion").read()
    want = cong.congestion_history(trips)
    joined = got.join(want, ["valid_from", "cell"], "full_outer")
    assert joined.count() == want.count() == got.count()
    off = joined.where(F.abs(got.avg_speed - want.avg_speed) > 1e-9 * F.abs(want.avg_speed)).count()
    assert off == 0
    labels = wx.active_weather(
        tables["weather_obs"], srg.surge_history(req, pings), cong.congestion_history(trips)
    )
    assert_same(second.table("weather").read(), labels)
    # Every held-back row was inside the lateness.
    assert second.late_rows("ride_requests").count() == 0


def test_feed_intake_deduplicates_across_batches(spark):
    src = data_folder("odd")
    root = tempfile.mkdtemp(prefix="ridegrid-feed-")
    records = read_table(spark, src, "feed_records")
    # Every record is delivered twice, the copies in different files.
    records.coalesce(1).write.parquet(os.path.join(root, "in", "a"))
    records.coalesce(1).write.parquet(os.path.join(root, "in", "b"))
    intake = FeedIntake(spark, os.path.join(root, "store"))
    intake.run_available(file_stream(spark, os.path.join(root, "in", "*"), SCHEMAS["feed_records"], 1))
    got = intake.results()
    want = decoded(records)
    assert_same(got, want)
