"""Reports on the market, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import congestion, episodes, routes, shifts, summary, travel_times
from ridegrid.plans.jobs import compute_surge, walk_routes
from ridegrid.sources.tables import read_table
from ridegrid.storage import checkpoint_dir


def driver_shifts(spark: SparkSession, folder: str, gap="30 minutes", max_kmh: float = 200.0) -> DataFrame:
    """Time online, distance, cells and impossible jumps of every driver's shifts."""
    return shifts.driver_shifts(read_table(spark, folder, "driver_pings"), gap, max_kmh)


def surge_episodes(spark: SparkSession, folder: str, base: float = 1.0) -> DataFrame:
    """Shortages in the surge log: when each began and ended, how far it spread, and its peak."""
    return episodes.surge_episodes(read_table(spark, folder, "surge_log"), base)


def estimate_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel time of every trip by the traffic known when it set off, beside the time it took."""
    checkpoint_dir(spark)
    trips = read_table(spark, folder, "trips")
    walked = walk_routes(spark, folder, trips, time="pickup_ts")
    speeds = congestion.congestion_from_speeds(congestion.cell_speed_from_routes(walked))
    return travel_times.estimate_trip_times(routes.accepted_trips(trips), walked, speeds)


def reachable_cells(spark: SparkSession, folder: str, limit: float = 15.0) -> DataFrame:
    """How far a driver gets from each cell within ``limit`` minutes at the latest speeds."""
    return travel_times.reachable_cells(read_table(spark, folder, "congestion_log"), limit)


def market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, active drivers, surge, trips and speeds per day and area, with totals."""
    requests, pings, trips = (read_table(spark, folder, name) for name in ("ride_requests", "driver_pings", "trips"))
    return summary.market_report(requests, pings, routes.accepted_trips(trips), compute_surge(spark, folder))
