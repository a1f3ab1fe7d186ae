"""Travel times from known traffic: along a trip's route, and from cell to cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import TICK_SECONDS
from ridegrid.functions.distance import great_circle_km
from ridegrid.functions.geohash import with_cell_box
from ridegrid.functions.text import is_finite
from ridegrid.functions.time import tick_at_or_before
from ridegrid.operators.cells import cell_neighbours
from ridegrid.operators.joins import measured_small_side
from ridegrid.storage import checkpoint_dir, stored


def estimate_trip_times(trips: DataFrame, routes: DataFrame, congestion: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(trip_id, pickup_ts, route_cells, known_cells, expected_hours, actual_hours) of every trip with a route.

    ``trips`` are accepted trips, ``routes`` their (trip_id, pickup_ts, cell) rows and
    ``congestion`` the history of mean speeds. Every cell of a route counts with
    the latest speed written by the time of the pickup; each cell with a known
    speed stands for an equal share of the distance.

    Speeds are looked up once per cell and tick, not per trip, so a busy pickup
    spot costs one row per tick in the window. Trips join once their cells are
    summed up, so the many route rows carry only what the lookup needs.
    """
    asked = routes.select("trip_id", "cell", tick_at_or_before(F.col("pickup_ts"), tick_seconds).alias("tick"))
    known = congestion.select("cell", F.col("valid_from").alias("tick"), "avg_speed", F.lit(False).alias("asked"))
    wanted = asked.select("cell", "tick").distinct().select("cell", "tick", F.lit(None).cast("double").alias("avg_speed"), F.lit(True).alias("asked"))
    latest = F.last("avg_speed", ignorenulls=True).over(Window.partitionBy("cell").orderBy("tick", "asked"))
    speeds = known.union(wanted).withColumn("speed", latest).where("asked").select("cell", "tick", F.when(F.col("speed") != 0, F.col("speed")).alias("speed"))
    one = asked.join(speeds, ["cell", "tick"]).groupBy("trip_id").agg(
        F.count("*").alias("route_cells"), F.count("speed").alias("known_cells"), F.sum(1 / F.col("speed")).alias("hours_per_km"),
    ).join(trips.select("trip_id", "pickup_ts", "distance_km", "hours"), "trip_id")
    expected = F.when(F.col("known_cells") > 0, F.col("distance_km") / F.col("known_cells") * F.col("hours_per_km"))
    return one.select("trip_id", "pickup_ts", "route_cells", "known_cells", expected.alias("expected_hours"), F.col("hours").alias("actual_hours"))


def latest_speeds(congestion: DataFrame) -> DataFrame:
    """(cell, speed): the last usable mean speed of every cell that can be driven through."""
    usable = is_finite(F.col("avg_speed")) & (F.col("avg_speed") > 0) & (F.col("cell") == F.lower("cell")) & (F.length("cell") == 6)
    return congestion.where(usable).groupBy("cell").agg(F.max_by("avg_speed", "valid_from").alias("speed"))


def reachable_cells(congestion: DataFrame, limit: float = 15.0) -> DataFrame:
    """(from_cell, to_cell, minutes): the quickest way between all cells at most ``limit`` minutes apart.

    Ways grow by one cell a round, and only those that got quicker go on, so the
    number of rounds follows the limit, not the size of the map.
    """
    checkpoint_dir(congestion.sparkSession)
    speeds = with_cell_box(latest_speeds(congestion)).where("lat is not null").select("cell", "speed", "lat", "lon").checkpoint()
    there = speeds.toDF("neighbour", "speed2", "lat2", "lon2")
    half = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) / 2
    moves = cell_neighbours(speeds).select("cell", "neighbour").join(speeds, "cell").join(there, "neighbour")
    moves = moves.select(F.col("cell").alias("to_cell"), F.col("neighbour").alias("next"), (60 * (half / F.col("speed") + half / F.col("speed2"))).alias("move"))
    moves = measured_small_side(moves.where(F.col("move") <= limit))
    ways = speeds.select(F.col("cell").alias("from_cell"), F.col("cell").alias("to_cell"), F.lit(0.0).alias("minutes"), F.lit(True).alias("quicker"))
    ways = stored(ways)
    while not ways.where("quicker").isEmpty():
        longer = ways.where("quicker").join(moves, "to_cell").select("from_cell", F.col("next").alias("to_cell"), (F.col("minutes") + F.col("move")).alias("minutes"))
        found = ways.select("from_cell", "to_cell", F.col("minutes").alias("old"), F.lit(None).cast("double").alias("new")).unionByName(
            longer.where(F.col("minutes") <= limit).select("from_cell", "to_cell", F.lit(None).cast("double").alias("old"), F.col("minutes").alias("new"))
        )
        best = found.groupBy("from_cell", "to_cell").agg(F.min("old").alias("old"), F.min("new").alias("new"))
        quicker = F.coalesce(F.col("new") < F.col("old"), F.col("old").isNull())
        ways = stored(best.select("from_cell", "to_cell", F.least("old", "new").alias("minutes"), quicker.alias("quicker")))
    return ways.drop("quicker")
