"""A market snapshot from a folder of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.defaults import MAX_STEPS, PRECISION
from ridegrid.functions.geohash import with_cell
from ridegrid.operators.congestion import congestion_band
from ridegrid.operators.routes import route_rows, route_steps
from ridegrid.operators.surge import surge_multiplier
from ridegrid.sources import csv_lines
from ridegrid.sources.quarantine import accepted, write_quarantine


def ingest_folder(spark: SparkSession, files: str, target: str) -> dict[str, DataFrame]:
    """Write the usable lines of each kind of file to a typed table, and the others with their reason to quarantine.

    File names start with ``requests-``, ``drivers-``, ``trips-`` or ``rawtrips-``; the dropoff
    points of the last, which have a header, count as drivers. Rejected lines
    keep their file name and line number.
    """
    lines = csv_lines.numbered_lines(spark, files)
    points = csv_lines.extract_driver_locations(lines)
    points = with_cell(points, "lat", "lon").withColumn("reject_reason", F.when(F.col("cell").isNull(), "invalid point"))
    parsed = {
        "requests": csv_lines.request_lines(lines),
        "drivers": csv_lines.driver_lines(lines).unionByName(points),
        # Each line is a trip of its own, also if others are equal.
        "trips": csv_lines.trip_lines(lines).withColumn("trip_id", F.monotonically_increasing_id()),
    }
    for name, rows in parsed.items():
        accepted(rows).drop("reject_reason").write.mode("overwrite").parquet(f"{target}/typed/{name}")
        write_quarantine(rows, f"{target}/quarantine/{name}")
    return {name: spark.read.parquet(f"{target}/typed/{name}") for name in parsed}


def market_snapshot(requests: DataFrame, drivers: DataFrame, trips: DataFrame, max_steps: int = MAX_STEPS, precision: int = PRECISION) -> DataFrame:
    """Demand, supply, surge, and the number and mean speed of passing trips for each cell with a request or a trip.

    Requests and drivers have no time, so all of them count at once.
    """
    demand = requests.groupBy("cell").agg(F.count("*").alias("demand"))
    supply = drivers.groupBy("cell").agg(F.count("*").alias("supply"))
    routes = route_rows(route_steps(trips, max_steps, precision), precision)
    speeds = routes.groupBy("cell").agg(F.count("*").alias("trips"), F.avg("speed_kmh").alias("avg_speed"))
    cells = demand.join(speeds, "cell", "full_outer").join(supply, "cell", "left").fillna(0, ["demand", "supply", "trips"])
    surge = F.when(F.col("demand") > 0, surge_multiplier(F.col("demand"), F.col("supply")))
    return cells.select("cell", "demand", "supply", surge.alias("surge"), "trips", "avg_speed", congestion_band(F.col("avg_speed")).alias("congestion"))


def market_from_csv_folder(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Load all CSV files of a folder into tables under ``target`` and show the market in each cell."""
    return market_snapshot(**ingest_folder(spark, files, target))
