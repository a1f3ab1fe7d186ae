"""Input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RIDE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

DRIVER_PINGS = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("dropoff_ts", T.TimestampType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("weather", T.StringType()),
])

SURGE_HISTORY = T.StructType([
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("cell", T.StringType()),
    T.StructField("demand", T.LongType()),
    T.StructField("supply", T.LongType()),
    T.StructField("surge", T.DoubleType()),
])

CONGESTION_HISTORY = T.StructType([
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("cell", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("congestion", T.StringType()),
])

WEATHER_HISTORY = T.StructType([
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("weather", T.StringType()),
])

FEED_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

MAP_BOXES = T.StructType([
    T.StructField("box_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
])

OPENING_DRIVERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("cell", T.StringType()),
])

OPENING_BACKLOG = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("backlog", T.LongType()),
])

WEATHER_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("weather", T.StringType()),
])

STREAM_ARRIVALS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SCHEMAS = {
    "ride_requests": RIDE_REQUESTS,
    "driver_pings": DRIVER_PINGS,
    "trips": TRIPS,
    "weather_obs": WEATHER_OBS,
    "weather_log": WEATHER_HISTORY,
    "surge_log": SURGE_HISTORY,
    "congestion_log": CONGESTION_HISTORY,
    "feed_records": FEED_RECORDS,
    "raw_lines": RAW_LINES,
    "map_boxes": MAP_BOXES,
    "opening_drivers": OPENING_DRIVERS,
    "opening_backlog": OPENING_BACKLOG,
    "weather_reports": WEATHER_REPORTS,
    "stream_arrivals": STREAM_ARRIVALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
