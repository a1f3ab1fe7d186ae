"""Row checks for the three event tables.

Each check attaches ``reject_reason`` (null for a usable row) and passes the
input columns unchanged, so rejected rows can be quarantined instead of
silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.text import first_reason, is_finite


def point_checks(lat: Column, lon: Column, what: str = "point") -> list[tuple[Column, str]]:
    return [
        (lat.isNotNull() & lon.isNotNull(), f"{what}: missing coordinate"),
        (~F.isnan(lat) & ~F.isnan(lon), f"{what}: NaN coordinate"),
        (lat.between(-90.0, 90.0), f"{what}: latitude out of range"),
        (lon.between(-180.0, 180.0), f"{what}: longitude out of range"),
    ]


def request_reason() -> Column:
    return first_reason(
        (F.col("ts").isNotNull(), "missing ts"),
        *point_checks(F.col("lat"), F.col("lon")),
    )


def ping_reason() -> Column:
    return first_reason(
        (F.col("ts").isNotNull(), "missing ts"),
        (F.col("driver_id").isNotNull(), "missing driver_id"),
        *point_checks(F.col("lat"), F.col("lon")),
    )


def trip_reason() -> Column:
    dist = F.col("distance_km")
    return first_reason(
        (F.col("pickup_ts").isNotNull(), "missing pickup_ts"),
        (F.col("dropoff_ts").isNotNull(), "missing dropoff_ts"),
        (F.col("dropoff_ts") > F.col("pickup_ts"), "dropoff not after pickup"),
        *point_checks(F.col("pickup_lat"), F.col("pickup_lon"), "pickup"),
        *point_checks(F.col("dropoff_lat"), F.col("dropoff_lon"), "dropoff"),
        (dist.isNotNull(), "missing distance"),
        (is_finite(dist), "non-finite distance"),
        (dist >= 0, "negative distance"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Ride requests with ``reject_reason``; every input row is kept."""
    return requests.withColumn("reject_reason", request_reason())


def validate_pings(pings: DataFrame) -> DataFrame:
    """Driver pings with ``reject_reason``; every input row is kept."""
    return pings.withColumn("reject_reason", ping_reason())


def validate_trips(trips: DataFrame) -> DataFrame:
    """Trips with ``reject_reason``: bad times, points or distances (zero distance is kept)."""
    return trips.withColumn("reject_reason", trip_reason())


def usable_requests(requests: DataFrame) -> DataFrame:
    return requests.where(request_reason().isNull())


def usable_pings(pings: DataFrame) -> DataFrame:
    return pings.where(ping_reason().isNull())


def usable_trips(trips: DataFrame) -> DataFrame:
    return trips.where(trip_reason().isNull())
