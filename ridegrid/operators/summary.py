"""The market in figures per day and area, with totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.geohash import with_cell
from ridegrid.operators.demand import located_requests
from ridegrid.operators.supply import located_pings

#: Names a total over all days or areas.
ALL = "all"
DAY_US = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC date of a time as yyyy-MM-dd, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int")).cast("string")


def market_report(requests: DataFrame, pings: DataFrame, trips: DataFrame, surge: DataFrame, area_chars: int = 4) -> DataFrame:
    """(day, area, requests, drivers, avg_surge, trips, trip_km, avg_speed) per day and area and for all totals.

    ``trips`` are accepted trips with their speed, ``surge`` is a surge history. An
    area is named by the first ``area_chars`` characters of its cells. Items are
    reduced to one row per day and area (ids to one each) before the totals.
    """

    def placed(df: DataFrame, time: str) -> DataFrame:
        return df.withColumn("day", utc_day(F.col(time))).withColumn("area", F.substring("cell", 1, area_chars))

    def distinct_ids(df: DataFrame, ident: str, name: str) -> DataFrame:
        return placed(df, "ts").select("day", "area", ident).distinct().cube("day", "area").agg(F.count_distinct(ident).alias(name))

    driven = placed(with_cell(trips, "pickup_lat", "pickup_lon"), "pickup_ts").groupBy("day", "area")
    driven = driven.agg(F.count("*").alias("trips"), F.sum("distance_km").alias("km"), F.sum("speed_kmh").alias("speeds")).cube("day", "area")
    priced = placed(surge, "valid_from").groupBy("day", "area").agg(F.sum("surge").alias("surges"), F.count("surge").alias("rows")).cube("day", "area")
    parts = [
        distinct_ids(located_requests(requests), "request_id", "requests"),
        distinct_ids(located_pings(pings), "driver_id", "drivers"),
        driven.agg(F.sum("trips").alias("trips"), F.sum("km").alias("trip_km"), (F.sum("speeds") / F.sum("trips")).alias("avg_speed")),
        priced.agg((F.sum("surges") / F.sum("rows")).alias("avg_surge")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # Each figure comes from one part, so the greatest value is the only one.
    figures = rows.groupBy("day", "area").agg(*(F.max(c).alias(c) for c in ("requests", "drivers", "avg_surge", "trips", "trip_km", "avg_speed")))
    named = [F.coalesce(c, F.lit(ALL)).alias(c) for c in ("day", "area")]
    counted = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "drivers", "trips")}
    return figures.where("requests > 0 or drivers > 0 or trips > 0 or avg_surge is not null").select(
        *named, counted["requests"], counted["drivers"], "avg_surge", counted["trips"], F.coalesce("trip_km", F.lit(0.0)).alias("trip_km"), "avg_speed"
    )
