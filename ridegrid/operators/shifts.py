"""Driver shifts: runs of pings without a long pause.

A driver's pings are compared with the ones before them in blocks of one hour,
so a device that sends a large share of all pings is spread over many tasks.
Only the last ping of each block is ordered over a driver's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import PRECISION
from ridegrid.functions.distance import great_circle_km
from ridegrid.functions.geohash import cell_indices, interleave
from ridegrid.functions.time import duration_seconds
from ridegrid.operators.validate import usable_pings

BLOCK_SECONDS = 3600
US = 1_000_000


def driver_shifts(pings: DataFrame, gap="30 minutes", max_kmh: float = 200.0, precision: int = PRECISION) -> DataFrame:
    """(driver_id, started_at, ended_at, pings, cells, km, jumps): one row per shift.

    A shift ends where the next ping comes more than ``gap`` later. Steps faster
    than ``max_kmh`` are counted as jumps and add nothing to the distance.
    """
    gap_us = duration_seconds(gap) * US
    row, col = cell_indices(F.col("lat"), F.col("lon"), precision)
    p = usable_pings(pings).dropDuplicates(["ping_id"]).select(
        "driver_id", F.unix_micros("ts").alias("us"), "ping_id", "lat", "lon", interleave(row, col, 5 * precision).alias("code")
    )
    p = p.withColumn("block", F.floor(F.col("us") / F.lit(BLOCK_SECONDS * US)))
    here = F.struct("us", "ping_id", "lat", "lon")
    by_driver = Window.partitionBy("driver_id").orderBy("block")
    in_block = Window.partitionBy("driver_id", "block").orderBy("us", "ping_id")

    # The last ping before each block.
    blocks = p.groupBy("driver_id", "block").agg(F.max(here).alias("last"))
    before = blocks.select("driver_id", "block", F.lag("last").over(by_driver).alias("before"))
    steps = p.join(before, ["driver_id", "block"]).withColumn("prev", F.coalesce(F.lag(here).over(in_block), "before"))
    elapsed = F.col("us") - F.col("prev.us")
    starts = F.col("prev").isNull() | (elapsed > gap_us)
    steps = steps.withColumn("starts", starts).withColumn("start", F.max(F.when(starts, F.col("us"))).over(in_block))
    km = F.when(~F.col("starts"), great_circle_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon")))
    steps = steps.withColumn("step", km).withColumn("jump", F.col("step") > F.lit(max_kmh) * elapsed / F.lit(3600.0 * US))

    # Pings before the first start of a block belong to the latest start of an earlier block.
    parts = steps.groupBy("driver_id", "block", "start", "code").agg(
        F.max("us").alias("end"), F.count("*").alias("pings"), F.sum(F.when(~F.col("jump"), F.col("step"))).alias("km"), F.count_if("jump").alias("jumps")
    )
    earlier = by_driver.rowsBetween(Window.unboundedPreceding, -1)
    opened = parts.groupBy("driver_id", "block").agg(F.max("start").alias("latest"))
    opened = opened.select("driver_id", "block", F.max("latest").over(earlier).alias("carried"))
    cells = parts.join(opened, ["driver_id", "block"]).withColumn("start", F.coalesce("start", "carried")).groupBy("driver_id", "start", "code")
    cells = cells.agg(F.max("end").alias("end"), *(F.sum(c).alias(c) for c in ("pings", "km", "jumps")))
    return cells.groupBy("driver_id", "start").agg(
        F.max("end").alias("end"), F.sum("pings").alias("pings"), F.count("*").alias("cells"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), F.sum("jumps").alias("jumps")
    ).select("driver_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "pings", "cells", "km", "jumps")
