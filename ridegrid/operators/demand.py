"""Ride demand: request counts per cell and tick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.defaults import PRECISION, TICK_SECONDS
from ridegrid.functions.geohash import with_cell
from ridegrid.functions.time import add_seconds, tick_of, ticks_between, to_timestamp_literal
from ridegrid.operators.joins import measured_small_side, shuffle_partitions
from ridegrid.operators.validate import usable_requests


def located_requests(requests: DataFrame, precision: int = PRECISION, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Usable requests with their cell and tick."""
    df = usable_requests(requests).select(
        "request_id", "ts", "lat", "lon", tick_of(F.col("ts"), tick_seconds).alias("valid_from")
    )
    return with_cell(df, "lat", "lon", "cell", precision)


def request_counts(requests: DataFrame, precision: int = PRECISION, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(valid_from, cell, arrivals): distinct request ids per cell and tick.

    The distinct count aggregates on (tick, cell, request_id) before the shuffle,
    so a hot pickup spot is combined on the map side instead of landing whole
    in one task.
    """
    return (
        located_requests(requests, precision, tick_seconds)
        .groupBy("valid_from", "cell")
        .agg(F.count_distinct("request_id").alias("arrivals"))
    )


def forecast_demand(counts: DataFrame, learn_until=None, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(valid_from, cell, arrivals, forecast) for every tick after ``learn_until`` and every cell known by then.

    ``counts`` are request counts; ``learn_until`` is a tick, by default a day
    before the last one. The forecast is the cell's mean arrivals per tick times
    how busy that hour of the day is over all cells, both learned up to
    ``learn_until``.
    """
    first, last = counts.agg(F.min("valid_from"), F.max("valid_from")).first()
    first, last = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
    until = add_seconds(last, -86_400) if learn_until is None else to_timestamp_literal(learn_until)
    hour = F.pmod(F.floor(F.unix_micros("valid_from") / 3_600_000_000), F.lit(24)).alias("hour")
    learned = counts.where(F.col("valid_from") <= until)
    ticks = ticks_between(first, until, tick_seconds) + 1
    means = learned.groupBy("cell").agg((F.sum("arrivals") / ticks).alias("mean"))

    every = F.explode(F.sequence(F.lit(0).cast("long"), ticks - 1)).alias("k")
    span = counts.sparkSession.range(1).where(first <= until).select(every).select(add_seconds(first, F.col("k") * tick_seconds).alias("valid_from"))
    hours = span.groupBy(hour).agg(F.count("*").alias("ticks"))
    busy = learned.groupBy(hour).agg(F.sum("arrivals").alias("arrivals"))
    total = learned.agg(F.sum("arrivals")).first()[0] or 1
    factors = hours.join(busy, "hour", "left").select("hour", (F.coalesce("arrivals", F.lit(0)) / F.col("ticks") * ticks / F.lit(total)).alias("factor"))

    ahead = F.when(last > until, F.sequence(F.lit(1).cast("long"), F.greatest(ticks_between(until, last, tick_seconds), F.lit(1).cast("long"))))
    # Cells are dealt out before they multiply by the ticks.
    grid = means.repartition(shuffle_partitions(means), "cell", "mean").select("cell", "mean", F.explode(ahead).alias("k"))
    grid = grid.select("cell", "mean", add_seconds(until, F.col("k") * tick_seconds).alias("valid_from")).withColumn("hour", hour)
    out = grid.join(measured_small_side(factors), "hour", "left").join(counts.where(F.col("valid_from") > until), ["valid_from", "cell"], "left")
    return out.select("valid_from", "cell", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"), (F.col("mean") * F.coalesce("factor", F.lit(1.0))).alias("forecast"))
