"""Congestion: mean trip speed per cell and tick, banded LOW / MODERATE / HIGH."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.defaults import MAX_STEPS, PRECISION, SPEED_HIGH, SPEED_LOW, TICK_SECONDS
from ridegrid.functions.text import is_finite
from ridegrid.functions.time import valid_to
from ridegrid.operators.routes import route_rows, route_steps

# Map colours of the congestion bands.
BAND_COLOURS = {"HIGH": "red", "MODERATE": "blue", "LOW": "green"}


def congestion_band(speed: Column, rule: str = "legend", low: float = SPEED_LOW, high: float = SPEED_HIGH) -> Column:
    """Band of a mean speed; null when the speed is null, NaN or infinite.

    ``rule='legend'``: below ``low`` HIGH, ``low``..``high`` inclusive MODERATE,
    above ``high`` LOW.  ``rule='stored'`` is the legacy writer's rule: below
    ``low`` HIGH, exactly ``low`` MODERATE, above it LOW.
    """
    if rule == "legend":
        band = F.when(speed < low, "HIGH").when(speed <= high, "MODERATE").otherwise("LOW")
    elif rule == "stored":
        band = F.when(speed < low, "HIGH").when(speed == low, "MODERATE").otherwise("LOW")
    else:
        raise ValueError("rule must be 'legend' or 'stored'")
    return F.when(is_finite(speed), band)


def band_colour(band: Column) -> Column:
    expr = None
    for name, colour in BAND_COLOURS.items():
        expr = F.when(band == name, colour) if expr is None else expr.when(band == name, colour)
    return expr


def cell_speed_from_routes(routes: DataFrame) -> DataFrame:
    """(valid_from, cell, trips, speed_sum, avg_speed) from distinct (trip, cell) route rows.

    Partial aggregation combines a busy cell on the map side before the shuffle.
    """
    return (
        routes.groupBy("valid_from", "cell")
        .agg(F.count("*").alias("trips"), F.sum("speed_kmh").alias("speed_sum"))
        .withColumn("avg_speed", F.col("speed_sum") / F.col("trips"))
    )


def cell_speed(trips: DataFrame, max_steps: int = MAX_STEPS, precision: int = PRECISION) -> DataFrame:
    """Trip speeds per (tick of dropoff, route cell): count, sum and plain mean."""
    return cell_speed_from_routes(route_rows(route_steps(trips, max_steps, precision), precision))


def congestion_from_speeds(speeds: DataFrame, tick_seconds: int = TICK_SECONDS, rule: str = "legend") -> DataFrame:
    return speeds.select(
        "valid_from",
        valid_to(F.col("valid_from"), tick_seconds).alias("valid_to"),
        "cell",
        "avg_speed",
        congestion_band(F.col("avg_speed"), rule).alias("congestion"),
    )


def congestion_history(
    trips: DataFrame,
    max_steps: int = MAX_STEPS,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
    rule: str = "legend",
) -> DataFrame:
    """Congestion rows (valid_from, valid_to, cell, avg_speed, congestion)."""
    return congestion_from_speeds(cell_speed(trips, max_steps, precision), tick_seconds, rule)
