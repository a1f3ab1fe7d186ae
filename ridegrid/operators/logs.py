"""Checks and compaction of stored history logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.defaults import SURGE_HI, SURGE_LO
from ridegrid.operators.congestion import congestion_band
from ridegrid.operators.surge import surge_multiplier
from ridegrid.operators.weather import distinct_congestion, distinct_surge, distinct_weather


def congestion_level(congestion: DataFrame, rule: str = "legend") -> DataFrame:
    """(valid_from, cell, avg_speed, stored, level): each stored mean speed banded by ``rule``."""
    return distinct_congestion(congestion).select(
        "valid_from",
        "cell",
        "avg_speed",
        F.col("congestion").alias("stored"),
        congestion_band(F.col("avg_speed"), rule).alias("level"),
    )


def congestion_band_changes(congestion: DataFrame) -> DataFrame:
    """Rows whose stored band differs from the legend band (exact text comparison)."""
    lv = congestion_level(congestion, "legend")
    return lv.where(F.col("level").isNotNull() & ~F.col("level").eqNullSafe(F.col("stored")))


def check_surge_multiplier(surge: DataFrame, lo: float = SURGE_LO, hi: float = SURGE_HI) -> DataFrame:
    """Recomputed multiplier next to the stored one for every row with demand > 0."""
    s = distinct_surge(surge).where(F.col("demand") > 0)
    s = s.withColumn("recomputed", surge_multiplier(F.col("demand"), F.col("supply"), lo, hi))
    return s.select(
        "valid_from",
        "cell",
        "demand",
        "supply",
        F.col("surge").alias("stored"),
        F.col("recomputed").alias("surge"),
        F.coalesce(
            F.abs(F.col("surge") - F.col("recomputed")) <= F.lit(1e-9) * F.col("recomputed"), F.lit(False)
        ).alias("matches"),
    )


def compact_surge(surge: DataFrame) -> DataFrame:
    return distinct_surge(surge).select("valid_from", "valid_to", "cell", "demand", "supply", "surge")


def compact_congestion(congestion: DataFrame) -> DataFrame:
    return distinct_congestion(congestion).select("valid_from", "valid_to", "cell", "avg_speed", "congestion")


def compact_weather(weather: DataFrame) -> DataFrame:
    return distinct_weather(weather).select("valid_from", "valid_to", "weather")
