"""Surge episodes: surging cells that touch in space or time, joined into one event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import SURGE_LO, TICK_SECONDS
from ridegrid.functions.text import is_finite
from ridegrid.operators.cells import cell_neighbours
from ridegrid.operators.components import connected
from ridegrid.operators.joins import measured_small_side
from ridegrid.operators.weather import distinct_surge
from ridegrid.storage import checkpoint_dir


def surge_episodes(surge: DataFrame, base: float = SURGE_LO, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(started_at, first_cell, ended_at, cells, ticks, peak_surge, peak_unserved): one row per episode.

    A cell surges at a tick while its multiplier is above ``base``. Successive
    ticks of one cell are first joined into runs, so only runs are nodes of the
    graph, linked where neighbouring cells surge at the same tick.
    """
    checkpoint_dir(surge.sparkSession)
    hot = distinct_surge(surge).where(is_finite(F.col("surge")) & (F.col("surge") > base))
    by_cell = Window.partitionBy("cell").orderBy("valid_from")
    us = F.unix_micros("valid_from")
    new = F.coalesce(us - F.lag(us).over(by_cell) != tick_seconds * 1_000_000, F.lit(True))
    hot = hot.withColumn("starts", F.when(new, us)).withColumn("run", F.struct(F.max("starts").over(by_cell).alias("start"), "cell"))
    unserved = F.greatest(F.lit(0).cast("long"), F.col("demand") - F.col("supply"))
    hot = hot.select("valid_from", "valid_to", "cell", "surge", unserved.alias("unserved"), "run").checkpoint()

    written = hot.select("cell").distinct().where(F.col("cell") == F.lower("cell"))
    # Each pair of neighbours once: from the cell that comes first in the text order.
    sides = cell_neighbours(written).where("cell < neighbour").select("cell", "neighbour")
    sides = measured_small_side(sides.join(written.toDF("neighbour"), "neighbour", "left_semi"))
    at = hot.select("valid_from", "cell", F.col("run").alias("a")).join(sides, "cell")
    links = at.join(hot.select("valid_from", F.col("cell").alias("neighbour"), F.col("run").alias("b")), ["valid_from", "neighbour"])
    found = connected(links.select("a", "b").distinct()).withColumnRenamed("node", "run")
    rows = hot.join(found, "run", "left").withColumn("episode", F.coalesce("component", "run"))

    ticks = rows.groupBy("episode", "valid_from").agg(
        F.max("valid_to").alias("valid_to"), F.min("cell").alias("cell"), F.max("surge").alias("surge"), F.sum("unserved").alias("unserved")
    )
    episodes = ticks.groupBy("episode").agg(
        F.min(F.struct("valid_from", "cell")).alias("first"), F.max("valid_to").alias("ended_at"), F.count("*").alias("ticks"),
        F.max("surge").alias("peak_surge"), F.max("unserved").alias("peak_unserved"),
    )
    spread = rows.select("episode", "cell").distinct().groupBy("episode").agg(F.count("*").alias("cells"))
    return episodes.join(spread, "episode").select(
        F.col("first.valid_from").alias("started_at"), F.col("first.cell").alias("first_cell"), "ended_at", "cells", "ticks", "peak_surge", "peak_unserved"
    )
