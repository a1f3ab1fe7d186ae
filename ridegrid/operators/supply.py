"""Driver supply: where each driver is, per tick, without a drivers x ticks grid.

A driver's cell at tick T is the cell of its latest usable ping with ts < T,
ordered by (ts, ping_id); drivers never expire unless a ttl is given.  Supply
per cell is built from signed moves (+1 into a cell, -1 out of it) and a
running sum per cell, so the work grows with pings and moves, not with
drivers x ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import PRECISION, TICK_SECONDS
from ridegrid.functions.geohash import cell_indices, code_to_cell, interleave, with_cell
from ridegrid.functions.time import tick_of, to_timestamp_literal
from ridegrid.operators.validate import usable_pings
from ridegrid.operators.joins import shuffle_partitions

US = 1_000_000


def located_pings(pings: DataFrame, precision: int = PRECISION, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Usable pings with their cell and tick."""
    df = usable_pings(pings).select(
        "ping_id", "ts", "driver_id", "lat", "lon", tick_of(F.col("ts"), tick_seconds).alias("valid_from")
    )
    return with_cell(df, "lat", "lon", "cell", precision)


def ping_order(ts: Column, ping_id: Column) -> Column:
    """A decimal that orders pings as (ts, ping_id) does: micro-seconds * 2^64 + (ping_id + 2^63).

    ``max_by`` over this fixed-width key and fixed-width values runs as a hash
    aggregation with a partial step before the shuffle; a struct key or a
    string value would make Spark sort every ping instead.
    """
    wide = "decimal(38,0)"
    shift = F.lit(str(2**64)).cast(wide)
    offset = F.lit(str(2**63)).cast(wide)
    return F.unix_micros(ts).cast(wide) * shift + (ping_id.cast(wide) + offset)


def latest_driver_cell(pings: DataFrame, as_of=None, precision: int = PRECISION) -> DataFrame:
    """Each driver's latest usable ping before ``as_of`` (all pings when None).

    The aggregation is partial on the map side, so a driver that sends a large
    share of all pings costs one row per partition before the shuffle.  The
    cell is computed from the winning point after the aggregation.
    """
    p = usable_pings(pings)
    if as_of is not None:
        p = p.where(F.col("ts") < to_timestamp_literal(as_of))
    o = ping_order(F.col("ts"), F.col("ping_id"))
    latest = p.groupBy("driver_id").agg(
        F.max("ts").alias("ts"),
        F.max_by("ping_id", o).alias("ping_id"),
        F.max_by("lat", o).alias("lat"),
        F.max_by("lon", o).alias("lon"),
    )
    return with_cell(latest, "lat", "lon", "cell", precision)


def supply_counts(pings: DataFrame, as_of=None, precision: int = PRECISION) -> DataFrame:
    """Drivers per cell, each counted once in its latest cell before ``as_of``."""
    return (
        latest_driver_cell(pings, as_of, precision)
        .groupBy("cell")
        .agg(F.count("*").alias("supply"))
    )


def driver_ticks(pings: DataFrame, precision: int = PRECISION, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(driver_id, valid_from, cell, ts): the last ping of each driver in each tick."""
    row, col = cell_indices(F.col("lat"), F.col("lon"), precision)
    p = usable_pings(pings).withColumn("valid_from", tick_of(F.col("ts"), tick_seconds))
    return last_ping_per_tick(p, interleave(row, col, 5 * precision), precision)


def last_ping_per_tick(pings: DataFrame, code: Column, precision: int = PRECISION) -> DataFrame:
    """(driver_id, valid_from, cell, ts) from pings with driver_id, valid_from, ts, ping_id and a cell code.

    ``code`` is the cell's integer geohash code; it travels through the
    aggregation in place of the text, which is made afterwards on one row per
    driver and tick.
    """
    p = pings.select(
        "driver_id",
        "valid_from",
        "ts",
        ping_order(F.col("ts"), F.col("ping_id")).alias("__order"),
        code.alias("__code"),
    )
    return (
        p.groupBy("driver_id", "valid_from")
        .agg(F.max_by("__code", "__order").alias("__code"), F.max("ts").alias("ts"))
        .select("driver_id", "valid_from", code_to_cell(F.col("__code"), precision).alias("cell"), "ts")
    )


def driver_moves(
    pings: DataFrame,
    ttl_seconds: int | None = None,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Net change of drivers per (valid_from, cell); rows with zero net change are dropped.

    Without a ttl a driver adds +1 to its new cell and -1 to its old one at the
    first tick where its cell changes.  With a ttl a driver also leaves its cell
    at the first tick more than ``ttl_seconds`` after its latest ping.  The
    window runs per driver over one row per tick with pings, so its size is
    bounded by the time span, however many pings a driver sends.
    """
    return moves_from_ticks(driver_ticks(pings, precision, tick_seconds), ttl_seconds, tick_seconds)


def moves_from_ticks(dt: DataFrame, ttl_seconds: int | None = None, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Net moves per (valid_from, cell) from (driver_id, valid_from, cell, ts) rows, one per driver and tick."""
    w = Window.partitionBy("driver_id").orderBy("valid_from")
    if ttl_seconds is None:
        prev = F.lag("cell").over(w)
        changes = dt.withColumn("prev", prev).where(
            F.col("prev").isNull() | (F.col("prev") != F.col("cell"))
        )
        deltas = changes.select(
            F.explode(
                F.array(
                    F.struct(F.col("valid_from"), F.col("cell"), F.lit(1).cast("long").alias("delta")),
                    F.struct(F.col("valid_from"), F.col("prev").alias("cell"), F.lit(-1).cast("long").alias("delta")),
                )
            ).alias("m")
        ).select("m.*").where(F.col("cell").isNotNull())
    else:
        expiry = tick_of(F.timestamp_micros(F.unix_micros("ts") + F.lit(int(ttl_seconds) * US)), tick_seconds)
        seg = dt.withColumn("next_tick", F.lead("valid_from").over(w)).withColumn(
            "end", F.least(F.coalesce(F.col("next_tick"), expiry), expiry)
        ).where(F.col("end") > F.col("valid_from"))
        deltas = seg.select(
            F.explode(
                F.array(
                    F.struct(F.col("valid_from"), F.col("cell"), F.lit(1).cast("long").alias("delta")),
                    F.struct(F.col("end").alias("valid_from"), F.col("cell"), F.lit(-1).cast("long").alias("delta")),
                )
            ).alias("m")
        ).select("m.*")
    return (
        deltas.groupBy("valid_from", "cell")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )


def fill_supply(moves: DataFrame, until, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Supply per (valid_from, cell) at every tick up to ``until`` from net moves.

    Each run of ticks between two changes of a cell is generated with
    ``sequence``; only ticks with supply > 0 are produced.
    """
    step = tick_seconds * US
    until_us = F.unix_micros(to_timestamp_literal(until))
    w = Window.partitionBy("cell").orderBy("t")
    runs = (
        moves.select("cell", F.unix_micros("valid_from").alias("t"), "delta")
        .where(F.col("t") <= until_us)
        .withColumn("supply", F.sum("delta").over(w))
        .withColumn("next_t", F.coalesce(F.lead("t").over(w), until_us + F.lit(step)))
        .where(F.col("supply") > 0)
    )
    # An explicit partition count spreads the rows before they multiply.
    ticks = runs.repartition(shuffle_partitions(runs), "cell", "t").select(
        F.explode(F.sequence(F.col("t"), F.col("next_t") - F.lit(step), F.lit(step))).alias("t"),
        "cell",
        F.col("supply").cast("long").alias("supply"),
    )
    return ticks.select(F.timestamp_micros("t").alias("valid_from"), "cell", "supply")


def last_tick(df: DataFrame, column: str = "valid_from"):
    """Greatest tick in a DataFrame (one scalar brought to the driver)."""
    return df.agg(F.max(column)).first()[0]


def supply_from_ticks(
    ticks: DataFrame,
    until,
    ttl_seconds: int | None = None,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Drivers per cell at every tick up to ``until`` from each driver's last cell per tick (``driver_ticks``)."""
    return fill_supply(moves_from_ticks(ticks, ttl_seconds, tick_seconds), until, tick_seconds)


def supply_by_tick(
    pings: DataFrame,
    until=None,
    ttl_seconds: int | None = None,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Drivers per cell at every tick from each driver's first tick to ``until``."""
    if until is None:
        until = last_tick(located_pings(pings, precision, tick_seconds))
        if until is None:
            until = "1970-01-01 00:00:00"
    moves = driver_moves(pings, ttl_seconds, precision, tick_seconds)
    return fill_supply(moves, until, tick_seconds)
