"""Surge pricing with carried-over demand.

For each cell and tick t, starting with no backlog:

    demand[t]  = backlog[t-1] + arrivals[t]
    backlog[t] = max(0, demand[t] - supply[t])
    surge[t]   = hi if supply[t] = 0 else clamp(demand[t] / supply[t], lo, hi)

The recurrence is Lindley's: with C the running sum of (arrivals - supply),
backlog = C - min(0, running min of C).  Only ticks where something happens in
a cell (requests arrive or drivers move) are rows of the window; the quiet
ticks in between have closed forms (supply is constant, backlog drains by
supply per tick) and are generated with ``sequence`` only where they emit a
row.  The cost therefore grows with events and output, not with cells x ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import PRECISION, SURGE_HI, SURGE_LO, TICK_SECONDS
from ridegrid.functions.time import to_timestamp_literal, valid_to
from ridegrid.operators.demand import located_requests, request_counts
from ridegrid.operators.supply import driver_ticks, last_tick, located_pings, moves_from_ticks
from ridegrid.operators.joins import shuffle_partitions

US = 1_000_000


def surge_multiplier(demand: Column, supply: Column, lo: float = SURGE_LO, hi: float = SURGE_HI) -> Column:
    """``hi`` when there are no drivers, else demand / supply clamped to [lo, hi]."""
    ratio = demand.cast("double") / supply.cast("double")
    return F.when(supply == 0, F.lit(hi)).otherwise(F.least(F.greatest(ratio, F.lit(lo)), F.lit(hi)))


def market_events(arrivals: DataFrame, moves: DataFrame) -> DataFrame:
    """(cell, t, a, d): arrivals and net driver moves per cell at ticks with either.

    Both inputs hold one row per (tick, cell); they are hash-partitioned on cell
    once, and the per-cell window that follows reuses that partitioning.
    """
    a = arrivals.select("cell", "valid_from", F.col("arrivals").cast("long").alias("a"), F.lit(0).cast("long").alias("d"))
    d = moves.select("cell", "valid_from", F.lit(0).cast("long").alias("a"), F.col("delta").cast("long").alias("d"))
    return (
        a.unionByName(d)
        .repartition(F.col("cell"))
        .groupBy("cell", "valid_from")
        .agg(F.sum("a").alias("a"), F.sum("d").alias("d"))
        .select("cell", F.unix_micros("valid_from").alias("t"), "a", "d")
    )


def backlog_states(events: DataFrame, until, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per event row: supply, backlog before and after, demand, and the quiet gap after it."""
    step = tick_seconds * US
    until_us = F.unix_micros(to_timestamp_literal(until))
    w = Window.partitionBy("cell").orderBy("t")
    s = events.where(F.col("t") <= until_us).withColumn("s", F.sum("d").over(w))
    s = (
        s.withColumn("prev_t", F.lag("t").over(w))
        .withColumn("prev_s", F.coalesce(F.lag("s").over(w), F.lit(0).cast("long")))
        .withColumn("next_t", F.coalesce(F.lead("t").over(w), until_us + F.lit(step)))
    )
    q = F.when(F.col("prev_t").isNull(), F.lit(0)).otherwise(
        F.floor((F.col("t") - F.col("prev_t")) / F.lit(step)).cast("long") - 1
    )
    s = s.withColumn("x", F.col("a") - F.col("s") - q * F.col("prev_s")).withColumn("c", F.sum("x").over(w))
    s = s.withColumn("pre", F.col("c") - F.col("a") + F.col("s"))
    s = s.withColumn("m", F.min(F.least("c", "pre")).over(w))
    s = s.withColumn("m_prev", F.lag("m").over(w))
    m_before = F.least(F.coalesce(F.col("m_prev"), F.lit(0).cast("long")), F.col("pre"))
    return s.select(
        "cell",
        "t",
        "next_t",
        F.col("a").alias("arrivals"),
        F.col("s").alias("supply"),
        (F.col("pre") - F.least(F.lit(0).cast("long"), m_before) + F.col("a")).alias("demand"),
        (F.col("c") - F.least(F.lit(0).cast("long"), F.col("m"))).alias("backlog"),
        (F.floor((F.col("next_t") - F.col("t")) / F.lit(step)).cast("long") - 1).alias("gap"),
    )


def backlog_rows(states: DataFrame, tick_seconds: int = TICK_SECONDS, only_demand: bool = False) -> DataFrame:
    """Expand event states into one row per tick: the event tick (k = 0) and the quiet ticks after it.

    One ``explode(sequence(0, n))`` produces both, so the upstream plan runs
    once.  With ``only_demand`` only quiet ticks with demand > 0 are generated,
    so a cell without backlog costs nothing between its events.
    """
    step = tick_seconds * US
    b = F.col("backlog")
    s = F.col("supply")
    zero = F.lit(0).cast("long")
    if only_demand:
        drain = F.when(s == 0, F.col("gap")).otherwise(F.least(F.col("gap"), F.ceil(b / s).cast("long")))
        n_quiet = F.when(b > 0, drain).otherwise(zero)
    else:
        n_quiet = F.col("gap")
    k = F.col("k")
    # An explicit partition count spreads the rows, busy cells included, before they multiply.
    states = states.repartition(shuffle_partitions(states), "cell", "t")
    rows = states.select(
        "cell", "t", "arrivals", "supply", "demand", "backlog",
        F.explode(F.sequence(zero, n_quiet)).alias("k"),
    ).select(
        F.timestamp_micros(F.col("t") + k * F.lit(step)).alias("valid_from"),
        "cell",
        F.when(k == 0, F.col("arrivals")).otherwise(zero).alias("arrivals"),
        "supply",
        F.when(k == 0, F.col("demand")).otherwise(F.greatest(zero, b - (k - 1) * s)).alias("demand"),
        F.when(k == 0, b).otherwise(F.greatest(zero, b - k * s)).alias("backlog"),
    )
    if only_demand:
        rows = rows.where(F.col("demand") > 0)
    return rows


def default_until(requests: DataFrame, pings: DataFrame, precision: int, tick_seconds: int):
    """Last tick of either input (one scalar)."""
    ticks = located_requests(requests, precision, tick_seconds).select("valid_from").unionByName(
        located_pings(pings, precision, tick_seconds).select("valid_from")
    )
    until = last_tick(ticks)
    return until if until is not None else "1970-01-01 00:00:00"


def market_events_from(arrivals: DataFrame, ticks: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Market events from arrivals per (tick, cell) and each driver's last cell per tick."""
    return market_events(arrivals, moves_from_ticks(ticks, None, tick_seconds))


def backlog_from(arrivals: DataFrame, ticks: DataFrame, until, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Every grid row (valid_from, cell, arrivals, supply, demand, backlog) from the per-tick inputs."""
    events = market_events_from(arrivals, ticks, tick_seconds)
    return backlog_rows(backlog_states(events, until, tick_seconds), tick_seconds)


def surge_from(
    arrivals: DataFrame,
    ticks: DataFrame,
    until,
    tick_seconds: int = TICK_SECONDS,
    lo: float = SURGE_LO,
    hi: float = SURGE_HI,
) -> DataFrame:
    """Surge rows from arrivals per (tick, cell) and each driver's last cell per tick (``driver_ticks``)."""
    events = market_events_from(arrivals, ticks, tick_seconds)
    rows = backlog_rows(backlog_states(events, until, tick_seconds), tick_seconds, only_demand=True)
    return surge_from_demand(rows, tick_seconds, lo, hi)


def demand_backlog(
    requests: DataFrame,
    pings: DataFrame,
    until=None,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """(valid_from, cell, arrivals, supply, demand, backlog) for every tick of every cell.

    The grid of a cell runs from its first tick with a request or a driver to
    ``until`` (inclusive; default the last tick of either input).
    """
    if until is None:
        until = default_until(requests, pings, precision, tick_seconds)
    return backlog_from(
        request_counts(requests, precision, tick_seconds), driver_ticks(pings, precision, tick_seconds), until, tick_seconds
    )


def surge_history(
    requests: DataFrame,
    pings: DataFrame,
    until=None,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
    lo: float = SURGE_LO,
    hi: float = SURGE_HI,
) -> DataFrame:
    """Surge rows (valid_from, valid_to, cell, demand, supply, surge) for ticks with demand > 0."""
    if until is None:
        until = default_until(requests, pings, precision, tick_seconds)
    return surge_from(
        request_counts(requests, precision, tick_seconds),
        driver_ticks(pings, precision, tick_seconds),
        until,
        tick_seconds,
        lo,
        hi,
    )


def surge_from_demand(rows: DataFrame, tick_seconds: int = TICK_SECONDS, lo: float = SURGE_LO, hi: float = SURGE_HI) -> DataFrame:
    return rows.select(
        "valid_from",
        valid_to(F.col("valid_from"), tick_seconds).alias("valid_to"),
        "cell",
        F.col("demand").cast("long").alias("demand"),
        F.col("supply").cast("long").alias("supply"),
        surge_multiplier(F.col("demand"), F.col("supply"), lo, hi).alias("surge"),
    )
