"""Pricing that goes on from a known state of the market.

The state after a tick is two small tables: ``drivers`` (driver_id, cell), where
every driver is, and ``backlog`` (cell, backlog), the requests still unserved.
Both enter the batch operators as rows at that tick whose own output is
dropped, so the same window expressions price a whole history and any later
part of it, and stopping at a tick and going on gives the rows of one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.defaults import SURGE_HI, SURGE_LO, TICK_SECONDS
from ridegrid.operators.supply import US, fill_supply, moves_from_ticks
from ridegrid.operators.surge import backlog_rows, backlog_states, market_events, surge_from_demand


@dataclass
class MarketState:
    """Driver cells (with the time of their last ping, if known) and unmet demand after the tick ``at_us``."""

    at_us: int
    drivers: DataFrame
    backlog: DataFrame | None = None


def after(df: DataFrame, state: MarketState | None) -> DataFrame:
    """The rows of ticks that come after the state."""
    return df if state is None else df.where(F.unix_micros("valid_from") > F.lit(state.at_us))


def with_opening_cells(ticks: DataFrame, state: MarketState | None) -> DataFrame:
    """Each driver's last cell per tick, with the opening cells as rows of the state's tick."""
    if state is None:
        return ticks
    ts = F.col("ts") if "ts" in state.drivers.columns else F.lit(None).cast("timestamp").alias("ts")
    opening = state.drivers.select("driver_id", F.timestamp_micros(F.lit(state.at_us)).alias("valid_from"), "cell", ts)
    return ticks.unionByName(opening)


def moves_after(ticks: DataFrame, state: MarketState | None, ttl_seconds: int | None = None, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Net driver moves per cell at the ticks after the state; ``ticks`` includes the opening cells."""
    return after(moves_from_ticks(ticks, ttl_seconds, tick_seconds), state)


def supply_after(ticks: DataFrame, state: MarketState | None, until, ttl_seconds: int | None = None, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Drivers per cell at every tick after the state; ``ticks`` includes the opening cells."""
    return after(fill_supply(moves_from_ticks(ticks, ttl_seconds, tick_seconds), until, tick_seconds), state)


def opening_events(state: MarketState) -> DataFrame:
    """The state as market events of its own tick: as many arrivals as leave its backlog behind."""
    supply = state.drivers.groupBy("cell").agg(F.count("*").alias("s"))
    backlog = state.backlog.groupBy("cell").agg(F.max("backlog").alias("b"))
    s, b = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in "sb")
    arrivals = F.when(b > 0, b + s).otherwise(F.lit(0).cast("long"))
    return supply.join(backlog, "cell", "full_outer").select("cell", F.lit(state.at_us).cast("long").alias("t"), arrivals.alias("a"), s.alias("d"))


def market_states(arrivals: DataFrame, moves: DataFrame, state: MarketState | None, until, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Supply, demand and backlog of every cell at each tick with an event, from arrivals and moves after the state."""
    events = market_events(arrivals, moves)
    if state is not None:
        events = events.unionByName(opening_events(state))
    return backlog_states(events, until, tick_seconds)


def surge_after(states: DataFrame, state: MarketState | None, tick_seconds: int = TICK_SECONDS, lo: float = SURGE_LO, hi: float = SURGE_HI) -> DataFrame:
    """Surge rows of the ticks after the state."""
    return surge_from_demand(after(backlog_rows(states, tick_seconds, only_demand=True), state), tick_seconds, lo, hi)


def closing_drivers(ticks: DataFrame) -> DataFrame:
    """(driver_id, cell, ts): every driver's latest cell and ping; ``ticks`` includes the opening cells."""
    latest = ticks.groupBy("driver_id").agg(F.max_by(F.struct("cell", "ts"), "valid_from").alias("x"))
    return latest.select("driver_id", "x.cell", "x.ts")


def closing_backlog(states: DataFrame, until_us: int, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(cell, backlog): unmet demand left after the last tick; what a cell's last event left drains until then."""
    latest = states.groupBy("cell").agg(F.max_by(F.struct("t", "supply", "backlog"), "t").alias("x"))
    quiet = F.floor((F.lit(until_us) - F.col("x.t")) / F.lit(tick_seconds * US)).cast("long")
    left = F.greatest(F.lit(0).cast("long"), F.col("x.backlog") - quiet * F.col("x.supply"))
    return latest.select("cell", left.alias("backlog")).where("backlog > 0")
