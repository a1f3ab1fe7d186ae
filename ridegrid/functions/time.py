"""Tick arithmetic.

Ticks are epoch-aligned UTC boundaries every ``tick_seconds``.  A row at time t
counts at the first tick T with T - interval <= t < T: the result computed at T
summarises what arrived before it and is valid for [T, T + interval).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.defaults import TICK_SECONDS


def tick_of(ts: Column, tick_seconds: int = TICK_SECONDS) -> Column:
    """First tick strictly after ts (integer micro-second arithmetic, exact)."""
    step = tick_seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def tick_at_or_after(ts: Column, tick_seconds: int = TICK_SECONDS) -> Column:
    """First tick T with T >= ts."""
    step = tick_seconds * 1_000_000
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(step))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + F.lit(step)))


def tick_at_or_before(ts: Column, tick_seconds: int = TICK_SECONDS) -> Column:
    """Last tick T with T <= ts."""
    step = tick_seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    """ts shifted by a whole number of seconds."""
    sec = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + sec.cast("long") * F.lit(1_000_000))


def ticks_between(start: Column, end: Column, tick_seconds: int = TICK_SECONDS) -> Column:
    """Number of ticks from start to end (both ticks)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(tick_seconds * 1_000_000)).cast("long")


def valid_to(valid_from: Column, tick_seconds: int = TICK_SECONDS) -> Column:
    """End of the validity interval that starts at valid_from."""
    return add_seconds(valid_from, tick_seconds)


def to_timestamp_literal(t) -> Column:
    """A timestamp parameter (datetime, ISO text or Column) as a typed Column."""
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        return F.lit(t).cast("timestamp")
    return F.lit(t).cast("timestamp")


def duration_seconds(d) -> int:
    """Seconds in a duration given as seconds, a timedelta or text like '30 minutes'."""
    import datetime as _dt

    if d is None:
        return None
    if isinstance(d, (int, float)):
        return int(d)
    if isinstance(d, _dt.timedelta):
        return int(d.total_seconds())
    amount, unit = str(d).strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * scale)
