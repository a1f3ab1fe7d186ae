"""Weather labels per tick and the market-by-weather report.

Each tick takes the label of the latest observation at or before it (an as-of
join).  Observations are first reduced to one label per tick, then each label
is spread over the ticks until the next labelled tick.  The ordering window runs
over that per-tick table, whose size is bounded by the number of ticks in the
span, never by the volume of market data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import TICK_SECONDS
from ridegrid.functions.text import is_finite, strip
from ridegrid.functions.time import tick_at_or_after, tick_at_or_before, to_timestamp_literal, valid_to
from ridegrid.operators.joins import measured_small_side

US = 1_000_000


def clean_observations(obs: DataFrame) -> DataFrame:
    """(obs_id, ts, weather): labels trimmed and upper-cased; null or empty labels dropped."""
    label = F.upper(strip(F.col("weather")))
    return obs.where(F.col("ts").isNotNull()).select("obs_id", "ts", label.alias("weather")).where(
        F.col("weather").isNotNull() & (F.col("weather") != "")
    )


def labelled_ticks(obs: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(t, weather): the latest observation per tick it first applies to (T >= ts)."""
    o = clean_observations(obs).withColumn("t", F.unix_micros(tick_at_or_after(F.col("ts"), tick_seconds)))
    latest = F.max_by("weather", F.struct("ts", "obs_id"))
    return o.groupBy("t").agg(latest.alias("weather"))


def weather_by_tick(obs: DataFrame, start=None, until=None, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(valid_from, weather) for every tick in [start, until] at or after the first observation."""
    step = tick_seconds * US
    o = clean_observations(obs)
    lt = labelled_ticks(obs, tick_seconds)
    start_us = F.unix_micros(to_timestamp_literal(start)) if start is not None else None
    if until is not None:
        until_us = F.unix_micros(to_timestamp_literal(until))
    else:
        until_us = F.unix_micros(tick_at_or_before(F.max("ts"), tick_seconds))
        until_us = F.lit(o.agg(until_us).first()[0])
    w = Window.orderBy("t")
    runs = lt.withColumn("next_t", F.coalesce(F.lead("t").over(w), until_us + F.lit(step)))
    lo = F.col("t") if start_us is None else F.greatest(F.col("t"), start_us)
    hi = F.least(F.col("next_t") - F.lit(step), until_us)
    runs = runs.where(lo <= hi)
    ticks = runs.select(F.explode(F.sequence(lo, hi, F.lit(step))).alias("t"), "weather")
    return ticks.select(F.timestamp_micros("t").alias("valid_from"), "weather")


def active_ticks(*histories: DataFrame) -> DataFrame:
    """Distinct valid_from values written by any of the given history tables."""
    ticks = None
    for h in histories:
        v = h.select("valid_from")
        ticks = v if ticks is None else ticks.unionByName(v)
    return ticks.distinct()


def weather_for_ticks(obs: DataFrame, ticks: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(valid_from, valid_to, weather) for the given ticks that have an observation at or before them."""
    bounds = ticks.agg(F.min("valid_from").alias("a"), F.max("valid_from").alias("b")).first()
    if bounds["a"] is None:
        return ticks.select("valid_from", valid_to(F.col("valid_from"), tick_seconds).alias("valid_to"), F.lit(None).cast("string").alias("weather")).limit(0)
    labels = weather_by_tick(obs, bounds["a"], bounds["b"], tick_seconds)
    return ticks.join(labels, "valid_from", "inner").select(
        "valid_from", valid_to(F.col("valid_from"), tick_seconds).alias("valid_to"), "weather"
    )


def active_weather(obs: DataFrame, surge: DataFrame, congestion: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Weather rows only for ticks that wrote a surge or a congestion row."""
    return weather_for_ticks(obs, active_ticks(surge, congestion), tick_seconds)


def distinct_surge(surge: DataFrame) -> DataFrame:
    return surge.dropDuplicates(["valid_from", "cell"])


def distinct_congestion(congestion: DataFrame) -> DataFrame:
    return congestion.dropDuplicates(["valid_from", "cell"])


def distinct_weather(weather: DataFrame) -> DataFrame:
    return weather.dropDuplicates(["valid_from"])


def surge_with_weather(surge: DataFrame, weather: DataFrame) -> DataFrame:
    """Surge rows of ticks that have a weather row, with its label (inner equi-join on valid_from).

    The weather side has one row per tick; it is measured and broadcast
    when under the bound, so the surge rows are not shuffled by tick.
    """
    w = measured_small_side(distinct_weather(weather).select("valid_from", "weather"))
    return distinct_surge(surge).join(w, "valid_from", "inner").select(
        "valid_from", "cell", "demand", "supply", "surge", "weather"
    )


def congestion_with_weather(congestion: DataFrame, weather: DataFrame) -> DataFrame:
    """Congestion rows of ticks that have a weather row, with its label (weather side measured and broadcast)."""
    w = measured_small_side(distinct_weather(weather).select("valid_from", "weather"))
    return distinct_congestion(congestion).join(w, "valid_from", "inner").select(
        "valid_from", "cell", "avg_speed", "weather"
    )


def market_by_weather(surge: DataFrame, weather: DataFrame) -> DataFrame:
    """(weather, avg_supply, avg_demand): plain means over surge rows per label."""
    return surge_with_weather(surge, weather).groupBy("weather").agg(
        F.avg(F.col("supply").cast("double")).alias("avg_supply"),
        F.avg(F.col("demand").cast("double")).alias("avg_demand"),
    )


def speed_by_weather(congestion: DataFrame, weather: DataFrame) -> DataFrame:
    """(weather, avg_speed): the plain mean of per-cell mean speeds per label (finite speeds)."""
    return (
        congestion_with_weather(congestion, weather)
        .where(is_finite(F.col("avg_speed")))
        .groupBy("weather")
        .agg(F.avg("avg_speed").alias("avg_speed"))
    )


def weather_impact(surge: DataFrame, congestion: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean supply, demand and speed per label found on both sides.

    Each side is aggregated first and the two small results are joined on the
    label; joining surge to congestion before aggregating would change both
    the population and the weights.
    """
    return market_by_weather(surge, weather).join(speed_by_weather(congestion, weather), "weather", "inner").select(
        "weather", "avg_supply", "avg_demand", "avg_speed"
    )


def weather_report_json(report: DataFrame) -> DataFrame:
    """(weather, json): one JSON object per report row."""
    return report.select(
        "weather",
        F.to_json(F.struct("weather", "avg_supply", "avg_demand", "avg_speed")).alias("json"),
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Reports with a time and a label; labels trimmed and upper-cased."""
    label = F.upper(strip(F.col("weather")))
    return reports.select("report_id", "ts", "arrival_ts", label.alias("weather")).where("ts is not null and weather != ''")


def labels_from_reports(reports: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """(valid_from, valid_to, weather, first_weather, settled_at) for every tick between the first and last report.

    ``weather`` is the label of the latest report up to the tick, and
    ``settled_at`` when that report arrived; ``first_weather`` is the label that
    was known at the tick. Reports are reduced to one row for each tick before
    they are put in order.
    """
    step = tick_seconds * US
    report = F.struct("ts", "report_id", "weather", "arrival_ts")
    from_tick = lambda ts: F.unix_micros(tick_at_or_after(ts, tick_seconds)).alias("t")
    r = clean_reports(reports)
    true = r.groupBy(from_tick(F.col("ts"))).agg(F.max(report).alias("final"))
    known = r.groupBy(from_tick(F.greatest("ts", "arrival_ts"))).agg(F.max(report).alias("first"))
    last = r.agg(F.unix_micros(tick_at_or_before(F.max("ts"), tick_seconds))).first()[0]
    w = Window.orderBy("t")
    ticks = true.join(known, "t", "full_outer").where(F.col("t") <= F.lit(last))
    runs = ticks.select("t", F.max("final").over(w).alias("final"), F.max("first").over(w).alias("first"), F.coalesce(F.lead("t").over(w), F.lit(last) + F.lit(step)).alias("next_t"))
    each = runs.select(F.explode(F.sequence("t", F.col("next_t") - F.lit(step), F.lit(step))).alias("t"), "final", "first")
    return each.select(
        F.timestamp_micros("t").alias("valid_from"),
        F.timestamp_micros(F.col("t") + F.lit(step)).alias("valid_to"),
        F.col("final.weather").alias("weather"),
        F.col("first.weather").alias("first_weather"),
        F.col("final.arrival_ts").alias("settled_at"),
    )
