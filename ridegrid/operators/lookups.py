"""Point-in-time lookups and map layers over history tables.

A row is valid for [valid_from, valid_to).  Lookups compare against a typed
timestamp literal, so the predicate reaches the Parquet scan; on a
date-partitioned history the date predicate also prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.geohash import with_cell_box
from ridegrid.functions.text import is_finite
from ridegrid.functions.time import tick_at_or_before, to_timestamp_literal
from ridegrid.operators.cells import cover_regions
from ridegrid.operators.congestion import band_colour, congestion_band
from ridegrid.operators.demand import located_requests
from ridegrid.operators.joins import measured_small_side
from ridegrid.operators.weather import distinct_congestion, distinct_surge

GEOMETRY = ["lat", "lon", "south", "west", "north", "east"]


def _valid_at(history: DataFrame, t, max_validity_seconds: int | None = None) -> DataFrame:
    ts = to_timestamp_literal(t)
    df = history.where((F.col("valid_from") <= ts) & (ts < F.col("valid_to")))
    if max_validity_seconds is not None:
        lower = F.timestamp_micros(F.unix_micros(ts) - F.lit(max_validity_seconds * 1_000_000))
        df = df.where(F.col("valid_from") > lower)
        if "date" in history.columns:
            df = df.where(F.col("date").between(F.to_date(lower), F.to_date(ts)))
    return df


def surge_at(history: DataFrame, t, max_validity_seconds: int | None = None) -> DataFrame:
    """Surge rows valid at t (valid_from <= t < valid_to), one per (valid_from, cell).

    ``max_validity_seconds`` (when every row is valid for at most that long)
    adds a lower bound on valid_from, and on the date partition when present.
    """
    return distinct_surge(_valid_at(history, t, max_validity_seconds)).select(
        "valid_from", "valid_to", "cell", "demand", "supply", "surge"
    )


def congestion_at(history: DataFrame, t, max_validity_seconds: int | None = None) -> DataFrame:
    """Congestion rows valid at t, one per (valid_from, cell), unchanged."""
    return distinct_congestion(_valid_at(history, t, max_validity_seconds)).select(
        "valid_from", "valid_to", "cell", "avg_speed", "congestion"
    )


def latest_per_cell(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per cell with the values of its row with the greatest valid_from.

    Rows that share (cell, valid_from) are copies of one row, so each column
    is picked by its own ``max_by`` on valid_from.  With fixed-width columns
    (times and numbers) the aggregation hashes, with a partial step before the
    shuffle, instead of sorting the whole history.
    """
    picks = [
        (F.max("valid_from") if c == "valid_from" else F.max_by(c, "valid_from")).alias(c) for c in columns
    ]
    return df.groupBy("cell").agg(*picks).select("cell", *columns)


def two_decimals(x) -> F.Column:
    """Text with exactly two decimals, halves to even on the stored double."""
    return F.call_function("format_number", x, F.lit("0.00"))


def surge_layer(history: DataFrame, t, max_validity_seconds: int | None = None) -> DataFrame:
    """(cell, lat, lon, south, west, north, east, value) for the surge rows valid at t."""
    rows = latest_per_cell(surge_at(history, t, max_validity_seconds), ["valid_from", "surge"])
    return with_cell_box(rows, "cell").select("cell", *GEOMETRY, two_decimals(F.col("surge")).alias("value"))


def congestion_layer(history: DataFrame, t, max_validity_seconds: int | None = None) -> DataFrame:
    """(cell, geometry, avg_speed, band, colour) for finite congestion rows valid at t."""
    rows = congestion_at(history, t, max_validity_seconds).where(is_finite(F.col("avg_speed")))
    rows = latest_per_cell(rows, ["valid_from", "avg_speed"])
    return _congestion_shape(rows)


def _congestion_shape(rows: DataFrame) -> DataFrame:
    band = congestion_band(F.col("avg_speed"), "legend")
    return with_cell_box(rows, "cell").select(
        "cell", *GEOMETRY, "avg_speed", band.alias("band"), band_colour(band).alias("colour")
    )


def current_surge(history: DataFrame) -> DataFrame:
    """(cell, valid_from, valid_to, surge): the most recently written multiplier of every cell."""
    return latest_per_cell(history, ["valid_from", "valid_to", "surge"])


def latest_tick(history: DataFrame):
    """Greatest valid_from of a history (one scalar brought to the driver)."""
    return history.agg(F.max("valid_from")).first()[0]


def current_congestion(history: DataFrame) -> DataFrame:
    """Congestion rows at the latest tick of the history, one per cell.

    The latest tick is looked up first, so the row filter is a literal that
    reaches the scan (and prunes date partitions).
    """
    m = latest_tick(history)
    if m is None:
        return history.select("valid_from", "valid_to", "cell", "avg_speed", "congestion").limit(0)
    rows = history.where(F.col("valid_from") == F.lit(m))
    if "date" in history.columns:
        rows = rows.where(F.col("date") == F.to_date(F.lit(m)))
    return rows.dropDuplicates(["cell"]).select("valid_from", "valid_to", "cell", "avg_speed", "congestion")


def live_surge_layer(history: DataFrame, as_of=None) -> DataFrame:
    """Live surge layer: every cell's latest multiplier with geometry, text and staleness."""
    if as_of is None:
        as_of = history.agg(F.max("valid_to")).first()[0]
    cur = current_surge(history)
    return with_cell_box(cur, "cell").select(
        "cell",
        *GEOMETRY,
        two_decimals(F.col("surge")).alias("value"),
        (F.col("valid_to") < to_timestamp_literal(as_of) if as_of is not None else F.lit(False)).alias("stale"),
    )


def live_congestion_layer(history: DataFrame) -> DataFrame:
    """Live congestion layer from the latest tick: geometry, speed, band and colour."""
    rows = current_congestion(history).where(is_finite(F.col("avg_speed")))
    return _congestion_shape(rows.select("cell", "avg_speed"))


def map_state_at(surge_history: DataFrame, congestion_history: DataFrame, t) -> DataFrame:
    """One row per cell shown at t by either layer (full outer join on cell)."""
    s = surge_layer(surge_history, t).select("cell", "lat", "lon", F.col("value").alias("surge_value"))
    c = congestion_layer(congestion_history, t).select(
        "cell", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"), "avg_speed", "band"
    )
    j = s.join(c, "cell", "full_outer")
    return j.select(
        "cell",
        F.coalesce("lat", "c_lat").alias("lat"),
        F.coalesce("lon", "c_lon").alias("lon"),
        "surge_value",
        "avg_speed",
        "band",
    )


def iso_utc(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def surge_json(rows: DataFrame) -> DataFrame:
    """(cell, valid_from, json): surge rows as JSON objects with ISO-8601 UTC times."""
    obj = F.struct(
        iso_utc(F.col("valid_from")).alias("valid_from"),
        iso_utc(F.col("valid_to")).alias("valid_to"),
        F.col("cell"),
        F.col("demand"),
        F.col("supply"),
        F.col("surge"),
    )
    return rows.select("cell", "valid_from", F.to_json(obj).alias("json"))


def price_requests(requests: DataFrame, surge: DataFrame) -> DataFrame:
    """Every usable request with the surge row in force in its cell when it was made.

    The row's columns are null where no multiplier was in force. Rows of a
    history are valid for one tick, so they are found by equality.
    """
    made = located_requests(requests).select("request_id", "ts", "cell").distinct()
    made = made.withColumn("valid_from", tick_at_or_before(F.col("ts")))
    rows = surge.select("valid_from", "cell", "demand", "supply", "surge")
    priced = made.join(rows, ["valid_from", "cell"], "left")
    return priced.select("request_id", "ts", "cell", F.when(F.col("demand").isNotNull(), F.col("valid_from")).alias("valid_from"), "demand", "supply", "surge")


def viewport_states(boxes: DataFrame, surge: DataFrame, congestion: DataFrame) -> DataFrame:
    """Live surge and congestion of the cells of every viewport box at the box's own time.

    Surge is each cell's latest multiplier, however old. Speeds come from the
    latest tick with congestion rows only. The histories are searched once for
    each (cell, tick) that any box asks for, so many sessions watching one
    place cost no more than one.
    """
    cells = cover_regions(boxes.select("box_id", "ts", "south", "west", "north", "east").distinct(), carry=("ts",))
    cells = cells.withColumn("tick", tick_at_or_before(F.col("ts"))).drop("ts")
    asked = cells.select("cell", "tick").distinct()
    written = distinct_surge(surge).select("cell", F.col("valid_from").alias("tick"), F.struct(F.col("valid_from").alias("surge_from"), "surge").alias("row"))
    to_now = Window.partitionBy("cell").orderBy("tick").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = written.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    known = known.withColumn("row", F.last("row", ignorenulls=True).over(to_now)).where("asked and row is not null").select("cell", "tick", "row.*")

    # One row for each tick: the latest tick at or before it that has congestion rows.
    ticks = congestion.select(F.col("valid_from").alias("tick"), F.col("valid_from").alias("speed_from")).distinct()
    asked_ticks = asked.select("tick", F.lit(None).cast("timestamp").alias("speed_from")).distinct()
    latest = ticks.union(asked_ticks).groupBy("tick").agg(F.max("speed_from").alias("speed_from"))
    latest = latest.withColumn("speed_from", F.last("speed_from", ignorenulls=True).over(Window.orderBy("tick")))
    speeds = distinct_congestion(congestion).where(is_finite(F.col("avg_speed"))).select("cell", F.col("valid_from").alias("speed_from"), "avg_speed")
    speeds = asked.join(measured_small_side(latest), "tick").join(speeds, ["cell", "speed_from"]).select("cell", "tick", "avg_speed")

    state = known.join(speeds, ["cell", "tick"], "full")
    return cells.join(state, ["cell", "tick"]).select(
        "box_id", "cell", "surge_from", "surge", "avg_speed", congestion_band(F.col("avg_speed"), "legend").alias("congestion")
    )
