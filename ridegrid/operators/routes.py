"""Trip routes on the grid.

``method='step'`` estimates a straight-line route the way the original app did:
from the pickup point, move towards the dropoff by fixed steps (0.0054 degrees
of latitude, 0.011 of longitude) on each axis that has not yet reached or
passed it, and collect the cell of every step.  The walk stops when a step
stays in the previous step's cell (the first step is exempt) or reaches the
dropoff cell.  Step positions are sums of the increments in order (a running
window sum), which is exactly repeated floating-point addition.

``method='grid'`` walks whole cells from the pickup cell to the dropoff cell,
both included, moving one row and/or column per step (closed form, no window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import MAX_STEPS, PRECISION, STEP_LAT, STEP_LON, TICK_SECONDS
from ridegrid.functions.geohash import LAT_SPAN, LON_SPAN, axis_index, cell_from_indices, split_bits
from ridegrid.functions.time import tick_of
from ridegrid.operators.joins import shuffle_partitions
from ridegrid.operators.validate import usable_trips


def accepted_trips(trips: DataFrame, tick_seconds: int = TICK_SECONDS, partitions: int | None = None) -> DataFrame:
    """Usable trips, one row per trip_id, with hours, speed_kmh and the dropoff tick.

    Deduplication aggregates partially, so copies of a trip are combined on
    the map side before the shuffle however many there are.  With
    ``partitions``, the distinct trips are then hash-partitioned on (trip_id,
    valid_from) into exactly that many partitions: the dropoff tick is fixed
    per trip, so this groups like trip_id, and the per-trip route window below
    runs on that partitioning.  Adaptive execution merges shuffle partitions by
    the bytes they hold, which would size them before the route expansion
    multiplies the rows; an explicit count is not merged.
    """
    hours = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / F.lit(3_600_000_000.0)
    t = (
        usable_trips(trips)
        .dropDuplicates(["trip_id"])
        .withColumn("hours", hours)
        .withColumn("speed_kmh", F.col("distance_km") / F.col("hours"))
        .withColumn("valid_from", tick_of(F.col("dropoff_ts"), tick_seconds))
    )
    if partitions is not None:
        t = t.repartition(partitions, "trip_id", "valid_from")
    return t


def trip_speed(trips: DataFrame) -> DataFrame:
    """(trip_id, dropoff_ts, hours, speed_kmh) for every accepted trip."""
    return accepted_trips(trips).select("trip_id", "dropoff_ts", "hours", "speed_kmh")


def route_steps(
    trips: DataFrame,
    max_steps: int = MAX_STEPS,
    precision: int = PRECISION,
    step_lat: float = STEP_LAT,
    step_lon: float = STEP_LON,
    tick_seconds: int = TICK_SECONDS,
    time: str = "dropoff_ts",
) -> DataFrame:
    """Step rows of every accepted trip: trip_id, k, row, col, too_long and trip columns.

    ``time`` names the one of the trip's times that its rows carry.

    Rows with ``too_long`` belong to trips whose walk does not end within
    ``max_steps`` steps; the caller quarantines them (one row per trip, k = 0).
    A trip expands to its number of steps (bounded by ``max_steps``) after the
    shuffle of the distinct trips, so that shuffle uses the configured
    partition count rather than one sized by the trips alone.
    """
    lat_bits, lon_bits = split_bits(5 * precision)
    t = accepted_trips(trips, tick_seconds, shuffle_partitions(trips))
    y1, x1, y2, x2 = (F.col(c) for c in ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"))
    n_est = F.greatest(F.ceil(F.abs(y2 - y1) / F.lit(step_lat)), F.ceil(F.abs(x2 - x1) / F.lit(step_lon))) + 2
    n = F.least(n_est.cast("long"), F.lit(max_steps + 1).cast("long"))
    t = t.select(
        "trip_id", "valid_from", time, "speed_kmh", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon",
        axis_index(y2, lat_bits, LAT_SPAN).alias("r2"),
        axis_index(x2, lon_bits, LON_SPAN).alias("c2"),
        F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("k"),
    )
    k = F.col("k")
    w = Window.partitionBy("trip_id", "valid_from").orderBy("k")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def upto(offset: int):
        return w.rowsBetween(Window.unboundedPreceding, offset)

    def inc(a, b, step):
        return F.when(k == 0, a).when(a < b, F.lit(step)).when(a > b, F.lit(-step)).otherwise(F.lit(0.0))

    # Positions of the unstopped walk after k, k - 1 and k - 2 steps.  Running
    # sums add the increments one by one in k order, so each is exactly the
    # repeated floating-point addition; all six share one window operator.
    s = t.select(
        "*",
        *[
            F.sum(inc(a, b, step)).over(upto(offset)).alias(f"{name}{axis}")
            for axis, a, b, step in (("lat", y1, y2, step_lat), ("lon", x1, x2, step_lon))
            for name, offset in (("u_", 0), ("p_", -1), ("q_", -2))
        ],
    )

    def moves(before, a, b):
        """Whether a step taken from position ``before`` moves the axis (it had not reached b)."""
        return ((a < b) & (before < b)) | ((a > b) & (before > b))

    axes = (("lat", y1, y2, lat_bits, LAT_SPAN, "row"), ("lon", x1, x2, lon_bits, LON_SPAN, "col"))
    for axis, a, b, _, _, _ in axes:
        s = s.withColumn(f"mv_{axis}", (k == 0) | moves(F.col(f"p_{axis}"), a, b)).withColumn(
            f"mvp_{axis}", (k == 1) | moves(F.col(f"q_{axis}"), a, b)
        )

    def reached(axis, a, b):
        """Where the axis stops: the last moved position (the walk is monotonic), or a when a == b."""
        v = F.when(F.col(f"mv_{axis}"), F.col(f"u_{axis}"))
        return F.when(a < b, F.max(v).over(whole)).when(a > b, F.min(v).over(whole)).otherwise(a)

    s = s.select("*", *[reached(axis, a, b).alias(f"end_{axis}") for axis, a, b, _, _, _ in axes])
    for axis, _, _, bits, span, index in axes:
        pos = F.when(F.col(f"mv_{axis}"), F.col(f"u_{axis}")).otherwise(F.col(f"end_{axis}"))
        prev_pos = F.when(F.col(f"mvp_{axis}"), F.col(f"p_{axis}")).otherwise(F.col(f"end_{axis}"))
        s = s.withColumn(index, axis_index(pos, bits, span)).withColumn(f"prev_{index}", axis_index(prev_pos, bits, span))
    same_prev = (k >= 1) & (F.col("row") == F.col("prev_row")) & (F.col("col") == F.col("prev_col"))
    s = s.withColumn("same_prev", same_prev)
    at_drop = (F.col("row") == F.col("r2")) & (F.col("col") == F.col("c2"))
    stop_back = (k >= 2) & F.col("same_prev")
    stop_here = (k >= 1) & at_drop
    s = s.select(
        "*",
        F.min(F.when(stop_back, k - 1).when(stop_here, k)).over(whole).alias("end"),
        F.min(F.when(stop_back | stop_here, k)).over(whole).alias("stop_k"),
    )
    return s.withColumn(
        "too_long", F.col("stop_k").isNull() | (F.col("stop_k") > F.lit(max_steps))
    ).select("trip_id", "valid_from", time, "speed_kmh", "k", "row", "col", "end", "same_prev", "too_long")


TOO_LONG = "route exceeds max_steps"


def _kept(steps: DataFrame) -> Column:
    k = F.col("k")
    return ~F.col("too_long") & (k <= F.col("end")) & ~((k >= 1) & F.col("same_prev"))


def _rejected(steps: DataFrame) -> Column:
    return F.col("too_long") & (F.col("k") == 0)


def route_rows(steps: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Distinct route cells of the trips that finished within the step limit."""
    return steps.where(_kept(steps)).select(
        "trip_id", "valid_from", "dropoff_ts", "speed_kmh", "k",
        cell_from_indices(F.col("row"), F.col("col"), precision).alias("cell"),
    )


def route_rejects(steps: DataFrame) -> DataFrame:
    """One row per trip whose route needs more than the step limit."""
    return steps.where(_rejected(steps)).select("trip_id", F.lit(TOO_LONG).alias("reject_reason"))


def walked_routes(steps: DataFrame, precision: int = PRECISION, time: str = "dropoff_ts") -> DataFrame:
    """Route rows and rejected trips together, so one pass over the steps yields both.

    (trip_id, valid_from, dropoff_ts, speed_kmh, k, cell, reject_reason): a
    row with a reason stands for a trip over the step limit and has no cell.
    ``time`` names the trip's time if the steps carry another.  Split it with ``walked_rows`` and ``walked_rejects``.
    """
    kept, rejected = _kept(steps), _rejected(steps)
    return steps.where(kept | rejected).select(
        "trip_id", "valid_from", time, "speed_kmh", "k",
        F.when(kept, cell_from_indices(F.col("row"), F.col("col"), precision)).alias("cell"),
        F.when(rejected, F.lit(TOO_LONG)).alias("reject_reason"),
    )


def walked_rows(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("reject_reason").isNull()).drop("reject_reason")


def walked_rejects(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("reject_reason").isNotNull()).select("trip_id", "reject_reason")


def route_cells(trips: DataFrame, max_steps: int = MAX_STEPS, precision: int = PRECISION) -> DataFrame:
    """(trip_id, cell): the distinct cells of each accepted trip's step route."""
    return route_rows(route_steps(trips, max_steps, precision), precision).select("trip_id", "cell")


def route_cell_counts(trips: DataFrame, max_steps: int = MAX_STEPS, precision: int = PRECISION) -> DataFrame:
    """(trip_id, cells, n_cells): sorted distinct route cells per trip.

    The grouping key is the window's partition key (valid_from is fixed per
    trip), so no new shuffle is needed; a group holds at most ``max_steps``
    cells.
    """
    rows = route_rows(route_steps(trips, max_steps, precision), precision)
    cells = F.array_sort(F.collect_list("cell")).alias("cells")
    return rows.groupBy("trip_id", "valid_from").agg(cells).select(
        "trip_id", "cells", F.size("cells").cast("long").alias("n_cells")
    )


def route_cells_grid(trips: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(trip_id, seq, cell): a connected walk of whole cells from pickup cell to dropoff cell.

    With n = max(|row change|, |column change|), step i sits at
    row0 + sign * floor(i * |row change| / n) (likewise for columns): each step
    moves to one of the 8 neighbours, never away from the dropoff, and stays in
    the box spanned by both ends.
    """
    lat_bits, lon_bits = split_bits(5 * precision)
    t = accepted_trips(trips).select(
        "trip_id",
        axis_index(F.col("pickup_lat"), lat_bits, LAT_SPAN).alias("r0"),
        axis_index(F.col("pickup_lon"), lon_bits, LON_SPAN).alias("c0"),
        axis_index(F.col("dropoff_lat"), lat_bits, LAT_SPAN).alias("r1"),
        axis_index(F.col("dropoff_lon"), lon_bits, LON_SPAN).alias("c1"),
    )
    dr = F.col("r1") - F.col("r0")
    dc = F.col("c1") - F.col("c0")
    t = t.withColumn("n", F.greatest(F.abs(dr), F.abs(dc)))
    # An explicit partition count isn't merged by size before the rows multiply.
    t = t.repartition(shuffle_partitions(trips), "trip_id")
    t = t.withColumn("seq", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"))))
    seq, n = F.col("seq"), F.col("n")

    def along(start, delta):
        frac = F.when(n == 0, F.lit(0)).otherwise(F.floor(seq * F.abs(delta) / n))
        return (start + F.signum(delta).cast("long") * frac).cast("long")

    return t.select(
        "trip_id",
        seq.cast("long").alias("seq"),
        cell_from_indices(along(F.col("r0"), dr), along(F.col("c0"), dc), precision).alias("cell"),
    )
