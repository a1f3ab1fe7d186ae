"""Grid tables: cell assignment, geometry, adjacency and region covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.geohash import (
    LAT_SPAN,
    LON_SPAN,
    axis_index,
    box_columns,
    cell_code,
    cell_from_indices,
    cell_from_indices_var,
    deinterleave,
    normalise_cell,
    split_bits,
    valid_point,
    with_cell,
    with_cell_box,
    with_cell_key,
)
from ridegrid.operators.joins import shuffle_partitions

# Offsets (dlat, dlon) of the 3x3 block around a cell, row by row from the north-west.
BLOCK_OFFSETS = [(dlat, dlon) for dlat in (1, 0, -1) for dlon in (-1, 0, 1)]
# The eight neighbours: the block without the cell itself.
RING_OFFSETS = [o for o in BLOCK_OFFSETS if o != (0, 0)]


def assign_cells(points: DataFrame, precision: int = 6, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every row with its geohash ``cell`` at ``precision`` (null for invalid points)."""
    return with_cell(points, lat, lon, "cell", precision)


def assign_cell_keys(points: DataFrame, bits: int = 52, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every row with its integer ``cell_key`` of ``bits`` interleaved bits."""
    return with_cell_key(points, lat, lon, "cell_key", bits)


def cell_geometry(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Geometry of the distinct cells: centre, exact bounds and half-sizes."""
    return with_cell_box(cells.select(cell).distinct(), cell).select(
        cell, "lat", "lon", "south", "west", "north", "east", "lat_err", "lon_err"
    )


def cell_key_geometry(keys: DataFrame, bits: int = 52, key: str = "cell_key") -> DataFrame:
    """Geometry of distinct integer cell keys of ``bits`` bits."""
    lat_bits, lon_bits = split_bits(bits)
    k = keys.select(key).where(F.col(key).isNotNull()).distinct()
    r, c = deinterleave(F.col(key), bits)
    k = k.withColumn("__r", r).withColumn("__c", c)
    box = box_columns(F.col("__r"), F.col("__c"), lat_bits, lon_bits)
    return k.select(key, *[v.alias(n) for n, v in box.items()])


def cell_neighbours(cells: DataFrame, offsets=None, include_self: bool = False, cell: str = "cell") -> DataFrame:
    """(cell, dlat, dlon, neighbour) for the distinct cells; no wrap at the poles or the antimeridian."""
    if offsets is None:
        offsets = BLOCK_OFFSETS if include_self else RING_OFFSETS
    base = cells.select(F.col(cell).alias("cell")).distinct()
    base = base.withColumn("__n", normalise_cell(F.col("cell"))).where(F.col("__n").isNotNull())
    total = F.length("__n") * 5
    base = base.withColumn("__lb", F.floor(total / 2).cast("int")).withColumn(
        "__ob", (total - F.floor(total / 2)).cast("int")
    )
    base = base.withColumn("__code", cell_code(F.col("__n")))
    r, c = deinterleave(F.col("__code"), F.col("__lb") + F.col("__ob"))
    base = base.withColumn("__r", r).withColumn("__c", c)
    lit_offsets = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon")) for a, b in offsets])
    x = base.select("cell", "__n", "__lb", "__ob", "__r", "__c", F.explode(lit_offsets).alias("o"))
    x = x.select(
        "cell", "__n", "__lb", "__ob",
        F.col("o.dlat").cast("int").alias("dlat"),
        F.col("o.dlon").cast("int").alias("dlon"),
        (F.col("__r") + F.col("o.dlat")).alias("__nr"),
        (F.col("__c") + F.col("o.dlon")).alias("__nc"),
    )
    rows = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__lb"))
    cols = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__ob"))
    in_range = (F.col("__nr") >= 0) & (F.col("__nr") < rows) & (F.col("__nc") >= 0) & (F.col("__nc") < cols)
    x = x.where(in_range)
    x = x.withColumn("__len", F.length("__n"))
    return x.select(
        "cell", "dlat", "dlon",
        cell_from_indices_var(F.col("__nr"), F.col("__nc"), F.col("__len")).alias("neighbour"),
    )


def cover_regions(boxes: DataFrame, precision: int = 6, carry: tuple[str, ...] = ()) -> DataFrame:
    """(box_id, cell) for every cell from each box's south-west corner cell to its north-east one.

    Columns of the boxes named in ``carry`` are kept in between.
    """
    lat_bits, lon_bits = split_bits(5 * precision)
    s, w, n, e = (F.col(c) for c in ("south", "west", "north", "east"))
    ok = (
        s.isNotNull() & w.isNotNull() & n.isNotNull() & e.isNotNull()
        & valid_point(s, w) & valid_point(n, e) & (s <= n) & (w <= e)
    )
    b = boxes.where(ok).select(
        "box_id", *carry,
        axis_index(s, lat_bits, LAT_SPAN).alias("r0"),
        axis_index(w, lon_bits, LON_SPAN).alias("c0"),
        axis_index(n, lat_bits, LAT_SPAN).alias("r1"),
        axis_index(e, lon_bits, LON_SPAN).alias("c1"),
    )
    b = b.select("box_id", *carry, "c0", "c1", F.explode(F.sequence("r0", "r1")).alias("r"))
    # Rows of cells are dealt out before they multiply, so a large box is spread too.
    b = b.repartition(shuffle_partitions(b), "box_id", "r")
    b = b.select("box_id", *carry, "r", F.explode(F.sequence("c0", "c1")).alias("c"))
    return b.select("box_id", *carry, cell_from_indices(F.col("r"), F.col("c"), precision).alias("cell"))
