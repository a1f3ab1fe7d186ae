"""Geohash grid as Spark column expressions.

A cell of precision p splits 5p bits into floor(5p/2) latitude bits and the
rest longitude bits.  Bits alternate, longitude first, and every 5 bits name
one base-32 character.  Points on an edge belong to the south or west cell:

    index = max(0, ceil(v / (span / 2^n)) - 1 + 2^(n-1))

Everything here is a built-in expression (bit operators, ``conv``,
``translate``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-32 digits of the geohash alphabet, in value order (0..31).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The digits that conv(x, 10, 32) writes for the same values 0..31.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
# A cell name: 1 to 12 characters of the alphabet.
CELL_PATTERN = "^[0-9b-hjkmnp-z]{1,12}$"

LAT_SPAN = 180.0
LON_SPAN = 360.0

# Masks for spreading a 32-bit integer onto the even bits of a 64-bit one.
_SPREAD = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def split_bits(total_bits: int) -> tuple[int, int]:
    """(latitude bits, longitude bits) for an interleaved code of total_bits."""
    return total_bits // 2, total_bits - total_bits // 2


def axis_index(value: Column, bits: int, span: float) -> Column:
    """Grid index of a coordinate on an axis of 2^bits slots over [-span/2, span/2].

    The caller guards validity: ``greatest`` skips nulls.
    """
    if bits == 0:
        return F.lit(0).cast("long")
    width = span / (1 << bits)
    index = F.ceil(value / F.lit(width)).cast("long") - F.lit(1) + F.lit(1 << (bits - 1))
    # A step of a route may pass the edge of the grid; it stays in the last cell.
    return F.least(F.lit((1 << bits) - 1).cast("long"), F.greatest(F.lit(0).cast("long"), index)).cast("long")


def _spread(x: Column) -> Column:
    for shift, mask in _SPREAD:
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


# Masks for gathering the even bits of a 64-bit integer back into 32 bits.
_COMPACT = [
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
]


def _compact(x: Column) -> Column:
    x = x.bitwiseAND(F.lit(0x5555555555555555))
    for shift, mask in _COMPACT:
        x = F.shiftright(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def interleave(lat_idx: Column, lon_idx: Column, total_bits: int) -> Column:
    """Interleave the axis indices into one integer, longitude bit first (MSB)."""
    if total_bits % 2 == 0:
        return F.shiftleft(_spread(lon_idx), 1).bitwiseOR(_spread(lat_idx))
    return _spread(lon_idx).bitwiseOR(F.shiftleft(_spread(lat_idx), 1))


def deinterleave(code: Column, total_bits: Column | int) -> tuple[Column, Column]:
    """(lat_idx, lon_idx) of an interleaved code with total_bits bits."""
    tb = total_bits if isinstance(total_bits, Column) else F.lit(total_bits)
    odd = (tb % 2) == 1
    lat = F.when(odd, _compact(F.shiftright(code, 1))).otherwise(_compact(code))
    lon = F.when(odd, _compact(code)).otherwise(_compact(F.shiftright(code, 1)))
    return lat, lon


def valid_point(lat: Column, lon: Column) -> Column:
    """A point is usable when both coordinates are finite and in range, ends included."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def cell_indices(lat: Column, lon: Column, precision: int = 6) -> tuple[Column, Column]:
    """(row, column) grid indices of a point at a geohash precision."""
    lat_bits, lon_bits = split_bits(5 * precision)
    return axis_index(lat, lat_bits, LAT_SPAN), axis_index(lon, lon_bits, LON_SPAN)


def code_to_cell(code: Column, precision: int) -> Column:
    """Base-32 text of an interleaved code of 5 * precision bits."""
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.translate(digits, CONV_DIGITS, ALPHABET)


def interleave_var(lat_idx: Column, lon_idx: Column, total_bits: Column) -> Column:
    """Interleave axis indices when the number of bits is a column (cells of mixed length)."""
    even = F.shiftleft(_spread(lon_idx), 1).bitwiseOR(_spread(lat_idx))
    odd = _spread(lon_idx).bitwiseOR(F.shiftleft(_spread(lat_idx), 1))
    return F.when(total_bits % 2 == 0, even).otherwise(odd)


def cell_from_indices_var(row: Column, col: Column, length: Column) -> Column:
    """Geohash text of grid (row, column) for cells whose length is a column."""
    code = interleave_var(row, col, length * 5)
    digits = F.call_function("lpad", F.conv(code.cast("string"), 10, 32), length, F.lit("0"))
    return F.translate(digits, CONV_DIGITS, ALPHABET)


def cell_from_indices(row: Column, col: Column, precision: int = 6) -> Column:
    """Geohash text of the cell at grid (row, column)."""
    return code_to_cell(interleave(row, col, 5 * precision), precision)


def geohash(lat: Column, lon: Column, precision: int = 6) -> Column:
    """Geohash cell of a point, or null when the point is not valid."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    row, col = cell_indices(lat, lon, precision)
    return F.when(valid_point(lat, lon), cell_from_indices(row, col, precision))


def with_cell(
    df: DataFrame,
    lat: str,
    lon: str,
    out: str = "cell",
    precision: int = 6,
) -> DataFrame:
    """Add the geohash cell of (lat, lon) as column ``out`` (null for invalid points).

    The grid indices are projected first, so the bit interleaving works on
    column references instead of repeating the index arithmetic.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    r, c = f"__{out}_row", f"__{out}_col"
    row, col = cell_indices(F.col(lat), F.col(lon), precision)
    ok = valid_point(F.col(lat), F.col(lon))
    return (
        df.withColumn(r, F.when(ok, row))
        .withColumn(c, F.when(ok, col))
        .withColumn(out, cell_from_indices(F.col(r), F.col(c), precision))
        .drop(r, c)
    )


def with_cell_key(df: DataFrame, lat: str, lon: str, out: str = "cell_key", bits: int = 52) -> DataFrame:
    """Add the integer cell key of (lat, lon) with ``bits`` interleaved bits."""
    if not 1 <= bits <= 62:
        raise ValueError("bits must be between 1 and 62")
    lat_bits, lon_bits = split_bits(bits)
    r, c = f"__{out}_row", f"__{out}_col"
    ok = valid_point(F.col(lat), F.col(lon))
    return (
        df.withColumn(r, F.when(ok, axis_index(F.col(lat), lat_bits, LAT_SPAN)))
        .withColumn(c, F.when(ok, axis_index(F.col(lon), lon_bits, LON_SPAN)))
        .withColumn(out, interleave(F.col(r), F.col(c), bits))
        .drop(r, c)
    )


def with_cell_box(df: DataFrame, cell: str = "cell", prefix: str = "") -> DataFrame:
    """Add the exact box of a cell name: lat, lon, south, west, north, east, lat_err, lon_err.

    Cell text is matched case-insensitively; characters outside the alphabet give nulls.
    """
    n = f"__{cell}_norm"
    df = df.withColumn(n, normalise_cell(F.col(cell)))
    row, col, lat_bits, lon_bits = cell_to_indices(F.col(n))
    tmp = {"r": f"__{cell}_r", "c": f"__{cell}_c", "lb": f"__{cell}_lb", "ob": f"__{cell}_ob"}
    df = (
        df.withColumn(tmp["lb"], lat_bits)
        .withColumn(tmp["ob"], lon_bits)
        .withColumn("__code", cell_code(F.col(n)))
    )
    r, c = deinterleave(F.col("__code"), F.col(tmp["lb"]) + F.col(tmp["ob"]))
    df = df.withColumn(tmp["r"], r).withColumn(tmp["c"], c)
    box = box_columns(F.col(tmp["r"]), F.col(tmp["c"]), F.col(tmp["lb"]), F.col(tmp["ob"]))
    for name, expr in box.items():
        df = df.withColumn(prefix + name, expr)
    return df.drop(n, "__code", *tmp.values())


def cell_key(lat: Column, lon: Column, bits: int = 52) -> Column:
    """Integer cell key of ``bits`` interleaved bits, or null for an invalid point."""
    if not 1 <= bits <= 62:
        raise ValueError("bits must be between 1 and 62")
    lat_bits, lon_bits = split_bits(bits)
    row = axis_index(lat, lat_bits, LAT_SPAN)
    col = axis_index(lon, lon_bits, LON_SPAN)
    return F.when(valid_point(lat, lon), interleave(row, col, bits))


def normalise_cell(cell: Column) -> Column:
    """Lower-cased cell text, or null when it has characters outside the alphabet."""
    low = F.lower(cell)
    return F.when(low.rlike(CELL_PATTERN), low)


def cell_code(cell: Column) -> Column:
    """Interleaved integer of a normalised cell name."""
    return F.conv(F.translate(cell, ALPHABET, CONV_DIGITS), 32, 10).cast("long")


def cell_to_indices(cell: Column) -> tuple[Column, Column, Column, Column]:
    """(row, column, latitude bits, longitude bits) of a normalised cell name."""
    total = F.length(cell) * 5
    lat_bits = F.floor(total / 2).cast("int")
    lon_bits = (total - lat_bits).cast("int")
    row, col = deinterleave(cell_code(cell), total)
    return row, col, lat_bits, lon_bits


def box_columns(row: Column, col: Column, lat_bits: Column | int, lon_bits: Column | int) -> dict[str, Column]:
    """Exact box of grid slot (row, col): edges, centre and half-sizes."""
    lb = lat_bits if isinstance(lat_bits, Column) else F.lit(lat_bits)
    ob = lon_bits if isinstance(lon_bits, Column) else F.lit(lon_bits)
    height = F.lit(LAT_SPAN) / F.pow(F.lit(2.0), lb)
    width = F.lit(LON_SPAN) / F.pow(F.lit(2.0), ob)
    south = F.lit(-90.0) + row * height
    west = F.lit(-180.0) + col * width
    return {
        "lat": south + height / 2,
        "lon": west + width / 2,
        "south": south,
        "west": west,
        "north": south + height,
        "east": west + width,
        "lat_err": height / 2,
        "lon_err": width / 2,
    }
