"""Delivered CSV files, read as lines, parsed with built-in expressions.

Parsing lines (rather than using the CSV reader's permissive mode) keeps every
line addressable by (file_name, line_no), so each rejected line can be
quarantined with a reason.  Folders of real files are read as numbered lines
and parsed by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.defaults import PRECISION
from ridegrid.functions.geohash import valid_point, with_cell
from ridegrid.functions.text import first_reason, is_finite, parse_decimal, parse_timestamp, strip
from ridegrid.operators.joins import measured_small_side

# Split on commas outside double quotes.
QUOTED_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda f: strip(f))


def point_lines(lines: DataFrame, prefix: str, precision: int = PRECISION) -> DataFrame:
    """Parse 'lon,lat' lines of files whose name starts with ``prefix``."""
    df = lines.where(F.col("file_name").startswith(prefix)).withColumn("__f", _fields(F.col("text")))
    lon = parse_decimal(F.get(F.col("__f"), 0))
    lat = parse_decimal(F.get(F.col("__f"), 1))
    df = df.withColumn("__lon", lon).withColumn("__lat", lat)
    reason = first_reason(
        (F.size("__f") == 2, "expected 2 fields"),
        (F.col("__lon").isNotNull() & F.col("__lat").isNotNull(), "unparseable number"),
        (valid_point(F.col("__lat"), F.col("__lon")), "invalid point"),
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    df = df.select(
        "file_name", "line_no",
        F.when(ok, F.col("__lon")).alias("lon"),
        F.when(ok, F.col("__lat")).alias("lat"),
        "reject_reason",
    )
    return with_cell(df, "lat", "lon", "cell", precision).select(
        "file_name", "line_no", "lon", "lat", "cell", "reject_reason"
    )


def request_lines(lines: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Headerless request CSV lines (lon, lat) as points with cells, bad lines flagged."""
    return point_lines(lines, "requests-", precision)


def driver_lines(lines: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Headerless driver-location CSV lines (lon, lat) as points with cells, bad lines flagged."""
    return point_lines(lines, "drivers-", precision)


TRIP_FIELDS = ["pickup_ts", "dropoff_ts", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "distance_km"]


def trip_lines(lines: DataFrame) -> DataFrame:
    """Headerless 7-field trip CSV lines as typed trips with speed, bad lines flagged."""
    df = lines.where(F.col("file_name").startswith("trips-")).withColumn("__f", _fields(F.col("text")))
    def f(i):
        return F.get(F.col("__f"), i)

    parsed = {
        "pickup_ts": parse_timestamp(f(0)),
        "dropoff_ts": parse_timestamp(f(1)),
        "pickup_lon": parse_decimal(f(2)),
        "pickup_lat": parse_decimal(f(3)),
        "dropoff_lon": parse_decimal(f(4)),
        "dropoff_lat": parse_decimal(f(5)),
        "distance_km": parse_decimal(f(6)),
    }
    for name, expr in parsed.items():
        df = df.withColumn("__" + name, expr)
    def c(n):
        return F.col("__" + n)

    reason = first_reason(
        (F.size("__f") == 7, "expected 7 fields"),
        (c("pickup_ts").isNotNull() & c("dropoff_ts").isNotNull(), "bad timestamp"),
        (c("pickup_lon").isNotNull() & c("pickup_lat").isNotNull() & c("dropoff_lon").isNotNull()
         & c("dropoff_lat").isNotNull() & c("distance_km").isNotNull(), "unparseable number"),
        (valid_point(c("pickup_lat"), c("pickup_lon")), "invalid pickup point"),
        (valid_point(c("dropoff_lat"), c("dropoff_lon")), "invalid dropoff point"),
        (c("dropoff_ts") > c("pickup_ts"), "dropoff not after pickup"),
        (is_finite(c("distance_km")) & (c("distance_km") >= 0), "invalid distance"),
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    hours = (F.unix_millis(c("dropoff_ts")) - F.unix_millis(c("pickup_ts"))) / F.lit(3_600_000.0)
    return df.select(
        "file_name", "line_no",
        *[F.when(ok, c(n)).alias(n) for n in TRIP_FIELDS],
        F.when(ok, c("distance_km") / hours).alias("speed_kmh"),
        "reject_reason",
    )


def _unquote(field: Column) -> Column:
    s = strip(field)
    inner = F.regexp_replace(F.regexp_extract(s, r'^"(.*)"$', 1), '""', '"')
    return strip(F.when(s.rlike(r'^".*"$'), inner).otherwise(s))


def extract_driver_locations(lines: DataFrame) -> DataFrame:
    """Dropoff (lon, lat) of wide trip files with a header, chosen by column name.

    Line 1 of each file is its header.  The per-file header table has one row
    per file; it is measured and broadcast when under the bound, so the data
    lines are not shuffled by file.
    """
    raw = lines.where(F.col("file_name").startswith("rawtrips-"))
    def split(t):
        return F.transform(F.split(t, QUOTED_SPLIT, -1), _unquote)

    headers = raw.where(F.col("line_no") == 1).select(
        "file_name", split(F.col("text")).alias("h")
    ).select(
        "file_name",
        (F.array_position("h", "Dropoff_longitude") - 1).cast("int").alias("lon_pos"),
        (F.array_position("h", "Dropoff_latitude") - 1).cast("int").alias("lat_pos"),
    ).where((F.col("lon_pos") >= 0) & (F.col("lat_pos") >= 0))
    headers = measured_small_side(headers)
    data = raw.where(F.col("line_no") > 1).select("file_name", "line_no", split(F.col("text")).alias("f"))
    j = data.join(headers, "file_name", "inner")
    j = j.select(
        "file_name",
        "line_no",
        parse_decimal(F.get(F.col("f"), F.col("lon_pos"))).alias("lon"),
        parse_decimal(F.get(F.col("f"), F.col("lat_pos"))).alias("lat"),
    )
    return j.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))


def write_driver_csv(locations: DataFrame, target: str) -> None:
    """Write lon,lat lines without a header, longitude first."""
    locations.select("lon", "lat").write.mode("overwrite").option("header", False).csv(target)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, text) of all text files in a folder, large files read by many tasks.

    A generated id numbers the lines of each file block in order. What the
    earlier blocks of the file hold is added, which takes one row for each block.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
        F.monotonically_increasing_id().alias("id"),
    )
    blocks = raw.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = measured_small_side(blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift")))
    return raw.join(blocks, ["file_name", "block"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "text")
