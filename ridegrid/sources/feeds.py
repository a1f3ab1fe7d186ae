"""Feed messages: decoding raw stream records and encoding tables into messages.

Message formats (UTF-8 text):

* requests: ``<cell>``
* pings:    ``<cell>;;;;<driver_id>`` entries joined by ``,`` (many per message)
* trips:    ``<speed>;;;;<cell>,<cell>,...``

Records carry no event time; ``ts`` is the envelope's arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.defaults import FEED_DELIMITER, MAX_PINGS_PER_MESSAGE, PRECISION, TICK_SECONDS
from ridegrid.functions.text import is_finite, parse_decimal, parse_long, strip
from ridegrid.operators.joins import measured_small_side
from ridegrid.operators.validate import usable_pings, usable_requests

SIX_CELL = "^[0-9b-hjkmnp-z]{6}$"
_DELIM = FEED_DELIMITER


def _records(feed_records: DataFrame, feed: str) -> DataFrame:
    """Records of one feed, a redelivered record_id once."""
    return feed_records.where(F.col("feed") == feed).dropDuplicates(["record_id"])


def _text(payload: Column) -> Column:
    """The payload as text, or null when it is not valid UTF-8."""
    s = payload.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def clean_cell(text: Column) -> Column:
    """A trimmed, lower-cased 6-character cell name, or null."""
    c = F.lower(strip(text))
    return F.when(c.rlike(SIX_CELL), c)


def decode_requests(feed_records: DataFrame) -> DataFrame:
    """(record_id, ts, cell, reject_reason): one request per message."""
    r = _records(feed_records, "requests").withColumn("__t", _text(F.col("payload")))
    cell = clean_cell(F.col("__t"))
    reason = (
        F.when(F.col("__t").isNull(), "invalid UTF-8")
        .when(strip(F.col("__t")) == "", "empty payload")
        .when(F.lower(strip(F.col("__t"))) == "null", "null cell")
        .when(cell.isNull(), "not a cell")
    )
    return r.select("record_id", F.col("arrival_ts").alias("ts"), cell.alias("cell"), reason.alias("reject_reason"))


def decode_pings(feed_records: DataFrame) -> DataFrame:
    """(record_id, pos, ts, cell, driver_id, reject_reason): one row per non-empty entry.

    An empty or non-UTF-8 payload gives one rejected row at pos 0.  Within a
    record, later entries win for a driver (higher pos).
    """
    r = _records(feed_records, "pings").withColumn("__t", _text(F.col("payload")))
    entries = F.filter(F.split(F.coalesce(F.col("__t"), F.lit("")), ",", -1), lambda e: strip(e) != "")
    r = r.withColumn("__e", entries)
    bad = r.where(F.size("__e") == 0).select(
        "record_id",
        F.lit(0).cast("long").alias("pos"),
        F.col("arrival_ts").alias("ts"),
        F.lit(None).cast("string").alias("cell"),
        F.lit(None).cast("long").alias("driver_id"),
        F.when(F.col("__t").isNull(), "invalid UTF-8").otherwise("empty payload").alias("reject_reason"),
    )
    ex = r.where(F.size("__e") > 0).select("record_id", "arrival_ts", F.posexplode("__e").alias("pos", "entry"))
    parts = F.split(F.col("entry"), _DELIM, -1)
    ex = ex.withColumn("__p", parts)
    cell = clean_cell(F.get(F.col("__p"), 0))
    driver = parse_long(strip(F.coalesce(F.get(F.col("__p"), 1), F.lit(""))))
    reason = (
        F.when(F.size("__p") != 2, "malformed entry")
        .when(cell.isNull(), "bad cell")
        .when(driver.isNull(), "bad driver_id")
    )
    ex = ex.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    good = ex.select(
        "record_id",
        F.col("pos").cast("long").alias("pos"),
        F.col("arrival_ts").alias("ts"),
        F.when(ok, cell).alias("cell"),
        F.when(ok, driver).alias("driver_id"),
        "reject_reason",
    )
    return good.unionByName(bad)


def decode_trips(feed_records: DataFrame) -> DataFrame:
    """(record_id, ts, cell, speed_kmh, reject_reason): one row per distinct valid route cell.

    A bad cell rejects only itself; a bad speed or a route with no valid cell
    gives one row with null cell and speed and a reason.
    """
    r = _records(feed_records, "trips").withColumn("__t", _text(F.col("payload")))
    parts = F.split(F.coalesce(F.col("__t"), F.lit("")), _DELIM, 2)
    r = r.withColumn("__p", parts)
    speed = parse_decimal(strip(F.get(F.col("__p"), 0)))
    r = r.withColumn("__s", speed)
    cells = F.array_distinct(
        F.filter(
            F.transform(F.split(F.coalesce(F.get(F.col("__p"), 1), F.lit("")), ",", -1), lambda c: clean_cell(c)),
            lambda c: c.isNotNull(),
        )
    )
    r = r.withColumn("__c", cells)
    reason = (
        F.when(F.col("__t").isNull(), "invalid UTF-8")
        .when(F.size("__p") != 2, "missing delimiter")
        .when(F.col("__s").isNull(), "unparseable speed")
        .when(~is_finite(F.col("__s")), "non-finite speed")
        .when(F.col("__s") < 0, "negative speed")
        .when(F.size("__c") == 0, "no valid cell")
    )
    r = r.withColumn("reject_reason", reason)
    ok = r.where(F.col("reject_reason").isNull()).select(
        "record_id", F.col("arrival_ts").alias("ts"), F.explode("__c").alias("cell"),
        F.col("__s").alias("speed_kmh"), F.lit(None).cast("string").alias("reject_reason"),
    )
    rejected = r.where(F.col("reject_reason").isNotNull()).select(
        "record_id", F.col("arrival_ts").alias("ts"), F.lit(None).cast("string").alias("cell"),
        F.lit(None).cast("double").alias("speed_kmh"), "reject_reason",
    )
    return ok.unionByName(rejected)


def bad_route_cells(feed_records: DataFrame) -> DataFrame:
    """(record_id, entry): route entries of trip messages that are not cell names (for quarantine)."""
    r = _records(feed_records, "trips").withColumn("__t", _text(F.col("payload")))
    parts = F.split(F.col("__t"), _DELIM, 2)
    ex = r.where(F.size(parts) == 2).select("record_id", F.explode(F.split(F.get(parts, 1), ",", -1)).alias("entry"))
    return ex.where((strip(F.col("entry")) != "") & clean_cell(F.col("entry")).isNull())


def encode_requests(requests: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(request_id, ts, payload): the UTF-8 cell name of each distinct usable request."""
    from ridegrid.operators.demand import located_requests

    # Copies go before cells are named: rows of numbers alone are combined by hash, those with text by a sort.
    r = located_requests(usable_requests(requests).dropDuplicates(["request_id"]), precision)
    return r.select("request_id", "ts", F.encode(F.col("cell"), "UTF-8").alias("payload"))


def ping_messages(
    pings: DataFrame,
    max_entries: int = MAX_PINGS_PER_MESSAGE,
    precision: int = PRECISION,
    tick_seconds: int = TICK_SECONDS,
    rows_per_group: int = 1_000_000,
) -> DataFrame:
    """(ts, payload, rows): usable pings packed into messages of at most ``max_entries`` entries.

    ``rows`` holds the id and time of the ping behind each entry. A message holds pings of one tick, in (ts, ping_id) order, and its ts is
    their greatest ts.  A tick is first split into hash buckets of about
    ``rows_per_group`` pings, so numbering pings within a bucket never puts a
    whole busy tick into one task.  The per-tick counts that size the buckets
    (one row per tick) are measured and broadcast, so the pings are not
    shuffled by tick.  Copies of a ping count there too, so that counting needs
    no shuffle of the pings.
    """
    from ridegrid.operators.supply import located_pings

    sizes = located_pings(pings, precision, tick_seconds).groupBy("valid_from").agg(F.count("*").alias("__n"))
    p = located_pings(usable_pings(pings).dropDuplicates(["ping_id"]), precision, tick_seconds)
    p = p.join(measured_small_side(sizes), "valid_from")
    buckets = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("__n") / F.lit(rows_per_group)).cast("long"))
    p = p.withColumn("__b", F.pmod(F.xxhash64("ping_id"), buckets))
    w = Window.partitionBy("valid_from", "__b").orderBy("ts", "ping_id")
    p = p.withColumn("__m", F.floor((F.row_number().over(w) - 1) / F.lit(max_entries)))
    entry = F.concat(F.col("cell"), F.lit(FEED_DELIMITER), F.col("driver_id").cast("string"))
    msgs = p.groupBy("valid_from", "__b", "__m").agg(
        F.max("ts").alias("ts"),
        F.array_sort(F.collect_list(F.struct("ts", "ping_id", entry.alias("e")))).alias("__es"),
    )
    return msgs.select(
        "ts",
        F.encode(F.array_join(F.transform("__es", lambda x: x["e"]), ","), "UTF-8").alias("payload"),
        F.transform("__es", lambda x: F.struct(x["ping_id"].alias("id"), x["ts"].alias("ts"))).alias("rows"),
    )


def encode_trips(routes: DataFrame) -> DataFrame:
    """(trip_id, ts, payload): '<speed>;;;;<cells>' per trip from its route rows.

    ``routes`` holds (trip_id, valid_from, dropoff_ts, speed_kmh, cell) rows; a
    group is a trip, whose cell count is bounded by the route step limit.  Its
    tick is fixed, and route rows lie together by both, so they stay where they are.
    """
    g = routes.groupBy("trip_id", "valid_from").agg(
        F.first("dropoff_ts").alias("ts"),
        F.first("speed_kmh").alias("speed_kmh"),
        F.array_sort(F.collect_set("cell")).alias("cells"),
    )
    text = F.concat(F.col("speed_kmh").cast("string"), F.lit(FEED_DELIMITER), F.array_join("cells", ","))
    return g.select("trip_id", "ts", F.encode(text, "UTF-8").alias("payload"))
