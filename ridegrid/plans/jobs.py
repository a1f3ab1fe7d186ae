"""Batch jobs: one function per report or table, each taking (spark, folder).

Outputs go under ``storage.job_path(spark, folder, ...)``. Reruns replace the
rows of earlier runs instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.defaults import MAX_STEPS
from ridegrid.functions.time import duration_seconds, to_timestamp_literal
from ridegrid.operators import cells as cells_ops
from ridegrid.operators import congestion as cong
from ridegrid.operators import continuation as cont
from ridegrid.operators import demand as dem
from ridegrid.operators import logs
from ridegrid.operators import lookups
from ridegrid.operators import routes
from ridegrid.operators import supply as sup
from ridegrid.operators import surge as srg
from ridegrid.operators import validate as val
from ridegrid.operators import weather as wx
from ridegrid.sources import csv_lines, feeds
from ridegrid.sources.history import read_history, write_congestion, write_surge, write_weather
from ridegrid.sources.quarantine import write_quarantine
from ridegrid.sources.tables import SCHEMAS, read_table, table_path
from ridegrid.sources.tick_table import TickTable
from ridegrid.storage import checkpoint_dir, job_path, path_exists
from ridegrid.streaming.publish import FeedPublisher


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def default_moment(history: DataFrame):
    """Midpoint between the first and last valid_from of a history (one scalar), as a literal."""
    row = history.agg(F.min(F.unix_micros("valid_from")), F.max(F.unix_micros("valid_from"))).first()
    if row[0] is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit((row[0] + row[1]) // 2))


# ---------------------------------------------------------------- validation

def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride request with a reject reason; rejected rows go to quarantine."""
    df = val.validate_requests(_t(spark, folder, "ride_requests"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "ride_requests"))
    return df


def validate_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver ping with a reject reason; rejected rows go to quarantine."""
    df = val.validate_pings(_t(spark, folder, "driver_pings"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "driver_pings"))
    return df


def validate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with a reject reason; rejected rows go to quarantine."""
    df = val.validate_trips(_t(spark, folder, "trips"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "trips"))
    return df


# ---------------------------------------------------------------- demand and supply

def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ride requests per cell and tick."""
    return dem.request_counts(_t(spark, folder, "ride_requests"))


def forecast_demand(spark: SparkSession, folder: str, learn_until=None) -> DataFrame:
    """Forecast ride requests per cell and tick beside the actual counts."""
    checkpoint_dir(spark)
    counts = dem.request_counts(_t(spark, folder, "ride_requests")).checkpoint(eager=True)
    return dem.forecast_demand(counts, learn_until)


def latest_driver_cell(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each driver's latest reported position and cell before ``as_of``."""
    return sup.latest_driver_cell(_t(spark, folder, "driver_pings"), as_of)


def supply_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Drivers per cell, each once in its latest cell before ``as_of``."""
    return sup.supply_counts(_t(spark, folder, "driver_pings"), as_of)


def supply_by_tick(spark: SparkSession, folder: str, until=None) -> DataFrame:
    """Drivers per cell at every tick; silent drivers stay where they were."""
    ticks, last = _driver_ticks(spark, folder)
    return sup.supply_from_ticks(ticks, last if until is None else until)


def supply_by_tick_ttl(spark: SparkSession, folder: str, ttl="30 minutes", until=None) -> DataFrame:
    """Drivers per cell at every tick, dropping drivers silent for longer than ``ttl``."""
    ticks, last = _driver_ticks(spark, folder)
    return sup.supply_from_ticks(ticks, last if until is None else until, duration_seconds(ttl))


def driver_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Net change in drivers per cell and tick."""
    return sup.driver_moves(_t(spark, folder, "driver_pings"))


def demand_backlog(spark: SparkSession, folder: str, until=None) -> DataFrame:
    """Arrivals, supply, demand and backlog per cell for every tick of its grid."""
    arrivals, ticks, last = market_inputs(spark, folder)
    return srg.backlog_from(arrivals, ticks, last if until is None else until)


# ---------------------------------------------------------------- surge

EPOCH = "1970-01-01 00:00:00"


def _driver_ticks(spark: SparkSession, folder: str):
    """Each driver's last cell per tick, checkpointed, and the last tick with a ping."""
    checkpoint_dir(spark)
    ticks = sup.driver_ticks(_t(spark, folder, "driver_pings")).checkpoint(eager=True)
    last = sup.last_tick(ticks)
    return ticks, EPOCH if last is None else last


def market_inputs(spark: SparkSession, folder: str):
    """(arrivals, driver ticks, last tick): the per-tick inputs of surge pricing, checkpointed.

    Arrivals per (tick, cell) and each driver's last cell per tick are far
    smaller than the request and ping tables.  The default ``until`` (the last
    tick of either table) is read from them, which saves a pass over the raw
    tables, and the checkpoint cuts the lineage before the per-cell windows.
    """
    checkpoint_dir(spark)
    arrivals = dem.request_counts(_t(spark, folder, "ride_requests")).checkpoint(eager=True)
    ticks = sup.driver_ticks(_t(spark, folder, "driver_pings")).checkpoint(eager=True)
    lasts = [v for v in (sup.last_tick(arrivals), sup.last_tick(ticks)) if v is not None]
    return arrivals, ticks, max(lasts) if lasts else EPOCH


def compute_surge(spark: SparkSession, folder: str, until=None) -> DataFrame:
    arrivals, ticks, last = market_inputs(spark, folder)
    return srg.surge_from(arrivals, ticks, last if until is None else until)


def history_table(spark: SparkSession, folder: str, name: str) -> TickTable:
    """The surge, congestion or weather history computed from the tables of a folder; it has one fixed place."""
    schema = SCHEMAS[f"{name}_log"]
    return TickTable(spark, job_path(spark, folder, "history", name), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))


def surge_history(spark: SparkSession, folder: str, until=None) -> DataFrame:
    """Price every cell at every tick and replace the surge history by the result."""
    write_quarantine(val.validate_requests(_t(spark, folder, "ride_requests")), job_path(spark, folder, "quarantine", "ride_requests"))
    write_quarantine(val.validate_pings(_t(spark, folder, "driver_pings")), job_path(spark, folder, "quarantine", "driver_pings"))
    history = history_table(spark, folder, "surge")
    history.write(compute_surge(spark, folder, until))
    return history.read()


def closing_state(spark: SparkSession, folder: str, until_us: int) -> str:
    """Folder with the state tables that ``surge_history_incremental`` left at a tick (in micro-seconds)."""
    return job_path(spark, folder, "state", str(until_us))


def surge_history_incremental(spark: SparkSession, folder: str, opening="2024-03-04 00:00:00", until=None, state: str | None = None) -> DataFrame:
    """Price the ticks after ``opening`` from the rows since then and the state of the market at that tick.

    ``state`` is a folder with the tables opening_drivers and opening_backlog
    (default: the input folder). The state after the last tick is written in
    the same form, see ``closing_state``; a next run goes on from there.
    """
    checkpoint_dir(spark)
    at = to_timestamp_literal(opening)
    new = lambda df: df.where(F.col("ts").isNull() | (F.col("ts") >= at))
    requests, pings = new(_t(spark, folder, "ride_requests")), new(_t(spark, folder, "driver_pings"))
    write_quarantine(val.validate_requests(requests), job_path(spark, folder, "quarantine", "new_requests"))
    write_quarantine(val.validate_pings(pings), job_path(spark, folder, "quarantine", "new_pings"))
    arrivals = dem.request_counts(requests).checkpoint(eager=True)
    ticks = sup.driver_ticks(pings).checkpoint(eager=True)
    lasts = [v for v in (sup.last_tick(arrivals), sup.last_tick(ticks)) if v is not None]
    end = to_timestamp_literal(until if until is not None else max(lasts, default=opening))
    at_us, until_us = spark.range(1).select(F.unix_micros(at), F.unix_micros(end)).first()

    start = cont.MarketState(at_us, *(_t(spark, state or folder, name) for name in ("opening_drivers", "opening_backlog")))
    ticks = cont.with_opening_cells(ticks.where(F.col("valid_from") <= end), start)
    states = cont.market_states(arrivals, cont.moves_after(ticks, start), start, end).checkpoint(eager=True)
    history = TickTable(spark, job_path(spark, folder, "history", "surge_incremental"), history_table(spark, folder, "surge").schema)
    history.write(cont.surge_after(states, start), at_us, until_us)
    for name, left in (("opening_drivers", cont.closing_drivers(ticks).drop("ts")), ("opening_backlog", cont.closing_backlog(states, until_us))):
        left.write.mode("overwrite").parquet(table_path(closing_state(spark, folder, until_us), name))
    return history.read(at_us, until_us)


def price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable ride request with the multiplier in force in its cell when it was made."""
    return lookups.price_requests(_t(spark, folder, "ride_requests"), compute_surge(spark, folder))


def surge_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """Stored multipliers of the surge log next to recomputed ones, with a match flag."""
    return logs.check_surge_multiplier(_t(spark, folder, "surge_log"))


def merge_surge_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the surge log (one row per tick and cell) into a date-partitioned table."""
    target = job_path(spark, folder, "compacted", "surge_log")
    write_surge(spark, logs.compact_surge(_t(spark, folder, "surge_log")), target)
    return read_history(spark, target, schema=SCHEMAS["surge_log"])


def upsert_surge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert freshly computed surge rows into the stored surge history.

    The stored history starts as the compacted surge log; later runs find it
    in place, so running the upsert again leaves the table unchanged.
    """
    target = job_path(spark, folder, "upserted", "surge")
    if not path_exists(spark, target):
        write_surge(spark, logs.compact_surge(_t(spark, folder, "surge_log")), target)
    write_surge(spark, compute_surge(spark, folder), target)
    return read_history(spark, target, schema=SCHEMAS["surge_log"])


# ---------------------------------------------------------------- trips and congestion

def walk_routes(spark: SparkSession, folder: str, trips: DataFrame, max_steps: int = MAX_STEPS, time: str = "dropoff_ts") -> DataFrame:
    """Route rows of the accepted trips, with one of their times; trips over ``max_steps`` go to quarantine.

    The walk runs once: its rows and rejects are checkpointed together, then
    the rejects are written and the rows returned.
    """
    checkpoint_dir(spark)
    walked = routes.walked_routes(routes.route_steps(trips, max_steps, time=time), time=time).checkpoint(eager=True)
    routes.walked_rejects(walked).write.mode("overwrite").parquet(job_path(spark, folder, "quarantine", "routes"))
    return routes.walked_rows(walked)


def trip_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Duration in hours and mean speed of every accepted trip."""
    return routes.trip_speed(_t(spark, folder, "trips"))


def route_cells(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Distinct cells of each trip's step route; trips over ``max_steps`` are quarantined."""
    return walk_routes(spark, folder, _t(spark, folder, "trips"), max_steps).select("trip_id", "cell")


def route_cells_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Connected walk of whole cells from pickup cell to dropoff cell for every trip."""
    return routes.route_cells_grid(_t(spark, folder, "trips"))


def route_cell_counts(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Sorted distinct route cells per trip and their number."""
    return routes.route_cell_counts(_t(spark, folder, "trips"), max_steps)


def cell_speed(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Trip count, speed sum and mean speed per cell and tick."""
    return cong.cell_speed(_t(spark, folder, "trips"), max_steps)


def compute_congestion(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    return cong.congestion_history(_t(spark, folder, "trips"), max_steps)


def congestion_history(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Mean speed and band per cell and tick, written as the congestion history."""
    trips = _t(spark, folder, "trips")
    write_quarantine(val.validate_trips(trips), job_path(spark, folder, "quarantine", "trips"))
    rows = walk_routes(spark, folder, trips, max_steps)
    history = history_table(spark, folder, "congestion")
    history.write(cong.congestion_from_speeds(cong.cell_speed_from_routes(rows)))
    return history.read()


def congestion_level(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion log rows banded by the map legend rule."""
    return logs.congestion_level(_t(spark, folder, "congestion_log"), "legend")


def congestion_level_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion log rows banded by the legacy stored rule."""
    return logs.congestion_level(_t(spark, folder, "congestion_log"), "stored")


def congestion_band_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion log rows whose stored band differs from the legend band."""
    return logs.congestion_band_changes(_t(spark, folder, "congestion_log"))


def merge_congestion_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the congestion log into a date-partitioned table."""
    target = job_path(spark, folder, "compacted", "congestion_log")
    write_congestion(spark, logs.compact_congestion(_t(spark, folder, "congestion_log")), target)
    return read_history(spark, target, schema=SCHEMAS["congestion_log"])


# ---------------------------------------------------------------- weather

def weather_by_tick(spark: SparkSession, folder: str, start=None, until=None) -> DataFrame:
    """Latest observed weather label at every tick of the range."""
    return wx.weather_by_tick(_t(spark, folder, "weather_obs"), start, until)


def active_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather labels of the ticks that wrote surge or congestion log rows."""
    return wx.active_weather(_t(spark, folder, "weather_obs"), _t(spark, folder, "surge_log"), _t(spark, folder, "congestion_log"))


def surge_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Surge log rows with the weather label of their tick."""
    return wx.surge_with_weather(_t(spark, folder, "surge_log"), _t(spark, folder, "weather_log"))


def congestion_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion log rows with the weather label of their tick."""
    return wx.congestion_with_weather(_t(spark, folder, "congestion_log"), _t(spark, folder, "weather_log"))


def market_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean supply and demand over surge rows per weather label."""
    return wx.market_by_weather(_t(spark, folder, "surge_log"), _t(spark, folder, "weather_log"))


def speed_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of per-cell mean speeds per weather label."""
    return wx.speed_by_weather(_t(spark, folder, "congestion_log"), _t(spark, folder, "weather_log"))


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean supply, demand and speed per weather label present on both sides."""
    return wx.weather_impact(_t(spark, folder, "surge_log"), _t(spark, folder, "congestion_log"), _t(spark, folder, "weather_log"))


def weather_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The weather impact report as JSON objects, also written as JSON lines."""
    out = wx.weather_report_json(weather_impact(spark, folder))
    out.select("json").write.mode("overwrite").text(job_path(spark, folder, "export", "weather_report"))
    return out


def merge_weather_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the weather log (one row per tick), rewriting the table idempotently."""
    target = job_path(spark, folder, "compacted", "weather_log")
    write_weather(spark, logs.compact_weather(_t(spark, folder, "weather_log")), target)
    return read_history(spark, target, schema=SCHEMAS["weather_log"])


def build_histories(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write surge, congestion and weather history tables from the feeds and return them.

    Weather rows are written only for ticks that wrote surge or congestion rows.
    """
    surge = surge_history(spark, folder)
    congestion = congestion_history(spark, folder)
    history = history_table(spark, folder, "weather")
    history.write(wx.active_weather(_t(spark, folder, "weather_obs"), surge, congestion))
    return {"surge": surge, "congestion": congestion, "weather": history.read()}


def weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weather label of every tick with surge or congestion output, written as weather history."""
    return build_histories(spark, folder)["weather"]


def weather_impact_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three histories from the feeds, then report the market per weather label."""
    return wx.weather_impact(*build_histories(spark, folder).values())


# ---------------------------------------------------------------- lookups and map layers

def surge_at(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Surge log rows valid at ``t`` (default: midway through the log)."""
    h = _t(spark, folder, "surge_log")
    return lookups.surge_at(h, default_moment(h) if t is None else t)


def congestion_at(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Congestion log rows valid at ``t`` (default: midway through the log)."""
    h = _t(spark, folder, "congestion_log")
    return lookups.congestion_at(h, default_moment(h) if t is None else t)


def surge_layer(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Historical surge map layer at ``t``."""
    h = _t(spark, folder, "surge_log")
    return lookups.surge_layer(h, default_moment(h) if t is None else t)


def congestion_layer(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Historical congestion map layer at ``t``."""
    h = _t(spark, folder, "congestion_log")
    return lookups.congestion_layer(h, default_moment(h) if t is None else t)


def current_surge(spark: SparkSession, folder: str) -> DataFrame:
    """Latest multiplier of every cell in the surge log."""
    return lookups.current_surge(_t(spark, folder, "surge_log"))


def current_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion rows of the latest tick in the log."""
    return lookups.current_congestion(_t(spark, folder, "congestion_log"))


def live_surge_layer(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Live surge map layer with staleness."""
    return lookups.live_surge_layer(_t(spark, folder, "surge_log"), as_of)


def live_congestion_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Live congestion map layer from the latest tick."""
    return lookups.live_congestion_layer(_t(spark, folder, "congestion_log"))


def map_state_at(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Surge and congestion layers valid at ``t``, one row per cell (default t from the surge log)."""
    s = _t(spark, folder, "surge_log")
    return lookups.map_state_at(s, _t(spark, folder, "congestion_log"), default_moment(s) if t is None else t)


def viewport_states(spark: SparkSession, folder: str) -> DataFrame:
    """Live surge and congestion of every cell in every dashboard viewport at the time of its request."""
    return lookups.viewport_states(_t(spark, folder, "map_boxes"), _t(spark, folder, "surge_log"), _t(spark, folder, "congestion_log"))


def surge_export_json(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Surge rows valid at ``t`` as JSON objects, also written as JSON lines."""
    h = _t(spark, folder, "surge_log")
    out = lookups.surge_json(lookups.surge_at(h, default_moment(h) if t is None else t))
    out.select("json").write.mode("overwrite").text(job_path(spark, folder, "export", "surge_at"))
    return out


# ---------------------------------------------------------------- grid tables

def assign_cells(spark: SparkSession, folder: str, precision: int = 6) -> DataFrame:
    """Every ride request point with its geohash cell."""
    df = _t(spark, folder, "ride_requests").select("request_id", "lat", "lon")
    return cells_ops.assign_cells(df, precision)


def assign_cell_keys(spark: SparkSession, folder: str, bits: int = 52) -> DataFrame:
    """Every ride request point with its integer cell key."""
    df = _t(spark, folder, "ride_requests").select("request_id", "lat", "lon")
    return cells_ops.assign_cell_keys(df, bits)


def cell_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Geometry of the distinct cells of the surge log."""
    return cells_ops.cell_geometry(_t(spark, folder, "surge_log"))


def cell_geometry_keys(spark: SparkSession, folder: str, bits: int = 52) -> DataFrame:
    """Geometry of the distinct integer cell keys of the ride requests."""
    return cells_ops.cell_key_geometry(assign_cell_keys(spark, folder, bits), bits)


def cell_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Eight neighbours of every cell in the surge log."""
    return cells_ops.cell_neighbours(_t(spark, folder, "surge_log"))


def cell_block(spark: SparkSession, folder: str) -> DataFrame:
    """3x3 block around every cell in the congestion log."""
    return cells_ops.cell_neighbours(_t(spark, folder, "congestion_log"), include_self=True)


def cover_regions(spark: SparkSession, folder: str, precision: int = 6) -> DataFrame:
    """Cells covering every usable map viewport box."""
    return cells_ops.cover_regions(_t(spark, folder, "map_boxes"), precision)


# ---------------------------------------------------------------- delivered CSV lines

def _ingest(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    df.where(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(job_path(spark, folder, "ingested", name))
    write_quarantine(df, job_path(spark, folder, "quarantine", name))
    return df


def ingest_request_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered request CSV lines into points with cells; bad lines quarantined."""
    return _ingest(spark, folder, "request_csv", csv_lines.request_lines(_t(spark, folder, "raw_lines")))


def ingest_driver_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered driver-location CSV lines into points with cells; bad lines quarantined."""
    return _ingest(spark, folder, "driver_csv", csv_lines.driver_lines(_t(spark, folder, "raw_lines")))


def ingest_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered trip CSV lines into typed trips with speed; bad lines quarantined."""
    return _ingest(spark, folder, "trip_csv", csv_lines.trip_lines(_t(spark, folder, "raw_lines")))


def extract_driver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff points of wide trip files, also written as a headerless lon,lat CSV."""
    df = csv_lines.extract_driver_locations(_t(spark, folder, "raw_lines"))
    csv_lines.write_driver_csv(df, job_path(spark, folder, "export", "driver_locations_csv"))
    return df


# ---------------------------------------------------------------- feeds

def decode_request_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Request feed messages decoded to cells; bad payloads quarantined."""
    df = feeds.decode_requests(_t(spark, folder, "feed_records"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "request_feed"))
    return df


def decode_ping_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Packed ping messages unpacked to one row per entry; bad entries quarantined."""
    df = feeds.decode_pings(_t(spark, folder, "feed_records"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "ping_feed"))
    return df


def decode_trip_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trip messages decoded to one row per route cell; bad records quarantined."""
    df = feeds.decode_trips(_t(spark, folder, "feed_records"))
    write_quarantine(df, job_path(spark, folder, "quarantine", "trip_feed"))
    return df


def _published(spark: SparkSession, folder: str, table: str, feed: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Append the rows of a table that its feed does not hold yet, and return the feed's messages."""
    publisher = FeedPublisher(spark, job_path(spark, folder, "published"), max_steps)
    publisher.publishers()[table](_t(spark, folder, table), publisher.next_batch(feed))
    return publisher.messages(feed)


def encode_request_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Request table as feed messages, appended to the request feed."""
    return _published(spark, folder, "ride_requests", "requests").select(F.col("rows")[0]["id"].alias("request_id"), "ts", "payload")


def encode_ping_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Usable pings packed into feed messages, appended to the ping feed."""
    return _published(spark, folder, "driver_pings", "pings").select("ts", "payload")


def encode_trip_feed(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Accepted trips as '<speed>;;;;<cells>' messages, appended to the trip feed; rejected trips quarantined."""
    return _published(spark, folder, "trips", "trips", max_steps).select(F.col("rows")[0]["id"].alias("trip_id"), "ts", "payload")


# ---------------------------------------------------------------- quarantine report

def quarantine_summary(spark: SparkSession, folder: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Rejected rows per source and reason across validation, routes, feeds and CSV lines."""
    raw = _t(spark, folder, "raw_lines")
    records = _t(spark, folder, "feed_records")
    parts = [
        ("ride_requests", val.validate_requests(_t(spark, folder, "ride_requests"))),
        ("driver_pings", val.validate_pings(_t(spark, folder, "driver_pings"))),
        ("trips", val.validate_trips(_t(spark, folder, "trips"))),
        ("trip_routes", routes.route_rejects(routes.route_steps(_t(spark, folder, "trips"), max_steps))),
        ("request_feed", feeds.decode_requests(records)),
        ("ping_feed", feeds.decode_pings(records)),
        ("trip_feed", feeds.decode_trips(records)),
        ("request_csv", csv_lines.request_lines(raw)),
        ("driver_csv", csv_lines.driver_lines(raw)),
        ("trip_csv", csv_lines.trip_lines(raw)),
    ]
    out = None
    for source, df in parts:
        r = df.where(F.col("reject_reason").isNotNull()).select(F.lit(source).alias("source"), F.col("reject_reason").alias("reason"))
        out = r if out is None else out.unionByName(r)
    return out.groupBy("source", "reason").agg(F.count("*").alias("rows"))
