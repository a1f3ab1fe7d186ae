"""The market as a stream: intake of its sources, and a closer that prices tick after tick.

Intake queries are stateless: each micro-batch is validated, located on the
grid and in time, and staged in partitions of its own batch id, so a replayed
batch rewrites only its own rows. Offsets live in each query's checkpoint. The
sources are the request, ping, trip and weather tables, or the raw feed
messages, which are decoded into the first three.

The closer turns staged rows into results one range of ticks at a time. A tick
T is closed once every source has moved past it by the lateness; a source that
hasn't sent anything holds all ticks open. Closing goes on from the state that
the last close left (see ``operators.continuation``), so it reads only the rows
of its own ticks. It writes the results, then the new state, then a progress
row with the batches it took in; a close that dies part-way is run again.

What arrives later is never lost silently. A request, ping or trip whose tick
was closed before its batch came in goes to quarantine, once. A late weather
report relabels the ticks it applies to.

The ticks still open can be published ahead of their close. Their rows are
replaced by the next run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.defaults import LATENESS, MAX_STEPS, PRECISION, SURGE_HI, SURGE_LO, TICK_SECONDS
from ridegrid.functions.geohash import cell_code
from ridegrid.functions.time import duration_seconds, tick_at_or_after, tick_of
from ridegrid.operators import congestion as cong
from ridegrid.operators import continuation as cont
from ridegrid.operators import routes
from ridegrid.operators import validate as val
from ridegrid.operators import weather as wx
from ridegrid.operators.demand import located_requests
from ridegrid.operators.supply import last_ping_per_tick, located_pings
from ridegrid.sources import feeds
from ridegrid.sources.tick_table import TickTable
from ridegrid.storage import path_exists
from ridegrid.streaming.sources import table_stream, write_batch

US = 1_000_000

REQUESTS = "ride_requests"
PINGS = "driver_pings"
TRIPS = "trips"
WEATHER = "weather_obs"
FEED = "feed_records"

# What each output needs staged.
NEEDS = {
    "request_counts": {REQUESTS},
    "driver_moves": {PINGS},
    "supply": {PINGS},
    "surge": {REQUESTS, PINGS},
    "congestion": {TRIPS},
    "weather": {REQUESTS, PINGS, TRIPS, WEATHER},
}

TABLES = {
    "request_counts": "valid_from timestamp, cell string, arrivals long",
    "driver_moves": "valid_from timestamp, cell string, delta long",
    "supply": "valid_from timestamp, cell string, supply long",
    "surge": "valid_from timestamp, valid_to timestamp, cell string, demand long, supply long, surge double",
    "congestion": "valid_from timestamp, valid_to timestamp, cell string, avg_speed double, congestion string",
    "weather": "valid_from timestamp, valid_to timestamp, weather string",
    "active_ticks": "valid_from timestamp",
}

# Progress rows keep times as micro-seconds since the epoch, free of any time zone.
SEEN_SCHEMA = "batch long, max_ts_us long, min_tick_us long, max_tick_us long"
CLOSED_SCHEMA = "closed_until_us long, batches map<string, long>"

# Staged rows of each source (plus the date and batch partition columns).
STAGING_SCHEMAS = {
    REQUESTS: "request_id long, ts timestamp, valid_from timestamp, cell string",
    PINGS: "ping_id long, ts timestamp, driver_id long, valid_from timestamp, cell string",
    TRIPS: "trip_id long, ts timestamp, valid_from timestamp, cell string, speed_kmh double",
    WEATHER: "obs_id long, ts timestamp, weather string, valid_from timestamp",
}


@dataclass
class MarketStream:
    """Streaming market computation over one store folder.

    ``store`` holds staging, state, checkpoints and outputs; it must be on
    storage shared by the cluster. ``outputs`` chooses what the closer
    computes (default: everything the staged sources allow, without ``supply``).
    With ``ttl`` the ``supply`` output drops drivers silent for longer.
    """

    spark: SparkSession
    store: str
    lateness: str | int = LATENESS
    tick_seconds: int = TICK_SECONDS
    precision: int = PRECISION
    max_steps: int = MAX_STEPS
    lo: float = SURGE_LO
    hi: float = SURGE_HI
    ttl: str | int | None = None
    outputs: set[str] | None = None
    sources: set[str] = field(default_factory=set)

    def path(self, *parts: str) -> str:
        return "/".join([self.store.rstrip("/"), *parts])

    def table(self, name: str) -> TickTable:
        """An output table."""
        return TickTable(self.spark, self.path("tables", name), TABLES[name])

    # ------------------------------------------------------------ progress

    def progress(self) -> tuple[int | None, dict[str, int]]:
        """The last closed tick in micro-seconds (None before the first close) and the last batch it took from each source."""
        p = self.path("progress", "closed")
        if not path_exists(self.spark, p):
            return None, {}
        last = self.spark.read.schema(CLOSED_SCHEMA).parquet(p).agg(F.max("closed_until_us"), F.max_by("batches", "closed_until_us")).first()
        return last[0], last[1] or {}

    def _seen(self, source: str):
        """The last batch and event time and the range of ticks that came in from a source, or None."""
        p = self.path("progress", "seen", source)
        if not path_exists(self.spark, p):
            return None
        row = self.spark.read.schema(SEEN_SCHEMA).parquet(p).agg(
            F.min("min_tick_us").alias("min_tick_us"), *(F.max(c).alias(c) for c in ("batch", "max_ts_us", "max_tick_us"))
        ).first()
        return None if row["max_ts_us"] is None else row

    def _record_seen(self, source: str, batch_id: int, ts_us: int | None, first_tick_us: int | None, last_tick_us: int | None) -> None:
        values = (("batch", int(batch_id)), ("max_ts_us", ts_us), ("min_tick_us", first_tick_us), ("max_tick_us", last_tick_us))
        seen = self.spark.range(1).select(*(F.lit(v).cast("long").alias(c) for c, v in values))
        seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path("progress", "seen", source))

    # ------------------------------------------------------------ intake

    def _stage(self, source: str, rows: DataFrame, rejected: DataFrame, batch_id: int, moved_on_us: int | None = None) -> None:
        """Stage a batch's usable rows, quarantine the others, and note how far the source has come."""
        rows = rows.persist()
        try:
            write_batch(rows, self.path("staging", source), batch_id, "valid_from")
            write_batch(rejected, self.path("quarantine", source), batch_id)
            last, *ticks = rows.agg(F.max(F.unix_micros("ts")), F.min(F.unix_micros("valid_from")), F.max(F.unix_micros("valid_from"))).first()
            self._record_seen(source, batch_id, last if moved_on_us is None else moved_on_us, *ticks)
        finally:
            rows.unpersist()

    def intake_requests(self, batch: DataFrame, batch_id: int) -> None:
        rows = located_requests(batch, self.precision, self.tick_seconds).select("request_id", "ts", "valid_from", "cell")
        self._stage(REQUESTS, rows, val.validate_requests(batch).where("reject_reason is not null"), batch_id)

    def intake_pings(self, batch: DataFrame, batch_id: int) -> None:
        rows = located_pings(batch, self.precision, self.tick_seconds).select("ping_id", "ts", "driver_id", "valid_from", "cell")
        self._stage(PINGS, rows, val.validate_pings(batch).where("reject_reason is not null"), batch_id)

    def intake_trips(self, batch: DataFrame, batch_id: int) -> None:
        walked = routes.walked_routes(routes.route_steps(batch, self.max_steps, self.precision, tick_seconds=self.tick_seconds), self.precision).persist()
        try:
            rows = routes.walked_rows(walked).select("trip_id", F.col("dropoff_ts").alias("ts"), "valid_from", "cell", "speed_kmh")
            rejected = val.validate_trips(batch).where("reject_reason is not null").unionByName(routes.walked_rejects(walked), allowMissingColumns=True)
            self._stage(TRIPS, rows, rejected, batch_id)
        finally:
            walked.unpersist()

    def intake_weather(self, batch: DataFrame, batch_id: int) -> None:
        rejected = batch.where(F.col("ts").isNull()).withColumn("reject_reason", F.lit("missing time"))
        self._stage(WEATHER, wx.clean_observations(batch).withColumn("valid_from", F.col("ts")), rejected, batch_id)

    def intake_feed(self, batch: DataFrame, batch_id: int) -> None:
        """Decode raw messages into the request, ping and trip sources.

        A redelivered record keeps its id and arrival time, so the closer, which
        counts ids once in each tick, needs no further check for copies.
        """
        batch = batch.persist()
        try:
            moved_on = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
            requests, pings, trips = feeds.decode_requests(batch), feeds.decode_pings(batch), feeds.decode_trips(batch)
            # A driver's last entry in a message wins, so records order the pings.
            entries = pings.where("reject_reason is null").groupBy("record_id", "driver_id").agg(F.max_by(F.struct("ts", "cell"), "pos").alias("x"))
            usable = {
                REQUESTS: requests.where("reject_reason is null").select(F.col("record_id").alias("request_id"), "ts", "cell"),
                PINGS: entries.select(F.col("record_id").alias("ping_id"), "x.ts", "driver_id", "x.cell"),
                TRIPS: trips.where("reject_reason is null").select(F.col("record_id").alias("trip_id"), "ts", "cell", "speed_kmh"),
            }
            for (source, rows), decoded in zip(usable.items(), (requests, pings, trips), strict=True):
                rows = rows.withColumn("valid_from", tick_of(F.col("ts"), self.tick_seconds))
                self._stage(source, rows, decoded.where("reject_reason is not null"), batch_id, moved_on)
        finally:
            batch.unpersist()

    INTAKE = {REQUESTS: "intake_requests", PINGS: "intake_pings", TRIPS: "intake_trips", WEATHER: "intake_weather", FEED: "intake_feed"}

    def start(self, streams: dict[str, DataFrame], trigger: dict | None = None) -> list:
        """Start one intake query per source stream; returns the running queries.

        ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: as soon
        as data is available; use ``{"availableNow": True}`` for a catch-up run
        and ``{"processingTime": "1 minute"}`` for a service).
        """
        queries = []
        for source, stream in streams.items():
            self.sources |= {REQUESTS, PINGS, TRIPS} if source == FEED else {source}
            writer = (
                stream.writeStream.foreachBatch(getattr(self, self.INTAKE[source]))
                .option("checkpointLocation", self.path("checkpoints", source))
                .queryName(f"intake_{source}_{abs(hash(self.store)) % 10**8}")
            )
            if trigger:
                writer = writer.trigger(**trigger)
            queries.append(writer.start())
        return queries

    # ------------------------------------------------------------ closing

    def _wanted(self) -> set[str]:
        if self.outputs is not None:
            return set(self.outputs)
        return {name for name, need in NEEDS.items() if need <= self.sources and name != "supply"}

    def _needed_sources(self) -> set[str]:
        return set().union(*(NEEDS[name] for name in self._wanted()))

    def closable_until(self, flush: bool = False) -> int | None:
        """The tick the closer may advance to now (None when nothing can close).

        Without ``flush``: the tick at or before the watermark, the earliest
        latest-event-time over the sources minus the lateness. With ``flush``
        (the input has ended): the last tick any source reached.
        """
        seen = {s: self._seen(s) for s in self._needed_sources()}
        if flush:
            return max((r["max_tick_us"] for s, r in seen.items() if r and s != WEATHER and r["max_tick_us"] is not None), default=None)
        if not seen or None in seen.values():
            return None
        mark = min(r["max_ts_us"] for r in seen.values()) - duration_seconds(self.lateness) * US
        first = min((r["min_tick_us"] for r in seen.values() if r["min_tick_us"] is not None), default=mark + 1)
        return mark - mark % (self.tick_seconds * US) if first <= mark else None

    def _staging(self, source: str, last_batch: int | None) -> DataFrame:
        """Rows that a source has staged up to a batch."""
        schema = STAGING_SCHEMAS[source] + ", date date, batch long"
        p = self.path("staging", source)
        if last_batch is None or not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p).where(F.col("batch") <= last_batch)

    def _staged(self, source: str, last_batch: int | None, after_us: int | None, until_us: int) -> DataFrame:
        """Staged rows with after < valid_from <= until, pruned to the date partitions of that range."""
        day = lambda us: F.to_date(F.timestamp_micros(F.lit(us)))
        rows = self._staging(source, last_batch).where((F.col("date") <= day(until_us)) & (F.unix_micros("valid_from") <= F.lit(until_us)))
        if after_us is not None:
            rows = rows.where((F.col("date") >= day(after_us)) & (F.unix_micros("valid_from") > F.lit(after_us)))
        return rows.drop("date", "batch")

    def _state(self, at_us: int | None) -> cont.MarketState | None:
        """The market as the last close left it; without requests there is no backlog."""
        if at_us is None:
            return None
        read = lambda name, schema: self.spark.read.schema(schema).parquet(self.path("state", name, f"until={at_us}"))
        backlog = read("backlog", "cell string, backlog long") if "surge" in self._wanted() else None
        return cont.MarketState(at_us, read("drivers", "driver_id long, cell string, ts timestamp"), backlog)

    def close(self, flush: bool = False) -> int | None:
        """Close every tick up to ``closable_until``; returns the new closed tick (micro-seconds) or None."""
        until = self.closable_until(flush)
        after, taken = self.progress()
        if until is None or (after is not None and until <= after):
            return None
        batches = {s: seen["batch"] for s in self._needed_sources() if (seen := self._seen(s))}
        self._quarantine_late(after, taken, batches)
        self._compute(after, until, taken, batches)
        entries = [F.lit(x) if isinstance(x, str) else F.lit(x).cast("long") for pair in batches.items() for x in pair]
        row = self.spark.range(1).select(F.lit(until).cast("long").alias("closed_until_us"), F.create_map(*entries).alias("batches"))
        row.write.mode("append").parquet(self.path("progress", "closed"))
        return until

    def publish_open(self) -> None:
        """Compute the ticks still open from the rows so far, ahead of their close.

        They count as results until the next close or call; no state changes.
        """
        until = self.closable_until(flush=True)
        after, taken = self.progress()
        if until is not None and (after is None or until > after):
            batches = {s: seen["batch"] for s in self._needed_sources() if (seen := self._seen(s))}
            self._compute(after, until, taken, batches, final=False)

    def _quarantine_late(self, after: int | None, taken: dict, batches: dict) -> None:
        """Quarantine rows of batches since the last close whose tick was closed by then; a trip goes once, not for each cell."""
        if after is None:
            return
        for source, last in batches.items():
            if source == WEATHER or last <= taken.get(source, -1):
                continue
            key = self.spark.createDataFrame([], STAGING_SCHEMAS[source]).columns[0]
            rows = self._staging(source, last).where((F.col("batch") > taken.get(source, -1)) & (F.unix_micros("valid_from") <= F.lit(after)))
            late = rows.select(key, "ts", "valid_from").distinct().withColumn("reject_reason", F.lit("tick already closed"))
            late.write.mode("overwrite").parquet(self.path("late", source, f"after={after}"))

    def late_rows(self, source: str) -> DataFrame:
        """Rows of a source that came after their tick was closed: its id, ts, valid_from and reject_reason."""
        key = STAGING_SCHEMAS[source].split(",")[0]
        schema = f"{key}, ts timestamp, valid_from timestamp, reject_reason string"
        if not path_exists(self.spark, self.path("late", source)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("late", source) + "/after=*")

    def _compute(self, after: int | None, until: int, taken: dict, batches: dict, final: bool = True) -> None:
        """Write all outputs for after < tick <= until; only a final run leaves a state behind.

        Rows that were published for later ticks are replaced too.
        """
        wanted, end = self._wanted(), F.timestamp_micros(F.lit(until))
        staged = lambda source: self._staged(source, batches.get(source), after, until)
        drivers = bool(wanted & {"driver_moves", "supply", "surge"})
        state = self._state(after) if drivers else None
        put = lambda name, rows: self.table(name).write(rows, after)
        keep = lambda name, rows: rows.write.mode("overwrite").parquet(self.path("state", name, f"until={until}"))

        if "request_counts" in wanted or "surge" in wanted:
            arrivals = staged(REQUESTS).groupBy("valid_from", "cell").agg(F.count_distinct("request_id").alias("arrivals"))
        if drivers:
            ticks = last_ping_per_tick(staged(PINGS), cell_code(F.col("cell")), self.precision)
            ticks = cont.with_opening_cells(ticks, state).persist()
            moves = cont.moves_after(ticks, state, None, self.tick_seconds)
        if "request_counts" in wanted:
            put("request_counts", arrivals)
        if "driver_moves" in wanted:
            put("driver_moves", moves)
        if "supply" in wanted:
            put("supply", cont.supply_after(ticks, state, end, duration_seconds(self.ttl), self.tick_seconds))
        if "surge" in wanted:
            states = cont.market_states(arrivals, moves, state, end, self.tick_seconds).persist()
            put("surge", cont.surge_after(states, state, self.tick_seconds, self.lo, self.hi))
            if final:
                keep("backlog", cont.closing_backlog(states, until, self.tick_seconds))
            states.unpersist()
        if drivers:
            if final:
                keep("drivers", cont.closing_drivers(ticks))
            ticks.unpersist()
        if "congestion" in wanted:
            speeds = cong.cell_speed_from_routes(staged(TRIPS).dropDuplicates(["valid_from", "trip_id", "cell"]))
            put("congestion", cong.congestion_from_speeds(speeds, self.tick_seconds))
        if "weather" in wanted:
            self._label_ticks(after, taken.get(WEATHER, -1), batches.get(WEATHER))

    def _label_ticks(self, after: int | None, taken: int, last_batch: int | None) -> None:
        """Write the weather of the ticks after ``after``, and of earlier ones if new observations apply to them.

        There is a handful of observations an hour, so all of them are read.
        """
        written = [self.table(name).read(after).select("valid_from") for name in ("surge", "congestion")]
        self.table("active_ticks").write(written[0].unionByName(written[1]).distinct(), after)
        obs = self._staging(WEATHER, last_batch)
        if after is not None:
            first = obs.where(F.col("batch") > taken).agg(F.min(F.unix_micros(tick_at_or_after(F.col("ts"), self.tick_seconds)))).first()[0]
            after = after if first is None else min(after, first - self.tick_seconds * US)
        labels = wx.weather_for_ticks(obs.select("obs_id", "ts", "weather"), self.table("active_ticks").read(after), self.tick_seconds)
        self.table("weather").write(labels, after)

    # ------------------------------------------------------------ whole runs

    def run_available(self, streams: dict[str, DataFrame], flush: bool = True) -> int | None:
        """Read everything the streams hold now, then close ticks (all of them with ``flush``)."""
        for q in self.start(streams, {"availableNow": True}):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
        return self.close(flush)


def table_streams(spark: SparkSession, folder: str, names, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Input tables of ``folder`` as streams, keyed by table name."""
    return {n: table_stream(spark, folder, n, max_files_per_trigger) for n in names}


def history_status(market: MarketStream) -> DataFrame:
    """(table, rows, first_valid_from, last_valid_from) for the three history tables."""
    out = None
    for name in ("surge", "congestion", "weather"):
        rows = market.table(name).read().agg(
            F.lit(name).alias("table"),
            F.count("*").alias("rows"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
