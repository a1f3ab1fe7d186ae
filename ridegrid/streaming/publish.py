"""Publishing tables to the message feeds, each row exactly once.

A feed is a folder of messages that only grows. Every batch appends its
messages in partitions of its own id, so a batch that is run again replaces
its own messages and adds none. A row delivered again keeps its id and time;
it is left out because the feed already holds that id on that date, whichever
batch brought it. Next to its payload a message keeps the ids and times of the
rows in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.defaults import FEED_DELIMITER, MAX_STEPS
from ridegrid.operators import routes
from ridegrid.operators import validate as val
from ridegrid.sources import feeds
from ridegrid.storage import path_exists
from ridegrid.streaming.sources import write_batch

MESSAGES = "ts timestamp, payload binary, rows array<struct<id: long, ts: timestamp>>"


class FeedPublisher:
    """The request, ping and trip feeds under ``store``."""

    def __init__(self, spark: SparkSession, store: str, max_steps: int = MAX_STEPS):
        self.spark, self.store, self.max_steps = spark, store.rstrip("/"), max_steps

    def path(self, *parts: str) -> str:
        return "/".join([self.store, *parts])

    def messages(self, feed: str) -> DataFrame:
        """Everything a feed holds, with the date and batch partitions."""
        schema = f"{MESSAGES}, date date, batch long"
        path = self.path("feeds", feed)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def next_batch(self, feed: str) -> int:
        """A batch id after all that the feed holds, for batches that do not come from a stream."""
        last = self.messages(feed).agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def _unpublished(self, rows: DataFrame, feed: str, key: str, ts: str, batch_id: int) -> DataFrame:
        """Rows whose id no earlier batch has published on their date; copies within the batch are left to the encoders.

        The first batch of a feed has nothing to be compared with, so its rows are neither read nor shuffled for it.
        """
        if not path_exists(self.spark, self.path("feeds", feed)):
            return rows
        dates = [r[0] for r in rows.select(F.to_date(ts)).distinct().collect()]
        held = self.messages(feed).where(F.col("date").isin(dates) & (F.col("batch") < batch_id))
        return rows.dropDuplicates([key]).join(held.select(F.explode("rows.id").alias(key)), key, "left_anti")

    def _append(self, feed: str, messages: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        write_batch(messages, self.path("feeds", feed), batch_id, "ts")
        write_batch(rejected, self.path("quarantine", feed), batch_id)

    def publish_requests(self, batch: DataFrame, batch_id: int) -> None:
        """One message with the cell of each usable request."""
        new = self._unpublished(val.usable_requests(batch), "requests", "request_id", "ts", batch_id)
        rows = F.array(F.struct(F.col("request_id").alias("id"), "ts")).alias("rows")
        self._append("requests", feeds.encode_requests(new).select("ts", "payload", rows), val.validate_requests(batch).where("reject_reason is not null"), batch_id)

    def publish_pings(self, batch: DataFrame, batch_id: int) -> None:
        """Messages that pack the usable pings of a tick."""
        new = self._unpublished(val.usable_pings(batch), "pings", "ping_id", "ts", batch_id)
        self._append("pings", feeds.ping_messages(new), val.validate_pings(batch).where("reject_reason is not null"), batch_id)

    def publish_trips(self, batch: DataFrame, batch_id: int) -> None:
        """One message with the speed and route cells of each accepted trip."""
        new = self._unpublished(val.usable_trips(batch), "trips", "trip_id", "dropoff_ts", batch_id)
        walked = routes.walked_routes(routes.route_steps(new, self.max_steps)).persist()
        try:
            rows = F.array(F.struct(F.col("trip_id").alias("id"), "ts")).alias("rows")
            rejected = val.validate_trips(batch).where("reject_reason is not null").unionByName(routes.walked_rejects(walked), allowMissingColumns=True)
            self._append("trips", feeds.encode_trips(routes.walked_rows(walked)).select("ts", "payload", rows), rejected, batch_id)
        finally:
            walked.unpersist()

    def publishers(self) -> dict[str, Callable[[DataFrame, int], None]]:
        return {"ride_requests": self.publish_requests, "driver_pings": self.publish_pings, "trips": self.publish_trips}

    def start(self, streams: dict[str, DataFrame], trigger: dict | None = None) -> list:
        """Start one publishing query for each input table read as a stream."""
        queries = []
        for table, stream in streams.items():
            writer = stream.writeStream.foreachBatch(self.publishers()[table]).option("checkpointLocation", self.path("checkpoints", table))
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
        return queries

    def run_available(self, streams: dict[str, DataFrame]) -> None:
        """Publish everything the streams hold now."""
        for q in self.start(streams, {"availableNow": True}):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def published(self) -> DataFrame:
        """What the feeds hold, read back from the payloads: one row for each published table row.

        feed, source_id, ts, the sorted cells, driver_id (pings only) and speed_kmh (trips only).
        """
        text = F.decode("payload", "UTF-8")
        row = F.col("rows")[0]
        none = lambda kind: F.lit(None).cast(kind)

        def part(feed: str, df: DataFrame, source, cells, driver=none("long"), speed=none("double")) -> DataFrame:
            return df.select(F.lit(feed).alias("feed"), source["id"].alias("source_id"), source["ts"].alias("ts"), cells.alias("cells"), driver.alias("driver_id"), speed.alias("speed_kmh"))

        fields = F.split(text, FEED_DELIMITER)
        entries = self.messages("pings").select(F.explode(F.arrays_zip(F.split(text, ",").alias("entry"), "rows")).alias("x"))
        entries = entries.select(F.split("x.entry", FEED_DELIMITER).alias("f"), F.col("x.rows").alias("row"))
        return (
            part("requests", self.messages("requests"), row, F.array(text))
            .unionByName(part("pings", entries, F.col("row"), F.array(F.col("f")[0]), F.col("f")[1].cast("long")))
            .unionByName(part("trips", self.messages("trips"), row, F.array_sort(F.split(fields[1], ",")), speed=fields[0].cast("double")))
        )
