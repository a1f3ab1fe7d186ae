"""Feed intake: raw feed records as a stream, routed to one typed table per feed.

A redelivered record keeps its record_id and arrival time. So each micro-batch
leaves out the records that earlier ones stored on the same dates, however late
the copy comes, and needs no state besides the tables. It decodes the rest and
writes accepted rows to ``typed/<feed>`` and rejected ones, with their reason, to
``quarantine/<feed>``, in partitions of its own batch so a replayed batch leaves
no copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.sources import feeds
from ridegrid.storage import path_exists
from ridegrid.streaming.sources import write_batch

FEEDS = ("requests", "pings", "trips")

COLUMNS = "record_id long, feed string, pos long, ts timestamp, cell string, driver_id long, speed_kmh double, reject_reason string"


def decoded(batch: DataFrame) -> DataFrame:
    """Every decoded element of a batch of feed records, in one shape for the three feeds."""
    parts = {
        "requests": feeds.decode_requests(batch),
        "pings": feeds.decode_pings(batch),
        "trips": feeds.decode_trips(batch),
    }
    out = None
    for name, df in parts.items():
        if "pos" not in df.columns:
            df = df.withColumn("pos", F.lit(0).cast("long"))
        df = df.withColumn("feed", F.lit(name)).select(
            "record_id",
            "feed",
            F.col("pos").cast("long").alias("pos"),
            "ts",
            "cell",
            (F.col("driver_id") if "driver_id" in df.columns else F.lit(None)).cast("long").alias("driver_id"),
            (F.col("speed_kmh") if "speed_kmh" in df.columns else F.lit(None)).cast("double").alias("speed_kmh"),
            "reject_reason",
        )
        out = df if out is None else out.unionByName(df)
    return out


class FeedIntake:
    """Routes decoded feed elements to typed and quarantine tables under ``store``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.store, *parts])

    def _new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch has stored; only the dates of this batch are read."""
        dates = [r[0] for r in batch.select(F.to_date("arrival_ts")).distinct().collect()]
        stored = self._stored().where(F.col("date").isin(dates) & (F.col("batch") < batch_id))
        return batch.join(stored.select("record_id").distinct(), "record_id", "left_anti")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = decoded(self._new_records(batch, batch_id)).persist()
        try:
            for name in FEEDS:
                mine = rows.where(F.col("feed") == name)
                write_batch(mine.where(F.col("reject_reason").isNull()), self.path("typed", name), batch_id, "ts")
                write_batch(mine.where(F.col("reject_reason").isNotNull()), self.path("quarantine", name), batch_id, "ts")
        finally:
            rows.unpersist()

    def start(self, records: DataFrame, trigger: dict | None = None):
        """Start the intake query over a stream of feed records."""
        writer = records.writeStream.foreachBatch(self.handle).option("checkpointLocation", self.path("checkpoint"))
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def run_available(self, records: DataFrame) -> None:
        q = self.start(records, {"availableNow": True})
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def _stored(self) -> DataFrame:
        """Typed and quarantined rows of all feeds, with the partitions they lie in."""
        schema = COLUMNS + ", date date, batch long"
        out = self.spark.createDataFrame([], schema)
        for kind in ("typed", "quarantine"):
            for name in FEEDS:
                p = self.path(kind, name)
                if path_exists(self.spark, p):
                    out = out.unionByName(self.spark.read.schema(schema).parquet(p))
        return out

    def results(self) -> DataFrame:
        """Every element written so far: typed rows and quarantined rows together."""
        return self._stored().drop("date", "batch")
