"""Tables of results per tick, written a range of ticks at a time.

A market table grows by closes: each adds the rows of the ticks since the last
one. A range may also be computed again, because late rows arrived or because
a whole history is rebuilt. So every write lands in a partition of its own,
next to the rows already there, and a small log notes which ticks it covers.
For each tick, readers take the latest write that covers it:

* a close never rewrites earlier ticks;
* computing a range again replaces all its rows, also in cells that no longer
  have one;
* a write that stops half-way isn't in the log, so nobody reads it;
* earlier versions can still be read.

A table has one writer at a time. ``compact`` merges all live rows into one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.storage import path_exists

LOG_SCHEMA = "write long, after_us long, until_us long"
#: Bounds of a range without a first or last tick, in micro-seconds.
FIRST, LAST = -(2**62), 2**62


def live_ranges(log: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(write, after, until) for the ticks that each write still provides: after < tick <= until."""
    live, covered = [], []  # covered: disjoint ranges, in order
    for write, after, until in sorted(log, reverse=True):
        at = after
        for low, high in [*covered, (until, until)]:
            if at < min(low, until):
                live.append((write, at, min(low, until)))
            at = max(at, min(high, until))
        merged = []
        for low, high in sorted([*covered, (after, until)]):
            if merged and low <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
            else:
                merged.append((low, high))
        covered = merged
    return live


class TickTable:
    """Rows with a ``valid_from`` tick at ``path``, partitioned by write and date."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _log(self) -> list[tuple[int, int, int]]:
        if not path_exists(self.spark, f"{self.path}/log"):
            return []
        return [tuple(r) for r in self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").distinct().collect()]

    def write(self, rows: DataFrame, after_us: int | None = None, until_us: int | None = None) -> int:
        """Replace the ticks in (after_us, until_us] by ``rows``, which must lie in that range; returns the write's number."""
        after, until = FIRST if after_us is None else after_us, LAST if until_us is None else until_us
        number = 1 + max((w for w, _, _ in self._log()), default=0)
        columns = self.spark.createDataFrame([], self.schema).columns
        (
            rows.select(*columns, F.to_date("valid_from").alias("date"))
            .repartition(F.col("valid_from"))
            .sortWithinPartitions("date", "valid_from")
            .write.mode("overwrite")
            .partitionBy("date")
            .parquet(f"{self.path}/data/write={number}")
        )
        entry = self.spark.range(1).select(*(F.lit(v).cast("long").alias(c) for c, v in (("write", number), ("after_us", after), ("until_us", until))))
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return number

    def read(self, after_us: int | None = None, until_us: int | None = None, version: int | None = None) -> DataFrame:
        """Current rows with after_us < valid_from <= until_us, or those that were current after write ``version``."""
        after, until = FIRST if after_us is None else after_us, LAST if until_us is None else until_us
        log = [e for e in self._log() if version is None or e[0] <= version]
        live = [(w, max(a, after), min(u, until)) for w, a, u in live_ranges(log) if a < until and u > after]
        empty = self.spark.createDataFrame([], self.schema)
        if not live:
            return empty
        stored = self.spark.read.schema(f"{self.schema}, write long, date date").parquet(f"{self.path}/data")
        stored = stored.where(F.col("write").isin([w for w, _, _ in live]))
        at = F.unix_micros("valid_from")
        if len(live) == 1:
            return stored.where((at > live[0][1]) & (at <= live[0][2])).select(empty.columns)
        ranges = F.broadcast(self.spark.createDataFrame(live, LOG_SCHEMA))  # a row for each write since the last compaction
        return stored.join(ranges, "write").where((at > F.col("after_us")) & (at <= F.col("until_us"))).select(empty.columns)

    def compact(self) -> int:
        """Merge the current rows of all writes into one."""
        return self.write(self.read())
