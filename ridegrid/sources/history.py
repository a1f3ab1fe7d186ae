"""History tables: append-only time series partitioned by date.

Writes are upserts on a key: rows of the batch replace stored rows with the same
key, and only the date partitions the batch touches are rewritten (dynamic
partition overwrite).  Replaying a batch therefore changes nothing, which keeps
sinks idempotent when a micro-batch or a whole job is run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.storage import checkpoint_dir, path_exists

DATE_COLUMN = "date"

SURGE_KEY = ("valid_from", "cell")
CONGESTION_KEY = ("valid_from", "cell")
WEATHER_KEY = ("valid_from",)


def _with_date(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(DATE_COLUMN, F.to_date(F.col(time_column)))


def read_history(spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema=None) -> DataFrame:
    """Scan a history table; the date partition column is dropped unless asked for.

    With a schema, a table that nothing was written to yet reads as empty.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if columns is not None:
        return df.select(*columns)
    return df.drop(DATE_COLUMN)


def upsert_history(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    key: Sequence[str],
    time_column: str = "valid_from",
) -> list:
    """Upsert ``batch`` into the date-partitioned table at ``target``.

    Returns the list of dates rewritten.  Within the batch, one row per key is
    kept.  The batch is computed once into a reliable checkpoint, which gives
    the dates to rewrite; into an existing table, the merged partitions are
    checkpointed too before the overwrite, so the write never reads the files
    it replaces.
    """
    columns = [c for c in batch.columns if c != DATE_COLUMN]
    batch = _with_date(batch.select(*columns).dropDuplicates(list(key)), time_column)
    checkpoint_dir(spark)
    batch = batch.checkpoint(eager=True)
    dates = [r[0] for r in batch.select(DATE_COLUMN).distinct().collect()]
    if not dates:
        return []
    merged = batch
    if path_exists(spark, target):
        stored = spark.read.parquet(target).where(F.col(DATE_COLUMN).isin(dates))
        kept = stored.join(batch.select(*key), list(key), "left_anti")
        merged = batch.unionByName(kept.select(*batch.columns)).checkpoint(eager=True)
    (
        merged.repartition(F.col(time_column))
        .sortWithinPartitions(DATE_COLUMN, *key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(target)
    )
    return dates


def write_surge(spark: SparkSession, df: DataFrame, target: str) -> list:
    """Append surge rows to a surge history table, replacing rows on (valid_from, cell)."""
    return upsert_history(spark, df, target, SURGE_KEY)


def write_congestion(spark: SparkSession, df: DataFrame, target: str) -> list:
    """Append congestion rows, replacing rows on (valid_from, cell)."""
    return upsert_history(spark, df, target, CONGESTION_KEY)


def write_weather(spark: SparkSession, df: DataFrame, target: str) -> list:
    """Append weather rows, replacing rows on valid_from."""
    return upsert_history(spark, df, target, WEATHER_KEY)
