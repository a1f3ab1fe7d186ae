"""Streaming sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` read as a stream, oldest files first.

    A folder is watched for new files.  A single file is addressed through a
    one-name glob, because the file source watches folders or patterns.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not _is_dir(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        path = f"{head}/{{{name}}}"
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table, with its declared schema, as a stream."""
    return file_stream(spark, table_path(folder, name), SCHEMAS[name], max_files_per_trigger)


def write_batch(df: DataFrame, target: str, batch_id: int, time_column: str | None = None) -> None:
    """Write one micro-batch so that replaying the batch replaces its own output.

    Rows go to partitions ``date=<day of time_column>/batch=<batch_id>``; the
    dynamic overwrite touches only the partitions this batch writes, so a
    batch that is run again after a failure leaves no copies.
    """
    day = F.to_date(F.col(time_column)) if time_column else F.lit(None).cast("date")
    (
        df.withColumn("date", day)
        .withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch")
        .parquet(target)
    )
