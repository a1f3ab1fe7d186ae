"""Where jobs keep their outputs and checkpoints.

Jobs cut lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) gets a private
temporary folder when that setting is missing; a cluster must configure it.
Output tables go under ``spark.ridegrid.output.dir`` when set, else next to the
checkpoints.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.ridegrid.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Most bytes of rows that Python functions get at a time in small_batches.
BATCH_BYTES = 1 << 20


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridegrid-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the registered jobs."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = os.path.dirname(checkpoint_dir(spark).rstrip("/"))
        root = f"{base.rstrip('/')}/ridegrid-tables"
        spark.conf.set(OUTPUT_CONF, root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, input_folder: str) -> str:
    """Output folder for jobs over one input folder (stable across reruns)."""
    ident = os.path.abspath(input_folder.rstrip("/")) if "://" not in input_folder else input_folder
    tag = os.path.basename(ident.rstrip("/")) or "data"
    digest = hashlib.sha1(ident.encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}-{digest}"


def job_path(spark: SparkSession, input_folder: str, *parts: str) -> str:
    return "/".join([dataset_root(spark, input_folder), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the checkpoint folder (not created)."""
    import uuid

    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts, uuid.uuid4().hex])


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _without_shuffle_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries made and run in here leave no shuffle files.

    Otherwise those stay until the driver collects its garbage, and jobs of many steps pile them up.
    """
    return _setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run in here hand whole texts to Python about a megabyte at a time.

    Spark's own limit of 10,000 rows lets a batch of long documents take tens of
    megabytes, several times over, in every task.
    """
    return _setting(spark, BATCH_CONF, str(BATCH_BYTES))


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute df now and keep its rows, but not the shuffle files that this took, in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    with _without_shuffle_files(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Compute df now, into a new table under the checkpoint folder, and read it back.

    For loops that join a result with itself many times: a checkpoint keeps the
    size estimate of the plan it replaces, which each join squares, until the
    optimizer spends minutes on numbers of millions of digits. A table has its true size.
    """
    path = fresh_dir(df.sparkSession, "stored")
    with _without_shuffle_files(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
