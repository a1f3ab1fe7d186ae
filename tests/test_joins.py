"""Small join sides are broadcast only when their measured size is under the bound; kept tables take no more disk than their rows."""

from __future__ import annotations

import glob
import time

import pytest
from pyspark.sql import functions as F

from ridegrid.operators.joins import measured_small_side
from ridegrid.storage import SHUFFLE_CLEANUP_CONF, checkpointed, stored


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 20_000).select(F.col("id"), (F.col("id") % 7).alias("k"))
        labels = spark.createDataFrame([(k, f"label-{k}") for k in range(6)], "k long, label string")

        small = big.join(measured_small_side(labels), "k")
        assert "BroadcastHashJoin" in plan_of(small)

        over = big.join(measured_small_side(labels, max_rows=5), "k")
        assert "BroadcastHashJoin" not in plan_of(over)

        # Rows with k = 6 have no label; both plans drop them alike.
        assert small.count() == over.count() == big.where(F.col("k") < 6).count()
        assert small.exceptAll(over).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("keep", [checkpointed, stored])
def test_kept_tables_leave_no_shuffle_files(spark, keep):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {path for folder in disk.localDirsString() for path in glob.glob(f"{folder}/*/shuffle_*")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    kept = keep(spark.range(1000).repartition(4, "id"))
    deadline = time.time() + 30  # Spark removes them in the background
    while files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    assert kept.count() == 1000
