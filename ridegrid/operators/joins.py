"""Joins with a small side: the side is measured before it is broadcast.

The small sides in this library hold one row per tick, per observation or per
delivered file, so their size follows the time span or the file count, not
the event volume.  They are still counted before being broadcast; a side over
the bound is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.storage import checkpointed

# Largest side, in rows, that is sent whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def measured_small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` computed once into a reliable checkpoint and marked for broadcast if it has at most ``max_rows`` rows.

    A larger side comes back unmarked, and the join shuffles both sides on the
    join keys.
    """
    side = checkpointed(df)
    return F.broadcast(side) if side.count() <= max_rows else side


def shuffle_partitions(df: DataFrame) -> int:
    """The session's configured shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
