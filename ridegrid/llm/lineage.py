"""Cut lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegrid.storage import checkpointed


def kept(df: DataFrame) -> DataFrame:
    """Compute df now and keep its rows in the session's shared checkpoint folder."""
    return checkpointed(df)
