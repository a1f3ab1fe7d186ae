"""Deal documents into blocks that fit into a task's memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def block_of(df: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> Column:
    """A block number for each row, from its integer key alone.

    Neighbouring keys share a block, so a task that reads neighbouring
    documents touches few blocks. Keys with few gaps are cut into even ranges,
    so no block gets more than twice its share of them. Where keys are sparse
    or far apart, runs of keys are hashed instead.
    """
    rows, size, low, high = df.agg(F.count("*"), F.sum(F.octet_length(text)), F.min(key), F.max(key)).first()
    blocks = max(12, -(-(size or 0) // block_bytes))
    if low is not None and high - low < 2 * rows:
        return F.floor((F.coalesce(F.col(key), F.lit(low)) - F.lit(low)) / -(-(high - low + 1) // blocks)).cast("int")
    run = 1 << max(0, (rows // blocks).bit_length() - 1)
    return F.pmod(F.xxhash64(F.floor(F.coalesce(F.col(key), F.lit(0)) / run)), F.lit(2 * blocks)).cast("int")
