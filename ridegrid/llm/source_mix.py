"""Mix sources of documents to target sizes by fitting exact budgets.

Each source gets a target in words. Whole copies of the source fill it first;
what then remains is a budget for a subset of its documents. Documents are
counted by exact size, most of the budget is shared out in proportion to those
counts, and a bounded knapsack over the counts fills the rest, mostly to the
last word. Which documents of a size are taken is a seeded draw, so reruns agree.

Only (source, size, count) rows reach the task that plans a source: with W
words there are at most sqrt(2 W) different sizes. Documents of one size are drawn in
slots of bounded size, so a source or size with a third of all rows is split.

A null text has no words, and a null source is a source of its own. Documents
without words are never taken. Repeated rows count each by itself. Only the
columns named here are read, so further columns never clash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.lineage import kept
from ridegrid.operators.joins import measured_small_side

WORD = r"[^\x20\x09-\x0D]+"
#: Cells of the knapsack. A larger budget is measured in units of several words.
CELLS = 1 << 20
#: Documents of equal source and size that are drawn in one group.
SLOT_ROWS = 100_000


def document_sizes(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """key, source and size, the number of words of each whole text."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """source, source_size and position (from 0, by code point, null last), numbered without one task for all."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The generated id holds the partition of the sort above bit 33 and the row in it below.
    ordered = kept(totals.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()))
    ordered = ordered.select("source", "source_size", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("row"))
    counts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each partition
    return ordered.join(F.broadcast(offsets), "part").select("source", "source_size", (F.col("before") + F.col("row")).alias("position"))


def shared_targets(sources: DataFrame, share: float, most: float = 2.0) -> DataFrame:
    """Add target: ``share`` of all source sizes, dealt by weight, but at most ``most`` times a source's own size.

    What a full source cannot take goes to the others by weight. A row needs
    source_size and a positive weight.
    """
    sources = kept(sources)
    limit = most * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if total is None:
        return sources.withColumn("target", F.lit(0.0))
    budget, full, level = share * total, 0, share * total / weights
    while True:
        above = limit <= level * F.col("weight")
        spent, open_weight, now_full = sources.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        if now_full == full:
            return sources.withColumn("target", F.least(limit, level * F.col("weight")))
        full, level = now_full, (budget - (spent or 0)) / open_weight


def fill(sizes: Sequence[int], counts: Sequence[int], budget: int, cells: int = CELLS) -> dict[int, int]:
    """Documents to take of each size so that their words add up to the largest sum within budget.

    The sum is exact if budget fits into the cells, else at most a unit for each document below it.
    """
    unit = -(-budget // cells) or 1
    cap = budget // unit
    reached, step = np.zeros(cap + 1, bool), np.zeros(cap + 1, np.int32)
    reached[0] = True
    pieces: list[tuple[int, int, int]] = []
    for size, count in zip(sizes, counts, strict=True):
        cost = -(-size // unit)
        left, piece = min(count, cap // cost), 1
        while left and not reached[cap]:  # 1, 2, 4, ... documents at once make up every number of them
            n = min(piece, left)
            new = np.flatnonzero(reached[: cap + 1 - n * cost] & ~reached[n * cost :]) + n * cost
            pieces.append((size, n, n * cost))
            reached[new], step[new] = True, len(pieces)
            left, piece = left - n, piece * 2
    at, taken = int(np.flatnonzero(reached)[-1]), {}
    while at:
        size, n, cost = pieces[step[at] - 1]
        taken[size] = taken.get(size, 0) + n
        at -= cost
    return taken


def plan(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """Documents to take of each size (ascending, above 0) for a budget in words."""
    total = sum(s * n for s, n in zip(sizes, counts, strict=True))
    if budget >= total:
        return list(counts)
    taken, bulk = [0] * len(sizes), max(0, budget - 2 * sizes[-1])  # the knapsack fills what is kept back here
    seen = given = 0
    for i in range(len(sizes) - 1, -1, -1):
        seen += counts[i] * sizes[i]
        taken[i] = min(counts[i], (bulk * seen // total - given) // sizes[i])
        given += taken[i] * sizes[i]
    more = fill(sizes, [n - t for n, t in zip(counts, taken, strict=True)], budget - given)
    return [t + more.get(s, 0) for s, t in zip(sizes, taken, strict=True)]


def _planned(group: pa.Table) -> pa.Table:
    group = group.sort_by("size")
    whole, target = group["source_size"][0].as_py(), round(group["target"][0].as_py())
    copies = target // whole
    extra = plan(group["size"].to_pylist(), group["n"].to_pylist(), target - copies * whole)
    columns = {"copies": pa.array([copies] * len(extra), pa.int64()), "extra": pa.array(extra, pa.int64())}
    return pa.table({c: group[c] for c in ("position", "size", "n")} | columns)


def mix(sizes: DataFrame, targets: DataFrame, seed: int = 0, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """key, size, source_size, target and copies: how often the mix takes each document.

    ``sizes`` has key, source and size; ``targets`` has source, source_size, target and
    position, a number of its own for each source.
    """
    side = measured_small_side(targets.select(F.col("source").alias("name"), "source_size", "target", "position"))
    rows = sizes.join(side, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    counted = rows.where("size > 0").groupBy("position", "size").agg(F.count("*").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    planned = measured_small_side(counted.groupBy("position").applyInArrow(_planned, "position long, size long, n long, copies long, extra long"))

    lot = F.xxhash64(F.lit(seed), "key")
    slot = F.pmod(lot, F.ceil(F.col("n") / slot_rows)).alias("slot")
    rows = rows.join(planned, ["position", "size"], "left").select("*", lot.alias("lot"), slot)
    same = ["position", "size", "slot"]
    drawn = F.col("extra").between(1, F.col("n") - 1)
    before = F.sum("in_slot").over(Window.partitionBy("position", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = rows.where(drawn).groupBy(*same).agg(F.count("*").alias("in_slot")).select(*same, F.coalesce(before, F.lit(0)).alias("before"))
    ranked = rows.where(drawn).withColumn("rank", F.row_number().over(Window.partitionBy(*same).orderBy("lot", "key"))).join(slots, same)
    columns = ["key", "size", "source_size", "target"]
    some = ranked.select(*columns, (F.col("copies") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")).alias("copies"))
    settled = rows.where(~F.coalesce(drawn, F.lit(False)))
    alike = settled.select(*columns, F.coalesce(F.col("copies") + (F.col("extra") > 0).cast("long"), F.lit(0)).alias("copies"))
    return some.unionByName(alike)
