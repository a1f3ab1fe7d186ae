"""Hard negatives for contrastive training, by slots between the positives' limits.

An anchor's positives are its best-scoring rows with the same label. A hard
negative of a positive has another label and scores between two shares of the
positive's score. These windows overlap, so instead of one search for each,
the positives' upper limits split an anchor's scores into disjoint slots:

* every task keeps the k best rows of each slot, and those lists are combined;
* slots follow each other in descending order, so the k best below a limit are
  the first k of its own slot and all later ones together.

Scores are inner products of vectors scaled to whole numbers, so they are
exact. Every anchor meets every row: anchors are taken in blocks of bounded
size, which all tasks hold while they read the rows once; rows are never copied
or shuffled.

Rows take no part if the label or vector is null or empty, a component is null or not
finite, or the scaled vector is longer than 3e9 (its scores may not fit a
long). Vectors only meet those of their own length. Ties go to the smaller id.
Repeated rows count each as a candidate; of anchors with one id, one takes part.
Further columns are not read, so they never clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.lineage import kept

#: Bytes of anchor vectors that every task holds at once.
BLOCK_BYTES = 8 << 20
TILE = 1024
LONGEST = 3e9
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class Rows:
    """Rows whose vectors have one length, scaled to whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


def usable_rows(table: pa.Table | pa.RecordBatch, scale: int) -> dict[int, Rows]:
    """Rows that take part, by vector length. The columns are id, label and vector."""
    ids, labels, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
    given = ids.is_valid().to_numpy(zero_copy_only=False) & labels.is_valid().to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes[given & (sizes > 0)]).tolist():
        at = np.flatnonzero(given & (sizes == size))
        x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        with np.errstate(all="ignore"):
            x = np.floor(scale * x)
            ok = np.sqrt((x * x).sum(1)) < LONGEST  # false for components that are null or not finite
        at = at[ok]
        found[size] = Rows(ids.take(pa.array(at)).to_numpy(), labels.take(pa.array(at)).to_numpy(), x[ok])
    return found


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, exactly."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)))
    longest = np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())
    if longest < 2**52:  # every partial sum is a whole number that a double holds
        return a @ b.T
    return a.astype(np.int64) @ b.T.astype(np.int64)


class BestRows:
    """The k best (score, id) of each cell; a cell is one slot of one anchor."""

    def __init__(self, cells: int, k: int):
        self.k, self.least = k, np.full(cells, _LOWEST)
        self.cell, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, cell: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[cell]
        cell, score, ids = (np.concatenate([old, new[near].astype(np.int64)]) for old, new in ((self.cell, cell), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, cell))
        cell = cell[order]
        rank = np.arange(len(cell)) - np.searchsorted(cell, cell)
        order, cell, full = order[rank < self.k], cell[rank < self.k], rank[rank < self.k] == self.k - 1
        self.cell, self.score, self.id = cell, score[order], ids[order]
        self.least[cell[full]] = self.score[full]


def add_positives(best: BestRows, rows: Rows, anchors: Rows, first: int) -> None:
    """Offer rows to the anchors of their label. Anchor i owns cell first + i."""
    for label in np.intersect1d(rows.labels, anchors.labels).tolist():
        mine, at = rows.take(rows.labels == label), np.flatnonzero(anchors.labels == label)
        for low in range(0, len(at), TILE):
            part = at[low : low + TILE]
            score = scores(mine.vectors, anchors.vectors[part])
            row, col = np.nonzero((score >= best.least[first + part]) & (mine.ids[:, None] != anchors.ids[part]))
            best.add(first + part[col], score[row, col], mine.ids[row])


def add_negatives(best: BestRows, rows: Rows, anchors: Rows, first: int, upper: np.ndarray, lower: np.ndarray) -> None:
    """Offer rows to anchors of other labels. Slot j of anchor i owns cell (first + i) * slots + j.

    upper and lower hold each anchor's limits in descending order.
    """
    slots = upper.shape[1]
    for low in range(0, len(anchors.ids), TILE):
        part = slice(low, low + TILE)
        top, bottom = upper[part], lower[part]
        score = scores(rows.vectors, anchors.vectors[part])
        inside = (score <= top[:, 0]) & (score >= bottom.min(1))
        inside &= (rows.labels[:, None] != anchors.labels[part]) & (rows.ids[:, None] != anchors.ids[part])
        row, col = np.nonzero(inside)
        score = score[row, col]
        slot = (score[:, None] <= top[col]).sum(1) - 1
        reached = score >= bottom[col, slot]
        row, col, score, slot = row[reached], col[reached], score[reached], slot[reached]
        best.add((first + low + col) * slots + slot, score, rows.ids[row])


def _search(rows: DataFrame, anchors: dict[int, Rows], scale: int, k: int, limits: dict[int, tuple] | None = None) -> DataFrame:
    """anchor_id, slot, score and id of each task's k best rows in every slot of every anchor."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, limits))
    slots = 1 if limits is None else next(iter(limits.values()))[0].shape[1]

    def best_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = shared.value
        first = dict(zip(anchors, np.cumsum([0, *(len(a.ids) for a in anchors.values())]).tolist(), strict=False))
        ids = np.concatenate([a.ids for a in anchors.values()])
        best = BestRows(len(ids) * slots, k)
        for batch in batches:
            for low in range(0, batch.num_rows, TILE):
                for size, part in usable_rows(batch.slice(low, TILE), scale).items():
                    if size not in anchors:
                        continue
                    if limits is None:
                        add_positives(best, part, anchors[size], first[size])
                    else:
                        add_negatives(best, part, anchors[size], first[size], *limits[size])
        columns = [ids[best.cell // slots], best.cell % slots, best.score, best.id]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "score", "id"])

    found = rows.mapInArrow(best_rows, "anchor_id long, slot long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def window_limits(anchors: Rows, found: pa.Table, slots: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper and lower score limits of each anchor's positives in descending order, in percent of their scores."""
    upper, lower = np.full((len(anchors.ids), slots), _LOWEST), np.full((len(anchors.ids), slots), _HIGHEST)
    order = np.argsort(anchors.ids)
    ids, score, rank = (found[c].to_numpy() for c in ("anchor_id", "score", "rank"))
    at = np.searchsorted(anchors.ids[order], ids)
    mine = np.flatnonzero(np.isin(ids, anchors.ids))
    at, rank, score = order[at[mine]], rank[mine] - 1, score[mine].astype(object)  # exact whole numbers of any size
    upper[at, rank] = score * high // 100
    lower[at, rank] = -(-score * low // 100)
    return upper, lower


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 10, low: int = 30, high: int = 90, scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    For each of an anchor's ``positives`` best rows of its label: the k best rows
    of other labels that score from low to high percent of the positive's score.
    Components are multiplied by scale and rounded down first.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    rows = vectors.select(columns)
    asked = anchors.select(columns).where("id is not null and label is not null and vector is not null")
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.label", "x.vector")
    count, longest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count * 8 * (longest or 0) // BLOCK_BYTES))
    asked = kept(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))

    results = []
    for block in range(blocks):
        held = {size: a for size, a in usable_rows(asked.where(F.col("block") == block).drop("block").toArrow(), scale).items() if len(a.ids)}
        if not held:
            continue
        best = kept(_search(rows, held, scale, positives))
        found = best.select("anchor_id", "score", "rank").toArrow()  # a few rows for each anchor of the block
        limits = {size: window_limits(a, found, positives, low, high) for size, a in held.items()}
        slots = _search(rows, held, scale, k, limits)
        ordered = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("far"), "id"))).alias("slots"))
        both = best.join(ordered, "anchor_id")
        below = F.slice(F.filter("slots", lambda x: x["slot"] >= F.col("rank") - 1), 1, k)
        window = F.filter(below, lambda x: -100 * x["far"] >= low * F.col("score"))
        each = both.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.posexplode(window).alias("at", "x"))
        results.append(kept(each.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("negative_id"), "positive_score", (-F.col("x.far")).alias("negative_score"))))
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)
