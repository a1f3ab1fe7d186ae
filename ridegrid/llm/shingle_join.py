"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least `similarity`. Linked sets must share elements near the start of one
common order, so only prefixes are indexed. That order goes by how often all documents
hold a shingle, the rarest first. Small sets enumerate the pairs of their prefix elements, large sets look
up single elements in inverted lists; the boundary is where enumeration would
cost more than the longer lists.

Equal sets are collapsed first. Then every set is verified against one leader:
the first set of most of its lists. Only sets that are still in different
components meet the rest of their lists, so large groups of copies don't produce
all their pairs. Of those, two sets meet only if enough elements follow the
shared key in both, and not again at keys that closely follow another shared one.

Texts are never shuffled for their keys: a text becomes a row of keys and a row
with the lowest quarter of its set before anything is joined. Only pairs that
pass by those quarters are compared as whole sets.

Words are lower-case (A-Z) runs without ASCII white space. A text of fewer than
SHINGLE words is one shingle; texts without words are empty and link with
nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.hashing import SMALL_SLICE_BYTES, mixed, sequence_hashes, word_runs
from ridegrid.llm.lineage import kept
from ridegrid.operators.components import connected
from ridegrid.operators.joins import measured_small_side

SHINGLE, SIMILARITY = 5, 75
#: How many times longer an inverted list of single elements may be than one of element pairs.
LIST_COST = 4
#: Most counters for the shingles of all documents (shingles share them by hash), and how many go in one row.
COUNTERS, COUNTERS_PER_ROW = 1 << 22, 1 << 16
#: How many preceding keys tell whether two sets have met already. It only affects speed.
PRECEDING = 4


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, all shingle hashes sorted within each text, bounds of the texts) for runs of texts."""
    for run in word_runs(column, lower=True, slice_bytes=SMALL_SLICE_BYTES):
        words = np.diff(run.first)
        counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
        owner = np.repeat(np.arange(len(words)), counts)
        start = run.first[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        shingle = sequence_hashes(run.hashes(), start, np.minimum(start + size, run.first[owner + 1]))
        order = np.lexsort((shingle, owner))
        shingle, owner = shingle[order], owner[order]
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])])[: len(owner)]
        yield run.rows.start, shingle[new], np.searchsorted(owner[new], np.arange(len(words) + 1))


def required(n: int, similarity: int = SIMILARITY) -> int:
    """Fewest shared elements of a set of n with any set it links to."""
    return -(-similarity * n // 100)


def enumerates(n: int, similarity: int = SIMILARITY) -> bool:
    """Whether listing all pairs of the prefix is cheaper than the lists of its single elements."""
    prefix = n - required(n, similarity) + 1
    return prefix + 1 <= 2 * LIST_COST


@lru_cache(maxsize=1 << 16)
def rooms(n: int, similarity: int = SIMILARITY) -> list[np.ndarray]:
    """For each kind of keys of a set of n: the most elements it can share with another set if no earlier key is shared."""
    prefix = n - required(n, similarity) + 1
    kinds = []
    # Linked sets may lie on both sides of the boundary, so those within reach of it give both kinds of keys.
    if enumerates(-(-n * similarity // 100), similarity) and n > 2:
        kinds.append(n - np.tril_indices(min(prefix + 1, n), -1)[0] + 1)
    if n and not enumerates(n, similarity):
        kinds.append(n - np.arange(prefix))
    return kinds


def signature(elements: np.ndarray, times: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Keys that a set shares with every set it links to, unless the two are equal.

    They are of the kinds that rooms() lists, one after the other. Keys of one kind have the same order in all sets.
    times has the counters of all shingles; their number is a power of two.
    """
    n = len(elements)
    elements = elements[np.argsort(times[elements & np.uint64(len(times) - 1)], kind="stable")]
    prefix = n - required(n, similarity) + 1
    keys = [np.zeros(0, np.uint64)]
    if enumerates(-(-n * similarity // 100), similarity) and n > 2:
        b, a = np.tril_indices(min(prefix + 1, n), -1)
        low, high = np.minimum(elements[a], elements[b]), np.maximum(elements[a], elements[b])
        keys.append(mixed(low * np.uint64(3) + high))
    if n and not enumerates(n, similarity):
        keys.append(elements[:prefix])
    return np.concatenate(keys)


def _summaries(documents: DataFrame) -> DataFrame:
    """doc_id, the size of its set, a hash of the set and its lowest quarter; and rows with a part of each task's counters.

    The quarter holds the upper halves of the hashes. That can only raise the
    number of elements that two sets seem to share.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(COUNTERS, max(COUNTERS_PER_ROW, 1 << (size >> 6).bit_length()))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(counters, np.uint32)
        for batch in batches:
            for row, sets, bounds in shingle_sets(batch.column(1)):
                np.add.at(times, (sets & np.uint64(counters - 1)).astype(np.int64), np.uint32(1))
                n, ident, top = np.diff(bounds), sequence_hashes(sets, bounds[:-1], bounds[1:]), (sets >> np.uint64(32)).astype(np.uint32)
                lowest = [top[a : a + size // 4 + 1].tobytes() if size else b"" for a, size in zip(bounds[:-1].tolist(), n.tolist(), strict=True)]
                columns = batch.column(0).slice(row, len(n)), pa.array(n), pa.array(ident.view(np.int64)), pa.array(lowest, pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())], names=names)
        if times.any():
            parts = [zlib.compress(part.tobytes(), 1) for part in times.reshape(-1, COUNTERS_PER_ROW)]
            nothing = [pa.nulls(len(parts), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=names)

    names = ["doc_id", "n_shingles", "ident", "lowest", "part", "times"]
    return documents.mapInArrow(summaries, "doc_id long, n_shingles long, ident long, lowest binary, part int, times binary")


def _times(summaries: DataFrame) -> np.ndarray:
    """The counters of the shingles of all documents."""

    def total(rows: pa.Table) -> pa.Table:
        times = sum(np.frombuffer(zlib.decompress(x.as_py()), np.uint32) for x in rows["times"])
        return pa.table({"part": rows["part"][:1], "times": pa.array([times.tobytes()], pa.binary())})

    parts = summaries.where("part is not null").select("part", "times").groupBy("part").applyInArrow(total, "part int, times binary").toArrow().sort_by("part")
    return np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(x.as_py(), np.uint32) for x in parts["times"])])


def _signatures(documents: DataFrame, times: np.ndarray, similarity: int) -> DataFrame:
    """doc, the size n of its set and its keys."""
    shared = documents.sparkSession.sparkContext.broadcast(times)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, bounds in shingle_sets(batch.column(1)):
                keys = [signature(sets[a:b], shared.value, similarity) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(keys)), pa.array(np.diff(bounds)), lists], names=["doc", "n", "keys"])

    return documents.mapInArrow(signatures, "doc long, n long, keys array<long>")


def _places(signatures: DataFrame, similarity: int) -> DataFrame:
    """The open keys of every set (doc, n, keys, label, open), each with its room and the keys before it."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = batch.column(2).flatten().to_numpy(), batch.column(2).value_lengths().to_numpy()
            if not len(keys):
                continue
            doc, n = (batch.column(i).to_numpy() for i in (0, 1))
            own = [(i, room) for i, size in zip(doc.tolist(), n.tolist(), strict=True) for room in rooms(size, similarity)]
            start = np.repeat(np.cumsum([0, *(len(room) for _, room in own[:-1])]), [len(room) for _, room in own])
            at = np.arange(len(keys))[:, None] - np.arange(PRECEDING, 0, -1)
            # Where nothing precedes, the document's own id stands in, which no other document has.
            before = np.where(at >= start[:, None], keys[np.maximum(at, 0)], np.repeat(doc, times)[:, None])
            before = pa.ListArray.from_arrays(pa.array(np.arange(0, before.size + 1, PRECEDING, dtype=np.int32)), pa.array(before.ravel()))
            columns = keys, np.repeat(doc, times), np.repeat(n, times), np.concatenate([room for _, room in own]).astype(np.int64), np.repeat(batch.column(3).to_numpy(), times)
            wanted, ends, asked = batch.column(4).flatten().to_numpy(), np.cumsum(times), np.cumsum(batch.column(4).value_lengths().to_numpy())
            met = [np.isin(keys[a:b], wanted[c:d]) for a, b, c, d in zip([0, *ends[:-1]], ends, [0, *asked[:-1]], asked, strict=True)]
            rows = pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), before], names=["key", "doc", "n", "room", "label", "before"])
            yield rows.filter(pa.array(np.concatenate(met)))

    return signatures.mapInArrow(places, "key long, doc long, n long, room long, label long, before array<long>")


def _members(pairs: DataFrame) -> DataFrame:
    """doc_id of every document in the pairs (a, b)."""
    return measured_small_side(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())


def _linked(pairs: DataFrame, documents: DataFrame, summaries: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: first by the lowest quarter of each set, then by whole sets."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, bounds in shingle_sets(batch.column(1)):
                data = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(data)), pa.array(np.diff(bounds)), pa.array(data, pa.binary())], names=["doc", "n", "elements"])

    lowest = summaries.join(_members(pairs), "doc_id", "left_semi").select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.col("lowest").alias("elements"))
    likely = _similar(pairs, lowest, similarity, whole=False)
    sets = documents.join(_members(likely), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(contents, "doc long, n long, elements binary")
    return _similar(likely, kept(sets), similarity, whole=True)


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int, whole: bool) -> DataFrame:
    """The pairs that may be similar enough by the lowest quarters of their sets, or that are by their whole sets."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.uint64 if whole else np.uint32
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True):
                x, y = np.frombuffer(x, kind), np.frombuffer(y, kind)
                rest = 0
                if not whole:  # at best everything above the part that both show is shared
                    top = min(x[-1], y[-1])
                    x, y = x[: np.searchsorted(x, top, "right")], y[: np.searchsorted(y, top, "right")]
                    rest = min(n - len(x), m - len(y))
                shared = rest
                if len(x) and len(y):
                    shared += int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * shared >= similarity * (n + m - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "n", "x"), "a").join(sets.toDF("b", "m", "y"), "b").where(f"100 * least(n, m) >= {similarity} * greatest(n, m)")
    return kept(joined.select("a", "b", "n", "m", "x", "y").mapInArrow(test, "a long, b long"))


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document."""
    documents = documents.select("doc_id", "text")
    summaries = kept(_summaries(documents))
    times, summaries = _times(summaries), summaries.where("part is null")
    sizes = summaries.select("doc_id", "n_shingles", "ident")
    same = sizes.where("n_shingles > 0").groupBy("ident", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    copies = kept(sizes.join(measured_small_side(same), ["ident", "n_shingles"]).where("doc_id > first").select("doc_id", "first"))
    signatures = kept(_signatures(documents, times, similarity).join(measured_small_side(copies.select(F.col("doc_id").alias("doc"))), "doc", "left_anti"))
    rows = signatures.select(F.explode("keys").alias("key"), "doc").repartition("key")
    ends = rows.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").drop("high")
    lists = kept(rows.join(ends, "key"))
    led = lists.where("low < doc").groupBy("doc", "low").count()
    tested = kept(led.groupBy("doc").agg(F.max_by("low", "count").alias("a")).select("a", F.col("doc").alias("b")))
    links = _linked(tested, documents, summaries, similarity)
    labels = measured_small_side(connected(links))
    # Lists that still span several components: their sets meet across components.
    labelled = lists.select("key", "doc").join(labels, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("component", "doc").alias("label"))
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("key")
    met = kept(labelled.join(open_keys, "key", "left_semi").groupBy("doc", "label").agg(F.collect_set("key").alias("open")))
    left = kept(_places(signatures.join(met, "doc").select("doc", "n", "keys", "label", "open"), similarity)).select("key", "doc", "n", "room", "before", "label")
    other = left.toDF("key", "other", "m", "other_room", "other_before", "other_label")
    enough = f"{100 + similarity} * least(room, other_room) >= {similarity} * (n + m)"
    first = f"doc < other and label != other_label and {enough} and not arrays_overlap(before, other_before)"
    across = left.join(other, "key").where(first).select(F.col("doc").alias("a"), F.col("other").alias("b")).distinct()
    more = _linked(kept(across.join(tested, ["a", "b"], "left_anti")), documents, summaries, similarity)
    every = links.union(more).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    found = connected(every)
    return sizes.join(measured_small_side(found), F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
