"""Find benchmark passages in a corpus, paraphrases included, by latent semantic retrieval.

Passages become TF-IDF vectors over hashed words. A randomised singular value
decomposition (single-pass Nystrom form) of all passages of the corpus gives a
latent space. Windows about
as long as a benchmark item slide over every whole text. Those whose latent
cosine with an item is high, and all places where most of an item's telling words
(its answer) meet, are checked word by word: by the longest common subsequence,
and by whether the telling words occur.

Words are lower-case and lose ASCII punctuation. Null or empty texts and items
match nothing. Items repeated in the benchmark are reported under each id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.hashing import Words, word_runs
from ridegrid.llm.lineage import kept

FEATURES = 1 << 14
DIMENSIONS, OVERSAMPLED = 32, 16
PASSAGE_WORDS = 64
#: Text that one task adds to the latent space, as each returns a matrix of fixed size; and features in one row of it.
FITTED_BYTES, FEATURES_PER_ROW = 32 << 20, 1 << 10
#: Items that are fetched and searched for at a time.
ITEMS_PER_SEARCH = 20_000

CANDIDATE_COSINE = 0.6
#: Shares of an item's words that must occur in order: alone, or together with its telling words.
COPIED, PARAPHRASED = 0.75, 0.5
TELLING_WORDS, TELLING_SHARE = 5, 0.8
#: Telling words that any leak must hold; windows without them aren't read word by word.
TELLING_LEAST = 2


@dataclass
class LatentSpace:
    """idf of each feature and the projection of a weighted feature into the latent space."""

    idf: np.ndarray
    words: np.ndarray


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def _passages(run: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature of each word, the passage it is in, and the first word of each passage."""
    owner = np.repeat(np.arange(len(run.first) - 1), np.diff(run.first))
    starts = np.flatnonzero((np.arange(len(owner)) - run.first[owner]) % PASSAGE_WORDS == 0)
    return _features(run.hashes()), np.repeat(np.arange(len(starts)), np.diff(starts, append=len(owner))), starts


def _sums(rows: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each row's values at the given places, summed from one bound in first to the next.

    One row is gathered at a time: it stays in the processor's cache and takes little memory.
    """
    return np.stack([np.add.reduceat(row[at], first) for row in rows])


def fit_space(documents: DataFrame, text: str = "text") -> LatentSpace:
    """Document frequencies and a latent space, both of all passages."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, passages = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for run in word_runs(batch.column(0), punctuation=False):
                feature, passage, starts = _passages(run)
                in_passage = passage * FEATURES + feature
                in_passage = np.sort(in_passage.astype(np.uint32) if len(starts) * FEATURES < 1 << 32 else in_passage)
                once = np.flatnonzero(np.diff(in_passage.astype(np.int64), prepend=-1))
                found += np.bincount(in_passage[once] % FEATURES, minlength=FEATURES)
                passages += len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES), pa.int32()), pa.array(np.append(passages, found))], names=["feature", "n"])

    documents = documents.select(text)
    by_feature = np.zeros(FEATURES + 1)
    for r in documents.mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        by_feature[r.feature + 1] = r.n
    idf = np.log((by_feature[0] + 1) / (by_feature[1:] + 1))
    product, start = _fitted(documents, idf)
    return LatentSpace(idf, (idf[:, None] * _whitened_basis(start, product)).astype(np.float32))


def _fitted(documents: DataFrame, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A'A times a random orthonormal start, and that start; A has the weighted features of every passage of the texts."""
    start = np.linalg.qr(np.random.default_rng(17).standard_normal((FEATURES, DIMENSIONS + OVERSAMPLED)))[0]
    weighted = (idf[:, None] * start).astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(np.ascontiguousarray(weighted.T))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of the product that comes from this task's passages, without the last factor idf."""
        product, weighted = np.zeros(start_shape), shared.value
        for batch in batches:
            for run in word_runs(batch.column(0), punctuation=False):
                feature, passage, starts = _passages(run)
                if not len(feature):
                    continue
                squares = np.maximum(np.add.reduceat(idf[feature] ** 2, starts), 1e-12).astype(np.float32)
                projected = _sums(weighted, feature, starts) / squares
                order = np.argsort(feature.astype(np.uint16), kind="stable")
                feature = feature[order]
                first = np.flatnonzero(np.diff(feature, prepend=-1))
                product[feature[first]] += _sums(projected, passage[order], first).T
        parts = [part.tobytes() for part in product.astype(np.float32).reshape(-1, FEATURES_PER_ROW * start_shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["part", "product"])

    def total(rows: pa.Table) -> pa.Table:
        parts = sorted(rows["product"].to_pylist())  # the same order, and so the same sum, in every run
        summed = sum(np.frombuffer(x, np.float32).astype(float) for x in parts)
        return pa.table({"part": rows["part"][:1], "product": pa.array([summed.tobytes()], pa.binary())})

    start_shape = start.shape
    size = documents.agg(F.sum(F.octet_length(documents.columns[0]))).first()[0] or 0
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, -(-size // FITTED_BYTES))
    rows = documents.coalesce(tasks).mapInArrow(multiply, "part int, product binary").groupBy("part").applyInArrow(total, "part int, product binary")
    parts = [np.frombuffer(r.product) for r in sorted(rows.collect())]
    shared.destroy()
    return idf[:, None] * (np.concatenate(parts).reshape(start.shape) if parts else np.zeros(start.shape)), start


def _whitened_basis(start: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of A over their singular values, from A'A times an orthonormal start."""
    shift = 1e-6 * max(np.linalg.norm(product), 1e-12)
    shifted = product + shift * start
    core = start.T @ shifted
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, shift))
    left, singular, _ = np.linalg.svd(shifted @ root, full_matrices=False)
    return left[:, :DIMENSIONS] / np.sqrt(np.maximum(singular[:DIMENSIONS] ** 2 - shift, shift))


def common_subsequence(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; item has a bit mask of places for each of its words."""
    full = (1 << length) - 1
    state = full
    for word in words:
        if mask := item.get(word):
            match = state & mask
            state = ((state + match) | (state - match)) & full
    return length - state.bit_count()


class Items:
    """Benchmark items ready for search, grouped by the window width that suits their length."""

    def __init__(self, ids: list, texts: pa.Array, space: LatentSpace):
        self.ids, self.masks, self.sizes, self.telling, vectors = [], [], [], [], []
        for run in word_runs(texts, punctuation=False):
            hashes = run.hashes()
            for i in range(len(run.first) - 1):
                words = hashes[run.first[i] : run.first[i + 1]]
                if not len(words):
                    continue
                masks: dict[int, int] = {}
                for at, word in enumerate(words.tolist()):
                    masks[word] = masks.get(word, 0) | 1 << at
                self.ids.append(ids[run.rows.start + i])
                self.masks.append(masks)
                self.sizes.append(len(words))
                order = np.argsort(-space.idf[_features(words)], kind="stable")
                self.telling.append(set(words[order[:TELLING_WORDS]].tolist()))
                vectors.append(space.words[_features(words)].sum(0))
        self.vectors = np.array(vectors, np.float32).reshape(-1, DIMENSIONS)
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-12)
        width = 1 << np.maximum(2, np.round(np.log2(np.maximum(self.sizes, 1))).astype(int)) if self.sizes else np.zeros(0, int)
        pairs = sorted((word, item) for item, words in enumerate(self.telling) for word in words)
        self.telling_word = np.array([w for w, _ in pairs], np.uint64)
        self.telling_item = np.array([i for _, i in pairs], np.int64)
        self.by_width = {int(w): np.flatnonzero(width == w) for w in np.unique(width)}


def telling_places(items: Items, hashes: np.ndarray) -> np.ndarray:
    """Every place of an item's telling word, as item << 32 | place, sorted."""
    low, high = (np.searchsorted(items.telling_word, hashes, side) for side in ("left", "right"))
    places = np.flatnonzero(high > low)
    times = (high - low)[places]
    turn = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    return np.sort(items.telling_item[np.repeat(low[places], times) + turn] << 32 | np.repeat(places, times))


def told_passages(items: Items, telling_at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Item, text and bounds of each passage where enough of an item's telling words for a leak meet within its length."""
    if not len(telling_at):
        return (np.zeros(0, np.int64),) * 4
    needed = np.array([int(np.ceil(TELLING_SHARE * len(words))) for words in items.telling])
    item, place = telling_at >> 32, telling_at & 0xFFFFFFFF
    size = np.array(items.sizes)[item]
    until = np.arange(len(item)) + needed[item] - 1
    last = place[np.minimum(until, len(item) - 1)]
    text = np.searchsorted(first, place, "right") - 1
    near = (until < len(item)) & (item[np.minimum(until, len(item) - 1)] == item) & (last - place < size) & (last < first[text + 1])
    item, place, last, size, text = (x[near] for x in (item, place, last, size, text))
    return item, text, np.maximum(first[text], last + 1 - size), np.minimum(first[text + 1], place + size)


def search_texts(column: pa.Array, items: Items, space: LatentSpace) -> Iterator[tuple[int, int, float, float, float]]:
    """(row, item, cosine, share of the item's words in order, share of its telling words) for every leak."""
    dimensions = np.ascontiguousarray(space.words.T)
    for run in word_runs(column, punctuation=False):
        hashes = run.hashes()
        if not len(hashes):
            continue
        total, feature = np.zeros((DIMENSIONS, len(hashes) + 1), np.float32), _features(hashes)
        for weights, summed in zip(dimensions, total, strict=True):
            np.cumsum(weights[feature], out=summed[1:])
        sizes, all_sizes = np.diff(run.first), np.array(items.sizes)
        telling_at = telling_places(items, hashes)
        best: dict[tuple[int, int], tuple] = {}

        def read(item: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray, cosine: np.ndarray) -> None:
            """Check passages word by word."""
            for item, text, first, last, cosine in zip(*(x.tolist() for x in (item, text, first, last, cosine)), strict=True):
                n = items.sizes[item]
                words = hashes[first:last].tolist()
                overlap = common_subsequence(items.masks[item], n, words) / n
                telling = len(items.telling[item].intersection(words)) / len(items.telling[item])
                if overlap >= COPIED or (overlap >= PARAPHRASED and telling >= TELLING_SHARE):
                    key = run.rows.start + text, item
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (overlap, telling, cosine))

        item, text, first, last = told_passages(items, telling_at, run.first)
        vectors = (total[:, last] - total[:, first]).T
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        read(item, text, first, last, (vectors * items.vectors[item]).sum(1))
        for width, group in items.by_width.items():
            stride = max(1, width // 3)
            counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - width) // stride)), 0)
            owner = np.repeat(np.arange(len(sizes)), counts)
            start = run.first[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * stride
            end = np.minimum(start + width, run.first[owner + 1])
            vectors = (total[:, end] - total[:, start]).T
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            for low in range(0, len(group), 512):
                cosine = vectors @ items.vectors[group[low : low + 512]].T
                w, i = np.nonzero(cosine >= CANDIDATE_COSINE)
                item = group[low + i]
                first = np.maximum(run.first[owner[w]], start[w] - all_sizes[item] // 2)
                last = np.minimum(run.first[owner[w] + 1], end[w] + all_sizes[item] // 2)
                told = np.searchsorted(telling_at, item << 32 | last) - np.searchsorted(telling_at, item << 32 | first)
                likely = np.flatnonzero(told >= np.minimum(TELLING_LEAST, all_sizes[item]))
                read(*(x[likely] for x in (item, owner[w], first, last, cosine[w, i])))
        for (row, item), (overlap, telling, cosine) in best.items():
            yield row, item, cosine, overlap, telling


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, overlap and telling for every benchmark item found in a document."""
    space = fit_space(documents)
    session = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    searches = max(1, -(-items.count() // ITEMS_PER_SEARCH))
    items = kept(items.repartition(searches).withColumn("search", F.spark_partition_id()))
    found = []
    for number in range(searches):
        part = items.where(F.col("search") == number).orderBy("item_id").toArrow()
        shared = session.sparkContext.broadcast((Items(part["item_id"].to_pylist(), part["text"], space), space))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, space = shared.value
            for batch in batches:
                leaks = list(search_texts(batch.column(1), items, space))
                keys = batch.column(0).take(pa.array([x[0] for x in leaks], pa.int64()))
                columns = [pa.array([items.ids[x[1]] for x in leaks], pa.int64()), *(pa.array([x[i] for x in leaks], pa.float64()) for i in (2, 3, 4))]
                yield pa.RecordBatch.from_arrays([keys, *columns], names=["doc_id", "item_id", "cosine", "overlap", "telling"])

        found.append(kept(documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, cosine double, overlap double, telling double")))
        shared.destroy()
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
