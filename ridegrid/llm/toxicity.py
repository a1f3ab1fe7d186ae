"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the vector of its own hash bucket plus the mean of
the vectors of its character trigrams, so that unseen forms of known insults
still count. The network reads overlapping windows of a text, and the text's
score is that of its most toxic window. Training runs in numpy on a bounded
sample of labelled texts; scoring runs over whole texts on the executors.

Null and empty texts are scored as one empty window. Without any labelled text
of one class every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.hashing import Words, joined, mixed, word_runs

WINDOW, STRIDE = 32, 24
#: Hash buckets of words, then of character trigrams; bucket 0 of each pads.
WORD_BUCKETS, TRIGRAM_BUCKETS = 1 << 14, 1 << 13
WIDTH, HIDDEN = 8, 8

#: Texts whose words and trigrams are counted at a time.
TEXTS_AT_ONCE = 250
#: Most labelled texts of each class that the network learns from.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000

Model = dict[str, np.ndarray]


def word_features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct words; give each its word bucket and its trigram buckets.

    Returns the number of every word (from 1; 0 pads), and for the distinct
    words the word bucket, all trigram buckets in a row and the bounds of each.
    """
    _, where, number = np.unique(hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[where], words.ends[where]
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(int(bounds[-1])) + np.repeat(starts - bounds[:-1], sizes)
    byte = lambda at: words.data[at].astype(np.uint64)
    first, last = np.zeros(len(at), bool), np.zeros(len(at), bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    before = np.where(first, np.uint64(32), byte(np.maximum(at - 1, 0)))
    after = np.where(last, np.uint64(32), byte(np.minimum(at + 1, len(words.data) - 1)))
    trigram = mixed((before << np.uint64(16) | byte(at) << np.uint64(8) | after) + np.uint64(1)) % np.uint64(TRIGRAM_BUCKETS - 1)
    word = hashes[where] % np.uint64(WORD_BUCKETS - 1)
    return number + 1, word.astype(np.int64) + 1, trigram.astype(np.int64) + 1, bounds


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words in each overlapping window (-1 pads) and the text of each window."""
    sizes = np.diff(first)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    turn = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    at = (first[:-1][owner] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[1:][owner][:, None], at, -1), owner


def word_vectors(model: Model, word: np.ndarray, trigram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Input vectors of the distinct words, after a row of zeros for padding."""
    out = np.zeros((len(word) + 1, WIDTH), np.float32)
    if len(word):
        out[1:] = model["words"][word] + np.add.reduceat(model["trigrams"][trigram], bounds[:-1]) / np.diff(bounds)[:, None].astype(np.float32)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(model: Model, vectors: np.ndarray, tokens: np.ndarray, keep: bool = False):
    """Logit of each window of word numbers; with keep also what the backward pass needs."""
    n, length = tokens.shape
    inputs = np.einsum("vd,kdg->kvg", vectors, model["w"], optimize=True) + model["b"][:, None]
    state = np.zeros((2, n, HIDDEN), np.float32)
    states = np.empty((length + 1, 2, n, HIDDEN), np.float32)
    states[0] = 0
    gates = []
    for t in range(length):
        x = np.stack([inputs[0][tokens[:, t]], inputs[1][tokens[:, length - 1 - t]]])
        zr = _sigmoid(x[..., : 2 * HIDDEN] + state @ model["u"])
        z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
        c = np.tanh(x[..., 2 * HIDDEN :] + (r * state) @ model["v"])
        if keep:
            gates.append((z, r, c))
        state = states[t + 1] = state + z * (c - state)
    both = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
    score = both @ model["attend"] - 1e4 * (tokens.T == 0)
    weight = np.exp(score - score.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, both)
    logit = pooled @ model["out"] + model["bias"]
    return (logit, (states, gates, both, weight, pooled)) if keep else logit


def gradients(model: Model, vectors: np.ndarray, tokens: np.ndarray, target: np.ndarray, weight_of: np.ndarray):
    """Gradients of the weighted log loss for the network's parts and for the word vectors."""
    n, length = tokens.shape
    logit, (states, gates, both, weight, pooled) = forward(model, vectors, tokens, keep=True)
    error = ((_sigmoid(logit) - target) * weight_of / n).astype(np.float32)
    g = {k: np.zeros_like(model[k]) for k in ("w", "b", "u", "v")}
    g["out"], g["bias"] = error @ pooled, error.sum(keepdims=True)
    to_pooled = error[:, None] * model["out"]
    to_weight = np.einsum("nh,tnh->tn", to_pooled, both)
    to_score = weight * (to_weight - (weight * to_weight).sum(0))
    g["attend"] = np.einsum("tn,tnh->h", to_score, both)
    to_both = weight[..., None] * to_pooled + to_score[..., None] * model["attend"]
    to_vectors = np.zeros_like(vectors)
    to_state = np.zeros((2, n, HIDDEN), np.float32)
    for t in reversed(range(length)):
        z, r, c = gates[t]
        before = states[t]
        to_state = to_state + np.stack([to_both[t][:, :HIDDEN], to_both[length - 1 - t][:, HIDDEN:]])
        to_c = to_state * z * (1 - c * c)
        to_z = to_state * (c - before) * z * (1 - z)
        through = to_c @ model["v"].transpose(0, 2, 1)
        to_r = through * before * r * (1 - r)
        to_zr = np.concatenate([to_z, to_r], axis=2)
        g["v"] += (r * before).transpose(0, 2, 1) @ to_c
        g["u"] += before.transpose(0, 2, 1) @ to_zr
        to_x = np.concatenate([to_zr, to_c], axis=2)
        g["b"] += to_x.sum(1)
        for k, words in ((0, tokens[:, t]), (1, tokens[:, length - 1 - t])):
            g["w"][k] += vectors[words].T @ to_x[k]
            np.add.at(to_vectors, words, to_x[k] @ model["w"][k].T)
        to_state = to_state * (1 - z) + through * r + to_zr @ model["u"].transpose(0, 2, 1)
    return g, to_vectors


def new_model(seed: int = 3) -> Model:
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
    return {
        "words": draw(0.1, WORD_BUCKETS, WIDTH), "trigrams": draw(0.1, TRIGRAM_BUCKETS, WIDTH),
        "w": draw(0.4, 2, WIDTH, 3 * HIDDEN), "b": np.zeros((2, 3 * HIDDEN), np.float32),
        "u": draw(0.3, 2, HIDDEN, 2 * HIDDEN), "v": draw(0.3, 2, HIDDEN, HIDDEN),
        "attend": draw(0.3, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "bias": np.zeros(1, np.float32),
    }


def _telling_windows(tokens, owner, toxic, word, trigram, bounds) -> np.ndarray:
    """For each text the window with the strongest evidence by the log odds of its words and trigrams.

    It only picks the windows that the first rounds of training see.
    """
    texts = len(toxic)
    word_counts, trigram_counts = np.full((2, WORD_BUCKETS), 0.5), np.full((2, TRIGRAM_BUCKETS), 0.5)

    def count(counts: np.ndarray, text: np.ndarray, bucket: np.ndarray) -> None:
        size = counts.shape[1]
        once = np.unique(text * size + bucket)
        text, bucket = once // size, once % size
        for k in (0, 1):
            counts[k] += np.bincount(bucket[toxic[text] == k], minlength=size)

    def odds(counts: np.ndarray) -> np.ndarray:
        return np.log(counts[1] / (toxic.sum() + 1)) - np.log(counts[0] / (texts - toxic.sum() + 1))

    for low in range(0, texts, TEXTS_AT_ONCE):
        own = slice(*np.searchsorted(owner, (low, low + TEXTS_AT_ONCE)))
        numbers = tokens[own].ravel()
        pairs = np.unique(np.repeat(owner[own], WINDOW)[numbers > 0] * (len(word) + 1) + numbers[numbers > 0])
        text, number = pairs // (len(word) + 1), pairs % (len(word) + 1) - 1
        sizes = np.diff(bounds)[number]
        flat = np.arange(int(sizes.sum())) + np.repeat(bounds[number] - np.cumsum(sizes) + sizes, sizes)
        count(trigram_counts, np.repeat(text, sizes), trigram[flat])
        count(word_counts, text, word[number])
    by_word, by_trigram = odds(word_counts), odds(trigram_counts)
    value = np.concatenate([[0], by_word[word] + np.maximum.reduceat(by_trigram[trigram], bounds[:-1])])
    best = np.sort(value[tokens], axis=1)[:, -2:].sum(1)
    order = np.lexsort((best, owner))
    return order[np.flatnonzero(np.diff(owner[order], append=texts))]


def train(texts: list[str | None], labels: list[int], steps: int = 600, rate: float = 0.02, seed: int = 3) -> Model | None:
    """Fit the network to labelled texts, where a toxic text needs only one toxic window."""
    toxic = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return None
    data = pa.array([" ".join(t.split()) if t else "" for t in texts], pa.large_string())
    words, hashes = joined([(run, run.hashes()) for run in word_runs(data, lower=True)])
    number, word, trigram, bounds = word_features(words, hashes)
    at, owner = windows(words.first)
    tokens = np.where(at >= 0, np.concatenate([number, [0]])[at], 0)
    rng = np.random.default_rng(seed)
    model = new_model(seed)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items()}
    balance = np.where(toxic == 1, 0.5 * len(toxic) / toxic.sum(), 0.5 * len(toxic) / (len(toxic) - toxic.sum())).clip(0, 4)
    chosen = _telling_windows(tokens, owner, toxic, word, trigram, bounds)
    epochs = max(4, round(steps * 128 / (1.5 * len(toxic))))
    step = 0
    for epoch in range(epochs):
        if epoch in (epochs // 2, epochs * 3 // 4):  # from now on each text's windows are those that the network itself finds worst
            logit = np.concatenate([forward(model, word_vectors(model, word, trigram, bounds), tokens[i : i + 4096]) for i in range(0, len(tokens), 4096)])
            order = np.lexsort((logit, owner))
            chosen = order[np.flatnonzero(np.diff(owner[order], append=len(toxic)))]
        extra = rng.choice(np.flatnonzero(toxic[owner] == 0), min(len(toxic) // 2, int((toxic[owner] == 0).sum())), replace=False)
        lot = rng.permutation(np.concatenate([chosen, extra]))
        for low in range(0, len(lot), 128):
            batch = lot[low : low + 128]
            used, local = np.unique(tokens[batch], return_inverse=True)
            used = used[used > 0] - 1
            local = local.reshape(len(batch), WINDOW) + (0 if (tokens[batch] == 0).any() else 1)
            sizes = np.diff(bounds)[used]
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            parts = trigram[np.arange(int(cuts[-1])) + np.repeat(bounds[used] - cuts[:-1], sizes)]
            vectors = word_vectors(model, word[used], parts, cuts)
            g, to_vectors = gradients(model, vectors, local, toxic[owner[batch]].astype(np.float32), balance[owner[batch]].astype(np.float32))
            g["words"], g["trigrams"] = np.zeros_like(model["words"]), np.zeros_like(model["trigrams"])
            np.add.at(g["words"], word[used], to_vectors[1:])
            np.add.at(g["trigrams"], parts, np.repeat(to_vectors[1:] / np.maximum(sizes, 1)[:, None], sizes, axis=0))
            step += 1
            for k, grad in g.items():
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                model[k] -= (rate * (1 - epoch / epochs * 0.8) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)).astype(np.float32)
    return model


def score_texts(model: Model, column: pa.Array) -> np.ndarray:
    """Score of every whole text: that of its most toxic window."""
    out = np.zeros(len(column))
    for run in word_runs(column, lower=True):
        hashes = run.hashes()
        if len(hashes):
            number, word, trigram, bounds = word_features(run, hashes)
        else:
            number, word, trigram, bounds = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
        vectors = word_vectors(model, word, trigram, bounds)
        number = np.append(number, 0)
        at, owner = windows(run.first)
        logit = np.concatenate([forward(model, vectors, number[at[i : i + 2048]]) for i in range(0, len(at), 2048)])
        out[run.rows] = _sigmoid(np.maximum.reduceat(logit, np.searchsorted(owner, np.arange(len(run.first) - 1))).astype(np.float64))
    return out


def fit(documents: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> Model | None:
    """Train on at most the stated number of labelled texts of each class.

    documents has doc_id and text, labels doc_id and toxic (0 or 1). Labels with
    the smallest hashes of their doc_id are taken. One task trains on the texts,
    so that they never pass through the driver; only the network comes back.
    """
    lot = F.xxhash64("doc_id")
    take = lambda label, n: labels.where(F.col("toxic") == label).select("doc_id", "toxic", lot.alias("lot")).orderBy("lot", "doc_id").limit(n)
    chosen = take(1, toxic_sample).unionByName(take(0, clean_sample))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "lot")

    def trained(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        model = train(group["text"].to_pylist(), group["toxic"].to_pylist()) or {}
        columns = [list(model), [v.shape for v in model.values()], [v.tobytes() for v in model.values()]]
        kinds = [pa.string(), pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "shape", "data"])

    parts = sample.groupBy().applyInArrow(trained, "part string, shape array<long>, data binary").collect()
    return {r.part: np.frombuffer(r.data, np.float32).reshape(r.shape) for r in parts} or None


def score(df: DataFrame, model: Model | None, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add the toxicity score of each whole text, between 0 and 1; all other columns stay."""
    if model is None:
        return df.withColumn(to, F.lit(0.0))
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the bucket counts

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(shared.value, texts))

    return df.withColumn(to, toxicity(F.col(text)))
