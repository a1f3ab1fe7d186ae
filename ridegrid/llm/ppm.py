"""Language-model scores by prediction by partial matching over bytes.

The model predicts each byte of a text from the ORDER bytes before it, which
run over spaces into the preceding words. Where the longest context has not seen
the byte, the model escapes to the next shorter one, excluding the bytes that
the longer context knows. Escapes get what is discounted from each seen byte,
estimated from how many events occur once and twice. An empty word ends a text.

Byte counts come from all training texts and none is left out. They stay in
Spark: events are scored in groups that share the end of their context, and each
block of documents gets the scores of the events that occur in it.

The scores are blended with an adaptive part that knows the words which the text
itself has used so far. Words are lower-case (A-Z only) runs without ASCII
white space. Null texts count as empty: a single end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.blocks import block_of
from ridegrid.llm.hashing import SMALL_SLICE_BYTES, Words, mixed, word_runs
from ridegrid.llm.lineage import kept
from ridegrid.storage import small_batches, stored

ORDER = 6
#: Weight of the words that the text itself has used so far.
REPEATED = 0.1
_START = np.frombuffer(b"\n\n\n\n\n ", np.uint8)  # the context at a text's start: a space after padding

#: Larger blocks share more of their events.
BLOCK_BYTES = 24 << 20
#: Events or words gathered in a task before equal ones are summed, and distinct ones before they leave it.
GATHERED, HELD = 1_000_000, 2_000_000
#: Groups of events by the last SHARED bytes of their context; shorter contexts are few enough for every group.
GROUPS, SHARED = 128, 2


def byte_events(run: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every predicted byte of the texts, packed behind its context, the start of each token and the text of each word.

    A word of n bytes gives n + 1 events; the last is the space that ends it.
    Each text's last token is one more space.
    """
    texts = np.arange(len(run.first) - 1)
    owner = np.repeat(texts, np.diff(run.first))
    before = np.concatenate([[0], np.cumsum(run.ends - run.starts + 1)])
    opens = before[run.first[:-1]] + (ORDER + 1) * texts
    stream = np.full(int(before[-1]) + (ORDER + 1) * len(texts), 32, np.uint8)
    padding = (opens[:, None] + np.arange(ORDER)).ravel()
    predicted = np.ones(len(stream), bool)
    predicted[padding] = False
    in_word = predicted.copy()
    in_word[before[1:] - 1 + (ORDER + 1) * owner + ORDER] = False
    in_word[before[run.first[1:]] + (ORDER + 1) * texts + ORDER] = False
    solid = np.zeros(len(run.data) + 1, np.int8)
    solid[run.starts] += 1
    solid[run.ends] -= 1
    stream[in_word] = run.data[np.cumsum(solid[:-1], dtype=np.int8).view(bool)]
    stream[padding] = np.tile(_START, len(texts))
    events = stream.astype(np.int64)
    for back in (1, 2, 4):  # 2, 4 and 8 bytes are packed
        events[back:] |= events[:-back] << (8 * back)
    events = events[predicted] & ((1 << 8 * (ORDER + 1)) - 1)
    tokens = np.empty(len(owner) + len(texts), np.int64)
    tokens[np.arange(len(owner)) + owner] = before[:-1] + owner
    tokens[run.first[1:] + texts] = before[run.first[1:]] + texts
    return events, tokens, owner


def _sum_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[new], np.add.reduceat(values, new) if len(new) else values


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return _sum_sorted(keys[order], values[order])


def _added(held: tuple[np.ndarray, np.ndarray], more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their values with others added, which takes less memory than sorting all again."""
    keys, values = held
    at = np.searchsorted(keys, more[0])
    known = keys[np.minimum(at, len(keys) - 1)] == more[0]
    values[at[known]] += more[1][known]
    return np.insert(keys, at[~known], more[0][~known]), np.insert(values, at[~known], more[1][~known])


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the first byte of every value before the second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _together(column: pa.ChunkedArray, kind: type, steps: bool = False) -> np.ndarray:
    """All arrays of a packed column in a row; sorted ones are kept as steps."""
    bounds = np.cumsum([0, *(int.from_bytes(x.as_buffer()[:8], "little") for x in column)])
    out = np.empty(bounds[-1], kind)
    for x, low, high in zip(column, bounds[:-1], bounds[1:], strict=True):  # one at a time, as all of them are large
        out[low:high] = unpacked(x.as_py(), kind)
        if steps:
            np.cumsum(out[low:high], out=out[low:high])
    return out


def known_scores(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted events and their scores from packed columns."""
    events, scores = _together(answers["events"], np.int64, steps=True), _together(answers["scores"], np.float32)
    scores = scores[np.argsort(events)]
    events.sort()
    return events, scores


def _dealt(number: np.ndarray, events: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Sorted events and their values, packed for each number."""
    order = np.argsort(number.astype(np.min_scalar_type(number.max(initial=0))), kind="stable")
    number, events, values = number[order], events[order], values[order]
    bounds = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1], [True]])) if len(number) else []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(number[low]), packed(np.diff(events[low:high], prepend=0)), packed(values[low:high])


def _part(events: np.ndarray, parts: int) -> np.ndarray:
    """Deals events out evenly; neighbours stay together, which packs well."""
    return (mixed((events >> 16).astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _group(events: np.ndarray) -> np.ndarray:
    return (mixed((events >> 8 & ((1 << 8 * SHARED) - 1)).astype(np.uint64)) % np.uint64(GROUPS)).astype(np.int32)


def _rows(rows: list[tuple], names: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(names.items())})


def gather_events(df: DataFrame, parts: int) -> DataFrame:
    """The distinct events of each block's text with their counts in training rows, dealt into parts."""
    names = {"part": pa.int32(), "block": pa.int32(), "events": pa.binary(), "counts": pa.binary()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh: dict[int, list[np.ndarray]] = {}
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        size = 0

        def settle() -> int:
            """Sum equal events of each block; returns how many are left."""
            for block in list(fresh):
                marked, times = np.unique(np.concatenate(fresh.pop(block)), return_counts=True)
                found = _sum_sorted(marked >> 1, times * (marked & 1))
                held[block] = _added(held[block], found) if block in held else found
            return sum(len(events) for events, _ in held.values())

        def leave() -> Iterator[pa.RecordBatch]:
            for block in list(held):
                events, counts = held.pop(block)
                for low in range(0, len(events), GATHERED):
                    some = events[low : low + GATHERED]
                    yield from _rows([(part, block, e, n) for part, e, n in _dealt(_part(some, parts), some, counts[low : low + GATHERED])], names).to_batches()

        for batch in batches:
            blocks, learn = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for run in word_runs(batch.column(0), lower=True, slice_bytes=SMALL_SLICE_BYTES):
                events, tokens, _ = byte_events(run)
                ends = tokens[run.first[1:] + np.arange(len(run.first) - 1)] + 1
                lengths = np.diff(ends, prepend=0)
                events = events << 1 | np.repeat(learn[run.rows], lengths)
                own = blocks[run.rows]
                for block in np.unique(own).tolist():
                    fresh.setdefault(block, []).append(events[np.repeat(own == block, lengths)])
                size += len(events)
                if size > GATHERED:
                    size = 0
                    if settle() > HELD:
                        yield from leave()
        settle()
        yield from leave()

    return df.select("text", "block", "training").mapInArrow(gather, "part int, block int, events binary, counts binary")


@dataclass
class Level:
    """Contexts of one length: seen events with log counts, and what a context means for itself and the next shorter one."""

    events: np.ndarray
    log_counts: np.ndarray
    contexts: np.ndarray
    log_total: np.ndarray
    log_escape: np.ndarray
    log_total_below: np.ndarray  # the same for the next shorter context without the bytes seen here
    log_escape_below: np.ndarray


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-300))


Nodes = list[tuple[np.ndarray, np.ndarray]]


def nodes_of(events: np.ndarray, counts: np.ndarray) -> Nodes:
    """Seen events and their counts for each length of context, from none to the longest."""
    nodes = [_sum_by(events[counts > 0], counts[counts > 0])]
    for j in range(ORDER, 0, -1):
        nodes.append(_sum_by(nodes[-1][0] & ((1 << 8 * j) - 1), nodes[-1][1]))
    return nodes[::-1]


def discount(once: int, twice: int) -> float:
    """What each seen event of a context length gives to unseen ones."""
    return min(max(once / (once + 2 * twice), 0.5), 0.9) if once else 0.5


def context_tree(nodes: Nodes, discounts: list[float]) -> list[Level]:
    """Compile counts into levels, from no context to the longest."""
    levels: list[Level] = []
    below, lower_spare = None, 0.5
    for j, ((events, counts), spare) in enumerate(zip(nodes, discounts, strict=True)):
        counts = counts.astype(float)
        contexts, number = np.unique(events >> 8, return_inverse=True)
        total, kinds = np.bincount(number, counts, len(contexts)), np.bincount(number, minlength=len(contexts)).astype(float)
        if below is None:
            rest_total, rest_kinds = np.zeros(len(contexts)), np.zeros(len(contexts))
        else:
            lower_events, lower_counts, lower_contexts, lower_total, lower_kinds = below
            shorter = np.searchsorted(lower_contexts, contexts & ((1 << 8 * (j - 1)) - 1))
            same = lower_counts[np.searchsorted(lower_events, events & ((1 << 8 * j) - 1))]
            rest_total = lower_total[shorter] - np.bincount(number, same, len(contexts))
            rest_kinds = lower_kinds[shorter] - kinds
        spent = rest_kinds <= 0  # nothing new there: pass on for free
        levels.append(Level(events, _log(counts - spare), contexts, _log(total), _log(spare * kinds) - _log(total), np.where(spent, 0, _log(rest_total)), np.where(spent, 0, _log(lower_spare * rest_kinds) - _log(rest_total))))
        below = events, counts, contexts, total, kinds
        lower_spare = spare
    return levels


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


def event_scores(levels: list[Level], events: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte event."""
    events, number = np.unique(events, return_inverse=True)
    score = np.zeros(len(events))
    open_ = np.arange(len(events))
    above = np.full(len(events), -1)  # the longer context that was left by an escape
    for j in range(ORDER, -1, -1):
        level, wanted = levels[j], events[open_] & ((1 << 8 * (j + 1)) - 1)
        context, known = _find(level.contexts, wanted >> 8)
        at, seen = _find(level.events, wanted)
        if len(level.contexts):
            excluded = above[open_] >= 0
            longer = levels[min(j + 1, ORDER)]
            total, escape = level.log_total[context], level.log_escape[context]
            if excluded.any():
                total = np.where(excluded, longer.log_total_below[above[open_]], total)
                escape = np.where(excluded, longer.log_escape_below[above[open_]], escape)
            score[open_] += np.where(seen, level.log_counts[at] - total, np.where(known, escape, 0))
            above[open_] = np.where(known, context, -1)
        open_ = open_[~seen]
    if len(open_):
        seen_bytes = len(levels[0].events)
        score[open_] -= np.log10(256 - seen_bytes if seen_bytes < 256 else 1)
    return score[number]


def with_own_words(scores: np.ndarray, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Blend the tree's word scores with the words that each text has used so far."""
    if not len(scores):
        return scores
    key = hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    turn = np.arange(len(key))
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    before = np.empty(len(key))
    before[order] = turn - np.maximum.accumulate(np.where(new, turn, 0))
    place = turn - np.searchsorted(owner, owner)
    own = REPEATED * before / np.maximum(place, 1)
    rest = np.where(place > 0, 1 - REPEATED, 1.0)
    return np.where(own > 0, np.log10(rest * 10.0 ** np.maximum(scores, -300) + np.maximum(own, 1e-300)), scores + np.log10(rest))


def score_events(gathered: DataFrame, parts: int) -> DataFrame:
    """Log10 probability of every distinct gathered event by its counts in all blocks, dealt into parts."""
    to_groups = {"group": pa.int32(), "events": pa.binary(), "counts": pa.binary()}

    def total(table: pa.Table) -> pa.Table:
        events, counts = _sum_by(_together(table["events"], np.int64, steps=True), _together(table["counts"], np.int64))
        return _rows(list(_dealt(_group(events), events, counts)), to_groups)

    def content(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _together(table["events"], np.int64, steps=True), _together(table["counts"], np.int64)

    def summary(table: pa.Table) -> pa.Table:
        """Counts for contexts shorter than SHARED; for others, how many events occur once and twice."""
        nodes = nodes_of(*content(table))
        rare = [(np.array([1, 2]), np.array([(counts == 1).sum(), (counts == 2).sum()])) for _, counts in nodes[SHARED:]]
        parts = [nodes[SHARED - 1], *rare]
        order = np.repeat(np.arange(SHARED - 1, ORDER + 1), [len(x) for x, _ in parts])
        return pa.table([order, *(np.concatenate(x) for x in zip(*parts, strict=True))], names=["order", "event", "n"])

    # The order of context lengths and bytes bounds what is fetched: 256^SHARED short events and two numbers a length.
    groups = kept(gathered.select("part", "events", "counts").groupBy("part").applyInArrow(total, "group int, events binary, counts binary"))
    found = groups.groupBy("group").applyInArrow(summary, "order long, event long, n long").groupBy("order", "event").agg(F.sum("n").alias("n")).toArrow()
    order, event, n = (found[c].to_numpy() for c in ("order", "event", "n"))
    short = [_sum_by(event[order == SHARED - 1], n[order == SHARED - 1])]
    for j in range(SHARED - 1, 0, -1):
        short.insert(0, _sum_by(short[0][0] & ((1 << 8 * j) - 1), short[0][1]))
    rare = [[int((counts == k).sum()) for k in (1, 2)] for _, counts in short]
    rare += [[int(n[(order == j) & (event == k)].sum()) for k in (1, 2)] for j in range(SHARED, ORDER + 1)]
    discounts = [discount(*x) for x in rare]

    def scored(table: pa.Table) -> pa.Table:
        events, counts = content(table)
        levels = context_tree(short + nodes_of(events, counts)[SHARED:], discounts)
        events = np.sort(events)
        scores = event_scores(levels, events).astype(np.float32)
        return _rows(list(_dealt(_part(events, parts), events, scores)), {"part": pa.int32(), "events": pa.binary(), "scores": pa.binary()})

    return groups.groupBy("group").applyInArrow(scored, "part int, events binary, scores binary")


def scores_by_block(df: DataFrame) -> DataFrame:
    """For each block, the events that occur in it and their scores."""
    parts = 2 * (df.agg(F.max("block")).first()[0] or 0) + 2  # a part's events come from all texts, so it holds more than a block's

    def answer(wanted: pa.Table, known: pa.Table) -> pa.Table:
        events, scores = known_scores(known)
        blocks, rows = wanted["block"].to_numpy(), []
        for block in np.unique(blocks).tolist():
            own = np.unique(_together(wanted["events"].take(pa.array(np.flatnonzero(blocks == block))), np.int64, steps=True))
            rows.append((block, packed(np.diff(own, prepend=0)), packed(scores[np.searchsorted(events, own)])))
        return _rows(rows, {"block": pa.int32(), "events": pa.binary(), "scores": pa.binary()})

    gathered = kept(gather_events(df, parts))
    wanted = gathered.select("part", "block", "events")
    return wanted.groupBy("part").cogroup(score_events(gathered, parts).groupBy("part")).applyInArrow(answer, "block int, events binary, scores binary")


def token_scores(events: np.ndarray, tokens: np.ndarray, known: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log10 probability of each token from the scores of known events, which are sorted."""
    order = np.argsort(events)
    events = events[order]
    new = np.flatnonzero(np.concatenate([[True], events[1:] != events[:-1]]))
    each = np.empty(len(events))
    each[order] = np.repeat(scores[np.searchsorted(known, events[new])], np.diff(new, append=len(events)))
    return np.add.reduceat(each, tokens)


def score_documents(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the training rows and by their word frequencies.

    Returns key, n_tokens, n_known, train_tokens, base_score (words drawn by
    add-one frequency) and score (the context tree), both log10 probabilities.
    """
    with small_batches(documents.sparkSession):
        return kept(_scored_documents(documents, training, key, text))


def _scored_documents(documents: DataFrame, training: Column, key: str, text: str) -> DataFrame:
    df = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    df = df.withColumn("block", block_of(df, "key", block_bytes=BLOCK_BYTES))

    def summed(block: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(word, kind="stable")
        order = order[np.argsort(block[order], kind="stable")] if len(block) and block.min() != block.max() else order
        block, word, n = block[order], word[order], n[order]
        new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (block[1:] != block[:-1])])[: len(word)])
        return block[new], word[new], np.add.reduceat(n, new) if len(new) else n

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word's key in its block; equal words are summed before they leave the task.
        held = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        total = lambda: summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
        for batch in batches:
            blocks, learn = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for run in word_runs(batch.column(0), lower=True, slice_bytes=SMALL_SLICE_BYTES):
                owner = np.repeat(np.arange(run.rows.start, run.rows.stop), np.diff(run.first))
                held.append(summed(blocks[owner], run.hashes().view(np.int64), learn[owner].astype(np.int64)))
            if sum(len(x) for x, _, _ in held) > GATHERED:
                held = [total()]
                if len(held[0][0]) > 3 * GATHERED // 4:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["block", "word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in total()], names=["block", "word", "n"])

    found = df.select("text", "block", "training").mapInArrow(words, "block int, word long, n long")
    # A word has a row for each block and task at most, so even the commonest word's rows stay few.
    by_block = stored(found.selectExpr("block", "word", "sum(n) over (partition by word) as n", "row_number() over (partition by word order by block) as turn"))
    known_words, word_tokens = by_block.where("turn = 1 and n > 0").agg(F.count("*"), F.sum("n")).first()
    ends = df.where("training").count()
    total, kinds = (word_tokens or 0) + ends, known_words + (ends > 0)

    def runs(texts: pa.ChunkedArray) -> Iterator[tuple[slice, Words, np.ndarray]]:
        """The words of few texts at a time and their rows, without a copy of the column."""
        before = 0
        for chunk in texts.chunks:
            for run in word_runs(chunk, lower=True, slice_bytes=SMALL_SLICE_BYTES):
                yield slice(before + run.rows.start, before + run.rows.stop), run, run.hashes()
            before += len(chunk)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        events, event_score = known_scores(right.filter(pc.is_valid(right["events"])))
        right = right.filter(pc.is_valid(right["word"]))
        known, n = right["word"].to_numpy(), right["n"].to_numpy()
        order = np.argsort(known)
        known, n = known[order], n[order]
        norm = np.log10(total + kinds + 1)
        tokens, seen, base, score = (np.zeros(left.num_rows) for _ in range(4))
        for rows, run, hashes in runs(left["text"]):
            texts = rows.stop - rows.start
            found, tokens_at, owner = byte_events(run)
            word, number = np.unique(hashes.view(np.int64), return_inverse=True)
            count = n[np.searchsorted(known, word)] if len(word) else np.zeros(0)
            tokens[rows] = np.diff(run.first) + 1
            seen[rows] = np.bincount(owner, (count > 0)[number], texts) + (ends > 0)
            base[rows] = np.bincount(owner, (np.log10(count + 1) - norm)[number], texts) + np.log10(ends + 1) - norm
            each = token_scores(found, tokens_at, events, event_score)
            words, end = each[np.arange(len(owner)) + owner], each[run.first[1:] + np.arange(texts)]
            score[rows] = np.bincount(owner, with_own_words(words, hashes, owner), texts) + end + np.where(np.diff(run.first) > 0, np.log10(1 - REPEATED), 0)
        columns = [left["key"], pa.array(tokens.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(np.full(left.num_rows, total)), pa.array(base), pa.array(score)]
        return pa.table(columns, names=["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = by_block.select("block", "word", "n").unionByName(scores_by_block(df), allowMissingColumns=True)
    kind = df.schema["key"].dataType.simpleString()
    out = df.select("key", "text", "block").groupBy("block").cogroup(known.groupBy("block"))
    return out.applyInArrow(scored, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("key", key)
