"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Texts are split into pieces by a pattern. The distinct pieces of a batch are
encoded together: an index from merge rank to the places where that merge
applies is worked off in rank order, and a merge changes only the index
entries of its two neighbours. Each distinct piece is therefore encoded once,
however often the corpus repeats it.

Null texts count as empty; an empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into pieces that are encoded separately (the split pattern of the rank files).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: With more pieces than this, a task forgets those of earlier batches.
KEPT_PIECES = 500_000
#: Texts whose pieces are held in memory together.
TEXTS_AT_ONCE = 2_000

Ranks = dict[bytes, int]


def read_ranks(lines: Iterable[str]) -> Ranks:
    """Token bytes and their ranks from lines '<base64 token> <rank>'."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_one(piece: bytes, ranks: Ranks) -> list[int]:
    """Ids of one piece: always merge the leftmost pair of lowest rank."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class PairRanks:
    """Looks up the merge rank of many token pairs at once; -1 where a pair doesn't merge."""

    def __init__(self, ranks: Ranks):
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), -1, np.int64)
        keys, values = np.array(keys, np.int64), np.array(values, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            settled = self.keys[slot] == keys
            self.values[slot[settled]] = values[settled]
            keys, values, slot = keys[~settled], values[~settled], (slot[~settled] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], -1)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


def replay_merges(pieces: list[bytes], ranks: Ranks, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every piece, by applying each merge to all pieces in rank order.

    Returns the ids of all pieces in one array and the n + 1 bounds of the pieces.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n = int(bounds[-1])
    token = pairs.single[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), sizes)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[bounds[1:][sizes > 0] - 1] = -1
    before[bounds[:-1][sizes > 0]] = -1
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(at: np.ndarray, rank: np.ndarray) -> None:
        """Add places to the index, grouped by the rank of the merge that applies there."""
        real = rank >= 0
        at, rank = at[real], rank[real]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        low = 0
        for high in [*cuts.tolist(), len(at)]:
            key = int(rank[low])
            if key not in places:
                places[key] = []
                heappush(queue, key)
            places[key].append(at[low:high])
            low = high

    inner = np.flatnonzero(after >= 0)
    note(inner, pairs(token[inner], token[inner + 1]))
    irregular = np.zeros(len(pieces), bool)
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        at = at[(token[at] >= 0) & (after[at] >= 0)]
        right = after[at]
        still = pairs(token[at], token[right]) == rank  # else a neighbour has changed since
        at, right = at[still], right[still]
        if not len(at):
            continue
        if len(at) > 1 and (chained := right[:-1] == at[1:]).any():  # in a run such as "aaaa" every other place merges
            index = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.concatenate([[False], chained]), 0, index))
            keep = (index - start) % 2 == 0
            at, right = at[keep], right[keep]
        following, previous = after[right], before[at]
        next_to = following >= 0
        passing = pairs(np.full(int(next_to.sum()), rank), token[following[next_to]])
        token[at], token[right] = rank, -1
        after[at] = following
        before[following[next_to]] = at[next_to]
        left = np.flatnonzero(previous >= 0)
        previous = before[at[left]]  # may itself have merged just now
        behind = at[next_to]
        after_rank = pairs(token[behind], token[after[behind]])
        before_rank = pairs(token[previous], token[at[left]])
        for where, new in ((behind, passing), (behind, after_rank), (previous, before_rank)):
            if (low_rank := (new >= 0) & (new < rank)).any():
                irregular[owner[where[low_rank]]] = True
        note(np.concatenate([behind, previous]), np.concatenate([after_rank, before_rank]))
    if not irregular.any():
        kept = token >= 0
        return token[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    # A merge made a pair of lower rank than its own, so the order inside these pieces matters.
    ids = [encode_one(p, ranks) if odd else [t for t in token[low:high].tolist() if t >= 0] for p, odd, low, high in zip(pieces, irregular.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return np.array([i for x in ids for i in x], np.int64), np.concatenate([[0], np.cumsum([len(x) for x in ids])])


class _Numbered(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Codec:
    """Encodes batches of texts and keeps the ids of pieces that it has seen."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pairs = ranks, PairRanks(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.flat, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        if len(self.numbers) > KEPT_PIECES:
            self._forget()
        number = self.numbers.__getitem__
        known = len(self.numbers)
        numbered = []
        for text in texts:
            pieces = self.split(text)
            numbered.append(np.fromiter(map(number, pieces), np.int32, len(pieces)))
        if len(self.numbers) > known:
            flat, bounds = replay_merges([p.encode() for p in islice(self.numbers, known, None)], self.ranks, self.pairs)
            self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.flat)])
            self.flat = np.concatenate([self.flat, flat])
        for pieces in numbered:
            low = self.bounds[pieces]
            sizes = self.bounds[pieces + 1] - low
            ends = np.cumsum(sizes)
            yield self.flat[np.arange(int(sizes.sum())) + np.repeat(low - ends + sizes, sizes)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared(df: DataFrame, ranks: Ranks):
    """The rank table on every executor; a tokenizer's table has a fixed size."""
    return df.sparkSession.sparkContext.broadcast(ranks)


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """One codec for each worker process; another rank table replaces it."""
    ranks = shared.value
    codec = _codecs.get(0)
    if codec is None or codec.ranks is not ranks:
        codec = _codecs[0] = Codec(ranks)
    return codec


def encode(df: DataFrame, ranks: Ranks, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add an array column of token ids for a text column; all other columns stay."""
    shared = _shared(df, ranks)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for texts in batches:
            parts = (texts.slice(low, TEXTS_AT_ONCE).fill_null("").to_pylist() for low in range(0, len(texts), TEXTS_AT_ONCE))
            found = [np.asarray(x, np.int32) for part in parts for x in codec.encode(part)]
            bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return df.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, ranks: Ranks, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add a binary column with the bytes that an array of token ids stands for; null ids give no bytes."""
    shared = _shared(df, ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for column in batches:
            yield column.map(lambda x: b"" if x is None else codec.decode(x))

    return df.withColumn(data, decoded(F.col(ids)))


def round_trip_digests(df: DataFrame, ranks: Ranks, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return key, n_tokens, ids_sha256 and decoded_sha256.

    The ids never leave the task: the digests are of the decimal ids joined by
    one space and of the decoded bytes.
    """
    shared = _shared(df, ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for ids in map(np.ndarray.tolist, codec.encode([t or "" for t in batch.column(1).to_pylist()])):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(key, text).mapInArrow(digests, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return rows.withColumnRenamed("key", key)
