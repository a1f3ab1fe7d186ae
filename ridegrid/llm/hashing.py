"""Vectorised word splitting and hashing of whole Arrow text columns.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
All functions work on the raw UTF-8 bytes of a run of texts at once, so a
batch costs a few numpy passes instead of a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text gets a slice of its own.
SLICE_BYTES = 1 << 20
#: The same where each byte takes many temporary values.
SMALL_SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PLAIN = _LOWER.copy()  # punctuation of ASCII also separates words
_PLAIN[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0x20
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = next((size for size in (SMALL_SLICE_BYTES + 1, SLICE_BYTES + 1) if size >= n), n)
        table = np.full((2, size), 1, np.uint64)
        table[0, 1:], table[1, 1:] = _BASE, _INVERSE
        np.multiply.accumulate(table, axis=1, out=table)
        if n > 4 * SLICE_BYTES:  # an exceptional text: do not keep its tables
            return table[0], table[1]
        _powers = table[0], table[1]
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each codes[start:end]; equal sequences get equal hashes anywhere."""
    power, inverse = _powers_to(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of a run of texts. Text i owns words[first[i]:first[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    rows: slice

    def hashes(self) -> np.ndarray:
        return sequence_hashes(_BYTE_CODES[self.data], self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def word_runs(column: pa.Array, lower: bool = False, punctuation: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Split a text column into words, in slices of whole texts of about slice_bytes.

    lower turns A-Z into a-z. Without punctuation the words are lower-case too,
    and ASCII punctuation separates them like white space.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + slice_bytes, "right")) - 1)
        part = data[offsets[low] : offsets[high]]
        if lower or not punctuation:
            part = (_LOWER if punctuation else _PLAIN)[part]
        bounds = offsets[low : high + 1] - offsets[low]
        solid = np.zeros(len(part) + 1, bool)
        solid[:-1] = ~_SPACE[part]
        opens = solid[:-1].copy()
        opens[1:] &= ~solid[:-2]
        inner = bounds[bounds < len(part)]
        opens[inner] |= solid[inner]
        closes = solid[:-1] & ~solid[1:]
        last = bounds[bounds > 0] - 1
        closes[last] |= solid[last]
        starts = np.flatnonzero(opens)
        yield Words(part, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds), slice(low, high))
        low = high


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first word of every run of width words inside one text, and the text of each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - before[owner] + first[owner], owner


def word_groups(column: pa.Array, lower: bool = False, group_bytes: int = 4 << 20) -> Iterator[tuple[Words, np.ndarray]]:
    """Words and their hashes for larger groups of texts, where distinct words are worth finding once."""
    runs: list[tuple[Words, np.ndarray]] = []
    size = 0
    for run in word_runs(column, lower):
        runs.append((run, run.hashes()))
        size += len(run.data)
        if size >= group_bytes:
            yield joined(runs)
            runs, size = [], 0
    if runs:
        yield joined(runs)


def joined(runs: list[tuple[Words, np.ndarray]]) -> tuple[Words, np.ndarray]:
    """Consecutive runs of texts as one, with the hashes of all their words."""
    shift = np.cumsum([0, *(len(r.data) for r, _ in runs)])
    seen = np.cumsum([0, *(len(r.starts) for r, _ in runs)])
    words = Words(
        np.concatenate([r.data for r, _ in runs]),
        np.concatenate([r.starts + s for (r, _), s in zip(runs, shift, strict=False)]),
        np.concatenate([r.ends + s for (r, _), s in zip(runs, shift, strict=False)]),
        np.concatenate([[0], *(r.first[1:] + s for (r, _), s in zip(runs, seen, strict=False))]),
        slice(runs[0][0].rows.start, runs[-1][0].rows.stop),
    )
    return words, np.concatenate([h for _, h in runs])
