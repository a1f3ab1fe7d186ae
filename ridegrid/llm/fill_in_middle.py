"""Fill-in-the-middle rearrangement of documents, and its exact inverse.

A model learns to fill gaps from texts whose middle comes last. Two cuts split
a text into prefix, middle and suffix. Sentinels go in front of the parts, and
rotations by three reversals exchange the parts inside one buffer:

* psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* plain: the text as it is

Cuts lie between units: runs of ASCII letters, or single other characters.
Both cuts and the form follow from the document's key and a seed, so reruns
agree and no order of rows matters.

A null text counts as empty. Empty texts and texts that hold a sentinel stay
plain, so every rearranged text can be restored. Repeated rows are rearranged
alike; a null key counts as an empty one. Both functions return only the columns
they name, so further columns of the input never clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.hashing import SLICE_BYTES, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of all texts, this percentage stays plain; of the others, this percentage takes the spm form.
PLAIN_PERCENT, SPM_PERCENT = 10, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def rotate(buffer: bytearray, low: int, split: int, high: int) -> None:
    """Exchange buffer[low:split] and buffer[split:high]: reverse each, then both together."""
    for a, b in ((low, split), (split, high), (low, high)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two byte positions, in the psm or spm form."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    if form == "psm":
        rotate(buffer, middle, suffix, len(buffer))
    else:
        rotate(buffer, 0, suffix, len(buffer))
    return bytes(buffer)


def restored(text: bytes, form: str) -> bytes:
    """The original of a rearranged text: the rotation turned back and the sentinels taken out."""
    if form == "plain":
        return text
    buffer = bytearray(text)
    middle = buffer.index(MIDDLE)
    if form == "psm":
        suffix = buffer.index(SUFFIX)
        rotate(buffer, suffix, middle, len(buffer))
        middle, suffix = suffix, len(buffer) - (middle - suffix)
    else:
        prefix = buffer.index(PREFIX)
        rotate(buffer, 0, prefix, len(buffer))
        middle, suffix = middle - prefix, len(buffer) - prefix
    for at, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where units of UTF-8 texts begin, and the n + 1 offsets of each text's own.

    Text i is data[bounds[i]:bounds[i + 1]].
    """
    letter = _LETTER[data]
    opens = (data & 0xC0) != 0x80
    opens[1:] &= ~(letter[1:] & letter[:-1])
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(opens)
    return starts, np.searchsorted(starts, bounds)


def _slices(offsets: np.ndarray) -> Iterator[slice]:
    """Runs of whole texts of about SLICE_BYTES, so that temporary arrays stay small."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield slice(low, high)
        low = high


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """key, units, form, prefix_chars, middle_chars (both null if plain) and the text in its new order."""

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for rows in _slices(offsets):
                bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
                part = data[offsets[rows.start] : offsets[rows.stop]]
                starts, first = unit_starts(part, bounds)
                starts = np.append(starts, len(part))
                out = []
                for i, lot in enumerate(batch.column(1)[rows].to_pylist()):
                    h1, h2, h3, h4 = (int(lot[k : k + 8], 16) for k in (0, 8, 16, 24))
                    low, high, n = int(bounds[i]), int(bounds[i + 1]), int(first[i + 1] - first[i])
                    whole = part[low:high].tobytes()
                    if not n or h3 % 100 >= 100 - plain_percent or any(s in whole for s in (PREFIX, SUFFIX, MIDDLE)):
                        out.append((n, "plain", None, None, whole))
                        continue
                    cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
                    a, b = (int(starts[first[i] + c]) if c < n else high for c in cuts)
                    chars = [int(np.count_nonzero((part[x:y] & 0xC0) != 0x80)) for x, y in ((low, a), (a, b))]
                    form = "spm" if h4 % 100 < spm_percent else "psm"
                    out.append((n, form, *chars, rearranged(whole, a - low, b - low, form)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                columns[-1] = columns[-1].view(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *columns], names=["key", "units", "form", "prefix_chars", "middle_chars", "text"])

    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), lot.alias("lot"), F.col(text).alias("text"))
    found = rows.mapInArrow(forms, f"key {kind}, units long, form string, prefix_chars long, middle_chars long, text string")
    return found.withColumnRenamed("key", key)


def restore(df: DataFrame, text: str = "text", form: str = "form", to: str = "restored") -> DataFrame:
    """Add the original of every rearranged text; all other columns stay, but one named like ``to`` is replaced."""

    def originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            for rows in _slices(offsets):
                out = [restored(data[offsets[i] : offsets[i + 1]].tobytes(), f) for i, f in enumerate(batch.column(form)[rows].to_pylist(), rows.start)]
                kept = [batch.column(c)[rows] for c in others]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(out, pa.binary()).view(pa.string())], names=[*others, to])

    others = [c for c in df.columns if c != to]
    df = df.select(others)
    return df.mapInArrow(originals, df.withColumn(to, F.lit("")).schema)
