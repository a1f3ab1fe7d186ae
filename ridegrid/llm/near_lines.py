"""Remove lines that repeat an earlier line exactly or with a few edits.

Two lines within `max_edits` edits share at least one of max_edits + 1 segments
untouched. Every distinct line is indexed by its segments, and probes the index
with the few substrings whose place and length allow such a match. Candidates
are verified by Levenshtein distance inside a band of that width.

Everything is DataFrame work. Blank lines never count as repeats, and lines
shorter than `min_chars` only match exactly, since a few edits can turn any
short line into another. Null texts stay null. Documents are compared in order
of doc_id and line; the first occurrence in the input stays. Rows with the same
doc_id and text count as one document, and all of them are cut alike. Input
columns named n_lines or n_removed are replaced; all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.lineage import kept
from ridegrid.operators.joins import measured_small_side

MAX_EDITS = 2
MIN_CHARS = 24

_ID = ["id", "check"]


def _lines(documents: DataFrame) -> DataFrame:
    """Every non-blank line with a 128-bit identity (id, check) and its place in the corpus."""
    lines = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    place = F.col("doc_id").cast("decimal(38,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")
    return lines.where(F.trim("line") != "").select(
        "doc_id", "text_id", "line_no", "line", F.xxhash64("line").alias("id"), F.xxhash64(F.lit(7), "line").alias("check"), place.cast("decimal(38,0)").alias("place")
    )


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and length of the i-th of even segments of a line of the given length; longer ones come last."""
    size = F.floor(length / parts)
    longer = length - size * parts
    start = size * i + F.greatest(F.lit(0), longer - (parts - i)) + 1
    return start.cast("int"), (size + (F.lit(i) >= parts - longer).cast("int")).cast("int")


def _segment_key(line: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(i), length.cast("int"), F.substring(line, start, size))


def near_pairs(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Candidate pairs of distinct lines (columns line, id, check) that share a segment, as (id, check, other_id, other_check)."""
    parts = max_edits + 1
    line, length = F.col("line"), F.char_length("line")
    own = [_segment_key(line, length, i, *_segment(length, i, parts)) for i in range(parts)]
    probes = []
    for shorter in range(max_edits + 1):
        for i in range(parts):
            start, size = _segment(length - shorter, i, parts)
            # Edits to the left of a segment shift it by their number at most, and so do those to its right.
            for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1):
                probes.append(_segment_key(line, length - shorter, i, start + shift, size))
    index = lines.select(*_ID, F.explode(F.array(*own)).alias("segment"))
    asked = lines.select(F.col("id").alias("other_id"), F.col("check").alias("other_check"), F.explode(F.array(*probes)).alias("segment"))
    return index.join(asked, "segment").where("id != other_id").select(*_ID, "other_id", "other_check").distinct()


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text_id (a hash of the text) and line_no of every line that repeats an earlier one."""
    lines = _lines(documents)
    firsts = kept(lines.groupBy(*_ID).agg(F.min("place").alias("first"), F.count("*").alias("times")))
    long = lines.where(F.char_length("line") >= max(min_chars, max_edits + 1))
    # A line that recurs probes once: from its first place.
    once = long.join(measured_small_side(firsts.where("times > 1").select(*_ID, "first")), _ID, "left").where("first is null or first = place")
    pairs = kept(near_pairs(once, max_edits))
    near = pairs.select(*_ID).union(pairs.select("other_id", "other_check")).distinct()
    texts = kept(long.join(measured_small_side(near), _ID).groupBy(*_ID).agg(F.first("line").alias("line"), F.min("place").alias("first")))
    other = texts.toDF("other_id", "other_check", "other_line", "other_first")
    close = pairs.join(texts, _ID).join(other, ["other_id", "other_check"]).where(F.levenshtein("line", "other_line", max_edits) >= 0)
    both = F.array(F.struct(*_ID, F.col("other_first").alias("first")), F.struct(F.col("other_id").alias("id"), F.col("other_check").alias("check"), "first"))
    earlier = close.select(F.inline(both))
    # Lines that occur once and have no near copy need no second look.
    known = firsts.where("times > 1").select(*_ID, "first").union(earlier).groupBy(*_ID).agg(F.min("first").alias("first"))
    return lines.select("doc_id", "text_id", "line_no", *_ID, "place").join(measured_small_side(known), _ID).where("first < place").select("doc_id", "text_id", "line_no")


def drop_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without repeated lines, with n_lines and n_removed added; every document stays."""
    removed = repeated_lines(documents, max_edits, min_chars).groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("_removed"))
    removed = removed.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "_removed")
    lines = F.split("text", "\n")
    kept_lines = F.filter(lines, lambda _, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))
    joined = documents.drop("n_lines", "n_removed").join(measured_small_side(removed), (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id")), "left")
    counted = joined.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long")).withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
    return counted.withColumn("text", text).drop("_doc_id", "_text_id", "_removed")
