"""Remove long passages that also occur in an earlier document.

A window is `width` consecutive words. Every word under a window that also
starts in a document with a smaller doc_id goes.

Each window is represented by one short phrase inside it, the one with the
smallest hash, so equal windows always share their phrase. Phrases found in
several documents are confirmed recurring passages. They are compiled into
Aho-Corasick automata, one for each block of documents and only of phrases that
occur in that block, and every document is streamed through its block's
automaton. The windows around each occurrence are then compared by their hashes
to find the first document of each.

Exact copies are settled beforehand by the hash of all their words. Words are
runs without ASCII white space; null texts have none. Texts shorter than a
window keep all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.blocks import block_of
from ridegrid.llm.hashing import Words, sequence_hashes, window_starts, word_runs
from ridegrid.llm.lineage import kept
from ridegrid.operators.joins import measured_small_side

WIDTH, PHRASE = 50, 6


def spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space before, between and after them, and the place of the space before each."""
    sizes = words.ends - words.starts + 1
    places = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(int(places[-1])) + np.repeat(words.starts - places[:-1] - 1, sizes)
    out = words.data[np.maximum(at, 0)] if len(at) else np.zeros(0, np.uint8)
    out[places[:-1]] = 32
    return out.tobytes() + b" ", places


def _extreme(x: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over every run of width values."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[: len(x) - reach], x[reach:])
        reach *= 2
    rest = width - reach
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def phrase_places(hashes: np.ndarray, first: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """First words of the phrases that represent the windows of each text."""
    windows, _ = window_starts(first, width)
    if not len(windows):
        return windows
    starts = np.arange(len(hashes) - PHRASE + 1)
    phrases = sequence_hashes(hashes, starts, starts + PHRASE) | np.uint64(1)
    inside = width - PHRASE + 1
    least = np.zeros(len(phrases) - inside + 1, np.uint64)
    least[windows] = _extreme(phrases, inside, np.minimum)[windows]
    margin = np.zeros(inside - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([margin, least, margin]), inside, np.maximum) == phrases)


def _copies(documents: DataFrame) -> DataFrame:
    """Documents whose words all equal those of an earlier document."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column(1)):
                whole = sequence_hashes(run.hashes(), run.first[:-1], run.first[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.rows.start, run.rows.stop - run.rows.start), pa.array(np.diff(run.first)), pa.array(whole)], names=["doc_id", "n", "whole"])

    rows = kept(documents.select("doc_id", "text").mapInArrow(digests, "doc_id long, n long, whole long").where(f"n >= {WIDTH}"))
    same = rows.groupBy("whole", "n").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(measured_small_side(same.drop("last")), ["whole", "n"]).where("doc_id > first").select("doc_id")


def _phrases(documents: DataFrame) -> DataFrame:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column(1)):
                at = phrase_places(run.hashes(), run.first)
                text, places = spaced(run)
                owner = np.searchsorted(run.first, at, "right") - 1 + run.rows.start
                found = [text[a : b + 1] for a, b in zip(places[at].tolist(), places[at + PHRASE].tolist(), strict=True)]
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(0).take(take), batch.column(2).take(take)], names=["phrase", "doc_id", "block"])

    return documents.select("doc_id", "text", "block").mapInArrow(phrases, "phrase binary, doc_id long, block int")


def located_windows(documents: pa.Table, phrases: list[bytes]) -> Iterator[pa.Table]:
    """Every window around an occurrence of a phrase: doc_id, first word, hash."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase.decode("latin-1"))
    if not len(automaton):
        return
    automaton.make_automaton()
    for run in word_runs(documents["text"]):
        text, places = spaced(run)
        text = text.decode("latin-1")  # one character for each byte
        cover = np.zeros(len(run.starts) + 1, np.int64)
        for i in np.flatnonzero(np.diff(run.first) >= WIDTH).tolist():
            low, high = int(run.first[i]), int(run.first[i + 1])
            ends = np.fromiter((end for end, _ in automaton.iter(text, int(places[low]), int(places[high]) + 1)), np.int64)
            last = np.searchsorted(places, ends) - 1  # the phrase's last word
            np.add.at(cover, np.maximum(last - WIDTH + 1, low), 1)
            np.add.at(cover, np.minimum(last - PHRASE + 1, high - WIDTH) + 1, -1)
        start = np.flatnonzero(np.cumsum(cover) > 0)
        if len(start):
            owner = np.searchsorted(run.first, start, "right") - 1
            hashes = sequence_hashes(run.hashes(), start, start + WIDTH).view(np.int64)
            ids = documents["doc_id"].take(pa.array(owner + run.rows.start))
            yield pa.table({"doc_id": ids, "start": pa.array((start - run.first[owner]).astype(np.int32)), "window": pa.array(hashes)})


def repeated_windows(documents: DataFrame) -> DataFrame:
    """doc_id and starts (first words) of all windows that also start in an earlier document."""
    documents = documents.select("doc_id", "text", block_of(documents).alias("block"))
    phrases = _phrases(documents).repartition("phrase")
    # Here and below, the sums read every column, so that both sides of the join share one shuffle.
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("block").alias("block")).where("low < high and block >= 0").select("phrase")
    confirmed = phrases.join(recurring, "phrase", "left_semi").where("doc_id is not null").select("block", "phrase").distinct()

    def locate(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        empty = pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "window": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *located_windows(texts, phrases["phrase"].to_pylist())])

    windows = documents.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(locate, "doc_id long, start int, window long")
    windows = windows.repartition("window")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("start").alias("start")).where("first < last and start >= 0").select("window", "first")
    return windows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and text (the kept words joined by one space) of every document."""
    documents = documents.select("doc_id", "text")
    copies = measured_small_side(_copies(documents))
    starts = measured_small_side(repeated_windows(documents.join(copies, "doc_id", "left_anti")))
    marked = documents.join(starts, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column(1)):
                part = batch.slice(run.rows.start, run.rows.stop - run.rows.start)
                text, places = spaced(run)
                texts, removed = [], []
                for i, (own, copy) in enumerate(zip(part.column(2), part.column(3).to_pylist(), strict=True)):
                    low, high = int(run.first[i]), int(run.first[i + 1])
                    whole = text[places[low] + 1 : places[high]] if high > low else b""
                    if copy:
                        texts.append(b"")
                        removed.append(high - low)
                    elif own.is_valid:
                        cover = np.zeros(high - low + 1, np.int64)
                        at = np.asarray(own.values)
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + WIDTH, -1)
                        gone = np.cumsum(cover)[:-1] > 0
                        words = whole.split(b" ")
                        texts.append(b" ".join([words[k] for k in np.flatnonzero(~gone).tolist()]))
                        removed.append(int(gone.sum()))
                    else:
                        texts.append(whole)
                        removed.append(0)
                digests = [hashlib.sha256(t).hexdigest() for t in texts]
                columns = [part.column(0), pa.array(np.diff(run.first)), pa.array(removed, pa.int64()), pa.array(digests), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    return marked.select("doc_id", "text", "starts", "copy").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
