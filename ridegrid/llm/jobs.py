"""Corpus jobs: each reads whole tables of a folder and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import benchmark_leaks, byte_bpe, collision_search, fill_in_middle, main_text, near_lines, ppm, repeated_passages, shingle_join, source_mix, toxicity, warc
from ridegrid.llm.lineage import kept
from ridegrid.storage import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_ranks() -> byte_bpe.Ranks:
    """The byte-level BPE ranks from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        return byte_bpe.read_ranks(lines)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), byte_ranks())


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to deduplicated WARC archives and list the records read back."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.resolved_payloads(warc.read_archives(spark, path))


def _fold(folds: int):
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    """The network fitted to the labelled documents outside fold 0 of 5."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    return toxicity.fit(table(spark, folder, "documents"), labels)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document; fold 0 of 5 is held out from training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, folder), to="score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return collision_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; fold 2 of 7 is held out from training."""
    held_out = _fold(7) == 2
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scores = ppm.score_documents(documents, ~held_out)
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", *scores.columns[1:])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line of the corpus within two edits."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return near_lines.drop_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item or a paraphrase of one, with the item."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, linked by a Jaccard similarity of 0.75 of 5-word shingles."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 or more words of earlier documents."""
    return repeated_passages.drop_repeated_passages(table(spark, folder, "documents")).drop("text")


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, and digests of that text and of the restored one."""
    rows = fill_in_middle.restore(fill_in_middle.rearrange(table(spark, folder, "documents")))
    digests = F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    return rows.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def mixed_sources(spark: SparkSession, folder: str, weights: tuple = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document.

    The weights repeat over the sources by name. The mix has ``share`` times the
    words of the documents, and no source has more than twice its own.
    """
    sizes = kept(source_mix.document_sizes(table(spark, folder, "documents")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    targets = source_mix.shared_targets(source_mix.numbered_sources(sizes).withColumn("weight", weight), share)
    mixed = source_mix.mix(sizes, targets)
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
