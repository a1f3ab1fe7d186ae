"""From raw documents to token ids for training: a pipeline of corpus operators.

Each stage takes (spark, docs, folder) and returns a DataFrame. run() writes
each stage's result as Parquet and reads it again for the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import benchmark_leaks, byte_bpe, jobs, near_lines, shingle_join, toxicity
from ridegrid.operators.joins import measured_small_side
from ridegrid.storage import fresh_dir, small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a network fitted to the labelled ones."""
    model = toxicity.fit(docs, jobs.table(spark, folder, "labels"))
    return toxicity.score(docs, model, to="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those made of such lines only go."""
    cut = near_lines.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    repeated = shingle_join.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(measured_small_side(repeated), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item and no paraphrase of one."""
    leaks = benchmark_leaks.find_leaks(docs, jobs.table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(measured_small_side(leaks), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document's text."""
    return byte_bpe.encode(docs, jobs.byte_ranks()).select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        with small_batches(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
