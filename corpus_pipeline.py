"""A training-corpus pipeline: filter, de-duplicate, decontaminate and pack the table ``documents``.

Each stage takes what the one before kept, written as Parquet and read again.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.ngram_join import jaccard_components
from tidemark.llm.packing import pack_documents, tokenizer_path
from tidemark.llm.tables import Scratch, join_ids, read_corpus
from tidemark.llm.toxicity import toxicity_scores

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    with Scratch(docs.sparkSession, "rejected") as scratch:
        return join_ids(docs, scratch.write(rejected.select("doc_id").distinct(), keep=True), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return _without(docs, toxicity_scores(docs, read_corpus(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those that held nothing else are dropped.

    Texts that are null or had no words before stay as they are.
    """
    worded = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    cleaned = remove_repeated_lines(docs.withColumn("_had_words", worded)).where(~F.col("_had_words") | worded)
    return cleaned.drop("_had_words").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return _without(docs, jaccard_components(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, benchmark_leaks(docs, read_corpus(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``; the packed sequences.

    A stage's table is deleted when the next stage has written its own.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    last = len(STAGES) - 1
    previous = Scratch(spark, "documents")
    for k, (name, stage) in enumerate(STAGES):
        scratch = Scratch(spark, name.replace(" ", "-"))
        with previous:
            docs = scratch.write(stage(spark, docs, sf_dir), keep=k == last)
        previous = scratch
    return docs
