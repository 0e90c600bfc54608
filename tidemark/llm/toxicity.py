"""Toxicity by compression distance: how much shorter a text gets when the compressor knows toxic text.

Two zstandard dictionaries are built from labelled documents: the common words
of ordinary text, and the same words plus those that are typical of toxic text.
Every window of a text is compressed with both. Where the toxic dictionary
saves bytes, the window holds toxic wording. A logistic model, fitted on
labelled documents that the dictionaries have not seen, turns the savings of
all windows into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, join_ids, map_arrow, read_corpus

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
WINDOW_WORDS = 5
LEVEL = 12
COMMON_BYTES, TOXIC_BYTES = 24_000, 4_000
# How far a word's share of toxic documents must exceed its share of the others, in standard errors.
TYPICAL = 7.0
SAVINGS = 5


def is_held_out(id_col: str) -> F.Column:
    """The fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=WINDOW_WORDS * 8, dict_size=len(dictionary), write_content_size=False, write_dict_id=False
    )
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress


def _savings(text: str, common: Callable[[bytes], bytes], toxic: Callable[[bytes], bytes]) -> tuple[float, ...]:
    words = text.lower().split()
    windows = [" ".join(words[k : k + WINDOW_WORDS]).encode("utf-8", "replace") for k in range(0, len(words), WINDOW_WORDS)]
    if not windows:
        return (0.0,) * SAVINGS
    saved = np.fromiter((len(common(w)) - len(toxic(w)) for w in windows), np.float64, len(windows))
    top = np.sort(saved)[-3:]
    return top[-1], top.mean(), saved.mean(), (saved >= 3).mean(), (saved >= 4).mean()


def _features(savings: np.ndarray) -> np.ndarray:
    """Model inputs: the savings, with square roots of the shares, which are small and skewed."""
    mean = np.maximum(savings[:, 2], 0)
    return np.column_stack((np.ones(len(savings)), savings[:, :2], np.sqrt(mean), np.sqrt(savings[:, 3:]), savings[:, 4] > 0))


def _fit(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - likely) - 0.1 * weights
        bend = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _measure(dictionaries: tuple[bytes, bytes]):
    compressors: list[Callable[[bytes], bytes]] = []

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        if not compressors:
            compressors.extend(map(_compressor, dictionaries))
        found = [_savings(text.as_py() or "", *compressors) for text in batch.column(1)]
        yield {"id": batch.column(0), "savings": found}

    return work


def _score(dictionaries: tuple[bytes, bytes], weights: np.ndarray):
    measure = _measure(dictionaries)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in measure(batch):
            savings = np.array(part["savings"], float).reshape(-1, SAVINGS)
            yield {"id": part["id"], "score": 1 / (1 + np.exp(-np.clip(_features(savings) @ weights, -30, 30)))}

    return work


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """(ordinary, toxic) dictionaries from the labelled documents of ``sample`` (text, toxic)."""
    counts = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    toxic_docs, other_docs = max(counts[0], 1), max(counts[1], 1)
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
    words = words.where("word <> '' and length(word) <= 40").groupBy("word")
    words = words.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
    common = words.orderBy(F.desc("other"), "word").limit(4_000).select("word").collect()
    excess = F.col("toxic") / toxic_docs - F.col("other") / other_docs
    spread = F.sqrt((F.col("toxic") + F.col("other")) / (toxic_docs + other_docs) / toxic_docs)
    typical = words.where("toxic >= 3").withColumn("excess", excess / spread).where(F.col("excess") > TYPICAL)
    typical = typical.orderBy(F.desc("excess"), "word").limit(1_000).select("word").collect()
    # The compressor finds the end of a dictionary cheapest, so the most telling words stand last.
    base = " ".join(r["word"] for r in reversed(common)).encode()[-COMMON_BYTES:]
    extra = " ".join(r["word"] for r in reversed(typical)).encode()[-TOXIC_BYTES:]
    return b" " + base, b" " + extra + b" " + base


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (``id_col``, held_out, score, predicted).

    ``labels`` (``id_col``, toxic 0/1) marks some documents; only those outside
    the held-out fifth are learned from, at most ``TRAINING_DOCUMENTS`` of them.
    ``score`` is the probability of the label 1 and ``predicted`` is 1 from 0.5
    on. Nothing but the text enters a score. Null and empty texts score as text
    without toxic wording. Without labels of both kinds every score is the
    share of toxic labels (0 if there are none). Rows keep repeated and null ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        known = labels.select(F.col(id_col).alias("id"), "toxic").where("id is not null and toxic in (0, 1)").where(~is_held_out("id"))
        known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
        known = scratch.write(known)
        sample = scratch.write(join_ids(texts, known, "id", "inner").where("text is not null"))
        half = F.crc32(F.concat(F.col("id").cast("string"), F.lit("half")).cast("binary")) % 2 == 0
        dictionaries = _dictionaries(sample.where(half))
        rest = map_arrow(sample.where(~half).select("id", "text"), _measure(dictionaries), "id long, savings array<double>")
        rows = rest.join(known, "id").select("savings", "toxic").collect()
    savings = np.array([r["savings"] for r in rows], float).reshape(-1, SAVINGS)
    toxic = np.array([r["toxic"] for r in rows], float)
    weights = np.zeros(_features(savings).shape[1])
    if 0 < toxic.sum() < len(toxic):
        weights = _fit(_features(savings), toxic)
    else:
        weights[0] = 30 if toxic.sum() else -30
    scored = map_arrow(texts.select(F.col("id").cast("long"), "text"), _score(dictionaries, weights), "id long, score double")
    return scored.select(
        F.col("id").alias(id_col),
        F.coalesce(is_held_out("id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
