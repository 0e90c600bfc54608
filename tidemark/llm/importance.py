"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted over the corpus: one
of all documents and one of those marked as good. A document's importance
weight is how much likelier the good model makes it. Adding Gumbel noise to the
logarithms of the weights and taking the top k draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, join_ids, map_arrow, read_corpus
from tidemark.llm.words import find_words, mix, text_chunks

BUCKETS = 1 << 16
# Rows that the search for the k-th highest key may read at the driver.
LAST_KEYS = 10_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and every pair of neighbouring words."""
    words = find_words(data, offsets)
    pairs = mix(words.hashes[:-1] + np.uint64(0x9E3779B97F4A7C15) * words.hashes[1:])
    same = words.rows[:-1] == words.rows[1:]
    rows = np.concatenate((words.rows, words.rows[:-1][same]))
    return rows, (np.concatenate((words.hashes, pairs[same])) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams per bucket of one task's documents: all, and those marked good."""
    total, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        marked = np.array(batch.column(1).to_pylist(), bool)
        for first, data, offsets in text_chunks(batch.column(0)):
            rows, buckets = _grams(data, offsets)
            total += np.bincount(buckets, minlength=BUCKETS)
            good += np.bincount(buckets[marked[first + rows]], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "total": total[used], "good": good[used]})


def _weights(ratios: np.ndarray):
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, data, offsets in text_chunks(batch.column(1)):
            count = len(offsets) - 1
            rows, buckets = _grams(data, offsets)
            yield {"id": batch.column(0).slice(first, count), "log_weight": np.bincount(rows, ratios[buckets], count)}

    return work


def kth_highest(keys: DataFrame, k: int) -> tuple[float, int] | None:
    """(key, row) of the k-th row of ``keys`` (key double, row long) by falling key, then row.

    Narrows a range of keys by counts until few rows are left, so nothing large
    is sorted in one place.
    """
    low, high, size = keys.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if not size or k < 1:
        return None
    within = keys
    while size > LAST_KEYS and low < high:
        width = (high - low) / 1024
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(1023))
        bins = within.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high, size = row["low"], row["high"], row["n"]
        within = keys.where(F.col("key").between(low, high))
    if size > LAST_KEYS:  # rows of one key: narrow down by row instead
        inner = kth_highest(within.select((-F.col("row")).cast("double").alias("key"), "row"), k)
        return low, inner[1]
    last = within.orderBy(F.desc("key"), "row").limit(k).collect()[-1]
    return last["key"], last["row"]


def resample(docs: DataFrame, good: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """The sampled documents: (``id_col``, log_weight, key), ``share`` of all rows.

    ``good`` lists the ids of documents that the sample should resemble. Equal
    seeds give equal samples. A null or empty text has log_weight 0. Ties are
    broken by row. Repeated ids are rows of their own, each with the same noise.
    Without good documents every weight is equal.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with Scratch(docs.sparkSession, "importance") as scratch:
        marked = scratch.write(good.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct().withColumn("good", F.lit(True)))
        counted = join_ids(texts, marked, "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
        model = counted.mapInArrow(_counts, "bucket int, total long, good long").groupBy("bucket").agg(F.sum("total"), F.sum("good")).collect()
        total, liked = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for bucket, n, n_good in model:
            total[bucket], liked[bucket] = n, n_good
        # One n-gram spread like the whole corpus smooths the good model, so unseen buckets stay finite.
        likely = (total + 1) / (total + 1).sum()
        ratios = np.log((liked + BUCKETS * likely) / (liked.sum() + BUCKETS)) - np.log(likely)

        uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        keys = map_arrow(texts, _weights(ratios), "id long, log_weight double")
        keys = keys.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
        keys = scratch.write(keys.withColumn("row", F.monotonically_increasing_id()), keep=True)
        last = kth_highest(keys.select("key", "row"), round(share * keys.count()))
    if last is None:
        return keys.where("false").select(F.col("id").alias(id_col), "log_weight", "key")
    chosen = (F.col("key") > last[0]) | ((F.col("key") == last[0]) & (F.col("row") <= last[1]))
    return keys.where(chosen).select(F.col("id").alias(id_col), "log_weight", "key")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of all documents that resembles those labelled as good, as large as the good share of the labels."""
    labels = read_corpus(spark, data_dir, "labels").where("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(read_corpus(spark, data_dir, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)
