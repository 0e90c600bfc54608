"""Removal of passages that repeat an earlier passage, found as runs of consecutive sentences.

Every sentence starts a span and ends one: the shortest run from there, or up to
there, of three sentences and 20 words, or of 40 words if that comes first.
Spans are hashed and counted over the whole corpus. Of each repeated span the
first place (least document id, then position) stays; sentences covered by any
other place are removed. Spans overlap and reach both ends of a repeated
passage, so a passage that is long enough for one is covered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, join_ids, map_arrow, read_corpus
from tidemark.llm.words import Words, find_words, mix, powers, text_chunks

SENTENCES, LEAST_WORDS, ENOUGH_WORDS = 3, 20, 40

_STEP = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_STEP, -1, 1 << 64)
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


def sentence_starts(words: Words) -> np.ndarray:
    """Index of each sentence's first word. Sentences end at a word that ends in . ! or ?, at a line's end and with the text."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    lines = np.concatenate(([0], np.cumsum(words.data == 0x0A)))
    ended = _STOPS[words.data[words.ends[:-1] - 1]]
    ended |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    ended |= words.rows[1:] != words.rows[:-1]
    return np.concatenate(([0], np.flatnonzero(ended) + 1))


def _spans(batch: pa.RecordBatch) -> Iterator[dict]:
    for first_row, data, offsets in text_chunks(batch.column(1)):
        words = find_words(data, offsets)
        starts = sentence_starts(words)
        if not len(starts):
            continue
        count, total = len(starts), len(words.hashes)
        bounds = np.append(starts, total)
        rows = words.rows[starts]
        here = np.arange(count)
        several = np.maximum(here + SENTENCES, np.searchsorted(bounds, starts + LEAST_WORDS))
        stops = np.minimum(several, np.searchsorted(bounds, starts + ENOUGH_WORDS))
        whole = stops <= np.searchsorted(rows, rows, "right")
        ends = here + 1
        several = np.minimum(ends - SENTENCES, np.searchsorted(bounds, bounds[ends] - LEAST_WORDS, "right") - 1)
        begins = np.maximum(several, np.searchsorted(bounds, bounds[ends] - ENOUGH_WORDS, "right") - 1)
        reached = begins >= np.searchsorted(rows, rows)
        # Many spans are the shortest from both sides; each place counts once.
        places = np.concatenate((here[whole] * (count + 1) + stops[whole], begins[reached] * (count + 1) + ends[reached]))
        here, stops = np.divmod(np.unique(places), count + 1)
        sums = np.zeros(total + 1, np.uint64)
        np.cumsum(words.hashes * powers(_STEP, total), dtype=np.uint64, out=sums[1:])
        begin, end = bounds[here], bounds[stops]
        hashes = mix((sums[end] - sums[begin]) * powers(_INVERSE, total + 1)[begin] + (end - begin).astype(np.uint64))
        zero = np.searchsorted(rows, rows[here])
        yield {
            "span": hashes.view(np.int64),
            "id": batch.column(0).take(pa.array(first_row + rows[here])),
            "start": here - zero,
            "stop": stops - zero,
        }


def _without_ranges(batch: pa.RecordBatch) -> Iterator[dict]:
    """Texts of column 1 without the sentences in the ranges of column 2, and how many went."""
    texts, sentences, removed = [], [], []
    for first_row, data, offsets in text_chunks(batch.column(1)):
        words = find_words(data, offsets)
        starts = sentence_starts(words)
        rows = words.rows[starts]
        for row, ranges in enumerate(batch.column(2).slice(first_row, len(offsets) - 1).to_pylist()):
            low, high = np.searchsorted(rows, [row, row + 1])
            gone = np.zeros(high - low, bool)
            for span in ranges:
                gone[span["start"] : span["stop"]] = True
            edges = np.append(words.starts[starts[low:high]], offsets[row + 1])
            edges[0] = offsets[row]
            kept = b"".join(data[edges[k] : edges[k + 1]].tobytes() for k in np.flatnonzero(~gone))
            texts.append(kept.decode("utf-8", "replace"))
            sentences.append(high - low)
            removed.append(int(gone.sum()))
    yield {"id": batch.column(0), "text": texts, "n_sentences": sentences, "n_removed": removed, "first_ids": batch.column(3)}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that repeat earlier passages, cleaned: (``id_col``, text, n_sentences, n_removed, first_ids).

    ``first_ids`` lists the documents that hold the passages' first places. A
    document left out repeats nothing and stays as it is. Null and empty texts,
    and texts too short for a span, are left out too. Ids must be unique;
    rows with a null id are ignored. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    with Scratch(docs.sparkSession, "passages") as scratch:
        spans = map_arrow(texts, _spans, "span long, id long, start int, stop int")
        repeated = scratch.write(spans.groupBy("span").count().where("count > 1").select("span"))
        # Both lists grow with the corpus, so they are joined by a shuffle at every size.
        places = scratch.write(spans.join(repeated.hint("merge"), "span", "left_semi"))
        # Written before the join, so that Spark can split the places of a very common passage over tasks.
        first = scratch.write(places.groupBy("span").agg(F.min(F.struct("id", "start")).alias("first")))
        later = places.join(first.hint("merge"), "span").where("id <> first.id or start <> first.start")
        ranges = later.groupBy("id").agg(
            F.collect_set(F.struct("start", "stop")).alias("ranges"), F.array_sort(F.collect_set("first.id")).alias("first_ids")
        )
        ranges = scratch.write(ranges, keep=True)
    # Ranges can be long lists, so only ids are sent to the texts; those few texts then meet their ranges by a shuffle.
    found = join_ids(texts, ranges.select("id"), "id").join(ranges.hint("merge"), "id").select("id", "text", "ranges", "first_ids")
    cleaned = map_arrow(found, _without_ranges, "id long, text string, n_sentences int, n_removed int, first_ids array<long>")
    return cleaned.withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a passage of an earlier one, with that passage removed."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
