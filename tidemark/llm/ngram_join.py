"""Exact Jaccard join of documents on their word n-grams, by partitioning the universe of n-grams.

Two sets with a Jaccard similarity of p % or more differ in few elements. Hash
all elements into more segments than that, and some segment must hold the same
elements in both sets (or, with fewer segments, elements that differ by one).
So it suffices to compare sets that share a segment's subset:

- The number of segments is fixed for a band of set sizes. A set is indexed in
  its own band and, if a larger partner may lie there, in the next one.
- Short sets use half the segments and also index every subset less one
  element, which costs little there and keeps subsets selective.
- Each set probes only as many segments as the bound needs, and spends them on
  its largest subsets, which the fewest others share. Small and empty subsets
  are left out as long as the bound allows.
- Candidates are verified on their whole sets.

Copies of a set are one class throughout. Within a shared subset, each set is
first compared with one chosen set; only sets that are still in different
components are then compared with each other. No component is missed, and a
group of many near copies does not give all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import Scratch, map_arrow, join_ids, read_corpus
from tidemark.llm.words import find_words, mix, shingles, text_chunks

# Sets of up to this many elements use one-deletion neighbourhoods.
SHORT_SET = 60
# Parity bits kept of each set: as many 64-bit words.
PARITY_WORDS = 8
# Content keys a task remembers, so that copies of a text give their subsets once per task.
KNOWN_SETS = 500_000
PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]


class Bands:
    """Size bands and their segments, for a threshold of ``percent``."""

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        lows = [1]
        while lows[-1] <= largest * 100 // percent:
            lows.append(lows[-1] * max(150, 10_000 // percent + 1) // 100 + 1)
        self.lows = np.array(lows)
        highs = self.lows[1:] - 1
        difference = self.most_different(highs)
        self.cover = np.where((highs <= SHORT_SET) & (difference > 0), 2, 1)
        needed = -(-(difference + 1) // self.cover)
        self.segments = np.where(difference > 0, needed + np.maximum(1, needed // 6), 1)

    def most_different(self, size: np.ndarray) -> np.ndarray:
        """The most elements in which a set of ``size`` and a similar one of that size or less can differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, size, "right") - 1


def _set_keys(rows: np.ndarray, items: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit content key of each of ``count`` sets."""
    sizes = np.bincount(rows, minlength=count)
    keys = np.zeros(count, np.uint64)
    np.add.at(keys, rows, mix(items ^ np.uint64(0x5851F42D4C957F2D)))
    return sizes, mix(keys + sizes.astype(np.uint64)).view(np.int64)


def _profiles(width: int):
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, data, offsets in text_chunks(batch.column(1)):
            count = len(offsets) - 1
            rows, items = shingles(find_words(data, offsets), width)
            sizes, keys = _set_keys(rows, items, count)
            bits = 64 * PARITY_WORDS
            odd = np.bincount(rows * bits + (items % np.uint64(bits)).astype(np.int64), minlength=count * bits) & 1
            words = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(count, PARITY_WORDS)
            yield {"id": batch.column(0).slice(first, count), "n": sizes, "key": keys} | {p: words[:, k] for k, p in enumerate(PARITY)}

    return work


def _signatures(width: int, percent: int):
    # Sets whose subsets this task has given already; each task starts with its own empty one.
    given: set[int] = set()

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for _, data, offsets in text_chunks(batch.column(0)):
            rows, items = shingles(find_words(data, offsets), width)
            sizes, keys = _set_keys(rows, items, len(offsets) - 1)
            fresh = np.array([not (k in given or given.add(k)) for k in keys.tolist()], bool)
            if len(given) > KNOWN_SETS:
                given.clear()
            rows, items, sizes = rows[fresh[rows]], items[fresh[rows]], np.where(fresh, sizes, 0)
            bands = Bands(percent, int(sizes.max(initial=1)))
            own = bands.of(np.maximum(sizes, 1))
            reaches_next = sizes * 100 // percent >= bands.lows[own + 1]
            yield from _subsets(rows, items, sizes, keys, own, bands, True)
            keep = reaches_next[rows]
            yield from _subsets(rows[keep], items[keep], np.where(reaches_next, sizes, 0), keys, own + 1, bands, False)

    return work


def _subsets(rows, items, sizes, keys, band, bands: Bands, probing: bool) -> Iterator[dict]:
    """The segment subsets of each non-empty set in ``band``, and for short bands the subsets less one element."""
    if not len(rows):
        return
    band = np.minimum(band, len(bands.segments) - 1)
    segments = np.where(sizes > 0, bands.segments[band], 0)
    base = np.cumsum(segments) - segments
    place = base[rows] + (items % segments[rows].astype(np.uint64)).astype(np.int64)
    values = mix(items)
    total = int(segments.sum())
    sums, counts = np.zeros(total, np.uint64), np.bincount(place, minlength=total)
    np.add.at(sums, place, values)
    owner = np.repeat(np.arange(len(sizes)), segments)
    slot = np.arange(total) - base[owner]
    salt = mix((band[owner] * 1_000_003 + slot).astype(np.uint64))
    probes = np.zeros(total, bool)
    if probing:
        needed = -(-(bands.most_different(sizes) + 1) // bands.cover[band])
        largest_first = np.lexsort((-counts, owner))
        probes[largest_first] = slot < needed[owner]
    yield {"signature": mix(sums + salt).view(np.int64), "key": keys[owner], "probe": probes}
    less_one = bands.cover[band][rows] == 2
    if less_one.any():
        at = place[less_one]
        yield {
            "signature": mix(sums[at] - values[less_one] + salt[at]).view(np.int64),
            "key": keys[rows[less_one]],
            "probe": probes[at],
        }


def _sets(width: int):
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for _, data, offsets in text_chunks(batch.column(0)):
            count = len(offsets) - 1
            rows, items = shingles(find_words(data, offsets), width)
            _, keys = _set_keys(rows, items, count)
            ends = np.searchsorted(rows, np.arange(count + 1))
            yield {"key": keys, "items": pa.ListArray.from_arrays(ends.astype(np.int32), items.view(np.int64))}

    return work


def _may_link(percent: int) -> F.Column:
    """Whether sets of columns n, parity* with prefixes x_ and y_ can be similar: sizes and differing parities allow it."""
    differing = sum((F.bit_count(F.col(f"x_{p}").bitwiseXOR(F.col(f"y_{p}"))) for p in PARITY), F.lit(0))
    return (
        (F.least("x_n", "y_n") * 100 >= F.greatest("x_n", "y_n") * percent)
        & (differing * (100 + percent) <= (F.col("x_n") + F.col("y_n")) * (100 - percent))
    )


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (x_key, y_key) whose sets are similar, as links (a, b)."""
    both = pairs.join(_side(sets, "x"), "x_key").join(_side(sets, "y"), "y_key")
    common = F.size(F.array_intersect("x_items", "y_items"))
    union = F.size("x_items") + F.size("y_items") - common
    return both.where(common * 100 >= union * percent).select(F.col("x_key").alias("a"), F.col("y_key").alias("b"))


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: (``id_col``, n_shingles, component_id).

    Documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` %. Words are runs of characters
    other than ASCII white space, A-Z as a-z. ``component_id`` is the smallest
    id that links lead to, the document itself included.

    A null or wordless text has no shingles and links with nothing. A text of
    fewer words than ``width`` is one shingle. Repeated ids are kept as rows.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with Scratch(spark, "ngram-join") as scratch:
        columns = "id long, n long, key long, " + ", ".join(f"{p} long" for p in PARITY)
        profiles = scratch.write(map_arrow(texts, _profiles(width), columns), keep=True)
        facts = profiles.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ["n", *PARITY]])

        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = map_arrow(texts.select("text"), _signatures(width, percent), "signature long, key long, probe boolean")
        rows = rows.repartition(partitions, "signature")
        shared = rows.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("probe").alias("probed"))
        shared = shared.where("low < high and probed").select("signature").hint("shuffle_hash")
        buckets = scratch.write(rows.join(shared, "signature").groupBy("signature", "key").agg(F.max("probe").alias("probe")))

        facts = scratch.write(facts.join(buckets.select("key").distinct(), "key", "left_semi"))
        chosen = join_ids(texts, facts.select("id"), "id")
        sets = map_arrow(chosen.select("text"), _sets(width), "key long, items array<long>")
        sets = scratch.write(sets.join(facts.select("key"), "key", "left_semi").dropDuplicates(["key"]))

        # Each set against one set of every bucket it is in.
        pivots = buckets.where("probe").groupBy("signature").agg(F.min_by("key", F.xxhash64("signature", "key")).alias("x_key"))
        pairs = buckets.join(pivots, "signature").select("x_key", F.col("key").alias("y_key")).where("x_key <> y_key")
        pairs = pairs.select(F.least("x_key", "y_key").alias("x_key"), F.greatest("x_key", "y_key").alias("y_key")).distinct()
        pairs = pairs.join(_side(facts, "x"), "x_key").join(_side(facts, "y"), "y_key").where(_may_link(percent))
        links = scratch.write(_verified(pairs.select("x_key", "y_key"), sets, percent))
        components = connected_components(links, scratch)

        # Then the sets that share a bucket but no component yet.
        labelled = buckets.join(components.withColumnRenamed("node", "key"), "key", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "key"))
        mixed = labelled.groupBy("signature").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("component", F.xxhash64("key")).alias("main")
        )
        mixed = labelled.join(mixed.where("low < high").select("signature", "main"), "signature").join(facts.drop("id"), "key")
        mixed = scratch.write(mixed)
        outside, every = _side(mixed.where("component <> main"), "x"), _side(mixed, "y")
        rest = outside.join(
            every,
            (F.col("x_signature") == F.col("y_signature"))
            & (F.col("x_component") != F.col("y_component"))
            & (F.col("x_probe") | F.col("y_probe"))
            & _may_link(percent),
        )
        rest = rest.select(F.least("x_key", "y_key").alias("x_key"), F.greatest("x_key", "y_key").alias("y_key")).distinct()
        more = scratch.write(_verified(rest, sets, percent))
        if not more.isEmpty():
            star = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = connected_components(star.where("a <> b").unionByName(more), scratch)

        members = components.withColumnRenamed("node", "key")
        least = facts.select("key", "id").join(members, "key").groupBy("component").agg(F.min("id").alias("component_id"))
        classes = profiles.where("n > 0").groupBy("key").agg(F.min("id").alias("own"))
        classes = classes.join(members, "key", "left").join(least, "component", "left")
        classes = scratch.write(classes.select("key", F.coalesce("component_id", "own").alias("component_id")), keep=True)
    result = profiles.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(classes, "key", "left")
    return result.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, Jaccard similarity 0.8 or more."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))
