"""Runs: stretches of a text whose words repeat with a fixed period, and the text with each run cut to one period.

A run that starts at word ``i`` with period ``p`` is a pair of places ``i`` and
``i + p`` from which the same words follow, where neither the words before the
two places agree nor those after the common part. All such maximal pairs come
from the tree of common prefixes of the text's suffixes, built bottom-up. The
places below a node are kept in text order and fall into classes by the word on
their left; when two children of a node are joined, each place looks for places
of another class within half of the node's common prefix. Those pairs are the
runs that repeat at least three times; nothing has to be extended or checked.

Places that close to each other are a period apart, and all but the first have
the same word on their left. So one search finds the only class to pair with,
and a long run costs no more than its number of periods.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow
from tidemark.llm.words import mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words that the two places of a pair have in common at least: a run less one period, which is a third of it at most.
LEAST_COMMON = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
# Documents read from an Arrow batch at a time.
SLICE_ROWS = 100

Run = tuple[int, int, int]  # first word, number of words, period


def may_have_runs(words: list[bytes]) -> bool:
    """Whether some ``LEAST_COMMON`` successive words occur twice, without which there is no run."""
    if len(words) < LEAST_WORDS:
        return False
    hashes = mix(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    width = 1
    while width < LEAST_COMMON:
        step = min(width, LEAST_COMMON - width)
        hashes = mix(hashes[:-step]) + hashes[step:]
        width += step
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts of all suffixes in order, words that each has in common with the next; 0 for the last)."""
    size = len(codes)
    ranks, width = [np.append(codes, -1)], 1
    while True:
        known = ranks[-1]
        following = np.full(size, -1)
        following[: max(0, size - width)] = known[width:size]
        keys = known[:size] * (size + 2) + following + 1
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        numbers = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        if numbers[-1] == size - 1:
            break
        new = np.full(size + 1, -1, known.dtype)
        new[order] = numbers
        ranks.append(new)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size, np.int64)
    for known in reversed(ranks):
        same = known[left] == known[right]
        common[:-1] += same * width
        left += same * width
        right += same * width
        width //= 2
    return order, common


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, by start and period."""
    if not may_have_runs(words):
        return []
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))
    order, common = suffix_order(codes)
    left = [-1, *codes.tolist()]  # class of each place
    periods: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, shared: int) -> None:
        period = second - first
        if shared + period >= LEAST_WORDS:
            # Multiples of a run's period give the same stretch; its own period is the smallest.
            stretch = first, shared + period
            periods[stretch] = min(period, periods.get(stretch, period))

    def join(one: list[int], other: list[int], shared: int) -> list[int]:
        """Places of two children of a node with ``shared`` common words, in order; notes the runs between them."""
        few, many = (one, other) if len(one) < len(other) else (other, one)
        reach = shared // (LEAST_PERIODS - 1)
        for place in few:
            k = bisect_left(many, place - reach)
            if k < len(many) and many[k] < place and left[many[k]] != left[place]:
                pair(many[k], place, shared)
            k = bisect_right(many, place)
            if k < len(many) and left[many[k]] != left[place]:
                for second in many[k : bisect_right(many, place + reach)]:
                    pair(place, second, shared)
        if 8 * len(few) > len(many):
            return sorted(many + few)
        for place in few:
            insort(many, place)
        return many

    # Suffixes that share enough words with a neighbour in the order are leaves of the tree.
    shares = common >= LEAST_COMMON
    leaves = np.flatnonzero(shares | np.append(False, shares[:-1]))
    open_nodes: list[tuple[int, list[int]]] = []
    for place, shared in zip(order[leaves].tolist(), common[leaves].tolist()):
        places = [place]
        while open_nodes and open_nodes[-1][0] >= max(shared, LEAST_COMMON):
            node, before = open_nodes.pop()
            places = join(before, places, node)
            if node == shared:
                break
        if shared >= LEAST_COMMON:
            open_nodes.append((shared, places))
    return sorted(((start, size, period) for (start, size), period in periods.items()), key=lambda run: (run[0], run[2]))


def _work(batch: pa.RecordBatch) -> Iterator[dict]:
    for low in range(0, len(batch), SLICE_ROWS):
        part = batch.slice(low, SLICE_ROWS)
        found, ends, texts = [], [0], []
        for text in part.column(1).to_pylist():
            words = (text or "").encode().split()
            runs = find_runs(words)
            if runs:
                keep = np.ones(len(words), bool)
                for start, size, period in runs:
                    keep[start + period : start + size] = False
                words = [words[k] for k in np.flatnonzero(keep).tolist()]
            found += runs
            ends.append(len(found))
            texts.append(b" ".join(words))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        yield {
            "id": part.column(0),
            "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
            "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
        }


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, runs, collapsed) for every row, in which the words of ``text_col`` stand between ASCII white space.

    ``runs`` lists all runs as (start, length, period) in words counted from 0: stretches
    that repeat with their smallest period, three times or more, over 24 words or more, and
    cannot be made longer. ``collapsed`` is the text with one space between words and without
    the words of any run after its first period. Null and empty texts have no runs and an
    empty text. Rows may repeat and ids may be null or of any type. A text is worked on
    whole, with about 300 bytes of memory for each of its words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_arrow(texts, _work, schema).withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document on its runs, for filters and for comparing two versions of a corpus.

    (``id_col``, n_runs; start, length, period and exponent_milli of the run with the most periods, of
    equals the first and then the shortest period, null without runs; digests of all runs and of the
    collapsed text).
    """

    def better(one, other):
        """The run with more periods; the earlier in the list if both have as many."""
        more = other["length"] * one["period"] > one["length"] * other["period"]
        return F.when(one.isNull() | more, other).otherwise(one)

    found = collapse_runs(docs, id_col, text_col)
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    best = found.withColumn("best", F.reduce("runs", nothing, better))
    return best.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
