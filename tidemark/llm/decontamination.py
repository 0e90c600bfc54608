"""Benchmark passages in training documents, found by latent semantic retrieval.

Documents are read as overlapping windows of words with TF-IDF weights, in several
lengths, so that a short passage is compared with short windows. A
randomised singular value decomposition, computed in a distributed pass over all
documents, gives the leading latent directions. They hold language and
style rather than content and would outweigh it, so they are scaled down to the
strength of the last of them before everything is projected on a few random
directions. There, windows whose cosine with a benchmark passage is high enough
are candidates. A candidate counts
as a leak if the passage's words occur in it in order: most of them, or half of
them and the answer, which is the benchmark text's last sentence. So paraphrases with
changed or inserted words are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, map_arrow, read_corpus
from tidemark.llm.words import Words, find_words, text_chunks

FEATURES = 1 << 15
LATENT = 48  # directions that are scaled down
SPARE = 32  # further random directions that sharpen the estimate of those
DIRECTIONS = 96  # directions that are kept
ROW = 32  # words of a text that the directions are fitted on as one row
# Words of a window; a new one starts every half window. A passage is compared with the shortest that are as long as itself.
WINDOWS = (16, 32, 64)
PASSAGE = 48  # longer benchmark texts are searched for in equal pieces of up to this many words
LEAST_COSINE = 0.3
IN_ORDER, IN_ORDER_WITH_ANSWER, ANSWER_IN_ORDER = 0.7, 0.5, 0.8
# Benchmark passages searched for in one scan of the documents.
PASSAGES_PER_SCAN = 20_000
SLAB = 512
SCAN_BYTES = 1 << 18  # text read at a time, so that its vectors stay in the processor's cache; they take hundreds of bytes a word

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _features(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(FEATURES)).astype(np.int64)


def _steps(words: Words, length: int) -> np.ndarray:
    """First word of every step of ``length`` words; a text's last step may be shorter."""
    starts = np.flatnonzero(np.diff(words.rows, prepend=-1))
    position = np.arange(len(words.rows)) - np.repeat(starts, np.diff(np.append(starts, len(words.rows))))
    return np.flatnonzero(position % length == 0)


def _windows(words: Words, meaning: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first words, unit vectors) of the windows of each length in ``WINDOWS``. A window is two steps long."""
    step = WINDOWS[0] // 2
    steps = _steps(words, step)
    # Every step has as many places; those past its end point at a last row of zeros.
    places = np.full(len(steps) * step, FEATURES)
    number = np.repeat(np.arange(len(steps)), np.diff(np.append(steps, len(words.rows))))
    places[number * step + np.arange(len(number)) - steps[number]] = _features(words)
    sums = meaning[places].reshape(len(steps), step, -1).sum(axis=1)
    for _ in WINDOWS:
        same = words.rows[steps[:-1]] == words.rows[steps[1:]]
        sums[:-1][same] += sums[1:][same]
        yield steps, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        # Every second window is a step of the windows twice as long.
        step *= 2
        longer = np.isin(steps, _steps(words, step), assume_unique=True)
        steps, sums = steps[longer], sums[longer]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0), SCAN_BYTES):
            total += np.bincount(_features(find_words(data, offsets, LETTERS)), minlength=FEATURES)
    yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES), "n": total})


def _gram_times(texts: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis``, where A holds the texts' rows of words by features. Tasks add up their parts in slabs."""
    width = basis.shape[1]
    weighted = np.ascontiguousarray((weights[:, None] * basis).T)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, FEATURES))
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), SCAN_BYTES):
                words = find_words(data, offsets, LETTERS)
                if not len(words.rows):
                    continue
                steps, features = _steps(words, ROW), _features(words)
                lengths = np.diff(np.append(steps, len(features)))
                squares = np.add.reduceat(weights[features] ** 2, steps)
                # One direction at a time, so that its weights stay in the processor's cache.
                for k in range(width):
                    projected = np.add.reduceat(weighted[k].take(features), steps) / squares
                    total[k] += np.bincount(features, np.repeat(projected, lengths), FEATURES)
        # Slab by slab, so that a task holds its part only once.
        for slab in range(FEATURES // SLAB):
            own = slice(slab * SLAB, (slab + 1) * SLAB)
            yield pa.RecordBatch.from_pydict({"slab": [slab], "part": [(total[:, own] * weights[own]).T.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p, float) for p in table["part"].to_pylist()]
        return pa.table({"slab": table["slab"][:1], "part": [np.sum(parts, axis=0).tobytes()]})

    # Every task returns a part of full size, so there are as many tasks as cores and not as many as files.
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    slabs = texts.mapInArrow(multiply, "slab long, part binary").groupBy("slab").applyInArrow(add, "slab long, part binary").collect()
    return np.concatenate([np.frombuffer(s["part"], float) for s in sorted(slabs, key=lambda s: s["slab"])]).reshape(FEATURES, width)


def _meaning(texts: DataFrame) -> np.ndarray:
    """Features by directions, and a row of zeros: what a word adds to its window's projection."""
    counts = np.zeros(FEATURES)
    texts = texts.select("text")
    for feature, n in texts.mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        counts[feature] = n
    weights = np.log((counts.sum() + FEATURES) / (counts + 1))
    random = np.random.default_rng(11)
    basis = np.linalg.qr(random.normal(size=(FEATURES, LATENT + SPARE)))[0]
    image = _gram_times(texts, weights, basis)
    # Nystroem's estimate: one product with random directions gives the leading singular directions.
    # The small shift keeps the factor positive definite; it is taken off the squares again.
    shift = 1e-9 * max(np.linalg.norm(image), 1e-9)
    image += shift * basis
    middle = basis.T @ image
    factor = np.linalg.cholesky((middle + middle.T) / 2)
    leading, strength, _ = np.linalg.svd(np.linalg.solve(factor, image.T).T, full_matrices=False)
    leading, strength = leading[:, :LATENT], np.sqrt(np.maximum(strength[:LATENT] ** 2 - shift, 1e-9))
    kept = random.normal(size=(FEATURES, DIRECTIONS))
    kept -= leading @ ((1 - strength[-1] / strength)[:, None] * (leading.T @ kept))
    return np.vstack((weights[:, None] * kept, np.zeros((1, DIRECTIONS)))).astype(np.float32)


def in_order(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of a passage and ``words``; ``places`` has a bit mask for each passage word."""
    full = (1 << length) - 1
    row = full
    for word in words:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _bit_places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for k, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << k
    return places


def _passages(items: list[tuple[object, str]], meaning: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Benchmark texts as passages (item, words, answer words, number of words that follow in the text) and their unit vectors."""
    passages, vectors = [], []
    for item, text in items:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        words = find_words(data, np.array([0, len(data)]), LETTERS)
        closing = max(text.rstrip(" .!?\n").rfind(stop) for stop in ".!?\n") + 1
        answer = np.searchsorted(words.starts, len(text[:closing].encode("utf-8", "replace")))
        hashes = words.hashes.tolist()
        pieces = -(-len(hashes) // PASSAGE)
        bounds = [len(hashes) * k // pieces for k in range(pieces + 1)] if pieces else []
        for low, high in zip(bounds, bounds[1:]):
            vector = meaning[_features(words)[low:high]].sum(axis=0)
            passages.append((item, hashes[low:high], hashes[answer:], len(hashes) - high))
            vectors.append(vector / max(np.linalg.norm(vector), 1e-9))
    return passages, np.array(vectors, np.float32).reshape(-1, DIRECTIONS)


def _answered(places: dict[int, int], length: int, words: list[int]) -> bool:
    """Whether most of an answer stands in order in one stretch of ``words``; stretches overlap by half."""
    stretch = 2 * max(PASSAGE, length)
    starts = range(0, max(len(words) - stretch // 2, 1), stretch // 2)
    return length > 0 and any(in_order(places, length, words[k : k + stretch]) >= ANSWER_IN_ORDER * length for k in starts)


def _search(passages: list[tuple], vectors: np.ndarray, meaning: np.ndarray):
    prepared = [(item, len(words), _bit_places(words), len(answer), _bit_places(answer), rest) for item, words, answer, rest in passages]
    sizes = np.searchsorted(WINDOWS[:-1], [len(words) for _, words, _, _ in passages])
    chosen = [np.flatnonzero(sizes == k) for k in range(len(WINDOWS))]

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, data, offsets in text_chunks(batch.column(1), SCAN_BYTES):
            words = find_words(data, offsets, LETTERS)
            if not len(words.rows):
                continue
            found: dict[str, list] = {k: [] for k in ("id", "item", "share", "cosine", "word")}
            for length, numbers, (steps, windows) in zip(WINDOWS, chosen, _windows(words, meaning)):
                ends = np.searchsorted(words.rows, words.rows[steps], "right")
                begins = np.searchsorted(words.rows, words.rows[steps])
                cosines = windows @ vectors[numbers].T
                for window, column in zip(*(x.tolist() for x in np.nonzero(cosines >= LEAST_COSINE))):
                    item, size, places, answer_size, answer_places, rest = prepared[numbers[column]]
                    middle = steps[window] + length // 2
                    low, high = max(middle - PASSAGE, begins[window]), min(middle + PASSAGE, ends[window])
                    text = words.hashes[low:high].tolist()
                    if sum(word in places for word in text) < IN_ORDER_WITH_ANSWER * size:
                        continue
                    share = in_order(places, size, text) / size
                    if share < IN_ORDER_WITH_ANSWER:
                        continue
                    # The rest of the benchmark text may have grown to twice its length.
                    if share >= IN_ORDER or _answered(answer_places, answer_size, words.hashes[low : min(middle + PASSAGE + 2 * rest, ends[window])].tolist()):
                        row = batch.column(0)[first + int(words.rows[steps[window]])].as_py(), item, share, float(cosines[window, column]), int(low - begins[window])
                        for values, value in zip(found.values(), row):
                            values.append(value)
            if found["id"]:
                yield found

    return work


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: (``id_col``, ``item_col``, share, cosine, word).

    ``share`` is the part of the passage's words found in order, and ``word``
    where in the document to look. Case and punctuation do not count. Null,
    empty and wordless texts on either side give no rows. Repeated ids are
    reported once. Other columns of both tables are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    schema = "id long, item long, share double, cosine double, word int"
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        meaning = _meaning(texts)
        scans = items.count() // PASSAGES_PER_SCAN + 1
        leaks = docs.sparkSession.createDataFrame([], schema)
        for scan in range(scans):
            chosen = items.where(F.pmod(F.xxhash64("item"), F.lit(scans)) == scan).orderBy("item", "text").collect()
            passages, vectors = _passages([tuple(r) for r in chosen], meaning)
            if passages:
                leaks = leaks.unionByName(map_arrow(texts, _search(passages, vectors, meaning), schema))
        best = leaks.groupBy("id", "item").agg(F.max(F.struct("share", "cosine", "word")).alias("best")).select("id", "item", "best.*")
        best = scratch.write(best, keep=True)
    return best.withColumnRenamed("id", id_col).withColumnRenamed("item", item_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return benchmark_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
