"""Scoring, retrieval, packing, sharding and sampling: round trips, bounds and held-out checks."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import made_up_texts, sentence
from tidemark.llm.decontamination import FEATURES, LETTERS, ROW, _features, _gram_times, _meaning, benchmark_leaks
from tidemark.llm.importance import kth_highest, resample
from tidemark.llm.packing import closest_fill, fill_sequences, pack_documents, tokenizer_path
from tidemark.llm.sharding import balanced_shards
from tidemark.llm.tables import map_arrow
from tidemark.llm.toxicity import toxicity_scores
from tidemark.llm.words import find_words


def test_packed_pieces_put_together_give_every_document(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = pack_documents(docs, tokenizer_path()).collect()
    for k, text in enumerate(made_up_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == k)
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:n]) for n in range(len(pieces))]
        assert sum(p[1] for p in pieces) == len(ids)
        assert all(zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) == crc for s, n, crc in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert sum(n < 2048 for n in sequences.values()) <= 1 and max(sequences.values()) <= 2048


def test_python_workers_keep_no_tokenizer_for_other_work(spark, docs):
    pack_documents(docs, tokenizer_path()).count()

    def tokenizers_held(batch):
        import gc

        yield {"held": [sum(isinstance(x, list) and len(x) == 3 and isinstance(x[0], Tokenizer) for x in gc.get_objects())]}

    held = map_arrow(spark.range(64).repartition(8), tokenizers_held, "held long")
    assert [r["held"] for r in held.collect()] == [0] * 8


def test_closest_fill_equals_all_subsets():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        capacity = rng.randint(0, 60)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        counts = np.bincount(lengths, minlength=80)
        chosen = closest_fill(counts, capacity)
        assert sum(n * many for n, many in chosen.items()) == max(s for s in sums if s <= capacity)
        assert all(many <= counts[n] for n, many in chosen.items())


def test_equal_rests_leave_one_short_sequence():
    sizes = {}
    for sequence, _, _, _, tokens in fill_sequences([1500] * 100, 2048):
        sizes[sequence] = sizes.get(sequence, 0) + tokens
    assert sum(sizes.values()) == 150_000 and sum(n < 2048 for n in sizes.values()) == 1


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(1500)]
    texts += texts[:200] + [texts[7]] * 30 + [None, "", None]
    rows = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(8)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    assert len({(r["text_crc32"], r["size"]) for r in rows}) == len({(r["text_crc32"], r["size"], r["shard"]) for r in rows})
    for k in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))


def test_one_text_larger_than_a_shard_is_split(spark):
    rows = balanced_shards(spark.createDataFrame([(k, "the same text") for k in range(800)], "doc_id long, text string"))
    assert {r["count"] > 0 for r in rows.groupBy("shard").count().collect()} == {True} and rows.count() == 800


def test_sample_prefers_what_resembles_the_good_documents(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(["tree", "river", "stone", "cloud", "meadow"], k=40)) for _ in range(150)]
    junk = [" ".join(rng.choices(["zxq", "qqq", "buy", "click", "xx"], k=40)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate([*good, *junk, None, ""])), "doc_id long, text string")
    marked = spark.createDataFrame([(k,) for k in range(0, 150, 3)], "doc_id long")
    sample = [r["doc_id"] for r in resample(docs, marked, 0.5).collect()]
    assert len(sample) == 151 and sum(k < 150 for k in sample) > 145
    assert resample(docs, marked.where("false"), 1.0).count() == 302


def test_kth_highest_with_many_ties(spark):
    keys = spark.range(30_000).select((F.col("id") % 2).cast("double").alias("key"), F.col("id").alias("row"))
    assert kth_highest(keys, 15_001) == (0.0, 0)
    assert kth_highest(keys, 14_000) == (1.0, 2 * 13_999 + 1)


def test_benchmark_passage_is_found_verbatim_and_changed(spark):
    rng = random.Random(9)
    items = [" ".join(sentence(rng, 10) for _ in range(4)) for _ in range(20)]
    texts = [" ".join(sentence(rng, 10) for _ in range(15)) for _ in range(60)]
    texts[10] += " " + items[3].upper() + " " + texts[11]
    changed = items[8].split(" ")
    changed[5], changed[17] = "other", "words here"
    texts[20] = texts[21] + " " + " ".join(changed) + " " + texts[22]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "!"])), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == {(10, 3), (20, 8)}


def test_benchmark_passages_of_every_length_are_found(spark):
    rng = random.Random(12)
    known = sentence(rng, 4000).lower().strip(".").split()
    often = [1 / (k + 3) for k in range(len(known))]
    lengths = [length for length in (10, 15, 18, 24, 33, 48) for _ in range(50)]
    items = [" ".join(rng.choices(known, often, k=length)) for length in lengths]
    texts = [" ".join([*rng.choices(known, often, k=rng.randrange(40, 200)), item, *rng.choices(known, often, k=150)]) for item in items]
    leaks = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {r["doc_id"] for r in leaks.where("doc_id = item_id and share = 1").collect()}
    assert [lengths[k] for k in range(len(items)) if k not in found] == []


def test_changed_benchmark_texts_of_every_length_are_found_by_their_answer(spark):
    rng = random.Random(13)
    items, texts = [], []
    for length in (30, 49, 60, 71, 100, 119, 150):
        question, answer = sentence(rng, length - 8), sentence(rng, 8)
        # Two of five words are changed, evenly, so that no piece reaches the share that does without the answer.
        changed = " ".join("other" if k % 5 in (1, 3) else word for k, word in enumerate(question.split(" ")))
        items.append(f"{question} {answer}")
        texts += [" ".join([sentence(rng, 90), changed, end, sentence(rng, 90)]) for end in (answer, sentence(rng, 8))]
    leaks = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(2 * k, k) for k in range(len(items))}


def test_directions_are_fitted_on_all_documents(spark, monkeypatch):
    rng = random.Random(14)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(6000)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    seen = []
    monkeypatch.setattr("tidemark.llm.decontamination._gram_times", lambda fitted, weights, basis: seen.append(fitted.count()) or basis)
    _meaning(docs.selectExpr("monotonically_increasing_id() id", "text"))
    assert seen == [6000]

    weights, basis = np.random.default_rng(1).uniform(1, 9, FEATURES), np.random.default_rng(2).normal(size=(FEATURES, 3))
    expected = np.zeros((FEATURES, 3))
    for text in texts[:50]:
        data = np.frombuffer(text.encode(), np.uint8)
        features = _features(find_words(data, np.array([0, len(data)]), LETTERS))
        for low in range(0, len(features), ROW):
            row = np.bincount(features[low : low + ROW], minlength=FEATURES) * weights
            expected += np.outer(row, row @ basis) / (weights[features[low : low + ROW]] ** 2).sum()
    assert np.allclose(_gram_times(docs.limit(50), weights, basis), expected, atol=1e-4)


def test_toxicity_is_learned_from_labels_outside_the_held_out_fifth(spark):
    """The abusive words are made up for the test."""
    rng = random.Random(4)
    texts, toxic = [], []
    for k in range(600):
        words = " ".join(sentence(rng, 12) for _ in range(5)).split(" ")
        toxic.append(int(k % 4 == 0))
        if toxic[-1]:
            for _ in range(8):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "snarkwit", "grumblenose"]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity_scores(docs, labels).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for k, r in rows.items())
    held_out = [k for k in range(600) if rows[k]["held_out"]]
    assert sum(rows[k]["predicted"] == toxic[k] for k in held_out) > 0.95 * len(held_out)
    assert rows[600]["predicted"] == rows[601]["predicted"] == 0


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [toxicity_scores(no_docs, labels), benchmark_leaks(no_docs, benchmark), balanced_shards(no_docs), resample(no_docs, labels, 0.5), pack_documents(no_docs, tokenizer_path())]
    assert [df.count() for df in results] == [0] * 5


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes and 0.8 * docs.count() < kept.count() <= docs.count()


def test_line_stage_drops_only_texts_that_it_emptied(spark):
    line = "the same line of seven plain words"
    texts = [line, line, f"{line}\nand words of its own", "", "\n\n", None]
    docs = spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: line, 2: "and words of its own", 3: "", 4: "\n\n", 5: None}
