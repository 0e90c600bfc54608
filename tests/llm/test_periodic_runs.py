"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from tests.llm.conftest import made_up_texts
from tidemark.llm.periodic_runs import collapse_runs, find_runs, run_summary


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def random_words(rng: random.Random) -> list[bytes]:
    """Few different words, parts repeated side by side and parts copied from further back."""
    words: list[bytes] = []
    while len(words) < rng.randint(0, 250):
        words += rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 14)) * rng.choice([1, 1, 2, 3, 5, 9, 30])
        if rng.random() < 0.3:
            start = rng.randrange(len(words))
            words += words[start : start + rng.randint(1, 60)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng, total = random.Random(7), 0
    for _ in range(1500):
        words = random_words(rng)
        expected = every_run(words)
        total += len(expected)
        assert find_runs(words) == expected
    assert total > 1000


def test_long_repetitions_take_time_in_proportion():
    assert find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs([b"%d" % (k % 9000) for k in range(100_000)]) == [(0, 100_000, 9000)]
    passage = [b"p%d" % k for k in range(20)]
    assert find_runs([word for k in range(5000) for word in (b"x%d" % k, *passage)]) == []


def test_documents(spark, docs, no_docs):
    texts = [*made_up_texts(), " \x0b".join(["no", "A", "a", *["b", "c", "d"] * 9, "b", "e"]), " x y " * 20]
    more = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: row for row in collapse_runs(more).collect()}
    summary = {row["doc_id"]: row for row in run_summary(more).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 3000 else [(0, 3000, 1)]
        assert [tuple(run) for run in found[k]["runs"]] == runs
        dropped = {place for start, size, period in runs for place in range(start + period, start + size)}
        collapsed = b" ".join(word for place, word in enumerate(words) if place not in dropped)
        assert found[k]["collapsed"].encode() == collapsed
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        row = summary[k]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{start},{size},{period}\n" for start, size, period in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed).hexdigest()
    assert found[len(texts) - 2]["collapsed"] == "no A a b c d e"
    assert run_summary(no_docs).count() == 0
    assert run_summary(docs.unionByName(docs)).count() == 2 * docs.count()


def test_the_run_with_most_periods_is_reported_exactly(spark):
    """Two runs whose numbers of periods differ only behind the third decimal, and a tie."""
    first, second = [f"a{k}" for k in range(2001)], [f"b{k}" for k in range(2003)]
    words = first * 3 + first[:1] + ["-"] + second * 3 + second[:1] + ["-"] + ["x", "y"] * 20 + ["-"] + ["v", "w", "u", "t"] * 20
    rows = run_summary(spark.createDataFrame([(1, " ".join(words[:12017])), (2, " ".join(words))], "doc_id long, text string")).collect()
    best = {row["doc_id"]: (row["start"], row["length"], row["period"]) for row in rows}
    assert best == {1: (0, 6004, 2001), 2: (12016, 40, 2)}
