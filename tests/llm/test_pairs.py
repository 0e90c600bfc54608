"""The operators that compare documents, lines and vectors, against brute force."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import made_up_texts
from tidemark.llm import line_dedup
from tidemark.llm.components import connected_components
from tidemark.llm.embedding_join import cosine_components
from tidemark.llm.license_scan import license_statements
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.ngram_join import jaccard_components
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.tables import Scratch


def components(nodes, linked) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_jaccard_components_equal_brute_force(docs):
    sets = {k: shingle_set(t) for k, t in enumerate(made_up_texts())}
    expected = components(sets, [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()}
    assert got == {k: (len(sets[k]), expected[k]) for k in sets}


@pytest.mark.parametrize("size", [4, 5, 6, 9, 10, 30, 61, 92, 140])
def test_jaccard_threshold_is_met_exactly(spark, size):
    """One-word documents' sets at and just under the threshold: words are single shingles here."""
    base = [f"w{k}" for k in range(size)]
    rows, k = [(0, " ".join(base))], 1
    for cut in range(1, size // 4 + 2):
        rows.append((k, " ".join(base[cut:])))
        k += 1
    sets = {i: shingle_set(t, 1) for i, t in rows}
    expected = components(sets, [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])])
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_repeated_lines_equal_brute_force(docs):
    kept, expected = [], {}
    for k, text in enumerate(made_up_texts()):
        lines = []
        for line in [] if text is None else text.split("\n"):
            shingles = shingle_set(line)
            if not any(similar(shingles, other) for other in kept):
                lines.append(line)
            if shingles:
                kept.append(shingles)
        expected[k] = None if text is None else "\n".join(lines)
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in result.collect()} == expected


def test_short_lines_that_repeat_are_removed(spark):
    rows = [(1, "First text.\n\nAll rights reserved."), (2, "Second text.\n\nALL  rights reserved.\nAll rights"), (3, "All rights reserved.")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "Second text.\n\nAll rights", 3: ""}


def test_long_lines_that_share_one_phrase_are_not_compared(spark, monkeypatch):
    """Only the near copy is, so the work doesn't grow with the square of the lines that hold a phrase."""
    rng = random.Random(3)
    lines = [[f"w{rng.randrange(10**6)}" for _ in range(250)] for _ in range(60)]
    for words in lines:
        at = rng.randrange(225)
        words[at : at + 24] = [f"phrase{k}" for k in range(24)]
    lines.append([*lines[7][:-3], "with", "another", "end"])
    compared, match = [], line_dedup._matched

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return match(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_matched", counted)
    # As in a large corpus, where the phrase is no more frequent than what shares its bucket.
    monkeypatch.setattr(line_dedup, "_rarity", lambda lines: [1] * line_dedup.BUCKETS)
    got = remove_repeated_lines(spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(lines)], "doc_id long, text string"))
    assert [r["doc_id"] for r in got.where("text = ''").collect()] == [60]
    assert sum(compared) == 1


def test_repeated_passage_goes_from_later_documents_only(spark):
    passage = " ".join(f"The {n} sentence of this passage has seven words." for n in ("first", "second", "third", "fourth", "fifth", "sixth"))
    rows = [(1, "Before it. " + passage + " After it."), (2, None), (3, "Another start. " + passage + " Another end."), (4, "Nothing repeated here."), (5, "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["text"], r["n_removed"], r["first_ids"]) for r in got] == [(3, "Another start. Another end.", 6, [1])]


@pytest.mark.parametrize("lengths", [(45, 10), (10, 45), (45, 3, 3), (8, 8, 8, 2, 2), (5, 50, 5), (2, 2, 30, 2, 2)])
def test_repeated_passage_goes_with_both_ends(spark, lengths):
    sentences = [" ".join(f"s{k}w{n}" for n in range(length)) + "." for k, length in enumerate(lengths)]
    passage = " ".join(sentences)
    rows = [(1, "Before it. " + passage + " After it."), (2, "Another start. " + passage + " Another end.")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["text"], r["n_removed"]) for r in got] == [(2, "Another start. Another end.", len(lengths))]


def test_license_statements(spark):
    rows = [
        (1, "Intro text.\nThis work is LICENSED under the GNU General-Public License, version 3."),
        (2, "mit license MIT License"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (4, None),
        (5, "cc bypass, apache licenses"),
        (6, ""),
    ]
    got = {r["doc_id"]: tuple(r)[1:] for r in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (14, 1, 8, 8, "gpl", "gpl", 1.0)
    assert got[2] == (4, 2, 0, 2, "mit", "mit", 1.0)
    assert got[3][1:6] == (0, None, None, "", "mit") and got[3][6] == 1.0
    assert got[4] == got[6] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1:] == (0, None, None, "", "", 0.0)


def test_license_labels_do_not_depend_on_the_order_of_rows(spark):
    """Sorted and repartitioned tables may come in another order each time they are read."""
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    rows = [(k, f"{'word ' * (k % 50)}{notice if k % 3 else 'nothing here'} {k}", k * 7919 % 301) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(7)
    plain = {tuple(row) for row in license_statements(docs).collect()}
    assert sum("mit" in row[6] for row in plain) == 200
    for other in (docs.orderBy("n_chars"), docs.repartition(5, "n_chars"), docs.orderBy(F.desc("text"))):
        assert {tuple(row) for row in license_statements(other).collect()} == plain


def test_license_notices_across_lines(spark):
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split()
    rows = [
        (1, " * Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and associated files"),
        (2, "x " * 500 + "\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted" + " y" * 500),
        (3, "you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General\nPublic License"),
        (4, " ".join(word + " x" * 30 for word in permission)),
        (5, " x ".join(permission)),
    ]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The notice of the LGPL holds every word of the GPL's.
    assert got == {1: ("mit", 1.0), 2: ("bsd", 1.0), 3: ("gpl,lgpl", 1.0), 4: ("", 0.0), 5: ("mit", 1.0)}


def test_cosine_components_equal_brute_force(spark):
    rows = [(k, [math.cos(k * k / 9), math.sin(k * k / 9), 0.1 * (k % 3)]) for k in range(40)]
    rows += [(50, rows[3][1]), (51, rows[3][1]), (52, None), (53, []), (54, [0.0, 0.0, 0.0]), (55, [1.0, None, 0.0]), (56, [math.nan, 1.0, 0.0]), (57, [1.0, 0.0])]

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in a + b) or not any(a) or not any(b):
            return -1
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    linked = [(i, j) for i, a in rows for j, b in rows if i != j and cosine(a, b) >= 0.9]
    expected = components([i for i, _ in rows], linked)
    got = cosine_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (sum(a == i for a, _ in linked), expected[i], expected[i] == i) for i, _ in rows
    }


def test_connected_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    with Scratch(spark, "test") as scratch:
        found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
        got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {200: 200}


def test_empty_tables_give_empty_results(spark, no_docs):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [jaccard_components(no_docs), remove_repeated_lines(no_docs), remove_repeated_passages(no_docs), license_statements(no_docs), cosine_components(vectors)]
    assert [df.count() for df in results] == [0] * 5


def test_odd_rows_pass_through_the_scans(docs):
    n = len(made_up_texts())
    assert license_statements(docs).count() == n
    assert remove_repeated_passages(docs).where(F.col("doc_id").isNull()).count() == 0
