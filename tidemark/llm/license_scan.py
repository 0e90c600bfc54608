"""Licence statements in documents, in built-in expressions only.

Two ways of finding them come together. Fixed phrases are located word by word.
And an exact set-similarity join compares blocks of text with the words of known
licence notices. A block is any run of words twice as long as the notice, across
line ends, so wrapped notices and some words in between do not matter. Words are
ordered by their frequency in the corpus. A block must hold one of a notice's
rarest words to be similar, so only blocks around those are looked at, and only
in texts that hold enough of the notice's words at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, join_ids, read_corpus

# Runs of characters that separate words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences by which common licences are stated, in lower case without punctuation.
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights to this work"),
]
CONTAINMENT = 0.9
BLOCK = 2  # a block's words for each word of the notice


def _phrase_starts(phrase: str) -> F.Column:
    """Word numbers at which ``phrase`` starts in the array ``words``."""
    parts = phrase.split()
    last = F.size("words") - len(parts)
    found = F.filter(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda k: F.forall(F.array(*[F.coalesce(F.get("words", k + j) == part, F.lit(False)) for j, part in enumerate(parts)]), lambda x: x),
    )
    return F.when(last >= 0, found).otherwise(F.array().cast("array<int>"))


def _phrases(texts: DataFrame, phrases: dict[str, str], scratch: Scratch) -> DataFrame:
    """(row, n_words, n_base, first_word, last_word, base) of every text; words are split only where a phrase may be."""
    anywhere = "|".join(SEPARATORS.join(p.split()) for p in phrases)
    words = F.when(F.col("text").rlike(anywhere), F.array_remove(F.split("text", SEPARATORS), ""))
    facts = texts.select("row", "id", F.regexp_count("text", F.lit(WORDS)).cast("long").alias("n_words"), words.alias("words"))
    # Written, so that the words are split once and not again for every place looked at.
    words = scratch.write(facts)
    starts = words.select("row", "id", "n_words", *[F.coalesce(_phrase_starts(p), F.array().cast("array<int>")).alias(f"starts{k}") for k, p in enumerate(phrases)])
    every = F.concat(*[f"starts{k}" for k in range(len(phrases))])
    labels = F.array_compact(F.array(*[F.when(F.size(f"starts{k}") > 0, F.lit(label)) for k, label in enumerate(phrases.values())]))
    return starts.select(
        "row", "id", "n_words", F.size(every).cast("long").alias("n_base"), F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"), labels.alias("base"),
    )


def _notices(texts: DataFrame, notices: list[tuple[str, str]], containment: float, scratch: Scratch) -> DataFrame:
    """(row, found, score) of the texts with a block that holds at least ``containment`` of a notice's words."""
    spark = texts.sparkSession
    vocabulary = F.array(*map(F.lit, sorted({w for _, notice in notices for w in notice.split()})))
    shortest = min(math.ceil(containment * len(set(notice.split()))) for _, notice in notices)
    held = texts.select("row", F.array_intersect(F.split("text", SEPARATORS), vocabulary).alias("words"))
    held = scratch.write(held.where(F.size("words") >= shortest))
    counts = {r["word"]: r["count"] for r in held.select(F.explode("words").alias("word")).groupBy("word").count().collect()}

    candidates = []
    for label, notice in notices:
        words = sorted(set(notice.split()), key=lambda w: (counts.get(w, 0), w))
        needed = math.ceil(containment * len(words))
        candidates.append((label, words, words[: len(words) - needed + 1], needed, BLOCK * len(notice.split())))
    schema = "label string, notice array<string>, rarest array<string>, needed int, span int"
    # The notices are an argument, a few hundred rows at most.
    known = F.broadcast(spark.createDataFrame([(word, *c) for c in candidates for word in c[2]], f"word string, {schema}"))
    pairs = held.select("row", "words", F.explode("words").alias("word")).join(known, "word")
    pairs = pairs.where(F.size(F.array_intersect("words", "notice")) >= F.col("needed"))
    pairs = scratch.write(pairs.groupBy("row").agg(F.collect_set(F.struct("label", "notice", "rarest", "needed", "span")).alias("notices")))

    # Split once for each text, before the notices fan out.
    blocks = join_ids(texts.select("row", "text"), pairs, "row", "inner").select("row", "notices", F.array_remove(F.split("text", SEPARATORS), "").alias("words"))
    blocks = scratch.write(blocks).select("row", "words", F.explode("notices").alias("n")).select("row", "words", "n.*")
    places = F.filter(F.transform("words", lambda w, k: F.when(F.array_contains("rarest", w), k)), lambda k: k.isNotNull())
    blocks = blocks.select("*", F.explode(places).alias("place"))
    # Every block with the rare word lies in these words.
    first = F.greatest(F.col("place") - F.col("span") + 1, F.lit(0))
    around = F.slice("words", first + 1, F.col("place") - first + F.col("span"))
    blocks = blocks.select("row", "label", "notice", "needed", "span", (F.col("place") - first).alias("last"), around.alias("around"))
    blocks = blocks.where(F.size(F.array_intersect("around", "notice")) >= F.col("needed"))
    common = F.array_max(F.transform(F.sequence(F.lit(1), F.col("last") + 1), lambda k: F.size(F.array_intersect(F.slice("around", k, F.col("span")), F.col("notice")))))
    found = blocks.select("row", "label", "needed", common.alias("common"), (common / F.size("notice")).alias("score"))
    return found.where("common >= needed").groupBy("row").agg(F.collect_set("label").alias("found"), F.max("score").alias("score"))


def license_statements(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document: (``id_col``, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of all ``phrases``; ``first_word`` and
    ``last_word`` are the first and last place (words from 0), null without
    any. ``labels`` adds those of the ``notices`` found. ``score`` is 1 with a
    phrase, else the largest share of a notice's words in one block, and 0
    without a finding. Null texts count as empty. Rows keep repeated and null ids.
    """
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), UPPER, LOWER)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    with Scratch(docs.sparkSession, "licences") as scratch:
        texts = scratch.write(texts)  # a row keeps its number, whatever order the input comes in next time
        base = scratch.write(_phrases(texts, phrases, scratch), keep=True)
        found = scratch.write(_notices(texts, notices, containment, scratch), keep=True)
    joined = base.join(found, "row", "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_statements(read_corpus(spark, data_dir, "documents"))
