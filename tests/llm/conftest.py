"""Small document tables made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, key string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words)).capitalize() + "."


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    paragraphs = [" ".join(sentence(rng, rng.randint(6, 14)) for _ in range(4)) for _ in range(60)]
    texts: list[str | None] = ["\n".join(rng.sample(paragraphs[:30], 3)) for _ in range(12)]
    for k in range(30, 60):
        words = (paragraphs[k] + "\n" + " ".join(sentence(rng, 12) for _ in range(6))).split(" ")
        texts.append(" ".join(words))
        if k % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        if k % 5 == 0:
            texts.append(texts[-1])
    texts += [None, "", " \n\t ", "one", "one two three", "ONE two Three", "é ü 漢字   x", "!!! ... ???", "\n\n", "word " * 3000]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with null, empty and very long texts, and extra columns named like those used inside the operators."""
    rows = [(k, text, None if k % 4 else "en", "s", None, "x", "y", None) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
