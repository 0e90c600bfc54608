"""Byte-pair encoding and decoding against the tiktoken library."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.conftest import made_up_texts
from tidemark.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.rank_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_have_the_library_s_ids_and_decode_to_their_text(docs, library):
    encoded = byte_bpe.encode_texts(docs, byte_bpe.rank_path())
    rows = byte_bpe.decode_ids(encoded, byte_bpe.rank_path()).collect()
    texts = dict(enumerate(made_up_texts()))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_random_pieces_merge_as_in_the_library(ranks, library):
    """Pieces of random bytes have many equal ranks and merges that touch each other."""
    rng = random.Random(1)
    pieces = [bytes(rng.choices(b" abeinrst\xc3\xa9\xff01", k=rng.randint(1, 70))) for _ in range(3000)] + [b"a" * 3000, b"ab" * 999]
    for piece, ids in zip(pieces, byte_bpe.merge_pieces(pieces, byte_bpe.PairRanks(ranks))):
        assert np.frombuffer(ids, np.int32).tolist() == library._core_bpe.encode_single_piece(piece)


def test_every_kind_of_character_is_split_as_in_the_library(ranks, library):
    known = byte_bpe.PieceIds(ranks)
    split = byte_bpe.regex.compile(byte_bpe.SPLIT_PATTERN)
    texts = [f"a{chr(c)}b {chr(c)} {chr(c)}1 \n{chr(c)}" for c in [*range(0x3000), *range(0x3000, 0x110000, 97)] if not 0xD800 <= c < 0xE000]
    for text, ids in zip(texts, known.of_texts([split.findall(text) for text in texts])):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text), repr(text)


def test_forgotten_pieces_are_worked_out_again(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 3)
    known = byte_bpe.PieceIds(ranks)
    for text in ["one two three four", "four five six seven", "one nine ten", "two four five eleven"] * 2:
        (ids,) = known.of_texts([byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text)])
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_text_ids_repeated_rows_and_empty_tables(spark, no_docs):
    rows = [("x", "same text"), ("x", "same text"), (None, "other"), ("y", None)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, "key string, text string"), byte_bpe.rank_path(), "key")
    found = byte_bpe.decode_ids(encoded, byte_bpe.rank_path(), "key").select("key", F.col("decoded").cast("string"))
    assert sorted(map(tuple, found.collect()), key=str) == [("x", "same text"), ("x", "same text"), ("y", ""), (None, "other")]
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(no_docs, byte_bpe.rank_path()), byte_bpe.rank_path()).count() == 0
