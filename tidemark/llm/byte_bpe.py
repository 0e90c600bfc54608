"""Byte-level byte-pair encoding of texts, and decoding, from a table of token ranks.

A text is split into pieces by a pattern, and each piece is encoded alone. Its
neighbouring tokens that together form the token of lowest rank are merged
first, the leftmost of equals, until no two neighbours form a token. A segment
tree over the piece's byte positions holds the rank of the pair that starts at
each; its root is the next merge. A merge changes the pairs of the two live
neighbours and drops one, so it costs a logarithmic number of steps. The trees
of many pieces stand in one table and take their steps together.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, read_corpus, worker_cache

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces in each of the two generations whose ids a Python worker remembers, and the longest piece kept.
KNOWN_PIECES = 250_000
KNOWN_LENGTH = 64
# Documents whose new pieces are merged together, and positions of the table that holds their trees.
SLICE_ROWS = 200
TABLE_POSITIONS = 1 << 18


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids: lines of base64 text, a space and the rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """The ranks of single bytes, whole tokens and pairs of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = ranks
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)])
        self.none = max(ranks.values()) + 1
        pairs = {
            ranks[token[:cut]] * self.none + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[k] for k in sorted(pairs)), self.none])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two tokens form; ``none`` where they form none."""
        wanted = left * self.none + right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.merged[found], self.none)


def merge_pieces(pieces: list[bytes], ranks: PairRanks) -> list[bytes]:
    """Token ids of every piece, as 32-bit integers. A piece that is a token itself is not taken apart."""
    ids = [b""] * len(pieces)
    by_height: dict[int, list[int]] = {}
    for k, piece in enumerate(pieces):
        if piece in ranks.tokens:
            ids[k] = ranks.tokens[piece].to_bytes(4, sys.byteorder)
        elif piece:
            by_height.setdefault((len(piece) - 1).bit_length(), []).append(k)
    for height, members in by_height.items():
        step = max(1, TABLE_POSITIONS >> height)
        for low in range(0, len(members), step):
            part = members[low : low + step]
            for k, found in zip(part, _merge_together([pieces[k] for k in part], height, ranks)):
                ids[k] = found
    return ids


def _merge_together(pieces: list[bytes], height: int, ranks: PairRanks) -> list[bytes]:
    """Token ids of pieces of two to ``2**height`` bytes, each with its own segment tree of that height."""
    leaves = 1 << height
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"".join(piece.ljust(leaves, b"\0") for piece in pieces), np.uint8).reshape(-1, leaves)
    tokens = ranks.bytes[text]  # the token that starts at each position
    live = np.arange(leaves) < lengths[:, None]
    after = np.tile(np.arange(1, leaves + 1), (len(pieces), 1))  # start of the token after it
    before = np.tile(np.arange(-1, leaves), (len(pieces), 1))
    # Each value is a rank and a position in one number, so the least value is the leftmost pair of least rank.
    tree = np.full((len(pieces), 2 * leaves), ranks.none * leaves)
    pairs = ranks.of_pairs(tokens[:, :-1], tokens[:, 1:])
    tree[:, leaves:-1] = np.where(live[:, 1:], pairs, ranks.none) * leaves + np.arange(leaves - 1)
    for level in range(height - 1, -1, -1):
        children = tree[:, 2 << level : 4 << level]
        tree[:, 1 << level : 2 << level] = np.minimum(children[:, ::2], children[:, 1::2])
    rows = np.arange(len(pieces))
    while True:
        least = tree[rows, 1]
        more = least < ranks.none * leaves
        rows, least = rows[more], least[more]
        if not len(rows):
            break
        rank, start = least >> height, least & (leaves - 1)
        middle = after[rows, start]
        end = after[rows, middle]
        tokens[rows, start] = rank
        live[rows, middle] = False
        after[rows, start] = end
        before[rows, end] = start
        # The pair at the middle is gone; those before and after the new token have other ranks now.
        previous = np.maximum(before[rows, start], 0)
        following = np.minimum(end, leaves - 1)
        changed = np.stack([middle, start, previous])
        pair_ranks = np.full(changed.shape, ranks.none)
        has_next, has_previous = end < lengths[rows], start > 0
        pair_ranks[1] = np.where(has_next, ranks.of_pairs(rank, tokens[rows, following]), ranks.none)
        pair_ranks[2] = np.where(has_previous, ranks.of_pairs(tokens[rows, previous], rank), pair_ranks[1])
        nodes = changed + leaves
        tree[rows, nodes] = pair_ranks * leaves + changed
        for _ in range(height):
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    found = tokens[live].astype(np.int32).tobytes()
    ends = np.cumsum(4 * live.sum(axis=1)).tolist()
    return [found[low:high] for low, high in zip([0, *ends], ends)]


class PieceIds:
    """Token ids of text pieces, worked out when first asked for.

    Remembers between one and two generations of ``KNOWN_PIECES`` short pieces.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = PairRanks(ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of_texts(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts given as lists of pieces, as 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            kept = {piece: ids for piece, ids in self.known.items() if len(piece) <= KNOWN_LENGTH}
            self.known, self.older = {}, kept
        new = []
        for piece in set().union(*texts).difference(self.known):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                new.append(piece)
        self.known.update(zip(new, merge_pieces([piece.encode() for piece in new], self.ranks)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]


def _load(rank_file: str) -> tuple[PieceIds, pa.Array]:
    """The file's piece ids and its tokens in order of their ids, loaded once for the tasks of a Python worker."""
    workers = worker_cache(__name__)
    if rank_file not in workers:
        ranks = read_ranks(rank_file)
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        workers[rank_file] = PieceIds(ranks), pa.array(tokens, pa.large_binary())
    return workers[rank_file]


def _encode(rank_file: str):
    split = regex.compile(SPLIT_PATTERN)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for low in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            ids = _load(rank_file)[0].of_texts([split.findall(text or "") for text in part.column(1).to_pylist()])
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield {"id": part.column(0), "ids": pa.ListArray.from_arrays(offsets, values)}

    return work


def _decode(rank_file: str):
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = _load(rank_file)[1]
        for low in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            lists = part.column(1)
            found = tokens.take(lists.flatten())  # the bytes of all tokens, end to end
            starts = np.frombuffer(found.buffers()[1], np.int64)
            bounds = starts[np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])]
            texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds), found.buffers()[2]])
            yield {"id": part.column(0), "ids": lists, "decoded": texts}

    return work


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ids) with the token ids of every text.

    A null or empty text has no ids. Rows may repeat, ids may be null or of any
    type, and other columns are left out. ``rank_file`` must be readable on
    every executor and hold each single byte as a token.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(texts, _encode(rank_file), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, ids, decoded) with the bytes that the token ids stand for; no or null ids give no bytes.

    The bytes of a whole text are valid UTF-8; those of a part of its ids need not be.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    lists = encoded.select(F.col(id_col).alias("id"), "ids")
    schema = f"id {kind}, ids array<int>, decoded binary"
    return map_arrow(lists, _decode(rank_file), schema).withColumnRenamed("id", id_col)


def rank_path() -> str:
    """The file of token ranks for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of its tokens, and digests of their ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(read_corpus(spark, data_dir, "documents"), rank_path()), rank_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
