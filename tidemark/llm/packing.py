"""Packing of tokenised documents into fixed-length training sequences by minimum bin slack.

Documents are cut into full sequences and one shorter rest each. Rests are
packed in groups. For every sequence the longest rest is taken first; subset
sums over the lengths still there, kept as bits of one integer, show which
totals fit, and walking them back gives the rests that come closest to the
length. What slack is left is filled with a cut from the longest rest. So only
the last sequence of a group has padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, map_arrow, read_corpus, worker_cache

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Rests packed together: enough to find partners, and about 30 MB in a task.
GROUP_RESTS = 20_000
# White-space-separated pieces in each of the two generations whose ids a Python worker remembers.
KNOWN_PIECES = 250_000


def _token_bytes(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Token ids of each text as little-endian 16-bit integers.

    The tokenizer never joins text across white space, so the ids of pieces
    between white space can be kept and put together.
    """
    tokenizers = worker_cache(__name__)
    if tokenizer_file not in tokenizers:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizers[tokenizer_file] = [Tokenizer.from_file(tokenizer_file), {}, {}]
    tokenizer, known, before = tokenizers[tokenizer_file]
    if len(known) > KNOWN_PIECES:
        # Pieces still in use come back from the generation before; the others are forgotten.
        known, before = {}, known
        tokenizers[tokenizer_file][1:] = known, before
    pieces = [text.encode("utf-8", "replace").split() for text in texts]
    new = []
    for piece in {p for line in pieces for p in line if p not in known}:
        if piece in before:
            known[piece] = before[piece]
        else:
            new.append(piece)
    for piece, found in zip(new, tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
        known[piece] = np.array(found.ids, "<u2").tobytes()
    return [b"".join(map(known.__getitem__, line)) for line in pieces]


def ids_crc32(ids: bytes) -> int:
    """CRC-32 of 16-bit ids written as little-endian 32-bit integers."""
    return zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes())


def _cut(tokenizer_file: str, length: int):
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for low in range(0, len(batch), 200):
            part = batch.slice(low, 200)
            out: dict[str, list] = {k: [] for k in ("id", "start", "length", "ids_crc32", "doc_tokens", "rest")}
            for doc, ids in zip(part.column(0).to_pylist(), _token_bytes([t or "" for t in part.column(1).to_pylist()], tokenizer_file)):
                ids += END_OF_DOCUMENT.to_bytes(2, "little")
                total = len(ids) // 2
                for start in range(0, total, length):
                    piece = ids[2 * start : 2 * (start + length)]
                    full = len(piece) == 2 * length
                    row = doc, start, len(piece) // 2, ids_crc32(piece) if full else None, total, None if full else piece
                    for column, value in zip(out.values(), row):
                        column.append(value)
            yield out

    return work


def closest_fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """{length: how many} of the multiset ``counts`` (by length) whose total comes closest to ``capacity`` from below."""
    if capacity <= 0:
        return {}
    reach, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in (np.flatnonzero(counts[1 : capacity + 1]) + 1)[::-1].tolist():
        left, many = min(int(counts[length]), capacity // length), 1
        while left:
            many = min(many, left)
            steps.append((reach, length, many))
            reach |= (reach << (length * many)) & mask
            left -= many
            many *= 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, many in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + many
            total -= length * many
    return chosen


def fill_sequences(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack rests into sequences: (sequence, offset, rest, first token within the rest, tokens) for every piece."""
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for k, length in enumerate(lengths):
        counts[length] += 1
        waiting[length].append((k, 0))
    longest, sequence = capacity, 0
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return
        offset = 0

        def place(length: int, tokens: int) -> tuple[int, int, int, int, int]:
            nonlocal offset
            rest, start = waiting[length].pop()
            counts[length] -= 1
            if tokens < length:
                counts[length - tokens] += 1
                waiting[length - tokens].append((rest, start + tokens))
            offset += tokens
            return sequence, offset - tokens, rest, start, tokens

        yield place(longest, longest)
        for length, many in closest_fill(counts, capacity - offset).items():
            for _ in range(many):
                yield place(length, length)
        slack = capacity - offset
        larger = np.flatnonzero(counts[slack + 1 :])
        if slack and len(larger):
            yield place(slack + 1 + int(larger[-1]), slack)
        sequence += 1


def _pack(length: int):
    def pack(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("id", "ascending"), ("start", "ascending"), ("doc_tokens", "ascending")]).to_pydict()
        out: dict[str, list] = {k: [] for k in ("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
        for sequence, offset, k, first, tokens in fill_sequences(rows["length"], length):
            ids = rows["rest"][k][2 * first : 2 * (first + tokens)]
            number = 2 * ((rows["part"][k] << 32) + sequence) + 1
            row = rows["id"][k], rows["start"][k] + first, tokens, ids_crc32(ids), rows["doc_tokens"][k], number, offset
            for column, value in zip(out.values(), row):
                column.append(value)
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: (``id_col``, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and an end mark. A piece covers ``length`` ids
    of it from ``start`` on and lies at ``offset`` in its sequence. Every id is
    in exactly one piece. A null or empty text is the end mark alone. Repeated
    rows are packed as often as they occur. ``tokenizer_file`` must be readable
    on every executor and have fewer than 65,536 ids.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "id long, start long, length long, ids_crc32 long, doc_tokens long, rest binary"
    with Scratch(docs.sparkSession, "packing") as scratch:
        pieces = scratch.write(map_arrow(texts, _cut(tokenizer_file, length), columns))
        whole = pieces.where("rest is null").drop("rest")
        whole = whole.withColumn("sequence_id", F.monotonically_increasing_id() * 2).withColumn("offset", F.lit(0).cast("long"))
        rests = pieces.where("rest is not null").drop("ids_crc32")
        parts = rests.count() // GROUP_RESTS + 1
        # Copies of a text have the same length, so they are dealt out by more than their text or id.
        rests = rests.withColumn("part", F.pmod(F.xxhash64("id", "doc_tokens", F.monotonically_increasing_id()), F.lit(parts)))
        rests = scratch.write(rests) if parts > 1 else rests
        schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        packed = rests.groupBy("part").applyInArrow(_pack(length), schema)
        result = scratch.write(whole.unionByName(packed), keep=True)
    return result.withColumnRenamed("id", id_col)


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_path())
