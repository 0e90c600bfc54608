"""Vectorised word hashing over Arrow text columns.

Python-side operators read text in Arrow batches. This module finds the words
of many texts at once and hashes them with numpy, without making a Python
object per word. All hashes are 64-bit, equal on every machine, and treat A-Z
as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; bounds the working arrays (about 40 bytes per text byte).
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORD_BYTES = ~WHITE_SPACE


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, kept and grown between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    data: np.ndarray  # UTF-8 bytes of all texts, end to end
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray
    rows: np.ndarray  # text that each word belongs to


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of slices of about ``limit`` bytes; a longer text comes alone. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Words (runs of ``word_bytes``) of the texts in ``data``; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, hashes, rows)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every text's distinct ``width``-word shingles, sorted by row and hash.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    hashes, rows = words.hashes, words.rows
    counts = np.bincount(rows, minlength=len(words.offsets) - 1)
    step = powers(int(_WORD_STEP), width)
    parts, owners = [], []
    if len(hashes) >= width:
        last = len(hashes) - width + 1
        whole = rows[:last] == rows[width - 1 :]
        total = np.zeros(last, np.uint64)
        for k in range(width):
            total += hashes[k : last + k] * step[k]
        parts.append(mix(total[whole]))
        owners.append(rows[:last][whole])
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(rows, short)
        total = counts[short].astype(np.uint64)
        for k in range(width - 1):
            more = counts[short] > k
            total[more] += hashes[first[more] + k] * step[k]
        parts.append(mix(total))
        owners.append(short)
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]
