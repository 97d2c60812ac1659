"""Hashed words and word shingles of whole texts, a slice of an Arrow column at a time.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]`` with A-Z lower-cased. Each
gets a 64-bit key from one running polynomial sum over the slice, so no Python
object is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 15
SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20170601)
_BYTE_KEYS = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.zeros(256, dtype=bool)
WHITE[[32, *range(9, 14)]] = True
#: White space and every other ASCII byte that is neither letter nor digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Text(NamedTuple):
    """UTF-8 bytes of the rows of a slice, A-Z lower-cased; row i is data[starts[i]:starts[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Per word: its key, its row and its place in the slice's bytes; ``first`` has each row's first word."""

    keys: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = int(np.searchsorted(ends, before + size, side="right"))
            to = min(max(to, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def text_of(column: pa.Array) -> Text:
    """The lower-cased bytes of a string column."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Text(np.take(LOWER, raw[starts[0] : starts[-1]]), starts - starts[0])


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(1 << log_size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def running_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums such that ``span_keys`` gets the key of any stretch of the codes from its two ends."""
    powers, inverse = _powers(max(20, int(len(codes) + 1).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums, inverse


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the keys' entropy over all of their bits."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


def span_keys(sums: np.ndarray, inverse: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((np.take(sums, ends) - np.take(sums, begins)) * np.take(inverse, begins))


def word_bounds(text: Text, apart: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words never reach over a row's end."""
    inside = np.take(~apart, text.data)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[text.starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words_of(text: Text, apart: np.ndarray = WHITE) -> Words:
    begins, ends = word_bounds(text, apart)
    keys = span_keys(*running_sums(np.take(_BYTE_KEYS, text.data)), begins, ends)
    first = np.searchsorted(begins, text.starts)
    rows = np.repeat(np.arange(len(text.starts) - 1, dtype=np.int32), np.diff(first))
    return Words(keys, rows, begins, ends, first)


def prefix_keys(text: Text, words: Words, length: int) -> np.ndarray:
    """Keys of the words' first ``length`` bytes."""
    sums, inverse = running_sums(np.take(_BYTE_KEYS, text.data))
    return span_keys(sums, inverse, words.begins, np.minimum(words.ends, words.begins + length))


def shingles_of(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, row and first word of every run of ``n`` words; a shorter row with words is one run."""
    count = np.diff(words.first)
    runs = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    rows = np.repeat(np.arange(len(count), dtype=np.int32), runs)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[rows]
    sums, inverse = running_sums(words.keys | np.uint64(1))
    return span_keys(sums, inverse, at, np.minimum(at + n, words.first[rows + 1])), rows, at


def distinct_in_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct keys (their upper 48 bits), ascending, with row and count."""
    packed = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (keys >> np.uint64(16)))
    new = np.ones(len(packed), dtype=bool)
    new[1:] = packed[1:] != packed[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(packed)))
    packed = packed[at]
    return packed & np.uint64((1 << 48) - 1), (packed >> np.uint64(48)).astype(np.int32), counts
