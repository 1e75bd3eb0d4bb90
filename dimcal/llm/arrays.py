"""Numpy views of text columns: flat bytes, word positions and sequence fingerprints.

Everything here works on one Arrow batch inside a task. Words are runs of bytes other than
space and 0x09-0x0D, which gives the same words as the regular expression
``[^\\x20\\x09-\\x0D]+`` on the decoded text, since UTF-8 never uses those bytes inside a
longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Odd multiplier of the sequence fingerprints and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and where each row starts (one more entry than rows).

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(column: pa.Array, limit: int = 1 << 21) -> Iterator[slice]:
    """Cut the rows of a string column into stretches of about ``limit`` bytes.

    The work arrays of a task are many times larger than its text. A longer single text is a
    stretch of its own.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        done = int(sizes[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield slice(at, end)
        at = end


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of limited text (column ``text``)."""
    for batch in batches:
        for part in portions(batch.column("text")):
            yield batch.slice(part.start, part.stop - part.start)


def word_spans(
    flat: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row's start."""
    inside = in_word[flat]
    cuts = offsets[(offsets > 0) & (offsets < len(flat))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    return _powers(base, 1 << max(16, int(size - 1).bit_length()))[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Sequences:
    """Fingerprints of any stretch of a symbol sequence, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(BASE, len(symbols) or 1)[: len(symbols)], out=self._sums[1:])
        self._back = powers(BASE_INVERSE, len(symbols) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def every(self, length: int) -> np.ndarray:
        """Fingerprint of each stretch of ``length`` symbols."""
        count = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:count]) * self._back[:count])


@lru_cache(maxsize=1)
def byte_symbols() -> np.ndarray:
    """A fixed 64-bit value for each byte."""
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_symbols(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word; blocks keep the work arrays small."""
    out = np.empty(len(starts), dtype=np.uint64)
    values, done = byte_symbols(), 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + (1 << 18), "right")))
        block = Sequences(values[flat[begin : ends[upto - 1]]])
        out[done:upto] = block(starts[done:upto] - begin, ends[done:upto] - begin)
        done = upto
    return out
