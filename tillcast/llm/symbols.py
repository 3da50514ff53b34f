"""Texts as numpy arrays: bytes, words, digests of passages and anchors of windows.

Whole batches of documents are handled at once; a document is a range of the arrays.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
# Low bits of a window's sort key that hold a position; longer texts do not fit in a batch.
POSITION_BITS = 28
WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Bytes with A-Z in lower case; all other ASCII but digits and letters separates words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PUNCTUATION = bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and where each text starts in them (with the last end)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``limit`` bytes of text each time, at least one row.

    Gives the rows, the UTF-8 bytes of their ``text`` column and where each text starts
    in them (with the end of the last one).  A null text is empty.
    """
    for batch in batches:
        data, ends = text_bytes(batch.column("text"))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            yield (batch.slice(row, stop - row), data[ends[row]:ends[stop]],
                   ends[row:stop + 1] - ends[row])
            row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Passages:
    """64-bit digests of any range of a symbol array, equal for equal ranges."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(20, int(len(symbols)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self.sums[1:])

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_digests(self, length: int) -> np.ndarray:
        """Digest of every range of ``length`` symbols, by start."""
        found = self.sums[length:] - self.sums[:-length]
        return mix(found * self.down[:len(found)])


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
          ) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words, and where each document starts among them."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = np.append(inside[data], False)
    starts, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    starts[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Passages(BYTE_SYMBOLS[data]).digests(starts, ends), np.searchsorted(starts, offsets)


def anchor_runs(symbols: np.ndarray, bounds: np.ndarray, gram: int, window: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each document by their anchor.

    The anchor of a window is its ``gram`` symbols with the smallest digest, so equal
    windows have equal anchors wherever they occur.  Neighbouring windows mostly share
    one: each run of them is one entry of the result (first window, number of windows,
    digest of the anchor).  Windows never cross documents.
    """
    if len(symbols) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = Passages(symbols).all_digests(gram)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = least & low
    whole = np.ones(len(anchor), bool)
    for end in bounds[1:-1]:
        whole[max(0, end - window + 1):end] = False
    first = whole.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(first)
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    return first, np.add.reduceat(whole, first, dtype=np.int64), grams[anchor[first].astype(np.int64)]
