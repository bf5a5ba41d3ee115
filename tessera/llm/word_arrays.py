"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a longest run of characters other than the six ASCII white-space
characters.  Hashes are 64 bits wide and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[list(b" \t\n\x0b\f\r")] = False
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit integer.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    h *= _ODD
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Hashes of all words in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each ``size`` consecutive words, and where in ``hashes`` they start.

        Windows do not reach into the next text.
        """
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        h = np.zeros(n, np.uint64)
        for i in range(size):
            h *= _ODD
            h += self.hashes[i:i + n]
        last_start = np.repeat(self.first[1:] - size, self.counts)[:n]
        starts = np.flatnonzero(np.arange(n) <= last_start)
        return mix(h[starts]), starts


def words_of(texts: pa.Array) -> Words:
    """The words of a string column; NULL has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.zeros(end - begin + 8, np.uint8)
    data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[begin:end]
    offsets = offsets - begin
    inside = _IS_WORD_BYTE[data[:-8]]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[borders] = inside[borders]
    ends[:-1] &= ~inside[1:]
    ends[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(starts)
    left = np.flatnonzero(ends) + 1 - starts
    first = np.searchsorted(starts, offsets)
    # eight bytes at a time; words that have ended drop out
    eight = np.ndarray((len(inside),), "<u8", data, strides=(1,))
    hashes = left.astype(np.uint64) * _ODD
    open_, at = np.arange(len(starts)), starts
    while len(open_):
        hashes[open_] = mix(hashes[open_] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        open_, at, left = open_[more], at[more] + 8, left[more] - 8
    return Words(hashes, first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose texts hold about ``max_bytes``, at least one row each."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
