"""Words of many texts at once: boundaries and 64-bit hashes as NumPy arrays.

Working on the bytes of a whole Arrow batch instead of on single strings keeps
word-level passes over a corpus at a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd constant with well spread bits
BATCH_BYTES = 2 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
#: Capital letters count as small ones, ASCII punctuation as nothing.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
FOLDED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows whose texts hold about ``most`` bytes, one row at least."""
    sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(column)], np.int64)
    start, run = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if run + size > most and i > start:
            yield batch.slice(start, i - start)
            start, run = i, 0
        run += size
    if start < len(sizes):
        yield batch.slice(start)
    # Workers live on between stages; what Arrow holds in reserve would add to the next one's memory.
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """All words of some texts in a row: byte positions, hashes, and each text's first word."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row and the offsets of its texts; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(column: pa.Array, letters: np.ndarray = EXACT) -> Words:
    """Words between ASCII white space, with a polynomial hash of their bytes' ``letters`` values.

    Bytes with the value 0 count as absent, wherever in a word they stand.
    """
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    sizes = np.diff(starts, append=len(data))
    if letters.all():
        place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    else:
        counted = letters[data[starts[0]:]] != 0
        place = np.cumsum(counted) - counted
        place -= np.repeat(place[starts - starts[0]], sizes)
    powers = np.cumprod(np.full(int((ends - starts).max()), STEP | np.uint64(1)))
    np.minimum(place, len(powers) - 1, out=place)
    values = letters[data[starts[0]:]] * powers[place]
    values[~inside[1 + starts[0]:-1]] = 0
    hashes = mixed(np.add.reduceat(values, starts - starts[0]))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * STEP + hashes[i:i + n]
    return mixed(total)


def rows_from(words: Words, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Word hashes from each start on, up to its size or the end of its text, filled up with 0."""
    ends = words.first[np.searchsorted(words.first, starts, "right")]
    reach = starts[:, None] + np.arange(width)
    within = reach < np.minimum(ends, starts + sizes)[:, None]
    return np.where(within, words.hashes[np.minimum(reach, len(words.hashes) - 1)], np.uint64(0))
