"""Words of texts as 64-bit hashes, found for a whole Arrow column at once.

Words are runs of bytes other than ASCII white space (0x20 and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0xD6E8FEB86659FD93)
STEP = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
#: Bytes of text worked on at once, which bounds a task's memory.
BLOCK_BYTES = 8 << 20
#: Bytes hashed at once, as hashing takes 40 times their memory.
HASH_BYTES = 512 << 10


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> HALF)) * MIX
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> HALF)


#: A random value for each byte, with and without regard to the case of A-Z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes of letters and digits; those of other scripts count as letters.
PLAIN = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of several texts in a row. Text k has the words ``first[k]`` to ``first[k + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Where each text begins in ``data``, and where the last one ends.
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(count: int, base: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    if count:
        found[0] = 1
    return np.multiply.accumulate(found)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A polynomial in the bytes of each word modulo 2**64, from differences of running sums."""
    found, base = np.empty(len(starts), np.uint64), int(STEP)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASH_BYTES)), len(starts)))
    longest = max((int(ends[b - 1] - starts[a]) for a, b in zip(cuts[:-1], cuts[1:])), default=0)
    powers, back = _powers(longest, base), _powers(longest, pow(base, -1, 1 << 64))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = data[starts[a]:ends[b - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[:len(part)], out=sums[1:])
        first = starts[a:b] - starts[a]
        found[a:b] = (sums[ends[a:b] - starts[a]] - sums[first]) * back[first]
    return found


def find_words(texts: pa.Array, caseless: bool = False, plain: bool = False) -> Words:
    """Words of a column of strings; NULL has none. ``plain`` words have no ASCII punctuation either."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = PLAIN[data] if plain else (data != 32) & ((data - np.uint8(9)) > 4)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]  # a word ends with its text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = mix(_hash_words(data, starts, ends, CASELESS_VALUES if caseless else BYTE_VALUES))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def hash_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words of one text, and the position of its first word in ``words``."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * _powers(len(words.hashes), int(STEP)), out=sums[1:])
    found = (sums[width:] - sums[:-width]) * _powers(count, pow(int(STEP), -1, 1 << 64))
    whole = np.repeat(words.first[1:], np.diff(words.first))[:count] - np.arange(count) >= width
    return mix(found[whole]), np.flatnonzero(whole)


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive parts of a column with about ``most_bytes`` of text each; a longer text is a part of its own."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        if end > start:
            yield slice(int(start), int(end))


def small_batches(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches cut by blocks().

    What Arrow has freed meanwhile goes back to the system after each batch. Workers outlive
    their tasks, and would keep it from whatever else runs beside them.
    """
    for batch in batches:
        for part in blocks(batch.column(text), most_bytes):
            yield batch.slice(part.start, part.stop - part.start)
        pa.default_memory_pool().release_unused()
