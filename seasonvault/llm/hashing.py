"""Hashes of words and word shingles for whole batches of texts, computed on byte arrays.

A word's hash is a polynomial over its bytes, taken from running sums, so that any stretch of a text
costs the same. Arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text hashed at a time; a longer text is still hashed whole.
CHUNK = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values whose bits all depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, end to end, and where each text starts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(starts: np.ndarray, most: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together, at least one text each."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and, by text, the number of words before it.

    ``codes`` maps each byte to the byte it is compared as; 0 stands between words.
    """
    values = codes[data]
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = values != 0
    begins = inside[1:] & ~inside[:-1]
    # A text's first byte starts a word even right behind the last word of the text before it.
    cut = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(values))]
    both = cut[inside[cut] & inside[cut + 1]]
    begins[both] = True
    first = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    ends[both] = True
    last = np.flatnonzero(ends)
    size = 1 << max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _powers(BASE, size)[: len(values)], out=sums[1:])
    hashes = mixed((sums[last] - sums[first]) * _powers(INVERSE, size)[first])
    return hashes, np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words; all words as one if there are fewer, none if there are none."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mixed(total + np.uint64(length))
