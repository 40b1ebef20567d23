"""Words of many texts as flat numpy arrays.

A word is a run of characters other than the space and the control characters
0x09-0x0D. The texts of an Arrow column are handled in parts of half a
megabyte, so the arrays stay small whatever the batch holds; within a part
every step is one vectorised pass over its bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 19
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, _U(base), _U)
    powers[0] = 1
    return np.cumprod(powers)


def _powers_to(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, from a table whose size is rounded up so it is reused."""
    return _powers(int(base), 1 << max(12, int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordArrays:
    """The words of some texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``first[i]`` is the
    index of text i's first word (``first[-1]`` is the number of words), and
    ``hashes`` a 64-bit hash of each word. ``separator`` says of each byte
    whether it lies between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, separator: np.ndarray = _SEPARATOR):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~separator[data]
        inner = offsets[1:-1]
        before, after = word[:-2].copy(), word[2:].copy()
        before[inner[inner < len(data)]] = False
        after[inner[inner > 0] - 1] = False
        self.starts = np.flatnonzero(word[1:-1] & ~before)
        self.ends = np.flatnonzero(word[1:-1] & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        powers = _powers_to(_BASE, len(data) + 1)
        total = np.zeros(len(data) + 1, _U)
        np.cumsum((self.data.astype(_U) + _U(1)) * powers[:-1], out=total[1:])
        shift = _powers_to(_BASE_INVERSE, len(data) + 1)
        self.hashes = mix((total[self.ends] - total[self.starts]) * shift[self.starts])

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def single_spaced(self, kept: np.ndarray | None = None) -> pa.Array:
        """Each text's words, or those at the indexes ``kept``, joined by one space."""
        starts, ends, first = self.starts, self.ends, self.first
        if kept is not None:
            starts, ends, first = starts[kept], ends[kept], np.searchsorted(kept, first)
        sizes = ends - starts
        after = np.append(0, np.cumsum(sizes + 1))
        out = np.full(int(after[-1]), 0x20, np.uint8)
        inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(after[:-1], sizes) + inner] = self.data[np.repeat(starts, sizes) + inner]
        text, bounds = out.tobytes(), after[first].tolist()
        joined = [text[a:max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(joined, pa.binary()).cast(pa.string())

    def gram_starts(self, n: int) -> np.ndarray:
        """Indexes of the words that begin n consecutive words of one text."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))
        return np.flatnonzero(room >= n)

    def gram_hashes(self, n: int) -> np.ndarray:
        """A hash of the n words from each word on; meaningful at ``gram_starts(n)`` only."""
        powers = _powers_to(_BASE, len(self.hashes) + 1)
        total = np.zeros(len(self.hashes) + 1, _U)
        np.cumsum(self.hashes * powers[:-1], out=total[1:])
        last = np.minimum(np.arange(len(self.hashes)) + n, len(self.hashes))
        return mix((total[last] - total[:-1]) * _powers_to(_BASE_INVERSE, len(self.hashes) + 1)[:-1])


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text, without telling where they are."""
    word = ~_SEPARATOR[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = word[inner]
    return np.diff(np.append(0, np.cumsum(begins))[offsets])


def text_parts(texts: pa.Array | pa.ChunkedArray, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into parts: (first row, last row + 1, bytes, offsets of the texts in them).

    A text is never cut: one longer than ``part_bytes`` makes a part of its own. Null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + part_bytes, side="right")) - 1)
        high = min(high, len(texts))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high
