"""Token ids of texts put together from remembered ids of their chunks.

Where a tokenizer never joins characters across certain places, such as before
a space, the chunks between them can be encoded one by one. Most chunks of a
corpus recur, so a table of the ids of recent chunks replaces most of the work.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np


class _Numbers(dict):
    """Numbers of chunks in the order in which they were first asked for."""

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        return number


class ChunkTokens:
    """Ids of chunks by ``encode`` (many chunks at a time); the table is emptied once it holds ``limit`` chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 400_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._index = _Numbers()
        self._ids = np.empty(1 << 16, np.int32)
        self._begin = np.zeros(1, np.int64)

    def gather(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in a row, and the number of ids of each chunk."""
        if len(self._index) > self._limit:
            self._clear()
        known = len(self._index)
        at = np.fromiter(map(self._index.__getitem__, chunks), np.int64, len(chunks))
        if len(self._index) > known:
            self._add(list(islice(self._index, known, None)))
        sizes = self._begin[at + 1] - self._begin[at]
        before = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        return self._ids[np.repeat(self._begin[at] - before, sizes) + np.arange(total)], sizes

    def _add(self, chunks: list[str]) -> None:
        ids = self._encode(chunks)
        end = int(self._begin[-1])
        ends = end + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        if ends[-1] > len(self._ids):
            self._ids = np.resize(self._ids, max(int(ends[-1]), 2 * len(self._ids)))
        self._ids[end:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]) - end)
        self._begin = np.append(self._begin, ends)
