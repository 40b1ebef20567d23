"""Stretches of text that repeat with a period, such as a sentence written over and over.

A *run* is a stretch of consecutive words in which each word equals the one
``period`` words on, for the least such period, and which no neighbouring word
extends. Runs of at least four periods are found block by block:

* At each scale b = 1, 2, 4, ... the texts are cut into blocks of b words. A run
  with a period from b up to 2 b holds several whole blocks, and each of them
  occurs again one period later.
* The sum of squared differences between a block and the words at each such
  distance is a convolution. It is computed for all distances at once by a
  number-theoretic transform, in integers modulo a prime, so a sum of zero (the
  block occurs there) is never missed by rounding.
* Neighbouring blocks that recur at one distance seed a run, which is compared
  word by word and extended to both sides.

The work per text of n words is proportional to n log(n)^2, also where all words
are alike: blocks within a run of a shorter period are passed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwait.llm.wordarrays import WordArrays, mix, text_parts

_U = np.uint64
#: A prime with roots of unity of order 2**27, and a generator of its multiplicative group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
_P = _U(PRIME)
_CELLS = 1 << 16
_RUNS = "array<struct<start:long,length:long,period:long>>"


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 .. half-1 of a root of unity of order 2 * half, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, _U)
    while len(powers) < half:
        powers = np.concatenate([powers, _reduced(powers * _U(pow(root, len(powers), PRIME)))])
    return powers[:, None]


@lru_cache(maxsize=32)
def _negated(size: int) -> np.ndarray:
    """Where the transform has frequency -f, in the place of f; frequencies come in bit-reversed order."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; numpy divides by a constant much faster than it takes remainders."""
    return x - x // _P * _P


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    return np.minimum(total, total - _P)  # below the prime the difference wraps around to a large number


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; the number of rows is a power of two, frequencies come bit-reversed."""
    size, n = columns.shape
    half = size // 2
    while half:
        pairs = columns.reshape(-1, 2, half, n)
        low, high = pairs[:, 0], pairs[:, 1]
        out = np.empty_like(pairs)
        out[:, 0] = _sum(low, high)
        out[:, 1] = _reduced((low + (_P - high)) * _roots(half, False))
        columns, half = out.reshape(size, n), half // 2
    return columns


def inverse_transform(columns: np.ndarray) -> np.ndarray:
    """The columns that ``transform`` turned into these, times their number of rows."""
    size, n = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, n)
        high = _reduced(pairs[:, 1] * _roots(half, True))
        out = np.empty_like(pairs)
        out[:, 0] = _sum(pairs[:, 0], high)
        out[:, 1] = _sum(pairs[:, 0], _P - high)
        columns, half = out.reshape(size, n), half * 2
    return columns


def recurring_blocks(values: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block, distance) wherever a block of ``size`` values occurs again ``size`` to ``2 * size - 1`` places later.

    ``size`` is a power of two and the values are below 2**15. Among many
    thousand millions of pairs, one may be a mistake; none is missed.
    """
    count = len(values) // size
    padded = np.zeros((count + 3) * size, np.int64)
    padded[:len(values)] = values
    squares = np.append(0, np.cumsum(padded * padded))
    energy = np.zeros(len(padded), np.int64)
    energy[:len(padded) - size + 1] = squares[size:] - squares[:-size]
    energy, blocks = energy.reshape(-1, size), padded.astype(_U).reshape(-1, size)
    scale = _U(2 * pow(2 * size, -1, PRIME) % PRIME)
    at_once = max(1, _CELLS // (2 * size))
    for first in range(0, count, at_once):
        last = min(first + at_once, count)
        spectrum = np.zeros((2 * size, last - first + 2), _U)
        spectrum[:size] = blocks[first:last + 2].T
        spectrum = transform(spectrum)
        # the two blocks after each one, side by side: a shift by half the length turns the sign of odd frequencies
        one, two = spectrum[:, 1:-1], spectrum[:, 2:]
        after = np.concatenate([_sum(one[:size], two[:size]), _sum(one[size:], _P - two[size:])])
        product = _reduced(inverse_transform(_reduced(spectrum[_negated(2 * size), :-2] * _reduced(after)))[:size] * scale)
        squared = _reduced((energy[first:last, :1] + energy[first + 1:last + 1]).astype(_U))
        block, shift = np.nonzero(squared == product.T)
        yield block + first, shift + size


def find_runs(words: np.ndarray, first: np.ndarray, least_length: int = 6) -> np.ndarray:
    """Rows (text, start, length, period) of the runs of some texts, by text, start and period.

    ``words`` are 64-bit hashes of all their words, ``first`` the index of each
    text's first word, and at last the number of words. A run has at least
    ``least_length`` words and four periods.
    """
    counts = np.diff(first)
    texts = np.arange(len(counts))
    # behind each text stands a value of its own, so no run goes from one text to the next
    begin = first[:-1] + texts
    sequence = np.empty(len(words) + len(texts), _U)
    is_end = np.zeros(len(sequence), bool)
    is_end[begin + counts] = True
    sequence[is_end], sequence[~is_end] = mix(texts.astype(_U) + _U(1 << 63)), words
    values = (sequence >> _U(49)).astype(np.int64)
    text_of = np.repeat(texts, counts + 1)
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(sequence), np.int64)  # how far a run goes that covers a place
    size = 1
    while True:
        long = counts >= max(least_length, 4 * size)
        if not long.any():
            break
        at = np.flatnonzero(long[text_of])
        seeds = []
        for block, distance in recurring_blocks(values[at], size):
            end = np.minimum(block * size + size + distance, len(at)) - 1
            new = reach[at[block * size]] <= at[end]
            seeds.append(np.stack([distance[new], block[new]]))
        distance, block = np.concatenate(seeds, axis=1)
        order = np.lexsort((block, distance))
        distance, block = distance[order], block[order]
        cut = np.flatnonzero(np.append(True, (np.diff(distance) != 0) | (np.diff(block) != 1))) if len(block) else block
        length = np.diff(np.append(cut, len(block)))
        least = np.maximum(least_length, 4 * distance[cut])
        enough = length >= (least - distance[cut] + 1) // size - 1
        runs = []
        for i, n, period in zip(at[block[cut][enough] * size].tolist(), (length[enough] * size).tolist(), distance[cut][enough].tolist(), strict=True):
            run = _extend(sequence, i, i + n, period, size)
            if run and run[1] - run[0] >= max(least_length, 4 * period):
                runs.append((*run, period))
        for start, end, _ in runs:
            reach[start] = max(reach[start], end)
        np.maximum.accumulate(reach, out=reach)
        found += runs
        size *= 2
    if not found:
        return np.empty((0, 4), np.int64)
    start, end, period = np.array(found, np.int64).T
    text = text_of[start]
    rows = np.stack([text, start - begin[text], end - start, period], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _extend(sequence: np.ndarray, start: int, end: int, period: int, reach: int) -> tuple[int, int] | None:
    """The longest stretch with ``period`` around start .. end, which is looked for up to ``reach`` places on both sides.

    None if places within start .. end differ from those a period later.
    """
    low = max(0, start - reach)
    high = min(len(sequence) - period, end + reach)
    differ = np.flatnonzero(sequence[low:high] != sequence[low + period:high + period]) + low
    left, right = np.searchsorted(differ, (start, end))
    if left != right or high < end:
        return None
    return int(differ[left - 1]) + 1 if left else low, (int(differ[right]) if right < len(differ) else high) + period


def _collapse(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_parts(batch.column("text")):
            words = WordArrays(data, offsets)
            text, start, length, period = find_runs(words.hashes, words.first, least_length).T
            steps = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(steps, words.first[text] + start + period, 1)
            np.add.at(steps, words.first[text] + start + length, -1)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            bounds = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low), pa.array(words.counts().astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), runs), words.single_spaced(np.flatnonzero(np.cumsum(steps)[:-1] == 0)),
            ], ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, runs and collapsed_text.

    ``runs`` are (start, length, period) in words from 0, by start and then by
    period, of at least ``least_length`` words and four periods.
    ``collapsed_text`` has the words, joined by one space, that no run holds
    after its first period. A null or empty text, or one of white space, has no
    words and no runs. Ids may repeat or be null; other columns are ignored.
    Words are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: _collapse(batches, least_length),
                            f"doc_id long, n_words long, runs {_RUNS}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the most periods; of equals, the first and then
    the one with the shorter period. Its columns are null without a run.
    """
    found = collapse_runs(docs)

    def better(best, run):
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.aggregate("runs", F.lit(None).cast(_RUNS[6:-1]), better)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
