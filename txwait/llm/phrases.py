"""Word groups that occur together more often than their parts would suggest.

Phrases grow by one word at a time. A phrase of k words is a pair of phrases of
k - 1 words that overlap in all but their outer words, and it can be frequent
only if both are. So each level counts pairs of neighbouring frequent items,
ranks the frequent pairs anew, and hands them to the next level as its items.

Pairs are counted by direct addressing. Items have their rank by frequency as
their number, and the square of all pairs of ranks is divided into tiles. A tile
with many pairs of a task, which those of frequent words have, is counted in a
dense array; the pairs of other tiles are sorted. Spark adds up the counts.

Tables of fixed size go to the tasks: the ranks of the most frequent items, and
a bitmap that tells most infrequent ones. Frequent items beyond the ranks are
numbered by their hash, so no pair is left out however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.llm.wordarrays import WordArrays, mix, text_parts
from txwait.sources.tables import read_table

RANKS = 1 << 18
_TILE = 512
_BITMAP_BITS = 24
_PAIRS_AT_ONCE = 1 << 21
_U = np.uint64
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True


class Items:
    """Numbers of the frequent items of one level: a rank, or a negative number made of the item's hash.

    ``top`` has the hashes of the most frequent items in order, ``bitmap`` a bit
    for the leading bits of each frequent item's hash.
    """

    def __init__(self, top: np.ndarray, bitmap: np.ndarray):
        self._bitmap = bitmap
        slots = 4 << len(top).bit_length()
        self._hash, self._rank = np.zeros(slots, _U), np.full(slots, -1, np.int64)
        at = (top[::-1] & _U(slots - 1)).astype(np.int64)  # of items in one place, the more frequent one keeps its rank
        self._hash[at], self._rank[at] = top[::-1], np.arange(len(top))[::-1]

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each item, and whether it may be frequent."""
        at = (hashes & _U(len(self._hash) - 1)).astype(np.int64)
        rank = self._rank[at]
        ranked = (self._hash[at] == hashes) & (rank >= 0)
        cell = (hashes >> _U(64 - _BITMAP_BITS)).astype(np.int64)
        frequent = (self._bitmap[cell >> 6] >> (cell & 63).astype(_U)) & _U(1) == 1
        return np.where(ranked, rank, (hashes | _U(1 << 63)).view(np.int64)), frequent


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left.view(_U) + _U(0x9E3779B97F4A7C15)) + right.view(_U))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, WordArrays, np.ndarray, np.ndarray]]:
    """The words of the texts in parts, with the row of each, a hash of it and its language, and whether the next one is in the same piece."""
    for batch in batches:
        languages = batch.column("lang_key").to_numpy().view(_U)
        for low, high, data, offsets in text_parts(batch.column("text")):
            words = WordArrays(data, offsets, lower=True, separator=_BETWEEN)
            rows = np.repeat(np.arange(low, high), words.counts())
            piece = np.append(0, np.cumsum(_BREAK[data]))[words.starts]
            goes_on = np.append(piece[1:] == piece[:-1], False)[:len(piece)]
            goes_on[words.first[1:][words.first[1:] > 0] - 1] = False
            yield batch, rows, words, mix(words.hashes ^ languages[rows]), goes_on


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, rows, words, hashes, _ in _words(batches):
        distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        text = words.data.tobytes()
        found = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows[at])), pa.array(found, pa.binary()).cast(pa.string()),
                                          pa.array(distinct.view(np.int64)), pa.array(counts)], ["lang", "word", "hash", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch], levels: list[Items]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring items of the last of the ``levels``, and how often each occurs."""
    held: list[np.ndarray] = []
    for _, _, _, hashes, goes_on in _words(batches):
        items, frequent = levels[0].numbers(hashes)
        for level in levels[1:]:
            pairs, known = level.numbers(_pair_hashes(items[:-1], items[1:]))
            items, frequent, goes_on = pairs, known & frequent[:-1] & frequent[1:] & goes_on[:-1], goes_on[1:]
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & goes_on[:len(frequent) - 1]) if len(frequent) else np.empty(0, np.int64)
        held.append(np.stack([items[at], items[at + 1]]))
        if sum(x.shape[1] for x in held) >= _PAIRS_AT_ONCE:
            yield from _tile_counts(*np.concatenate(held, axis=1))
            held = []
    if held:
        yield from _tile_counts(*np.concatenate(held, axis=1))


def _tile_counts(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(left, right, n) of each distinct pair."""
    ranked = (left >= 0) & (right >= 0)
    a, b = left[ranked], right[ranked]
    side = RANKS // _TILE
    tile = a // _TILE * side + b // _TILE
    sparse = np.ones(len(a), bool)
    for t in np.flatnonzero(np.bincount(tile) >= _TILE * _TILE // 8).tolist():
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount(a[inside] % _TILE * _TILE + b[inside] % _TILE)
        seen = np.flatnonzero(cells)
        yield _pair_rows(t // side * _TILE + seen // _TILE, t % side * _TILE + seen % _TILE, cells[seen])
    places, counts = np.unique(a[sparse] * RANKS + b[sparse], return_counts=True)
    yield _pair_rows(places // RANKS, places % RANKS, counts)
    a, b = left[~ranked], right[~ranked]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    begin = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0))) if len(a) else order
    yield _pair_rows(a[begin], b[begin], np.diff(np.append(begin, len(a))))


def _pair_rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(n)], ["left", "right", "n"])


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _pair_hashes(batch.column("left").to_numpy(), batch.column("right").to_numpy())
        yield batch.append_column("hash", pa.array(hashes.view(np.int64)))


def _ranked(frequent: DataFrame) -> tuple[Items, DataFrame]:
    """The numbers of the items of ``frequent``, and that table with them as its column ``item``."""
    top = frequent.orderBy(F.desc("n"), "hash").limit(RANKS).select("hash").toArrow().column(0).to_numpy().view(_U)
    cell = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS)
    bits = frequent.groupBy(F.shiftright(cell, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _BITMAP_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), _U)
    bitmap[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(_U)
    items = Items(top, bitmap)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("item", pa.array(items.numbers(batch.column("hash").to_numpy().view(_U))[0]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frequent.schema)
    return items, frequent.mapInArrow(number, f"{schema}, item long")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, contained_percent: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's best phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n and score.

    Texts are read with A-Z in lower case, in pieces that end at line breaks and
    at ``. , ; : ! ?``; a phrase lies within a piece. ``a`` is how often it
    occurs, at least ``least`` times, and n the number of words of the language.
    Cut in two, its parts occur l and r times, and its score is two million times
    a / (l + r), rounded down, for the cut that gives the lowest (the first of
    equals). A phrase is left out if a longer one that holds it occurs at least
    ``contained_percent`` percent as often. Equal scores rank by a, then by the
    phrase. Null texts are empty, a null language is ``und``, and a row that
    repeats another counts again. Other columns are ignored. Items are told
    apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    texts = texts.withColumn("lang_key", F.xxhash64("lang"))
    words = written(texts.mapInArrow(_count_words, "lang string, word string, hash long, n long").groupBy("lang", "word").agg(
        F.min("hash").alias("hash"), F.sum("n").alias("n")), "words")
    numbers, items = _ranked(words.filter(F.col("n") >= least))
    items = items.select("item", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"),
                         F.array("n").alias("begins"), F.array("n").alias("ends"))
    levels, phrases, found = [numbers], None, None
    for size in range(2, longest + 1):
        counted = texts.mapInArrow(lambda batches, known=tuple(levels): _count_pairs(batches, list(known)), "left long, right long, n long")
        pairs = written(counted.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).mapInArrow(
            _with_hashes, "left long, right long, n long, hash long"), "pairs")
        numbers, pairs = _ranked(pairs)
        levels.append(numbers)
        if phrases is not None:
            found = _not_contained(phrases, pairs, contained_percent, found)
        one = items.select(F.col("item").alias("left"), "lang", "phrase", "begins")
        two = items.select(F.col("item").alias("right"), "last", "ends")
        items = phrases = written(pairs.join(one, "left").join(two, "right").select(
            "item", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
            F.concat("begins", F.array("n")).alias("begins"), F.concat("ends", F.array("n")).alias("ends")), "phrases")
    found = phrases.drop("item") if found is None else found.unionByName(phrases.drop("item"))

    best = F.expr("""array_min(transform(transform(sequence(1, size(begins) - 1),
        k -> struct(k, begins[k - 1] as l, ends[size(ends) - k - 1] as r)),
        x -> struct(cast(element_at(begins, -1) as decimal(20, 0)) * 2000000 div (x.l + x.r) as score, x.k, x.l, x.r)))""")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = found.select("lang", "phrase", F.element_at("begins", -1).alias("a"), best.alias("best")).select("lang", "phrase", "a", "best.*")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _not_contained(phrases: DataFrame, longer: DataFrame, percent: int, found: DataFrame | None) -> DataFrame:
    """``found`` and those of ``phrases`` that occur clearly more often than any phrase one word longer around them."""
    holders = longer.select(F.explode(F.array("left", "right")).alias("item"), "n").groupBy("item").agg(F.max("n").alias("longer"))
    rest = phrases.join(holders, "item", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.element_at("begins", -1))).drop("item", "longer")
    return rest if found is None else found.unionByName(rest)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words of every language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
