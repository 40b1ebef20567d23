"""Removal of passages that occur more than once in a corpus.

Every window of ``window`` consecutive words whose word sequence also starts
elsewhere, in the same document or another, is a repeat, and each word such a
window covers is removed.

Windows are counted in super-k-mers. The *minimiser* of a window is the least
hash among its runs of ``GRAM`` words. Neighbouring windows mostly share it, so
they travel as one packed string to the bucket of their minimiser, where all
equal windows meet and sorting finds them. Three facts keep the traffic low:

* A minimiser seen once in the corpus has no repeated window. The spans are
  first reduced to (minimiser, place), and only texts' spans with a recurring
  minimiser are packed and sent.
* The exchange of the texts by document is shared by all joins with them.
* A minimiser in more than ``max_bucket`` spans (a passage that a large share
  of the documents quotes) is not gathered in one place. Its windows are
  counted by a two-step aggregation of their fingerprints instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.wordarrays import WordArrays, text_parts
from txwait.sources.tables import read_table

GRAM = 4
_SPANS = "doc_id long, text_key long, minimiser long, first_word int, windows int, repeats boolean"
_PACKED = "doc_id long, text_key long, minimiser long, first_word int, words string"
_RANGES = "doc_id long, text_key long, from_word int, to_word int"


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text",
                             max_bucket: int = 200_000) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed and kept_text (the kept words joined by one space).

    Windows are judged on the input, not on what is left after a removal. A
    null or empty text, or one of white space, has no words: 0, 0 and an empty
    string. Rows that repeat another row are occurrences of their own, so texts
    of ``window`` words or more that occur twice are removed from both. Ids may
    repeat or be null. Other columns are ignored.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    spans = texts.mapInArrow(lambda batches: _find_spans(batches, window), _SPANS)
    recurring = (spans.groupBy("minimiser").agg(F.count("*").alias("spans"), F.max("repeats").alias("repeats"))
                 .filter("spans > 1 or repeats").select("minimiser", "spans"))
    wanted = spans.drop("repeats").join(recurring, "minimiser")

    def pack(part: DataFrame, width: int | None) -> DataFrame:
        places = part.groupBy("doc_id", "text_key").agg(
            F.collect_set(F.struct("minimiser", "first_word", "windows")).alias("spans"))
        return _with_text(texts, places, "inner").mapInArrow(lambda b: _pack(b, window, width), _PACKED)

    buckets = pack(wanted.filter(F.col("spans") <= max_bucket), None)
    repeats = (buckets.repartition("minimiser").sortWithinPartitions("minimiser")
               .mapInArrow(lambda b: _repeats_in_buckets(b, window), _RANGES))

    single = pack(wanted.filter(F.col("spans") > max_bucket), 1).select(
        "doc_id", "text_key", "first_word", F.sha2("words", 256).alias("fingerprint"))
    common = single.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    repeats = repeats.unionByName(single.join(common, "fingerprint").select(
        "doc_id", "text_key", F.col("first_word").alias("from_word"),
        (F.col("first_word") + F.lit(window)).cast("int").alias("to_word")))

    ranges = repeats.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("from_word", "to_word")).alias("ranges"))
    return _with_text(texts, ranges, "left").mapInArrow(
        _drop_ranges, "doc_id long, n_words long, n_removed long, kept_text string")


def _with_text(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join the texts with rows of places; the texts' side is the same plan each time, so Spark shuffles it once."""
    places = places.withColumnsRenamed({"doc_id": "place_id", "text_key": "place_key"})
    return texts.join(places, F.col("doc_id").eqNullSafe(F.col("place_id")) & F.col("text_key").eqNullSafe(F.col("place_key")), how
                      ).drop("place_id", "place_key")


def _lowest(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Least value, and its first position, in each ``width`` neighbours from every index on (short at the end)."""
    low, at, done = hashes.copy(), np.arange(len(hashes)), 1
    while done < width:
        step = min(done, width - done)
        less = low[step:] < low[:-step]
        new_low, new_at = low.copy(), at.copy()
        new_low[:-step][less], new_at[:-step][less] = low[step:][less], at[step:][less]
        low, at, done = new_low, new_at, done + step
    return low, at


def _find_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share a minimiser; ``repeats`` says that the run holds its minimiser's words more than once."""
    for batch in batches:
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        for low, _, data, offsets in text_parts(batch.column("text")):
            words = WordArrays(data, offsets)
            at = words.gram_starts(window)
            if not len(at):
                continue
            least, place = _lowest(words.gram_hashes(GRAM), window - GRAM + 1)
            least, place = least[at], place[at]
            row = np.repeat(np.arange(len(offsets) - 1), words.counts())[at]
            cut = np.ones(len(at), bool)
            cut[1:] = (row[1:] != row[:-1]) | (least[1:] != least[:-1])
            moved = np.zeros(len(at), np.int64)
            moved[1:] = (place[1:] != place[:-1]) & ~cut[1:]
            begin = np.flatnonzero(cut)
            rows = pa.array(row[begin] + low)
            yield pa.RecordBatch.from_arrays([
                ids.take(rows), keys.take(rows), pa.array(least[begin].view(np.int64)),
                pa.array((at[begin] - words.first[row[begin]]).astype(np.int32)),
                pa.array(np.diff(np.append(begin, len(at))).astype(np.int32)),
                pa.array(np.add.reduceat(moved, begin) > 0),
            ], ["doc_id", "text_key", "minimiser", "first_word", "windows", "repeats"])


def _struct_lists(column: pa.Array, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lengths of a column of lists of structs, and the flat values of some fields; a null list is empty."""
    flat = column.flatten()
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    return lengths, [flat.field(n).to_numpy(zero_copy_only=False) for n in names]


def _pack(batches: Iterator[pa.RecordBatch], window: int, width: int | None) -> Iterator[pa.RecordBatch]:
    """The words of each span joined by one space; with ``width`` 1 every window of the span on its own."""
    for batch in batches:
        lengths, (minimisers, firsts, windows) = _struct_lists(batch.column("spans"), "minimiser", "first_word", "windows")
        bounds = np.append(0, np.cumsum(lengths))
        for low, high, data, offsets in text_parts(batch.column("text")):
            words = WordArrays(data, offsets)
            part = slice(bounds[low], bounds[high])
            row = np.repeat(np.arange(high - low), lengths[low:high])
            first, count, minimiser = firsts[part].astype(np.int64), windows[part].astype(np.int64), minimisers[part]
            if width:
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, minimiser, first = np.repeat(row, count), np.repeat(minimiser, count), np.repeat(first, count) + inner
                count = np.ones(len(first), np.int64)
            canonical, starts, ends = _single_spaced(words)
            begin = words.first[row] + first
            text = canonical.tobytes()
            packed = [text[a:b] for a, b in zip(starts[begin].tolist(), ends[begin + count + window - 2].tolist(), strict=True)]
            rows = pa.array(row + low)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(minimiser),
                pa.array(first.astype(np.int32)), pa.array(packed, pa.binary()).cast(pa.string()),
            ], ["doc_id", "text_key", "minimiser", "first_word", "words"])


def _single_spaced(words: WordArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space after each, and where they start and end there."""
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    shift = np.repeat(starts - words.starts, sizes)
    source = np.arange(len(shift)) + np.repeat(words.starts - (np.cumsum(sizes) - sizes), sizes)
    out[source + shift] = words.data[source]
    return out, starts, ends


def _repeats_in_buckets(batches: Iterator[pa.RecordBatch], window: int, rows_at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Word ranges of repeated windows, a few whole buckets at a time (the rows come sorted by minimiser)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        minimisers = batch.column("minimiser").to_numpy()
        last = int(np.searchsorted(minimisers, minimisers[-1])) if len(minimisers) else 0
        if last and sum(map(len, held)) + last >= rows_at_once:
            yield from _repeated_windows([*held, batch.slice(0, last)], window)
            held = [batch.slice(last)]
        elif held and len(minimisers) and held[-1].column("minimiser")[-1].as_py() != minimisers[0] and sum(map(len, held)) >= rows_at_once:
            yield from _repeated_windows(held, window)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield from _repeated_windows(held, window)


def _repeated_windows(batches: list[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sort the windows of whole buckets by their hash and compare the words of those that agree."""
    table = pa.Table.from_batches(batches)
    hashes, rows, firsts, texts = [], [], [], []
    for low, _, data, offsets in text_parts(table.column("words")):
        words = WordArrays(data, offsets)
        at = words.gram_starts(window)
        row = np.repeat(np.arange(len(offsets) - 1), words.counts())[at]
        hashes.append(words.gram_hashes(window)[at])
        rows.append(row + low)
        firsts.append(at - words.first[row])
        texts.append((data, words.starts[at], words.ends[at + window - 1]))
    if not hashes:
        return
    part = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    inner = np.concatenate([np.arange(len(h)) for h in hashes])
    hashes, rows, firsts = np.concatenate(hashes), np.concatenate(rows), np.concatenate(firsts)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])

    def words_of(i: int) -> memoryview:
        data, starts, ends = texts[part[i]]
        return memoryview(data)[starts[inner[i]]:ends[inner[i]]]

    repeated = np.zeros(len(hashes), bool)
    clash = False
    for a, b in zip(order[same].tolist(), order[same + 1].tolist(), strict=True):
        if words_of(a) == words_of(b):
            repeated[a] = repeated[b] = True
        else:
            clash = True
    if clash:  # different words under one hash may separate equal ones: compare these by their words alone
        seen: dict[tuple[int, bytes], int] = {}
        for i in order[np.union1d(same, same + 1)].tolist():
            other = seen.setdefault((int(hashes[i]), bytes(words_of(i))), i)
            if other != i:
                repeated[i] = repeated[other] = True
    found = np.flatnonzero(repeated)
    if not len(found):
        return
    row, start = rows[found], firsts[found]
    cut = np.ones(len(found), bool)  # neighbouring windows of a span make one range
    cut[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(found)) - 1
    table = table.select(["doc_id", "text_key", "first_word"]).take(pa.array(row[begin]))
    shift = table.column("first_word").to_numpy()
    for out in pa.table({
        "doc_id": table.column("doc_id"), "text_key": table.column("text_key"),
        "from_word": pa.array((start[begin] + shift).astype(np.int32)),
        "to_word": pa.array((start[end] + shift + window).astype(np.int32)),
    }).to_batches():
        yield out


def _drop_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, (begins, ends) = _struct_lists(batch.column("ranges"), "from_word", "to_word")
        bounds = np.append(0, np.cumsum(lengths))
        for low, high, data, offsets in text_parts(batch.column("text")):
            words = WordArrays(data, offsets)
            part, base = slice(bounds[low], bounds[high]), np.repeat(words.first[:-1], lengths[low:high])
            steps = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(steps, base + begins[part], 1)
            np.add.at(steps, base + ends[part], -1)
            kept = np.flatnonzero(np.cumsum(steps)[:-1] == 0)
            n_kept = np.diff(np.searchsorted(kept, words.first))
            words.starts, words.ends = words.starts[kept], words.ends[kept]
            joined, _, word_ends = _single_spaced(words)
            last = np.append(0, np.cumsum(n_kept))
            stops = np.append(0, word_ends + 1)[last]
            text = joined.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low), pa.array(words.counts().astype(np.int64)),
                pa.array(words.counts().astype(np.int64) - n_kept),
                pa.array([text[a:max(a, b - 1)] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)],
                         pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept_text"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and the SHA-256 of the text kept after removing repeated passages."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
