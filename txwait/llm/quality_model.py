"""A document quality classifier that can be read as tables.

The model is a generalised additive model with pairwise interactions. Each
feature of a text is cut into bins, and boosting goes round the features in
turn, each time adding a small step from a shallow tree over one feature's bins
to that feature's table. Then pairs of features get tables in the same way,
where together they explain what is left. A score adds one number per table, so
each table shows what its feature contributes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.wordarrays import WordArrays, text_parts
from txwait.sources.tables import read_table

FEATURES = ("log_words", "word_length", "upper_share", "symbol_share", "mark_share", "digit_share", "punctuation_share",
            "beyond_ascii_share", "distinct_share", "next_same_share", "line_words", "distinct_line_share", "common_word_share")
#: Bytes counted for the shares of a text, in the order of FEATURES from upper_share on.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>{}[]=~^\\_@", b"!?", b"0123456789", b".,;:'\"()-", bytes(range(128, 256)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all are zero for a text without words."""
    words = WordArrays(data, offsets)
    n = words.counts()
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    sizes = words.ends - words.starts
    total = np.append(0, np.cumsum(sizes))
    chars = np.maximum(total[words.first[1:]] - total[words.first[:-1]], 1)
    out[:, 0] = np.log1p(n)
    out[:, 1] = chars / np.maximum(n, 1)
    for i, members in enumerate(_CLASSES):
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        seen = np.append(0, np.cumsum(table[data]))
        out[:, 2 + i] = (seen[offsets[1:]] - seen[offsets[:-1]]) / chars
    newlines = np.flatnonzero(data == 10)
    for row in np.flatnonzero(n).tolist():
        first, last = words.first[row], words.first[row + 1]
        own = words.hashes[first:last]
        distinct, counts = np.unique(own, return_counts=True)
        out[row, 8] = len(distinct) / len(own)
        out[row, 9] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
        breaks = newlines[slice(*np.searchsorted(newlines, offsets[row:row + 2]))]
        starts = np.unique(np.append(0, np.searchsorted(words.starts[first:last], breaks)))
        starts = starts[starts < len(own)]
        lines = np.add.reduceat(own, starts)
        out[row, 10] = len(own) / len(starts)
        out[row, 11] = len(np.unique(lines)) / len(lines)
        out[row, 12] = counts.max() / len(own)
    out[n == 0] = 0
    return out


def _best_steps(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """A tree with up to ``leaves`` leaves over ordered bins: each bin's Newton step."""
    parts = [(0, len(gradient))]
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            cuts = np.arange(a + 1, b)
            cuts = cuts[(w[cuts] - w[a] >= least) & (w[b] - w[cuts] >= least)]
            if len(cuts):
                gains = gain_of(a, cuts) + gain_of(cuts, b) - gain_of(a, b)
                best = max(best, (float(gains.max()), (a, b), int(cuts[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        (a, b), cut = best[1:]
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    steps = np.zeros(len(gradient))
    for a, b in parts:
        steps[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return steps


@dataclass
class AdditiveModel:
    """Bin edges and a table per feature, and tables for pairs of features over coarser bins."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row: table entries are looked up and added."""
        total = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, i], side="right")]
        if self.pairs:
            coarse = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.pair_edges)]
            for (i, j), table in self.pairs.items():
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 32,
                       pair_bins: int = 6, n_pairs: int = 6, leaves: int = 3) -> AdditiveModel:
    """Boost the features' tables in turn, then those of the ``n_pairs`` pairs that explain most of the rest.

    Without any labels every score is one half; with labels of one kind scores are near that label.
    """
    if not len(labels):
        return AdditiveModel()
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))))
    model.edges = [_edges(x, bins) for x in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = [np.searchsorted(e, x, side="right") for e, x in zip(model.edges, features.T, strict=True)]
    total = np.full(len(labels), model.intercept)

    def slopes(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _best_steps(*slopes(at[i], len(table)), leaves, least=0.5)
            table += step
            total += step[at[i]]
    model.pair_edges = [_edges(x, pair_bins) for x in features.T]
    coarse = [np.searchsorted(e, x, side="right") for e, x in zip(model.pair_edges, features.T, strict=True)]
    size = [len(e) + 1 for e in model.pair_edges]
    cells = {(i, j): coarse[i] * size[j] + coarse[j] for i, j in combinations(range(len(size)), 2)}

    def gain(pair: tuple[int, int]) -> float:
        gradient, weight = slopes(cells[pair], size[pair[0]] * size[pair[1]])
        return float((gradient ** 2 / (weight + 1)).sum())

    chosen = sorted(cells, key=gain, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((size[pair[0]], size[pair[1]])) for pair in chosen}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            gradient, weight = (x.reshape(table.shape) for x in slopes(cells[i, j], table.size))
            # a tree of two levels: one cut of the first feature, then one of the second on either side
            rows = _best_steps(gradient.sum(1), weight.sum(1), 2, least=0.5)
            step = np.empty_like(table)
            for value in np.unique(rows):
                side = rows == value
                step[side] = rate * _best_steps(gradient[side].sum(0), weight[side].sum(0), 2, least=0.5)
            table += step
            total += step.ravel()[cells[i, j]]
    return model


def _on_features(column: str, result: Callable[[np.ndarray], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: ``column`` as it is, beside ``result`` of the features of the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_parts(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(column).slice(low, high - low), result(text_features(data, offsets))], [column, "result"])

    return run


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are left out. The sample's ids and labels are
    broadcast, so the documents are scanned but not shuffled; its features (a
    few megabytes at most) are fitted on the driver.
    """
    sample = (labels.select(F.col(id_col).cast("long").alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropna()
              .dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("label", "text")
    as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
    found = rows.mapInArrow(_on_features("label", as_lists), "label int, result array<double>").toArrow()
    features = found.column("result").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES)) if len(found) else np.zeros((0, len(FEATURES)))
    labels_found = found.column("label").to_numpy().astype(float)
    order = np.lexsort((*features.T, labels_found))  # the fit must not depend on the order in which tasks end
    return fit_additive_model(features[order], labels_found[order])


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, the probability that the text is good.

    Only the text is looked at. Null, empty and blank texts all get the score of
    a text without words. Ids may repeat or be null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(_on_features("doc_id", lambda x: pa.array(model.scores(x))), "doc_id long, result double")
    return scored.withColumnRenamed("result", "score")


def keep_good_documents(docs: DataFrame, model: AdditiveModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The input rows, with all their columns, whose text scores at least ``least``; nothing is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(text_features(data, offsets)) for _, _, data, offsets in text_parts(batch.column(text_col))]
            yield batch.filter(pa.array(np.concatenate([*scores, np.zeros(0)]) >= least))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def model_of(spark: SparkSession, docs: DataFrame, data_dir: str) -> AdditiveModel:
    """The quality model taught by the labels table of a data folder, without the held-out third."""
    labels = read_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, the label it predicts, and whether its own label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, model_of(spark, docs, data_dir)).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
