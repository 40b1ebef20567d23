"""Mixing the sources of a corpus in set proportions, by leaving documents out and repeating others.

Each source has a target in words. How often a document should be taken, its
rate, stays as close to once as the target allows: the rates minimise the
relative entropy to one copy each, under the constraint that the words taken
meet the target. The solution of such a problem is an exponential tilt,

    rate = exp(lambda * size ** tilt), at most ``most``,

with one multiplier lambda for each source, the maximum of a concave dual
function. (A document counts in the entropy with size ** (1 - tilt): at a tilt of
0 all documents of a source have one rate, at 1 cutting falls on the longest.)
Documents of like size have one rate, so Spark adds up the words of each source
by size class, and Newton's method runs on these sums, all sources in parallel.

Rates become whole copies by a number drawn from each document's id. What this
leaves of the target is made up by a few documents of every size, from the long
ones to the short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.llm.wordarrays import count_words, text_parts
from txwait.sources.tables import read_table

#: Size classes in each doubling of the size.
_CLASSES = 8
#: Documents of each doubling of the size that can make up for rounding.
_SPARE = 4


def with_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, source and size in words of each document; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [count_words(data, offsets) for _, _, data, offsets in text_parts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(
                np.concatenate(sizes) if sizes else [], pa.int64())], ["doc_id", "source", "size"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """source, source_size and target, from rows of source and source_size.

    Sources in the order of their names, null last, have the weights in turn and
    share the size of the whole corpus by them. No target is above ``most`` times
    the source's size; what is left over goes to the others by weight. One task
    handles all sources, of which it sees a name and a number each.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), number % len(weights) + 1)
    limit = F.col("source_size") * most
    # sources reach their limit in the order of limit / weight; those behind share what is left
    all_rows = Window.orderBy("full", "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    from_here = Window.orderBy("full", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limited = F.coalesce(F.sum("limit").over(Window.orderBy("full", "source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = sizes.withColumns({"weight": weight, "limit": limit}).withColumn("full", F.col("limit") / F.col("weight"))
    rows = rows.withColumn("share", (F.sum("source_size").over(all_rows) - limited) / F.sum("weight").over(from_here))
    share = F.max(F.when(F.col("share") <= F.col("full"), F.col("share"))).over(all_rows)
    return rows.select("source", "source_size", F.least(F.col("limit").cast("double"), share * F.col("weight")).alias("target"))


def tilt_rates(words: np.ndarray, tilts: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates min(most, exp(lambda * tilt)) at which ``words`` add up to ``target``."""
    if target >= most * words.sum():
        return np.full(len(words), float(most))
    tilts = tilts / tilts.max()
    low, high = -800 / tilts.min(), np.log(most) / tilts.min()
    multiplier = 0.0
    for _ in range(200):
        rates = np.minimum(most, np.exp(np.maximum(multiplier * tilts, -700)))
        gradient = (words * rates).sum() - target
        if abs(gradient) <= 1e-9 * target:
            break
        low, high = (low, multiplier) if gradient > 0 else (multiplier, high)
        curvature = (words * rates * tilts)[rates < most].sum()
        multiplier = multiplier - gradient / curvature if curvature > 0 else high
        if not low < multiplier < high:  # a step out of the bounds is replaced by halving them
            multiplier = (low + high) / 2
    return rates


def _made_up(missing: float, spare: pd.DataFrame) -> pd.DataFrame:
    """Those of the ``spare`` changes, from the largest to the smallest, that each bring the words taken nearer to the target."""
    taken, used = [], set()
    for row in spare.sort_values(["words", "change", "chance"], ascending=[False, True, True]).itertuples():
        step = row.change * row.words
        if abs(missing - step) < abs(missing) and row.chance not in used:
            missing -= step
            used.add(row.chance)
            taken.append(row.Index)
    return spare.loc[taken]


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, tilt: float = 0.5) -> DataFrame:
    """How often to take each document of ``with_sizes``: doc_id, source, size, source_size, target and copies.

    One row per input row; a document is taken 0 to ``most`` times. Documents
    without words are taken once. Rows alike in all columns have equally many
    copies. Ids and sources may be null. The same rows give the same copies.
    """
    documents = written(docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).withColumn(
        "chance", F.xxhash64("doc_id", "source", "size")), "documents")
    words = F.col("size") * F.col("rows")
    size_class = F.floor(F.log2("size") * _CLASSES).cast("int")
    classes = documents.groupBy("source", size_class.alias("size_class")).agg(F.sum(words).alias("words"))
    targets = written(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most), "targets")

    def rates(group: pd.DataFrame) -> pd.DataFrame:
        sized = group[group["words"] > 0]
        if len(sized):
            group.loc[sized.index, "rate"] = tilt_rates(sized["words"].to_numpy(float), 2.0 ** (sized["size_class"].to_numpy() * tilt / _CLASSES),
                                                        sized["target"].iloc[0], most)
        return group[["source", "size_class", "source_size", "target", "rate"]]

    def same(column: str, other: str) -> Column:
        return F.col(column).eqNullSafe(F.col(other))

    wanted = targets.withColumnRenamed("source", "of_source")
    rated = written(classes.join(wanted, same("source", "of_source")).withColumn("rate", F.lit(1.0)).groupBy("source").applyInPandas(
        rates, "source string, size_class int, source_size long, target double, rate double"), "rates")
    rated = rated.withColumnsRenamed({"source": "of_source", "size_class": "of_class"})
    part = F.shiftrightunsigned("chance", 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + F.when(part < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    rounded = written(documents.join(rated, same("source", "of_source") & size_class.eqNullSafe(F.col("of_class"))).select(
        "doc_id", "source", "size", "rows", "chance", "source_size", "target", copies.cast("int").alias("copies")), "rounded")

    missing = rounded.groupBy("source").agg((F.first("target") - F.sum(words * F.col("copies"))).alias("missing")).withColumnRenamed("source", "of_source")
    changes = rounded.filter("size > 0").select(
        "source", "chance", words.alias("words"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("change"), "copies").filter(
        (F.col("copies") + F.col("change")).between(0, most))
    order = Window.partitionBy("source", F.floor(F.log2("words")), "change").orderBy("chance")
    spare = changes.withColumn("number", F.row_number().over(order)).filter(F.col("number") <= _SPARE)
    changed = spare.join(missing, same("source", "of_source")).groupBy("source").applyInPandas(
        lambda group: _made_up(group["missing"].iloc[0], group)[["source", "chance", "change"]], "source string, chance long, change int")
    changed = written(changed, "changes").withColumnsRenamed({"source": "of_source", "chance": "of_chance"})
    return rounded.join(changed, same("source", "of_source") & (F.col("chance") == F.col("of_chance")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).drop("col")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, tilt: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the input rows with all their columns, each as often as the mix takes it.

    See ``plan_copies``; null texts have no words.
    """
    plan = plan_copies(with_sizes(docs, id_col, text_col, source_col), weights, most, tilt)
    # rows of one id and source are taken alike only if their sizes agree, so the size is part of the key
    counted = plan.groupBy("doc_id", "source", "size").agg(F.first("copies").alias("_copies")).withColumnsRenamed(
        {"doc_id": "_id", "source": "_source", "size": "_size"})
    size = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    same = (F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & F.col(source_col).cast("string").eqNullSafe(F.col("_source"))
            & (size == F.col("_size")))
    return docs.join(counted, same).withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop("_id", "_source", "_size", "_copies")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a mix of their sources takes of each: weights 1, 2, 3 in turn, no document above three copies."""
    plan = plan_copies(with_sizes(read_table(spark, data_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
