"""Exact duplicates by deterministic naming of text blocks.

Texts are cut into blocks of a fixed size. All different blocks are sorted, and
a block's place in that order is its name, so equal names mean equal blocks.
Then neighbouring names are paired and the different pairs named in the same
way, until every text has one name. No step trusts a hash to tell texts apart:
a fingerprint only leads a block to its name, and where two different blocks
share a fingerprint, their contents decide.

The blocks' text is shuffled once, after duplicates within a task are merged;
everything later moves small rows of integers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_ascii(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 8192,
                     fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after lower-casing A-Z. Of equal
    texts the largest doc_id stays: ``keep_id`` names it, ``group_size`` counts
    the rows and ``kept`` marks the row itself. Null counts as an empty text. A
    null id is smaller than any other; rows that repeat an id with its text
    are all kept or all dropped. Other columns are ignored.
    """
    text = _lower_ascii(F.col(text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(block_chars))
    blocks = texts.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.sha2("text", 256).alias("text_sha256"), F.size(starts).alias("blocks"),
        F.posexplode(F.transform(starts, lambda at: F.substring("text", at + 1, F.lit(block_chars)))).alias("place", "block"),
    ).withColumn("fingerprint", fingerprint(F.col("block")))

    places = written(blocks.withColumn("text_sha256", F.when(F.col("place") == 0, F.col("text_sha256"))).drop("block"), "blocks")
    # sorted within hash partitions, a block's running number is its name
    names = written(blocks.select("fingerprint", "block").distinct().sortWithinPartitions("block")
                    .select("fingerprint", F.monotonically_increasing_id().alias("name")), "block-names")
    # both sides are written tables, so Spark can split the rows of a block that very many texts hold
    if names.groupBy("fingerprint").count().filter("count > 1").limit(1).count():
        named = _named_by_content(blocks, places, names)
    else:
        named = places.join(names, "fingerprint")
    named = written(named.select("doc_id", "text_key", "text_sha256", "blocks", "place", "name"), "named-blocks")

    rows = named.filter("place = 0")
    identities = _pair_up(named.filter("blocks > 1").select("doc_id", "text_key", "place", "name").distinct())
    rows = rows.filter("blocks = 1").select("doc_id", "text_sha256", F.lit(0).alias("level"), "name").unionByName(
        rows.filter("blocks > 1").drop("name").alias("r").join(
            identities.alias("i"), F.col("r.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("r.text_key") == F.col("i.text_key"))
        ).select("r.doc_id", "text_sha256", "level", "name"))
    groups = written(rows.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copies")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _named_by_content(blocks: DataFrame, places: DataFrame, names: DataFrame) -> DataFrame:
    """Names of all blocks where some fingerprints stand for several contents: the n-th content takes the n-th name."""
    shared = names.groupBy("fingerprint").agg(F.array_sort(F.collect_list("name")).alias("names")).filter(F.size("names") > 1)
    contents = blocks.join(shared, "fingerprint")
    order = Window.partitionBy("fingerprint").orderBy("block")
    ranks = contents.select("fingerprint", "names", "block").distinct().select(
        "fingerprint", "block", F.element_at("names", F.row_number().over(order)).alias("name"))
    resolved = contents.join(ranks, ["fingerprint", "block"]).withColumn(
        "text_sha256", F.when(F.col("place") == 0, F.col("text_sha256")))
    columns = ["doc_id", "text_key", "text_sha256", "blocks", "place", "name"]
    alone = places.join(names, "fingerprint").join(shared, "fingerprint", "left_anti")
    return alone.select(columns).unionByName(resolved.select(columns))


def _pair_up(names: DataFrame) -> DataFrame:
    """(doc_id, text_key, level, name) of texts of several blocks, by naming neighbouring names until one is left."""
    done, level = None, 0
    while done is None or names.limit(1).count():
        level += 1
        pairs = names.groupBy("doc_id", "text_key", F.shiftright("place", 1).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = written(pairs, "pairs")
        pair_names = written(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                             .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        last = pairs.groupBy("doc_id", "text_key").agg(F.max("place").alias("last"))
        new = pairs.join(pair_names, ["left", "right"]).alias("p").join(
            last.alias("l"), F.col("p.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("p.text_key") == F.col("l.text_key"))
        ).select("p.doc_id", "p.text_key", "place", "name", "last")
        new = written(new, "named-pairs")
        finished = new.filter("last = 0").select("doc_id", "text_key", F.lit(level).alias("level"), "name")
        done = finished if done is None else done.unionByName(finished)
        names = new.filter("last > 0").drop("last")
    return done


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, with all their columns, without all but one row of each text.

    The row with the largest id stays, and one of them if that row is repeated.
    """
    found = written(exact_duplicates(docs, id_col, text_col), "duplicates").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"), "kept")
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.sha2(_lower_ascii(F.col(text_col)), 256) == F.col("_sha256"))
    docs_left = docs.join(found.filter("not kept").drop("kept"), same, "left_anti")
    repeated = written(found.filter("kept").groupBy("_id", "_sha256").count().filter("count > 1").drop("count"), "repeated-rows")
    if not repeated.limit(1).count():
        return docs_left
    once = docs_left.join(repeated, same, "left_semi").withColumn("_sha256", F.sha2(_lower_ascii(F.col(text_col)), 256))
    return docs_left.join(repeated, same, "left_anti").unionByName(once.dropDuplicates([id_col, "_sha256"]).drop("_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the digest of the lower-cased text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
