"""Scored transactions as search-index documents, and the index already written.

A scored document has ``from``, ``to``, ``hash``, ``value`` (ether),
``gas_price`` (gwei), ``expected_time`` and ``timestamp`` (scoring time, ISO
8601 in UTC). A null ``to`` is omitted. Older documents hold ``gas_price`` as
the serialised one-element vector ``{"type":1,"values":[g]}``; reading the
index turns both shapes into a number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwait.functions import jsonvalue as js
from txwait.functions.timeparts import utc_hour

JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


def processing_time(as_of: dt.datetime | str | None = None) -> Column:
    """The scoring time: ``as_of`` when given, else the query's current time (one value per query)."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def stamp_processing_time(scored: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Add ``timestamp``, the same scoring time on every row of the batch."""
    return scored.withColumn("timestamp", processing_time(as_of))


def legacy_vector(gas_price: Column) -> Column:
    """The gas price as the serialised one-element vector of older documents."""
    return F.struct(F.lit(1).alias("type"), F.array(gas_price).alias("values"))


def document_json(legacy: bool = False, timestamp: Column | None = None) -> Column:
    """The JSON document of a scored row (needs from, to, hash, value, gas_price, expected_time, timestamp).

    ``timestamp`` may be given as another column, such as the text of a stored document.
    """
    gas = legacy_vector(F.col("gas_price")) if legacy else F.col("gas_price")
    return F.to_json(F.struct(
        F.col("from"), F.col("to"), F.col("hash"), F.col("value"),
        gas.alias("gas_price"), F.col("expected_time"), (F.col("timestamp") if timestamp is None else timestamp).alias("timestamp"),
    ), JSON_OPTIONS)


def index_documents(scored: DataFrame, keys: tuple[str, ...] = ("partition", "offset"),
                    legacy_vector_gas_price: bool = False) -> DataFrame:
    """One JSON document per scored row, keyed by ``keys``."""
    return scored.select(*keys, document_json(legacy_vector_gas_price).alias("doc"))


def normalize_documents(index_docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Index documents as plain columns; nested gas-price vectors become numbers.

    ``keep`` may add ``doc``, the document's text, and ``is_object``, whether it is a JSON object.
    """
    parsed = js.parse_once(index_docs, "doc", "_d").withColumn("is_object", js.is_object(F.col("_d")))
    d = F.col("_d")
    gas = F.coalesce(
        F.try_variant_get(d, "$.gas_price.values[0]", "double"),
        F.try_variant_get(d, "$.gas_price", "double"),
    )
    return parsed.select(
        "doc_id", "indexed_at",
        js.as_text(js.field(d, "from")).alias("from"),
        js.as_text(js.field(d, "to")).alias("to"),
        js.as_text(js.field(d, "hash")).alias("hash"),
        F.try_variant_get(d, "$.value", "double").alias("value"),
        gas.alias("gas_price"),
        F.try_variant_get(d, "$.expected_time", "double").alias("expected_time"),
        F.try_to_timestamp(js.as_text(js.field(d, "timestamp"))).alias("scored_at"), *keep,
    )


def dedupe_index_documents(index_docs: DataFrame) -> DataFrame:
    """One kept document per hash (latest scoring time; ties latest indexed_at, larger doc_id).

    Documents without a hash are no duplicates of one another and take no part.
    """
    n = normalize_documents(index_docs).filter(F.col("hash").isNotNull())
    best = F.max_by(F.struct("doc_id", "scored_at"), F.struct(
        F.col("scored_at"), F.col("indexed_at"), F.col("doc_id")))
    return n.groupBy("hash").agg(best.alias("k"), (F.count("*") - 1).alias("dropped")).select(
        "hash", F.col("k.doc_id").alias("doc_id"), F.col("k.scored_at").alias("scored_at"), "dropped")


def dropped_index_documents(index_docs: DataFrame) -> DataFrame:
    """The doc_ids that deduplication removes (all but the kept one of each hash)."""
    kept = dedupe_index_documents(index_docs).select("doc_id")
    return normalize_documents(index_docs).filter(F.col("hash").isNotNull()).select("doc_id", "hash").join(kept, "doc_id", "left_anti")


def index_duplicates_report(index_docs: DataFrame) -> DataFrame:
    """Hashes the index holds more than once, with their doc_ids in ascending order."""
    n = normalize_documents(index_docs).filter(F.col("hash").isNotNull())
    return n.groupBy("hash").agg(
        F.count("*").alias("docs"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids")
    ).filter(F.col("docs") >= 2)


def hourly_wait_summary(index_docs: DataFrame) -> DataFrame:
    """Per hour of scoring: documents, mean/min/max predicted wait, mean gas price, negatives."""
    n = normalize_documents(index_docs)
    return n.groupBy(utc_hour("scored_at").alias("hour")).agg(
        F.count("*").alias("docs"),
        F.avg("expected_time").alias("avg_expected_time"),
        F.min("expected_time").alias("min_expected_time"),
        F.max("expected_time").alias("max_expected_time"),
        F.avg("gas_price").alias("avg_gas_price"),
        F.count(F.when(F.col("expected_time") < 0, 1)).alias("negative"),
    )


def upsert_by_hash(index_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Merge new documents (hash, partition, offset, doc) into the index, one per hash.

    A hash with a new document takes it (the smallest partition, then offset)
    and the existing doc_id with the latest indexed_at, if any; other hashes
    keep their latest existing document. Documents without a hash can't be
    matched and all stay. Rerunning with the same input gives the same result.
    """
    existing = js.parse_once(index_docs, "doc", "_d").select(
        "doc_id", "indexed_at", "doc", js.as_text(js.field(F.col("_d"), "hash")).alias("hash"))
    latest_existing = existing.filter(F.col("hash").isNotNull()).groupBy("hash").agg(
        F.max_by(F.struct("doc_id", "doc"), F.struct("indexed_at", "doc_id")).alias("e"))
    newest = new_docs.filter(F.col("hash").isNotNull()).groupBy("hash").agg(
        F.min_by(F.col("doc"), F.struct("partition", "offset")).alias("new_doc"))
    merged = latest_existing.join(newest, "hash", "full_outer")
    is_new = F.col("new_doc").isNotNull()
    return merged.select(
        "hash",
        F.when(is_new, F.lit("new")).otherwise(F.lit("existing")).alias("origin"),
        F.col("e.doc_id").alias("doc_id"),
        F.when(is_new, F.col("new_doc")).otherwise(F.col("e.doc")).alias("doc"),
    ).unionByName(existing.filter(F.col("hash").isNull()).select("hash", F.lit("existing").alias("origin"), "doc_id", "doc")
                  ).unionByName(new_docs.filter(F.col("hash").isNull()).select(
                      "hash", F.lit("new").alias("origin"), F.lit(None).cast("string").alias("doc_id"), "doc"))


def superseded_documents(index_docs: DataFrame, merged: DataFrame) -> DataFrame:
    """Existing doc_ids not kept by the merge: the duplicates an upsert deletes."""
    kept = merged.filter(F.col("doc_id").isNotNull()).select("doc_id")
    return index_docs.select("doc_id").join(kept, "doc_id", "left_anti")

