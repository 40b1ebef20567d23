"""Jobs over the documents already in the search index."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.operators import documents as docs
from txwait.plans.scoring import scored_transactions
from txwait.sources import index as idx
from txwait.sources.tables import read_back, read_table
from txwait.workspace import run_dir


def index_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index documents of a data folder."""
    return read_table(spark, data_dir, "index_docs")


def normalize_legacy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents as plain columns, nested gas-price vectors turned into numbers."""
    return docs.normalize_documents(index_docs(spark, data_dir))


def dedupe_index_documents(spark: SparkSession, data_dir: str, target: str | None = None,
                           tombstones_path: str | None = None, options: dict | None = None) -> DataFrame:
    """One kept document per hash; the others are deleted from the index.

    Live, the dropped ids are deleted from index ``target``; offline they are
    appended as tombstones to ``tombstones_path`` (default: a fresh folder
    under the checkpoint folder).
    """
    d = index_docs(spark, data_dir)
    if not target:
        tombstones_path = tombstones_path or posixpath.join(run_dir(spark, "index-dedupe"), "tombstones")
    idx.delete_documents(docs.dropped_index_documents(d), target=target, path=tombstones_path, options=options)
    return docs.dedupe_index_documents(d)


def index_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes held more than once, with their doc ids."""
    return docs.index_duplicates_report(index_docs(spark, data_dir))


def hourly_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring hour: documents, mean/min/max predicted wait, mean gas price, negatives."""
    return docs.hourly_wait_summary(index_docs(spark, data_dir))


def index_upsert_by_hash(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
                         base: str | None = None, target: str | None = None, options: dict | None = None) -> DataFrame:
    """Merge newly scored documents into the index so each hash has one current document.

    The merge is deterministic for a given input and ``as_of``, so a rerun
    gives the same index. Each run writes the merged index and the superseded
    doc ids to ``merged`` and ``tombstones`` in a folder of its own, below
    ``base`` if given, else below the checkpoint folder, and reads the merged rows
    back. With an index ``target``, new documents replace those of their hash
    there and superseded ones are deleted.
    """
    run = posixpath.join(base, f"run-{uuid.uuid4().hex}") if base else run_dir(spark, "index-upsert")
    merged_path, tombstones_path = posixpath.join(run, "merged"), posixpath.join(run, "tombstones")
    existing = index_docs(spark, data_dir)
    scored = docs.stamp_processing_time(scored_transactions(spark, data_dir), as_of)
    upserted = docs.upsert_by_hash(existing, docs.index_documents(scored, keys=("partition", "offset", "hash")))
    upserted.write.parquet(merged_path)
    merged = read_back(merged_path, upserted)
    superseded = docs.superseded_documents(existing, merged)
    superseded.write.parquet(tombstones_path)
    if target:
        idx.replace_documents(merged.filter(F.col("origin") == "new"), target, options)
        idx.delete_documents(read_back(tombstones_path, superseded), target=target, options=options)
    return merged


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

NORMALIZED_DOCUMENTS_SQL = """
SELECT doc_id, indexed_at,
  json_extract_string(doc, '$.from') AS "from", json_extract_string(doc, '$.to') AS "to",
  json_extract_string(doc, '$.hash') AS hash,
  TRY_CAST(json_extract(doc, '$.value') AS DOUBLE) AS value,
  CASE WHEN json_type(doc, '$.gas_price') = 'OBJECT'
       THEN TRY_CAST(json_extract(doc, '$.gas_price.values[0]') AS DOUBLE)
       ELSE TRY_CAST(json_extract(doc, '$.gas_price') AS DOUBLE) END AS gas_price,
  TRY_CAST(json_extract(doc, '$.expected_time') AS DOUBLE) AS expected_time,
  TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) AS scored_at
FROM index_docs
"""

DEDUPE_INDEX_DOCUMENTS_SQL = f"""
SELECT hash, doc_id, scored_at, dropped FROM (
  SELECT hash, doc_id, scored_at, count(*) OVER (PARTITION BY hash) - 1 AS dropped,
         row_number() OVER (PARTITION BY hash ORDER BY scored_at DESC NULLS LAST,
                            indexed_at DESC NULLS LAST, doc_id DESC) AS rn
  FROM ({NORMALIZED_DOCUMENTS_SQL}) n WHERE hash IS NOT NULL
) WHERE rn = 1
"""

INDEX_DUPLICATES_REPORT_SQL = f"""
SELECT hash, count(*) AS docs, list(doc_id ORDER BY doc_id) AS doc_ids
FROM ({NORMALIZED_DOCUMENTS_SQL}) n WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) >= 2
"""

HOURLY_WAIT_SUMMARY_SQL = f"""
SELECT date_trunc('hour', scored_at) AS hour, count(*) AS docs,
       avg(expected_time) AS avg_expected_time, min(expected_time) AS min_expected_time,
       max(expected_time) AS max_expected_time, avg(gas_price) AS avg_gas_price,
       count(*) FILTER (WHERE expected_time < 0) AS negative
FROM ({NORMALIZED_DOCUMENTS_SQL}) n GROUP BY 1
"""
