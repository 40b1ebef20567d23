"""The search index: append scored documents, delete superseded ones, read them back.

Live, documents go to Elasticsearch through its Spark connector (format
``org.elasticsearch.spark.sql``, jar on the classpath): the pre-serialised
JSON is sent as is (``es.input.json``), the index is auto-created, and no
document id is set unless the caller passes ``es.mapping.id``. Any connector
option is passed through. Offline, the index is a folder of JSON lines, one
line per written document with the record it came from:
``{"partition": .., "offset": .., "doc": "<document JSON>"}``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ES_FORMAT = "org.elasticsearch.spark.sql"
#: What errors say that arise before any document is sent: no connector, and no answer to its first request.
NOT_BEGUN = ("DATA_SOURCE_NOT_FOUND", "Cannot detect ES version")
DOCUMENT_FIELDS = ("`from` string, `to` string, hash string, value double, gas_price double, expected_time double, "
                   "`timestamp` string")

OFFLINE_INDEX_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("doc", T.StringType()),
])


def write_documents(docs: DataFrame, target: str | None = None, path: str | None = None,
                    options: dict | None = None, keys: tuple[str, ...] = ("partition", "offset")) -> str:
    """Append documents (a ``doc`` JSON column) to index ``target``, or to folder ``path``.

    With both, ``path`` is the fallback: when no write can begin (no connector
    on the classpath, or the cluster is unreachable) the documents go to the
    folder instead and a warning is logged. Any other error is raised, as part
    of the documents may be in the index by then. Returns where they went:
    ``"index"`` or ``"folder"``.
    """
    if target:
        opts = {"es.input.json": "true", "es.index.auto.create": "true", **(options or {})}
        try:
            docs.select("doc").write.format(ES_FORMAT).options(**opts).mode("append").save(target)
            return "index"
        except Exception as err:
            if path is None or not any(sign in str(err) for sign in NOT_BEGUN):
                raise
            logging.getLogger(__name__).warning(
                "index %s not writable (%s); writing documents to %s", target, type(err).__name__, path)
    if path is None:
        raise ValueError("give an index target or an offline folder path")
    docs.select(*keys, "doc").write.mode("append").json(path)
    return "folder"


def replace_documents(docs: DataFrame, target: str, options: dict | None = None) -> None:
    """Write documents (doc_id, hash, doc) to index ``target`` under their ids, replacing what is there.

    A document without an id takes its hash as id, so writing it again changes nothing.
    """
    opts = {"es.mapping.id": "doc_id", "es.mapping.exclude": "doc_id", "es.index.auto.create": "true", **(options or {})}
    rows = docs.select(F.coalesce("doc_id", "hash").alias("doc_id"), F.from_json("doc", DOCUMENT_FIELDS).alias("d"))
    rows.select("doc_id", "d.*").write.format(ES_FORMAT).options(**opts).mode("append").save(target)


def read_offline_index(spark: SparkSession, path: str, schema: T.StructType = OFFLINE_INDEX_SCHEMA) -> DataFrame:
    """Documents written to an offline index folder."""
    return spark.read.schema(schema).json(path)


def delete_documents(doc_ids: DataFrame, target: str | None = None, path: str | None = None,
                     options: dict | None = None) -> None:
    """Delete documents by ``doc_id`` from ``target``; offline, append tombstones to ``path``."""
    if target:
        opts = {"es.write.operation": "delete", "es.mapping.id": "doc_id", **(options or {})}
        doc_ids.select("doc_id").write.format(ES_FORMAT).options(**opts).mode("append").save(target)
        return
    doc_ids.select("doc_id", F.lit(True).alias("deleted")).write.mode("append").json(path)
