"""Scoring jobs: predict each transaction's wait and serialise index documents.

The model is fitted once (on the latest usable snapshot by default) and
applied as a column expression, so scoring is a single narrow stage over the
topic with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.functions import jsonvalue as js
from txwait.operators import documents as docs
from txwait.operators import frames as fr
from txwait.operators import transactions as tx
from txwait.operators.model import WaitModel
from txwait.plans.topic import DECODED_RECORDS_SQL, records
from txwait.plans.training import WAIT_MODEL_SQL, wait_model
from txwait.sources import index as idx
from txwait.sources.console import PREVIEW_ROWS, preview
from txwait.sources.tables import read_back, read_table
from txwait.workspace import run_dir

SCORED_COLUMNS = ("partition", "offset", "hash", "value", "gas_price", "expected_time")


def score(decoded: DataFrame, model: WaitModel) -> DataFrame:
    """Add ``expected_time`` from the truncated gas price, unclamped."""
    return decoded.withColumn("expected_time", model.predict(F.col("gas_price")))


def scored_transactions(spark: SparkSession, data_dir: str, legacy_value: bool = False,
                        model: WaitModel | None = None) -> DataFrame:
    """Every accepted record decoded and scored (all decoded columns plus expected_time)."""
    m = model or wait_model(spark, data_dir)[1]
    return score(tx.decode_transactions(records(spark, data_dir), legacy_value=legacy_value), m)


def estimate_pending_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each pending transaction will wait: one scored row per accepted record."""
    return scored_transactions(spark, data_dir).select(*SCORED_COLUMNS)


def predict_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted wait of every decoded transaction."""
    return scored_transactions(spark, data_dir).select("partition", "offset", "hash", "gas_price", "expected_time")


def stamp_processing_time(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each decoded transaction stamped with the scoring time, one value for the batch."""
    d = tx.decode_transactions(records(spark, data_dir))
    return docs.stamp_processing_time(d, as_of).select("partition", "offset", "hash", "timestamp")


def _documents(spark: SparkSession, data_dir: str, as_of, legacy: bool) -> DataFrame:
    s = docs.stamp_processing_time(scored_transactions(spark, data_dir, legacy_value=legacy), as_of)
    return docs.index_documents(s, legacy_vector_gas_price=legacy)


def index_documents(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One JSON document per scored record, gas price a plain number, null ``to`` omitted."""
    return _documents(spark, data_dir, as_of, legacy=False)


def index_documents_legacy_vector(spark: SparkSession, data_dir: str,
                                  as_of: dt.datetime | str | None = None) -> DataFrame:
    """Documents in the older shape: gas price as a one-element vector, legacy ether value."""
    return _documents(spark, data_dir, as_of, legacy=True)


def write_index(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
                target: str | None = None, path: str | None = None, options: dict | None = None) -> DataFrame:
    """Append every scored document to index ``target`` without ids, auto-creating it.

    Connector ``options`` pass through. With no ``target``, or when the index
    cannot be reached, the documents go to the JSON-lines folder ``path``
    (default: a fresh folder under the checkpoint folder). Returns the documents written.
    """
    # one scoring time for the write and for the rows returned
    d = index_documents(spark, data_dir, as_of or dt.datetime.now(dt.timezone.utc))
    return _to_index(d, target, path or posixpath.join(run_dir(spark, "index"), "documents"), options)


def _to_index(documents: DataFrame, target: str | None, path: str, options: dict | None) -> DataFrame:
    """Append documents to the index, or to ``path`` without one, and return them.

    For an index they are computed once, into a folder of their own from which
    they are sent and returned, so what is returned is what was sent even if the
    topic has grown since.
    """
    spark = documents.sparkSession
    if target:
        stored = posixpath.join(run_dir(spark, "index"), "sent")
        documents.write.parquet(stored)
        documents = read_back(stored, documents)
        idx.write_documents(documents, target=target, path=path, options=options)
        return documents
    idx.write_documents(documents, path=path)
    return idx.read_offline_index(spark, path)


def preview_scored(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` scored transactions for a quick look, in no set order."""
    return preview(estimate_pending_waits(spark, data_dir), n)


def replay_topic_from_earliest(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
                               target: str | None = None, path: str | None = None,
                               rejects_path: str | None = None, options: dict | None = None) -> DataFrame:
    """Backfill: score the whole retained topic as one batch and append its documents.

    Rejected records go to ``rejects_path`` (default: beside the documents).
    The topic is parsed once, into a table of both that is then divided.
    Returns partition, offset, doc of every written document.
    """
    base = run_dir(spark, "replay")
    decoded = tx.decode_records(records(spark, data_dir), keep=())
    scored = docs.stamp_processing_time(score(decoded, wait_model(spark, data_dir)[1]), as_of)
    ok = F.col("reject_reason").isNull()
    routed = scored.select("partition", "offset", F.when(ok, docs.document_json()).alias("doc"),
                           F.when(~ok, F.col("value_text_")).alias("value"), F.col("reject_reason").alias("reason"))
    routed.write.parquet(posixpath.join(base, "routed"))
    routed = read_back(posixpath.join(base, "routed"), routed)
    routed.filter(F.col("reason").isNotNull()).drop("doc").write.mode("append").parquet(rejects_path or posixpath.join(base, "rejects"))
    return _to_index(routed.filter(F.col("reason").isNull()).select("partition", "offset", "doc"), target,
                     path or posixpath.join(base, "documents"), options)


def route_scored_frames(frames: DataFrame, model: WaitModel, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Lookup results scored, with documents, and error, malformed or undecodable frames quarantined.

    Works on batch and streaming frames alike. ``outcome`` is 'scored' or
    'quarantined'; other frames (notifications, empty results) are dropped.
    """
    c = fr.classified(frames)
    res = js.field(F.col("_v"), "result")
    is_tx = (F.col("kind") == "result") & js.is_object(res)
    decoded = c.select("frame_no", "frame", "kind", is_tx.alias("_is_tx"), *tx.decode_object(res, None))
    ok = F.col("_is_tx") & F.col("reject_reason").isNull()
    bad = F.col("kind").isin("error", "malformed") | (F.col("_is_tx") & F.col("reject_reason").isNotNull())
    scored = docs.stamp_processing_time(score(decoded, model), as_of)
    return scored.select(
        "frame_no", "from", "to", "hash", "value", "gas_price", "expected_time", "timestamp",
        F.when(ok, docs.document_json()).alias("doc"),
        F.when(bad, F.col("frame")).alias("quarantined_frame"),
        F.when(F.col("_is_tx"), F.col("reject_reason")).otherwise(F.col("kind")).alias("reason"),
        F.when(ok, F.lit("scored")).when(bad, F.lit("quarantined")).alias("outcome"),
    ).filter(F.col("outcome").isNotNull())


FRAME_SCORE_COLUMNS = ("frame_no", "from", "to", "hash", "value", "gas_price", "expected_time", "timestamp")


def frames_to_index(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
                    out_path: str | None = None, target: str | None = None, options: dict | None = None) -> DataFrame:
    """Score transactions straight from the frame log's lookup results.

    One pass over the frames: lookup results holding a transaction object are
    decoded and scored, each with its index document; error frames, malformed
    frames and results that cannot be decoded are quarantined with the frame
    text and a reason. Both go to ``out_path`` (default: a fresh folder under
    the checkpoint folder) as one table partitioned by ``outcome`` (scored,
    quarantined). With an index ``target`` the documents are then appended to
    it. Returns the scored rows. ``txwait.streaming.jobs.
    stream_frames_to_index`` does the same on a stream.
    """
    path = out_path or posixpath.join(run_dir(spark, "frames-to-index"), "frames")
    m = wait_model(spark, data_dir)[1]
    routed = route_scored_frames(read_table(spark, data_dir, "rpc_frames"), m, as_of)
    routed.write.partitionBy("outcome").parquet(path)
    scored = read_back(path, routed).filter(F.col("outcome") == "scored")
    if target:
        idx.write_documents(scored, target=target, options=options)
    return scored.select(*FRAME_SCORE_COLUMNS)


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

ESTIMATE_PENDING_WAITS_SQL = f"""
SELECT d."partition", d."offset", d.hash, d.value, d.gas_price, m.intercept + m.slope * d.gas_price AS expected_time
FROM ({DECODED_RECORDS_SQL}) d, ({WAIT_MODEL_SQL}) m WHERE d.reason IS NULL
"""

PREDICT_WAIT_SQL = f"""
SELECT "partition", "offset", hash, gas_price, expected_time FROM ({ESTIMATE_PENDING_WAITS_SQL}) e
"""
