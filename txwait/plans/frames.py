"""Jobs over the JSON-RPC frame log: classify, extract, resolve, publish."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from txwait.operators import activity as act
from txwait.operators import frames as fr
from txwait.operators import resolve as rs
from txwait.plans.activity import UNIQUE_TRANSACTIONS_SQL, unique_transactions
from txwait.plans.topic import DECODED_RECORDS_SQL, records
from txwait.sources.tables import read_back, read_table, stream_table
from txwait.sources.topic import publish_records
from txwait.streaming import runner
from txwait.workspace import run_dir


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed frame log of a data folder."""
    return read_table(spark, data_dir, "rpc_frames")


def read_rpc_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log unchanged, with its declared schema."""
    return frames(spark, data_dir).select("frame_no", "received_at", "frame")


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """frame_no and kind (error, notification, result, other, malformed) of every frame."""
    return fr.classify_frames(frames(spark, data_dir))


def rpc_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error frames with code and message."""
    return fr.rpc_errors(frames(spark, data_dir))


def pending_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced pending hashes, repeats kept."""
    return fr.pending_hashes(frames(spark, data_dir))


def transaction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup responses holding a transaction object."""
    return fr.transaction_results(frames(spark, data_dir))


def malformed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined frames with the reason."""
    return fr.malformed_frames(frames(spark, data_dir))


def frame_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per hour and kind."""
    return fr.frame_kind_counts(frames(spark, data_dir))


def error_codes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error frames per code, with distinct messages and first/last time."""
    return fr.error_codes_summary(frames(spark, data_dir))


def lookups_due(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Announcements whose 30-second lookup delay has passed at ``as_of`` (now by default)."""
    return fr.lookups_due(frames(spark, data_dir), as_of)


def lookup_requests(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The eth_getTransactionByHash request of every due lookup."""
    return fr.lookup_requests(frames(spark, data_dir), as_of)


def unresolved_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced hashes no topic record carries."""
    return rs.unresolved_hashes(frames(spark, data_dir), records(spark, data_dir))


def resolve_announced_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each announcement with its transaction from the topic; unknown hashes give no row."""
    return rs.resolve_announced_hashes(frames(spark, data_dir), unique_transactions(spark, data_dir))


def lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from first announcement to first lookup response per hash."""
    return rs.lookup_latency(frames(spark, data_dir))


def announcement_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes announced more than once."""
    return rs.announcement_repeats(frames(spark, data_dir))


def announcement_to_index_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a hash's first announcement to the landing of its document in the index."""
    return rs.announcement_to_index_latency(
        frames(spark, data_dir), act.accepted_with_time(records(spark, data_dir)), read_table(spark, data_dir, "index_docs"))


def publish_transactions(spark: SparkSession, data_dir: str, path: str | None = None,
                         kafka_options: dict | None = None) -> DataFrame:
    """Write every lookup result as a keyless record to the topic; returns the records written.

    The frame log is read as a stream whose checkpoint lies in the folder
    ``path`` (default: fresh, under the checkpoint folder), so another run with
    the same folder publishes only frames that landed since. The records are
    kept in ``<path>/records``; with ``kafka_options`` they are sent from there,
    with their frame's number as a header, so readers recognise what a repeated
    micro-batch sends again.
    """
    base = path or run_dir(spark, "topic")
    out = posixpath.join(base, "records")
    pub = fr.published_transactions(stream_table(spark, data_dir, "rpc_frames"))

    def send(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(batch, out, batch_id)
        publish_records(read_back(runner.batch_folder(out, batch_id), batch), kafka_options=kafka_options)

    checkpoint = posixpath.join(base, "checkpoint")
    runner.await_completion(runner.foreach_batch_sink(pub, send, checkpoint) if kafka_options else runner.file_sink(pub, out, checkpoint))
    return runner.read_batches(out, spark.createDataFrame([], pub.schema)).select("key", "value")


def strict_frame_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every looked-up transaction, failing first on any error or malformed frame."""
    return fr.strict_published_transactions(frames(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

CLASSIFIED_FRAMES_SQL = """
SELECT frame_no, received_at, frame, valid, is_obj,
  CASE WHEN NOT is_obj THEN 'malformed'
       WHEN json_exists(frame, '$.error') THEN 'error'
       WHEN json_exists(frame, '$.params') THEN
            CASE WHEN coalesce(json_type(frame, '$.params.result'), '') = 'VARCHAR' THEN 'notification' ELSE 'malformed' END
       WHEN json_exists(frame, '$.result') THEN 'result'
       ELSE 'other' END AS kind
FROM (
  SELECT *, CASE WHEN valid THEN json_type(frame) = 'OBJECT' ELSE false END AS is_obj
  FROM (SELECT *, coalesce(json_valid(frame), false) AS valid FROM rpc_frames)
)
"""

READ_RPC_FRAMES_SQL = "SELECT frame_no, received_at, frame FROM rpc_frames"

CLASSIFY_FRAMES_SQL = f"SELECT frame_no, kind FROM ({CLASSIFIED_FRAMES_SQL}) c"

RPC_ERRORS_SQL = f"""
SELECT frame_no, received_at,
  CASE WHEN json_type(frame, '$.error.code') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(frame, '$.error.code') AS INTEGER) END AS code,
  json_extract_string(frame, '$.error.message') AS message
FROM ({CLASSIFIED_FRAMES_SQL}) c WHERE kind = 'error'
"""

PENDING_HASHES_SQL = f"""
SELECT frame_no, received_at,
  CASE WHEN json_type(frame, '$.params.subscription') = 'VARCHAR'
       THEN json_extract_string(frame, '$.params.subscription') END AS subscription,
  json_extract_string(frame, '$.params.result') AS hash
FROM ({CLASSIFIED_FRAMES_SQL}) c WHERE kind = 'notification'
"""

TRANSACTION_RESULTS_SQL = f"""
SELECT frame_no, received_at, CAST(json_extract(frame, '$.result') AS VARCHAR) AS result,
  CASE WHEN json_type(frame, '$.result.hash') = 'VARCHAR' THEN json_extract_string(frame, '$.result.hash') END AS hash
FROM ({CLASSIFIED_FRAMES_SQL}) c WHERE kind = 'result' AND json_type(frame, '$.result') = 'OBJECT'
"""

MALFORMED_FRAMES_SQL = f"""
SELECT frame_no, received_at, frame,
  CASE WHEN NOT valid THEN 'invalid_json' WHEN NOT is_obj THEN 'not_object'
       ELSE 'notification_result_not_string' END AS reason
FROM ({CLASSIFIED_FRAMES_SQL}) c WHERE kind = 'malformed'
"""

FRAME_KIND_COUNTS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, kind, count(*) AS frames
FROM ({CLASSIFIED_FRAMES_SQL}) c GROUP BY 1, 2
"""

ERROR_CODES_SUMMARY_SQL = f"""
SELECT code, count(*) AS frames, count(DISTINCT message) AS messages,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM ({RPC_ERRORS_SQL}) e GROUP BY code
"""

LOOKUPS_DUE_SQL = f"""
SELECT frame_no, hash, received_at + INTERVAL 30 SECOND AS due_at
FROM ({PENDING_HASHES_SQL}) p
WHERE received_at IS NOT NULL AND received_at + INTERVAL 30 SECOND <= now()
"""

ANNOUNCEMENT_REPEATS_SQL = f"""
SELECT lower(hash) AS hash, count(*) AS announcements, min(received_at) AS first_at, max(received_at) AS last_at
FROM ({PENDING_HASHES_SQL}) p GROUP BY lower(hash) HAVING count(*) >= 2
"""

LOOKUP_LATENCY_SQL = f"""
WITH ann AS (
  SELECT lower(hash) AS hash, min(received_at) AS announced_at
  FROM ({PENDING_HASHES_SQL}) p WHERE received_at IS NOT NULL GROUP BY 1
), res AS (
  SELECT lower(hash) AS hash, received_at AS answered_at
  FROM ({TRANSACTION_RESULTS_SQL}) r WHERE received_at IS NOT NULL AND hash IS NOT NULL
)
SELECT ann.hash, announced_at, min(answered_at) AS answered_at,
       epoch_us(min(answered_at) - announced_at) / 1e6 AS latency_seconds
FROM ann JOIN res ON ann.hash = res.hash AND answered_at >= announced_at
GROUP BY ann.hash, announced_at
"""

RESOLVE_ANNOUNCED_HASHES_SQL = f"""
SELECT p.frame_no, p.received_at, p.hash, u."from", u."to", u.value, u.gas_price
FROM ({PENDING_HASHES_SQL}) p JOIN ({UNIQUE_TRANSACTIONS_SQL}) u ON lower(p.hash) = u.lhash
"""

UNRESOLVED_HASHES_SQL = f"""
SELECT lower(hash) AS hash, count(*) AS announcements, min(received_at) AS first_received_at
FROM ({PENDING_HASHES_SQL}) p
WHERE lower(hash) NOT IN (
  SELECT lower(json_extract_string(value, '$.hash')) FROM tx_records
  WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.hash') = 'VARCHAR')
GROUP BY lower(hash)
"""

LOOKUP_REQUESTS_SQL = f"""
SELECT frame_no, hash,
       CAST(json_object('jsonrpc', '2.0', 'method', 'eth_getTransactionByHash', 'params', json_array(hash), 'id', 1)
            AS VARCHAR) AS request
FROM ({LOOKUPS_DUE_SQL}) d
"""

PUBLISH_TRANSACTIONS_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS "key", result AS value FROM ({TRANSACTION_RESULTS_SQL}) r
"""

ANNOUNCEMENT_TO_INDEX_LATENCY_SQL = f"""
WITH ann AS (
  SELECT lower(hash) AS hash, min(received_at) AS announced_at
  FROM ({PENDING_HASHES_SQL}) p WHERE received_at IS NOT NULL GROUP BY 1
), published AS (
  SELECT lower(hash) AS hash, min("timestamp") AS published_at
  FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL GROUP BY 1
), landed AS (
  SELECT lower(json_extract_string(doc, '$.hash')) AS hash, indexed_at
  FROM (SELECT * FROM index_docs WHERE json_valid(doc)) WHERE json_type(doc, '$.hash') = 'VARCHAR'
), first_landed AS (
  SELECT hash, announced_at, min(indexed_at) AS indexed_at
  FROM ann JOIN landed USING (hash) WHERE indexed_at >= announced_at GROUP BY ALL
)
SELECT hash, announced_at, published_at, indexed_at, epoch_us(indexed_at - announced_at) / 1e6 AS latency_seconds
FROM first_landed LEFT JOIN published USING (hash)
"""
