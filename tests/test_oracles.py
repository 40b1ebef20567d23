"""The batch jobs against DuckDB statements of what they return, on the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pandas as pd
import pytest

from txwait.plans import activity, frames, index, mining, scoring, topic, training

TABLES = ("tx_records", "rpc_frames", "training_snapshots", "index_docs", "mined_transactions")

# (job, statement, columns holding JSON text)
CASES = {
    "message_values": (topic.message_values, topic.MESSAGE_VALUES_SQL, ()),
    "read_transaction_topic": (topic.read_transaction_topic, topic.READ_TRANSACTION_TOPIC_SQL, ()),
    "decode_transactions": (topic.decode_transactions, topic.DECODE_TRANSACTIONS_SQL, ()),
    "transaction_rejects": (topic.transaction_rejects, topic.TRANSACTION_REJECTS_SQL, ()),
    "dedupe_transactions": (activity.dedupe_transactions, activity.DEDUPE_TRANSACTIONS_SQL, ()),
    "duplicate_deliveries": (activity.duplicate_deliveries, activity.DUPLICATE_DELIVERIES_SQL, ()),
    "sender_activity": (activity.sender_activity, activity.SENDER_ACTIVITY_SQL, ()),
    "top_senders": (activity.top_senders, activity.TOP_SENDERS_SQL, ()),
    "top_recipients": (activity.top_recipients, activity.TOP_RECIPIENTS_SQL, ()),
    "contract_creations": (activity.contract_creations, activity.CONTRACT_CREATIONS_SQL, ()),
    "gas_price_histogram": (activity.gas_price_histogram, activity.GAS_PRICE_HISTOGRAM_SQL, ()),
    "hourly_gas_price_stats": (activity.hourly_gas_price_stats, activity.HOURLY_GAS_PRICE_STATS_SQL, ()),
    "mined_at_lookup": (activity.mined_at_lookup, activity.MINED_AT_LOOKUP_SQL, ()),
    "late_records": (activity.late_records, activity.LATE_RECORDS_SQL, ()),
    "partition_offset_summary": (activity.partition_offset_summary, activity.PARTITION_OFFSET_SUMMARY_SQL, ()),
    "read_rpc_frames": (frames.read_rpc_frames, frames.READ_RPC_FRAMES_SQL, ()),
    "classify_frames": (frames.classify_frames, frames.CLASSIFY_FRAMES_SQL, ()),
    "rpc_errors": (frames.rpc_errors, frames.RPC_ERRORS_SQL, ()),
    "pending_hashes": (frames.pending_hashes, frames.PENDING_HASHES_SQL, ()),
    "transaction_results": (frames.transaction_results, frames.TRANSACTION_RESULTS_SQL, ("result",)),
    "malformed_frames": (frames.malformed_frames, frames.MALFORMED_FRAMES_SQL, ()),
    "frame_kind_counts": (frames.frame_kind_counts, frames.FRAME_KIND_COUNTS_SQL, ()),
    "error_codes_summary": (frames.error_codes_summary, frames.ERROR_CODES_SUMMARY_SQL, ()),
    "lookups_due": (frames.lookups_due, frames.LOOKUPS_DUE_SQL, ()),
    "announcement_repeats": (frames.announcement_repeats, frames.ANNOUNCEMENT_REPEATS_SQL, ()),
    "lookup_latency": (frames.lookup_latency, frames.LOOKUP_LATENCY_SQL, ()),
    "resolve_announced_hashes": (frames.resolve_announced_hashes, frames.RESOLVE_ANNOUNCED_HASHES_SQL, ()),
    "unresolved_hashes": (frames.unresolved_hashes, frames.UNRESOLVED_HASHES_SQL, ()),
    "normalize_legacy_documents": (index.normalize_legacy_documents, index.NORMALIZED_DOCUMENTS_SQL, ()),
    "dedupe_index_documents": (index.dedupe_index_documents, index.DEDUPE_INDEX_DOCUMENTS_SQL, ()),
    "index_duplicates_report": (index.index_duplicates_report, index.INDEX_DUPLICATES_REPORT_SQL, ()),
    "hourly_wait_summary": (index.hourly_wait_summary, index.HOURLY_WAIT_SUMMARY_SQL, ()),
    "ingest_training_snapshots": (training.ingest_training_snapshots, training.INGEST_TRAINING_SNAPSHOTS_SQL, ()),
    "training_rejects": (training.training_rejects, training.TRAINING_REJECTS_SQL, ()),
    "snapshot_quality": (training.snapshot_quality, training.SNAPSHOT_QUALITY_SQL, ()),
    "fit_model_per_snapshot": (training.fit_model_per_snapshot, training.FIT_MODEL_PER_SNAPSHOT_SQL, ()),
    "read_training_table": (training.read_training_table, training.READ_TRAINING_TABLE_SQL, ()),
    "assemble_features": (training.assemble_features, training.ASSEMBLE_FEATURES_SQL, ()),
    "fit_wait_model": (training.fit_wait_model, training.FIT_WAIT_MODEL_SQL, ()),
    "model_metrics": (training.model_metrics, training.MODEL_METRICS_SQL, ()),
    "training_predictions": (training.training_predictions, training.TRAINING_PREDICTIONS_SQL, ()),
    "train_wait_model": (training.train_wait_model, training.TRAIN_WAIT_MODEL_SQL, ()),
    "estimate_pending_waits": (scoring.estimate_pending_waits, scoring.ESTIMATE_PENDING_WAITS_SQL, ()),
    "predict_wait": (scoring.predict_wait, scoring.PREDICT_WAIT_SQL, ()),
    "prune_transactions": (topic.prune_transactions, topic.PRUNE_TRANSACTIONS_SQL, ()),
    "parse_transactions": (topic.parse_transactions, topic.PARSE_TRANSACTIONS_SQL, ()),
    "gas_price_gwei": (topic.gas_price_gwei, topic.GAS_PRICE_GWEI_SQL, ()),
    "gas_price_exact_gwei": (topic.gas_price_exact_gwei, topic.GAS_PRICE_EXACT_GWEI_SQL, ()),
    "value_eth": (topic.value_eth, topic.VALUE_ETH_SQL, ()),
    "lookup_requests": (frames.lookup_requests, frames.LOOKUP_REQUESTS_SQL, ("request",)),
    "publish_transactions": (frames.publish_transactions, frames.PUBLISH_TRANSACTIONS_SQL, ("value",)),
    "announcement_to_index_latency": (frames.announcement_to_index_latency,
                                      frames.ANNOUNCEMENT_TO_INDEX_LATENCY_SQL, ()),
    "wait_prediction_error": (mining.wait_prediction_error, mining.WAIT_PREDICTION_ERROR_SQL, ()),
    "overdue_transactions": (mining.overdue_transactions, mining.OVERDUE_TRANSACTIONS_SQL, ()),
    "mempool_backlog": (mining.mempool_backlog, mining.MEMPOOL_BACKLOG_SQL, ()),
    "recommend_gas_price": (mining.recommend_gas_price, mining.RECOMMEND_GAS_PRICE_SQL, ()),
    "replaced_transactions": (mining.replaced_transactions, mining.REPLACED_TRANSACTIONS_SQL, ()),
    "train_on_mined_waits": (mining.train_on_mined_waits, mining.TRAIN_ON_MINED_WAITS_SQL, ()),
    "backtest_model_refresh": (mining.backtest_model_refresh, mining.BACKTEST_MODEL_REFRESH_SQL, ()),
    "repair_legacy_documents": (mining.repair_legacy_documents, mining.REPAIR_LEGACY_DOCUMENTS_SQL, ()),
}


def _norm(v, is_json: bool):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if is_json:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records, columns, json_cols):
    rows = (tuple(_norm(r[c], c in json_cols) for c in columns) for r in records)
    return sorted(rows, key=lambda row: repr([f"{v:.6g}" if isinstance(v, float) else v for v in row]))


def _same(a, b) -> bool:
    """Equal, or both floating-point numbers that differ by summation order at most."""
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, folder, duck, name):
    job, sql, json_cols = CASES[name]
    df = job(spark, folder)
    columns = df.columns
    got = _rows([r.asDict() for r in df.collect()], columns, json_cols)
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, name
    exp = _rows([dict(zip(names, r)) for r in res.fetchall()], columns, json_cols)
    assert len(got) == len(exp), name
    assert [(g, e) for g, e in zip(got, exp) if not all(map(_same, g, e))] == [], name
