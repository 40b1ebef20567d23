"""Streaming jobs over the landed tables against DuckDB statements of their results."""

from __future__ import annotations

import duckdb
import pytest

from test_oracles import TABLES, _rows, _same
from txwait.streaming import jobs

CASES = {
    "stream_classify_frames": (jobs.stream_classify_frames, jobs.STREAM_CLASSIFY_FRAMES_SQL, ()),
    "stream_resolve_hashes": (jobs.stream_resolve_hashes, jobs.STREAM_RESOLVE_HASHES_SQL, ()),
    "stream_late_records": (jobs.stream_late_records, jobs.STREAM_LATE_RECORDS_SQL, ()),
    "stream_dedupe_by_hash": (jobs.stream_dedupe_by_hash, jobs.STREAM_DEDUPE_BY_HASH_SQL, ()),
    "stream_lookups_due": (jobs.stream_lookups_due, jobs.STREAM_LOOKUPS_DUE_SQL, ("request",)),
    "stream_frame_kind_counts": (jobs.stream_frame_kind_counts, jobs.STREAM_FRAME_KIND_COUNTS_SQL, ()),
    "stream_stream_resolve_hashes": (jobs.stream_stream_resolve_hashes, jobs.STREAM_STREAM_RESOLVE_HASHES_SQL, ()),
    "stream_gas_price_windows": (jobs.stream_gas_price_windows, jobs.STREAM_GAS_PRICE_WINDOWS_SQL, ()),
    "ingest_frames_to_topic": (jobs.ingest_frames_to_topic, jobs.INGEST_FRAMES_TO_TOPIC_SQL, ("value",)),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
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
def test_stream_job_matches_statement(spark, folder, duck, name):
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
