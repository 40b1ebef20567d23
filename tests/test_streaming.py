"""Streaming jobs: stream equals batch, exactly-once restarts, bounded-state operators."""

from __future__ import annotations

import json
import posixpath
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import frames_frame, records_frame
from txwait.operators import activity as act
from txwait.operators import frames as fr
from txwait.operators import topic_health as th
from txwait.operators import transactions as tx
from txwait.plans import frames
from txwait.sources.tables import read_table, table_path
from txwait.streaming import jobs, runner

# Transactions and hashes below are made up for the test.


def _land(df, path, slices):
    """Write ``df`` as ``slices`` files in order of ``offset``/``frame_no``, oldest first."""
    order = "offset" if "offset" in df.columns else "frame_no"
    pdf = df.toPandas().sort_values(order)
    size = -(-len(pdf) // slices)
    for i in range(slices):
        part = pdf.iloc[i * size:(i + 1) * size]
        if len(part):
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(path)
            time.sleep(1.05)


def _tx_values(n, seed=1):
    import random

    rng = random.Random(seed)
    vals = []
    for i in range(n):
        vals.append(json.dumps({"from": f"0xs{i % 7}", "hash": f"0x{rng.randrange(n // 2):x}",
                                "gasPrice": hex(rng.randrange(1, 90) * 10**9), "value": hex(rng.randrange(10**19)),
                                "to": None if i % 9 == 0 else "0xr"}))
    return vals + [None, "{"]


@pytest.fixture()
def data_dir(spark, tmp_path, small_dir):
    d = str(tmp_path / "data")
    read_table(spark, small_dir, "training_snapshots").write.parquet(table_path(d, "training_snapshots"))
    return d


def test_classify_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, tmp_path):
    frames = frames_frame(spark, ['{"params":{"result":"0x1"}}', "{bad", '{"id":1,"result":{"hash":"0x1"}}',
                                  '{"error":{"code":1}}', '{"id":1}'] * 4)
    _land(frames, table_path(data_dir, "rpc_frames"), 3)
    base = str(tmp_path / "run")
    got = jobs.stream_classify_frames(spark, data_dir, base=base).collect()
    again = jobs.stream_classify_frames(spark, data_dir, base=base).collect()
    exp = fr.classify_frames(read_table(spark, data_dir, "rpc_frames")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp)) == sorted(map(tuple, again))


def test_restart_scoring_indexes_each_record_once(spark, data_dir, tmp_path):
    recs = records_frame(spark, _tx_values(60))
    _land(recs, table_path(data_dir, "tx_records"), 4)
    out = jobs.restart_scoring_after_stop(spark, data_dir, base=str(tmp_path / "run"))
    keys = [(r["partition"], r["offset"]) for r in out.collect()]
    exp = [(r["partition"], r["offset"]) for r in tx.decode_transactions(read_table(spark, data_dir, "tx_records")).collect()]
    assert len(keys) == len(set(keys)) and sorted(keys) == sorted(exp)
    assert out.select(F.countDistinct("timestamp")).first()[0] >= 1
    written = spark.read.parquet(posixpath.join(str(tmp_path / "run"), "documents"))
    rejected = written.filter(F.col("outcome") == "rejected").collect()
    assert sorted(r["reason"] for r in rejected) == ["not_object", "null_value"]


def test_dedupe_stream_keeps_late_first_copies(spark, data_dir, tmp_path):
    base = pd.Timestamp("2026-10-05 00:00:00")
    vals, times = [], []
    for i in range(30):  # hash i at minute 2*i, a copy 3 minutes later
        vals += [json.dumps({"hash": f"0xA{i}", "gasPrice": "0x1", "value": "0x0"})] * 2
        times += [base + pd.Timedelta(minutes=2 * i), base + pd.Timedelta(minutes=2 * i + 3)]
    vals.append(json.dumps({"hash": "0xlate", "gasPrice": "0x1", "value": "0x0"}))  # an hour behind
    times.append(base)
    pdf = records_frame(spark, vals).toPandas()
    pdf["timestamp"] = times
    recs = spark.createDataFrame(pdf, records_frame(spark, []).schema)
    _land(recs, table_path(data_dir, "tx_records"), 3)
    got = jobs.stream_dedupe_by_hash(spark, data_dir, base=str(tmp_path / "run")).collect()
    hashes = [r["hash"] for r in got]
    assert set(hashes) == {f"0xa{i}" for i in range(30)} | {"0xlate"}
    assert len(hashes) == len(set(hashes))


def test_late_records_stream_equals_batch(spark, data_dir, tmp_path):
    pdf = records_frame(spark, ["{}"] * 90, step_s=60).toPandas()
    for i in (10, 40, 41, 75):
        pdf.loc[i, "timestamp"] -= pd.Timedelta(minutes=30)
    recs = spark.createDataFrame(pdf, records_frame(spark, []).schema)
    _land(recs, table_path(data_dir, "tx_records"), 3)
    got = {(r["partition"], r["offset"]): r["lateness_seconds"]
           for r in jobs.stream_late_records(spark, data_dir, base=str(tmp_path / "run"), max_per_trigger=1).collect()}
    exp = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in th.late_records(recs).collect()}
    assert got == exp and len(exp) == 4


def test_stream_stream_pairs_are_true_pairs(spark, data_dir, tmp_path):
    ann = frames_frame(spark, [f'{{"params":{{"result":"0xH{i}"}}}}' for i in range(20)], step_s=30)
    _land(ann, table_path(data_dir, "rpc_frames"), 2)
    pdf = records_frame(spark, [json.dumps({"hash": f"0xh{i}", "gasPrice": "0x1", "value": "0x0"})
                                for i in range(20)]).toPandas()
    pdf["timestamp"] = [pd.Timestamp("2026-10-05") + pd.Timedelta(seconds=30 * i + (40 if i % 5 else 900))
                        for i in range(20)]
    _land(spark.createDataFrame(pdf, records_frame(spark, []).schema), table_path(data_dir, "tx_records"), 2)
    pairs = jobs.stream_stream_resolve_hashes(spark, data_dir, base=str(tmp_path / "run")).collect()
    assert {r["hash"] for r in pairs} == {f"0xH{i}" for i in range(20) if i % 5}
    assert all(0 <= r["lag_seconds"] <= 600 for r in pairs)


def test_score_stream_matches_batch_scoring(spark, data_dir, tmp_path):
    recs = records_frame(spark, _tx_values(40, seed=9))
    _land(recs, table_path(data_dir, "tx_records"), 2)
    got = {r["offset"]: r for r in jobs.score_topic_to_index(spark, data_dir, base=str(tmp_path / "run")).collect()}
    exp = {r["offset"]: r for r in act.accepted_with_time(read_table(spark, data_dir, "tx_records")).collect()}
    assert set(got) == set(exp)
    for k, r in exp.items():
        assert got[k]["gas_price"] == r["gas_price"] and got[k]["value"] == r["value"]


def test_frames_to_index_stream_equals_batch(spark, data_dir, tmp_path):
    from txwait.plans import scoring

    frames = frames_frame(spark, [
        json.dumps({"id": 1, "result": {"hash": f"0x{i}", "gasPrice": hex(i * 10**9), "value": "0x0"}})
        for i in range(12)] + ['{"error":{"code":-1}}', "{bad", '{"params":{"result":"0x1"}}'])
    _land(frames, table_path(data_dir, "rpc_frames"), 3)
    got = jobs.stream_frames_to_index(spark, data_dir, base=str(tmp_path / "run"))
    exp = scoring.frames_to_index(spark, data_dir, out_path=str(tmp_path / "batch"))
    cols = ["frame_no", "hash", "gas_price", "expected_time"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, exp.select(cols).collect()))
    quarantined = spark.read.parquet(str(tmp_path / "run" / "frames")).filter("outcome = 'quarantined'").count()
    assert quarantined == 2


def test_lookups_are_held_until_due_and_come_out_once(spark, data_dir, tmp_path):
    import datetime as dt

    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ages = [100, 40, 20, 18, 16]  # seconds since the announcement; lookups are due after 30
    frames = frames_frame(spark, [json.dumps({"params": {"result": f"0x{a}"}}) for a in ages]).toPandas()
    frames["received_at"] = [pd.Timestamp(now - dt.timedelta(seconds=a)) for a in ages]
    frames = spark.createDataFrame(frames, "frame_no long, received_at timestamp, frame string")
    frames.coalesce(1).write.parquet(table_path(data_dir, "rpc_frames"))
    base = str(tmp_path / "run")
    got = jobs.stream_lookups_due(spark, data_dir, base=base)
    assert sorted(r["hash"] for r in got.collect()) == sorted(f"0x{a}" for a in ages)
    written = got.select("hash", "due_at", F.col("_metadata.file_modification_time").alias("written")).collect()
    assert all(r["written"] >= r["due_at"] for r in written)
    assert jobs.stream_lookups_due(spark, data_dir, base=base).count() == len(ages)  # a restart adds nothing


@pytest.fixture()
def indexed(monkeypatch):
    """Hashes of the documents sent to an index, which the test stands in for."""
    sent = []
    monkeypatch.setattr(jobs.idx, "write_documents", lambda rows, target, options=None: sent.extend(
        json.loads(r["doc"])["hash"] for r in rows.collect()))
    return sent


def test_scores_sent_to_an_index_are_returned(spark, data_dir, tmp_path, indexed):
    _land(records_frame(spark, _tx_values(20)), table_path(data_dir, "tx_records"), 2)
    base = str(tmp_path / "run")
    got = jobs.score_topic_to_index(spark, data_dir, target="waits", base=base).collect()
    assert len(got) == 20 and sorted(indexed) == sorted(r["hash"] for r in got)
    assert spark.read.parquet(posixpath.join(base, "documents")).filter("outcome = 'rejected'").count() == 2


def test_frame_scores_sent_to_an_index_are_returned(spark, data_dir, tmp_path, indexed):
    frames_frame(spark, ['{"result":{"hash":"0x1","gasPrice":"0x1","value":"0x0"}}', "{bad"]).write.parquet(
        table_path(data_dir, "rpc_frames"))
    got = jobs.stream_frames_to_index(spark, data_dir, target="waits", base=str(tmp_path / "run")).collect()
    assert [r["hash"] for r in got] == indexed == ["0x1"]


def test_replayed_batch_is_written_once(spark, tmp_path):
    for _ in range(2):
        runner.append_batch(spark.range(3), str(tmp_path / "out"), 7)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_publishing_again_adds_only_new_frames(spark, data_dir, tmp_path):
    def land(*hashes):
        frames_frame(spark, [json.dumps({"result": {"hash": h}}) for h in hashes]).write.mode("append").parquet(
            table_path(data_dir, "rpc_frames"))
        records = frames.publish_transactions(spark, data_dir, path=str(tmp_path / "topic"))
        return sorted(json.loads(r["value"])["hash"] for r in records.collect())

    assert land("0x1", "0x2") == ["0x1", "0x2"]
    assert land("0x3") == ["0x1", "0x2", "0x3"]
