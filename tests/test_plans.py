"""Plan shape of the scoring path: one narrow stage, native expressions, pruned scan."""

from __future__ import annotations

import json

from txwait.plans import scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(scoring.estimate_pending_waits(spark, small_dir))
    assert "Exchange" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_scoring_operators_are_one_codegen_stage(spark, small_dir):
    from txwait.operators import transactions as tx
    from txwait.operators.model import WaitModel
    from txwait.sources.tables import read_table

    scored = scoring.score(tx.decode_transactions(read_table(spark, small_dir, "tx_records")), WaitModel(-0.1, 9.0, 1))
    plan = _plan(scored)
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scoring_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(scoring.estimate_pending_waits(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "tx_records" in line]
    assert scan, plan
    assert "ReadSchema: struct<offset:bigint,partition:int,value:string>" in scan[0]


def test_frames_to_index_routes_every_frame_once(spark, small_dir, tmp_path):
    import json

    from conftest import frames_frame
    from txwait.sources.tables import read_table, table_path

    # Frames and transactions are made up for the test.
    data = str(tmp_path / "data")
    read_table(spark, small_dir, "training_snapshots").write.parquet(table_path(data, "training_snapshots"))
    good = {"hash": "0xa", "from": "0xf", "gasPrice": "0x4a817c800", "value": "0x0"}
    frames = [
        json.dumps({"id": 1, "result": good}),
        json.dumps({"id": 1, "result": dict(good, hash=None)}),
        json.dumps({"id": 1, "error": {"code": -1}}),
        "{bad",
        json.dumps({"params": {"result": "0xa"}}),
        json.dumps({"id": 1, "result": None}),
        json.dumps({"id": 1, "result": dict(good, hash="0xb", to=None)}),
    ]
    frames_frame(spark, frames).write.parquet(table_path(data, "rpc_frames"))
    out = str(tmp_path / "out")
    scored = {r["frame_no"]: r for r in scoring.frames_to_index(spark, data, out_path=out).collect()}
    assert sorted(scored) == [1, 7]
    assert scored[1]["gas_price"] == 20.0 and scored[7]["to"] is None
    written = spark.read.parquet(out)
    quarantined = {r["frame_no"]: r["reason"] for r in written.filter("outcome = 'quarantined'").collect()}
    assert quarantined == {2: "missing_hash", 3: "error", 4: "malformed"}
    docs = {r["frame_no"]: json.loads(r["doc"]) for r in written.filter("outcome = 'scored'").collect()}
    assert docs[1]["hash"] == "0xa" and "to" not in docs[7]


def test_new_snapshot_changes_the_next_prediction(spark, small_dir, tmp_path):
    """A made-up snapshot fetched after all others must be the one the next model is fitted on."""
    import datetime as dt

    from txwait.plans.training import wait_model

    snapshots = spark.read.parquet(f"{small_dir}/training_snapshots.parquet")
    snapshots.write.parquet(str(tmp_path / "training_snapshots.parquet"))
    before = wait_model(spark, str(tmp_path))
    body = json.dumps([{"gasprice": g, "expectedTime": 5000 - 3 * g} for g in range(1, 60)])
    spark.createDataFrame([(10**9, dt.datetime(2030, 1, 1), 200, body)], snapshots.schema).write.mode("append").parquet(
        str(tmp_path / "training_snapshots.parquet"))
    after = wait_model(spark, str(tmp_path))
    assert after[0] == 10**9 != before[0]
    assert after[1].intercept > before[1].intercept + 1000


def test_jobs_on_empty_tables(spark, small_dir, tmp_path):
    from txwait.plans import topic
    from txwait.streaming import jobs

    for name in ("tx_records", "rpc_frames", "training_snapshots"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table if name == "training_snapshots" else table.limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (topic.decode_transactions, scoring.frames_to_index, jobs.score_topic_to_index, jobs.ingest_frames_to_topic,
                jobs.stream_frames_to_index):
        assert job(spark, str(tmp_path)).collect() == []


def test_merging_again_into_the_same_folder_gives_the_same_index(spark, small_dir, tmp_path):
    from txwait.plans import index

    runs = [index.index_upsert_by_hash(spark, small_dir, "2026-10-06 00:00:00", base=str(tmp_path / "merges")) for _ in range(2)]
    assert runs[0].exceptAll(runs[1]).isEmpty() and runs[1].exceptAll(runs[0]).isEmpty()
