"""Routing JSON-RPC frames by key presence, and the tables built from them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import frames_frame
from txwait.operators import frames as fr

# Frames as a node would send them; the hashes and codes are made up for the test.
CASES = [
    ('{"id":1,"result":"0xsub"}', "result"),
    ('{"params":{"result":"0xab"}}', "notification"),
    ('{"id":1,"result":{"hash":"0x1"}}', "result"),
    ('{"id":1,"result":null}', "result"),
    ('{"id":1,"result":"{\\"a\\":1}"}', "result"),
    ('{"id":1,"error":{"code":-32005,"message":"x"}}', "error"),
    ('{"error":null,"result":{"hash":"0x1"}}', "error"),
    ('{"params":{"result":{"number":"0x1"}}}', "malformed"),
    ('{"id":1}', "other"),
    ("{oops", "malformed"),
    ("", "malformed"),
    ("[1]", "malformed"),
    ('"text"', "malformed"),
    ('{"Error":{"code":1},"Result":1}', "other"),
    ('{"params":{"subscription":"0xs"}}', "malformed"),
]


def test_classify_cases(spark):
    f = frames_frame(spark, [c for c, _ in CASES])
    kinds = {r["frame_no"]: r["kind"] for r in fr.classify_frames(f).collect()}
    assert [kinds[i + 1] for i in range(len(CASES))] == [k for _, k in CASES]


def test_errors_codes_and_messages(spark):
    f = frames_frame(spark, [
        '{"id":1,"error":{"code":-32005,"message":"límite excedido"}}',
        '{"error":null,"result":{}}',
        '{"error":{"code":"12","message":5}}',
        '{"error":{"code":1.5}}',
        '{"error":[1]}',
    ])
    rows = {r["frame_no"]: r for r in fr.rpc_errors(f).collect()}
    assert rows[1]["code"] == -32005 and rows[1]["message"] == "límite excedido"
    assert rows[2]["code"] is None and rows[2]["message"] is None
    assert rows[3]["code"] is None and rows[3]["message"] == "5"
    assert rows[4]["code"] is None and rows[5]["code"] is None


def test_pending_hashes_results_and_quarantine(spark):
    f = frames_frame(spark, [c for c, _ in CASES] + ['{"params":{"result":"0xab","subscription":"0xs"}}'])
    hashes = fr.pending_hashes(f).collect()
    assert [(h["frame_no"], h["hash"], h["subscription"]) for h in hashes] == [(2, "0xab", None), (16, "0xab", "0xs")]
    results = fr.transaction_results(f).collect()
    assert [r["frame_no"] for r in results] == [3]
    assert json.loads(results[0]["result"]) == {"hash": "0x1"} and results[0]["hash"] == "0x1"
    q = {r["frame_no"]: r["reason"] for r in fr.malformed_frames(f).collect()}
    assert q == {8: "notification_result_not_string", 10: "invalid_json", 11: "invalid_json",
                 12: "not_object", 13: "not_object", 15: "notification_result_not_string"}
    pub = fr.published_transactions(f).collect()
    assert [(p["frame_no"], p["key"]) for p in pub] == [(3, None)]


def test_lookups_due_exactly_thirty_seconds(spark):
    f = frames_frame(spark, ['{"params":{"result":"0xa"}}', '{"params":{"result":"0xb"}}',
                             '{"params":{"result":"0xa"}}'], step_s=10)
    as_of = dt.datetime(2026, 10, 5, 0, 0, 40)  # first due at :30, second at :40, third at :50
    due = fr.lookups_due(f, as_of).orderBy("frame_no").collect()
    assert [(d["frame_no"], d["due_at"]) for d in due] == [
        (1, dt.datetime(2026, 10, 5, 0, 0, 30)), (2, dt.datetime(2026, 10, 5, 0, 0, 40))]
    reqs = fr.lookup_requests(f).orderBy("frame_no").collect()
    assert len(reqs) == 3
    assert json.loads(reqs[0]["request"]) == {
        "jsonrpc": "2.0", "method": "eth_getTransactionByHash", "params": ["0xa"], "id": 1}


def test_strict_ingest_names_first_bad_frame(spark):
    import pytest

    f = frames_frame(spark, ['{"id":1,"result":{"hash":"0x1"}}', "{bad", '{"error":{"code":-1}}'])
    with pytest.raises(fr.FrameIngestError, match="frame 2 is malformed"):
        fr.strict_published_transactions(f)
    g = frames_frame(spark, ['{"id":1,"result":{"hash":"0x1"}}', '{"error":{"code":-7}}'])
    with pytest.raises(fr.FrameIngestError, match="frame 2 is error with code -7"):
        fr.strict_published_transactions(g)


def test_hours_are_utc_whatever_the_session_zone(spark):
    f = frames_frame(spark, ['{"id":1}'] * 3, start_ts="2026-10-05 10:59:00", step_s=30)
    utc = sorted((r["hour"], r["frames"]) for r in fr.frame_kind_counts(f).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a zone with a half-hour offset
    try:
        shifted = fr.frame_kind_counts(f).select(
            F.unix_micros("hour").alias("us"), "frames").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == [(dt.datetime(2026, 10, 5, 10), 2), (dt.datetime(2026, 10, 5, 11), 1)]
    assert sorted((r["us"] % 3_600_000_000, r["frames"]) for r in shifted) == [(0, 1), (0, 2)]


def test_text_after_a_value_is_malformed(spark):
    frames = frames_frame(spark, ['{"id":1} junk', '{"id":1},{"id":2}', '{"id":1}],[2', '{"id":1}', ' {"id":1}\n', "", '{"a":[1,2]} 0'])
    kinds = [r["kind"] for r in fr.classify_frames(frames).orderBy("frame_no").collect()]
    assert kinds == ["malformed"] * 3 + ["other"] * 2 + ["malformed"] * 2


def test_a_repeated_key_keeps_its_last_value(spark):
    f = frames_frame(spark, ['{"result":{"a":1},"x":1,"x":2}', '{"result":null,"result":{"hash":"0x1","hash":"0x2"}}', '{"error":1,"error":null}', '{"x":1,"x"'])
    assert [r["kind"] for r in fr.classify_frames(f).orderBy("frame_no").collect()] == ["result", "result", "error", "malformed"]
    assert sorted(r["value"] for r in fr.published_transactions(f).collect()) == ['{"a":1}', '{"hash":"0x2"}']
