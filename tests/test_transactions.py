"""Topic records to decoded transactions: field access by name, validity and rejects."""

from __future__ import annotations

import json

import pytest

from conftest import records_frame
from txwait.operators import transactions as tx


def _tx(**fields):
    """A raw pending transaction as JSON text; every value is made up for the test."""
    base = {"blockHash": None, "blockNumber": None, "from": "0xAbC", "gas": "0x5208", "gasPrice": "0x4a817c800",
            "hash": "0xh1", "input": "0x", "nonce": "0x1", "to": "0xdef", "transactionIndex": None,
            "value": "0xde0b6b3a7640000", "v": "0x25", "r": "0x1", "s": "0x2"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_decode_by_name_with_extra_fields_and_nulls(spark):
    values = [
        _tx(),
        _tx(hash="0xh2", to=None),                      # contract creation, null to
        _tx(hash="0xh3", to=...),                       # to absent
        _tx(hash="0xh4", chainId="0x1", type="0x2", accessList=[]),  # typed transaction, extra keys
        _tx(hash="0xh5", blockNumber="0x10"),           # already mined: still scored
        _tx(),                                          # repeated delivery of 0xh1
        json.dumps(dict(reversed(list(json.loads(_tx(hash="0xh6")).items())))),  # other key order
    ]
    rows = {r["offset"]: r for r in tx.decode_transactions(records_frame(spark, values)).collect()}
    assert len(rows) == 7
    assert rows[0]["from"] == "0xAbC" and rows[0]["to"] == "0xdef"
    assert rows[0]["value"] == 1.0 and rows[0]["gas_price"] == 20.0
    assert rows[1]["to"] is None and rows[2]["to"] is None
    assert rows[3]["hash"] == "0xh4" and rows[3]["gas_price"] == 20.0
    assert rows[4]["hash"] == "0xh5"
    assert rows[5]["hash"] == rows[0]["hash"]
    assert rows[6]["hash"] == "0xh6" and rows[6]["value"] == 1.0


@pytest.mark.parametrize("value,reason", [
    (None, "null_value"),
    ("", "not_object"),
    ("{oops", "not_object"),
    ('"a string"', "not_object"),
    ("[1, 2]", "not_object"),
    ("null", "not_object"),
    (_tx(hash=None), "missing_hash"),
    (_tx(hash=...), "missing_hash"),
    (_tx(hash=7), "missing_hash"),
    (_tx(gasPrice="0x"), "bad_gas_price"),
    (_tx(gasPrice="0xzz12"), "bad_gas_price"),
    (_tx(gasPrice="4a817c800"), "bad_gas_price"),
    (_tx(gasPrice=None), "bad_gas_price"),
    (_tx(gasPrice=...), "bad_gas_price"),
    (_tx(gasPrice="0x8000000000000000"), "bad_gas_price"),
    (_tx(value=""), "bad_value"),
    (_tx(value=" 0x10"), "bad_value"),
    (_tx(value=None), "bad_value"),
    (_tx(value=...), "bad_value"),
    (_tx(value="0x" + "1" * 80), "bad_value"),
    (_tx(hash=None, gasPrice="0x"), "missing_hash"),   # first reason wins
])
def test_reject_reasons(spark, value, reason):
    recs = records_frame(spark, [value])
    rejects = tx.transaction_rejects(recs).collect()
    assert [(r["reason"], r["value"]) for r in rejects] == [(reason, value)]
    assert tx.decode_transactions(recs).count() == 0


def test_accepted_edge_values(spark):
    values = [_tx(gasPrice="0X1".replace("X", "x"), value="0x0"), _tx(hash="0xb", gasPrice="0x0004A817C800"),
              _tx(hash="0xc", value="0x" + "f" * 64)]
    rows = {r["offset"]: r for r in tx.decode_transactions(records_frame(spark, values)).collect()}
    assert rows[0]["gas_price"] == 0.0 and rows[0]["value"] == 0.0
    assert rows[1]["gas_price"] == 20.0
    assert rows[2]["value"] == pytest.approx((2**256 - 1) / 1e18, rel=1e-15)


def test_every_record_is_decoded_or_rejected_once(spark):
    values = [_tx(), None, "{", _tx(hash=None), _tx(hash="0x2", value="")]
    recs = records_frame(spark, values)
    ok = {r["offset"] for r in tx.decode_transactions(recs).collect()}
    bad = {r["offset"] for r in tx.transaction_rejects(recs).collect()}
    assert ok.isdisjoint(bad) and ok | bad == set(range(len(values)))


def test_empty_batch(spark):
    recs = records_frame(spark, []).limit(0)
    assert tx.decode_transactions(recs).count() == 0


def test_strict_mode_raises_with_location(spark):
    recs = records_frame(spark, [_tx(), _tx(hash="0x2", gasPrice="0x")], partition=3, start_offset=100)
    with pytest.raises(tx.RejectedRecordError, match="partition=3 offset=101 rejected: bad_gas_price"):
        tx.strict_decode_transactions(recs)
    assert tx.strict_decode_transactions(records_frame(spark, [_tx()])).count() == 1


def test_parse_and_prune_keep_text(spark):
    values = [_tx(gasPrice="0X4A817C800", value=" 0x1"), "{bad", None]
    recs = records_frame(spark, values)
    parsed = {r["offset"]: r for r in tx.parse_transactions(recs).collect()}
    assert parsed[0]["gasPrice"] == "0X4A817C800" and parsed[0]["value"] == " 0x1"
    assert parsed[0]["corrupt_record"] is None
    assert parsed[1]["hash"] is None and parsed[1]["corrupt_record"] == "{bad"
    assert parsed[2]["corrupt_record"] is None and parsed[2]["hash"] is None
    pruned = tx.prune_transactions(recs).collect()
    assert len(pruned) == 1 and set(pruned[0].asDict()) == {"partition", "offset", "from", "gasPrice", "hash", "to", "value"}


def test_decode_plan_is_one_narrow_stage(spark):
    recs = records_frame(spark, [_tx()])
    plan = tx.decode_transactions(recs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
