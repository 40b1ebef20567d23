"""Index documents: serialisation shapes, reading the index back, dedupe and upsert."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from txwait.operators import documents as docs
from txwait.schemas import INDEX_DOC

AS_OF = dt.datetime(2026, 10, 5, 12, 0, 0, 123000)


def _scored(spark):
    rows = [(0, 1, "0xf", "0xt", "0xh1", 1.05, 20.0, -3.5), (0, 2, "0xf", None, "0xh2", 0.0, 7.0, 12.25)]
    return spark.createDataFrame(rows, "partition int, offset long, from string, to string, hash string, "
                                       "value double, gas_price double, expected_time double")


def test_plain_and_legacy_documents(spark):
    s = docs.stamp_processing_time(_scored(spark), AS_OF)
    plain = {r["offset"]: json.loads(r["doc"]) for r in docs.index_documents(s).collect()}
    assert plain[1] == {"from": "0xf", "to": "0xt", "hash": "0xh1", "value": 1.05, "gas_price": 20.0,
                        "expected_time": -3.5, "timestamp": "2026-10-05T12:00:00.123Z"}
    assert "to" not in plain[2]
    legacy = {r["offset"]: json.loads(r["doc"]) for r in docs.index_documents(s, legacy_vector_gas_price=True).collect()}
    assert legacy[1]["gas_price"] == {"type": 1, "values": [20.0]}


def test_stamp_is_one_value_per_batch(spark):
    s = docs.stamp_processing_time(_scored(spark))
    assert s.select(F.countDistinct("timestamp")).first()[0] == 1


def _index(spark):
    # Documents as an index holds them; ids and hashes are made up for the test.
    d = [
        ("id-a", dt.datetime(2026, 10, 5, 1), {"from": "0x1", "to": "0x2", "hash": "0xh", "value": 1.5,
                                                "gas_price": {"type": 1, "values": [17.0]}, "expected_time": 3.0,
                                                "timestamp": "2026-10-05T00:59:00.000Z"}),
        ("id-b", dt.datetime(2026, 10, 5, 2), {"from": "0x1", "hash": "0xh", "value": 1.5, "gas_price": 17.0,
                                                "expected_time": -1.0, "timestamp": "2026-10-05T01:59:00.000Z"}),
        ("id-c", dt.datetime(2026, 10, 5, 2), {"from": "0x3", "hash": "0xk", "value": 0.0, "gas_price": 5.0,
                                                "expected_time": 8.0, "timestamp": "2026-10-05T01:30:00.000Z"}),
    ]
    return spark.createDataFrame([(i, t, json.dumps(doc)) for i, t, doc in d], INDEX_DOC)


def test_normalize_turns_vectors_into_numbers(spark):
    n = {r["doc_id"]: r for r in docs.normalize_documents(_index(spark)).collect()}
    assert n["id-a"]["gas_price"] == 17.0 and n["id-b"]["gas_price"] == 17.0
    assert n["id-b"]["to"] is None and n["id-a"]["to"] == "0x2"
    assert n["id-a"]["scored_at"] == dt.datetime(2026, 10, 5, 0, 59)


def test_dedupe_report_and_hourly_summary(spark):
    idx = _index(spark)
    kept = {r["hash"]: r for r in docs.dedupe_index_documents(idx).collect()}
    assert kept["0xh"]["doc_id"] == "id-b" and kept["0xh"]["dropped"] == 1 and kept["0xk"]["dropped"] == 0
    assert [r["doc_id"] for r in docs.dropped_index_documents(idx).collect()] == ["id-a"]
    rep = docs.index_duplicates_report(idx).collect()
    assert [(r["hash"], r["docs"], r["doc_ids"]) for r in rep] == [("0xh", 2, ["id-a", "id-b"])]
    hours = {r["hour"]: r for r in docs.hourly_wait_summary(idx).collect()}
    assert hours[dt.datetime(2026, 10, 5, 1)]["docs"] == 2 and hours[dt.datetime(2026, 10, 5, 1)]["negative"] == 1


def test_upsert_by_hash(spark):
    idx = _index(spark)
    new = spark.createDataFrame([("0xh", 1, 5, '{"hash":"0xh","n":2}'), ("0xh", 0, 9, '{"hash":"0xh","n":1}'),
                                 ("0xz", 0, 1, '{"hash":"0xz"}')], "hash string, partition int, offset long, doc string")
    m = {r["hash"]: r for r in docs.upsert_by_hash(idx, new).collect()}
    assert m["0xh"]["origin"] == "new" and json.loads(m["0xh"]["doc"]) == {"hash": "0xh", "n": 1}
    assert m["0xh"]["doc_id"] == "id-b"
    assert m["0xk"]["origin"] == "existing" and m["0xk"]["doc_id"] == "id-c"
    assert m["0xz"]["doc_id"] is None
    assert [r["doc_id"] for r in docs.superseded_documents(idx, docs.upsert_by_hash(idx, new)).collect()] == ["id-a"]


def test_documents_without_a_hash_are_never_deleted(spark):
    # Made-up documents: three lack a hash, two share one.
    rows = [(f"id-{i}", dt.datetime(2026, 10, 5, i), json.dumps({"from": "0x1"} | ({"hash": "0xh"} if i > 3 else {}))) for i in range(1, 6)]
    index = spark.createDataFrame(rows, INDEX_DOC)
    assert [r["doc_id"] for r in docs.dropped_index_documents(index).collect()] in (["id-4"], ["id-5"])
    assert [r["hash"] for r in docs.index_duplicates_report(index).collect()] == ["0xh"]
    new = spark.createDataFrame([("0xh", 0, 1, "new"), (None, 0, 2, "one"), (None, 0, 3, "two")], "hash string, partition int, offset long, doc string")
    merged = docs.upsert_by_hash(index, new)
    assert {r["doc_id"] for r in merged.collect()} >= {"id-1", "id-2", "id-3"} and merged.count() == 6
    assert [r["doc_id"] for r in docs.superseded_documents(index, merged).collect()] == ["id-4"]
