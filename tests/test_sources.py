"""Sources and sinks: streaming a single landed file, the offline index and topic folders."""

from __future__ import annotations

import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import records_frame
from txwait.cli import find_job
from txwait.plans import mining, scoring
from txwait.plans.topic import read_transaction_topic
from txwait.schemas import TOPIC_RECORD
from txwait.sources import index as idx
from txwait.sources.tables import read_stream, read_table
from txwait.sources.topic import first_sent, publish_records, read_topic, read_topic_stream, with_headers


def test_stream_a_single_parquet_file(spark, tmp_path):
    recs = records_frame(spark, ['{"hash":"0x1"}', None, "{"])
    recs.coalesce(1).write.parquet(str(tmp_path / "t"))
    part = glob.glob(str(tmp_path / "t" / "part-*.parquet"))[0]
    q = (read_stream(spark, part, TOPIC_RECORD).writeStream.format("memory").queryName("single_file")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM single_file").collect()
    assert sorted((r["offset"], r["value"]) for r in got) == [(0, '{"hash":"0x1"}'), (1, None), (2, "{")]


def test_topic_batch_and_stream_read_alike(spark, tmp_path):
    recs = records_frame(spark, ['{"a":1}', "x"], partition=2)
    recs.write.parquet(str(tmp_path / "topic"))
    batch = read_topic(spark, str(tmp_path / "topic"))
    assert batch.columns == ["partition", "offset", "timestamp", "key", "value"]
    q = (read_topic_stream(spark, str(tmp_path / "topic")).writeStream.format("memory").queryName("topic_stream")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(map(tuple, spark.sql("SELECT * FROM topic_stream").collect())) == sorted(map(tuple, batch.collect()))


def test_offline_index_and_topic_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(0, 1, '{"hash":"0x1","gas_price":2.0}'), (0, 1, '{"hash":"0x1","gas_price":2.0}')],
                                 "partition int, offset long, doc string")
    idx.write_documents(docs, path=str(tmp_path / "index"))
    back = idx.read_offline_index(spark, str(tmp_path / "index")).collect()
    assert len(back) == 2 and all(json.loads(r["doc"])["hash"] == "0x1" for r in back)  # no ids: both kept
    idx.delete_documents(spark.createDataFrame([("id-1",)], "doc_id string"), path=str(tmp_path / "tomb"))
    assert spark.read.json(str(tmp_path / "tomb")).filter(F.col("deleted")).count() == 1
    records = spark.createDataFrame([(None, '{"hash":"0x1"}')], "key string, value string")
    publish_records(records, path=str(tmp_path / "out-topic"))
    publish_records(records, path=str(tmp_path / "out-topic"))
    assert spark.read.parquet(str(tmp_path / "out-topic")).count() == 2


def test_unreachable_index_falls_back_to_folder(spark, tmp_path):
    docs = spark.createDataFrame([(0, 1, '{"hash":"0x1"}')], "partition int, offset long, doc string")
    where = idx.write_documents(docs, target="eth-waits", path=str(tmp_path / "fallback"))
    assert where == "folder"
    assert idx.read_offline_index(spark, str(tmp_path / "fallback")).count() == 1


def test_a_write_that_fails_halfway_is_not_diverted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(idx, "ES_FORMAT", "parquet")
    taken = tmp_path / "taken"
    taken.write_text("a file where the index should be")
    docs = spark.createDataFrame([(0, 1, "{}")], "partition int, offset long, doc string")
    with pytest.raises(Exception):
        idx.write_documents(docs, target=str(taken), path=str(tmp_path / "fallback"))
    assert not (tmp_path / "fallback").exists()


def _as_received(spark, sent, path):
    """What Kafka's source would give of records sent in several attempts, as a table."""
    for attempt, rows in enumerate(sent):
        with_headers(spark.createDataFrame(rows, "frame_no long, key string, value string")).select(
            F.lit(attempt % 2).alias("partition"), (F.monotonically_increasing_id() + 10 * attempt).alias("offset"),
            F.timestamp_seconds(F.lit(1_000 + attempt)).alias("timestamp"), F.col("key").cast("binary"), F.col("value").cast("binary"),
            "headers").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def test_records_sent_again_are_read_once(spark, tmp_path):
    batch = [(1, None, "a"), (2, None, "a"), (3, None, "b")]
    topic = _as_received(spark, [batch[:2], batch, [(4, None, "c")]], str(tmp_path / "topic"))
    # a record of another producer has no such header
    other = topic.limit(1).withColumns({"headers": F.lit(None).cast(topic.schema["headers"].dataType), "offset": F.lit(99), "value": F.lit(b"other")})
    got = first_sent(topic.unionByName(other).unionByName(other.withColumn("offset", F.lit(100)))).collect()
    assert sorted(r["value"] for r in got) == ["a", "a", "b", "c", "other", "other"]
    assert {r["timestamp"].timestamp() for r in got if r["value"] == "a"} == {1000.0}  # the first copy stays
    stream = first_sent(spark.readStream.schema(topic.schema).parquet(str(tmp_path / "topic")), "1 hour")
    query = stream.writeStream.format("memory").queryName("sent_once").option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r["value"] for r in spark.table("sent_once").collect()) == ["a", "a", "b", "c"]


def test_a_subscription_returns_what_is_new(spark, tmp_path):
    def land(*values, at):
        records_frame(spark, list(values), start_offset=at).write.mode("append").parquet(str(tmp_path / "tx_records.parquet"))
        return sorted(r["value"] for r in read_transaction_topic(spark, str(tmp_path), subscription=str(tmp_path / "mine")).collect())

    assert land("a", "b", at=0) == ["a", "b"]
    assert land("c", at=2) == ["c"]
    assert read_transaction_topic(spark, str(tmp_path), subscription=str(tmp_path / "mine")).count() == 0
    assert read_transaction_topic(spark, str(tmp_path)).count() == 3


def test_documents_returned_are_those_sent(spark, small_dir, tmp_path, monkeypatch):
    # made-up transactions; the topic grows while the documents are on their way to the index
    def land(n):
        values = [json.dumps({"hash": f"0x{n + i}", "gasPrice": "0x1", "value": "0x0"}) for i in range(3)]
        records_frame(spark, values, start_offset=n).write.mode("append").parquet(str(tmp_path / "tx_records.parquet"))

    sent = []

    def send(rows, target=None, path=None, options=None):
        land(10)
        sent.extend(r["doc"] for r in rows.collect())
        return "index"

    land(0)
    read_table(spark, small_dir, "training_snapshots").write.parquet(str(tmp_path / "training_snapshots.parquet"))
    monkeypatch.setattr(scoring.idx, "write_documents", send)
    got = [r["doc"] for r in scoring.write_index(spark, str(tmp_path), target="waits").collect()]
    assert len(got) == 3 and sorted(got) == sorted(sent)


def test_preview_shows_scored_rows(spark, small_dir):
    scored = Counter(map(tuple, scoring.estimate_pending_waits(spark, small_dir).collect()))
    shown = Counter(map(tuple, scoring.preview_scored(spark, small_dir, 7).collect()))
    assert shown.total() == 7 and shown <= scored


def test_every_module_of_jobs_is_on_the_command_line():
    assert find_job("mempool_backlog") is mining.mempool_backlog
    with pytest.raises(SystemExit):
        find_job("no_such_job")
