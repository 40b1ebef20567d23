"""Streaming jobs over the topic and the frame log.

Each job builds a streaming plan from the same DataFrame functions the batch
jobs use, runs it through a checkpointed sink in a fresh folder under the
checkpoint folder, and returns what the sink committed as a batch table. Live
deployments pass ``kafka_options`` (topic source), an index ``target`` and a
``trigger`` such as ``{"processingTime": "1 second"}`` instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.operators import activity as act
from txwait.operators import documents as docs
from txwait.operators import frames as fr
from txwait.operators import topic_health as th
from txwait.operators import transactions as tx
from txwait.operators.model import WaitModel
from txwait.plans.activity import LATE_RECORDS_SQL, UNIQUE_TRANSACTIONS_SQL, unique_transactions
from txwait.plans.frames import (
    CLASSIFIED_FRAMES_SQL,
    CLASSIFY_FRAMES_SQL,
    PENDING_HASHES_SQL,
    RESOLVE_ANNOUNCED_HASHES_SQL,
    TRANSACTION_RESULTS_SQL,
)
from txwait.plans.topic import DECODED_RECORDS_SQL
from txwait.plans import scoring
from txwait.plans.training import wait_model
from txwait.schemas import RPC_FRAME
from txwait.sources import index as idx
from txwait.sources.tables import read_back, read_stream, table_path
from txwait.sources.topic import publish_records, read_topic_stream
from txwait.streaming import runner
from txwait.streaming import state as st
from txwait.workspace import run_dir

WATERMARK = "10 minutes"  # lateness tolerated by event-time operators
PAIR_WINDOW = "10 minutes"  # a record must arrive within this long after its announcement
SCORED_STREAM_COLUMNS = ("partition", "offset", "from", "to", "hash", "value", "gas_price",
                         "expected_time", "timestamp")
SCORED_STREAM_SCHEMA = ("`partition` int, `offset` bigint, `from` string, `to` string, hash string, "
                        "value double, gas_price double, expected_time double, `timestamp` timestamp")
LATE_SCHEMA = "`partition` int, `offset` bigint, `timestamp` timestamp, lateness_seconds double"


def topic_stream(spark: SparkSession, data_dir: str, kafka_options: dict | None = None,
                 starting_offsets: str = "latest", max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream: Kafka when configured, else the landed topic table."""
    return read_topic_stream(spark, table_path(data_dir, "tx_records"), kafka_options,
                             starting_offsets, max_per_trigger)


def frame_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The frame log as a stream with its declared schema."""
    return read_stream(spark, table_path(data_dir, "rpc_frames"), RPC_FRAME, max_files_per_trigger)


# ------------------------------------------------------------------ scoring


def scored_stream(records: DataFrame, model: WaitModel) -> DataFrame:
    """Every record decoded and scored, with its document, or with the reason it was rejected.

    ``outcome`` is 'scored' or 'rejected'; ``record`` keeps the text of rejected records.
    """
    d = tx.decode_records(records, keep=())
    d = d.withColumn("expected_time", model.predict(F.col("gas_price")))
    d = docs.stamp_processing_time(d)
    ok = F.col("reject_reason").isNull()
    return d.select(
        *SCORED_STREAM_COLUMNS,
        F.when(ok, docs.document_json()).alias("doc"),
        F.when(~ok, F.col("value_text_")).alias("record"),
        F.col("reject_reason").alias("reason"),
        F.when(ok, F.lit("scored")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def _documents_sink(stream: DataFrame, out: str, checkpoint: str, target: str | None, options: dict | None,
                    trigger: dict | None = None):
    """Write scored rows and the rest to ``out``, by ``outcome``; with a ``target``, also index the scored ones.

    Without an index the file sink writes each row exactly once. With one, a
    micro-batch is written to ``out`` first, and its documents are sent as they
    are there. A batch that is replayed after a failure is sent again.
    """
    if not target:
        return runner.file_sink(stream, out, checkpoint, trigger, partition_by=("outcome",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(batch, out, batch_id)
        rows = read_back(runner.batch_folder(out, batch_id), batch)
        idx.write_documents(rows.filter(F.col("outcome") == "scored"), target=target, options=options)

    return runner.foreach_batch_sink(stream, handle, checkpoint, trigger=trigger)


def start_scoring(spark: SparkSession, data_dir: str, base: str, model: WaitModel,
                  kafka_options: dict | None = None, starting_offsets: str = "latest",
                  target: str | None = None, options: dict | None = None,
                  trigger: dict | None = None, max_per_trigger: int | None = None):
    """Start the scoring stream.

    Scored documents and rejected records go to ``<base>/documents``, told
    apart by ``outcome``, exactly once. With an index ``target`` the documents
    are also appended to the index per micro-batch (at least once: a replayed
    batch is indexed again, as documents carry no id).
    """
    stream = scored_stream(topic_stream(spark, data_dir, kafka_options, starting_offsets, max_per_trigger), model)
    return _documents_sink(stream, posixpath.join(base, "documents"), posixpath.join(base, "checkpoint"), target, options, trigger)


def _read_scored(spark: SparkSession, base: str) -> DataFrame:
    like = spark.createDataFrame([], f"{SCORED_STREAM_SCHEMA}, outcome string")
    out = runner.read_batches(posixpath.join(base, "documents"), like)
    return out.filter(F.col("outcome") == "scored").select(*SCORED_STREAM_COLUMNS)


def score_topic_to_index(spark: SparkSession, data_dir: str, kafka_options: dict | None = None,
                         starting_offsets: str = "latest", target: str | None = None,
                         options: dict | None = None, base: str | None = None) -> DataFrame:
    """Stream the topic, score every accepted record with a fixed model and index its document.

    The model is fitted once before the stream starts. Empty micro-batches
    are skipped; rejected records are quarantined beside the documents.
    """
    m = wait_model(spark, data_dir)[1]
    base = base or run_dir(spark, "score-stream")
    q = start_scoring(spark, data_dir, base, m, kafka_options, starting_offsets, target, options)
    runner.await_completion(q)
    return _read_scored(spark, base)


def restart_scoring_after_stop(spark: SparkSession, data_dir: str, max_per_trigger: int = 1,
                               base: str | None = None) -> DataFrame:
    """Stop the scoring stream after a completed micro-batch, restart it from its checkpoint.

    Both runs share the checkpoint and the per-batch sink, so together they
    write each accepted record exactly once.
    """
    m = wait_model(spark, data_dir)[1]
    base = base or run_dir(spark, "score-restart")
    first = start_scoring(spark, data_dir, base, m, starting_offsets="earliest",
                          trigger={"processingTime": "1 second"}, max_per_trigger=max_per_trigger)
    runner.stop_after_batches(first, 1)
    second = start_scoring(spark, data_dir, base, m, starting_offsets="earliest",
                           max_per_trigger=max_per_trigger)
    runner.await_completion(second)
    return _read_scored(spark, base)


# ------------------------------------------------------------------ frames


def stream_classify_frames(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Frame kinds computed continuously; the file sink commits each frame once."""
    base = base or run_dir(spark, "classify-stream")
    out = posixpath.join(base, "kinds")
    kinds = fr.classify_frames(frame_stream(spark, data_dir))
    q = runner.file_sink(kinds, out, posixpath.join(base, "checkpoint"))
    runner.await_completion(q)
    return read_back(out, kinds)


def _publish_handler(kafka_options: dict, side_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish_records(batch.filter(F.col("output") == "topic"), kafka_options=kafka_options)
            runner.append_batch(batch.filter(F.col("output") != "topic"), side_path, batch_id)
        finally:
            batch.unpersist()
    return handle


def stream_frames_to_index(spark: SparkSession, data_dir: str, base: str | None = None, target: str | None = None,
                           options: dict | None = None) -> DataFrame:
    """Score lookup results continuously from the frame stream, quarantining the rest.

    The model is fitted once before the stream starts; scored rows (with
    their documents) and quarantined frames go to ``<base>/frames``, told apart
    by ``outcome``, exactly once. With an index ``target`` the documents are
    also sent there. Returns the scored rows; ``timestamp`` is the processing
    time of each micro-batch.
    """
    m = wait_model(spark, data_dir)[1]
    base = base or run_dir(spark, "frames-to-index-stream")
    out = posixpath.join(base, "frames")
    routed = scoring.route_scored_frames(frame_stream(spark, data_dir), m)
    runner.await_completion(_documents_sink(routed, out, posixpath.join(base, "checkpoint"), target, options))
    like = spark.createDataFrame([], routed.schema)
    return runner.read_batches(out, like).filter(F.col("outcome") == "scored").select(*scoring.FRAME_SCORE_COLUMNS)


def ingest_frames_to_topic(spark: SparkSession, data_dir: str, kafka_options: dict | None = None,
                           base: str | None = None) -> DataFrame:
    """Read the frame log as a stream, publish every looked-up transaction, set errors aside.

    Results holding a transaction object are published as keyless records;
    error frames go to an errors table and malformed frames to a quarantine,
    and nothing stops the job. Offline all three go through the file sink to
    ``<base>/frames`` (partitioned by ``output``: topic, errors, quarantine),
    exactly once. With ``kafka_options`` the records are published to the
    topic per micro-batch (at least once) and the rest goes to ``<base>/side``.
    Returns frame_no, key, value of the published records.
    """
    base = base or run_dir(spark, "ingest-stream")
    routed = fr.routed_frames(fr.classified(frame_stream(spark, data_dir)))
    checkpoint = posixpath.join(base, "checkpoint")
    if kafka_options:
        q = runner.foreach_batch_sink(routed, _publish_handler(kafka_options, posixpath.join(base, "side")),
                                      checkpoint)
        runner.await_completion(q)
        return fr.published_transactions(read_table_frames(spark, data_dir))
    out = posixpath.join(base, "frames")
    q = runner.file_sink(routed, out, checkpoint, partition_by=("output",))
    runner.await_completion(q)
    return read_back(out, routed).filter(F.col("output") == "topic").select("frame_no", "key", "value")


def read_table_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log as a batch table."""
    return spark.read.schema(RPC_FRAME).parquet(table_path(data_dir, "rpc_frames"))


def stream_lookups_due(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Lookup requests emitted once their 30-second delay has passed, each exactly once."""
    base = base or run_dir(spark, "lookups-stream")
    p = fr.pending_hashes(frame_stream(spark, data_dir)).filter(F.col("received_at").isNotNull())
    due = p.withColumn("due_at", fr.due_time(F.col("received_at"))).select(
        "frame_no", "hash", F.unix_micros("due_at").alias("due_us"), F.date_trunc("minute", "due_at").alias("_minute"),
        F.pmod(F.xxhash64("frame_no"), F.lit(16)).alias("_bucket"))
    # Held requests are keyed by due minute and a hash bucket of the frame, so a
    # busy minute is spread over all reducers instead of one Python call.
    released = due.groupBy("_minute", "_bucket").applyInPandasWithState(
        st.release_due_lookups, st.DUE_OUTPUT, st.DUE_STATE, "append", "ProcessingTimeTimeout").select(
        "frame_no", "hash", F.timestamp_micros("due_us").alias("due_at"), fr.lookup_request(F.col("hash")).alias("request"))
    out = posixpath.join(base, "requests")
    q = runner.file_sink(released, out, posixpath.join(base, "checkpoint"), trigger={"processingTime": "1 second"})
    runner.stop_when_drained(q)
    return read_back(out, released)


def stream_frame_kind_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running frame counts per one-minute window and kind (update mode, latest count kept)."""
    base = base or run_dir(spark, "kind-counts-stream")
    c = fr.classified(frame_stream(spark, data_dir)).filter(F.col("received_at").isNotNull())
    counts = c.withWatermark("received_at", WATERMARK).groupBy(
        F.window("received_at", "1 minute"), "kind").agg(F.count("*").alias("frames")).select(
        F.col("window.start").alias("window_start"), "kind", "frames")
    out = posixpath.join(base, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(batch, out, batch_id)

    q = runner.foreach_batch_sink(counts, handle, posixpath.join(base, "checkpoint"), output_mode="update")
    runner.await_completion(q)
    return runner.latest_per_key(spark, out, ["window_start", "kind"])


# ------------------------------------------------------------------ joins


def stream_resolve_hashes(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Announcements on a stream joined to the static table of one transaction per hash.

    The static side is computed once and written as a table bucketed by the
    lower-case hash (one bucket per shuffle partition), so each micro-batch
    shuffles only its own announcements and reads the static side in place,
    instead of re-running the deduplication and re-shuffling it per batch.
    """
    base = base or run_dir(spark, "resolve-stream")
    static_path = posixpath.join(base, "transactions")
    name = "txwait_resolve_" + posixpath.basename(base).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (unique_transactions(spark, data_dir).select(F.col("hash").alias("_h"), "from", "to", "value", "gas_price")
     .write.bucketBy(buckets, "_h").sortBy("_h").option("path", static_path).saveAsTable(name))
    try:
        txs = spark.table(name)
        ann = fr.pending_hashes(frame_stream(spark, data_dir)).select(
            "frame_no", "received_at", "hash", F.lower("hash").alias("_h"))
        joined = ann.join(txs, "_h").select("frame_no", "received_at", "hash", "from", "to", "value", "gas_price")
        out = posixpath.join(base, "resolved")
        q = runner.file_sink(joined, out, posixpath.join(base, "checkpoint"))
        runner.await_completion(q)
    finally:
        # An external table: dropping it forgets the name; its files stay under ``base``.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return read_back(out, joined)


def stream_stream_resolve_hashes(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Announcement stream joined to the topic stream within ten minutes of the announcement.

    Both sides carry a 10-minute watermark and the join condition bounds the
    time gap, so Spark can drop join state behind the watermark.
    """
    base = base or run_dir(spark, "pair-stream")
    ann = fr.pending_hashes(frame_stream(spark, data_dir)).filter(F.col("received_at").isNotNull()).select(
        "frame_no", "received_at", "hash", F.lower("hash").alias("_ah")).withWatermark("received_at", WATERMARK)
    rec = act.accepted_with_time(topic_stream(spark, data_dir, starting_offsets="earliest")).select(
        "partition", "offset", "timestamp", F.lower("hash").alias("_rh"), "gas_price"
    ).withWatermark("timestamp", WATERMARK)
    cond = (
        (F.col("_ah") == F.col("_rh"))
        & (F.col("timestamp") >= F.col("received_at"))
        & (F.col("timestamp") <= F.col("received_at") + F.expr(f"INTERVAL {PAIR_WINDOW}"))
    )
    pairs = ann.join(rec, cond).select(
        "frame_no", "partition", "offset", "hash", "gas_price",
        ((F.unix_micros("timestamp") - F.unix_micros("received_at")) / 1e6).alias("lag_seconds"))
    out = posixpath.join(base, "pairs")
    q = runner.file_sink(pairs, out, posixpath.join(base, "checkpoint"))
    runner.await_completion(q)
    return read_back(out, pairs)


# ------------------------------------------------------------------ topic state


def stream_dedupe_by_hash(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Repeated deliveries dropped within a ten-minute event-time horizon, with bounded state."""
    base = base or run_dir(spark, "dedupe-stream")
    d = act.accepted_with_time(topic_stream(spark, data_dir, starting_offsets="earliest")).select(
        "partition", "offset", F.lower("hash").alias("hash"), "gas_price", "timestamp",
        F.unix_millis("timestamp").alias("_ts_ms")).withWatermark("timestamp", WATERMARK)
    d = d.withColumn("_bucket", F.pmod(F.xxhash64("hash"), F.lit(st.STATE_BUCKETS)))
    firsts = d.groupBy("_bucket").applyInPandasWithState(
        st.first_copy_per_hash, st.DEDUPE_OUTPUT, st.DEDUPE_STATE, "append", "EventTimeTimeout")
    out = posixpath.join(base, "unique")
    q = runner.file_sink(firsts, out, posixpath.join(base, "checkpoint"))
    runner.await_completion(q)
    return read_back(out, firsts)


def stream_gas_price_windows(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Transactions and gas price per one-minute event-time window, each window written once."""
    base = base or run_dir(spark, "windows-stream")
    d = tx.decode_records(topic_stream(spark, data_dir, starting_offsets="earliest"), keep=("timestamp",))
    w = tx.accepted(d).withWatermark("timestamp", WATERMARK).groupBy(F.window("timestamp", "1 minute")).agg(
        F.count("*").alias("txs"), F.avg("gas_price").alias("avg_gas_price"),
        F.max("gas_price").alias("max_gas_price"),
    ).select(F.col("window.start").alias("window_start"), "txs", "avg_gas_price", "max_gas_price")
    out = posixpath.join(base, "windows")
    q = runner.file_sink(w, out, posixpath.join(base, "checkpoint"))
    runner.await_completion(q)
    return read_back(out, w)


def stream_late_records(spark: SparkSession, data_dir: str, base: str | None = None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """Records more than ten minutes behind the event time already seen in their partition.

    Each micro-batch is judged like a batch table, spread over chunks of
    offsets. All that is carried to the next one is the largest timestamp of
    each topic partition, written to ``<base>/seen`` under the batch's id.
    """
    base = base or run_dir(spark, "late-stream")
    out, seen_path = posixpath.join(base, "late"), posixpath.join(base, "seen")
    r = topic_stream(spark, data_dir, starting_offsets="earliest", max_per_trigger=max_per_trigger).select(
        "partition", "offset", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.sparkSession.createDataFrame([], "partition int, seen_max timestamp")
        if batch_id:
            seen = read_back(runner.batch_folder(seen_path, batch_id - 1), seen)
        runner.append_batch(th.late_records(batch, seen=seen), out, batch_id)
        latest = batch.select("partition", F.col("timestamp").alias("seen_max")).unionByName(seen)
        runner.append_batch(latest.groupBy("partition").agg(F.max("seen_max").alias("seen_max")).coalesce(1), seen_path, batch_id)

    runner.await_completion(runner.foreach_batch_sink(r, handle, posixpath.join(base, "checkpoint")))
    return runner.read_batches(out, spark.createDataFrame([], LATE_SCHEMA))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return when a landed table is
# streamed in one micro-batch (tables as views): nothing is late within the
# first batch, so every record counts, and the event-time window sink emits
# the windows that the batch's watermark (latest event time - 10 minutes)
# has closed.

STREAM_CLASSIFY_FRAMES_SQL = CLASSIFY_FRAMES_SQL

STREAM_RESOLVE_HASHES_SQL = RESOLVE_ANNOUNCED_HASHES_SQL

STREAM_LATE_RECORDS_SQL = LATE_RECORDS_SQL

STREAM_DEDUPE_BY_HASH_SQL = f"""
SELECT "partition", "offset", lhash AS hash, gas_price FROM ({UNIQUE_TRANSACTIONS_SQL}) u
"""

STREAM_LOOKUPS_DUE_SQL = f"""
SELECT frame_no, hash, received_at + INTERVAL 30 SECOND AS due_at,
       CAST(json_object('jsonrpc', '2.0', 'method', 'eth_getTransactionByHash', 'params', json_array(hash), 'id', 1)
            AS VARCHAR) AS request
FROM ({PENDING_HASHES_SQL}) p WHERE received_at IS NOT NULL
"""

STREAM_FRAME_KIND_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, kind, count(*) AS frames
FROM ({CLASSIFIED_FRAMES_SQL}) c WHERE received_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_STREAM_RESOLVE_HASHES_SQL = f"""
SELECT p.frame_no, d."partition", d."offset", p.hash, d.gas_price,
       epoch_us(d."timestamp" - p.received_at) / 1e6 AS lag_seconds
FROM ({PENDING_HASHES_SQL}) p
JOIN ({DECODED_RECORDS_SQL}) d
  ON lower(p.hash) = lower(d.hash) AND d."timestamp" >= p.received_at
 AND d."timestamp" <= p.received_at + INTERVAL 10 MINUTE
WHERE p.received_at IS NOT NULL AND d.reason IS NULL
"""

STREAM_GAS_PRICE_WINDOWS_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL)
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS txs,
       avg(gas_price) AS avg_gas_price, max(gas_price) AS max_gas_price
FROM ok GROUP BY 1
HAVING time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE
       <= (SELECT max("timestamp") FROM tx_records) - INTERVAL 10 MINUTE
"""

INGEST_FRAMES_TO_TOPIC_SQL = f"""
SELECT frame_no, CAST(NULL AS VARCHAR) AS "key", result AS value FROM ({TRANSACTION_RESULTS_SQL}) r
"""
