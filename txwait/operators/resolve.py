"""Matching announced pending hashes with the transactions that arrive for them.

The delayed ``eth_getTransactionByHash`` lookup of a live listener becomes an
equi-join on the lower-case hash. Both sides are reduced before the join (one
transaction per hash, or one announcement summary per hash), so the join
never multiplies rows beyond the announcements themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwait.functions import jsonvalue as js
from txwait.functions.timeparts import seconds_between
from txwait.operators import frames as fr


def resolve_announced_hashes(frames: DataFrame, unique_txs: DataFrame) -> DataFrame:
    """Each announcement joined to its transaction (one per hash); repeats give repeated rows.

    ``unique_txs`` is ``activity.dedupe_by_hash`` output (lower-case ``hash``).
    """
    ann = fr.pending_hashes(frames).select(
        "frame_no", "received_at", "hash", F.lower("hash").alias("_h"))
    tx = unique_txs.select(F.col("hash").alias("_h"), "from", "to", "value", "gas_price")
    return ann.join(tx, "_h", "inner").select(
        "frame_no", "received_at", "hash", "from", "to", "value", "gas_price")


def topic_hashes(records: DataFrame) -> DataFrame:
    """Distinct lower-case hashes of topic values that are JSON objects with a string hash."""
    parsed = js.parse_once(records.select("value"), "value", "_v")
    v = F.col("_v")
    h = js.field(v, "hash")
    return parsed.select(F.when(js.is_object(v) & js.is_string(h), F.lower(js.as_text(h))).alias("hash")
                         ).filter(F.col("hash").isNotNull()).distinct()


def unresolved_hashes(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Announced hashes no topic record carries: announcements and first arrival per hash."""
    ann = fr.pending_hashes(frames).groupBy(F.lower("hash").alias("hash")).agg(
        F.count("*").alias("announcements"), F.min("received_at").alias("first_received_at"))
    return ann.join(topic_hashes(records), "hash", "left_anti")


def lookup_latency(frames: DataFrame) -> DataFrame:
    """Per hash: first announcement, first response at or after it, and the delay in seconds."""
    ann = fr.pending_hashes(frames).filter(F.col("received_at").isNotNull()).groupBy(
        F.lower("hash").alias("hash")).agg(F.min("received_at").alias("announced_at"))
    res = fr.transaction_results(frames).filter(
        F.col("received_at").isNotNull() & F.col("hash").isNotNull()
    ).select(F.lower("hash").alias("hash"), F.col("received_at").alias("answered_at"))
    pairs = ann.join(res, "hash").filter(F.col("answered_at") >= F.col("announced_at"))
    return pairs.groupBy("hash", "announced_at").agg(F.min("answered_at").alias("answered_at")).select(
        "hash", "announced_at", "answered_at",
        seconds_between("announced_at", "answered_at").alias("latency_seconds"),
    )


def announcement_repeats(frames: DataFrame) -> DataFrame:
    """Hashes announced at least twice, with first and last announcement time."""
    return fr.pending_hashes(frames).groupBy(F.lower("hash").alias("hash")).agg(
        F.count("*").alias("announcements"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    ).filter(F.col("announcements") >= 2)


def announcement_to_index_latency(frames: DataFrame, decoded_with_time: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Per announced hash whose document landed in the index at or after its first announcement:
    when it was announced, published on the topic and indexed, and the whole delay in seconds.

    A document lands when it is written (``indexed_at``). Landings before the
    announcement belong to earlier runs. ``published_at`` is null if the topic has no such transaction.
    """
    ann = fr.pending_hashes(frames).groupBy(F.lower("hash").alias("hash")).agg(F.min("received_at").alias("announced_at"))
    landed = js.parse_once(index_docs, "doc", "_d").select(
        F.lower(js.string_or_null(js.field(F.col("_d"), "hash"))).alias("hash"), "indexed_at").filter(F.col("hash").isNotNull())
    indexed = ann.join(landed, "hash").filter("indexed_at >= announced_at").groupBy("hash", "announced_at").agg(
        F.min("indexed_at").alias("indexed_at"))
    published = decoded_with_time.groupBy(F.lower("hash").alias("hash")).agg(F.min("timestamp").alias("published_at"))
    return indexed.join(published, "hash", "left").select(
        "hash", "announced_at", "published_at", "indexed_at", seconds_between("announced_at", "indexed_at").alias("latency_seconds"))
