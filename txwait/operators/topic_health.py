"""Health of the transaction topic: offsets, gaps, late records and mined lookups.

"Late" compares a record with the largest timestamp among records of the same
topic partition at lower offsets. A plain window over a topic partition would
put all of that partition's rows in one task; instead offsets are cut into
fixed chunks, the maximum of each chunk is computed and prefix-maximised over
the (few) chunks, and the running maximum inside a chunk is a window over
(partition, chunk). The big side is shuffled once, on (partition, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwait.functions.timeparts import utc_hour

LATE_AFTER_SECONDS = 600  # a record more than 10 minutes behind its partition counts as late
OFFSET_CHUNK = 1 << 16  # offsets per chunk of the two-level running maximum


def preceding_max_timestamp(records: DataFrame, chunk: int = OFFSET_CHUNK, seen: DataFrame | None = None) -> DataFrame:
    """Records (partition, offset, timestamp) with ``prior_max``, the largest earlier-offset timestamp.

    ``seen`` (partition, seen_max) has the largest timestamp of each partition before ``records``.
    """
    r = records.select("partition", "offset", "timestamp").withColumn(
        "_chunk", F.call_function("div", F.col("offset"), F.lit(chunk)))
    chunk_max = r.groupBy("partition", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    before = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("partition", "_chunk", F.max("_cmax").over(before).alias("_before"))
    # Strictly lower offsets: a range frame ending one offset below the current one.
    inside = Window.partitionBy("partition", "_chunk").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    within = r.withColumn("_within", F.max("timestamp").over(inside))
    if seen is not None:
        prior = prior.join(seen, "partition", "left").withColumn("_before", F.greatest("_before", "seen_max"))
    return within.join(prior, ["partition", "_chunk"], "left").select(
        "partition", "offset", "timestamp", F.greatest("_within", "_before").alias("prior_max"))


def _lateness_seconds() -> F.Column:
    return (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / 1e6


def late_records(records: DataFrame, chunk: int = OFFSET_CHUNK, seen: DataFrame | None = None) -> DataFrame:
    """Records more than 10 minutes older than an earlier-offset record of their partition."""
    p = preceding_max_timestamp(records, chunk, seen)
    return p.withColumn("lateness_seconds", _lateness_seconds()).filter(
        F.col("lateness_seconds") > LATE_AFTER_SECONDS
    ).select("partition", "offset", "timestamp", "lateness_seconds")


def partition_offset_summary(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time range, late records."""
    p = preceding_max_timestamp(records, chunk).withColumn(
        "_late", _lateness_seconds() > LATE_AFTER_SECONDS)
    return p.groupBy("partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    ).select(
        "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "min_timestamp", "max_timestamp", "late",
    )


def mined_at_lookup(decoded_with_time: DataFrame) -> DataFrame:
    """Per hour of record time: accepted records, those already mined, and their share."""
    return decoded_with_time.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("txs"), F.count(F.when(F.col("mined"), 1)).alias("mined"),
    ).withColumn("share", F.col("mined") / F.col("txs"))
