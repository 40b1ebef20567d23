"""The transaction topic: read as batch or stream, and publish keyless records.

Live, the topic is Kafka (``kafka_options`` passes ``kafka.bootstrap.servers``
and ``subscribe``; the Kafka connector jar must be on the classpath). Spark's
Kafka source never auto-commits offsets; progress lives in the streaming
checkpoint. Offline, a topic is a Parquet folder (or file) of records with the
Kafka source's columns, and publishing appends to a folder.

Kafka's sink sends a micro-batch again if it was interrupted. Each record
therefore names the frame it was made from in a header, and of the records of
one frame readers keep the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.schemas import TOPIC_RECORD
from txwait.sources.tables import read_stream

TOPIC = "pending-transactions"
KAFKA_FORMAT = "kafka"
#: The header that holds the number of the frame a record was made from.
FRAME_HEADER = "frame_no"
RECORD_COLUMNS = ("partition", "offset", "timestamp", "key", "value")


def first_sent(df: DataFrame, resent_within: str | None = None) -> DataFrame:
    """Records as Kafka's source gives them with their headers, as text, without those sent again.

    A record without the frame header is always kept. On a stream, copies are
    dropped if they come within ``resent_within`` (such as ``1 hour``) of the
    first one; without it all are kept, and no state is held.
    """
    frame = F.try_element_at(F.filter("headers", lambda h: h["key"] == FRAME_HEADER), F.lit(-1))["value"].cast("string")
    records = df.select(
        F.col("partition").cast("int"), F.col("offset").cast("bigint"), F.col("timestamp"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.coalesce(frame, F.concat_ws("/", "partition", "offset")).alias("_sent"))
    if not df.isStreaming:
        copies = Window.partitionBy("_sent").orderBy("timestamp", "partition", "offset")
        records = records.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")
    elif resent_within:
        records = records.withWatermark("timestamp", resent_within).dropDuplicatesWithinWatermark(["_sent"])
    return records.select(*RECORD_COLUMNS)


def read_topic(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
               starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Batch read of the topic: partition, offset, timestamp, key and value as text, each sent record once."""
    if kafka_options:
        df = (spark.read.format(KAFKA_FORMAT).options(**kafka_options).option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets).load())
        return first_sent(df)
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(*RECORD_COLUMNS)


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
                      starting_offsets: str = "latest", max_per_trigger: int | None = None,
                      resent_within: str | None = None) -> DataFrame:
    """Stream the topic. ``starting_offsets`` and ``resent_within`` (see ``first_sent``) apply to Kafka.

    A folder source streams every file it holds, oldest first;
    ``max_per_trigger`` bounds offsets (Kafka) or files (folder) per micro-batch.
    """
    if kafka_options:
        r = (spark.readStream.format(KAFKA_FORMAT).options(**kafka_options).option("includeHeaders", "true")
             .option("startingOffsets", starting_offsets))
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return first_sent(r.load(), resent_within)
    return read_stream(spark, path, TOPIC_RECORD, max_per_trigger).select(*RECORD_COLUMNS)


def publish_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None,
                    topic: str = TOPIC) -> None:
    """Append keyless string records (columns key, value) to the topic, or to a folder offline.

    With a column frame_no, records of the topic carry it as a header.
    """
    if kafka_options:
        with_headers(records).write.format(KAFKA_FORMAT).options(**kafka_options).option("topic", topic).save()
    else:
        records.select(F.col("key").cast("string"), F.col("value").cast("string")).write.mode("append").parquet(path)


def with_headers(records: DataFrame) -> DataFrame:
    """Records as Kafka's sink takes them: key, value and, if they have a frame_no, headers."""
    header = F.struct(F.lit(FRAME_HEADER).alias("key"), F.col("frame_no").cast("string").cast("binary").alias("value"))
    headers = [F.array(header).alias("headers")] if "frame_no" in records.columns else []
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"), *headers)
