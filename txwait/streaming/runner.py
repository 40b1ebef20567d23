"""Running streaming queries to completion and reading back what they committed."""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txwait.sources.tables import path_exists

BATCH_COLUMN = "batch_id"


def file_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start(path)


def batch_folder(path: str, batch_id: int) -> str:
    """The folder one micro-batch writes under a per-batch sink."""
    return posixpath.join(path, f"{BATCH_COLUMN}={batch_id}")


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a micro-batch was written in full under a per-batch sink."""
    return path_exists(spark, posixpath.join(batch_folder(path, batch_id), "_SUCCESS"))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, unless an earlier attempt has written them in full."""
    if not has_batch(df.sparkSession, path, batch_id):
        df.write.mode("append").parquet(batch_folder(path, batch_id))


def foreach_batch_sink(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                       output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a checkpoint."""
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .outputMode(output_mode).trigger(**(trigger or {"availableNow": True})).start())


def await_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def stop_when_drained(query: StreamingQuery, poll_s: float = 0.2) -> None:
    """Stop a continuously triggered query once its source has no more rows and its state holds none."""
    while query.isActive:
        p = query.lastProgress
        if p and p["numInputRows"] == 0 and not any(x["numRowsTotal"] for x in p["stateOperators"]):
            query.stop()
        time.sleep(poll_s)
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int = 1, poll_s: float = 0.2,
                       timeout_s: float = 600.0) -> None:
    """Stop a running query once it has completed at least ``batches`` micro-batches."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        if query.exception() is not None:
            raise query.exception()
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(poll_s)
    query.stop()


def read_batches(path: str, like: DataFrame) -> DataFrame:
    """All rows of a per-batch sink with the columns of ``like``; none where no batch was written."""
    spark = like.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For an update-mode sink of per-batch folders: the last written row of every key.

    Rows of the latest batch win; a replayed batch's repeated rows are equal,
    so which copy is kept does not matter.
    """
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", BATCH_COLUMN)
