"""A SparkSession configured for the jobs.

The defaults aim at large landed tables on a cluster: adaptive execution
re-plans joins and coalesces small shuffle partitions from measured sizes,
splits skewed join partitions, and sizes input and shuffle partitions around
256 MB so they fit in executor memory. Times are UTC throughout. Streaming
and intermediate tables need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "txwait", master: str | None = None, checkpoint_dir: str | None = None,
                shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the defaults above, overridden by ``conf``.

    ``shuffle_partitions`` is the starting number of shuffle partitions;
    adaptive execution coalesces it from measured sizes, so it can be set for
    the largest stage (input bytes / 256 MB).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(CLUSTER_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
