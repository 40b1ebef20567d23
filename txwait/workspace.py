"""Where jobs keep checkpoints, models and intermediate tables.

Streaming checkpoints, sink folders and lineage-cutting tables live under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory). Each run takes a fresh sub-folder, so runs
never clean up or overwrite each other's files.

Only a local-mode session (tests, a single machine) without such a setting
gets a temporary folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises RuntimeError on a cluster session that has none configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txwait-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of job ``label`` under the checkpoint folder."""
    return posixpath.join(scratch_root(spark).rstrip("/"), "txwait-runs", f"{label}-{uuid.uuid4().hex}")
