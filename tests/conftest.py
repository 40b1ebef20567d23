"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txwait-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root.parent / "odd") if (data_root.parent / "odd").exists() else str(data_root / "odd")


def records_frame(spark, values, partition=0, start_offset=0, start_ts="2026-10-05 00:00:00", step_s=1):
    """Topic records built from a list of value texts (None allowed), one second apart."""
    import datetime as dt

    from txwait.schemas import TOPIC_RECORD

    t0 = dt.datetime.fromisoformat(start_ts)
    rows = [
        (start_offset + i, partition, t0 + dt.timedelta(seconds=i * step_s), 0, "pending-transactions", None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def frames_frame(spark, frames, start_ts="2026-10-05 00:00:00", step_s=1):
    """Frame-log rows built from a list of frame texts, one second apart."""
    import datetime as dt

    from txwait.schemas import RPC_FRAME

    t0 = dt.datetime.fromisoformat(start_ts)
    rows = [(i + 1, t0 + dt.timedelta(seconds=i * step_s), f) for i, f in enumerate(frames)]
    return spark.createDataFrame(rows, RPC_FRAME)
