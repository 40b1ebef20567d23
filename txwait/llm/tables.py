"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txwait.workspace import run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the same rows, however often they are planned and
    even if the executors that made them are gone.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
