"""Locating and reading the landed tables, as batch or as stream.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``, a
file or a folder). Batch reads use the declared schema so Parquet pushes
filters and prunes columns. Stream reads use the file source; a table stored
as a single file is streamed from its folder with a glob filter, because the
file source needs a directory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from txwait.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_back(path: str, like: DataFrame) -> DataFrame:
    """What a job wrote of ``like``, with its columns even where no row was written."""
    return like.sparkSession.read.schema(like.schema).parquet(path)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                is_file: bool | None = None) -> DataFrame:
    """Stream a Parquet folder, or a single Parquet file, with a declared schema.

    ``is_file`` says whether ``path`` is one file; when None it is taken to be a
    file if its name ends in ``.parquet`` and Hadoop reports it as a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file is None:
        is_file = _is_file(spark, path)
    if is_file:
        parent, base = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a data folder with its declared schema."""
    return read_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name],
                       max_files_per_trigger)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whichever store it names."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
