"""Fact tables read as streams of files.

A table is a Parquet folder or a single Parquet file. New files landing in a
folder become new micro-batches; a single file is streamed as its folder
filtered to that one name. The declared schema is checked from file metadata
before the stream starts, and files are taken oldest first.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import conform


def _status(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)


def file_version(spark: SparkSession, path: str) -> str:
    """Time and size of a single-file table, so that a replaced file is known as new input; empty for a folder."""
    status = _status(spark, path)
    return "" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def fact_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``, conformed to ``table``'s schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _status(spark, path).isDirectory():
        stream = reader.parquet(path)
    else:
        folder, name = posixpath.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    return conform(stream, table)
