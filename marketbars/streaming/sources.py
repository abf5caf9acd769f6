"""Streaming reads of landed tables and event-time helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream with a declared schema.

    ``path`` is a folder that new files land in; a single landed file is
    streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def event_time(wall_clock: Column) -> Column:
    """A ``TIMESTAMP`` carrying the same wall clock as a ``TIMESTAMP_NTZ`` column.

    Watermarks need ``TIMESTAMP``.  The value is the wall clock read as UTC,
    built from microseconds since the epoch, so the mapping is monotonic and
    independent of the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_UNIX_EPOCH), wall_clock))


def wall_clock(event: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` wall clock of an ``event_time`` value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(event), F.expr(_UNIX_EPOCH))
