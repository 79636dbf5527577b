"""Streaming readers of the raw tables.

A table is either one Parquet file or a folder of Parquet files that grows as
new files land, directly or in subfolders (one per landing job, say). A
folder is streamed file by file; a single file is streamed from its parent
folder, restricted to that file name.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources.files import _fs_path
from vitrina.sources.tables import TABLE_COLUMNS, ddl, typed


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a typed stream, ``files_per_trigger`` files per micro-batch."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, p = _fs_path(spark, path)
    reader = spark.readStream.schema(ddl(TABLE_COLUMNS[name])).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        stream = reader.option("recursiveFileLookup", True).parquet(path)
    else:
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return typed(stream, TABLE_COLUMNS[name])


def backlog_stream(spark: SparkSession, data_dir: str, name: str, batches: int = 4) -> DataFrame:
    """The table as a stream whose batches each take a fixed share of its files.

    However many files wait, at most ``batches`` micro-batches drain them. A sink that rewrites its table per batch
    so writes a few times the table, not once per file.
    """
    fs, p = _fs_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    found, files = fs.listFiles(p, True), 0
    while found.hasNext():
        files += not found.next().getPath().getName().startswith(("_", "."))
    return stream_table(spark, data_dir, name, max(1, math.ceil(files / batches)))


def file_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Size and time of a table that is a single file; nothing for a folder, which grows."""
    fs, p = _fs_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    status = fs.getFileStatus(p)
    return "" if status.isDirectory() else f"-{status.getLen()}-{status.getModificationTime()}"
