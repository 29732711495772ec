"""Choosing stored files by when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_written_file(layer: DataFrame) -> DataFrame:
    """Rows of the most recently written file of a file-based table, with
    the file's path and modification time (Spark's ``_metadata`` column)."""
    meta = layer.select(
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        F.col("_metadata.file_path").alias("file_path"),
    )
    newest = meta.agg(F.max(F.struct("file_modification_time", "file_path")).alias("n")).first()["n"]
    if newest is None:
        return layer.where(F.lit(False)).select(*layer.columns, F.lit(None).cast("string").alias("file_path"))
    return layer.where(F.col("_metadata.file_path") == F.lit(newest["file_path"])).select(
        *layer.columns,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
    )
