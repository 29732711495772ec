"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest file first,
    read with a declared schema.

    A micro-batch takes all files that have landed, as each one rewrites the days
    it touches: a backlog taken in parts would rewrite them once for every part.
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` make the steps smaller."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)
