"""Streaming cleaning: bronze quote rows -> silver, as snapshots land.

Cleaning is row-local (a filter and a projection), so the stream needs no
state; the file sink's commit log gives exactly-once output across restarts.
Late snapshots are cleaned like any other: nothing depends on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators import cleaning
from quotelake.sources.schemas import DATE_PARTITIONS
from quotelake.sources.tables import Lake, clustered_by_day


def start_bronze_to_silver(
    bronze_stream: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned rows to silver, partitioned by the snapshot's UTC day.
    ``silver_processed_at`` is the micro-batch time."""
    silver = cleaning.to_silver(bronze_stream, processed_at=None)
    writer = (
        clustered_by_day(silver)
        .writeStream.format("parquet")
        .option("path", lake.streamed(lake.silver))
        .option("checkpointLocation", checkpoint)
        .partitionBy(*DATE_PARTITIONS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
