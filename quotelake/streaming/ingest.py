"""Streaming ingest: landed responses -> bronze, rejected -> quarantine.

Both outputs use Spark's file sink, whose commit log makes each micro-batch
visible exactly once; restarting from the checkpoint resumes after the last
committed batch. A response re-delivered with the same fetch time and body is
written once however late it lands: the stream keeps the (fetched_at, body
digest) keys it has seen as state (no watermark, so no late copy can slip
through; the state is two small values per fetch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.quotes import utc_date_parts
from quotelake.sources import responses as R
from quotelake.sources.schemas import BRONZE_FIELDS, DATE_PARTITIONS
from quotelake.sources.tables import Lake, clustered_by_day

# Most files that a micro-batch adds to a day of bronze. They share out a day that
# holds many of the rows.
FILES_PER_DAY = 8


def bronze_rows(responses: DataFrame) -> DataFrame:
    """Bronze rows of accepted responses, re-deliveries dropped (works on a
    stream or a batch DataFrame)."""
    accepted = R.accepted(responses).withColumn("_body_sha", F.sha2(F.col("body"), 256))
    first = accepted.dropDuplicates(["fetched_at", "_body_sha"])
    rows = R.coin_fields(R.elements(first, keep=["fetched_at"]), ["fetched_at"]).select(
        *BRONZE_FIELDS, F.col("fetched_at").alias("ingestion_timestamp")
    )
    return rows.withColumns(utc_date_parts("ingestion_timestamp"))


def in_few_files(bronze: DataFrame) -> DataFrame:
    """Bronze rows dealt out by day, so that not every task writes a file for every
    day. Streams with state don't size their tasks as they run, so the parts of a
    day are fixed."""
    part = F.pmod(F.xxhash64("ingestion_timestamp", "id"), F.lit(FILES_PER_DAY))
    return bronze.repartition(*DATE_PARTITIONS, part)


def start_responses_to_bronze(
    responses_stream: DataFrame,
    lake: Lake,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two ingest streams (bronze and quarantine) and return them.

    With ``available_now`` each processes what has landed and stops; run them
    again with the same checkpoint to continue where they left off."""

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .partitionBy(*DATE_PARTITIONS)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    rejected = R.rejected(responses_stream).withColumns(utc_date_parts("fetched_at"))
    return [
        sink(in_few_files(bronze_rows(responses_stream)), lake.streamed(lake.bronze), "bronze"),
        sink(clustered_by_day(rejected), lake.streamed(lake.rejected_responses), "rejected"),
    ]
