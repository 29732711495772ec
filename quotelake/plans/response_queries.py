"""Named queries over landed API responses (``market_responses``).

Each takes a Spark session and the landing folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import outages, quality
from quotelake.plans import ingest as ingest_job
from quotelake.session import configure, new_run_dir
from quotelake.sources import responses as R
from quotelake.sources.schemas import BRONZE
from quotelake.sources.tables import Lake, read_source


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_source(spark, folder, "market_responses")


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per coin object of every accepted response, re-deliveries
    included, with its 0-based position in the array and the typed fields."""
    return R.parse_payloads(R.accepted(_responses(spark, folder)))


def reject_failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every response with ``accepted``, the first failing ``reason`` and the
    array length of accepted bodies. The rejected responses are written,
    unchanged, to a quarantine table of a fresh lake."""
    responses = _responses(spark, folder)
    ingest_job.quarantine_rejected(spark, responses, Lake(new_run_dir(spark, "reject")))
    return R.classify(responses).select(
        "response_id", "fetched_at", "status", "accepted", "reason", "elements"
    )


def new_snapshots_to_append(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted fetch times that bronze (``coin_quotes``) does not hold yet."""
    responses = _responses(spark, folder)
    bronze = read_source(spark, folder, "coin_quotes")
    return ingest_job.snapshots_to_append(responses, bronze).select(
        "fetched_at", "response_id", "copies", "elements"
    )


def late_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that landed after a response fetched later than them."""
    return quality.late_landed(_responses(spark, folder))


def response_field_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted response, coin objects missing each number field."""
    return quality.response_field_gaps(R.accepted(_responses(spark, folder)))


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failed fetches, and how long market data was missing."""
    return outages.outages(_responses(spark, folder))


def ingest_responses_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed response into the bronze layer of a fresh lake and
    return the stored bronze rows."""
    responses = _responses(spark, folder)
    lake = Lake(new_run_dir(spark, "ingest"))
    ingest_job.ingest(spark, responses, lake)
    return lake.read_bronze(spark).select(*BRONZE.fieldNames())
