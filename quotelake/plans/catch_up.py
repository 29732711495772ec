"""Catching up after an outage: every landed fetch, not only the newest, goes
through bronze, silver and gold.

The run log says which stages a fetch still needs. It has one record per
processed or failed fetch, so a run that was stopped is taken up where it
ended, and a second run finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import ranking, runs
from quotelake.plans import ingest, resume
from quotelake.session import shared_dir
from quotelake.sources import responses as R
from quotelake.sources.schemas import SNAPSHOT_KEY
from quotelake.sources.tables import Lake

log = logging.getLogger(__name__)


@dataclass
class CatchUpReport:
    """What one run took in, and the first five bronze and top-20 rows stored."""

    ingested: ingest.IngestReport
    bronze_preview: list[Row]
    top_preview: list[Row]


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """(fetched_at, accepted, reason): one row per fetch. One accepted response
    is enough; else the first response tells why the fetch failed."""
    judged = responses.select("fetched_at", "response_id", R.reject_reason().alias("reason"))
    return judged.groupBy("fetched_at").agg(
        F.max(F.col("reason").isNull()).alias("accepted"), F.min_by("reason", "response_id").alias("reason")
    )


def catch_up(
    spark: SparkSession, responses: DataFrame, lake: Lake, processed_at: dt.datetime | str | None = None
) -> CatchUpReport:
    """Ingest all landed ``responses`` and process every accepted fetch that has no
    succeeded run yet, empty ones included. Failed fetches are recorded with
    their reason. If a stage fails, nothing after it is written, the fetches in
    work are recorded as failed, and the error is raised."""
    shared_dir(spark)
    started = dt.datetime.now(dt.timezone.utc)
    ingested = ingest.ingest(spark, responses, lake)
    outcomes = fetch_outcomes(responses).withColumnRenamed("fetched_at", SNAPSHOT_KEY).checkpoint()
    logged = lake.read_run_log(spark).select(F.col("snapshot_at").alias(SNAPSHOT_KEY), "status").distinct()

    pending = outcomes.where("accepted").join(logged.where(F.col("status") == runs.SUCCEEDED), SNAPSHOT_KEY, "left_anti")
    pending = pending.select(SNAPSHOT_KEY).checkpoint()
    failed = outcomes.where("not accepted").join(logged, SNAPSHOT_KEY, "left_anti").checkpoint()
    if not pending.isEmpty():
        resume.process(spark, lake.read_bronze(spark), pending, lake, processed_at, started)
    if not failed.isEmpty():
        none = failed.select(SNAPSHOT_KEY, F.lit(0).cast("long").alias("bronze_rows"), F.lit(0).cast("long").alias("silver_rows"), "reason")
        resume.record(none, lake, started, runs.FAILED, F.col("reason"))

    bronze = ranking.preview(lake.read_bronze(spark), [SNAPSHOT_KEY, "id"]).collect()
    top = ranking.preview(lake.read_gold_top20(spark), [SNAPSHOT_KEY, "rank"]).collect()
    for layer, rows in (("bronze", bronze), ("top 20", top)):
        log.info("first rows of %s:\n%s", layer, "\n".join(map(str, rows)))
    return CatchUpReport(ingested, bronze, top)


def fetch_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per fetch of the run log: whether it succeeded or why it failed,
    its row counts, and its stored market cap and mean change."""
    last = F.struct((F.col("status") == runs.SUCCEEDED).alias("succeeded"), "started_at", "run_id", "status", "error", "bronze_rows", "silver_rows")
    latest = lake.read_run_log(spark).groupBy(F.col("snapshot_at").alias(SNAPSHOT_KEY)).agg(F.max(last).alias("run"))
    stored = lake.read_gold_market_stats(spark).select(SNAPSHOT_KEY, "total_market_cap", "avg_24h_change")
    return latest.join(stored, SNAPSHOT_KEY, "left").select(
        F.col(SNAPSHOT_KEY).alias("fetched_at"),
        "run.status",
        F.col("run.error").alias("reason"),
        "run.bronze_rows",
        "run.silver_rows",
        "total_market_cap",
        "avg_24h_change",
    )
