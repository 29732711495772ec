"""Landed responses -> bronze.

The ingest job accepts or rejects every landed response, quarantines the
rejected ones with their reason, parses accepted bodies into bronze quote rows
stamped with their fetch time, and appends them under the UTC date of that
time. Fetches bronze already holds are skipped, so a re-delivered response or
a rerun never appends a snapshot twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators.joins import join_small
from quotelake.plans.transform import in_days, touched_days
from quotelake.session import shared_dir
from quotelake.sources import responses as R
from quotelake.sources.schemas import SNAPSHOT_KEY
from quotelake.sources.tables import Lake, append_by_day, read_drifting_files


@dataclass
class IngestReport:
    """What one ingest run did. ``rows_per_snapshot`` is a DataFrame of
    (ingestion_timestamp, rows) for the fetches it took in; an accepted empty
    array is one with 0 rows."""

    rejected: int
    appended_rows: int
    rows_per_snapshot: DataFrame


def triage(responses: DataFrame) -> DataFrame:
    """One narrow row per response: id, fetch time, whether it is accepted,
    and a digest of its body (to recognise re-deliveries). Bodies are read
    once here; every later decision is made on this small table."""
    return responses.select(
        "response_id",
        "fetched_at",
        R.is_accepted().alias("accepted"),
        F.sha2(F.col("body"), 256).alias("body_sha"),
    )


def plan_ingest(spark: SparkSession, responses: DataFrame, lake: Lake) -> DataFrame:
    """Which responses this run writes, as (response_id, accepted): rejected
    responses not quarantined before, and for every accepted fetch that
    bronze does not hold yet, its first delivery (smallest id among copies
    with the same body). Checkpointed, so the decisions stay fixed while the
    same tables are appended to."""
    shared_dir(spark)
    tri = triage(responses).checkpoint(eager=True)
    stored_rejects = lake.read_rejected(spark).select("response_id")
    new_rejects = (
        tri.where(~F.col("accepted")).select("response_id").join(stored_rejects, "response_id", "left_anti")
    )
    stored = lake.read_bronze(spark).select(F.col(SNAPSHOT_KEY).alias("fetched_at")).distinct()
    first = (
        tri.where(F.col("accepted"))
        .groupBy("fetched_at", "body_sha")
        .agg(F.min("response_id").alias("response_id"))
        .join(stored, "fetched_at", "left_anti")
        .select("response_id", "fetched_at")
    )
    return (
        new_rejects.select("response_id", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(False).alias("accepted"))
        .unionByName(first.withColumn("accepted", F.lit(True)))
        .checkpoint(eager=True)
    )


def quarantine_rejected(spark: SparkSession, responses: DataFrame, lake: Lake) -> int:
    """Append rejected responses not quarantined before, unchanged plus their
    reason, under the UTC date of their fetch. Returns how many were added."""
    plan = plan_ingest(spark, responses, lake).where(~F.col("accepted")).select("response_id")
    return _write_rejects(responses, plan, lake)


def _write_rejects(responses: DataFrame, reject_ids: DataFrame, lake: Lake) -> int:
    n = reject_ids.count()
    if n:
        rows = join_small(responses, reject_ids, "response_id", "left_semi")
        rows = rows.withColumn("reason", R.reject_reason())
        append_by_day(Q.with_utc_date_parts(rows, "fetched_at"), lake.rejected_responses)
    return n


def ingest(spark: SparkSession, responses: DataFrame, lake: Lake) -> IngestReport:
    """Run one ingest of ``responses`` into ``lake``: quarantine new
    rejects, append bronze rows of fetches not stored yet (each re-delivered
    fetch once), and report the rows appended per snapshot."""
    plan = plan_ingest(spark, responses, lake)
    n_rejected = _write_rejects(responses, plan.where(~F.col("accepted")).select("response_id"), lake)

    parse_ids = plan.where(F.col("accepted")).select("response_id")
    if not parse_ids.isEmpty():
        chosen = join_small(responses, parse_ids, "response_id", "left_semi")
        append_by_day(R.to_bronze(chosen, dedupe=False), lake.bronze)

    fetched = plan.where(F.col("accepted")).select(F.col("fetched_at").alias(SNAPSHOT_KEY)).distinct().checkpoint()
    written = in_days(lake.read_bronze(spark), touched_days(fetched)).groupBy(SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    per_snapshot = fetched.join(written, SNAPSHOT_KEY, "left").na.fill(0, ["rows"])
    n_rows = per_snapshot.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return IngestReport(n_rejected, n_rows, per_snapshot)


def import_files(spark: SparkSession, paths: Sequence[str], lake: Lake) -> None:
    """Append bronze files written elsewhere, whose columns and types differ from
    file to file, under the UTC date of each row's fetch. Every row is kept."""
    rows = read_drifting_files(spark, paths)
    append_by_day(Q.with_utc_date_parts(rows, SNAPSHOT_KEY), lake.bronze)


def snapshots_to_append(responses: DataFrame, stored_bronze: DataFrame) -> DataFrame:
    """Replay guard: one row per accepted fetch time bronze does not hold,
    with its first response id, the number of copies that landed, and the
    element count of that first response."""
    acc = R.accepted(responses)
    per_fetch = acc.groupBy("fetched_at").agg(
        F.min("response_id").alias("response_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by(R.array_length("body"), F.col("response_id")).cast("int").alias("elements"),
    )
    stored = stored_bronze.select(F.col(SNAPSHOT_KEY).alias("fetched_at")).distinct()
    return per_fetch.join(stored, "fetched_at", "left_anti")
