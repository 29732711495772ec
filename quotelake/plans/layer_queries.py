"""Named queries that run a job and return what it stored.

Each takes a Spark session and the landing folder, writes the layers of a
fresh lake under the cluster's shared folder (``spark.checkpoint.dir``), and
returns the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import runs, stats
from quotelake.operators.snapshots import newest_micros, ts_literal, utc_day_of
from quotelake.plans import catch_up, files, gold_history
from quotelake.plans import ingest as ingest_job
from quotelake.plans import resume as resume_job
from quotelake.plans import transform as T
from quotelake.plans.quote_queries import PROCESSED_AT, top20_per_snapshot
from quotelake.session import configure, new_run_dir
from quotelake.sources import responses as R
from quotelake.sources.schemas import BRONZE, DATE_PARTITIONS, SNAPSHOT_KEY
from quotelake.sources.tables import Lake, append_by_day, overwrite_days, read_layer, read_source

GOLD_TOP_COLUMNS = [
    "ingestion_timestamp",
    "rank",
    "name",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
]
STATS_COLUMNS = [
    "ingestion_timestamp",
    "total_coins",
    "total_market_cap",
    "avg_24h_change",
    "highest_price",
    "lowest_price",
]


def _setup(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, Lake]:
    configure(spark)
    return read_source(spark, folder, "coin_quotes"), Lake(new_run_dir(spark, label))


def transform_latest_snapshot(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Run the scheduled transform on the newest snapshot and return its
    stored gold top-20 rows."""
    bronze, lake = _setup(spark, folder, "transform")
    result = T.transform_latest(spark, bronze, lake, processed_at)
    return T.of_snapshot(lake.read_gold_top20(spark), result.snapshot_micros).select(*GOLD_TOP_COLUMNS)


def backfill_gold_history(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Rebuild silver and gold for the whole bronze history and return every
    stored gold top-20 row."""
    bronze, lake = _setup(spark, folder, "backfill")
    T.backfill(spark, bronze, lake, processed_at)
    return lake.read_gold_top20(spark).select(*GOLD_TOP_COLUMNS)


def silver_history(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Clean the whole bronze history into silver and return the stored rows."""
    bronze, lake = _setup(spark, folder, "silver")
    T.write_silver(bronze, lake, processed_at)
    return lake.read_silver(spark)


def silver_latest_snapshot(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Clean the newest snapshot (and the rest of its day) into silver and
    return the stored silver rows of that snapshot. Source times of a current
    snapshot are full instants; a mere date is none."""
    bronze, lake = _setup(spark, folder, "silver-latest")
    newest = T.newest_snapshot_micros(bronze)
    T.write_silver(T.day_rows(bronze, [utc_day_of(newest)]), lake, processed_at, Q.parse_instant)
    silver = T.of_snapshot(lake.read_silver(spark), newest)
    return silver.drop(*DATE_PARTITIONS)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store every bronze row that cleaning drops, with its reason, next to
    silver, and return the stored rows."""
    bronze, lake = _setup(spark, folder, "quarantine")
    T.write_quarantine(bronze, lake)
    return lake.read_quarantine(spark).drop(*DATE_PARTITIONS)


def latest_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold statistics of the newest snapshot's day and return the
    newest snapshot's row."""
    bronze, lake = _setup(spark, folder, "stats-latest")
    newest = T.newest_snapshot_micros(bronze)
    overwrite_days(T.stats_of(T.day_rows(bronze, [utc_day_of(newest)])), lake.gold_market_stats)
    return T.of_snapshot(lake.read_gold_market_stats(spark), newest).select(*STATS_COLUMNS)


def end_to_end_refresh(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """One scheduled run from landed responses: ingest into bronze (rejects
    quarantined), then clean and summarise the newest accepted snapshot.

    Stages run in order and an exception stops the run, leaving the layers
    already written intact. Returns the stored market statistics of the newest
    accepted fetch, which is one row even when its array was empty."""
    configure(spark)
    responses = read_source(spark, folder, "market_responses")
    lake = Lake(new_run_dir(spark, "refresh"))
    ingest_job.ingest(spark, responses, lake)
    newest = newest_micros(R.accepted(responses), "fetched_at")
    if newest is None:
        raise T.NoSnapshotError("no accepted response to process")
    bronze = lake.read_bronze(spark)
    T.refresh_days(spark, bronze, lake, processed_at, days=[utc_day_of(newest)])
    stored = T.of_snapshot(lake.read_gold_market_stats(spark), newest)
    if stored.isEmpty():
        nothing = stats.market_stats(T.of_snapshot(bronze, newest), by=())
        nothing = nothing.withColumn(SNAPSHOT_KEY, ts_literal(newest))
        append_by_day(Q.with_utc_date_parts(nothing, SNAPSHOT_KEY), lake.gold_market_stats)
        stored = T.of_snapshot(lake.read_gold_market_stats(spark), newest)
    return stored.select(F.col(SNAPSHOT_KEY).alias("snapshot_at"), *STATS_COLUMNS[1:])


#: A week that was stored under wrong dates, a corrected day, and one after the end of the history.
REPAIRED_DAYS = [*(dt.date(2025, 4, day) for day in range(14, 21)), dt.date(2025, 5, 29), dt.date(2025, 7, 15)]


def silver_day_rebuild(
    spark: SparkSession, folder: str, days: Sequence[dt.date] = REPAIRED_DAYS, processed_at: str = PROCESSED_AT
) -> DataFrame:
    """Rebuild silver and gold of chosen UTC days from bronze, wherever its rows
    were stored, and return their stored top-20 rows."""
    bronze, lake = _setup(spark, folder, "rebuild")
    report = T.rebuild_days(spark, bronze, lake, days, processed_at)
    return T.in_days(lake.read_gold_top20(spark), report.days).select(*GOLD_TOP_COLUMNS)


def catch_up_refresh(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Carry every landed fetch through bronze, silver and gold, and return what
    became of each."""
    configure(spark)
    lake = Lake(new_run_dir(spark, "catch-up"))
    catch_up.catch_up(spark, read_source(spark, folder, "market_responses"), lake, processed_at)
    return catch_up.fetch_report(spark, lake)


def resume_unfinished_snapshots(spark: SparkSession, folder: str, processed_at: str = PROCESSED_AT) -> DataFrame:
    """Process every snapshot with no successful transform run, record a run
    per processed snapshot, and return their market statistics."""
    bronze, lake = _setup(spark, folder, "resume")
    return resume_job.resume(spark, bronze, read_source(spark, folder, "transform_runs"), lake, processed_at)


def transform_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: attempts, last outcome, and whether work is pending."""
    configure(spark)
    bronze = read_source(spark, folder, "coin_quotes")
    return runs.run_status(bronze, read_source(spark, folder, "transform_runs"))


def merge_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert per-snapshot top 20 computed from bronze into the archived gold
    runs and return the merged table."""
    configure(spark)
    bronze = read_source(spark, folder, "coin_quotes")
    archive = read_source(spark, folder, "gold_top20_runs")
    lake = Lake(new_run_dir(spark, "merge"))
    gold_history.seed_gold_history(spark, archive, lake)
    new_top = top20_per_snapshot(bronze).withColumnRenamed(SNAPSHOT_KEY, "snapshot_at")
    gold_history.merge_into_history(spark, new_top, lake)
    return gold_history.read_gold_history(spark, lake).drop(*DATE_PARTITIONS)


def latest_bronze_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed responses into a fresh bronze layer and return the
    rows of the bronze file most recently written to storage (by file
    modification time, then path), rather than of the newest fetch."""
    configure(spark)
    responses = read_source(spark, folder, "market_responses")
    lake = Lake(new_run_dir(spark, "landing"))
    ingest_job.ingest(spark, responses, lake)
    return files.latest_written_file(read_layer(spark, lake.bronze, BRONZE))
