"""Resuming after a stop: process the snapshots without a successful
transform run, record a run for each, and leave finished snapshots alone."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import runs
from quotelake.operators.joins import join_small
from quotelake.plans import transform as T
from quotelake.sources.schemas import SNAPSHOT_KEY
from quotelake.sources.tables import Lake

STATS_COLUMNS = [
    "ingestion_timestamp",
    "total_coins",
    "total_market_cap",
    "avg_24h_change",
    "highest_price",
    "lowest_price",
]


def resume(
    spark: SparkSession,
    bronze: DataFrame,
    run_log: DataFrame,
    lake: Lake,
    processed_at: str | dt.datetime | None = None,
) -> DataFrame:
    """The resume job: snapshots lacking a succeeded run in ``run_log`` or in
    the lake's own run log get silver and gold (finished snapshots are left
    untouched) and a 'succeeded' run record. Returns the stored statistics
    of the processed snapshots; a second run returns no rows.

    If writing a layer fails, each of them gets a 'failed' record with the
    error instead, which is then raised; the next run tries them again."""
    started = dt.datetime.now(dt.timezone.utc)
    history = run_log.select("snapshot_at", "status").unionByName(
        lake.read_run_log(spark).select("snapshot_at", "status")
    )
    done = runs.succeeded_snapshots(history).withColumnRenamed("snapshot_at", SNAPSHOT_KEY)
    keys = (
        bronze.select(SNAPSHOT_KEY).distinct().join(done, SNAPSHOT_KEY, "left_anti")
    ).checkpoint(eager=True)
    if keys.isEmpty():
        return spark.createDataFrame([], lake.read_gold_market_stats(spark).select(*STATS_COLUMNS).schema)
    process(spark, bronze, keys, lake, processed_at, started)
    stored = lake.read_gold_market_stats(spark)
    return join_small(stored, keys, SNAPSHOT_KEY, "left_semi").select(*STATS_COLUMNS)


def process(
    spark: SparkSession,
    bronze: DataFrame,
    keys: DataFrame,
    lake: Lake,
    processed_at: str | dt.datetime | None,
    started: dt.datetime,
) -> None:
    """Write silver and gold of the snapshots in ``keys``, a checkpointed table, and
    a run record for each: 'succeeded', or 'failed' with the error that is raised."""
    try:
        T.refresh_snapshots(spark, bronze, keys, lake, processed_at)
    except Exception as error:
        counts = [F.lit(None).cast("long").alias(name) for name in ("bronze_rows", "silver_rows")]
        record(keys.select(SNAPSHOT_KEY, *counts), lake, started, runs.FAILED, F.lit(str(error)))
        raise
    rows = join_small(T.day_rows(bronze, T.touched_days(keys)), keys, SNAPSHOT_KEY, "left_semi", materialized=True)
    counted = rows.groupBy(SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(Q.is_kept()).alias("silver_rows"))
    record(keys.join(counted, SNAPSHOT_KEY, "left").na.fill(0), lake, started, runs.SUCCEEDED)


def record(per_snapshot: DataFrame, lake: Lake, started: dt.datetime, status: str, error: Column | None = None) -> None:
    """Append a run for each snapshot, with its row counts, to the lake's run log."""
    run_id = uuid.uuid4().hex
    per_snapshot.select(
        F.concat_ws("-", F.lit(run_id), F.unix_micros(SNAPSHOT_KEY).cast("string")).alias("run_id"),
        F.col(SNAPSHOT_KEY).alias("snapshot_at"),
        F.lit(started).alias("started_at"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("finished_at"),
        F.lit(status).alias("status"),
        (F.lit(None) if error is None else error).cast("string").alias("error"),
        "bronze_rows",
        "silver_rows",
    ).write.mode("append").parquet(lake.run_log)
