"""Choosing among stored gold top-20 runs: the newest version, the newest
run of each day, and the newest run of each summarised snapshot.

A run is one write of the top-20 table; several runs can pile up on one day or
summarise the same snapshot. The newest run is the one with the greatest
``(snapshot_at, run_at, run_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import join_small
from quotelake.sources.schemas import DATE_PARTITIONS

GOLD_VALUE_COLUMNS = [
    "rank",
    "name",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
]


def _runs_of(runs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, run): its run and snapshot times. A hash
    aggregation shrinks the table to runs before the ordering on a struct,
    which Spark evaluates with a sort-based aggregation."""
    extra = [c for c in ("snapshot_at", "run_at") if c not in keys]
    return runs.groupBy(*keys, "run_id").agg(*[F.max(c).alias(c) for c in extra])


def latest_version(runs: DataFrame) -> DataFrame:
    """All rows of the newest run, values as stored; empty when there is no
    run. The run id is resolved first and filtered as a literal, which
    Parquet can use to skip row groups."""
    best = runs.agg(F.max(F.struct("snapshot_at", "run_at", "run_id")).alias("b")).first()["b"]
    if best is None:
        return runs.where(F.lit(False))
    return runs.where(F.col("run_id") == F.lit(best["run_id"]))


def latest_per_day(runs: DataFrame) -> DataFrame:
    """For each stored day, the rows of its newest run, with the number of
    runs stored that day."""
    per_day = _runs_of(runs, DATE_PARTITIONS).groupBy(*DATE_PARTITIONS).agg(
        F.max(F.struct("snapshot_at", "run_at", "run_id"))["run_id"].alias("run_id"),
        F.count(F.lit(1)).alias("runs_that_day"),
    )
    return join_small(runs, per_day, [*DATE_PARTITIONS, "run_id"]).select(
        *DATE_PARTITIONS,
        "rank",
        "run_id",
        "snapshot_at",
        "name",
        "symbol",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
        "runs_that_day",
    )


def runs_per_day(runs: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per stored day: runs, rows, short runs (< 20 rows), the first and last
    snapshot, and runs written more than ``late_after_seconds`` after their
    snapshot."""
    late = (F.unix_micros("run_at") - F.unix_micros("snapshot_at")) > F.lit(late_after_seconds * 1_000_000)
    per_run = runs.groupBy(*DATE_PARTITIONS, "run_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("snapshot_at").alias("_first"),
        F.max("snapshot_at").alias("_last"),
        F.max(late.cast("int")).alias("_late"),
    )
    return per_run.groupBy(*DATE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_rows") < 20).alias("short_runs"),
        F.min("_first").alias("first_snapshot"),
        F.max("_last").alias("last_snapshot"),
        F.count_if(F.col("_late") == 1).alias("late_runs"),
    )


def one_run_per_snapshot(runs: DataFrame) -> DataFrame:
    """Archive rows of the newest run (greatest run_at, then run_id) of each
    summarised snapshot."""
    chosen = _runs_of(runs, ["snapshot_at"]).groupBy("snapshot_at").agg(
        F.max(F.struct("run_at", "run_id"))["run_id"].alias("run_id")
    )
    return join_small(runs, chosen, ["snapshot_at", "run_id"], "left_semi")
