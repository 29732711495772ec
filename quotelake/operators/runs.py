"""The transform run log: status per snapshot and the snapshots still to do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources.schemas import SNAPSHOT_KEY

SUCCEEDED = "succeeded"
FAILED = "failed"


def run_status(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per snapshot known to bronze or to the run log: attempts, the
    status and error of the last attempt (latest start, then larger run id),
    whether any attempt succeeded, and whether work is still pending.

    A 'running' attempt without an end is a stopped run, not a success."""
    per_snapshot = runs.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status", "error")).alias("_last"),
        F.max((F.col("status") == F.lit(SUCCEEDED)).cast("int")).alias("_ok"),
    )
    snapshots = bronze.select(F.col(SNAPSHOT_KEY).alias("snapshot_at")).distinct()
    joined = snapshots.join(per_snapshot, "snapshot_at", "full_outer")
    succeeded = F.coalesce(F.col("_ok") == 1, F.lit(False))
    return joined.select(
        "snapshot_at",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("_last")["status"].alias("last_status"),
        succeeded.alias("succeeded"),
        (~succeeded).alias("pending"),
        F.col("_last")["error"].alias("last_error"),
    )


def succeeded_snapshots(runs: DataFrame) -> DataFrame:
    """Distinct snapshot times with at least one succeeded attempt."""
    return runs.where(F.col("status") == F.lit(SUCCEEDED)).select("snapshot_at").distinct()
