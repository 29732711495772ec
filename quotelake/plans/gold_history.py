"""The merged gold top-20 history: archived runs (newest run per snapshot)
upserted with top-20 rows computed from bronze, partitioned by the UTC day
of the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import gold_versions
from quotelake.operators.joins import join_small
from quotelake.plans import transform as T
from quotelake.sources.schemas import DATE_PARTITIONS, MERGED_GOLD, SNAPSHOT_KEY
from quotelake.sources.tables import Lake, overwrite_days, read_layer


def _history_days(df: DataFrame) -> DataFrame:
    return Q.with_utc_date_parts(df, "snapshot_at")


def read_gold_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored merged gold table."""
    return read_layer(spark, lake.gold_history, MERGED_GOLD)


def seed_gold_history(spark: SparkSession, archive: DataFrame, lake: Lake) -> None:
    """Start the merged gold table from the archive: the newest run of each
    snapshot, partitioned by the UTC date of the snapshot."""
    rows = gold_versions.one_run_per_snapshot(archive).select(
        "snapshot_at", *gold_versions.GOLD_VALUE_COLUMNS, F.lit(False).alias("from_bronze")
    )
    overwrite_days(_history_days(rows), lake.gold_history)


def merge_into_history(spark: SparkSession, new_top: DataFrame, lake: Lake) -> None:
    """Merge new per-snapshot top-20 rows into the stored gold history.

    Only the days whose rows change are rewritten; each of them keeps the
    stored rows of snapshots that are not new, byte for byte."""
    new_rows = _history_days(
        new_top.select("snapshot_at", *gold_versions.GOLD_VALUE_COLUMNS, F.lit(True).alias("from_bronze"))
    )
    keys = new_top.select("snapshot_at").distinct().checkpoint(eager=True)
    days = T.touched_days(keys.withColumnRenamed("snapshot_at", SNAPSHOT_KEY))
    if not days:
        return
    stored = T.in_days(read_gold_history(spark, lake), days)
    if stored.isEmpty():
        overwrite_days(new_rows.select(*stored.columns), lake.gold_history)
        return
    kept = join_small(stored, keys, "snapshot_at", "left_anti", materialized=True)
    combined = kept.unionByName(new_rows.select(*kept.columns)).checkpoint(eager=True)
    before = _day_digests(stored)
    changed = [day for day, digest in _day_digests(combined).items() if before.get(day) != digest]
    if changed:
        overwrite_days(T.in_days(combined, changed), lake.gold_history)


def _day_digests(history: DataFrame) -> dict[T.Day, tuple]:
    """Number and checksum of each day's rows, in whatever order they are. One
    small row per day reaches the driver."""
    values = sorted(set(history.columns) - set(DATE_PARTITIONS))
    checksum = F.sum(F.xxhash64(*values).cast("decimal(38, 0)"))
    rows = history.groupBy(*DATE_PARTITIONS).agg(F.count("*"), checksum).collect()
    return {tuple(row[:3]): tuple(row[3:]) for row in rows}
