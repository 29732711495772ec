"""Bronze -> silver -> gold jobs.

Layers are partitioned by the UTC date of the snapshot and written with
dynamic partition overwrite: only the days a job touches are replaced, the
new files are staged and swapped in at commit, so a failed job leaves no
half-written day visible, and a rerun with the same clock leaves every table
unchanged.

Two ways to fill a touched day:

- ``refresh_days`` recomputes whole days from bronze (history backfills and
  the scheduled run);
- ``refresh_snapshots`` rewrites only chosen snapshots and carries the other
  snapshots of those days over unchanged (resuming after a stop).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, ranking, stats
from quotelake.operators.joins import join_small
from quotelake.operators.snapshots import (
    NoSnapshotError,
    newest_micros,
    newest_micros_by_day,
    ts_literal,
    utc_day_of,
)
from quotelake.session import shared_dir
from quotelake.sources.schemas import DATE_PARTITIONS, SNAPSHOT_KEY
from quotelake.sources.tables import Lake, overwrite_days

DEFAULT_TOP_N = 20

Day = tuple[str, str, str]


@dataclass
class LayerReport:
    """Rows of bronze and silver for the days written, the days, and the rows of
    each. Whole days count bronze where it was read and silver where it is stored,
    so rows lost on the way show."""

    bronze_rows: int
    silver_rows: int
    days: list[Day]
    per_day: dict[Day, tuple[int, int]] = field(default_factory=dict)


def touched_days(bronze: DataFrame) -> list[Day]:
    """UTC days (year, month, day) of the snapshots in ``bronze``. One small
    row per day reaches the driver, so the list is bounded by the calendar."""
    parts = Q.utc_date_parts(SNAPSHOT_KEY)
    rows = bronze.select(*[parts[p].alias(p) for p in DATE_PARTITIONS]).distinct().collect()
    return sorted((r["year"], r["month"], r["day"]) for r in rows)


def day_rows(bronze: DataFrame, days: list[Day]) -> DataFrame:
    """Bronze rows whose snapshot falls on one of ``days`` (UTC), written as
    timestamp ranges so Parquet row-group statistics prune the scan."""
    cond = F.lit(False)
    ts = F.col(SNAPSHOT_KEY)
    for y, m, d in days:
        start = dt.datetime(int(y), int(m), int(d), tzinfo=dt.timezone.utc)
        cond = cond | ((ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1))))
    return bronze.where(cond)


def in_days(df: DataFrame, days: list[Day]) -> DataFrame:
    """Rows of a day-partitioned layer stored under ``days`` (partition
    pruning on the folder names)."""
    keys = [f"{y}-{m}-{d}" for y, m, d in days]
    return df.where(F.concat_ws("-", *[F.col(p) for p in DATE_PARTITIONS]).isin(*keys))


def of_snapshot(layer: DataFrame, snapshot_micros: int) -> DataFrame:
    """Rows of one snapshot in a day-partitioned layer, pruned to its day."""
    return in_days(layer, [utc_day_of(snapshot_micros)]).where(
        F.col(SNAPSHOT_KEY) == ts_literal(snapshot_micros)
    )


def run_together(*jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently from driver threads (Spark
    schedules jobs of one application in parallel) and return their results
    in order. Every job is waited for; the first failure is then raised, so
    a failed layer never leaves another one half-submitted."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]


# Builders of each layer from bronze rows.


def silver_of(rows: DataFrame, processed_at) -> DataFrame:
    return cleaning.to_silver(rows, processed_at)


def quarantine_of(rows: DataFrame) -> DataFrame:
    return Q.with_utc_date_parts(cleaning.quarantine(rows), SNAPSHOT_KEY)


def top_of(silver: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    return ranking.gold_top(silver, n=top_n, by=(SNAPSHOT_KEY,), extra=DATE_PARTITIONS)


def stats_of(rows: DataFrame) -> DataFrame:
    return Q.with_utc_date_parts(stats.market_stats(rows, by=(SNAPSHOT_KEY,)), SNAPSHOT_KEY)


def write_silver(rows: DataFrame, lake: Lake, processed_at=None, source_time=Q.parse_time) -> None:
    """Clean ``rows`` into silver, replacing their days."""
    overwrite_days(cleaning.to_silver(rows, processed_at, source_time=source_time), lake.silver)


def stored_counts(spark: SparkSession, lake: Lake, days: list[Day], keys: DataFrame | None = None) -> tuple[int, int]:
    """Bronze and silver row counts of what is stored for ``days`` (and the
    snapshots in ``keys``): silver rows plus quarantined rows account for
    every bronze row. Counted from the written layers, so the report stays
    exact when tasks are retried; counts over pruned partitions read only
    Parquet footers."""

    def count(layer: DataFrame) -> int:
        rows = in_days(layer, days)
        if keys is not None:
            rows = join_small(rows, keys, SNAPSHOT_KEY, "left_semi", materialized=True)
        return rows.count()

    silver_rows = count(lake.read_silver(spark))
    return silver_rows + count(lake.read_quarantine(spark)), silver_rows


def counts_per_day(rows: DataFrame, silver: DataFrame, days: list[Day]) -> dict[Day, tuple[int, int]]:
    """Bronze rows read and silver rows stored for each of ``days``. One small row
    per day and layer reaches the driver."""

    def count(layer: DataFrame) -> dict[Day, int]:
        return {tuple(row[:3]): row[3] for row in layer.groupBy(*DATE_PARTITIONS).count().collect()}

    read = rows.select(*(part.alias(name) for name, part in Q.utc_date_parts(SNAPSHOT_KEY).items()))
    bronze_rows, silver_rows = run_together(lambda: count(read), lambda: count(in_days(silver, days)))
    return {day: (bronze_rows.get(day, 0), silver_rows.get(day, 0)) for day in days}


def write_quarantine(rows: DataFrame, lake: Lake) -> None:
    """Store the rows cleaning drops, with their reason, next to silver."""
    overwrite_days(quarantine_of(rows), lake.quarantine)


def refresh_days(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    processed_at: dt.datetime | str | None = None,
    top_n: int = DEFAULT_TOP_N,
    days: list[Day] | None = None,
) -> LayerReport:
    """Rebuild silver, quarantine, gold top-N and gold statistics for every
    UTC day present in ``bronze``, or for ``days`` from all bronze rows of
    those days.

    Gold is written only once silver is stored, so a failed cleaning leaves it
    as it was. The top N are ranked from the stored silver. Days that end up
    without rows in a layer are cleared there.
    """
    if days is None:
        days, rows = touched_days(bronze), bronze
    else:
        rows = day_rows(bronze, days)
    if not days:
        return LayerReport(0, 0, [])
    started = dt.datetime.now(dt.timezone.utc)
    run_together(
        lambda: overwrite_days(silver_of(rows, processed_at), lake.silver, days),
        lambda: overwrite_days(quarantine_of(rows), lake.quarantine, days),
    )
    lake.record_rebuilt(spark, days, started)
    silver = lake.read_silver(spark)
    run_together(
        lambda: overwrite_days(stats_of(rows), lake.gold_market_stats, days),
        lambda: overwrite_days(top_of(in_days(silver, days), top_n), lake.gold_top20, days),
    )
    per_day = counts_per_day(rows, silver, days)
    return LayerReport(*map(sum, zip(*per_day.values())), days, per_day)


def rebuild_days(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    days: Iterable[dt.date],
    processed_at: dt.datetime | str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> LayerReport:
    """Repair chosen UTC days: silver, quarantine, top N and statistics of each are
    replaced in full from the bronze rows whose snapshot falls on it, whatever
    date folder they were stored under. Days without such rows are cleared, all
    others stay as they are, and a day listed twice counts once."""
    chosen = sorted({(f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}") for day in days})
    return refresh_days(spark, bronze, lake, processed_at, top_n, days=chosen)


def replace_snapshots(
    spark: SparkSession,
    read_layer: Callable[[SparkSession], DataFrame],
    path: str,
    new_rows: DataFrame,
    keys: DataFrame,
    days: list[Day],
) -> None:
    """Rewrite the ``days`` of a layer so that the snapshots in ``keys`` (a
    checkpointed key table) hold exactly ``new_rows`` while every other snapshot of those days keeps its
    stored rows.

    The combined days are checkpointed to the shared folder before the
    overwrite, since a layer cannot be overwritten while it is being read.
    Days with nothing stored yet take the new rows directly.
    """
    stored = in_days(read_layer(spark), days)
    if stored.isEmpty():
        overwrite_days(new_rows.select(*stored.columns), path)
        return
    shared_dir(spark)
    kept = join_small(stored, keys, SNAPSHOT_KEY, "left_anti", materialized=True)
    combined = kept.unionByName(new_rows.select(*kept.columns)).checkpoint(eager=True)
    overwrite_days(combined, path, days)


def refresh_snapshots(
    spark: SparkSession,
    bronze: DataFrame,
    keys: DataFrame,
    lake: Lake,
    processed_at: dt.datetime | str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> LayerReport:
    """Write silver, quarantine and gold for the snapshots listed in ``keys``
    (one ``ingestion_timestamp`` column, already checkpointed) and nothing
    else: other snapshots on the same days keep their stored rows. A snapshot
    without bronze rows, such as an empty fetch, gets its statistics all the same."""
    days = touched_days(keys)
    if not days:
        return LayerReport(0, 0, [])
    rows = join_small(day_rows(bronze, days), keys, SNAPSHOT_KEY, "left_semi", materialized=True)
    figures = keys.join(stats.market_stats(rows), SNAPSHOT_KEY, "left").na.fill(0, ["total_coins"])
    run_together(
        lambda: replace_snapshots(
            spark, lake.read_silver, lake.silver, silver_of(rows, processed_at), keys, days
        ),
        lambda: replace_snapshots(spark, lake.read_quarantine, lake.quarantine, quarantine_of(rows), keys, days),
        lambda: replace_snapshots(
            spark, lake.read_gold_market_stats, lake.gold_market_stats, Q.with_utc_date_parts(figures), keys, days
        ),
    )
    silver = join_small(
        in_days(lake.read_silver(spark), days), keys, SNAPSHOT_KEY, "left_semi", materialized=True
    )
    replace_snapshots(spark, lake.read_gold_top20, lake.gold_top20, top_of(silver, top_n), keys, days)
    return LayerReport(*stored_counts(spark, lake, days, keys), days)


@dataclass
class TransformResult:
    snapshot_micros: int
    report: LayerReport


def newest_snapshot_micros(bronze: DataFrame, by_day: bool = False) -> int:
    """The newest snapshot time; raises ``NoSnapshotError`` when there is none.

    With ``by_day`` (bronze read from a layer written by ``append_by_day``,
    whose partitions are the UTC day of each snapshot) only the newest day
    partition is scanned."""
    newest = newest_micros_by_day(bronze) if by_day else newest_micros(bronze, SNAPSHOT_KEY)
    if newest is None:
        raise NoSnapshotError("no snapshot found: the bronze table is empty")
    return newest


def transform_latest(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    processed_at: dt.datetime | str | None = None,
    top_n: int = DEFAULT_TOP_N,
    by_day: bool = False,
) -> TransformResult:
    """One scheduled transform run: the newest snapshot, chosen before
    cleaning, is cleaned into silver and summarised into gold together with
    the rest of its UTC day. Pass ``by_day`` when ``bronze`` is the lake's
    own bronze layer (see ``newest_snapshot_micros``)."""
    newest = newest_snapshot_micros(bronze, by_day)
    report = refresh_days(spark, bronze, lake, processed_at, top_n, days=[utc_day_of(newest)])
    return TransformResult(newest, report)


def backfill(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    processed_at: dt.datetime | str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> LayerReport:
    """Rebuild silver and gold for every snapshot of ``bronze`` in one job."""
    return refresh_days(spark, bronze, lake, processed_at, top_n)
