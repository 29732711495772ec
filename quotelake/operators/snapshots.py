"""Selecting snapshots: the newest one, or a range of days.

A snapshot is the set of bronze rows sharing one ``ingestion_timestamp``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.quotes import partition_date
from quotelake.sources.schemas import SNAPSHOT_KEY


class NoSnapshotError(RuntimeError):
    """Raised when a job needs a snapshot and the table holds none."""


def newest_micros(df: DataFrame, column: str = SNAPSHOT_KEY) -> int | None:
    """The greatest timestamp of one column as microseconds since the epoch
    (a single-row aggregate built from partial maxima of every task); None
    when the column has no value. Kept as an integer so no local time zone
    is involved on the way back."""
    return df.agg(F.unix_micros(F.max(column)).alias("v")).first()["v"]


def ts_literal(micros: int):
    """A timestamp constant; Catalyst folds it, so filters on it still reach
    the Parquet scan."""
    return F.timestamp_micros(F.lit(micros))


def utc_day_of(micros: int) -> tuple[str, str, str]:
    """(year, month, day) strings of the UTC date of a timestamp."""
    u = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return (f"{u.year:04d}", f"{u.month:02d}", f"{u.day:02d}")


def newest_day(layer: DataFrame) -> tuple[str, str, str] | None:
    """The greatest (year, month, day) partition of a day-partitioned layer.
    Only partition columns are read, so Spark touches file footers, not
    data pages."""
    best = layer.agg(F.max(F.struct("year", "month", "day")).alias("d")).first()["d"]
    return None if best is None else (best["year"], best["month"], best["day"])


def newest_micros_by_day(layer: DataFrame, key: str = SNAPSHOT_KEY) -> int | None:
    """Newest timestamp of a layer written by this package's writers, whose
    day partitions are the UTC date of ``key`` by construction: the newest
    day is found from partition values, then the maximum is taken inside that
    day only (one pruned partition instead of the whole history)."""
    day = newest_day(layer)
    if day is None:
        return None
    y, m, d = day
    one_day = layer.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    return newest_micros(one_day, key)


def latest_snapshot(bronze: DataFrame, key: str = SNAPSHOT_KEY) -> DataFrame:
    """All rows of the newest snapshot, chosen before any cleaning.

    The newest timestamp is resolved first and then used as a constant
    filter, so Parquet row groups whose statistics exclude it are skipped.
    Raises ``NoSnapshotError`` on an empty table.
    """
    newest = newest_micros(bronze, key)
    if newest is None:
        raise NoSnapshotError("no snapshot found: the bronze table is empty")
    return bronze.where(F.col(key) == ts_literal(newest))


def between_days(df: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose ``year``/``month``/``day`` strings spell a date in
    [first_day, last_day].

    The test is written on the partition columns themselves, so on a
    partitioned layer Spark prunes whole day folders before reading.
    """
    d = partition_date()
    return df.where(
        d.isNotNull() & (d >= F.lit(first_day)) & (d <= F.lit(last_day))
    )
