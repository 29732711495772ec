"""Named read-only queries over the bronze quote history (``coin_quotes``).

Each takes a Spark session and the landing folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, daily, headline, quality, ranking, stats
from quotelake.operators.snapshots import between_days, latest_snapshot
from quotelake.session import configure
from quotelake.sources.schemas import BRONZE, SNAPSHOT_KEY
from quotelake.sources.tables import read_source

PROCESSED_AT = "2025-07-01T00:00:00Z"


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_source(spark, folder, "coin_quotes")


def latest_bronze_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze rows of the newest snapshot, uncleaned; fails on an empty
    table."""
    return latest_snapshot(_bronze(spark, folder)).select(*BRONZE.fieldNames())


def bronze_scan_date_range(
    spark: SparkSession,
    folder: str,
    first_day: dt.date = dt.date(2025, 5, 1),
    last_day: dt.date = dt.date(2025, 5, 31),
) -> DataFrame:
    """Bronze rows stored under the date partitions from ``first_day`` to
    ``last_day`` inclusive, unchanged."""
    return between_days(_bronze(spark, folder), first_day, last_day).select(*BRONZE.fieldNames())


def layer_row_counts_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows fetched and rows surviving cleaning for every snapshot."""
    return cleaning.layer_row_counts(_bronze(spark, folder))


def market_stats_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The five market statistics of every snapshot, empty ones included."""
    return stats.market_stats(_bronze(spark, folder))


def top20_per_snapshot(bronze: DataFrame, n: int = 20) -> DataFrame:
    """Per-snapshot gold top-N rows computed from bronze (cleaned, ranked,
    rounded)."""
    silver = cleaning.to_silver(bronze, PROCESSED_AT, with_date_parts=False)
    return ranking.gold_top(silver, n=n, by=(SNAPSHOT_KEY,))


def headline_metrics_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of every snapshot's top 20."""
    top = top20_per_snapshot(_bronze(spark, folder))
    return headline.headline_metrics(top, by=(SNAPSHOT_KEY,))


def coin_top20_presence(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """For each coin, how many full top-20 lists it entered, and its best and
    worst rank. Only snapshots with at least ``n`` cleaned rows count.

    The completeness test is a window over the ranked rows, which are already
    partitioned by snapshot, so it adds no shuffle."""
    silver = cleaning.to_silver(_bronze(spark, folder), PROCESSED_AT, with_date_parts=False)
    ranked = ranking.rank_by_market_cap(silver, n=n)
    full = ranked.withColumn("_deepest", F.max("rank").over(Window.partitionBy(SNAPSHOT_KEY))).where(
        (F.col("_deepest") == n) & F.col("id").isNotNull()
    )
    return full.groupBy("id").agg(
        F.count_distinct(SNAPSHOT_KEY).alias("snapshots"),
        F.count(F.lit(1)).alias("appearances"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("rank").cast("int").alias("worst_rank"),
        F.min(SNAPSHOT_KEY).alias("first_seen"),
        F.max(SNAPSHOT_KEY).alias("last_seen"),
    )


def price_history_per_coin(spark: SparkSession, folder: str, coin_id: str = "bitvault") -> DataFrame:
    """One coin's cleaned price and market cap per snapshot. When a snapshot
    holds several cleaned rows of the coin, the largest market cap wins, then
    the largest price. The id filter reaches the Parquet scan."""
    rows = _bronze(spark, folder).where((F.col("id") == F.lit(coin_id)) & Q.is_kept())
    best = rows.groupBy(SNAPSHOT_KEY).agg(
        F.max(F.struct("market_cap", "current_price", "price_change_percentage_24h")).alias("_b")
    )
    return best.select(
        SNAPSHOT_KEY,
        F.col("_b.current_price").alias("current_price"),
        Q.to_long(F.col("_b.market_cap")).alias("market_cap"),
        F.col("_b.price_change_percentage_24h").alias("price_change_percentage_24h"),
    )


def bronze_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, counts of each kind of defect before cleaning."""
    return quality.validation_report(_bronze(spark, folder))


def replayed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots holding exact repeats of their rows."""
    return quality.replayed_snapshots(_bronze(spark, folder))


def duplicate_coins_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Coins present more than once in a snapshot with differing values."""
    return quality.duplicate_coins(_bronze(spark, folder))


def symbol_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased symbols shared by several coin ids."""
    return quality.symbol_collisions(_bronze(spark, folder))


def partition_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows stored under a date other than their ingestion date."""
    return quality.partition_mismatch(_bronze(spark, folder))


def stale_quotes(spark: SparkSession, folder: str, max_age_seconds: int = 3600) -> DataFrame:
    """Cleaned quotes whose source time is over ``max_age_seconds`` older
    than the fetch, or after it. A mere date says too little about an age."""
    silver = cleaning.to_silver(_bronze(spark, folder), PROCESSED_AT, False, Q.parse_instant)
    return quality.stale_quotes(silver, max_age_seconds)


def snapshot_coverage_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day: snapshots, rows, cleaned rows and distinct coins."""
    return daily.snapshot_coverage(_bronze(spark, folder))


def approx_distinct_coins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day: estimated distinct coins with valid quotes."""
    return daily.approx_distinct_coins(_bronze(spark, folder))


def approx_change_quantiles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day: approximate 10th/50th/90th percentiles of the 24 h change."""
    return daily.approx_change_quantiles(_bronze(spark, folder))


def quarantine_summary_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day and drop rule: rows removed by cleaning, snapshots
    affected and share of the day's rows."""
    return cleaning.quarantine_summary(_bronze(spark, folder))


def coin_rank_changes(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Per snapshot and coin in its top ``n``: the coin's best rank, its rank
    in the previous snapshot with ranked rows (null when it was not in that
    top ``n``), the move (positive = climbed) and whether it just entered."""
    silver = cleaning.to_silver(_bronze(spark, folder), PROCESSED_AT, with_date_parts=False)
    ranked = ranking.rank_by_market_cap(silver, n=n)
    sequence = quality.dense_rank(ranked, SNAPSHOT_KEY, "seq")
    return ranking.rank_changes(ranked, sequence)
