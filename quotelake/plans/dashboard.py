"""The dashboard's data: the newest stored top-20 version and the views built
on it, plus reports over the archive of gold runs (``gold_top20_runs``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import gold_versions, headline
from quotelake.session import configure
from quotelake.sources.tables import read_source

HEADLINE_COLUMNS = [
    "run_id",
    "btc_price",
    "eth_price",
    "gainers",
    "coins",
    "avg_change",
    "btc_text",
    "eth_text",
    "gainers_text",
    "avg_change_text",
]


@dataclass
class Dashboard:
    """Everything the dashboard page shows, as DataFrames."""

    version: DataFrame
    headline: DataFrame
    table: DataFrame
    top10: DataFrame
    changes: DataFrame


def build_dashboard(gold_runs: DataFrame) -> Dashboard:
    """Load the newest top-20 version (all of its rows) and derive the four
    headline figures with display strings, the formatted table and both chart
    series. With no stored gold every view is empty."""
    version = gold_versions.latest_version(gold_runs)
    metrics = headline.headline_texts(headline.headline_metrics(version, by=("run_id",)))
    return Dashboard(
        version=version,
        headline=metrics.select(*HEADLINE_COLUMNS),
        table=headline.display_table(version),
        top10=headline.top10_market_cap(version),
        changes=headline.change_series(version),
    )


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_source(spark, folder, "gold_top20_runs")


def latest_gold_version(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest stored top-20 version, values as stored."""
    return gold_versions.latest_version(_runs(spark, folder)).select(
        "run_id",
        "snapshot_at",
        "rank",
        "name",
        "symbol",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline row for the newest stored version."""
    return build_dashboard(_runs(spark, folder)).headline


def top10_market_cap_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart data: ranks 1-10 of the newest version, cap in billions."""
    return build_dashboard(_runs(spark, folder)).top10


def change_series_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart data: 24 h change per rank of the newest version."""
    return build_dashboard(_runs(spark, folder)).changes


def display_table(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted top-20 table of the newest version."""
    return build_dashboard(_runs(spark, folder)).table


def latest_gold_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored day, the rows of its newest run."""
    return gold_versions.latest_per_day(_runs(spark, folder))


def gold_runs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day: how many runs piled up and how far apart they were."""
    return gold_versions.runs_per_day(_runs(spark, folder))


def headline_metrics_per_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures of every archived run."""
    runs = _runs(spark, folder)
    return runs.groupBy("run_id").agg(
        F.max("run_at").alias("run_at"),
        F.max("snapshot_at").alias("snapshot_at"),
        *headline.headline_aggregates(),
    )
